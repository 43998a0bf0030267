"""The genre forecast against a plain loop, its error on past days, and that it never looks ahead."""

import datetime as dt
from collections import Counter

import pytest

from salestrends.operators.trends import HALF_LIFE, genre_forecast, release_units
from salestrends.plans import analytics
from salestrends.sources.tables import Tables
from tests.conftest import duck_for, tables_dir

DAY = dt.timedelta(days=1)


def units_of(folder):
    """Units by (day, genre), and the days with sales."""
    con = duck_for(folder)
    rows = con.execute(
        "SELECT CAST(sale_date AS DATE), genre_name, count(*) FROM sale JOIN release_genres USING (release_id) "
        "JOIN genres USING (genre_id) WHERE sale_date IS NOT NULL GROUP BY ALL"
    ).fetchall()
    days = con.execute("SELECT DISTINCT CAST(sale_date AS DATE) FROM sale WHERE sale_date IS NOT NULL").fetchall()
    return Counter({(day, genre): n for day, genre, n in rows}), sorted(day for (day,) in days)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_is_the_weighted_mean_of_earlier_days(spark, scale):
    folder = tables_dir(scale)
    units, days = units_of(folder)
    want = {}
    for day in [days[-1] + n * DAY for n in range(-6, 2)]:
        weights = {d: 0.5 ** ((day - d).days / HALF_LIFE) for d in days if d < day}
        for genre in {g for d, g in units if d < day}:
            mean = sum(w * units[d, genre] for d, w in weights.items()) / sum(weights.values())
            want[day, genre] = (pytest.approx(mean), units[day, genre] if day <= days[-1] else None)
    rows = analytics.genre_forecast_job(spark, folder).collect()
    assert len(rows) == len(want)
    assert {(r.forecast_day, r.genre_name): (r.forecast_units, r.actual_units) for r in rows} == want
    past = [r for r in rows if r.actual_units is not None]
    repeated = sum(abs(units[r.forecast_day - 7 * DAY, r.genre_name] - r.actual_units) for r in past)
    assert sum(abs(r.forecast_units - r.actual_units) for r in past) <= 0.8 * repeated


def test_forecast_ignores_later_sales(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    units = release_units(t.sale).checkpoint()
    last = units.selectExpr("max(sale_day)").first()[0]

    def forecasts(changed):
        rows = genre_forecast(changed, t.release_genres, t.genres).collect()
        return {(r.forecast_day, r.genre_name): r.forecast_units for r in rows if r.forecast_day <= last}

    changed = units.selectExpr("sale_day", "release_id", f"if(sale_day = date'{last}', 1000 * units, units) AS units")
    assert forecasts(units) == pytest.approx(forecasts(changed))
    assert genre_forecast(units.limit(0), t.release_genres, t.genres).count() == 0
