"""Physical plans: no Python in the hot path, filters and partitions pruned,
top-k planned as group limits, results independent of partitioning."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from salestrends.operators import aggregates, leaderboards
from salestrends.plans import analytics, feed
from salestrends.sources.tables import Tables
from tests.conftest import rows_of, tables_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    """The text of ``explain("formatted")``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_period_bounds_reach_the_scan(spark):
    df = analytics.top_countries_range_job(spark, tables_dir("sf0.001"))
    text = formatted_plan(df)
    assert "GreaterThanOrEqual(sale_date" in text and "LessThan(sale_date" in text
    assert "ReadSchema: struct<sale_price:double,sale_date:timestamp,country_id:bigint>" in text


def test_daily_top_k_is_a_group_limit(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    df = leaderboards.top_genres_day(t.sale, t.release_genres, t.genres)
    df.collect()
    assert "WindowGroupLimit" in plan_of(df)


@pytest.mark.parametrize("parts", [1, 7, 23])
def test_results_do_not_depend_on_partitioning(spark, parts):
    t = Tables(spark, tables_dir("sf0.01"))
    sale = t.sale.repartition(parts)
    totals = aggregates.daily_totals(aggregates.day_facts(sale))
    board = leaderboards.top_artists_day(sale, t.releases, t.artists)
    base_totals = aggregates.daily_totals(aggregates.day_facts(t.sale))
    base_board = leaderboards.top_artists_day(t.sale, t.releases, t.artists)
    assert rows_of(totals) == rows_of(base_totals)
    assert rows_of(board) == rows_of(base_board)
    assert sale.agg(F.count(F.lit(1))).first()[0] == t.sale.count()
