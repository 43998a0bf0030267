"""Hand-built warehouse with boundary rows: midnight and on-the-hour sales,
an empty day, ties, a title shared by two artists, compilations, an untagged
release, a zero price, a null country and a zero growth baseline.

All names and rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pandas as pd
import pytest
from salestrends.plans import analytics

T0 = dt.datetime(2025, 6, 1)


def ts(days=0, hours=0, minutes=0, micros=0):
    return T0 + dt.timedelta(days=days, hours=hours, minutes=minutes, microseconds=micros)


SALES = [
    # sale_id, price, time, country, release
    (1, 1.005, ts(), 1, 10),                 # midnight, rounds half-up to 1.01
    (2, 1.01, ts(hours=5), 2, 11),           # same title, other artist
    (3, 2.00, ts(hours=6), 1, 12),           # track of "Amy" (second id)
    (4, 2.00, ts(hours=7), 1, 14),           # untagged track of "Zed"
    (5, 0.0, ts(hours=8), None, 13),         # zero price, compilation, null country
    (6, 3.00, ts(hours=12), 1, 10),          # exactly as_of - 48h for as_of day 3 12:00
    # day 2 has no sales
    (7, 5.00, ts(days=2, hours=11), 2, 11),  # exactly as_of - 1h
    (8, 5.00, ts(days=2, hours=12), 2, 12),  # exactly as_of
    (9, 4.50, ts(days=2, hours=11, minutes=30), 1, 15),  # release of an unknown type
    (10, 5.00, ts(days=2, hours=12), 2, 12),  # same instant again (a replay)
]


@pytest.fixture(scope="module")
def folder():
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frames = {
        "countries": pd.DataFrame({"country_id": [1, 2], "country_name": ["Aland", "Bria"]}),
        "artists": pd.DataFrame(
            {"artist_id": [1, 2, 3, 4, 5], "artist_name": ["Various Artists", "Various", "Zed", "Amy", "Amy"]}
        ),
        "genres": pd.DataFrame({"genre_id": [1, 2], "genre_name": ["Rock", "Pop"]}),
        "releases": pd.DataFrame(
            {
                "release_id": [10, 11, 12, 13, 14, 15],
                "release_name": ["Same Title", "Same Title", "Track X", "Comp", "Untagged", "Odd"],
                "release_date": [dt.date(2020, 1, 1)] * 6,
                "artist_id": [3, 4, 5, 1, 3, 3],
                "type_id": [1, 1, 2, 1, 2, 3],
            }
        ),
        "release_genres": pd.DataFrame({"release_id": [10, 11, 11, 12, 13, 15], "genre_id": [1, 1, 2, 2, 1, 2]}),
        "sale": pd.DataFrame(SALES, columns=["sale_id", "sale_price", "sale_date", "country_id", "release_id"]).astype(
            {"country_id": "Int64"}
        ),
        "subscribers": pd.DataFrame(
            {"subscriber_id": [1, 2], "subscriber_email": ["one@mail.example", "two@mail.example"],
             "subscribe_alert": [True, None], "subscribe_report": [None, True]}
        ),
        "subscriber_genres": pd.DataFrame({"subscriber_id": [2], "genre_id": [2]}),
    }
    frames["sale"]["sale_date"] = pd.to_datetime(frames["sale"]["sale_date"]).dt.tz_localize("UTC")
    for name, df in frames.items():
        df.to_parquet(f"{path}/{name}.parquet", index=False, coerce_timestamps="us")
    return path


def test_daily_totals_include_the_empty_day(spark, folder):
    rows = {r.sale_day: (r.transactions, r.revenue) for r in analytics.daily_totals_job(spark, folder).collect()}
    assert rows[dt.date(2025, 6, 2)] == (0, Decimal("0.00"))
    assert rows[dt.date(2025, 6, 1)] == (6, Decimal("9.02"))
    assert rows[dt.date(2025, 6, 3)] == (4, Decimal("19.50"))


def test_ties_break_by_name_and_titles_merge(spark, folder):
    artists = [(r.rank, r.name, r.revenue) for r in analytics.top_artists_day_job(spark, folder).collect() if r.sale_day == dt.date(2025, 6, 1)]
    # Amy: 1.01 + 2.00 over two artist ids; Zed: 1.01 + 2.00 + 3.00.  Compilations never rank.
    assert sorted(artists) == [(1, "Zed", Decimal("6.01")), (2, "Amy", Decimal("3.01"))]
    albums = [(r.name, r.revenue) for r in analytics.top_album_day_job(spark, folder).collect() if r.sale_day == dt.date(2025, 6, 1)]
    assert albums == [("Same Title", Decimal("5.02"))]
    tracks = [(r.name, r.revenue) for r in analytics.top_track_day_job(spark, folder).collect() if r.sale_day == dt.date(2025, 6, 1)]
    assert tracks == [("Track X", Decimal("2.00"))]  # tie with "Untagged" broken by name
