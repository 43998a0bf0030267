"""Column rules on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salestrends.functions import dates, html, text
from salestrends.functions.money import cents
from salestrends.operators import feed


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def python_title(tag: str) -> str:
    return "".join(m[0].upper() + m[1:].lower() if m[0].isalpha() else m for m in re.findall(r"[^\W\d_]+|[\W\d_]+", tag))


def test_genre_title_case_runs(spark):
    tags = ["hip-hop/rap", "r&b", "80s", "children's music", "ROCK", "rock", "\n  indie rock\n", "musique concrète", "", "k-pop"]
    rows = one_col(spark, tags).select("v", text.genre_title_case(F.col("v")).alias("t")).collect()
    got = {r.v: r.t for r in rows}
    assert got["hip-hop/rap"] == "Hip-Hop/Rap"
    assert got["r&b"] == "R&B"
    assert got["80s"] == "80S"
    assert got["children's music"] == "Children'S Music"
    assert got["ROCK"] == got["rock"] == "Rock"
    assert got["\n  indie rock\n"] == "\n  Indie Rock\n"
    assert got[""] == ""
    for tag in tags:
        assert got[tag] == python_title(tag)


def test_genre_title_case_is_idempotent(spark):
    df = one_col(spark, ["hip-hop/rap", "ß-x", "élan vital", "80s"]).select(text.genre_title_case(F.col("v")).alias("t"))
    once = [r.t for r in df.collect()]
    twice = [r.t for r in df.select(text.genre_title_case(F.col("t")).alias("t")).collect()]
    assert once == twice


def test_normalize_url(spark):
    rows = one_col(spark, ["http://shop.test/a?b=1", "//label.shop.test/album/x", "https://a.b/c", "HTTP://x"]).select(
        text.normalize_url(F.col("v")).alias("u")
    ).collect()
    assert [r.u for r in rows] == [
        "http://shop.test/a?b=1", "https://label.shop.test/album/x", "https://a.b/c", "https:HTTP://x"
    ]


def test_email_rules(spark):
    # Made-up addresses for the two rules.
    cases = {
        "a%b@c.com": (False, True),
        "a@b.c": (True, False),
        "good.name+tag@mail.example": (True, True),
        " padded@mail.example": (False, False),
        "UPPER@MAIL.EXAMPLE": (True, True),
        "line@mail.example\n": (False, False),
    }
    rows = one_col(spark, list(cases)).select(
        "v", text.email_form_ok(F.col("v")).alias("f"), text.email_table_ok(F.col("v")).alias("t")
    ).collect()
    for r in rows:
        assert (r.f, r.t) == cases[r.v], r.v


def test_epoch_and_dmy(spark):
    rows = one_col(spark, ["951782400", "soon", "1.5", None, "-86400", "1749945600000000", "9" * 30]).select(
        "v", dates.epoch_text_to_dmy(F.col("v")).alias("d")
    ).collect()
    assert {r.v: r.d for r in rows} == {
        "951782400": "29-02-2000",
        "soon": None,
        "1.5": None,
        None: None,
        "-86400": "31-12-1969",
        "1749945600000000": None,
        "9" * 30: None,
    }
    rows = one_col(spark, ["29-02-2024", "29-02-2023", "7-8-1999", "7/8/1999", "00-05-2024", "05-00-2024", "", "07-08-1999 "]).select(
        "v", dates.parse_dmy(F.col("v")).alias("d")
    ).collect()
    got = {r.v: r.d for r in rows}
    assert got["29-02-2024"] == dt.date(2024, 2, 29)
    assert got["7-8-1999"] == dt.date(1999, 8, 7)
    for bad in ("29-02-2023", "7/8/1999", "00-05-2024", "05-00-2024", "", "07-08-1999 "):
        assert got[bad] is None


def test_written_dates(spark):
    rows = one_col(spark, ["1 October 2021", "31 February 2021", "1 Oct 2021", "9 JUNE 2019", "15  March 2024"]).select(
        "v", dates.parse_written_date(F.col("v")).alias("d")
    ).collect()
    assert {r.v: r.d for r in rows} == {
        "1 October 2021": dt.date(2021, 10, 1),
        "31 February 2021": None,
        "1 Oct 2021": None,
        "9 JUNE 2019": dt.date(2019, 6, 9),
        "15  March 2024": dt.date(2024, 3, 15),
    }


def test_html_fields(spark):
    # Made-up page markup covering quoting, attribute order, decoys and comments.
    page = (
        '<meta content="X by Y, released 1 October 2021. 3 track album" name="description">'
        '<meta name="description" content="second, released 2 May 2020">'
        "<!-- <a class=\"tag\">hidden</a> track id 7 --><!-- album id 42 -->"
        '<a class="tag" href="/t/rock">Rock</a><a href=\'/x\' class=\'big tag\'>\n  r&amp;b\n</a>'
        '<a class="tagline">decoy</a><a class="tags">decoy2</a><script>var a = "<a class=\\"tag\\">js</a>";</script>'
        "<a class=\"tag\"><span>80s</span> &#39;x&#39;</a> album id 99"
    )
    row = one_col(spark, [page]).select(
        html.tag_texts(F.col("v")).alias("tags"),
        dates.parse_written_date(dates.released_text(html.meta_description(F.col("v")))).alias("d"),
        *html.comment_item_id(F.col("v")),
    ).first()
    assert row.tags == ["Rock", "\n  r&b\n", "80s 'x'"]
    assert row.d == dt.date(2021, 10, 1)
    assert tuple(row)[2:] == (42, "album")


def test_html_decoys(spark):
    # Made-up markup: comment openers in scripts, scripts in comments, ">" in attributes.
    page = (
        "<script>var open = '<!--';</script> album id 1 <a title='a > b' class=\"tag\">one</a>"
        "<!-- <script> track id 5 --><a class='tag'>two</a><a title=\" class='tag'\" href='x'>no</a>"
        "<meta name='description' data-x='y' content='5 > 4, released 3 March 2022'>"
        "<script>/* <!-- album id 8 --> */</script>"
    )
    row = one_col(spark, [page]).select(
        html.tag_texts(F.col("v")).alias("tags"),
        html.meta_description(F.col("v")).alias("description"),
        *html.comment_item_id(F.col("v")),
    ).first()
    assert tuple(row) == (["one", "two"], "5 > 4, released 3 March 2022", 5, "track")


def test_prices_out_of_range_are_null(spark):
    rows = one_col(spark, [1e30, float("inf"), float("nan"), -1e30], "v double").select(cents("v").alias("c")).collect()
    assert [r.c for r in rows] == [None] * 4


def test_cents_round_half_up(spark):
    rows = one_col(spark, [2.675, 0.125, 1.005, 3.14159, 0.0], "v double").select(cents("v").alias("c")).collect()
    assert [str(r.c) for r in rows] == ["2.68", "0.13", "1.01", "3.14", "0.00"]


def test_release_type_decode_and_backfill(spark):
    df = spark.createDataFrame(
        [("a", "Name", None), ("a", "Name", ""), ("a", "Name", "None"), ("a", "Name", "  "), ("t", "Song", None), ("p", "X", None)],
        "release_type string, release_name string, album_title string",
    )
    rows = feed.album_title_backfill(df).select(
        "album_title", feed.release_type_decode(F.col("release_type")).alias("decoded")
    ).collect()
    assert [r.album_title for r in rows] == ["Name", "Name", "Name", "  ", None, None]
    assert [r.decoded for r in rows] == ["album"] * 4 + ["track", None]


def test_feed_payload_verdicts(spark):
    from salestrends.sources.feed import feed_scan, parse_feed

    # Made-up payloads, deliberately broken, one per verdict.
    rows = [
        ("null", None),
        ("blank", " \n\t"),
        ("truncated", '{"feed_data": {"start_date": 1751097600, "events": [{"utc_da'),
        ("array", "[1, 2]"),
        ("no_feed_data", '{"other": 1}'),
        ("empty_events", '{"feed_data": {"start_date": 1751097600, "end_date": 1751098200, "events": []}}'),
        ("ok", '{"feed_data": {"start_date": 1751097600, "events": [{"utc_date": 1751097601.5, "items": []}]}}'),
    ]
    df = spark.createDataFrame([(f, dt.datetime(2025, 6, 28), p) for f, p in rows], "file_name string, landed_at timestamp, payload string")
    got = {r.file_name: (r.status, r.reason, r.n_events, r.start_date) for r in feed_scan(parse_feed(df)).collect()}
    start = dt.datetime(2025, 6, 28, 8, 0)
    assert got == {
        "null": ("rejected", "null", 0, None),
        "blank": ("rejected", "empty", 0, None),
        "truncated": ("rejected", "corrupt", 0, None),
        "array": ("rejected", "no_events", 0, None),
        "no_feed_data": ("rejected", "no_events", 0, None),
        "empty_events": ("rejected", "no_events", 0, start),
        "ok": ("ok", None, 1, start),
    }
