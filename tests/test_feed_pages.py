"""Feed and page jobs against straightforward Python readings of the same rows."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal
from html.parser import HTMLParser

import pandas as pd
import pytest

from salestrends.functions.money import cents
from salestrends.operators.feed import feed_first_item
from salestrends.plans import feed as jobs
from salestrends.sources.feed import ok_files, parse_feed
from tests.conftest import tables_dir

SCALES = ["sf0.01", "odd"]


def snapshots(folder):
    return pd.read_parquet(f"{folder}/feed_snapshots.parquet")


def classify(payload):
    if payload is None:
        return "rejected", "null", None
    if payload.strip() == "":
        return "rejected", "empty", None
    try:
        doc = json.loads(payload, parse_float=Decimal)
    except ValueError:
        return "rejected", "corrupt", None
    if not isinstance(doc, dict) or not isinstance(doc.get("feed_data"), dict):
        return "rejected", "no_events", None
    events = doc["feed_data"].get("events")
    if not events:
        return "rejected", "no_events", doc
    return "ok", None, doc


def utc(seconds) -> dt.datetime:
    micros = int((Decimal(str(seconds)) * 1_000_000).to_integral_value())
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


@pytest.mark.parametrize("scale", SCALES)
def test_feed_scan(spark, scale):
    folder = tables_dir(scale)
    want = {}
    for r in snapshots(folder).itertuples():
        status, reason, doc = classify(r.payload)
        n = len(doc["feed_data"]["events"]) if status == "ok" else 0
        want[r.file_name] = (status, reason, n)
    got = {r.file_name: (r.status, r.reason, r.n_events) for r in jobs.feed_scan_job(spark, folder).collect()}
    assert got == want


def test_odd_payloads_keep_the_other_files(spark):
    # Made-up payloads: one deliberate fault each.
    event = '{"utc_date": 1.5, "items": [{"item_type": "a", "url": "u", "amount_paid_usd": %s}]}'
    good = '{"feed_data": {"start_date": %s, "events": [' + event + "]}}"
    payloads = {
        "good": good % (1749945600, 2.5),
        "price_text": good % (1749945600, '"dear"'),
        "huge_price": good % (1749945600, "1e30"),
        "microseconds": good % (1749945600000000, 2.5),
        "trailing": good % (1749945600, 2.5) + " and more",
        "single_quotes": (good % (1749945600, 2.5)).replace('"', "'"),
        "array": "[1, 2]",
        "cut": '{"feed_data": {',
    }
    rows = [(name, dt.datetime(2025, 6, 15), payload) for name, payload in payloads.items()]
    parsed = parse_feed(spark.createDataFrame(rows, "file_name string, landed_at timestamp, payload string"))
    got = {r.file_name: r for r in parsed.collect()}
    assert {name: r.reason for name, r in got.items()} == {
        "good": None,
        "price_text": None,
        "huge_price": None,
        "microseconds": None,
        "trailing": "corrupt",
        "single_quotes": "corrupt",
        "array": "no_events",
        "cut": "corrupt",
    }
    assert got["microseconds"].start_date is None and got["good"].start_date is not None
    assert got["price_text"].start_text == "1749945600"
    sold = feed_first_item(ok_files(parsed)).select("file_name", "url", cents("amount_paid_usd").alias("price")).collect()
    prices = {r.file_name: r.price for r in sold if r.url == "u"}
    assert prices == {"good": Decimal("2.50"), "price_text": None, "huge_price": None, "microseconds": Decimal("2.50")}


@pytest.mark.parametrize("scale", SCALES)
def test_feed_items(spark, scale):
    folder = tables_dir(scale)
    first, every = set(), set()
    for r in snapshots(folder).itertuples():
        status, _, doc = classify(r.payload)
        if status != "ok":
            continue
        for e, event in enumerate(doc["feed_data"]["events"]):
            items = event.get("items") or []
            for i, item in enumerate(items):
                every.add((r.file_name, e, i, item.get("item_type"), item.get("url"), utc(item["utc_date"])))
            if items:
                it = items[0]
                price = it.get("amount_paid_usd")
                first.add((r.file_name, e, utc(event["utc_date"]), it.get("item_type"), it.get("artist_name"),
                           None if price is None else float(price)))
    got_first = {
        (r.file_name, r.event_index, r.utc_date, r.item_type, r.artist_name, r.amount_paid_usd)
        for r in jobs.feed_first_item_job(spark, folder).collect()
    }
    got_every = {
        (r.file_name, r.event_index, r.item_index, r.item_type, r.url, r.utc_date)
        for r in jobs.feed_all_items_job(spark, folder).collect()
    }
    assert got_first == first
    assert got_every == every


class TagReader(HTMLParser):
    """Text of <a> elements whose class has the token "tag"."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.current = [], None

    def handle_starttag(self, tag, attrs):
        if tag == "a" and "tag" in (dict(attrs).get("class") or "").split():
            self.current = []

    def handle_endtag(self, tag):
        if tag == "a" and self.current is not None:
            self.tags.append("".join(self.current))
            self.current = None

    def handle_data(self, data):
        if self.current is not None:
            self.current.append(data)


def python_tags(page: str) -> list[str]:
    reader = TagReader()
    reader.feed(page)
    reader.close()
    return reader.tags


def latest_pages(folder):
    pages = pd.read_parquet(f"{folder}/release_pages.parquet")
    ok = pages[pages.status == 200].sort_values("fetched_at")
    return ok.groupby("url").tail(1).set_index("url")


@pytest.mark.parametrize("scale", SCALES)
def test_page_tags_match_an_html_parser(spark, scale):
    folder = tables_dir(scale)
    pages = pd.read_parquet(f"{folder}/release_pages.parquet")
    want = sorted(
        (r.url, tuple(python_tags(r.html))) for r in pages.itertuples() if r.status == 200 and r.html is not None
    )
    got = sorted((r.url, tuple(r.tags)) for r in jobs.page_genre_tags_job(spark, folder).collect())
    assert got == want


def python_item_id(page):
    if page is None:
        return None, None
    comments = re.findall(r"<!--(.*?)-->", page, re.S)
    for kind in ("album", "track"):
        for c in comments:
            m = re.search(kind + r" id (\d+)", c)
            if m:
                return int(m.group(1)), kind
    return None, None


def python_release_date(page):
    if page is None:
        return None
    body = re.sub(r"<script\b.*?</script\s*>", "", re.sub(r"<!--.*?-->", "", page, flags=re.S), flags=re.S | re.I)
    for m in re.finditer(r"<meta\b[^>]*>", body, re.I):
        attrs = dict((k.lower(), v1 or v2) for k, v1, v2 in re.findall(r"(\w+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)')", m.group(0)))
        if attrs.get("name") == "description":
            content = (attrs.get("content") or "").replace("&#39;", "'").replace("&quot;", '"').replace("&amp;", "&")
            found = re.search(r"released\s(\d{1,2})\s+([^\W\d_]+)\s+(\d{4})", content)
            if not found:
                return None
            try:
                return dt.datetime.strptime(f"{found.group(1)} {found.group(2).title()} {found.group(3)}", "%d %B %Y").date()
            except ValueError:
                return None
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_latest_page_fields(spark, scale):
    folder = tables_dir(scale)
    latest = latest_pages(folder)
    ids = {r.url: (r.item_id, r.id_kind) for r in jobs.page_item_id_job(spark, folder).collect()}
    released = {r.url: r.release_date for r in jobs.page_release_date_job(spark, folder).collect()}
    assert set(ids) == set(latest.index) == set(released)
    for url, row in latest.iterrows():
        assert ids[url] == python_item_id(row.html), url
        assert released[url] == python_release_date(row.html), url


@pytest.mark.parametrize("scale", SCALES)
def test_location_tags_dropped(spark, scale):
    folder = tables_dir(scale)
    places = set(pd.read_parquet(f"{folder}/places.parquet").name)
    latest = latest_pages(folder)
    got = {r.url: (tuple(r.genres), r.removed) for r in jobs.drop_location_tags_job(spark, folder).collect()}
    for url, row in latest.iterrows():
        tags = python_tags(row.html) if row.html is not None else []
        kept = sorted(set(t for t in tags if t.lower() not in places))
        removed = sum(1 for t in tags if t.lower() in places)
        assert got[url] == (tuple(kept), removed), url


@pytest.mark.parametrize("scale", SCALES)
def test_clean_sales_drop_undated(spark, scale):
    folder = tables_dir(scale)
    clean = jobs.clean_sales_job(spark, folder)
    enriched = jobs.page_enrichment_job(spark, folder)
    dated = enriched.where("release_date IS NOT NULL").count()
    assert clean.count() == dated
    assert clean.where("release_date IS NULL OR release_type NOT IN ('album', 'track')").count() == 0
    assert enriched.count() == jobs.album_track_filter_job(spark, folder).count()


@pytest.mark.parametrize("scale", SCALES)
def test_freshest_items(spark, scale):
    folder = tables_dir(scale)
    latest = latest_pages(folder)
    ids = {url: python_item_id(row.html)[0] for url, row in latest.iterrows()}
    want = set()
    for r in snapshots(folder).itertuples():
        status, _, doc = classify(r.payload)
        if status != "ok":
            continue
        kept = []
        for e, event in enumerate(doc["feed_data"]["events"]):
            for i, item in enumerate(event.get("items") or []):
                url = item.get("url")
                if item.get("item_type") not in ("a", "t") or url is None:
                    continue
                full = url if url.startswith("http") else "https:" + url
                if ids.get(full) is not None:
                    kept.append((e, i, item.get("item_type"), item.get("item_description"), full, ids[full]))
        for pos, k in enumerate(kept[:3], start=1):
            want.add((r.file_name, pos, *k))
    got = {tuple(r) for r in jobs.freshest_items_job(spark, folder).collect()}
    assert got == want
    links = jobs.player_links_job(spark, folder).collect()
    assert len(links) == len(want)
    for link in links:
        kind = "album=" if "album=" in link.player_url else "track="
        assert link.player_url.startswith("https://player.tunes.example/EmbeddedPlayer/" + kind)
        assert link.player_url.endswith("/size=large/bgcol=ffffff/linkcol=0687f5/tracklist=false/artwork=small/transparent=true/")


@pytest.mark.parametrize("scale", SCALES)
def test_epoch_to_date_and_gazetteer(spark, scale):
    folder = tables_dir(scale)
    want = {}
    for r in snapshots(folder).itertuples():
        status, reason, doc = classify(r.payload)
        start = None if doc is None else doc["feed_data"].get("start_date")
        day = None
        if isinstance(start, int):
            day = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=start)).strftime("%d-%m-%Y")
        want[r.file_name] = (None if start is None else str(start), day)
    got = {r.file_name: (r.start_text, r.window_day) for r in jobs.epoch_to_date_job(spark, folder).collect()}
    assert got == want
    places = pd.read_parquet(f"{folder}/places.parquet").name.str.lower()
    countries = pd.read_parquet(f"{folder}/countries.parquet").country_name.str.lower()
    names = {r.name for r in jobs.location_gazetteer_job(spark, folder).collect()}
    assert names == set(places.dropna()) | set(countries.dropna())
