"""Values along the ingest, from the raw payloads to loaded sales, against plain Python."""

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

import pytest

from salestrends.plans import feed
from salestrends.sources.tables import Tables
from tests.conftest import duck_for, tables_dir
from tests.test_load import title

EPOCH = dt.datetime(1970, 1, 1)
TYPES = {"a": "album", "t": "track"}
TYPE_IDS = {"album": 1, "track": 2}


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.001")


@pytest.fixture(scope="module")
def projected(spark, folder):
    """Sale records by (file, event position), read with Python's JSON parser."""
    found = {}
    for file in Tables(spark, folder).feed_snapshots.collect():
        try:
            events = json.loads(file.payload or "null", parse_float=Decimal)["feed_data"]["events"] or []
        except (ValueError, TypeError, KeyError):
            continue
        for n, event in enumerate(events):
            first = (event.get("items") or [{}])[0]
            if first.get("item_type") in TYPES:
                fields = ("item_type", "item_description", "album_title", "artist_name", "country", "amount_paid_usd", "url")
                sold = EPOCH + dt.timedelta(microseconds=int(Decimal(event["utc_date"]) * 1000000))
                found[file.file_name, n] = (*[first.get(f) for f in fields], sold)
    return found


@pytest.fixture(scope="module")
def enriched(spark, folder, projected):
    """The page address, genres and release date of each sale record."""
    dates = {r.url: r.release_date for r in feed.page_release_date_job(spark, folder).collect()}
    genres = {r.url: r.genres for r in feed.drop_location_tags_job(spark, folder).collect()}
    urls = {key: "https:" + r[6] if (r[6] or "").startswith("//") else r[6] for key, r in projected.items()}
    return {key: (url, genres.get(url, []), dates.get(url)) for key, url in urls.items()}


@pytest.fixture(scope="module")
def clean(projected, enriched):
    """Type, name, album title, artist, country, price, genres, release date and time of each dated sale."""
    found = {}
    for key, (kind, name, album, artist, country, price, _, sold) in projected.items():
        _, genres, released = enriched[key]
        if released:
            album = name if kind == "a" and album in (None, "", "None") else album
            price = None if price is None else Decimal(price).quantize(Decimal("0.01"), ROUND_HALF_UP)
            found[key] = (TYPES[kind], name, album, artist, country, price, genres, released, sold)
    return found


@pytest.fixture(scope="module")
def known(folder):
    """The lowest ID of each country, artist, genre and release of the given tables."""
    con = duck_for(folder)

    def lowest(sql):
        return {row[:-1] if len(row) > 2 else row[0]: row[-1] for row in con.execute(sql).fetchall()}

    return {
        "country": lowest("SELECT country_name, min(country_id) FROM countries GROUP BY ALL"),
        "artist": lowest("SELECT artist_name, min(artist_id) FROM artists GROUP BY ALL"),
        "genre": lowest("SELECT genre_name, min(genre_id) FROM genres GROUP BY ALL"),
        "release": lowest("SELECT release_name, release_date, artist_id, type_id, min(release_id) FROM releases GROUP BY ALL"),
        "pairs": set(con.execute("SELECT release_id, genre_id FROM release_genres").fetchall()),
        "rows": {
            name: con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
            for name, table in (("country", "countries"), ("artist", "artists"), ("genre", "genres"), ("release", "releases"),
                                ("release_genre", "release_genres"), ("sale", "sale"))
        },
    }


def release_id(known, sale):
    kind, name, _, artist, _, _, _, released, _ = sale
    return known["release"].get((name, released, known["artist"].get(artist), TYPE_IDS[kind]))


def loadable(clean):
    return {key: s for key, s in clean.items() if None not in (s[1], s[3], s[5])}


def new_pairs(known, clean):
    """Release and genre names of the pairs that the given tables lack."""
    pairs = set()
    for sale in clean.values():
        for genre in {title(tag) for tag in sale[6]}:
            if sale[1] and sale[3] and (release_id(known, sale), known["genre"].get(genre)) not in known["pairs"]:
                pairs.add((sale[1], sale[7], sale[3], sale[0], genre))
    return pairs


def test_sale_records(spark, folder, projected):
    rows = feed.sale_projection_job(spark, folder).collect()
    names = ("release_type", "release_name", "album_title", "artist_name", "country", "amount_paid_usd", "url", "sale_date")
    found = {(r.file_name, r.event_index): tuple(r[n] for n in names) for r in rows}
    assert len(rows) == len(found) and found.keys() == projected.keys()
    for key, want in projected.items():
        assert found[key][:5] + found[key][6:] == want[:5] + want[6:]
        assert found[key][5] == want[5] or float(found[key][5]) == pytest.approx(float(want[5]))


def test_sales_take_genres_and_date_from_their_page(spark, folder, enriched):
    rows = feed.page_enrichment_job(spark, folder).collect()
    assert len(rows) == len(enriched)
    assert {(r.file_name, r.event_index): (r.full_url, r.genres, r.release_date) for r in rows} == enriched


def test_clean_sales(spark, folder, clean):
    rows = feed.clean_sales_job(spark, folder).collect()
    assert len(rows) == len(clean) and clean
    for r in rows:
        own = (r.release_type, r.release_name, r.album_title, r.artist_name, r.country, r.amount_paid_usd, r.genres, r.release_date, r.sale_date)
        assert own == clean[r.file_name, r.event_index]
        assert (r.sale_year, r.sale_month) == (r.sale_date.year, r.sale_date.month)
