"""Snapshots and rejects that jobs write are read back and compared with the change."""

import pytest
from pyspark.sql import functions as F

from salestrends.plans import subscriptions, warehouse
from salestrends.sources.bucketed import BucketedTable, bucket_of
from salestrends.sources.tables import Tables
from tests.conftest import rows_of, tables_dir


def stored(spark, store, name):
    return BucketedTable(spark, f"{store}/{name}", "subscriber_id")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replaced_genres_are_in_the_new_snapshot(spark, tmp_path, scale):
    t, store = Tables(spark, tables_dir(scale)), str(tmp_path)
    pairs = subscriptions.replace_subscriber_genres_job(spark, tables_dir(scale), store)
    table = stored(spark, store, "subscriber_genre")
    new, old = (set(rows_of(table.read(version, t.subscriber_genres))) for version in (1, 0))
    replaced = {r.subscriber_id for r in pairs.collect()}
    assert old == set(rows_of(t.subscriber_genres))
    assert {x for x in new if x[0] in replaced} == set(rows_of(pairs)) and replaced
    # Whoever has other pairs than before chose them, or chose none.
    assert {x[0] for x in new - old} <= replaced and not {x[0] for x in old - new} - replaced & {x[0] for x in new}


def test_unsubscribed_are_gone_from_both_snapshots(spark, tmp_path):
    folder, store = tables_dir("sf0.01"), str(tmp_path)
    t = Tables(spark, folder)
    removed = {r.subscriber_id: r.removed_genres for r in subscriptions.unsubscribe_job(spark, folder, store).collect()}
    for name, rows in (("subscriber", t.subscribers), ("subscriber_genre", t.subscriber_genres)):
        kept = rows.where(~F.col("subscriber_id").isin(list(removed)))
        assert rows_of(stored(spark, store, name).read(1, rows)) == rows_of(kept)
    assert removed and rows_of(t.subscribers) != rows_of(stored(spark, store, "subscriber").read(1, t.subscribers))


def test_only_changed_buckets_are_rewritten(spark, tmp_path):
    rows = spark.range(1000).select(F.col("id").alias("k"), F.lit("a").alias("v"))
    table = BucketedTable(spark, str(tmp_path / "t"), "k")
    table.create(rows)
    keys = spark.createDataFrame([(5,), (77,)], "k bigint")
    table.change(0, rows, keys, lambda own: own.withColumn("v", F.when(F.col("k").isin(5, 77), F.lit("b")).otherwise(F.col("v"))))
    before, after = table.places(0), table.places(1)
    buckets = {r.b for r in keys.select(bucket_of("k").alias("b")).collect()}
    assert {b for b in before if before[b] != after[b]} == buckets
    assert {r.k for r in table.read(1, rows).where("v = 'b'").collect()} == {5, 77} and table.read(1, rows).count() == 1000
    assert table.read(0, rows).where("v = 'b'").count() == 0
    table.change(1, rows, keys.limit(0), lambda own: own.limit(0))
    assert table.places(2) == after


def test_violations_are_written_as_rejects(spark, tmp_path):
    path = str(tmp_path / "rejects")
    found = warehouse.constraint_violations_job(spark, tables_dir("odd"), path)
    assert rows_of(spark.read.parquet(path)) == rows_of(found) and found.count() > 0
