"""Subscriber jobs: lookups over the subscriber tables and applying requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestrends.operators import subscriptions as subs
from salestrends.session import new_run_dir, use_utc
from salestrends.sources import versioned
from salestrends.sources.bucketed import BucketedTable
from salestrends.sources.tables import Tables


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def validate_emails_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subs.validate_emails(_tables(spark, tables_dir).subscription_requests)


def classify_signups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return subs.classify_signups(t.subscription_requests, t.subscribers)


def opted_in_subscribers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subs.opted_in_subscribers(_tables(spark, tables_dir).subscribers)


def genre_subscribers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return subs.genre_subscribers(t.subscribers, t.subscriber_genres, t.genres)


def subscribed_genres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return subs.subscribed_genres(t.subscriber_genres, t.genres)


def subscriber_preferences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return subs.subscriber_preferences(t.subscribers, t.subscriber_genres, t.genres)


def resolve_genre_choices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return subs.resolve_genre_choices(t.subscription_requests, t.genres)


def request_outcomes(t: Tables) -> DataFrame:
    checked = subs.checked_requests(t.subscription_requests, t.genres)
    final = subs.final_requests(subs.valid_requests(checked))
    return subs.outcomes(final, t.subscribers, t.subscriber_genres)


def add_subscribers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return subs.added_subscribers(request_outcomes(t), t.genres)


def update_subscribers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subs.updated_subscribers(request_outcomes(_tables(spark, tables_dir)))


def stored_table(spark: SparkSession, rows: DataFrame, store: str, name: str) -> BucketedTable:
    """``rows`` as the first version of a table in ``store``, in buckets by subscriber."""
    table = BucketedTable(spark, f"{store}/{name}", "subscriber_id")
    table.create(rows)
    return table


def replace_subscriber_genres_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The new genre pairs; version 1 of ``subscriber_genre`` in ``store`` holds them instead of the old ones."""
    t = _tables(spark, tables_dir)
    outcome = request_outcomes(t).checkpoint()
    pairs, chosen = subs.replaced_genre_pairs(outcome), subs.with_replaced_genres(outcome).select("subscriber_id")
    table = stored_table(spark, t.subscriber_genres, store or new_run_dir(spark, "subscriber_genres"), "subscriber_genre")
    table.change(
        0, t.subscriber_genres, chosen, lambda rows: rows.join(chosen, "subscriber_id", "left_anti").unionByName(pairs)
    )
    return pairs


def unsubscribe_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Removed subscribers; version 1 of both subscriber tables in ``store`` is without them."""
    t = _tables(spark, tables_dir)
    removed = subs.unsubscribed(request_outcomes(t), t.subscriber_genres).checkpoint()
    store = store or new_run_dir(spark, "unsubscribe")
    for name, rows in (("subscriber_genre", t.subscriber_genres), ("subscriber", t.subscribers)):
        stored_table(spark, rows, store, name).change(
            0, rows, removed, lambda own: own.join(removed, "subscriber_id", "left_anti")
        )
    return removed


def apply_subscription_requests(
    spark: SparkSession,
    requests: DataFrame,
    subscribers: DataFrame,
    subscriber_genres: DataFrame,
    genres: DataFrame,
    store: str,
    version: int,
    applied: DataFrame | None = None,
) -> DataFrame:
    """Apply a request batch and write version ``version`` of the subscriber tables.

    ``applied`` lists the ``seq`` of requests an earlier version already
    applied; they are skipped, so a rerun of the same batch changes nothing.
    Invalid requests are written to ``rejects`` with their reason.
    """
    if applied is not None:
        requests = requests.join(applied.select("seq"), "seq", "left_anti")
    checked = subs.checked_requests(requests, genres)
    outcome = subs.outcomes(subs.final_requests(subs.valid_requests(checked)), subscribers, subscriber_genres)
    new_subscribers, new_pairs = subs.apply_requests(outcome, subscribers, subscriber_genres)
    log = checked.select("seq") if applied is None else applied.select("seq").unionByName(checked.select("seq"))
    versioned.write_version(
        {
            "subscriber": new_subscribers,
            "subscriber_genre": new_pairs,
            "applied": log,
            "rejects": subs.request_rejects(checked),
        },
        store,
        version,
    )
    return subscriber_state(spark, store, version, genres)


def apply_next_version(spark: SparkSession, requests: DataFrame, genres: DataFrame, store: str, version: int) -> DataFrame:
    """Apply ``requests`` to version ``version`` of ``store``, writing ``version + 1``."""
    def read(name: str) -> DataFrame:
        return versioned.read_version(spark, store, version, name)

    return apply_subscription_requests(
        spark,
        requests,
        read("subscriber").drop("is_new"),
        read("subscriber_genre"),
        genres,
        store,
        version + 1,
        applied=read("applied"),
    )


def subscriber_state(spark: SparkSession, store: str, version: int, genres: DataFrame) -> DataFrame:
    """The subscriber table of a version with followed genre names."""
    subscriber = versioned.read_version(spark, store, version, "subscriber")
    pairs = versioned.read_version(spark, store, version, "subscriber_genre")
    names = subs.followed_genre_names(pairs, genres)
    return subscriber.join(names, "subscriber_id", "left").select(
        "subscriber_email",
        "subscriber_id",
        "subscribe_alert",
        "subscribe_report",
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        "is_new",
    )


def apply_subscription_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    store = new_run_dir(spark, "subscribers")
    return apply_subscription_requests(spark, t.subscription_requests, t.subscribers, t.subscriber_genres, t.genres, store, 1)
