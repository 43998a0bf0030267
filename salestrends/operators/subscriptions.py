"""Subscribers: address rules, lookups and applying a batch of requests.

A request is ``(seq, email, action, alerts, reports, genres)``.  Per e-mail
the valid requests apply in ``seq`` order: ``delete`` removes the subscriber
and its genres, ``save`` creates or updates it; a null field leaves the
value alone and an empty genre list clears the genres.

The final state of every e-mail is computed with one grouped aggregate, not
by replaying requests one by one: for each field, the latest event among
"a delete" and "a save that sets this field" decides it.  These are
``max_by`` aggregates, which combine map-side, so an address with very many
requests is folded before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestrends.functions.text import email_form_ok, email_table_ok
from salestrends.operators.keys import assign_ids

ACTIONS = ("save", "delete")


def validate_emails(requests: DataFrame) -> DataFrame:
    email = F.col("email")
    return (
        requests.select("email")
        .where(email.isNotNull())
        .distinct()
        .select("email", email_form_ok(email).alias("form_ok"), email_table_ok(email).alias("table_ok"))
        .withColumn("valid", F.col("form_ok") & F.col("table_ok"))
    )


def classify_signups(requests: DataFrame, subscribers: DataFrame) -> DataFrame:
    emails = requests.select("email").where(F.col("email").isNotNull()).distinct()
    known = subscribers.select(F.col("subscriber_email").alias("email"), "subscriber_id")
    return emails.join(known, "email", "left").select(
        "email", "subscriber_id", F.col("subscriber_id").isNull().alias("is_new")
    )


def opted_in_subscribers(subscribers: DataFrame) -> DataFrame:
    alert = subscribers.where(F.coalesce("subscribe_alert", F.lit(False))).select(
        F.lit("alert").alias("kind"), "subscriber_email"
    )
    report = subscribers.where(F.coalesce("subscribe_report", F.lit(False))).select(
        F.lit("report").alias("kind"), "subscriber_email"
    )
    return alert.unionByName(report)


def genre_subscribers(subscribers: DataFrame, subscriber_genres: DataFrame, genres: DataFrame) -> DataFrame:
    return (
        subscriber_genres.select("subscriber_id", "genre_id")
        .join(subscribers.select("subscriber_id", "subscriber_email"), "subscriber_id")
        .join(genres.select("genre_id", "genre_name"), "genre_id")
        .select("genre_name", "subscriber_email")
    )


def subscribed_genres(subscriber_genres: DataFrame, genres: DataFrame) -> DataFrame:
    followers = subscriber_genres.groupBy("genre_id").agg(F.count_distinct("subscriber_id").alias("followers"))
    return genres.select("genre_id", "genre_name").join(followers, "genre_id")


def followed_genre_names(subscriber_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """``(subscriber_id, genres)``: sorted names of followed genres that resolve."""
    return (
        subscriber_genres.select("subscriber_id", "genre_id")
        .join(genres.select("genre_id", "genre_name"), "genre_id")
        .groupBy("subscriber_id")
        .agg(F.array_sort(F.collect_list("genre_name")).alias("genres"))
    )


def _no_genres() -> Column:
    return F.array().cast("array<string>")


def subscriber_preferences(subscribers: DataFrame, subscriber_genres: DataFrame, genres: DataFrame) -> DataFrame:
    names = followed_genre_names(subscriber_genres, genres)
    return subscribers.join(names, "subscriber_id", "left").select(
        "subscriber_id",
        "subscriber_email",
        F.coalesce("subscribe_alert", F.lit(False)).alias("subscribe_alert"),
        F.coalesce("subscribe_report", F.lit(False)).alias("subscribe_report"),
        F.coalesce("genres", _no_genres()).alias("genres"),
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Re-delivered requests are exact copies; keep one row per ``seq``."""
    return requests.dropDuplicates(["seq"])


def resolve_genre_choices(requests: DataFrame, genres: DataFrame) -> DataFrame:
    """Per request with a genre list: known IDs in list order (once), unknown names."""
    chosen = distinct_requests(requests).where(F.col("genres").isNotNull()).select("seq", "genres")
    exploded = chosen.select("seq", F.posexplode_outer("genres").alias("pos", "name"))
    resolved = exploded.join(
        genres.select(F.col("genre_name").alias("name"), "genre_id"), "name", "left"
    )
    # An empty list explodes to one row without a position; it adds no entry.
    ordered = F.sort_array(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "genre_id", "name"))))
    per_seq = resolved.groupBy("seq").agg(ordered.alias("items"))
    return per_seq.select(
        "seq",
        F.array_distinct(F.transform(F.filter("items", lambda x: x["genre_id"].isNotNull()), lambda x: x["genre_id"])).alias(
            "genre_ids"
        ),
        F.array_distinct(F.transform(F.filter("items", lambda x: x["genre_id"].isNull()), lambda x: x["name"])).alias(
            "unknown"
        ),
    )


def checked_requests(requests: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct requests with their resolved genre IDs and a rejection reason."""
    distinct = distinct_requests(requests)
    choices = resolve_genre_choices(distinct, genres)
    reason = (
        F.when(~(email_form_ok(F.col("email")) & email_table_ok(F.col("email"))), F.lit("invalid_email"))
        .when(~F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False)), F.lit("invalid_action"))
        .when(F.coalesce(F.size("unknown"), F.lit(0)) > 0, F.lit("unknown_genre"))
    )
    return distinct.join(choices, "seq", "left").withColumn("reason", reason)


def valid_requests(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull())


def request_rejects(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("seq", "email", "action", "reason")


def final_requests(valid: DataFrame) -> DataFrame:
    """Per e-mail, the net effect of its valid requests.

    Columns: ``email``, ``had_delete``, ``had_save``, ``present`` (subscribed
    after the batch), and for each of alerts, reports, genre_ids a struct
    ``(from_delete, value)`` from the latest deciding event (null when no
    event decides it).
    """
    is_delete = F.col("action") == "delete"
    is_save = F.col("action") == "save"

    def decider(field: str) -> Column:
        deciding = is_delete | (is_save & F.col(field).isNotNull())
        event = F.struct(is_delete.alias("from_delete"), F.when(is_save, F.col(field)).alias("value"))
        return F.max_by(F.when(deciding, event), F.when(deciding, F.col("seq")))

    return valid.groupBy("email").agg(
        F.max(is_delete).alias("had_delete"),
        F.max(is_save).alias("had_save"),
        (F.max_by(F.col("action"), F.col("seq")) == "save").alias("present"),
        decider("alerts").alias("alerts_event"),
        decider("reports").alias("reports_event"),
        decider("genre_ids").alias("genres_event"),
    )


def _settled(event: str, base: Column, default: Column) -> Column:
    """A field after the batch: the deciding save's value, a fresh default when
    a delete decides it, else ``base`` (the stored value, or the default for
    an address that was not subscribed)."""
    from_delete = F.col(f"{event}.from_delete")
    return F.when(from_delete.isNull(), base).when(from_delete, default).otherwise(F.col(f"{event}.value"))


def outcomes(final: DataFrame, subscribers: DataFrame, subscriber_genres: DataFrame) -> DataFrame:
    """Join the net effect with the stored subscriber; one row per requested e-mail."""
    stored_genres = subscriber_genres.groupBy("subscriber_id").agg(
        F.array_sort(F.collect_set("genre_id")).alias("stored_genre_ids")
    )
    stored = subscribers.select(
        F.col("subscriber_email").alias("email"), "subscriber_id", "subscribe_alert", "subscribe_report"
    ).join(stored_genres, "subscriber_id", "left")
    joined = final.join(stored, "email", "left")
    existed = F.col("subscriber_id").isNotNull()
    kept_identity = existed & ~F.col("had_delete")
    default_false = F.lit(False)
    base_alert = F.when(kept_identity, F.col("subscribe_alert")).otherwise(default_false)
    base_report = F.when(kept_identity, F.col("subscribe_report")).otherwise(default_false)
    base_genres = F.when(kept_identity, F.coalesce("stored_genre_ids", F.array().cast("array<bigint>"))).otherwise(
        F.array().cast("array<bigint>")
    )

    return joined.select(
        "email",
        "subscriber_id",
        existed.alias("existed"),
        "had_delete",
        "had_save",
        "present",
        kept_identity.alias("kept_identity"),
        _settled("alerts_event", base_alert, default_false).alias("final_alert"),
        _settled("reports_event", base_report, default_false).alias("final_report"),
        _settled("genres_event", base_genres, F.array().cast("array<bigint>")).alias("final_genre_ids"),
        (F.col("genres_event.from_delete") == F.lit(False)).alias("genres_set"),
    )


def added_subscribers(out: DataFrame, genres: DataFrame) -> DataFrame:
    """E-mails subscribed after the batch that are new or were deleted first."""
    added = out.where(F.col("present") & ~F.col("kept_identity"))
    return with_genre_names(added, genres).select(
        F.col("email").alias("subscriber_email"),
        F.col("final_alert").alias("subscribe_alert"),
        F.col("final_report").alias("subscribe_report"),
        "genres",
    )


def updated_subscribers(out: DataFrame) -> DataFrame:
    """Existing subscribers with a valid save and no valid delete: new flags."""
    return out.where(F.col("kept_identity") & F.col("had_save")).select(
        "subscriber_id", F.col("final_alert").alias("subscribe_alert"), F.col("final_report").alias("subscribe_report")
    )


def replaced_genre_pairs(out: DataFrame) -> DataFrame:
    """New genre pairs of existing subscribers whose genre set a save replaced."""
    return with_replaced_genres(out).select("subscriber_id", F.explode("final_genre_ids").alias("genre_id")).distinct()


def with_replaced_genres(out: DataFrame) -> DataFrame:
    """Outcomes of existing subscribers whose genre set a save replaced, be it by none."""
    return out.where(F.col("kept_identity") & F.col("genres_set"))


def unsubscribed(out: DataFrame, subscriber_genres: DataFrame) -> DataFrame:
    """Stored subscribers removed by a valid delete, with how many pairs went with them."""
    removed = out.where(F.col("existed") & F.col("had_delete")).select("subscriber_id")
    pairs = subscriber_genres.groupBy("subscriber_id").agg(F.count(F.lit(1)).alias("removed_genres"))
    return removed.join(pairs, "subscriber_id", "left").select(
        "subscriber_id", F.coalesce("removed_genres", F.lit(0)).cast("bigint").alias("removed_genres")
    )


def with_genre_names(rows: DataFrame, genres: DataFrame) -> DataFrame:
    """Add ``genres``: sorted names for ``final_genre_ids``."""
    names = (
        rows.select("email", F.explode("final_genre_ids").alias("genre_id"))
        .join(genres.select("genre_id", "genre_name"), "genre_id")
        .groupBy("email")
        .agg(F.array_sort(F.collect_set("genre_name")).alias("genres"))
    )
    return rows.join(names, "email", "left").withColumn("genres", F.coalesce("genres", _no_genres()))


def apply_requests(
    out: DataFrame, subscribers: DataFrame, subscriber_genres: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The subscriber and subscriber-genre tables after the batch.

    Subscribers untouched by the batch are copied as given.  New subscribers
    get IDs above every existing one.  Returns ``(subscriber, subscriber_genre)``
    with an ``is_new`` flag on the first.
    """
    touched = out.select(F.col("email").alias("subscriber_email"))
    untouched = subscribers.join(touched, "subscriber_email", "left_anti").select(
        "subscriber_id", "subscriber_email", "subscribe_alert", "subscribe_report", F.lit(False).alias("is_new")
    )
    kept = out.where(F.col("present") & F.col("kept_identity")).select(
        "subscriber_id",
        F.col("email").alias("subscriber_email"),
        F.col("final_alert").alias("subscribe_alert"),
        F.col("final_report").alias("subscribe_report"),
        F.lit(False).alias("is_new"),
    )
    fresh_rows = out.where(F.col("present") & ~F.col("kept_identity")).select(
        F.col("email").alias("subscriber_email"),
        F.col("final_alert").alias("subscribe_alert"),
        F.col("final_report").alias("subscribe_report"),
        F.lit(True).alias("is_new"),
    )
    fresh = assign_ids(fresh_rows, ["subscriber_email"], "subscriber_id", subscribers, "subscriber_id")
    new_subscribers = untouched.unionByName(kept).unionByName(fresh.select(*untouched.columns))

    untouched_pairs = subscriber_genres.join(
        subscribers.join(touched, "subscriber_email", "left_semi").select("subscriber_id"), "subscriber_id", "left_anti"
    ).select("subscriber_id", "genre_id")
    kept_pairs = out.where(F.col("present") & F.col("kept_identity")).select(
        "subscriber_id", F.explode("final_genre_ids").alias("genre_id")
    )
    fresh_pairs = (
        out.where(F.col("present") & ~F.col("kept_identity"))
        .select(F.col("email").alias("subscriber_email"), F.explode("final_genre_ids").alias("genre_id"))
        .join(fresh.select("subscriber_email", "subscriber_id"), "subscriber_email")
        .select("subscriber_id", "genre_id")
    )
    new_pairs = untouched_pairs.unionByName(kept_pairs).unionByName(fresh_pairs).distinct()
    return new_subscribers, new_pairs
