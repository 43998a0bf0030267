"""Landed feed files: parse against the declared schema, split off rejects.

The landed table has one row per file: ``(file_name, landed_at, payload)``.
A value of an unexpected type becomes null and leaves the rest of its file as
it is; only a payload that is not valid JSON is rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestrends.functions.dates import epoch_text_to_timestamp
from salestrends.schemas import CORRUPT_FIELD, FEED_PAYLOAD

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"}


def _not_json(payload: Column, parsed: Column) -> Column:
    """Whether a payload is not one valid JSON value.

    Put into an array before another element, a single value makes two
    elements; text after the value breaks the array.  The parser also flags
    values of unexpected types, so a flagged payload is judged without types.
    """
    elements = F.json_array_length(F.concat(F.lit("["), payload, F.lit(",0]")))
    flagged = parsed.isNull() | parsed[CORRUPT_FIELD].isNotNull()
    return ~elements.eqNullSafe(2) | (flagged & F.try_parse_json(payload).isNull())


def parse_feed(snapshots: DataFrame) -> DataFrame:
    """Add ``status``, ``reason``, window bounds, ``n_events`` and ``events``.

    reason is ``null`` (no payload), ``empty`` (blank), ``corrupt`` (not
    valid JSON) or ``no_events`` (events missing, null or empty).
    """
    payload = F.col("payload")
    parsed = F.from_json(payload, FEED_PAYLOAD, _JSON_OPTIONS)
    df = snapshots.select("file_name", "landed_at", payload, parsed.alias("_p")).withColumn(
        "_not_json", _not_json(payload, F.col("_p"))
    )
    data = F.col("_p.feed_data")
    is_blank = payload.rlike(r"^\s*$")
    corrupt = F.col("_not_json")
    events = data["events"]
    reason = (
        F.when(payload.isNull(), F.lit("null"))
        .when(is_blank, F.lit("empty"))
        .when(corrupt, F.lit("corrupt"))
        .when(F.coalesce(F.size(events), F.lit(0)) <= 0, F.lit("no_events"))
    )
    parsed_ok = payload.isNotNull() & ~is_blank & ~corrupt

    def epoch(field: str) -> Column:
        return F.when(parsed_ok, epoch_text_to_timestamp(data[field]))

    return df.select(
        "file_name",
        "landed_at",
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        epoch("start_date").alias("start_date"),
        epoch("end_date").alias("end_date"),
        F.when(parsed_ok, data["start_date"]).alias("start_text"),
        F.when(reason.isNull(), F.size(events)).otherwise(F.lit(0)).cast("int").alias("n_events"),
        F.when(reason.isNull(), events).alias("events"),
    )


def dated_by_arrival(parsed: DataFrame) -> DataFrame:
    """Parsed files whose events all happened when their file landed, whatever time they give."""
    arrived = F.col("landed_at").cast("decimal(20,6)")
    return parsed.withColumn("events", F.transform("events", lambda event: event.withField("utc_date", arrived)))


def feed_scan(parsed: DataFrame) -> DataFrame:
    """The per-file verdict of :func:`parse_feed`, without the events."""
    return parsed.select("file_name", "status", "reason", "start_date", "end_date", "n_events")


def ok_files(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "ok")


def rejected_files(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "rejected").select("file_name", "landed_at", "reason")
