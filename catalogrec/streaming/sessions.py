"""Incrementally sessionize each user's ratings, accepting arbitrarily late events.

Spark's session windows would require a watermark and would send all ratings of a heavy user to one
task. Instead, event time is divided into slots as long as the session gap. Each slot then belongs
to exactly one session, so the per-user sort only handles one row per slot.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
)

from catalogrec.functions.dates import MINUTE_MS
from catalogrec.operators.joins import lookup_join
from catalogrec.schemas import LONG, STRING, build_schema
from catalogrec.storage.files import join_path
from catalogrec.storage.keyed_table import KeyedTable
from catalogrec.streaming.log_lines import RATINGS, logged_ratings
from catalogrec.streaming.running import (
    USER_BUCKETS,
    LiveTable,
    commit_batch,
    start_upsert_stream,
    deduplicate_stream,
)

SESSIONS_SCHEMA = build_schema(
    user_id=STRING, start_ms=LONG, end_ms=LONG, ratings=LONG, track_count=LONG
)


def rating_sessions(
    records: DataFrame,
    path: str,
    interval: str | None = None,
    gap_ms: int = 30 * MINUTE_MS,
    buckets: int = USER_BUCKETS,
) -> LiveTable:
    """Maintain one row per session; inactivity longer than ``gap_ms`` starts a new session.

    Each micro-batch reads only its users' ``buckets``, from the earliest affected time in each.
    """
    spark = records.sparkSession
    table = KeyedTable(
        spark, path, SESSIONS_SCHEMA, ["user_id", "start_ms"], buckets=buckets
    )
    history = KeyedTable(
        spark, join_path(path, "ratings"), RATINGS, RATINGS.names, buckets=buckets
    )

    def upsert_sessions(batch_id: int, batch_df: DataFrame) -> None:
        commit_batch(history, batch_id, batch_df)
        new_ratings = history.written_by(batch_id)
        candidate_sessions = table.read_from(
            "end_ms", table.least_by_bucket(new_ratings, col("event_ms") - gap_ms)
        )
        spans = _find_changed_sessions(
            new_ratings, candidate_sessions, gap_ms
        ).persist()
        try:
            min_start_by_bucket = history.least_by_bucket(spans, col("start_ms"))
            recent_ratings = history.read_from("event_ms", min_start_by_bucket)
            table.commit(
                batch_id,
                _recompute_sessions(recent_ratings, spans, gap_ms),
                cleared=spans.filter("NOT new"),
            )
        finally:
            spans.unpersist()

    return start_upsert_stream(
        table, deduplicate_stream(logged_ratings(records)), interval, upsert_sessions
    )


def _find_changed_sessions(
    new_ratings: DataFrame, stored_sessions: DataFrame, gap_ms: int
) -> DataFrame:
    """Return the time slots with ``new`` ratings and the stored sessions they merge with.

    The ``sitting`` column holds the per-user session index.
    """
    slots = new_ratings.groupBy("user_id", expr(f"event_ms div {gap_ms}")).agg(
        F.min("event_ms").alias("start_ms"), F.max("event_ms").alias("end_ms")
    )
    user_sessions = stored_sessions.join(slots, "user_id", "left_semi")
    span_cols = ["user_id", "start_ms", "end_ms"]
    spans = slots.select(*span_cols, lit(True).alias("new")).union(
        user_sessions.select(*span_cols, lit(False))
    )
    user_window = Window.partitionBy("user_id").orderBy("start_ms")
    prev_max_end = F.max("end_ms").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_pause", col("start_ms") - prev_max_end > gap_ms)
        .withColumn("sitting", count_if("after_pause").over(user_window))
        .withColumn(
            "changed", bool_or("new").over(Window.partitionBy("user_id", "sitting"))
        )
        .filter("changed")
        .select(*span_cols, "new", "sitting")
    )


def _recompute_sessions(ratings: DataFrame, spans: DataFrame, gap_ms: int) -> DataFrame:
    covered_slots = expr(
        f"explode(sequence(start_ms div {gap_ms}, end_ms div {gap_ms})) AS slot"
    )
    slots = spans.select("user_id", "sitting", covered_slots).distinct()
    ratings_with_slot = ratings.withColumn("slot", expr(f"event_ms div {gap_ms}"))
    return (
        lookup_join(ratings_with_slot, slots, ["user_id", "slot"])
        .groupBy("user_id", "sitting")
        .agg(
            F.min("event_ms").alias("start_ms"),
            F.max("event_ms").alias("end_ms"),
            count("*").alias("ratings"),
            count_distinct("track_id").alias("track_count"),
        )
    )
