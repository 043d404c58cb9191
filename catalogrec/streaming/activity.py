"""Live tables of log activity by hour, day and genre. Each table is stored at ``path``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    length,
    lit,
)

from catalogrec.functions.dates import HOUR_MS, hour_start_ms, to_utc_date
from catalogrec.functions.numbers import floor_to_multiple
from catalogrec.operators.ranking import top_k
from catalogrec.schemas import DATE, DOUBLE, INT, LONG, STRING, build_schema
from catalogrec.storage.files import join_path
from catalogrec.storage.keyed_table import KeyedTable
from catalogrec.streaming.log_lines import logged_ratings, outcome
from catalogrec.streaming.running import (
    LiveTable,
    start_upsert_stream,
    stage_batch,
    deduplicate_stream,
)

DAILY_CHARTS_SCHEMA = build_schema(
    day=DATE, rank=INT, track_id=STRING, users=LONG, ratings=LONG, avg_score=DOUBLE
)
GENRE_WINDOWS_SCHEMA = build_schema(
    window_start_ms=LONG, genre=STRING, ratings=LONG, score_total=LONG, avg_score=DOUBLE
)


def log_outcomes(
    log_df: DataFrame, path: str, interval: str | None = None
) -> LiveTable:
    """Maintain hourly counts of the records and bytes the filter forwards, drops and rejects."""
    counts_df = log_df.groupBy(
        hour_start_ms(col("received_at")).alias("hour_start_ms"),
        outcome().alias("outcome"),
    ).agg(
        count("*").alias("records"),
        F.sum(coalesce(length("record_value"), lit(0))).alias("total_bytes"),
    )
    table = KeyedTable(
        log_df.sparkSession, path, counts_df.schema, ["hour_start_ms", "outcome"]
    )
    return start_upsert_stream(table, counts_df, interval)


def daily_audience(
    log_df: DataFrame, path: str, interval: str | None = None
) -> LiveTable:
    """Estimate daily distinct ``users`` and ``tracks`` with two HyperLogLog sketches per day."""
    day = to_utc_date(col("event_ms")).alias("day")
    estimates_df = (
        logged_ratings(log_df)
        .groupBy(day)
        .agg(
            hll_sketch_estimate(hll_sketch_agg("user_id")).alias("users"),
            hll_sketch_estimate(hll_sketch_agg("track_id")).alias("tracks"),
        )
    )
    table = KeyedTable(log_df.sparkSession, path, estimates_df.schema, ["day"])
    return start_upsert_stream(table, estimates_df, interval)


def trending_tracks(
    log_df: DataFrame, path: str, interval: str | None = None, chart_size: int = 10
) -> LiveTable:
    """Maintain a daily chart of the tracks rated by the most distinct users.

    Streaming does not support distinct counts, so each rating also emits a row with a null score
    and timestamp, and deduplication keeps one such row per day, track and user. Because the counts
    only increase, a day's new chart can be computed from its previous chart and the tracks updated
    in the batch.
    """
    events_df = logged_ratings(log_df).select(
        to_utc_date(col("event_ms")).alias("day"),
        "track_id",
        "user_id",
        expr("stack(2, score, event_ms, null, null) AS (given_score, given_ms)"),
    )
    totals_df = (
        deduplicate_stream(events_df)
        .groupBy("day", "track_id")
        .agg(
            count_if(isnull("given_score")).alias("users"),
            count("given_score").alias("ratings"),
            avg("given_score").alias("avg_score"),
        )
    )
    table = KeyedTable(log_df.sparkSession, path, DAILY_CHARTS_SCHEMA, ["day"])

    def update_charts(batch_id: int, batch_df: DataFrame) -> None:
        changed_df = stage_batch(table.spark, batch_df, join_path(path, "latest_batch"))
        unchanged_df = (
            table.read()
            .join(changed_df.select("day").distinct(), "day")
            .join(changed_df, ["day", "track_id"], "left_anti")
        )
        candidates_df = changed_df.unionByName(unchanged_df.drop("rank"))
        table.commit(
            batch_id,
            top_k(candidates_df, "day", [desc("users"), "track_id"], chart_size),
        )

    return start_upsert_stream(table, totals_df, interval, update_charts)


def genre_activity(
    log_df: DataFrame,
    genres_df: DataFrame,
    path: str,
    interval: str | None = None,
    slide_ms: int = 6 * HOUR_MS,
    slides_per_window: int = 4,
) -> LiveTable:
    """Maintain each genre's rating count and mean score over sliding windows.

    ``genres_df`` is a stored table of distinct ``track_id`` and ``genre`` pairs. New ratings are
    pre-aggregated by track and slide, so even a hot track contributes only a few rows to the join.
    """
    key_cols = ["window_start_ms", "genre"]
    sum_exprs = [F.sum(name).alias(name) for name in ("ratings", "score_total")]
    slide_start = floor_to_multiple(col("event_ms"), slide_ms).alias("slide")
    window_starts = expr(
        f"sequence(slide - {(slides_per_window - 1) * slide_ms}, slide, {slide_ms})"
    )
    table = KeyedTable(log_df.sparkSession, path, GENRE_WINDOWS_SCHEMA, key_cols)

    def update_window_totals(batch_id: int, batch_df: DataFrame) -> None:
        track_totals_df = batch_df.groupBy("track_id", slide_start).agg(
            count("*").alias("ratings"), F.sum("score").alias("score_total")
        )
        increments_df = (
            stage_batch(table.spark, track_totals_df, join_path(path, "latest_batch"))
            .join(genres_df, "track_id")
            .withColumn("window_start_ms", explode(window_starts))
            .groupBy(*key_cols)
            .agg(*sum_exprs)
        )
        existing_df = (
            table.read().drop("avg_score").join(increments_df, key_cols, "left_semi")
        )
        totals_df = (
            increments_df.unionByName(existing_df).groupBy(*key_cols).agg(*sum_exprs)
        )
        table.commit(
            batch_id, totals_df.withColumn("avg_score", expr("score_total / ratings"))
        )

    return start_upsert_stream(
        table,
        deduplicate_stream(logged_ratings(log_df)),
        interval,
        update_window_totals,
    )
