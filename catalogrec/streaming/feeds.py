"""Append-only streams for the recommender feed and rating events, each with a quarantine sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from catalogrec.schemas import BINARY, LONG, build_schema
from catalogrec.sources.log_stream import read_log_stream
from catalogrec.sources.tables import table_path
from catalogrec.storage.files import join_path
from catalogrec.storage.publish import Endpoint
from catalogrec.storage.scratch import shared_folder
from catalogrec.streaming import log_lines
from catalogrec.streaming.running import start_append_stream, deduplicate_stream

FEED_SCHEMA = build_schema(record_offset=LONG, key=BINARY, value=BINARY)


def start_log_filter(
    spark: SparkSession,
    source: Endpoint,
    sink: Endpoint,
    rejects: Endpoint,
    application: str,
    positions: str | None = None,
    interval: str | None = None,
    marker: str = log_lines.MARKER,
) -> list[StreamingQuery]:
    """Forward user-log payloads as UTF-8 bytes, and quarantine marker lines with no payload.

    Checkpoints are stored under the ``application`` name in ``positions``, which defaults to the
    shared directory. A later run with the same name resumes from them.
    """
    log_df = read_log_stream(spark, source)
    feed_df = log_lines.forwarded(log_df, marker).select(
        "record_offset",
        lit(log_lines.FEED_KEY).cast("binary").alias("key"),
        col("payload").cast("binary").alias("value"),
    )
    checkpoint_dir = join_path(positions or shared_folder(spark), application)
    outputs = {
        "feed": (feed_df, sink),
        "rejects": (log_lines.rejected(log_df, marker), rejects),
    }
    return [
        start_append_stream(
            df,
            endpoint,
            join_path(checkpoint_dir, name),
            interval,
            f"{application}-{name}",
        )
        for name, (df, endpoint) in outputs.items()
    ]


def start_rating_events(
    log_df: DataFrame, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append deduplicated ratings to ``ratings`` and remaining payloads to ``other_payloads``."""
    outputs = {
        "ratings": deduplicate_stream(log_lines.logged_ratings(log_df)),
        "other_payloads": log_lines.other_payloads(log_df),
    }
    checkpoint_dir = join_path(output_dir, "checkpoint")
    return [
        start_append_stream(
            df,
            Endpoint(table_path(output_dir, name)),
            join_path(checkpoint_dir, name),
            interval,
        )
        for name, df in outputs.items()
    ]
