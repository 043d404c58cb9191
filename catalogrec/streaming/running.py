"""Helpers for starting checkpointed streaming queries and maintaining tables from them.

``interval`` is the trigger interval, such as ``"1 minute"``. Without one, a query processes all
available data and then stops, which suits scheduled jobs.

These streams have no watermark, because a rating counts however late it arrives. State is therefore
kept in RocksDB rather than on the heap, unless the session configures its own state store.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from catalogrec.storage.files import join_path
from catalogrec.storage.keyed_table import KeyedTable
from catalogrec.storage.publish import Endpoint

# Number of buckets for tables that micro-batches look up by user.
USER_BUCKETS = 16

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(NamedTuple):
    """A stored table and the streaming query that keeps it up to date."""

    table: KeyedTable
    query: StreamingQuery

    def final(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, however far apart they arrive.

    Streaming deduplication has no map-side combine, so a burst of identical rows would all be
    shuffled to one task. Each Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def start_append_stream(
    df: DataFrame,
    sink: Endpoint,
    checkpoint_dir: str,
    interval: str | None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a sink: exactly once to files, and at least once to Kafka."""
    writer = df.writeStream.format(sink.format).options(**sink.options)
    if sink.path is not None:
        writer = writer.option("path", sink.path)
    if name is not None:
        writer = writer.queryName(name)
    return _start_query(df.sparkSession, writer, checkpoint_dir, interval)


def start_upsert_stream(
    table: KeyedTable,
    changes_df: DataFrame,
    interval: str | None,
    batch_handler: Callable[[int, DataFrame], None] | None = None,
) -> LiveTable:
    """Upsert each micro-batch into the table, or delegate the commit to ``batch_handler``.

    The batch ID is used as the table version, which makes replays idempotent. The checkpoint is
    stored in the table's directory, since neither is valid without the other.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_handler is None or batch_id < table.next_version():
            commit_batch(table, batch_id, batch_df)
        else:
            batch_handler(batch_id, batch_df)

    writer = changes_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return LiveTable(
        table,
        _start_query(
            table.spark, writer, join_path(table.path, "checkpoint"), interval
        ),
    )


def commit_batch(table: KeyedTable, batch_id: int, batch_df: DataFrame) -> None:
    """Commit a micro-batch. Replays go to the noop sink: Spark must consume them to save state."""
    if batch_id < table.next_version():
        batch_df.write.format("noop").mode("append").save()
    else:
        table.commit(batch_id, batch_df)


def stage_batch(spark: SparkSession, batch_df: DataFrame, path: str) -> DataFrame:
    """Overwrite a staging directory with a micro-batch and read it back.

    Unlike the micro-batch, the staged copy has a known size, supports adaptive query execution,
    and can be read more than once.
    """
    batch_df.write.mode("overwrite").parquet(path)
    return spark.read.schema(batch_df.schema).parquet(path)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _rocksdb_state_store(spark):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )


@contextmanager
def _rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any RocksDB state store settings that the session has not set.

    A query copies the session config when it starts, so they can be unset immediately afterwards.
    """
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
