"""Streaming reader for binary application log records from Kafka or Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from catalogrec.schemas import LOG_RECORD_SCHEMA, enforce_schema
from catalogrec.storage import files
from catalogrec.storage.publish import Endpoint


def read_log_stream(spark: SparkSession, source: Endpoint) -> DataFrame:
    """Read a stream of ``record_offset``, ``received_at``, ``record_key`` and ``record_value``."""
    reader = spark.readStream.format(source.format).options(**source.options)
    if source.format == "kafka":
        return from_kafka_records(reader.load())
    path = source.path
    if files.is_file(spark, path):
        # The file stream source requires a directory or glob, so express a single file as a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return reader.schema(LOG_RECORD_SCHEMA).load(path)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the log schema, with ``received_at`` in UTC."""
    since_epoch = expr("unix_micros(timestamp) * INTERVAL '0.000001' SECOND")
    log_records = records.select(
        col("offset").alias("record_offset"),
        (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).alias(
            "received_at"
        ),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
    )
    return enforce_schema(log_records, LOG_RECORD_SCHEMA)
