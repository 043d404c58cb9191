"""Helpers for Parquet tables stored at ``<folder>/<name>.parquet`` as a file or a directory."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from catalogrec.schemas import RAW_TABLE_SCHEMAS
from catalogrec.storage.files import join_path


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of the named table in ``folder``."""
    return join_path(folder, f"{name}.parquet")


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table with an explicit schema, defaulting to the raw schema for ``name``."""
    return spark.read.schema(schema or RAW_TABLE_SCHEMAS[name]).parquet(
        table_path(folder, name)
    )


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its table name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its exact size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
