"""CSV exports of the catalogue: a header row, one record per line, quotes escaped by doubling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from catalogrec.functions.dates import register_sql_functions
from catalogrec.schemas import (
    RAW_CATALOG_SCHEMAS,
    STRING,
    SchemaError,
    build_schema,
    get_column_types,
)
from catalogrec.session import map_concurrently
from catalogrec.sources.manifest import Export, read_manifest
from catalogrec.sources.tables import register_views

CSV_OPTIONS = {"header": "true", "escape": '"'}


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the declared columns of a CSV export, matching them by header name.

    Extra columns are ignored. Missing columns and inconsistent headers across files raise an
    error. Empty strings and values that cannot be parsed as the declared type are read as null.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    names = [raw_name.strip(' "') for raw_name in header]
    column_types = get_column_types(schema)
    missing = [name for name in column_types if name not in names]
    if missing:
        raise SchemaError(f"{path} lacks the columns {', '.join(missing)}")
    file_schema = build_schema(
        **{
            raw_name: column_types.get(name, STRING)
            for raw_name, name in zip(header, names)
        }
    )
    df = spark.read.options(**CSV_OPTIONS).csv(path, file_schema, enforceSchema=False)
    return df.toDF(*names).select(*column_types)


def read_exports(
    spark: SparkSession, exports: Mapping[str, Export]
) -> dict[str, DataFrame]:
    """Read a manifest's exports into raw DataFrames keyed by table name."""
    return map_concurrently(
        spark,
        lambda name: read_export(spark, exports[name].path, RAW_CATALOG_SCHEMAS[name]),
        exports,
    )


def load_as_views(spark: SparkSession, manifest_path: str) -> dict[str, DataFrame]:
    """Read each raw export in a manifest and register it as a temporary view."""
    tables = read_exports(spark, read_manifest(spark, manifest_path))
    register_views(tables)
    register_sql_functions(spark)
    return tables
