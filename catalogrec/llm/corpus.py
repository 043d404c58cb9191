"""Corpus table schemas and the conventions shared by all operators.

Operators read the ``doc_id`` and ``text`` columns. Both may contain nulls or duplicates: each row
is treated as a separate document. An operator either returns a fixed schema and ignores extra
columns, or adds columns to its input, overwriting any with the same name.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from catalogrec.schemas import INT, LONG, STRING, build_schema
from catalogrec.sources.tables import read_table

TABLE_SCHEMAS = {
    "documents": build_schema(
        doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
    ),
    "pages": build_schema(page_id=LONG, url=STRING, html=STRING),
    "benchmark": build_schema(item_id=LONG, text=STRING),
    "labels": build_schema(doc_id=LONG, quality=INT, toxic=INT),
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table from a folder using its schema in ``TABLE_SCHEMAS``."""
    return read_table(spark, folder, table_name, TABLE_SCHEMAS[table_name])


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def text_bytes() -> Column:
    """Return ``text`` as raw bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary").alias("text")


def valid_utf8_text() -> Column:
    """Replace invalid UTF-8 in ``text`` so it can be decoded, treating null as empty."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def document_key() -> Column:
    """Build a key for joining results back to documents, even with null or duplicate IDs."""
    doc_id = col("doc_id").cast(LONG).alias("doc_id")
    return struct(doc_id, xxhash64(col("text").cast(STRING)).alias("text_hash"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` deterministically hashes to ``fold``. Null IDs are in no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten an expensive struct into columns, evaluating it once even if filters use them."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, explode(array(struct_col)))
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions across lambdas.
    """
    return get(transform(array(value), lambda x: body(x)), 0)
