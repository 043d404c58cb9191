"""Validate and cast numeric columns that are exported as strings."""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DataType, StructType

from catalogrec.functions.numbers import is_plain_number
from catalogrec.operators.joins import union_all
from catalogrec.schemas import (
    INT,
    LONG,
    RAW_CATALOG_SCHEMAS,
    enforce_schema,
    build_schema,
    get_column_types,
)


class NumericRule(NamedTuple):
    """Validation rule and target type for a column of numeric strings."""

    column: str
    kind: DataType
    signs: str = ""

    def passes(self) -> Column:
        """Return a boolean column that is true for valid values and is never null."""
        value = col(self.column)
        return value.isNotNull() & is_plain_number(value, self.signs)


CLEANING_RULES = {
    "tracks": (NumericRule("popularity", INT),),
    "albums": (
        NumericRule("popularity", INT),
        NumericRule("release_date", LONG, signs="-"),
    ),
    "artists": (NumericRule("popularity", INT), NumericRule("followers", LONG)),
}


def cleaned_schema(table_name: str) -> StructType:
    """Return the schema of a catalogue table after cleaning."""
    target_types = {
        rule.column: rule.kind for rule in CLEANING_RULES.get(table_name, ())
    }
    return build_schema(
        **(get_column_types(RAW_CATALOG_SCHEMAS[table_name]) | target_types)
    )


def clean_table(table_name: str, raw_df: DataFrame) -> DataFrame:
    """Drop rows that fail the table's validation rules and cast the numeric columns.

    Values that overflow the target type become null and their rows are kept. Tables without rules
    are returned unchanged. Duplicate rows and extra columns are preserved.
    """
    enforce_schema(raw_df, RAW_CATALOG_SCHEMAS[table_name])
    if table_name not in CLEANING_RULES:
        return raw_df
    casts = {
        rule.column: col(rule.column).try_cast(rule.kind)
        for rule in CLEANING_RULES[table_name]
    }
    return raw_df.filter(_is_valid(table_name)).withColumns(casts)


def get_rejected_rows(table_name: str, raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_table`` drops."""
    return raw_df.filter(~_is_valid(table_name))


def get_rule_violations(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per raw row and violated rule, with the invalid value and the reason."""
    return union_all(
        raw_df.filter(~rule.passes()).select(
            lit(table_name).alias("table_name"),
            "id",
            lit(rule.column).alias("column_name"),
            col(rule.column).alias("raw_value"),
            when(col(rule.column) != "", "not_a_number")
            .otherwise("missing")
            .alias("reason"),
        )
        for table_name, raw_df in raw_tables.items()
        for rule in CLEANING_RULES[table_name]
    )


def _is_valid(table_name: str) -> Column:
    return reduce(operator.and_, (rule.passes() for rule in CLEANING_RULES[table_name]))
