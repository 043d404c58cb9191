"""Vector arithmetic on fixed-length arrays, unrolled to stay within whole-stage codegen."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt


def to_vector(exprs: Iterable[str]) -> Column:
    """Build an ``array<double>`` from column names or SQL expressions."""
    return F.expr(f"array({', '.join(f'double({expr})' for expr in exprs)})")


def length(vector_col: str, size: int) -> Column:
    """Return the Euclidean (L2) norm of an array column."""
    return sqrt(
        F.expr(
            " + ".join(f"{vector_col}[{i}] * {vector_col}[{i}]" for i in range(size))
        )
    )


def euclidean_distance(left_col: str, right_col: str, size: int) -> Column:
    """Return the Euclidean distance between two array columns. The result is exactly symmetric."""
    diffs = (f"({left_col}[{i}] - {right_col}[{i}])" for i in range(size))
    return sqrt(F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs)))


def mean_vector(vector_col: str, size: int) -> Column:
    """Aggregate an array column into its element-wise mean."""
    return to_vector(f"avg({vector_col}[{i}])" for i in range(size))


def divide_vector(vector_col: str, divisor: str, size: int) -> Column:
    """Divide an array column by a scalar, returning a zero vector where the divisor is zero."""
    return to_vector(
        f"coalesce(try_divide({vector_col}[{i}], {divisor}), 0)" for i in range(size)
    )
