"""Predicates and arithmetic helpers for numbers and numeric strings."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod


def is_plain_number(text: Column, signs: str = "") -> Column:
    """Check for only ASCII digits after an optional sign from ``signs``; null for null input."""
    sign_pattern = f"[{signs}]?" if signs else ""
    # Use \z because $ would also match before a trailing newline.
    return text.rlike(rf"\A{sign_pattern}[0-9]+\z")


def all_finite(*columns: str) -> Column:
    """Return true where none of the columns is null, NaN or infinite."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return expr(
        " AND ".join(f"abs(double(`{name}`)) < double('inf')" for name in columns)
    )


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round down (towards negative infinity) to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def min_count_for_fraction(fraction: float, total: int) -> int:
    """Return ``ceil(fraction * total)`` using exact decimal arithmetic, with a minimum of 1."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    return max(1, math.ceil(Fraction(str(fraction)) * total))
