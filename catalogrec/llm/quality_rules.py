"""Heuristic quality rules, defined as thresholds and compiled into built-in column expressions.

The metrics follow the filters of Rae et al. (2021). Each row is evaluated without a shuffle or
Python UDF, in time roughly linear in its text length.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from catalogrec.llm.corpus import WORD_PATTERN, let, with_struct_fields, extract_words
from catalogrec.llm.vocabulary import all_stop_words
from catalogrec.schemas import LONG

REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
NON_ALPHA_WORD_PATTERN = r"\s[^\s\p{L}]++(?!\S)"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
ELLIPSIS_LINE_PATTERN = r"(?:\.\.\.|…)\s*+$"


class QualityRule(NamedTuple):
    """Inclusive bounds on a metric, or on its value as a percentage of the metric ``per``.

    The rule is skipped for texts with fewer than ``from_words`` words, where ratios are unreliable.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0


BASE_RULES = (
    QualityRule("length", "n_words", least=20),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", most=30),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", least=300, most=1000),
    QualityRule("symbols", "n_symbols", per="n_words", most=10),
    QualityRule(
        "letterless_words", "n_letterless_words", per="n_words", most=20, from_words=50
    ),
    QualityRule("capitals", "n_capitals", per="word_chars", most=50),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=2, from_words=50),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=30),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=90),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=30),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Add the quality metrics for ``text``, the names of ``failed_rules``, and a ``kept`` flag.

    Words are split on ASCII whitespace, and blank lines are ignored. All metrics are 0 for null or
    blank text, so it fails the length rule but no ratio rules. Bounds are inclusive. Rows are
    evaluated independently, so duplicates get the same result. Existing output columns are
    overwritten, and empty input yields empty output.
    """
    text = coalesce("text", lit(""))
    stop_words = all_stop_words() if stop_words is None else stop_words
    stop_words = [*stop_words, *map(str.capitalize, stop_words)]
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed_text = struct(extract_words(text).alias("words"), lines.alias("lines"))
    metrics = let(
        parsed_text,
        lambda doc: _compute_metrics(text, doc["words"], doc["lines"], stop_words),
    )
    failures = [when(_is_violated(rule), lit(rule.name)) for rule in rules]
    failed_rules = array_compact(array(*failures).cast("array<string>"))
    result_columns = {"failed_rules": failed_rules, "kept": size(failed_rules) == 0}
    return with_struct_fields(docs, metrics).withColumns(result_columns)


def _is_violated(rule: QualityRule) -> Column:
    """Check the bounds by cross-multiplying, to avoid rounding errors and division by zero."""
    numerator = col(rule.measure) * (100 if rule.per else 1)
    denominator = col(rule.per) if rule.per else lit(1)
    too_low = lit(False) if rule.least is None else numerator < denominator * rule.least
    too_high = lit(False) if rule.most is None else numerator > denominator * rule.most
    return (col("n_words") >= rule.from_words) & (too_low | too_high)


def _compute_metrics(
    text: Column, words: Column, lines: Column, stop_words: list[str]
) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(UPPERCASE_PATTERN)),
        "n_letterless_words": regexp_count(
            concat(lit(" "), text), lit(NON_ALPHA_WORD_PATTERN)
        ),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_words))),
        "n_repeat_words": let(_sliding_windows(words), _count_words_in_repeats),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
        ),
    }
    return struct(*[count.cast(LONG).alias(name) for name, count in counts.items()])


def _sliding_windows(words: Column) -> Column:
    """Build word n-grams by index, since ``slice`` in a lambda copies the whole array."""

    def build_window(_: Column, start: Column) -> Column:
        return concat_ws(
            " ", *[get(words, start + offset) for offset in range(REPEAT_WINDOW)]
        )

    n_windows = greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))
    return transform(F.slice(words, 1, n_windows), build_window)


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate windows. The sort is skipped if there are none."""
    indexed = transform(
        windows, lambda text, i: struct(text.alias("text"), i.alias("at"))
    )
    n_covered = let(let(sort_array(indexed), _find_repeat_starts), _count_covered_words)
    return when(size(array_distinct(windows)) < size(windows), n_covered).otherwise(0)


def _find_repeat_starts(ordered: Column) -> Column:
    def has_adjacent_duplicate(window: Column, i: Column) -> Column:
        prev_text, next_text = (get(ordered, i + offset)["text"] for offset in (-1, 1))
        return window["text"].eqNullSafe(prev_text) | window["text"].eqNullSafe(
            next_text
        )

    return sort_array(F.filter(ordered, has_adjacent_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts, lambda start, i: F.least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
