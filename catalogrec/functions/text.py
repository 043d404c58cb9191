"""Column expressions for delimited strings, tokenisation and name normalisation."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_set,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    trim,
    when,
)

from catalogrec.schemas import STRING

SET_SEPARATOR = "|"

# Space, tab, carriage return, line feed and no-break space.
WHITESPACE_CHARACTERS = r" \t\r\n\x{A0}"
ACCENTS = r"\p{InCombiningDiacriticalMarks}"
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"


def join_array(items: Column | str) -> Column:
    """Join an array into a ``|``-delimited string."""
    return array_join(items, SET_SEPARATOR)


def concat_distinct(value: Column | str) -> Column:
    """Aggregate distinct non-null values into a ``|``-delimited string, sorted in byte order."""
    return join_array(sort_array(collect_set(value)))


def genre_tokens(genres: Column) -> Column:
    """Split a genre string on spaces and ``|``. Only trailing empty tokens are dropped."""
    trimmed = rtrim(genres, lit(" |"))
    return when(trimmed == "", array().cast("array<string>")).otherwise(
        split(trimmed, "[ |]")
    )


def search_terms(*fields: Column | str) -> Column:
    """Extract lowercase tokens of Unicode letters, marks and numbers, keeping duplicates."""
    text = lower(concat_ws(" ", *fields))
    return regexp_extract_all(text, lit(f"[{WORD_CHARACTERS}]+"), 0)


def normalize_unicode(text: Column, form: str) -> Column:
    """Apply Unicode normalisation. ASCII text is already normalised and is not sent to Python."""

    @pandas_udf(STRING)
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.astype("string").str.normalize(form)

    has_non_ascii = octet_length(text) > length(text)
    # Prevent the optimizer from duplicating the UDF in filters or pushing it below aggregations.
    normalize_udf = normalize.asNondeterministic()
    return coalesce(normalize_udf(when(has_non_ascii, text)), text)


def folded(name: Column) -> Column:
    """Normalise a name's case, Unicode form and whitespace, preserving accents."""
    return trim(
        regexp_replace(
            normalize_unicode(lower(name), "NFC"), f"[{WHITESPACE_CHARACTERS}]+", " "
        )
    )


def strip_accents(name: Column) -> Column:
    """Remove accents from a name."""
    return regexp_replace(normalize_unicode(name, "NFD"), ACCENTS, "")


def strip_punctuation(name: Column) -> Column:
    """Remove punctuation from a name, falling back to the original if the result is empty."""
    stripped = regexp_replace(
        regexp_replace(name, "['’]", ""), f"[^{WORD_CHARACTERS}]+", " "
    )
    return coalesce(nullif(trim(stripped), lit("")), name)
