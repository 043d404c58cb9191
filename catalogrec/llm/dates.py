"""Date patterns and format-preserving date pseudonymisation.

The parsed date is permuted rather than its text, so a date maps to the same pseudonym in every
format and language.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    call_function,
    coalesce,
    concat,
    concat_ws,
    date_add,
    datediff,
    floor,
    get,
    initcap,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    transform,
    try_to_date,
    upper,
    when,
)

from catalogrec.llm.corpus import let
from catalogrec.llm.feistel import FeistelCipher
from catalogrec.llm.vocabulary import MONTHS

# The years 1900 to 2099 have 17 * 4297 days.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)

# The first matching format is used both to parse a date and to format its pseudonym.
NUMERIC_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "dd-MM-yyyy",
    "MM-dd-yyyy",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
)
NUMERIC_PATTERNS = (
    r"\d{4}[-/]\d\d[-/]\d\d",
    r"\d\d?[./]\d\d?[./]\d{4}",
    r"\d\d-\d\d-\d{4}",
)

# Components of a text date. Words other than the month, such as "of" and "th", have two letters.
DAY_PATTERN = r"(?<!\d)(\d\d?)(?!\d)(\p{L}*)"
MONTH_PATTERN = r"\p{L}{3,}"
YEAR_PATTERN = r"\d{4}"


class TextDateFormat(NamedTuple):
    """Twelve month names and a ``layout`` regex for the text before the year (``#`` = month)."""

    months: list[str]
    layout: str

    @property
    def pattern(self) -> str:
        """Case-insensitive regex matching a complete date."""
        day_month_pattern = self.layout.replace("#", f"(?:{'|'.join(self.months)})")
        return f"(?iu:{day_month_pattern}){YEAR_PATTERN}"


ENGLISH_LAYOUT = (
    r"\d\d?(?:st|nd|rd|th)?(?: of)?[ -]#\.?,?[ -]|#\.? \d\d?(?:st|nd|rd|th)?,? "
)
TEXT_DATE_FORMATS = (
    TextDateFormat(MONTHS["en"].split(), ENGLISH_LAYOUT),
    TextDateFormat([month[:3] for month in MONTHS["en"].split()], ENGLISH_LAYOUT),
    TextDateFormat(MONTHS["fr"].split(), r"(?:1er|\d\d?) # "),
    TextDateFormat(MONTHS["de"].split(), r"\d\d?\. # "),
    TextDateFormat(MONTHS["es"].split(), r"\d\d? de # de "),
)
# The lookahead for the day rejects most words before they are compared with every month name.
TEXT_DATE_PATTERN = rf"(?=\d|[A-Za-z]{{3,9}}+\.? \d)(?:{'|'.join(fmt.pattern for fmt in TEXT_DATE_FORMATS)})"


def numeric_pseudonym(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a date in ``NUMERIC_DATE_FORMATS``, preserving its format; null if invalid."""

    def parse_date(fmt: Column) -> Column:
        return call_function("try_to_date", value, fmt)

    def pseudonymize(fmt: Column) -> Column:
        return call_function("date_format", _permute_date(parse_date(fmt), cipher), fmt)

    matching_formats = F.filter(
        lit(list(NUMERIC_DATE_FORMATS)), lambda fmt: parse_date(fmt).isNotNull()
    )
    return get(transform(F.slice(matching_formats, 1, 1), pseudonymize), 0)


def spelled_pseudonym(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a date in ``TEXT_DATE_FORMATS``, preserving format and case; null if invalid."""
    day_digits, suffix, month_name, year = (
        regexp_extract(value, *args)
        for args in (
            (DAY_PATTERN, 1),
            (DAY_PATTERN, 2),
            (MONTH_PATTERN, 0),
            (YEAR_PATTERN, 0),
        )
    )

    def format_date(months: Column, new_date: Column) -> Column:
        day = F.day(new_date).cast("string")
        padded_day = when(day_digits.startswith("0"), lpad(day, 2, "0")).otherwise(day)
        text = regexp_replace(
            value,
            DAY_PATTERN,
            concat(padded_day, _match_case(_ordinal_suffix(day, suffix), suffix)),
        )
        text = regexp_replace(
            text,
            MONTH_PATTERN,
            _match_case(get(months, F.month(new_date) - 1), month_name),
        )
        return regexp_replace(text, YEAR_PATTERN, F.year(new_date).cast("string"))

    def pseudonymize(months: Column) -> Column:
        numeric_date = concat_ws(
            "-", year, array_position(months, lower(month_name)), day_digits
        )
        permuted_date = _permute_date(try_to_date(numeric_date, "yyyy-M-d"), cipher)
        return let(permuted_date, lambda new_date: format_date(months, new_date))

    month_lists = (
        when(value.rlike(fmt.pattern), lit(fmt.months)) for fmt in TEXT_DATE_FORMATS
    )
    return let(coalesce(*month_lists), pseudonymize)


def _permute_date(date_col: Column, cipher: FeistelCipher) -> Column:
    """Permute a date with the cipher; null outside the years 1900 to 2099."""
    high_radix, low_radix = DAY_RADICES
    day_offset = datediff(date_col, lit(FIRST_DAY))
    digits = array(floor(day_offset / low_radix), day_offset % low_radix)
    permuted_digits = cipher.permute(digits, lit(list(DAY_RADICES)))
    new_offset = let(permuted_digits, lambda x: x[0] * low_radix + x[1]).cast("int")
    return when(
        day_offset.between(0, high_radix * low_radix - 1),
        date_add(lit(FIRST_DAY), new_offset),
    )


def _ordinal_suffix(day: Column, original_suffix: Column) -> Column:
    """Return the day's ordinal suffix if the original had one. French uses one only for day 1."""
    return (
        when(original_suffix == "", "")
        .when(lower(original_suffix) == "er", when(day == "1", "er").otherwise(""))
        .when(day.isin("1", "21", "31"), "st")
        .when(day.isin("2", "22"), "nd")
        .when(day.isin("3", "23"), "rd")
        .otherwise("th")
    )


def _match_case(word: Column, reference: Column) -> Column:
    return (
        when(reference == lower(reference), word)
        .when(reference == upper(reference), upper(word))
        .otherwise(initcap(word))
    )
