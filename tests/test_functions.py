"""Edge-case tests for column expressions."""

import pytest
from pyspark.sql.functions import col, expr

from catalogrec.functions import dates, text
from catalogrec.functions.numbers import (
    all_finite,
    is_plain_number,
    min_count_for_fraction,
)
from tests.support import create_df

MONTHS = {
    1577836800000: 202001,
    1577836799999: 201912,
    -1: 196912,
    dates.MIN_EPOCH_MS: 101,
    dates.MIN_EPOCH_MS - 1: None,
    dates.MAX_EPOCH_MS: 999912,
    2**63 - 1: None,
    -(2**63): None,
    None: None,
}


def assert_expression_results(spark, expression, expected, data_type="string"):
    df = create_df(spark, [(value,) for value in expected], f"value {data_type}")
    assert dict(df.select("value", expression(col("value"))).collect()) == expected


def test_is_plain_number_accepts_only_ascii_digits(spark):
    invalid_cases = dict.fromkeys(
        ["", "-5", "+5", "12.0", " 12", "12\n", "12a", "१२"], False
    )
    assert_expression_results(
        spark, is_plain_number, {"0": True, "007": True, None: None} | invalid_cases
    )


def test_is_plain_number_accepts_only_the_specified_sign(spark):
    expected = {"-1": True, "1": True, "+1": False, "--1": False, "-": False}
    assert_expression_results(
        spark, lambda value: is_plain_number(value, "-"), expected
    )


def test_all_finite_rejects_nan_infinity_and_null(spark):
    values = [-1.5, float("nan"), float("inf"), float("-inf"), None]
    df = create_df(spark, [(value,) for value in values], "value double")
    assert df.filter(all_finite("value")).collect() == [(-1.5,)]


def test_min_count_is_unaffected_by_floating_point_error():
    assert [
        min_count_for_fraction(0.07, 100),
        min_count_for_fraction(0.005, 201),
        min_count_for_fraction(0.005, 0),
    ] == [7, 2, 1]
    with pytest.raises(ValueError, match="between 0 and 1"):
        min_count_for_fraction(5, 100)


def test_year_month_uses_utc_and_returns_null_when_out_of_range(spark):
    assert_expression_results(spark, dates.year_month, MONTHS, "long")


def test_year_month_is_registered_as_sql_function(spark):
    dates.register_sql_functions(spark)
    assert_expression_results(
        spark, lambda _: expr("year_month(value)"), MONTHS, "long"
    )


def test_previous_month_handles_year_boundary(spark):
    assert_expression_results(
        spark, dates.previous_month, {202101: 202012, 202012: 202011}, "int"
    )


def test_genre_tokens_drops_only_trailing_empty_tokens(spark):
    expected = {
        "hip hop|pop": ["hip", "hop", "pop"],
        "a||": ["a"],
        " A  b": ["", "A", "", "b"],
    }
    assert_expression_results(spark, text.genre_tokens, expected | {"": [], "| ": []})


def test_search_terms_tokenizes_unicode_letters_marks_and_numbers(spark):
    expected = {"R&B|Café 2": ["r", "b", "café", "2"], "İz_夜": ["i̇z", "夜"], None: []}
    assert_expression_results(spark, text.search_terms, expected)


def test_text_normalization_preserves_accents_and_punctuation(spark):
    expected = {" CAFÉ \t Noir!\n": "café noir!", "ΟΔΟΣ": "οδος", " ": "", None: None}
    assert_expression_results(spark, text.folded, expected)
