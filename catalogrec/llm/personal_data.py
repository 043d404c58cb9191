"""PII formats: detection patterns, validation and format-preserving pseudonymization."""

import string
from collections.abc import Callable
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_prepend,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    greatest,
    instr,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    split_part,
    struct,
    substring,
    substring_index,
    transform,
    upper,
    when,
    zip_with,
)

from catalogrec.llm import dates
from catalogrec.llm.corpus import let
from catalogrec.llm.feistel import FeistelCipher
from catalogrec.schemas import LONG_ARRAY


class CandidateSpan(NamedTuple):
    """A ``pattern`` for a text span whose value boundaries can only be found by validation.

    ``cut`` splits the span into an array of its values and the text between them.
    """

    pattern: str
    cut: Callable[[Column], Column]


class PiiFormat(NamedTuple):
    """A candidate ``pattern`` and a ``pseudonym`` function that returns null for invalid values."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]
    run: CandidateSpan | None = None


# Email characters are replaced within the same alphabet; unlisted characters are left unchanged.
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)

# Countries whose IBANs end in a full group of four characters, keyed by group count. The count is
# the only way to distinguish the end of such an IBAN from a number that follows it.
FULL_IBAN_GROUPS = {
    4: "BE",
    5: "AT|BA|EE|KZ|LT|LU|MN|XK",
    6: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    7: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    8: "LC",
}

# Card network prefixes range from 22 to 69, so a year is not mistaken for the start of a card.
CARD_ISSUER_PATTERN = r"(?:2[2-9]|[3-6]\d)"
# Width in characters of one group plus its separator, and of a four-group card number.
GROUP_WIDTH, CARD_WIDTH = 5, 19

HEXTET_PATTERN = r"\p{XDigit}{1,4}"
NUM_HEXTETS = 8

# Social security numbers have an area from 1 to 899 except 666, a group and a serial number.
SSN_RADICES = (898, 99, 9999)
UNUSED_SSN_AREA = 666

NATIONAL_PHONE_DIGITS = 10


def _standalone_pattern(*patterns: str) -> str:
    """Build a regex matching any of the patterns, except inside a longer word or dotted number."""
    return rf"(?<![A-Za-z\d])(?<!\d\.)(?:{'|'.join(patterns)})(?:(?![A-Za-z\d]|\.\d)|(?=T\d\d:))"


def _full_iban_pattern(groups: int, countries: str) -> str:
    return rf"(?:{countries})\d\d(?: [A-Z\d]{{4}}){{{groups - 1}}}"


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving its top-level domain, punctuation and case."""

    def encode_char(char: Column) -> Column:
        matching = F.filter(
            lit(list(ALPHABETS)), lambda chars: chars.contains(lower(char))
        )
        alphabet = coalesce(get(matching, 0), char)
        cased = when(alphabet.contains(char), alphabet).otherwise(upper(alphabet))
        return struct(cased.alias("alphabet"), (instr(cased, char) - 1).alias("digit"))

    def permute_chars(encoded: Column) -> Column:
        radices = transform(encoded["alphabet"], lambda alphabet: length(alphabet))
        digits = cipher.permute(encoded["digit"], radices)
        return zip_with(
            encoded["alphabet"],
            digits,
            lambda chars, i: substring(chars, i.cast("int") + 1, 1),
        )

    address_chars = split(regexp_replace(value, r"\.[^.]+\z", ""), "")
    permuted = let(transform(address_chars, encode_char), permute_chars)
    return concat_ws("", permuted, lit("."), substring_index(value, ".", -1))


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IBAN, preserving its country and letters and recomputing the check digits."""
    country, check_digits, account = (
        substring(value, *span) for span in ((1, 2), (3, 2), (5, length(value)))
    )

    def build_iban(new_account: Column) -> Column:
        new_check_digits = 98 - _modulo_97(concat(new_account, country, lit("00")))
        return format_string("%s%02d%s", country, new_check_digits, new_account)

    permuted = _replace_digits(
        account, _permute_decimal(_extract_digits(account), cipher)
    )
    return when(
        _modulo_97(concat(account, country, check_digits)) == 1,
        let(permuted, build_iban),
    )


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card, preserving the leading network digit and recomputing the Luhn digit."""

    def append_check_digit(payload: Column) -> Column:
        return array_append(
            payload, pmod(-_luhn_sum(array_append(payload, 0)), lit(10))
        )

    digits = _extract_digits(value)
    account = _permute_decimal(F.slice(digits, 2, size(digits) - 2), cipher)
    new_digits = let(array_prepend(account, digits[0]), append_check_digit)
    return when(_luhn_sum(digits) % 10 == 0, _replace_digits(value, new_digits))


def _split_card_numbers(run: Column) -> Column:
    """Split a run of four-digit groups at card number boundaries, scanning left to right."""

    def add_card_offsets(offsets: Column, start: Column) -> Column:
        window = substring(run, start + 1, CARD_WIDTH)
        is_card = window.rlike(f"^{CARD_ISSUER_PATTERN}") & (
            _luhn_sum(_extract_digits(window)) % 10 == 0
        )
        extended = concat(offsets, array(start, start + CARD_WIDTH))
        return when((start >= array_max(offsets)) & is_card, extended).otherwise(
            offsets
        )

    def split_at_offsets(offsets: Column) -> Column:
        ends = array_append(F.slice(offsets, 2, size(offsets)), length(run))
        return zip_with(
            offsets, ends, lambda start, end: substring(run, start + 1, end - start)
        )

    starts = sequence(lit(0), length(run) - CARD_WIDTH, lit(GROUP_WIDTH))
    return aggregate(starts, array(lit(0)), add_card_offsets, split_at_offsets)


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    def format_ssn(indices: Column) -> Column:
        area = indices[0] + 1 + (indices[0] + 1 >= UNUSED_SSN_AREA).cast("int")
        return format_string("%03d-%02d-%04d", area, indices[1] + 1, indices[2] + 1)

    area, group, serial = (
        split(value, "-").cast(LONG_ARRAY)[part] for part in range(3)
    )
    is_valid = (
        area.between(1, 899) & (area != UNUSED_SSN_AREA) & (group > 0) & (serial > 0)
    )
    indices = array(
        area - 1 - (area > UNUSED_SSN_AREA).cast("int"), group - 1, serial - 1
    )
    return when(
        is_valid, let(cipher.permute(indices, lit(list(SSN_RADICES))), format_ssn)
    )


def _pseudonymize_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    octets = split(value, r"\.").cast(LONG_ARRAY)
    permuted = cipher.permute(octets, lit([256] * 4)).cast("array<string>")
    return when(array_max(octets) < 256, concat_ws(".", permuted))


def _pseudonymize_ipv6(value: Column, cipher: FeistelCipher) -> Column:
    """Expand an IPv6 address to all eight hextets and pseudonymize all but the first."""
    head, tail = (
        array_remove(split(_ipv6_part(value, side), ":"), "") for side in range(2)
    )
    num_omitted = NUM_HEXTETS - size(head) - size(tail)
    hextets = F.slice(
        concat(head, array_repeat(lit("0"), num_omitted), tail), 2, NUM_HEXTETS - 1
    )
    numbers = transform(hextets, lambda hextet: conv(hextet, 16, 10))
    permuted = cipher.permute(numbers, lit([1 << 16] * (NUM_HEXTETS - 1)))
    formatted = concat_ws(
        ":", head[0], transform(permuted, lambda number: F.hex(number))
    )
    return when(num_omitted >= value.contains("::").cast("int"), lower(formatted))


def _ipv6_part(address: Column, side: int) -> Column:
    return split_part(address, lit("::"), lit(side + 1))


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a phone number, preserving its country code.

    A North American number therefore gets the same national digits with or without the leading 1.
    """
    digits = _extract_digits(value)
    num_digits = size(digits)
    prefix_length = greatest(
        num_digits - NATIONAL_PHONE_DIGITS, when(value.rlike(r"^\+[2-9]"), 2), lit(0)
    )
    national_digits = _permute_decimal(
        F.slice(digits, prefix_length + 1, num_digits), cipher
    )
    return _replace_digits(
        value, concat(F.slice(digits, 1, prefix_length), national_digits)
    )


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast(LONG_ARRAY)


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value`` with ``digits``, preserving all other characters."""
    separators = split(value, r"\d")
    return concat_ws(
        "", zip_with(separators, digits, lambda sep, digit: concat_ws("", sep, digit))
    )


def _permute_decimal(digits: Column, cipher: FeistelCipher) -> Column:
    return let(
        digits, lambda arr: cipher.permute(arr, array_repeat(lit(10), size(arr)))
    )


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return when(index % 2 == 1, doubled).otherwise(digit)

    terms = transform(reverse(digits), weight_digit)
    return aggregate(terms, lit(0).cast("long"), lambda acc, term: acc + term)


def _modulo_97(text: Column) -> Column:
    """Compute the mod-97 checksum, mapping the letters A to Z to the numbers 10 to 35."""
    chars = regexp_extract_all(text, lit("[0-9A-Z]"), 0)
    values = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
    return aggregate(
        values, lit(0), lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97
    )


# When candidates overlap, the leftmost match takes precedence, with ties broken by this order.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![\p{L}\p{N}])[\p{L}\p{N}][\p{L}\p{N}._%+'-]{0,63}+@"
        r"(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,63}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        _standalone_pattern(
            r"[A-Z]{2}\d\d[A-Z\d]{11,30}",
            rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(starmap(_full_iban_pattern, FULL_IBAN_GROUPS.items()))})",
            r"[A-Z]{2}\d\d(?: [A-Z\d]{4}){2,7} [A-Z\d]{0,3}\d",
        ),
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        _standalone_pattern(
            CARD_ISSUER_PATTERN + r"(?:\d{11,17}|\d\d(?:[ -]\d{4}){3})",
            r"3\d{3}[ -]\d{6}[ -]\d{4,5}",
        ),
        _pseudonymize_card,
        # Exclude a trailing group that starts a date or a card number with longer groups.
        CandidateSpan(
            _standalone_pattern(
                r"\d{4}(?:[ -]\d{4}){4,255}(?![-/]\d\d[-/]\d|[ -]\d{6}[ -]\d{4})"
            ),
            _split_card_numbers,
        ),
    ),
    PiiFormat("ssn", _standalone_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiFormat(
        "ipv4", _standalone_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ipv4
    ),
    PiiFormat(
        "ipv6",
        _standalone_pattern(
            rf"[23]\p{{XDigit}}{{3}}(?::{HEXTET_PATTERN}){{7}}",
            rf"[23]\p{{XDigit}}{{3}}(?::{HEXTET_PATTERN}){{1,6}}:(?:(?::{HEXTET_PATTERN}){{1,5}}|:)",
        ),
        _pseudonymize_ipv6,
    ),
    PiiFormat(
        "phone",
        _standalone_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}",
            r"\+1(?:[ .-]?\d){10}",
            r"\+[2-9](?:\)?[ .-]?\(?\d){7,14}(?![-/]\d)",
        ),
        _pseudonymize_phone,
    ),
    PiiFormat(
        "date", _standalone_pattern(*dates.NUMERIC_PATTERNS), dates.numeric_pseudonym
    ),
    PiiFormat(
        "date", _standalone_pattern(dates.TEXT_DATE_PATTERN), dates.spelled_pseudonym
    ),
)
