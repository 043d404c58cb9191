"""All addresses, numbers, dates and keys in these tests are synthetic."""

import random
import re
import unicodedata
from datetime import date, datetime, timedelta
from ipaddress import ip_address
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from catalogrec.llm import queries, settings
from catalogrec.llm.dates import DAY_RADICES, FIRST_DAY
from catalogrec.llm.feistel import FeistelCipher
from catalogrec.llm.pseudonyms import pseudonymize, restore
from catalogrec.llm.vocabulary import MONTHS
from catalogrec.session import overridden
from tests.llm.support import (
    assert_native_plan,
    collect_by_id,
    documents,
    generate_random_text,
    get_physical_plan,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import create_df

KEY = "test key"
VALID_IDENTIFIERS = {
    "Jo.Müller+7@mail.example.org": "email",
    "jo.müller+7@mail.example.org": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "AT611904300234573201": "iban",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "078-05-1120": "ssn",
    "899-99-9999": "ssn",
    "192.0.2.255": "ipv4",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+49 30 5550143": "phone",
    "2000-02-29": "date",
    "29.02.2000": "date",
    "02/29/2000": "date",
    "February 29, 2000": "date",
    "29 February 2000": "date",
}
INVALID_IDENTIFIERS = (
    "4111111111111112 41111111111111111111111 DE00370400440532013000 666-05-1120 078-00-1120 "
    "192.0.2.256 1.2.3.4.5 2001-02-29 1850-01-01 13/13/2000 00.00.0000 a4111111111111111b "
    "version 2.0. @home 12:30 1600000000006, 30 février 2000, Feb 30th, 2000, 5 mayors 2000, "
    "x[2000::2] 2001:1:2:3:4::5:6:7:8, 4111 1111 1111 1112 0000, "
    + " ".join(map(str, range(1990, 2030)))
)


@pytest.fixture(scope="module")
def pseudonyms(spark):
    docs = documents(
        spark,
        [(i, f"see ({value}), then") for i, value in enumerate(VALID_IDENTIFIERS)],
    )
    results = collect_by_id(pseudonymize(docs, KEY), "text", "replaced")
    for i, kind in enumerate(VALID_IDENTIFIERS.values()):
        text, (replacement,) = results[i]
        assert (text, replacement.kind) == (f"see ({replacement.value}), then", kind)
    return {value: results[i][1][0].value for i, value in enumerate(VALID_IDENTIFIERS)}


def shape(value):
    return [unicodedata.category(char) if char.isalnum() else char for char in value]


def digits(value):
    return re.sub(r"\D", "", value)


def apply_text_operator(spark, texts, operator=pseudonymize):
    results = collect_by_id(operator(documents(spark, enumerate(texts)), KEY), "text")
    return [results[i] for i in range(len(texts))]


def format_date_variants(day):
    en, fr, de, es = (MONTHS[language].split()[day.month - 1] for language in MONTHS)
    suffix = (
        "th"
        if 10 < day.day < 14
        else {1: "st", 2: "nd", 3: "rd"}.get(day.day % 10, "th")
    )
    day_month_variants = [
        f"{en.title()} {day.day}{suffix},",
        f"{day.day}{suffix} of {en}".upper(),
        f"{day.day} {fr}",
        f"{day.day}. {de.title()}",
        f"{day.day} de {es} de",
    ]
    long_dates = (f"{day_month} {day.year}" for day_month in day_month_variants)
    return "; ".join([day.isoformat(), f"{day:%d-%m-%Y}", *long_dates])


def test_cipher_is_invertible_permutation_of_domain(spark):
    domain = [
        list(digits) for digits in product(range(3), range(7), range(1), range(10))
    ]
    radices = lit([3, 7, 1, 10])
    value = col("value")
    permuted = FeistelCipher(KEY, "x").permute(value, radices)
    df = create_df(
        spark, [(element,) for element in domain], "value array<long>"
    ).select(
        value,
        permuted,
        FeistelCipher(KEY, "x", inverse=True).permute(permuted, radices),
        FeistelCipher("other key", "x").permute(value, radices),
        FeistelCipher(KEY, "y").permute(value, radices),
    )
    plaintext, encrypted, decrypted, *others = zip(*df.collect())
    assert sorted(encrypted) == domain and decrypted == plaintext
    assert all(
        sum(a == b for a, b in zip(encrypted, other)) < 8
        for other in (plaintext, *others)
    )


def test_pseudonyms_preserve_format_and_pass_validation(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value
        if VALID_IDENTIFIERS[value] not in ("ipv4", "date"):
            assert shape(pseudonym) == shape(value)
        if VALID_IDENTIFIERS[value] == "card":
            luhn_terms = (
                int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits(pseudonym)))
            )
            assert (
                sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
                and pseudonym[0] == value[0]
            )
        if VALID_IDENTIFIERS[value] == "iban":
            rearranged = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in rearranged)) % 97 == 1
    assert [int(octet) < 256 for octet in pseudonyms["192.0.2.255"].split(".")] == [
        True
    ] * 4
    assert pseudonyms["+49 30 5550143"].startswith("+49 ")
    assert (date(2100, 1, 1) - FIRST_DAY).days == DAY_RADICES[0] * DAY_RADICES[1]


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    values = list(pseudonyms.values())
    assert values[0].lower() == values[1]
    assert digits(pseudonyms["4111 1111 1111 1111"]) == pseudonyms["4111111111111111"]
    assert digits(pseudonyms["+1 (202) 555-0143"]) == "1" + digits(
        pseudonyms["202-555-0143"]
    )
    date_formats = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y")
    assert len(set(map(datetime.strptime, values[-5:], date_formats))) == 1


def test_date_pseudonyms_are_consistent_across_languages_and_case(spark):
    texts = [
        format_date_variants(date(1980, 1, 1) + timedelta(days))
        for days in range(0, 366, 5)
    ]
    pseudonymized = apply_text_operator(spark, texts)
    assert pseudonymized == [
        format_date_variants(date.fromisoformat(text[:10])) for text in pseudonymized
    ]
    assert not set(pseudonymized) & set(texts)
    assert apply_text_operator(spark, pseudonymized, restore) == texts


def test_preserves_abbreviated_months_zero_padding_and_french_ordinal(spark):
    iso, abbreviated, french = apply_text_operator(
        spark, ["1980-08-01", "01-Aug-1980", "1er août 1980"]
    )
    day = date.fromisoformat(iso)
    assert abbreviated == f"{day:%d-%b-%Y}" and french.replace(
        "1er", "1"
    ) in format_date_variants(day)


def test_compressed_and_exploded_ipv6_addresses_share_pseudonym(spark):
    addresses = [
        ip_address(ip) for ip in ("2001:db8::1", "2001:db8::", "2001:db8:a::8a2e:7:1")
    ]
    pseudonymized = apply_text_operator(
        spark, [f"{ip} {ip.exploded.upper()}" for ip in addresses]
    )
    for address, text, restored in zip(
        addresses, pseudonymized, apply_text_operator(spark, pseudonymized, restore)
    ):
        (pseudonym,) = set(map(ip_address, text.split()))
        assert pseudonym != address and set(map(ip_address, restored.split())) == {
            address
        }


def test_detects_identifiers_adjacent_to_numbers(spark):
    values = {
        "card": "4111 1111 1111 1111",
        "other": "5555-5555-5555-4444",
        "longer": "3782 822463 10005",
        "iban": "BE68 5390 0754 7034",
        "day": "2000-02-29",
        "email": "o'hara@example.org",
    }
    templates = [
        "in 2024 {card} paid",
        "pin 4322 {card} {other} 0007",
        "0001 {card} {day}",
        "{card} {longer}",
        "{iban} 2024",
        "{iban} {day}",
        "card_{card}_{day}.txt '{email}'",
        " ".join(["{card}"] * 200),
    ]
    replacements = dict(zip(values, apply_text_operator(spark, list(values.values()))))
    assert not set(replacements.values()) & set(values.values()) and not replacements[
        "email"
    ].startswith("o'")
    pseudonymized = apply_text_operator(
        spark, [template.format(**values) for template in templates]
    )
    assert pseudonymized == [template.format(**replacements) for template in templates]


def test_replaces_first_of_overlapping_valid_card_numbers(spark):
    first, overlapping = apply_text_operator(
        spark, ["4321 4111 1111 1111", "4321 4111 1111 1111 1111"]
    )
    assert overlapping == f"{first} 1111" and "4111 1111" not in overlapping


def test_adjacent_identifiers_at_end_of_long_text_round_trip(spark, pseudonyms):
    filler = f"{generate_random_text(50_000, seed=1)} {'a' * 100_000} {'7' * 100_000} {'a.' * 20_000}"
    pseudonymized = (
        pseudonymize(
            documents(spark, [(1, " ".join([filler, *VALID_IDENTIFIERS]))]), KEY
        )
        .first()
        .text
    )
    assert pseudonymized == " ".join([filler, *pseudonyms.values()])
    assert restore(
        documents(spark, [(1, pseudonymized)]), KEY
    ).first().text == " ".join([filler, *VALID_IDENTIFIERS])


def test_fuzzed_text_changes_only_when_replacements_are_reported(spark):
    fragments = "4111 1111 2024 1 05 31 1er 2nd de May Auguſt APRİL août 2001 db8 BE68 a@b.co 🎵"
    separators = [" ", " ", " ", "-", ":", "::", ".", ", ", "/", ""]
    rng = random.Random(0)
    texts = [
        "".join(
            word + rng.choice(separators)
            for word in rng.choices(fragments.split(), k=12)
        )
        for _ in range(1000)
    ]
    actual = collect_by_id(
        pseudonymize(documents(spark, enumerate(texts)), KEY), "text", "replaced"
    )
    for doc_id, (text, replaced) in actual.items():
        assert (
            all(entry.value in text for entry in replaced)
            if replaced
            else text == texts[doc_id]
        )
    assert (
        len({entry.kind for _, replaced in actual.values() for entry in replaced}) > 2
    )


def test_invalid_identifiers_and_edge_case_rows_are_unchanged(spark):
    rows = [
        (1, INVALID_IDENTIFIERS),
        (1, INVALID_IDENTIFIERS),
        (None, "plain"),
        (2, ""),
        (3, None),
    ]
    result = pseudonymize(
        add_conflicting_columns(documents(spark, rows), "replaced", "_fields"), KEY
    )
    assert result.collect() == [(*row, [], "clutter") for row in rows]
    with pytest.raises(ValueError, match="key"):
        pseudonymize(result, "")


def test_query_pseudonymizes_pii_with_session_key_without_python_udfs(
    spark, medium_folder
):
    with overridden(spark, settings.PSEUDONYM_KEY_CONF, KEY):
        result = queries.pseudonymized_documents(spark, medium_folder)
    assert_native_plan(result)
    assert "Exchange" not in get_physical_plan(result)
    pseudonymized = collect_by_id(result, "text")
    texts = dict(row[:2] for row in read_table_rows(medium_folder, "documents"))
    pii_pattern = re.compile(r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+")
    leaks = [
        value in pseudonymized[doc_id]
        for doc_id, text in texts.items()
        for value in pii_pattern.findall(text)
    ]
    assert len(leaks) > 20 and not any(leaks)
    assert (
        collect_by_id(restore(documents(spark, pseudonymized.items()), KEY), "text")
        == texts
    )
