import random

import pytest
from pyspark.sql.functions import col, xxhash64

from catalogrec.llm import queries
from catalogrec.llm.bloom import BloomFilter
from catalogrec.llm.url_filter import apply_url_rules, build_exact_url_rules
from catalogrec.llm.urls import canonical_host, canonical_resource
from catalogrec.operators import joins
from tests.llm.support import assert_native_plan, collect_by_id, add_conflicting_columns
from tests.support import assert_same_rows, create_df


def create_urls_df(spark, urls):
    return create_df(spark, [(url,) for url in urls], "url string")


def create_rules_df(spark, rows):
    return create_df(spark, rows, "host string, path string, verdict string")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(20_000)
    key_hash = xxhash64("id")
    bloom = BloomFilter.of(keys.select(key_hash), 20_000, keys_per_block=4)
    assert bloom.possible(keys, key_hash).count() == 20_000
    assert 0 < bloom.possible(spark.range(20_000, 120_000), key_hash).count() < 600


@pytest.mark.parametrize(
    "overfull", [False, True], ids=["sparse filter", "overfull filter"]
)
def test_longest_rule_match_agrees_with_brute_force(spark, monkeypatch, overfull):
    if overfull:
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    rng = random.Random(0)

    def generate_host_and_path(max_parts):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c", "d"], k=rng.randint(1, max_parts))
        )
        return host, "/" + "".join(rng.choices("xyz", k=rng.randint(0, max_parts)))

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(40)
    ]
    expected = {}
    for host, path in (generate_host_and_path(4) for _ in range(600)):
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected[f"http://{host}{path}?q"] = max(
            matching_rules, default=(None, "review")
        )[-2:]
    pages = create_urls_df(spark, expected)
    keys_per_block = 1000 if overfull else 4
    result = apply_url_rules(
        pages, create_rules_df(spark, rules), "review", keys_per_block
    )
    assert collect_by_id(result, "rule", "verdict") == expected
    assert {verdict for _, verdict in expected.values()} == {"allow", "block", "review"}


def test_canonicalizes_host_and_resource(spark):
    expected = {
        "HTTP://user:pw@WWW.Example.ORG.:8080": ("www.example.org", "/"),
        "https://a/x//y/./../%7Ez/%2f%41?b=2&utm_source=f&a=1&#top": (
            "a",
            "/x/~z/%2FA?a=1&b=2",
        ),
        "http://a/../../x/..": ("a", "/"),
        "http://a/x/?gclid=1 ": ("a", "/x/"),
        "http://[::1]:80/100%": ("[::1]", "/100%"),
        None: ("", "/"),
    }
    url = col("url")
    result = create_urls_df(spark, expected).select(
        url, canonical_host(url), canonical_resource(url)
    )
    assert_same_rows(
        result, [(raw_url, *canonical) for raw_url, canonical in expected.items()]
    )


def test_exact_url_rule_blocks_only_equivalent_urls(spark):
    blocked = [
        "https://bad.test/a?x=1&y=2",
        "http://M.bad.test:80/b/../%61?y=2&utm_id=7&x=1#z",
    ]
    allowed = [
        "http://bad.test/a",
        "http://bad.test/a?x=1&y=22",
        "http://notbad.test/a?x=1&y=2",
    ]
    rules = build_exact_url_rules(
        create_urls_df(spark, ["http://www.bad.test/a?x=1&y=2", "no scheme", None])
    )
    verdicts = collect_by_id(
        apply_url_rules(create_urls_df(spark, blocked + allowed), rules), "verdict"
    )
    assert verdicts == dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")


def test_handles_edge_case_urls_and_rules(spark):
    long_host = "a." * 20_000 + "example.org"
    long_path = "/es/" + "x/" * 20_000
    expected = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        (
            "x://É.Example.ORG/es/://y",
            "É.example.org",
            "/es/://y",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "block"),
        ("http://tie.net", "tie.net", "", "tie.net", "block"),
        (
            f"http://{long_host}{long_path}",
            long_host,
            long_path,
            "example.org/es/",
            "block",
        ),
    ]
    edge_case_rules = [("TIE.net", None, "allow"), ("tie.net", "", "block")]
    edge_case_rules += [(None, "/", "block"), ("", "", "block"), ("org", "/E", None)]
    rules = add_conflicting_columns(
        create_rules_df(spark, [*queries.URL_RULES, *edge_case_rules]), "url"
    )
    pages = add_conflicting_columns(
        create_urls_df(spark, [row[0] for row in expected]), "host", "verdict", "_hit"
    )
    result = apply_url_rules(pages, rules)
    assert_native_plan(result)
    columns = ("url", "host", "path", "rule", "verdict", "_hit")
    assert_same_rows(result.select(*columns), [(*row, "clutter") for row in expected])
    assert set(
        collect_by_id(
            apply_url_rules(pages, create_rules_df(spark, [])), "verdict"
        ).values()
    ) == {"allow"}
