"""Allowing and blocking URLs by lists of any size, with built-in functions only.

A URL is looked up under each suffix of its host and each prefix of its path that has a listed
length. A blocked Bloom filter of the list stops nearly all of these keys before any shuffle, first
by host and then by host and path. An exact join with the list removes the false positives.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    least,
    left,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from catalogrec.llm.bloom import BloomFilter
from catalogrec.llm.corpus import unique_column_name
from catalogrec.llm.urls import (
    canonical_host,
    canonical_resource,
    extract_host,
    lower_ascii,
    extract_path,
)
from catalogrec.operators.joins import broadcast_if_small, lookup_join
from catalogrec.storage.scratch import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
# Ends a canonical URL, which cannot contain it, so that an entry can name one page only.
END_MARKER = "#"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, keys_per_block: float = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the ``rule`` that fits them and a ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the
    path starts with the rule's. The longest wins, then the longer host, then block over allow.
    Where none fits the URL as written, ``rule`` is null and the URL's canonical form is looked up,
    so a port or an escape evades nothing. ``decided_by`` names the rule of either kind. Without
    one, the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path and fits no rule. A rule without
    a host or verdict is ignored, and one with a null path fits all paths. Repeated rows and long
    URLs are judged like any other. Columns with the name of a result are replaced, and either table
    may be empty. ``keys_per_block`` sizes the filter and never changes a result.
    """
    url = col("url")
    hit = unique_column_name(pages, "_hit")
    readings = array(
        _url_variant(extract_host(url), extract_path(url), as_written=True),
        _url_variant(canonical_host(url), _exact_match_path(url), as_written=False),
    )
    fitting = _RuleMatcher.of(rules, keys_per_block).fitting(
        pages.select("url", inline(readings))
    )
    rule = concat("host", "path")
    precedence = struct(
        "as_written", F.length(rule), F.length("host"), rule.alias("rule"), "verdict"
    )
    hits = fitting.groupBy("url").agg(F.max(precedence).alias("best"))
    found = hits.select(struct("url", "best.*").alias(hit))
    best = col(hit)
    judged = pages.join(found, url.eqNullSafe(best["url"]), "left").withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "rule": when(best["as_written"], best["rule"]),
            "verdict": coalesce(best["verdict"], lit(default)),
            "decided_by": best["rule"],
        }
    )
    return judged.drop(hit)


def build_exact_url_rules(listed: DataFrame, verdict: str = BLOCK) -> DataFrame:
    """Rules that each fit one listed ``url`` in any spelling, and no longer path.

    A listed ``www.`` host stands for its domain, and so also for mirrors such as ``m.``.
    """
    url = col("url")
    return listed.select(
        regexp_replace(canonical_host(url), r"^www\.(?=.+\.)", "").alias("host"),
        _exact_match_path(url).alias("path"),
        lit(verdict).alias("verdict"),
    )


class _RuleMatcher(NamedTuple):
    entries: DataFrame
    bloom: BloomFilter
    most_labels: int
    path_lengths: list[int]

    @classmethod
    def of(cls, rules: DataFrame, keys_per_block: float) -> Self:
        distinct = (
            rules.filter((col("host") != "") & col("verdict").isNotNull())
            .groupBy(
                lower_ascii("host").alias("host"),
                coalesce("path", lit("")).alias("path"),
            )
            .agg(F.max("verdict").alias("verdict"))
        )
        entries, (count, most_labels, path_lengths) = materialize_with_metrics(
            distinct,
            F.count("*"),
            F.max(size(split("host", r"\."))),
            collect_set(F.length("path")),
        )
        keys = entries.select(explode(array(xxhash64("host"), _key_hash())))
        bloom = BloomFilter.of(keys, 2 * count, keys_per_block)
        return cls(
            broadcast_if_small(entries, count),
            bloom,
            most_labels or 1,
            sorted(path_lengths),
        )

    def fitting(self, urls: DataFrame) -> DataFrame:
        """Replace each URL's ``host`` and ``path`` by those of every rule that fits it."""
        labels = least(size(split("host", r"\.")), lit(self.most_labels))
        domains = transform(
            sequence(lit(1), labels),
            lambda count: call_function(
                "substring_index", col("host"), lit("."), -count
            ),
        )
        lengths = F.filter(
            lit(self.path_lengths).cast("array<int>"),
            lambda length: length <= F.length("path"),
        )
        prefixes = transform(lengths, lambda length: left("path", length))
        hosts = self.bloom.possible(
            urls.withColumn("host", explode(domains)), xxhash64("host")
        )
        keys = self.bloom.possible(
            hosts.withColumn("path", explode(prefixes)), _key_hash()
        )
        return lookup_join(keys, self.entries, ["host", "path"])


def _key_hash() -> Column:
    return xxhash64("host", "path")


def _exact_match_path(url: Column) -> Column:
    return concat(canonical_resource(url), lit(END_MARKER))


def _url_variant(host: Column, path: Column, as_written: bool) -> Column:
    return struct(
        lit(as_written).alias("as_written"), host.alias("host"), path.alias("path")
    )
