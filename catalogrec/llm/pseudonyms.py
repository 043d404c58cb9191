"""Replacing personal data by keyed pseudonyms of the same format, with built-in functions only.

Equal values get equal pseudonyms in every document and run, and different values different ones,
without a mapping table or a shuffle. Whoever has the key can undo the replacement. The key is part
of the query plan, so plans and event logs need the same protection as the key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    flatten,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from catalogrec.llm.corpus import let, with_struct_fields
from catalogrec.llm.feistel import FeistelCipher
from catalogrec.llm.personal_data import PII_FORMATS, PiiFormat

# Every format holds one of these characters, so other texts need no search.
PII_PREFILTER_PATTERN = r"[\d@]"
FINDINGS_TYPE = "array<struct<kind: string, value: string>>"


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace the valid values in ``text``, and list them as ``replaced``, by kind and pseudonym.

    A candidate that fails its check, such as a card number with a wrong check digit or the 30th of
    February, stays, like all other text. A null text stays null and has no findings. Texts are
    searched whole, in linear time. Repeated rows get equal results, an earlier ``replaced`` column
    is overwritten, other columns pass through, and an empty table stays empty.
    """
    return with_struct_fields(
        docs, _replace_pii(col("text"), key, formats, inverse=False)
    )


def restore(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Undo ``pseudonymize``.

    The same value may come back in another spelling: padded or not, with its month in full or its
    zeros written out. A pseudonym that can be read in two ways may not come back: a date whose day
    and month can swap, or a card number that passes the check with the groups before it as well.
    """
    return with_struct_fields(
        docs, _replace_pii(col("text"), key, formats, inverse=True)
    )


def _replace_pii(
    text: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    if not key:
        raise ValueError("pseudonyms need a key")
    runs = [own.run for own in formats if own.run]
    pattern = "|".join(f"(?:{own.pattern})" for own in (*runs, *formats))

    def candidates(match: Column) -> Column:
        cuts = (
            when(_is_full_match(match, own.pattern), own.cut(match)) for own in runs
        )
        return coalesce(*cuts, array(match))

    def replacement(candidate: Column) -> Column:
        def as_format(own: PiiFormat) -> Column:
            pseudonym = own.pseudonym(candidate, FeistelCipher(key, own.kind, inverse))
            finding = struct(lit(own.kind).alias("kind"), pseudonym.alias("value"))
            return when(_is_full_match(candidate, own.pattern), finding)

        return struct(
            candidate.alias("old"), coalesce(*map(as_format, formats)).alias("new")
        )

    def followed(gap: Column, pieces: Column) -> Column:
        values = transform(
            pieces, lambda own: coalesce(own["new"]["value"], own["old"])
        )
        return concat_ws("", gap, values)

    def spliced(found: Column) -> Column:
        parts = zip_with(split(text, pattern), found, followed)
        valid = F.filter(
            flatten(found)["new"], lambda finding: finding["value"].isNotNull()
        )
        return struct(concat_ws("", parts).alias("text"), valid.alias("replaced"))

    matches = regexp_extract_all(text, lit(pattern), 0)
    found = transform(matches, lambda match: transform(candidates(match), replacement))
    untouched = struct(
        text.alias("text"), array().cast(FINDINGS_TYPE).alias("replaced")
    )
    return when(text.rlike(PII_PREFILTER_PATTERN), let(found, spliced)).otherwise(
        untouched
    )


def _is_full_match(value: Column, pattern: str) -> Column:
    return value.rlike(rf"\A(?:{pattern})\z")
