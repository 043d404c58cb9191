"""Column expressions for parsing and canonicalizing URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
)

URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters used only for visitor tracking.
TRACKING_PARAM_PATTERN = r"^(?i:utm_\w+|fbclid|gclid|msclkid)(?:=|$)"
# Percent-encoded unreserved characters: letters, digits and "-._~" (RFC 3986).
UNRESERVED_ESCAPE_PATTERN = r"^%(?i:2[de]|3\d|[46][1-9a-f]|[57][\da]|5f|7e)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL has no ``://``.
    """
    return lower_ascii(_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return _part(url, 2)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def canonical_host(url: Column) -> Column:
    """Return the host without userinfo, port, redundant dots or whitespace."""
    hostname = regexp_replace(extract_host(url), r"(?s)^.*@|:\d*\s*\z|\s", "")
    return concat_ws(".", array_remove(split(hostname, r"\."), ""))


def canonical_resource(url: Column) -> Column:
    """Return the path and query, normalized so that equivalent URLs compare equal.

    Decodes percent-encoded unreserved characters, resolves empty and dot segments, drops tracking
    parameters and sorts the remaining ones. The scheme and fragment are ignored.
    """
    path = _normalize_escapes(rtrim(extract_path(url)))
    resolved_path = aggregate(split(path, "/"), lit(""), _resolve_path_segment)
    is_directory = path.rlike(r"(?:^|/)\.{0,2}\z")
    parameters = F.filter(
        split(_normalize_escapes(rtrim(_part(url, 3))), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(TRACKING_PARAM_PATTERN),
    )
    query = nullif(concat_ws("&", sort_array(parameters)), lit(""))
    return concat_ws("?", concat_ws("", resolved_path, when(is_directory, "/")), query)


def _part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), URL_PARTS_PATTERN, group_index)


def _resolve_path_segment(path: Column, segment: Column) -> Column:
    return (
        when(segment.isin("", "."), path)
        .when(segment == "..", regexp_replace(path, r"/[^/]*+\z", ""))
        .otherwise(concat_ws("/", path, segment))
    )


def _normalize_escapes(text: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        hex_code = substring(part, 2, 2)
        rest = substr(part, lit(4))
        return (
            when(
                part.rlike(UNRESERVED_ESCAPE_PATTERN),
                concat(unhex(hex_code).cast("string"), rest),
            )
            .when(
                part.rlike(r"^%\p{XDigit}{2}"), concat(lit("%"), upper(hex_code), rest)
            )
            .otherwise(part)
        )

    return concat_ws("", transform(split(text, "(?=%)"), normalize_escape))
