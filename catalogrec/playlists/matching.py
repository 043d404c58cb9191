"""Resolve playlist songs to catalogue tracks by exact, normalized or fuzzy matching.

Matching runs per distinct song rather than per entry. ``credited_names`` is the output of
``baskets.track_artist_names``. Normalized and fuzzy matching join on names many times, so they
use shuffle joins instead of broadcasting the name tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    get,
    isnull,
    length,
    levenshtein,
    lit,
    overlay,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substring,
    when,
    zip_with,
)

from catalogrec.functions.text import folded, strip_accents, strip_punctuation
from catalogrec.operators.joins import (
    lookup_join,
    force_shuffle_join,
    anti_join,
    semi_join,
    union_all,
)
from catalogrec.operators.ranking import top_k
from catalogrec.playlists.baskets import SONG, build_song_lookup
from catalogrec.session import task_count
from catalogrec.storage.scratch import materialize

NORMALIZED_NAME_KEY = ["folded_artist", "folded_title"]
CORE_NAME_KEY = ["artist", "title"]
LOOKUP_KEY = ["artist", "has_notes", "key"]

# Keywords that mark a dash suffix or bracketed text as an edition or featured-artist note.
EDITION_WORDS = (
    "acoustic|bonus|deluxe|demo|edit|edition|explicit|feat|featuring|ft|live|mix|mono"
    "|remaster|remastered|remix|stereo|version"
)
EDITION_NOTE_PATTERN = (
    rf"(?: - (?=[^-]*?\b(?:{EDITION_WORDS})\b)(?:(?! - | [(\[]).)*+"
    rf"| [(\[](?=[^()\[\]]*?\b(?:{EDITION_WORDS})\b)[^()\[\]]*+[)\]])"
)
FEATURED_ARTIST_PATTERN = r" [(\[]?(?:feat|featuring|ft)\.? .*"
# The last name in a list. Treated as a featured artist unless the full list is a catalogue artist.
TRAILING_ARTIST_PATTERN = r"(?: &|,) (?:(?! & |, ).)*+\z"
# Digits and Roman numerals up to 39, which distinguish parts and volumes.
NUMERAL_PATTERN = r"\p{N}+|\b(?=[ivx])x{0,3}(?:ix|iv|v?i{0,3})\b(?<=[ivx])"

# Below this length, a one-character difference is more likely a different name than a typo.
MIN_TYPO_MATCH_LENGTH = 8

FUZZY_METHODS = ["spelling", "added_note", "other_edition", "typo"]


def count_song_entries(playlist: DataFrame) -> DataFrame:
    """Count the playlist ``entries`` for each distinct artist and track name pair."""
    return playlist.groupBy(*SONG).agg(count("*").alias("entries"))


def resolve_song_names(playlist: DataFrame, credited_names: DataFrame) -> DataFrame:
    """Return each song's exact match count and a ``status`` that explains the outcome."""
    song_lookup = build_song_lookup(credited_names)
    match_counts = song_lookup.groupBy(*SONG).agg(
        count_distinct("track_id").alias("matches")
    )
    known_artists = song_lookup.select(
        "artistname", lit(True).alias("known")
    ).distinct()
    status = (
        when(isnull("artistname") | isnull("trackname"), "missing_name")
        .when(col("matches") == 1, "unique")
        .when(col("matches") > 1, "ambiguous")
        .when(col("known"), "unknown_track")
        .otherwise("unknown_artist")
    )
    songs = (
        count_song_entries(playlist)
        .join(match_counts, SONG, "left")
        .fillna(0, "matches")
    )
    return lookup_join(songs, known_artists, "artistname", "left").select(
        *songs.columns, status.alias("status")
    )


def find_normalized_matches(
    playlist: DataFrame, credited_names: DataFrame
) -> DataFrame:
    """Match songs that differ from the catalogue only in case, whitespace or Unicode form."""
    song_lookup = build_song_lookup(credited_names)
    unmatched = _songs_without_exact_match(count_song_entries(playlist), song_lookup)
    return _match_normalized(unmatched, _with_normalized_names(song_lookup))


def find_fuzzy_matches(playlist: DataFrame, credited_names: DataFrame) -> DataFrame:
    """Return the best fuzzy match for each song with no exact or normalized match.

    Accents, punctuation and featured artists in the artist name are ignored. ``method`` is the
    first of the following to find a track, in decreasing order of confidence:

    - ``spelling``: the titles are equal.
    - ``added_note``: the titles are equal after removing the song's last edition note.
    - ``other_edition``: the titles are equal after removing all edition notes.
    - ``typo``: either the artist or the title differs by a single edit.
    """
    song_lookup = build_song_lookup(credited_names)
    return _match_fuzzy(
        _songs_without_exact_match(count_song_entries(playlist), song_lookup),
        _canonicalize_tracks(song_lookup),
    )


def find_best_matches(playlist: DataFrame, credited_names: DataFrame) -> DataFrame:
    """Return each song with its ``entries`` count, best ``track_id`` and match ``method``.

    In priority order, the methods are ``exact``, ``normalized``, those of ``find_fuzzy_matches``,
    and finally ``unmatched``.
    """
    songs = materialize(count_song_entries(playlist))
    song_lookup = build_song_lookup(credited_names)
    unmatched = materialize(_songs_without_exact_match(songs, song_lookup))
    tracks = _canonicalize_tracks(song_lookup)
    matches_by_method = {
        "exact": songs.join(force_shuffle_join(song_lookup), SONG),
        "normalized": _match_normalized(unmatched, tracks),
    }
    strict_matches = union_all(
        df.withColumn("method", lit(method)) for method, df in matches_by_method.items()
    )
    deduplicated = strict_matches.groupBy(*SONG, "method").agg(
        F.min("track_id").alias("track_id")
    )
    matches = deduplicated.unionByName(
        _match_fuzzy(unmatched, tracks).select(*deduplicated.columns)
    )
    return lookup_join(songs, force_shuffle_join(matches), SONG, "left").fillna(
        "unmatched", "method"
    )


def _match_normalized(unmatched: DataFrame, tracks: DataFrame) -> DataFrame:
    track_lookup = tracks.select(*NORMALIZED_NAME_KEY, "track_id").distinct()
    return unmatched.join(force_shuffle_join(track_lookup), NORMALIZED_NAME_KEY).select(
        *SONG, "track_id", "entries"
    )


def _match_fuzzy(unmatched: DataFrame, tracks: DataFrame) -> DataFrame:
    songs = _spread(
        anti_join(unmatched, force_shuffle_join(tracks), *NORMALIZED_NAME_KEY)
    )
    # Materialize so the optimizer does not inline the regexes into the next join's conditions.
    songs = materialize(
        _strip_trailing_artists(materialize(_with_canonical_names(songs)), tracks)
    )
    candidates = lookup_join(
        _generate_candidate_keys(songs, tracks),
        force_shuffle_join(_build_title_lookup(tracks)),
        LOOKUP_KEY,
    )
    method = get(lit(FUZZY_METHODS), "tier").alias("method")
    return top_k(candidates, SONG, ["tier", "track_id"], 1).select(
        *SONG, "track_id", "artist_name", "track_name", "entries", method
    )


def _songs_without_exact_match(songs: DataFrame, song_lookup: DataFrame) -> DataFrame:
    return _with_normalized_names(
        anti_join(songs, force_shuffle_join(song_lookup), *SONG)
    )


def _canonicalize_tracks(song_lookup: DataFrame) -> DataFrame:
    return materialize(
        _with_canonical_names(_with_normalized_names(_spread(song_lookup)))
    )


def _spread(songs: DataFrame) -> DataFrame:
    """Repartition across all cores, since the data is small but the regexes are CPU-intensive."""
    return songs.repartition(task_count(songs.sparkSession))


def _with_normalized_names(songs: DataFrame) -> DataFrame:
    normalized = songs.withColumns(
        {
            target: folded(col(source))
            for target, source in zip(NORMALIZED_NAME_KEY, SONG)
        }
    )
    return normalized.filter("folded_artist != '' AND folded_title != ''")


def _with_canonical_names(songs: DataFrame) -> DataFrame:
    """Add the canonical ``artist`` and three title variants.

    ``full_title`` keeps all edition notes, ``shorter_title`` drops the last, ``title`` drops all.
    """

    def strip_pattern(column: str, pattern: str) -> Column:
        return strip_punctuation(regexp_replace(column, pattern, ""))

    unaccented = songs.withColumns(
        {
            target: strip_accents(col(source))
            for target, source in zip(CORE_NAME_KEY, NORMALIZED_NAME_KEY)
        }
    )
    return unaccented.withColumns(
        {
            "artist": strip_pattern("artist", FEATURED_ARTIST_PATTERN),
            "full_title": strip_punctuation(col("title")),
            "shorter_title": strip_pattern("title", rf"{EDITION_NOTE_PATTERN}\z"),
            "title": strip_pattern(
                "title", f"{EDITION_NOTE_PATTERN}|{FEATURED_ARTIST_PATTERN}"
            ),
        }
    )


def _strip_trailing_artists(songs: DataFrame, tracks: DataFrame) -> DataFrame:
    known_artists = tracks.select("artist", lit(True).alias("known")).distinct()
    primary_artist = strip_punctuation(
        regexp_replace(strip_accents(col("folded_artist")), TRAILING_ARTIST_PATTERN, "")
    )
    should_strip = isnull("known") & ~col("folded_artist").rlike(
        FEATURED_ARTIST_PATTERN
    )
    artist = when(should_strip, primary_artist).otherwise(col("artist"))
    flagged = lookup_join(songs, force_shuffle_join(known_artists), "artist", "left")
    return flagged.withColumn("artist", artist).drop("known")


def _build_title_lookup(tracks: DataFrame) -> DataFrame:
    """Map each artist and title, with and without edition notes, to the shortest-named track."""
    keyed_tracks = tracks.selectExpr(
        "track_id",
        "artistname AS artist_name",
        "trackname AS track_name",
        "artist",
        "stack(2, true, full_title, false, title) AS (has_notes, key)",
    )
    order_by = [length("track_name"), "track_id", "track_name", "artist_name"]
    return top_k(keyed_tracks, LOOKUP_KEY, order_by, 1).drop("rank")


def _generate_candidate_keys(songs: DataFrame, tracks: DataFrame) -> DataFrame:
    """Generate candidate join keys for each song. ``tier`` is an index into ``FUZZY_METHODS``."""
    uncorrected_keys = songs.selectExpr(
        *SONG,
        "entries",
        "artist",
        "stack(3, 0, true, full_title, 1, true, shorter_title, 2, false, title) "
        "AS (tier, has_notes, key)",
    )
    known_names = force_shuffle_join(tracks.select(*CORE_NAME_KEY).distinct())
    unmatched_names = materialize(
        songs.select(*CORE_NAME_KEY)
        .distinct()
        .join(known_names, CORE_NAME_KEY, "left_anti")
    )
    corrections = force_shuffle_join(
        materialize(_find_typo_corrections(unmatched_names, known_names))
    )
    corrected_keys = songs.join(corrections, CORE_NAME_KEY).selectExpr(
        *SONG,
        "entries",
        "meant_artist AS artist",
        "3 tier",
        "false has_notes",
        "meant_title key",
    )
    return uncorrected_keys.unionByName(corrected_keys)


def _find_typo_corrections(
    unmatched_names: DataFrame, known_names: DataFrame
) -> DataFrame:
    """Find single-edit corrections to either the title (for the same artist) or the artist."""
    title_corrections = _match_single_edit_names(
        unmatched_names,
        semi_join(known_names, unmatched_names, "artist"),
        "title",
        "artist",
    )
    known_artists = known_names.select("artist").distinct()
    unmatched_artists = (
        unmatched_names.select("artist")
        .distinct()
        .join(known_artists, "artist", "left_anti")
    )
    artist_matches = force_shuffle_join(
        _match_single_edit_names(unmatched_artists, known_artists, "artist")
    )
    artist_corrections = lookup_join(unmatched_names, artist_matches, "artist")
    return title_corrections.withColumn("meant_artist", col("artist")).unionByName(
        artist_corrections.withColumn("meant_title", col("title"))
    )


def _match_single_edit_names(
    unmatched_names: DataFrame, known_names: DataFrame, column: str, *blocking_keys: str
) -> DataFrame:
    """Pair each name in ``column`` with the known names one edit away, as ``meant_<column>``.

    Uses symmetric deletion: two names that differ by one insertion, deletion, substitution or
    adjacent transposition become equal after deleting at most one character from each. Joining on
    these variants finds candidates without comparing all of an artist's titles, and each candidate
    is then verified. Numerals matching ``NUMERAL_PATTERN`` are never corrected.
    """

    def generate_deletion_keys(df: DataFrame) -> DataFrame:
        return (
            df.filter(length(column) >= MIN_TYPO_MATCH_LENGTH)
            .select(
                *blocking_keys,
                column,
                regexp_extract_all(column, lit(NUMERAL_PATTERN), 0).alias("numbers"),
            )
            .selectExpr("*", f"explode(sequence(0, length({column}))) AS i")
            .selectExpr(
                *blocking_keys,
                column,
                f"xxhash64(numbers, left({column}, i) || substr({column}, i + 2)) AS key",
            )
        )

    known_variants = force_shuffle_join(
        generate_deletion_keys(known_names).withColumnRenamed(column, f"meant_{column}")
    )
    candidates = (
        generate_deletion_keys(unmatched_names)
        .join(known_variants, [*blocking_keys, "key"])
        .drop("key")
        .distinct()
    )
    return candidates.filter(_is_single_edit(col(column), col(f"meant_{column}")))


def _is_single_edit(left: Column, right: Column) -> Column:
    """Check for a single insertion, deletion, substitution or adjacent transposition."""
    chars_equal = zip_with(
        split(left, ""), split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    first_mismatch = array_position(chars_equal, False).cast("int")
    transposed = overlay(
        left, reverse(substring(left, first_mismatch, 2)), first_mismatch
    )
    return (levenshtein(left, right, 1) == 1) | (transposed == right)
