"""What the batch jobs return, in plain DuckDB SQL. The tests compare the two."""

from catalogrec.catalog import sql as catalog
from catalogrec.playlists.sql import FREQUENT_TRACK_SETS, TRACK_ASSOCIATION_RULES
from catalogrec.sound.sql import IS_COMPLETE, TRACK_FEATURE_ROWS

_RANKINGS = {
    "top_tracks": catalog.TOP_TRACKS,
    "top_albums": catalog.TOP_ALBUMS,
    "annual_top_albums": catalog.ANNUAL_TOP_ALBUMS,
    "annual_top_tracks": catalog.ANNUAL_TOP_TRACKS,
    "fave_singers": catalog.FAVE_SINGERS,
    "top_singers": catalog.TOP_SINGERS,
    "fave_genres": catalog.FAVE_GENRES,
    "annual_fave_genres": catalog.ANNUAL_FAVE_GENRES,
}

STATISTICS_JOB = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
        coalesce(sum(COLUMNS('^(track_|sum_)?popularity$')), 0)::BIGINT AS popularity_total
    FROM ({rows})
    """ for name, rows in _RANKINGS.items())

PLAYLIST_MINING_JOB = f"""
    SELECT 'rule' AS kind, antecedent AS track_ids, consequent, freq, confidence
    FROM ({TRACK_ASSOCIATION_RULES})
    UNION ALL
    SELECT 'set', track_ids, NULL, freq, NULL FROM ({FREQUENT_TRACK_SETS})
"""

COMPARED_TRACKS = f"""
    WITH complete AS (SELECT track_id FROM ({TRACK_FEATURE_ROWS}) WHERE {IS_COMPLETE})
    SELECT a.track_id AS ori_track_id, b.track_id AS sea_track_id
    FROM complete a JOIN complete b ON a.track_id <> b.track_id
"""

_RESULT_QUERIES = {
    "clean_tracks": catalog.CLEAN_TRACKS,
    "clean_albums": catalog.CLEAN_ALBUMS,
    "clean_artists": catalog.CLEAN_ARTISTS,
    "search_documents": catalog.SEARCH_DOCUMENTS,
    **_RANKINGS,
    "frequent_track_sets": FREQUENT_TRACK_SETS,
    "track_association_rules": TRACK_ASSOCIATION_RULES,
    "track_similarity_job": COMPARED_TRACKS,
}

FULL_REFRESH_JOB = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({rows})"
    for name, rows in _RESULT_QUERIES.items()
)

_EXACT_COLUMNS = (
    "COLUMNS(lambda name: name NOT IN ('avg_popularity', 'confidence', 'lift'))"
)


def with_merged_tracks(statement: str) -> str:
    """A statement with the later exports merged into the cleaned tracks that it reads."""
    merged = f"SELECT * EXCLUDE (source_file) FROM ({catalog.UPSERT_TRACK_EXPORTS})"
    return statement.replace(catalog.CLEAN_TRACKS, merged)


CATALOG_UPDATE_JOB = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, coalesce(sum(after), 0)::BIGINT AS row_count,
        coalesce(sum(greatest(after - before, 0)), 0)::BIGINT AS rows_added,
        coalesce(sum(greatest(before - after, 0)), 0)::BIGINT AS rows_removed
    FROM (
        SELECT * EXCLUDE (merged), count_if(merged) AS after, count_if(NOT merged) AS before
        FROM (
            SELECT {_EXACT_COLUMNS}, false AS merged FROM ({rows})
            UNION ALL
            SELECT {_EXACT_COLUMNS}, true FROM ({with_merged_tracks(rows)}))
        GROUP BY ALL)
    """ for name, rows in _RESULT_QUERIES.items())
