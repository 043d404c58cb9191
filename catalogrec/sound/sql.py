"""What the sound queries return, in plain DuckDB SQL. The tests compare the two."""

from catalogrec.catalog.sql import (
    ARTIST_GENRES,
    CLEAN_ARTISTS,
    CLEAN_TRACKS,
    TRACK_GENRES,
    UPSERT_TRACK_EXPORTS,
)
from catalogrec.schemas import AUDIO_COLUMNS


def format_audio_columns(template: str, separator: str = ", ") -> str:
    """The template once for each of the 13 audio columns, whose name replaces ``{0}``."""
    return separator.join(template.format(f'"{name}"') for name in AUDIO_COLUMNS)


IS_COMPLETE = format_audio_columns("isfinite({0}::DOUBLE)", " AND ")

POPULAR_ARTIST_GENRES = f"""
    SELECT artist_id, genres AS genre
    FROM ({ARTIST_GENRES})
    WHERE artist_id IN (SELECT id FROM ({CLEAN_ARTISTS}) WHERE followers > 1000 AND popularity > 50)
"""

TRACK_FEATURE_ROWS = f"""
    SELECT DISTINCT artist_id, track_id, genre, popularity, {format_audio_columns("audio.{0}")}
    FROM r_track_artist
    JOIN ({POPULAR_ARTIST_GENRES}) USING (artist_id)
    JOIN ({CLEAN_TRACKS}) track ON track.id = track_id
    JOIN audio_features audio ON audio.id = audio_feature_id
    WHERE popularity > 60
"""

ARTIST_INDEX = f"""
    SELECT artist_id, row_number() OVER (ORDER BY artist_id) - 1 AS artist_index
    FROM ({POPULAR_ARTIST_GENRES})
"""

TRACK_INDEX = """
    SELECT track_id, row_number() OVER (ORDER BY count(*) DESC, track_id) - 1 AS track_index,
        count(*) AS frequency
    FROM r_track_artist
    WHERE track_id IS NOT NULL
    GROUP BY track_id
"""

_TRACK_AUDIO_FEATURES = f"""
    WITH releases AS (
        SELECT id AS track_id, audio_feature_id,
            max(popularity) OVER (PARTITION BY id) AS popularity
        FROM ({CLEAN_TRACKS})
        WHERE id IS NOT NULL)
    SELECT track_id, popularity, {format_audio_columns("{0}")}
    FROM releases JOIN audio_features ON id = audio_feature_id
    WHERE {IS_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY {format_audio_columns("{0}")}) = 1
"""

SCALED_AUDIO_VECTORS = f"""
    SELECT track_id, popularity,
        {format_audio_columns("coalesce({0} / nullif(stddev_samp({0}) OVER (), 0), 0) AS {0}")}
    FROM ({_TRACK_AUDIO_FEATURES})
"""

SOUND_VECTORS = f"""
    SELECT track_id, popularity, [{format_audio_columns("{0}")}] AS vector FROM ({SCALED_AUDIO_VECTORS})
"""

GENRE_AUDIO_PROFILE = f"""
    SELECT genre, count(*) AS track_count, avg(acousticness) AS acousticness,
        avg(danceability) AS danceability, avg(energy) AS energy,
        avg(instrumentalness) AS instrumentalness, avg(loudness) AS loudness, avg(tempo) AS tempo,
        avg(valence) AS valence
    FROM ({_TRACK_AUDIO_FEATURES}) JOIN ({TRACK_GENRES}) USING (track_id)
    GROUP BY genre
"""


def _distances_sql(origins: str, targets: str) -> str:
    return f"""
        WITH sounds AS MATERIALIZED ({SOUND_VECTORS})
        SELECT a.track_id AS ori_track_id, b.track_id AS sea_track_id,
            list_distance(a.vector, b.vector) AS norm
        FROM (FROM sounds WHERE {origins}) a
        JOIN (FROM sounds WHERE {targets}) b ON a.track_id <> b.track_id
    """


def _nearest_neighbours_sql(origins: str, targets: str, count: int) -> str:
    return f"""
        SELECT ori_track_id,
            row_number() OVER (PARTITION BY ori_track_id ORDER BY norm, sea_track_id)::INT AS rank,
            sea_track_id, norm
        FROM ({_distances_sql(origins, targets)})
        QUALIFY rank <= {count}
    """


_POPULAR = "popularity > 60"
_NOW_POPULAR = (
    f"track_id IN (SELECT id FROM ({UPSERT_TRACK_EXPORTS}) WHERE popularity > 60)"
)

SOUND_PAIR_DISTANCES = _distances_sql(_POPULAR, _POPULAR)

NEAREST_TRACKS_BY_SOUND = _nearest_neighbours_sql(_POPULAR, _POPULAR, 10)

REFRESH_NEAREST_TRACKS = _nearest_neighbours_sql(_NOW_POPULAR, _NOW_POPULAR, 10)

LONG_TAIL_NEAREST_HIT = f"""
    SELECT ori_track_id AS track_id, sea_track_id AS hit_track_id, norm
    FROM ({_nearest_neighbours_sql("coalesce(popularity, 0) <= 60", _POPULAR, 1)})
"""

NEAR_IDENTICAL_SOUND_PAIRS = f"""
    SELECT ori_track_id AS track_id_a, sea_track_id AS track_id_b, norm
    FROM ({_distances_sql("true", "true")})
    WHERE ori_track_id < sea_track_id AND norm < 0.1
"""
