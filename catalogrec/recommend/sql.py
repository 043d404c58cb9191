"""What the recommendation queries return, in plain DuckDB SQL. The tests compare the two."""

from catalogrec.catalog.sql import RANKABLE_TRACKS, TRACK_GENRES
from catalogrec.playlists.sql import BASKET_TRACKS
from catalogrec.sound.sql import SCALED_AUDIO_VECTORS, format_audio_columns

USER_TRACKS = f"SELECT DISTINCT user_id, track_id FROM ({BASKET_TRACKS}) WHERE user_id IS NOT NULL"

USER_GENRE_PROFILE = f"""
    WITH owned AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS total FROM ({USER_TRACKS}))
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre)::INTEGER AS rank,
        genre, count(*) AS track_count, count(*) / total AS share
    FROM owned JOIN ({TRACK_GENRES}) USING (track_id)
    GROUP BY user_id, genre, total
    QUALIFY rank <= 5
"""

GENRE_BASED_RECOMMENDATIONS = f"""
    WITH favourites AS (SELECT user_id, genre FROM ({USER_GENRE_PROFILE}) WHERE rank = 1)
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY popularity DESC, track_id)::INT AS rank,
        genre, track_id, popularity
    FROM favourites
    JOIN ({TRACK_GENRES}) USING (genre)
    JOIN ({RANKABLE_TRACKS}) USING (track_id)
    ANTI JOIN ({USER_TRACKS}) USING (user_id, track_id)
    QUALIFY rank <= 10
"""

SOUND_BASED_RECOMMENDATIONS = f"""
    WITH owned AS ({USER_TRACKS}), sounds AS ({SCALED_AUDIO_VECTORS}),
    tastes AS (
        SELECT user_id, [{format_audio_columns("avg({0})")}] AS taste
        FROM owned JOIN sounds USING (track_id)
        GROUP BY user_id),
    candidates AS (
        SELECT user_id, track_id, list_distance(taste, [{format_audio_columns("{0}")}]) AS norm
        FROM tastes, sounds
        WHERE popularity > 60)
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY norm, track_id)::INT AS rank,
        track_id, norm
    FROM candidates ANTI JOIN owned USING (user_id, track_id)
    QUALIFY rank <= 10
"""
