"""DuckDB reference SQL that the tests use to verify the final output of the streaming queries."""

from catalogrec.catalog.sql import TRACK_GENRES
from catalogrec.sound.sql import NEAREST_TRACKS_BY_SOUND

# Match hex-encoded UTF-8: a complete character, else its longest valid prefix, else a single byte.
_UTF8_CONTINUATION_BYTE = "(?:[89AB].)"
_UTF8_SEQUENCE = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}?"
    f"|(?:F0[9AB].|F48.|F[123]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}?{_UTF8_CONTINUATION_BYTE}?|.."
)
_DECODED_TEXT = f"""
    coalesce(try(decode(record_value)), array_to_string([
        coalesce(try(decode(unhex(bytes))), chr(65533))
        FOR bytes IN regexp_extract_all(hex(record_value), '{_UTF8_SEQUENCE}')], ''))
"""

_OUTCOMES = rf"""
    SELECT *, regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS payload, CASE
        WHEN parts IS NULL OR len(parts) = 1 THEN 'dropped'
        WHEN array_to_string(parts[2:], '') = '' THEN 'rejected'
        WHEN regexp_full_match(payload, '[^|]+\|[^|]+\|[1-5]\|[0-9]{{1,13}}') THEN 'rating'
        ELSE 'other_payload' END AS outcome
    FROM (SELECT *, string_split({_DECODED_TEXT}, 'UserLog:') AS parts FROM app_log)
"""

USER_LOG_FILTER_JOB = f"""
    SELECT record_offset, 'logProcessor' AS out_key, payload
    FROM ({_OUTCOMES})
    WHERE outcome IN ('rating', 'other_payload')
"""

LOG_OUTCOMES_STREAM = f"""
    SELECT epoch_ms(date_trunc('hour', received_at)) AS hour_start_ms, outcome, count(*) AS records,
        sum(coalesce(octet_length(record_value), 0))::BIGINT AS total_bytes
    FROM ({_OUTCOMES})
    GROUP BY ALL
"""

RATING_EVENTS_STREAM = f"""
    SELECT DISTINCT f[1] AS user_id, f[2] AS track_id, try_cast(f[3] AS INTEGER) AS score,
        try_cast(f[4] AS BIGINT) AS event_ms
    FROM (SELECT string_split(payload, '|') AS f FROM ({_OUTCOMES}) WHERE outcome = 'rating')
"""

LATEST_RATINGS_UPSERT_STREAM = f"""
    SELECT * FROM ({RATING_EVENTS_STREAM})
    QUALIFY row_number() OVER (
        PARTITION BY user_id, track_id ORDER BY event_ms DESC, score DESC) = 1
"""

TRENDING_TRACKS_STREAM = f"""
    WITH totals AS (
        SELECT epoch_ms(event_ms)::DATE AS day, track_id, count(DISTINCT user_id) AS users,
            count(*) AS ratings, avg(score) AS avg_score
        FROM ({RATING_EVENTS_STREAM})
        GROUP BY ALL)
    SELECT day, row_number() OVER (PARTITION BY day ORDER BY users DESC, track_id)::INTEGER AS rank,
        track_id, users, ratings, avg_score
    FROM totals
    QUALIFY rank <= 10
"""

GENRE_ACTIVITY_STREAM = f"""
    SELECT (event_ms // 21600000 - back) * 21600000 AS window_start_ms, genre, count(*) AS ratings,
        avg(score) AS avg_score
    FROM ({RATING_EVENTS_STREAM}) JOIN ({TRACK_GENRES}) USING (track_id), range(4) AS slides (back)
    GROUP BY ALL
"""

RATING_SESSIONS_STREAM = f"""
    WITH paused AS (
        SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) AS pause
        FROM ({RATING_EVENTS_STREAM})),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 1800000)
            OVER (PARTITION BY user_id ORDER BY event_ms) AS sitting
        FROM paused)
    SELECT user_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS ratings,
        count(DISTINCT track_id) AS track_count
    FROM numbered
    GROUP BY user_id, sitting
"""

ONLINE_RECOMMENDATIONS_STREAM = f"""
    WITH scores AS ({LATEST_RATINGS_UPSERT_STREAM}), neighbours AS ({NEAREST_TRACKS_BY_SOUND}),
    seeds AS (
        SELECT * FROM scores
        WHERE score >= 4 AND track_id IN (SELECT ori_track_id FROM neighbours)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ms DESC, track_id) <= 5),
    candidates AS (
        SELECT user_id, sea_track_id AS track_id, min(norm) AS norm
        FROM seeds JOIN neighbours ON ori_track_id = seeds.track_id
        GROUP BY ALL)
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY norm, track_id)::INT AS rank,
        track_id, norm
    FROM candidates ANTI JOIN scores USING (user_id, track_id)
    QUALIFY rank <= 10
"""
