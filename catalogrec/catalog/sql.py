"""What the catalogue queries return, in plain DuckDB SQL. The tests compare the two."""

CLEAN_TRACKS = """
    SELECT * REPLACE (try_cast(popularity AS INTEGER) AS popularity)
    FROM tracks
    WHERE regexp_full_match(popularity, '[0-9]+')
"""

CLEAN_ALBUMS = """
    SELECT * REPLACE (
        try_cast(release_date AS BIGINT) AS release_date,
        try_cast(popularity AS INTEGER) AS popularity)
    FROM albums
    WHERE regexp_full_match(popularity, '[0-9]+') AND regexp_full_match(release_date, '-?[0-9]+')
"""

CLEAN_ARTISTS = """
    SELECT * REPLACE (
        try_cast(popularity AS INTEGER) AS popularity, try_cast(followers AS BIGINT) AS followers)
    FROM artists
    WHERE regexp_full_match(popularity, '[0-9]+') AND regexp_full_match(followers, '[0-9]+')
"""

REJECTED_CATALOG_ROWS = """
    WITH checked (table_name, id, column_name, raw_value, pattern) AS (
        SELECT 'tracks', id, 'popularity', popularity, '[0-9]+' FROM tracks
        UNION ALL SELECT 'albums', id, 'popularity', popularity, '[0-9]+' FROM albums
        UNION ALL SELECT 'albums', id, 'release_date', release_date, '-?[0-9]+' FROM albums
        UNION ALL SELECT 'artists', id, 'popularity', popularity, '[0-9]+' FROM artists
        UNION ALL SELECT 'artists', id, 'followers', followers, '[0-9]+' FROM artists)
    SELECT table_name, id, column_name, raw_value,
        if(coalesce(raw_value, '') = '', 'missing', 'not_a_number') AS reason
    FROM checked
    WHERE raw_value IS NULL OR NOT regexp_full_match(raw_value, pattern)
"""

ORPHAN_LINKS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count(used) AS null_rows,
        count(used) FILTER (id IS NULL) AS orphan_rows,
        count(DISTINCT used) FILTER (id IS NULL) AS orphan_ids
    FROM (SELECT {column} AS used FROM {f"({CLEAN_TRACKS})" if table == "tracks" else table})
    LEFT JOIN (SELECT DISTINCT id FROM ({target})) ON id = used
    """
    for table, column, target in (
        ("r_albums_artists", "album_id", CLEAN_ALBUMS),
        ("r_albums_artists", "artist_id", CLEAN_ARTISTS),
        ("r_albums_tracks", "album_id", CLEAN_ALBUMS),
        ("r_albums_tracks", "track_id", CLEAN_TRACKS),
        ("r_artist_genre", "genre_id", "FROM genres"),
        ("r_artist_genre", "artist_id", CLEAN_ARTISTS),
        ("r_track_artist", "track_id", CLEAN_TRACKS),
        ("r_track_artist", "artist_id", CLEAN_ARTISTS),
        ("tracks", "audio_feature_id", "FROM audio_features"),
    )
)

TRACK_LOOKUP = """
    SELECT * FROM tracks
    WHERE id = (
        SELECT id FROM tracks WHERE id IS NOT NULL GROUP BY id ORDER BY count(*) DESC, id LIMIT 1)
"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'
_CSV_RECORD_PATTERN = ",".join([_CSV_FIELD_PATTERN] * 10)

READ_TRACK_EXPORTS = f"""
    WITH split AS (
        SELECT file_name, line_no, regexp_full_match(line, '{_CSV_RECORD_PATTERN}') AS whole,
            [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
             FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] AS fields
        FROM track_export_lines
        WHERE line_no <> 1 AND line <> ''),
    judged AS (
        SELECT file_name, line_no,
            CASE WHEN whole AND list_bool_and([
                n IS NULL
                OR regexp_full_match(n, '[-+]?[0-9]+') AND try_cast(n AS INTEGER) IS NOT NULL
                FOR n IN fields[2:4]]) THEN fields END AS f
        FROM split)
    SELECT file_name, line_no, if(f IS NULL, 'malformed', 'ok') AS status, f[1] AS id,
        f[2]::INTEGER AS disc_number, f[3]::INTEGER AS duration, f[4]::INTEGER AS explicit,
        f[5] AS audio_feature_id, f[6] AS name, f[7] AS preview_url, f[8] AS track_number,
        f[9] AS popularity, f[10] AS is_playable
    FROM judged
"""

UPSERT_TRACK_EXPORTS = f"""
    WITH winners AS (
        SELECT * EXCLUDE (file_name, line_no, status)
            REPLACE (try_cast(popularity AS INTEGER) AS popularity), file_name AS source_file
        FROM ({READ_TRACK_EXPORTS})
        WHERE id IS NOT NULL AND regexp_full_match(popularity, '[0-9]+')
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1)
    SELECT * FROM winners
    UNION ALL
    SELECT *, NULL FROM ({CLEAN_TRACKS}) ANTI JOIN winners USING (id)
"""

TOP_TRACKS = f"""
    SELECT id, name, audio_feature_id, popularity, preview_url
    FROM ({CLEAN_TRACKS})
    WHERE popularity > 10
"""

_DATED_ALBUMS = f"""
    SELECT *, epoch_ms(CASE WHEN release_date BETWEEN -62135596800000 AND 253402300799999
        THEN release_date END) AS released
    FROM ({CLEAN_ALBUMS})
"""

TOP_ALBUMS = f"""
    SELECT id, name, (year(released) * 100 + month(released))::INTEGER AS release_month, popularity
    FROM ({_DATED_ALBUMS})
    WHERE popularity > 10
"""

ANNUAL_TOP_ALBUMS = f"SELECT * FROM ({TOP_ALBUMS}) WHERE release_month > 202000"

ANNUAL_TOP_TRACKS = f"""
    SELECT album_id, track_id, a.name AS album_name, t.name AS track_name, audio_feature_id,
        t.popularity AS track_popularity, release_month
    FROM r_albums_tracks
    JOIN ({TOP_TRACKS}) t ON t.id = track_id
    JOIN ({ANNUAL_TOP_ALBUMS}) a ON a.id = album_id
"""

FAVE_SINGERS = f"""
    SELECT * FROM ({CLEAN_ARTISTS})
    ORDER BY popularity DESC NULLS LAST, id NULLS LAST, followers DESC NULLS LAST, name NULLS LAST
    LIMIT 200
"""

TOP_SINGERS = f"""
    SELECT * FROM ({CLEAN_ARTISTS})
    ORDER BY followers DESC NULLS LAST, id NULLS LAST, popularity DESC NULLS LAST, name NULLS LAST
    LIMIT 200
"""

FAVE_GENRES = f"""
    SELECT genre_id AS genre, sum(popularity)::BIGINT AS sum_popularity,
        avg(popularity) AS avg_popularity, count(*) AS count
    FROM r_artist_genre JOIN ({CLEAN_ARTISTS}) ON id = artist_id
    WHERE popularity > 10
    GROUP BY genre_id
"""

ANNUAL_FAVE_GENRES = f"""
    SELECT genre_id AS genre, release_month, sum(album.popularity)::BIGINT AS sum_popularity,
        avg(album.popularity) AS avg_popularity, count(*) AS count
    FROM r_albums_artists
    JOIN r_artist_genre USING (artist_id)
    JOIN ({ANNUAL_TOP_ALBUMS}) album ON album.id = album_id
    JOIN ({CLEAN_ARTISTS}) artist ON artist.id = artist_id
    GROUP BY genre_id, release_month
"""

GENRE_MONTHLY_TREND = f"""
    WITH months AS (
        SELECT genre, release_month, count, release_month // 100 * 12 + release_month % 100 AS n
        FROM ({ANNUAL_FAVE_GENRES})
        WHERE genre IS NOT NULL)
    SELECT m.genre, m.release_month, m.count,
        m.count / sum(m.count) OVER (PARTITION BY m.release_month) AS share,
        CASE WHEN m.release_month > 202001 THEN coalesce(p.count, 0) END AS previous_count,
        m.count - previous_count AS change
    FROM months m LEFT JOIN months p ON p.genre = m.genre AND p.n = m.n - 1
"""

TRACK_GENRES = """
    SELECT DISTINCT track_id, genre_id AS genre
    FROM r_track_artist JOIN r_artist_genre USING (artist_id)
    WHERE genre_id IS NOT NULL
"""

RANKABLE_TRACKS = f"""
    SELECT id AS track_id, max(popularity) AS popularity FROM ({TOP_TRACKS}) GROUP BY id
"""

TOP_TRACKS_PER_GENRE = f"""
    SELECT genre,
        row_number() OVER (PARTITION BY genre ORDER BY popularity DESC, track_id)::INTEGER AS rank,
        track_id, popularity
    FROM ({TRACK_GENRES}) JOIN ({RANKABLE_TRACKS}) USING (track_id)
    QUALIFY rank <= 10
"""

TOP_TRACKS_PER_YEAR = f"""
    WITH years AS (
        SELECT track_id, min(year(released))::INTEGER AS release_year
        FROM r_albums_tracks JOIN ({_DATED_ALBUMS}) ON id = album_id
        WHERE released IS NOT NULL
        GROUP BY track_id)
    SELECT release_year,
        row_number() OVER (
            PARTITION BY release_year ORDER BY popularity DESC, track_id)::INTEGER AS rank,
        track_id, popularity
    FROM years JOIN ({RANKABLE_TRACKS}) USING (track_id)
    QUALIFY rank <= 100
"""

ARTIST_GENRES = """
    SELECT artist_id, coalesce(string_agg(DISTINCT genre_id, '|' ORDER BY genre_id), '') AS genres
    FROM r_artist_genre
    GROUP BY artist_id
"""


def _search_documents_sql(tracks: str) -> str:
    return f"""
        SELECT DISTINCT track_id, track.name AS track_name, album_id, album.name AS album_name,
            artist_id, artist.name AS artist_name, genres
        FROM r_albums_artists
        JOIN r_albums_tracks USING (album_id)
        JOIN ({ARTIST_GENRES}) USING (artist_id)
        JOIN ({CLEAN_ARTISTS}) artist ON artist.id = artist_id
        JOIN ({CLEAN_ALBUMS}) album ON album.id = album_id
        JOIN ({tracks}) track ON track.id = track_id
    """


SEARCH_DOCUMENTS = _search_documents_sql(CLEAN_TRACKS)

REFRESH_SEARCH_DOCUMENTS = f"""
    WITH stored AS ({SEARCH_DOCUMENTS}), rebuilt AS ({_search_documents_sql(UPSERT_TRACK_EXPORTS)})
    SELECT 'remove' AS change, * FROM (FROM stored EXCEPT FROM rebuilt)
    UNION ALL
    SELECT 'add', * FROM (FROM rebuilt EXCEPT FROM stored)
"""


def unicode_lower_sql(text: str) -> str:
    """Lower case with the two special mappings that DuckDB lacks: dotted I and final sigma."""
    final_sigma = rf"regexp_replace({text}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def _tokenize_sql(text: str) -> str:
    return rf"regexp_extract_all({unicode_lower_sql(text)}, '[\pL\pM\pN]+')"


SEARCH_TERM_INDEX = f"""
    WITH fields AS (
        SELECT *, unnest([track_name, album_name, artist_name, genres]) AS field
        FROM ({SEARCH_DOCUMENTS}))
    SELECT term, track_id, album_id, artist_id, count(*) AS occurrences
    FROM (SELECT *, unnest({_tokenize_sql("field")}) AS term FROM fields)
    GROUP BY ALL
"""

CATALOG_KEYWORD_SEARCH = f"""
    WITH postings AS (
        SELECT *, count(*) OVER (PARTITION BY term) AS holders,
            sum(occurrences) OVER (PARTITION BY track_id, album_id, artist_id) AS length
        FROM ({SEARCH_TERM_INDEX})),
    corpus AS (
        SELECT count(DISTINCT (track_id, album_id, artist_id)) AS size, sum(occurrences) AS words
        FROM postings),
    asked AS (
        SELECT query, unnest({_tokenize_sql("query")}) AS term
        FROM unnest(['night', 'silver river', 'FOLK rain', 'café', 'zzzz']) AS q (query)),
    scored AS (
        SELECT query, track_id, album_id, artist_id,
            sum(ln(1 + (size - holders + 0.5) / (holders + 0.5)) * 2.2 * occurrences
                / (occurrences + 1.2 * (0.25 + 0.75 * length / (words / size)))) AS score
        FROM asked JOIN postings USING (term), corpus
        GROUP BY ALL)
    SELECT query,
        row_number() OVER (PARTITION BY query
            ORDER BY round(score, 9) DESC, track_id, album_id, artist_id)::INTEGER AS rank,
        track_id, album_id, artist_id, score
    FROM scored
    QUALIFY rank <= 20
"""

ARTIST_LINKS = f"""
    WITH credits AS (
        SELECT DISTINCT track_id, artist_id
        FROM r_track_artist JOIN ({CLEAN_ARTISTS}) ON id = artist_id)
    SELECT a.artist_id AS node, b.artist_id AS other, count(*) AS weight
    FROM credits a JOIN credits b ON a.track_id = b.track_id AND a.artist_id <> b.artist_id
    GROUP BY ALL
"""


def _connected_components_sql(nodes: str, links: str, name: str) -> str:
    return f"""
        WITH RECURSIVE links AS MATERIALIZED ({links}),
        labels (node, label) USING KEY (node) AS (
            SELECT DISTINCT id, id FROM ({nodes}) WHERE id IS NOT NULL
            UNION ALL
            SELECT other, min(changed.label)
            FROM labels changed
            JOIN links USING (node)
            JOIN recurring.labels known ON known.node = other AND changed.label < known.label
            GROUP BY other)
        SELECT node AS {name}, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size
        FROM labels
    """


ARTIST_COLLABORATION_GROUPS = _connected_components_sql(
    CLEAN_ARTISTS, ARTIST_LINKS, "artist_id"
)

_RECORDING_LINKS = f"""
    WITH releases AS (
        SELECT DISTINCT id, artist_id, {unicode_lower_sql("trim(name, ' ')")} AS title,
            duration::BIGINT AS duration
        FROM ({CLEAN_TRACKS}) JOIN r_track_artist ON track_id = id)
    SELECT a.id AS node, b.id AS other
    FROM releases a JOIN releases b USING (artist_id, title)
    WHERE title <> '' AND abs(a.duration - b.duration) <= 2000
"""

SAME_RECORDING_GROUPS = f"""
    SELECT * FROM ({_connected_components_sql(CLEAN_TRACKS, _RECORDING_LINKS, "track_id")}) WHERE group_size > 1
"""
