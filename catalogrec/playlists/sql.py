"""What the playlist queries return, in plain DuckDB SQL. The tests compare the two."""

from catalogrec.catalog.sql import CLEAN_ARTISTS, CLEAN_TRACKS, TRACK_GENRES, full_lower

TRACK_ARTIST_NAMES = f"""
    SELECT DISTINCT artist_id, a.name AS artist_name, track_id, t.name AS track_name
    FROM r_track_artist
    JOIN ({CLEAN_ARTISTS}) a ON a.id = artist_id
    JOIN ({CLEAN_TRACKS}) t ON t.id = track_id
"""

BASKET_TRACKS = f"""
    SELECT DISTINCT user_id, playlistname, track_id,
        dense_rank() OVER (ORDER BY user_id, playlistname) AS basket
    FROM playlist JOIN ({TRACK_ARTIST_NAMES}) ON track_name = trackname AND artist_name = artistname
"""

PLAYLIST_BASKETS = f"""
    SELECT user_id, playlistname, string_agg(track_id, '|' ORDER BY track_id) AS track_ids,
        count(*)::INTEGER AS track_count
    FROM ({BASKET_TRACKS})
    GROUP BY user_id, playlistname
"""


def _frequent_sets(basket_tracks: str) -> str:
    """Grow each frequent set, in every basket that holds it, by one greater track at a time."""
    return f"""
        WITH RECURSIVE held AS MATERIALIZED ({basket_tracks}),
        baskets AS MATERIALIZED (SELECT count(DISTINCT basket) AS total FROM held),
        grown (basket, items) AS (
            SELECT basket, [track_id] FROM held, baskets
            QUALIFY count(*) OVER (PARTITION BY track_id) * 200 >= total
            UNION ALL
            SELECT basket, list_append(items, track_id) FROM grown JOIN held USING (basket), baskets
            WHERE track_id > items[-1]
            QUALIFY count(*) OVER (PARTITION BY items, track_id) * 200 >= total)
        SELECT items, total, count(*) AS freq FROM grown, baskets GROUP BY ALL
    """


def _rules(basket_tracks: str) -> str:
    return f"""
        WITH frequent AS MATERIALIZED ({_frequent_sets(basket_tracks)})
        SELECT given.items, array_to_string(given.items, '|') AS antecedent, consequent, whole.freq,
            whole.freq / given.freq AS confidence, confidence / (single.freq / whole.total) AS lift
        FROM (SELECT *, unnest(items) AS consequent FROM frequent) whole
        JOIN frequent given ON given.items = list_filter(whole.items, lambda t: t <> consequent)
        JOIN frequent single ON single.items = [consequent]
        WHERE whole.freq * 5 >= given.freq * 4
    """


_APPLYING_RULES = """
    SELECT user_id, playlistname, basket, antecedent, consequent, confidence
    FROM (SELECT *, unnest(items) AS track_id FROM rules) JOIN listed USING (track_id)
    GROUP BY ALL
    HAVING count(*) = max(len(items))
"""

FREQUENT_TRACK_SETS = f"""
    SELECT array_to_string(items, '|') AS track_ids, len(items)::INTEGER AS set_size, freq
    FROM ({_frequent_sets(BASKET_TRACKS)})
"""

TRACK_ASSOCIATION_RULES = f"SELECT * EXCLUDE (items) FROM ({_rules(BASKET_TRACKS)})"

_IS_TEST = "coalesce(user_id[-1] IN ('0', '1', '2'), false)"

RULE_HOLDOUT_CHECK = f"""
    WITH rules AS ({_rules(f"FROM ({BASKET_TRACKS}) WHERE NOT {_IS_TEST}")}),
    listed AS (FROM ({BASKET_TRACKS}) WHERE {_IS_TEST})
    SELECT antecedent, consequent, rules.confidence AS train_confidence,
        count(applying.basket) AS test_baskets, count(listed.basket) AS test_hits,
        test_hits / nullif(test_baskets, 0) AS test_confidence
    FROM rules
    LEFT JOIN ({_APPLYING_RULES}) applying USING (antecedent, consequent)
    LEFT JOIN listed ON listed.basket = applying.basket AND track_id = consequent
    GROUP BY antecedent, consequent, train_confidence
"""

RULE_BASED_PLAYLIST_SUGGESTIONS = f"""
    WITH rules AS ({_rules(BASKET_TRACKS)}), listed AS ({BASKET_TRACKS}),
    candidates AS (
        SELECT user_id, playlistname, basket, consequent AS track_id, max(confidence) AS confidence
        FROM ({_APPLYING_RULES})
        GROUP BY ALL)
    SELECT user_id, playlistname,
        row_number() OVER (PARTITION BY basket ORDER BY confidence DESC, track_id)::INTEGER AS rank,
        track_id, confidence
    FROM candidates ANTI JOIN listed USING (basket, track_id)
    QUALIFY rank <= 10
"""

_SONGS = "SELECT artistname, trackname, count(*) AS entries FROM playlist GROUP BY ALL"

PLAYLIST_NAME_RESOLUTION = f"""
    WITH credited AS ({TRACK_ARTIST_NAMES}),
    counted AS (
        SELECT artistname, trackname, entries, count(DISTINCT track_id) AS matches
        FROM ({_SONGS}) LEFT JOIN credited ON artist_name = artistname AND track_name = trackname
        GROUP BY ALL)
    SELECT *, CASE
        WHEN artistname IS NULL OR trackname IS NULL THEN 'missing_name'
        WHEN matches = 1 THEN 'unique'
        WHEN matches > 1 THEN 'ambiguous'
        WHEN artistname IN (SELECT artist_name FROM credited) THEN 'unknown_track'
        ELSE 'unknown_artist' END AS status
    FROM counted
"""


def _folded(name: str) -> str:
    spaced = rf"regexp_replace(nfc_normalize({full_lower(name)}), '[ \t\r\n\xA0]+', ' ', 'g')"
    return f"nullif(trim({spaced}, ' '), '')"


NORMALIZED_PLAYLIST_MATCHES = f"""
    WITH credited AS ({TRACK_ARTIST_NAMES}),
    missed AS (
        FROM ({_SONGS}) ANTI JOIN credited ON artist_name = artistname AND track_name = trackname)
    SELECT DISTINCT artistname, trackname, track_id, entries
    FROM missed JOIN credited
        ON {_folded("artist_name")} = {_folded("artistname")}
        AND {_folded("track_name")} = {_folded("trackname")}
"""


def _overlaps(basket_items: str, item: str) -> str:
    return f"""
        WITH held AS MATERIALIZED (
            SELECT *, count(*) OVER (PARTITION BY item) AS baskets
            FROM (SELECT DISTINCT basket, {item} AS item FROM {basket_items}))
        SELECT a.item, b.item AS other, a.baskets, b.baskets AS other_baskets, count(*) AS shared
        FROM held a JOIN held b ON a.basket = b.basket AND a.item <> b.item
        GROUP BY ALL
    """


def _partners(basket_items: str, item: str) -> str:
    return f"""
        WITH scored AS (
            SELECT *, shared / (baskets + other_baskets - shared) AS jaccard
            FROM ({_overlaps(basket_items, item)})
            WHERE shared >= 2)
        SELECT item AS {item},
            row_number() OVER (PARTITION BY item ORDER BY jaccard DESC, other)::INTEGER AS rank,
            other AS other_{item}, shared, jaccard
        FROM scored
        QUALIFY rank <= 10
    """


CO_LISTED_TRACKS = _partners(f"({BASKET_TRACKS})", "track_id")

RELATED_ARTISTS = _partners(
    f"({BASKET_TRACKS}) JOIN ({TRACK_ARTIST_NAMES}) USING (track_id)", "artist_id"
)

GENRE_PAIR_LIFT = f"""
    SELECT item AS genre_a, other AS genre_b, shared,
        shared * total / (baskets * other_baskets) AS lift
    FROM ({_overlaps(f"({BASKET_TRACKS}) JOIN ({TRACK_GENRES}) USING (track_id)", "genre")}),
        (SELECT max(basket) AS total FROM ({BASKET_TRACKS}))
    WHERE item < other AND shared * 200 >= total
"""

NEAR_COPY_PAIRS = f"""
    WITH held AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY basket) AS size FROM ({BASKET_TRACKS})
        QUALIFY size >= 8)
    SELECT a.user_id, a.playlistname, b.user_id AS other_user_id,
        b.playlistname AS other_playlistname,
        count(*) / (max(a.size + b.size) - count(*)) AS jaccard
    FROM held a JOIN held b ON a.track_id = b.track_id AND a.basket <> b.basket
    GROUP BY ALL
    HAVING jaccard >= 0.8
"""
