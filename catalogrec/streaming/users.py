"""Per-user streaming tables: latest scores and the recommendations derived from them."""

from pyspark.sql import DataFrame

from catalogrec.operators.joins import semi_join
from catalogrec.recommend.ratings import by_recent_likes, current_scores
from catalogrec.schemas import DOUBLE, INT, STRING, USER_TRACK_KEY, build_schema
from catalogrec.storage.files import join_path
from catalogrec.storage.keyed_table import KeyedTable
from catalogrec.streaming.log_lines import RATINGS, logged_ratings
from catalogrec.streaming.running import (
    USER_BUCKETS,
    LiveTable,
    commit_batch,
    start_upsert_stream,
)

RECOMMENDATIONS = build_schema(user_id=STRING, rank=INT, track_id=STRING, norm=DOUBLE)


def latest_ratings(
    records: DataFrame, path: str, interval: str | None = None
) -> LiveTable:
    """Upsert the latest score per user and track. A late rating never overwrites a newer one."""
    table = KeyedTable(records.sparkSession, path, RATINGS, USER_TRACK_KEY)
    return start_upsert_stream(table, current_scores(logged_ratings(records)), interval)


def online_recommendations(
    records: DataFrame,
    neighbours: KeyedTable,
    path: str,
    interval: str | None = None,
    buckets: int = USER_BUCKETS,
) -> LiveTable:
    """Replace the recommendations of users with new ratings, using the currently stored neighbours.

    Each micro-batch reads stored scores only from the ``buckets`` that contain its users.
    """
    spark = records.sparkSession
    scores = KeyedTable(
        spark, join_path(path, "scores"), RATINGS, USER_TRACK_KEY, buckets=buckets
    )
    recommendations = KeyedTable(spark, path, RECOMMENDATIONS, ["user_id"])

    def refresh_recommendations(batch_id: int, batch_df: DataFrame) -> None:
        commit_batch(scores, batch_id, batch_df)
        active_users = scores.written_by(batch_id).select("user_id").distinct()
        active_user_scores = semi_join(
            scores.read(scores.changed_by(batch_id)), active_users, "user_id"
        )
        recommendations.commit(
            batch_id,
            by_recent_likes(active_user_scores, neighbours.read()),
            cleared=active_users,
        )

    return start_upsert_stream(
        recommendations,
        current_scores(logged_ratings(records)),
        interval,
        refresh_recommendations,
    )
