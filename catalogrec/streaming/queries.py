"""Streaming queries over the ``app_log`` table in ``folder``.

Each query processes all available records and returns its stored result. Rerunning it with the
same ``output`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from catalogrec.catalog.tables import open_raw_catalog, get_track_genres
from catalogrec.sound.similarity import open_popular_neighbour_table
from catalogrec.sources.log_stream import read_log_stream
from catalogrec.sources.tables import read_table, table_path
from catalogrec.storage.files import join_path
from catalogrec.storage.publish import Endpoint
from catalogrec.storage.scratch import materialize, output_folder
from catalogrec.streaming import activity, feeds, sessions, users
from catalogrec.streaming.running import await_all

# A backlog is processed in micro-batches of this size, with a checkpoint after each one.
BATCH_BYTES = 256 * 2**30


def user_log_filter_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Forward the payload of each user-log line to the recommender's feed."""
    output_dir = output_folder(spark, output)
    queries = feeds.start_log_filter(
        spark,
        _app_log_source(folder),
        sink=Endpoint(table_path(output_dir, "user_log_feed")),
        rejects=Endpoint(table_path(output_dir, "user_log_rejects")),
        application="log-filter",
        positions=output_dir,
    )
    await_all(*queries)
    feed_df = read_table(spark, output_dir, "user_log_feed", feeds.FEED_SCHEMA)
    return feed_df.selectExpr(
        "record_offset", "string(key) AS out_key", "string(value) AS payload"
    )


def log_outcomes_stream(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count the records that the log filter forwards, drops and rejects per hour."""
    return activity.log_outcomes(
        _read_app_log(spark, folder), _output_path(spark, output, "log_outcomes")
    ).final()


def latest_ratings_upsert_stream(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest score for each user and track."""
    return users.latest_ratings(
        _read_app_log(spark, folder), _output_path(spark, output, "latest_ratings")
    ).final()


def trending_tracks_stream(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain a daily chart of the ten tracks rated by the most distinct users."""
    path = _output_path(spark, output, "trending_tracks")
    return activity.trending_tracks(_read_app_log(spark, folder), path).final()


def genre_activity_stream(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate ratings by genre over a 24-hour window that slides every six hours."""
    genres_df = materialize(get_track_genres(open_raw_catalog(spark, folder)))
    path = _output_path(spark, output, "genre_activity")
    return (
        activity.genre_activity(_read_app_log(spark, folder), genres_df, path)
        .final()
        .drop("score_total")
    )


def rating_sessions_stream(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize each user's ratings, starting a new session after a gap of over 30 minutes."""
    path = _output_path(spark, output, "rating_sessions")
    return sessions.rating_sessions(_read_app_log(spark, folder), path).final()


def online_recommendations_stream(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain ten recommendations per user by audio similarity to their latest liked tracks."""
    output_dir = output_folder(spark, output)
    catalog = open_raw_catalog(spark, folder)
    neighbours = open_popular_neighbour_table(
        catalog, join_path(output_dir, "current_neighbours")
    )
    path = join_path(output_dir, "online_recommendations")
    return users.online_recommendations(
        _read_app_log(spark, folder), neighbours, path
    ).final()


def daily_active_users_approx_stream(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain approximate daily counts of the distinct users and tracks with a rating."""
    path = _output_path(spark, output, "daily_audience")
    return activity.daily_audience(_read_app_log(spark, folder), path).final()


def _app_log_source(folder: str) -> Endpoint:
    return Endpoint(
        table_path(folder, "app_log"), options={"maxBytesPerTrigger": str(BATCH_BYTES)}
    )


def _read_app_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_log_stream(spark, _app_log_source(folder))


def _output_path(spark: SparkSession, output: str | None, name: str) -> str:
    return join_path(output_folder(spark, output), name)
