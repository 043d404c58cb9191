"""Per-track audio feature vectors, feature scaling and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    percentile_approx,
    posexplode,
    stddev_samp,
    when,
)

from catalogrec.catalog.tables import Catalog, get_track_genres
from catalogrec.functions.numbers import all_finite
from catalogrec.functions.vectors import to_vector
from catalogrec.operators.joins import lookup_join
from catalogrec.schemas import AUDIO_COLUMNS, INT, STRING, build_schema
from catalogrec.sources.tables import create_local_df
from catalogrec.storage.scratch import materialize

AUDIO_VECTOR_SIZE = len(AUDIO_COLUMNS)
POPULARITY_THRESHOLD = 60
PROFILE_COLUMNS = (
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "loudness",
    "tempo",
    "valence",
)
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def build_audio_vectors(catalog: Catalog) -> DataFrame:
    """Return one row per ``track_id`` with its maximum ``popularity`` and audio feature ``vector``.

    Audio rows containing null, NaN or infinity are dropped. Duplicates resolve to the smallest
    vector, so the result does not depend on row order.
    """
    feature_vectors = (
        catalog["audio_features"]
        .filter(col("id").isNotNull() & all_finite(*AUDIO_COLUMNS))
        .groupBy(col("id").alias("audio_feature_id"))
        .agg(F.min(to_vector(AUDIO_COLUMNS)).alias("vector"))
    )
    tracks = catalog["tracks"].filter(col("id").isNotNull())
    return (
        lookup_join(tracks, feature_vectors, "audio_feature_id", "left")
        .groupBy(col("id").alias("track_id"))
        .agg(F.max("popularity").alias("popularity"), F.min("vector").alias("vector"))
        .filter(col("vector").isNotNull())
    )


def build_scaled_vectors(catalog: Catalog) -> DataFrame:
    """Scale the ``build_audio_vectors`` features to unit variance; constant features become 0.

    The result reads from a materialized table, so it is cheap to reuse.
    """
    vectors = materialize(build_audio_vectors(catalog))
    stddevs = dict(
        vectors.select(posexplode("vector").alias("position", "value"))
        .groupBy("position")
        .agg(when(F.min("value") < F.max("value"), stddev_samp("value")))
        .collect()
    )
    scaled_exprs = (
        f"vector[{i}] / {stddevs[i]!r}D" if stddevs.get(i) else "0"
        for i in range(AUDIO_VECTOR_SIZE)
    )
    return vectors.withColumn("vector", to_vector(scaled_exprs))


def vectors_to_columns(vectors: DataFrame) -> DataFrame:
    """Expand ``vector`` into one column per audio feature."""
    feature_exprs = [
        f"vector[{position}] AS {name}" for position, name in enumerate(AUDIO_COLUMNS)
    ]
    return vectors.selectExpr("track_id", "popularity", *feature_exprs)


def filter_popular_tracks(
    vectors: DataFrame, threshold: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Return the ``track_id`` and ``vector`` of tracks with popularity above ``threshold``."""
    return vectors.filter(col("popularity") > threshold).select("track_id", "vector")


def genre_profiles(catalog: Catalog) -> DataFrame:
    """Compute the track count and mean unscaled audio features for each genre."""
    tracks = lookup_join(
        get_track_genres(catalog),
        vectors_to_columns(build_audio_vectors(catalog)),
        "track_id",
    )
    means = [avg(name).alias(name) for name in PROFILE_COLUMNS]
    return tracks.groupBy("genre").agg(count("*").alias("track_count"), *means)


def audio_quantiles(
    audio_features: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate quantiles of each feature's finite values, with relative rank error ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        audio_features.unpivot([], list(AUDIO_COLUMNS), "feature", "value")
        .filter(all_finite("value"))
        .groupBy("feature")
        .agg(
            count("*").alias("n"),
            percentile_approx("value", probabilities, accuracy).alias("found"),
        )
    )
    requested_quantiles = create_local_df(
        audio_features.sparkSession,
        [
            (name, *indexed_percentile)
            for name in AUDIO_COLUMNS
            for indexed_percentile in enumerate(percentiles)
        ],
        build_schema(feature=STRING, position=INT, percent=INT),
    )
    return requested_quantiles.join(summaries, "feature", "left").selectExpr(
        "feature",
        "percent",
        "coalesce(n, 0) AS value_count",
        "found[position] AS estimate",
    )
