"""Audio vector models: track clustering for browsing and genre prediction for unlabelled artists."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, isnull, lit, when

from catalogrec.catalog.tables import Catalog, get_distinct_links
from catalogrec.functions.vectors import euclidean_distance, mean_vector
from catalogrec.operators.neighbours import KnnSettings, knn_join
from catalogrec.operators.ranking import top_k
from catalogrec.session import run_concurrently
from catalogrec.sound.audio import AUDIO_VECTOR_SIZE
from catalogrec.storage.scratch import materialize_with_count, materialize

GENRE_KNN_SETTINGS = KnnSettings(k=15, reach=0.4)


def sound_clusters(
    vectors: DataFrame, num_clusters: int = 12, num_runs: int = 3
) -> DataFrame:
    """Return each track's k-means ``cluster`` and its distance (``norm``) to the centroid.

    A single initialization can miss distant outliers or leave a cluster empty, so several run
    concurrently. The model with the fewest empty clusters is used, with ties broken by training cost.
    """
    points, count = materialize_with_count(vectors.select("track_id", "vector"))
    if count == 0:
        return points.select(
            "track_id", lit(0).alias("cluster"), lit(0.0).alias("norm")
        )
    points = points.withColumn("features", array_to_vector("vector"))

    def fit_kmeans(seed: int) -> tuple[tuple[int, float], KMeansModel]:
        kmeans = KMeans(
            k=num_clusters, initSteps=5, maxIter=25, tol=0.02, solver="row", seed=seed
        )
        model = kmeans.setPredictionCol("cluster").fit(points)
        return (model.summary.clusterSizes.count(0), model.summary.trainingCost), model

    results = run_concurrently(
        points.sparkSession, *(partial(fit_kmeans, seed) for seed in range(num_runs))
    )
    _, best_model = min(results, key=lambda result: result[0])
    assignments = best_model.transform(points)
    centroids = assignments.groupBy("cluster").agg(
        mean_vector("vector", AUDIO_VECTOR_SIZE).alias("mean")
    )
    return assignments.join(broadcast(centroids), "cluster").select(
        "track_id",
        "cluster",
        euclidean_distance("vector", "mean", AUDIO_VECTOR_SIZE).alias("norm"),
    )


def predict_genres(
    catalog: Catalog, vectors: DataFrame, is_holdout: Column
) -> DataFrame:
    """Return a ``predicted_genre`` for each artist that is unlabelled or matches ``is_holdout``.

    Artists are represented by their mean track vector. The k nearest labelled artists vote for each
    of their genres. Holdout artists are excluded from voting, so their rows can measure accuracy.
    """
    labels = materialize(get_distinct_links(catalog, "r_artist_genre"))
    labelled_artists = labels.select(
        "artist_id", lit(True).alias("labelled")
    ).distinct()
    role = when(isnull("labelled"), "unlabelled").when(is_holdout, "holdout")
    artists = materialize(
        get_distinct_links(catalog, "r_track_artist")
        .join(vectors, "track_id")
        .groupBy("artist_id")
        .agg(mean_vector("vector", AUDIO_VECTOR_SIZE).alias("vector"))
        .join(labelled_artists, "artist_id", "left")
        .select("artist_id", "vector", role.alias("role"))
    )
    query_artists = artists.filter("role IS NOT NULL")
    training_artists = artists.filter("role IS NULL")
    votes = (
        knn_join(
            query_artists.drop("role"),
            training_artists.drop("role"),
            GENRE_KNN_SETTINGS,
        )
        .join(labels.withColumnRenamed("artist_id", "target_id"), "target_id")
        .groupBy(
            col("query_id").alias("artist_id"), col("genre_id").alias("predicted_genre")
        )
        .agg(F.count("*").alias("votes"), F.min("rank").alias("closest"))
    )
    predictions = top_k(
        votes, "artist_id", [desc("votes"), "closest", "predicted_genre"], 1
    )
    return query_artists.join(predictions, "artist_id", "left").select(
        "artist_id", "role", "predicted_genre"
    )
