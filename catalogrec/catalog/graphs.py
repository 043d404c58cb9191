"""Graph analysis of artist collaborations and of releases of the same recording."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, trim

from catalogrec.catalog.tables import Catalog, get_distinct_links
from catalogrec.functions.numbers import floor_to_multiple
from catalogrec.operators.components import connected_components
from catalogrec.operators.cooccurrence import partner_counts
from catalogrec.operators.joins import lookup_join, semi_join
from catalogrec.operators.pagerank import shared_group_pagerank
from catalogrec.session import run_concurrently
from catalogrec.storage.scratch import materialize


def _get_artists_and_credits(catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    """Return cleaned artist ids as ``item``, and their credits with the track id as ``group``."""
    artists = catalog["artists"].select(col("id").alias("item")).dropna().distinct()
    credits = (
        get_distinct_links(catalog, "r_track_artist")
        .select("track_id", "artist_id")
        .toDF("group", "item")
    )
    return artists, materialize(semi_join(credits, artists, "item"))


def find_collaboration_groups(catalog: Catalog) -> DataFrame:
    """Find each artist's connected component in the graph of shared tracks.

    Linking each artist on a track to its minimum artist id gives the same components as linking
    all pairs.
    """
    artists, credits = _get_artists_and_credits(catalog)
    min_artist_ids = credits.groupBy("group").agg(F.min("item").alias("lead"))
    components = connected_components(
        lookup_join(credits, min_artist_ids, "group").select("item", "lead")
    )
    return artists.join(components, col("item") == col("node"), "left").select(
        col("item").alias("artist_id"),
        coalesce("group_id", "item").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def compute_collaboration_rank(catalog: Catalog, damping: float = 0.85) -> DataFrame:
    """Compute each artist's collaborator count and PageRank, weighting edges by shared tracks."""
    artists, credits = _get_artists_and_credits(catalog)
    scores, collaborator_counts = run_concurrently(
        artists.sparkSession,
        lambda: shared_group_pagerank(artists, credits, damping),
        lambda: materialize(partner_counts(credits)),
    )
    return scores.join(collaborator_counts, "item", "left").selectExpr(
        "item AS artist_id", "coalesce(partners, 0) AS partners", "score"
    )


def find_recording_groups(catalog: Catalog, tolerance_ms: int = 2000) -> DataFrame:
    """Find connected components of tracks that match on artist, name and approximate duration.

    Durations are bucketed so that all tracks in a bucket are within ``tolerance_ms`` of each other.
    Adjacent buckets are linked if their closest tracks match; non-adjacent buckets never match.
    Each track therefore needs just one edge to its bucket's minimum track id, regardless of how
    many releases share its name.
    """
    bucket_width = tolerance_ms + 1
    bucket_keys = ["artist_id", "title", "band"]
    releases = (
        catalog["tracks"]
        .select(
            col("id").alias("track_id"),
            lower(trim("name")).alias("title"),
            col("duration").cast("long"),
        )
        .filter(col("duration").isNotNull() & (col("title") != ""))
        .distinct()
        .join(get_distinct_links(catalog, "r_track_artist"), "track_id")
        .withColumn("band", floor_to_multiple(col("duration"), bucket_width))
    )
    releases = materialize(releases)
    buckets = releases.groupBy(*bucket_keys).agg(
        F.min("track_id").alias("lead"),
        F.min("duration").alias("shortest"),
        F.max("duration").alias("longest"),
    )
    next_buckets = buckets.selectExpr(
        "artist_id",
        "title",
        f"band - {bucket_width} AS band",
        "lead AS next_lead",
        "shortest AS next",
    )
    intra_bucket_edges = lookup_join(releases, buckets, bucket_keys).select(
        "track_id", "lead"
    )
    cross_bucket_edges = (
        buckets.join(next_buckets, bucket_keys)
        .filter(col("next") - col("longest") <= tolerance_ms)
        .select("next_lead", "lead")
    )
    return connected_components(
        intra_bucket_edges.union(cross_bucket_edges)
    ).withColumnRenamed("node", "track_id")
