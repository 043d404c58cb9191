"""Column profiling and referential integrity checks for the catalogue."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from catalogrec.catalog.tables import Catalog
from catalogrec.operators.joins import union_all
from catalogrec.schemas import INT, STRING, build_schema
from catalogrec.sources.tables import create_local_df

# (child table, foreign key column, parent table whose id it references)
FOREIGN_KEYS = (
    ("r_albums_artists", "album_id", "albums"),
    ("r_albums_artists", "artist_id", "artists"),
    ("r_albums_tracks", "album_id", "albums"),
    ("r_albums_tracks", "track_id", "tracks"),
    ("r_artist_genre", "genre_id", "genres"),
    ("r_artist_genre", "artist_id", "artists"),
    ("r_track_artist", "track_id", "tracks"),
    ("r_track_artist", "artist_id", "artists"),
    ("tracks", "audio_feature_id", "audio_features"),
)


def count_orphans(catalog: Catalog) -> DataFrame:
    """Count the rows, nulls and orphaned references for each foreign key.

    All foreign keys share one aggregation and one join, with a single row per distinct value.
    """
    parent_tables = sorted({parent for _, _, parent in FOREIGN_KEYS})
    references = union_all(
        catalog[table_name].selectExpr(
            f"{fk_index} key", f"{parent_tables.index(parent)} target", f"{column} id"
        )
        for fk_index, (table_name, column, parent) in enumerate(FOREIGN_KEYS)
    )
    parent_ids = union_all(
        catalog[parent].selectExpr(f"{parent_index} target", "id", "true known")
        for parent_index, parent in enumerate(parent_tables)
    )
    orphan_rows = when(col("id").isNotNull() & col("known").isNull(), col("count"))
    counts = (
        references.groupBy(*references.columns)
        .count()
        .join(parent_ids.distinct(), ["target", "id"], "left")
        .groupBy("key")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("id").isNull(), col("count"))).alias("null_rows"),
            F.sum(orphan_rows).alias("orphan_rows"),
            count(orphan_rows).alias("orphan_ids"),
        )
    )
    foreign_keys = create_local_df(
        references.sparkSession,
        [
            (fk_index, table_name, column)
            for fk_index, (table_name, column, _) in enumerate(FOREIGN_KEYS)
        ],
        build_schema(key=INT, table_name=STRING, column_name=STRING),
    )
    return foreign_keys.join(counts, "key", "left").drop("key").fillna(0)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, null count and max string length in one pass per table."""
    return union_all(
        _profile_table(table_name, df) for table_name, df in tables.items()
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    metrics_sql = ", ".join(
        f"struct('{column}' AS column_name, count(*) AS row_count, "
        f"count(*) - count(`{column}`) AS null_count, "
        + (f"max(length(`{column}`))" if dtype == "string" else "int(null)")
        + " AS max_length)"
        for column, dtype in df.dtypes
    )
    return df.selectExpr(
        f"'{table_name}' AS table_name", f"inline(array({metrics_sql}))"
    )


def get_most_frequent_id(df: DataFrame) -> str | None:
    """Return the most frequent non-null id (the smallest on ties), or None if there is none."""
    counts = df.filter(col("id").isNotNull()).groupBy("id").count()
    top_row = counts.orderBy(desc("count"), "id").first()
    return None if top_row is None else top_row["id"]


def filter_by_id(df: DataFrame, lookup_id: str | None) -> DataFrame:
    """Return all rows for an id. Predicate pushdown skips files in tables clustered by id."""
    return df.filter(col("id") == lit(lookup_id))
