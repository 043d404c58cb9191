"""Statistics job that builds the eight popularity rankings for a catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogrec.catalog.rankings import DEFAULTS, RANKINGS, RankingSettings
from catalogrec.catalog.tables import CatalogFolder
from catalogrec.schemas import LONG, STRING, build_schema
from catalogrec.session import map_concurrently
from catalogrec.sources.tables import create_local_df
from catalogrec.storage.publish import read_first_rows, publish, report_table

INPUT_TABLES = sorted(
    {table for ranking in RANKINGS.values() for table in ranking.inputs}
)
POPULARITY_COLUMNS = {"popularity", "track_popularity", "sum_popularity"}
SUMMARY_SCHEMA = build_schema(table_name=STRING, row_count=LONG, popularity_total=LONG)


def run_statistics(
    catalog: CatalogFolder, output: str, settings: RankingSettings = DEFAULTS
) -> DataFrame:
    """Overwrite all rankings and return each published table's row count and control total."""

    def publish_ranking(name: str) -> tuple[str, int, int]:
        build, layout, _ = RANKINGS[name]
        published = publish(build(catalog, settings), output, name, layout)
        (popularity_column,) = POPULARITY_COLUMNS.intersection(published.columns)
        (total,) = published.agg(F.sum(popularity_column)).first()
        return (
            name,
            report_table(name, published, read_first_rows(published, layout)).row_count,
            total or 0,
        )

    summaries = map_concurrently(catalog.spark, publish_ranking, RANKINGS)
    return create_local_df(catalog.spark, summaries.values(), SUMMARY_SCHEMA)
