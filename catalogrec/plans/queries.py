"""Entry points that run the batch jobs with default settings on a folder of raw tables.

Jobs write to ``output`` if given, otherwise to a new subfolder of the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from catalogrec.catalog.tables import open_raw_catalog
from catalogrec.plans import playlist_mining, statistics
from catalogrec.schemas import LONG, STRING, build_schema
from catalogrec.sources.tables import create_local_df, read_table
from catalogrec.storage.files import join_path
from catalogrec.storage.scratch import output_folder


def statistics_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned tables and their eight rankings; return each ranking's control totals."""
    output_path = output_folder(spark, output)
    raw_catalog = open_raw_catalog(spark, folder, output)
    catalog = raw_catalog.store(
        join_path(output_path, "catalog"), statistics.INPUT_TABLES
    )
    return statistics.run_statistics(catalog, join_path(output_path, "statistics"))


def playlist_mining_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the frequent track sets and association rules, and return their union."""
    output_path = join_path(output_folder(spark, output), "mining")
    reports = playlist_mining.run_playlist_mining(
        open_raw_catalog(spark, folder, output), output_path
    )
    itemsets = reports[playlist_mining.SETS_TABLE].rows.drop("set_size")
    rules = reports[playlist_mining.RULES_TABLE].rows.selectExpr(
        "'rule' AS kind", "antecedent AS track_ids", "consequent", "freq", "confidence"
    )
    return rules.unionByName(
        itemsets.withColumn("kind", lit("set")), allowMissingColumns=True
    )
