"""Ranking operators that avoid sorting an entire group or table in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from catalogrec.operators.joins import lookup_join
from catalogrec.schemas import INT, LONG, build_schema
from catalogrec.session import task_count
from catalogrec.sources.tables import create_local_df
from catalogrec.storage.scratch import materialize

Order = Sequence[Column | str]

# Chart positions per page. Each position maps to one bit of a long bitmask.
PAGE_SIZE = 63


def top_k(
    df: DataFrame, partition_by: str | Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group: the group keys, a 1-based ``rank``, then the other columns.

    Spark applies the limit within each input partition before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so skewed groups are pruned map-side.
    """
    keys = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    value_cols = [name for name in df.columns if name not in keys]
    return df.select(*keys, rank.alias("rank"), *value_cols).filter(col("rank") <= k)


def with_sortable_code(df: DataFrame, order_by: Order) -> DataFrame:
    """Add an increasing, non-consecutive ``code`` that follows the total order ``order_by``."""
    return materialize(_with_monotonic_id(df, order_by))


def with_row_index(df: DataFrame, order_by: Order, index_col: str) -> DataFrame:
    """Add a zero-based row index that follows the total order ``order_by``.

    Each range partition numbers its rows locally. Only one summary row per partition is collected
    to compute the global offsets.
    """
    partitioned = materialize(
        _with_monotonic_id(df, order_by).withColumn("_part", spark_partition_id())
    )
    partition_stats = sorted(
        partitioned.groupBy("_part").agg(count("*"), F.min("code")).collect()
    )
    starts = accumulate((row_count for _, row_count, _ in partition_stats), initial=0)
    offsets = create_local_df(
        df.sparkSession,
        [
            (part_id, start - min_code)
            for (part_id, _, min_code), start in zip(partition_stats, starts)
        ],
        build_schema(_part=INT, _shift=LONG),
    )
    row_index = col("code") + col("_shift")
    return partitioned.join(broadcast(offsets), "_part").select(
        *df.columns, row_index.alias(index_col)
    )


def _with_monotonic_id(df: DataFrame, order_by: Order) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("code", monotonically_increasing_id())


def top_k_unseen(
    readers: DataFrame,
    charts: DataFrame,
    order_by: Order,
    seen: DataFrame,
    k: int,
    max_seen_col: str | None = None,
) -> DataFrame:
    """Return the top ``k`` unseen items from each reader's chart.

    ``readers`` is a materialized table with one ``chart`` per ``reader``. ``charts`` contains
    ``chart``, ``item`` and the ``order_by`` columns, and ``seen`` contains ``reader`` and ``item``.

    Charts are paginated. The first page is scanned for every reader, and a later page only if the
    previous one has fewer than ``k`` unseen items. The cost therefore scales with the seen items
    rather than chart length, and a reader who has seen most of a chart is parallelized by page.

    ``max_seen_col`` optionally names a column of ``readers`` with an upper bound on the number of
    items the reader has seen in their chart. Results end at most ``k`` positions past that bound,
    so seen items ranked lower are ignored.
    """
    if k > PAGE_SIZE:
        raise ValueError(f"at most {PAGE_SIZE} places can be filled, not {k}")
    indexed = with_row_index(charts, ["chart", *order_by], "position")
    chart_offsets = indexed.groupBy("chart").agg(F.min("position").alias("start"))
    entries = materialize(
        lookup_join(indexed, chart_offsets, "chart").select(
            *charts.columns, expr("position - start AS place")
        )
    )
    seen_entries = seen.join(readers, "reader").join(entries, ["chart", "item"])
    if max_seen_col is not None:
        seen_entries = seen_entries.filter(col("place") < col(max_seen_col) + k)
    by_page = seen_entries.groupBy(
        "reader", "chart", expr(f"place div {PAGE_SIZE} AS page")
    )
    seen_masks = materialize(
        by_page.agg(expr(f"bit_or(shiftleft(1L, int(place % {PAGE_SIZE}))) AS taken"))
    )
    pages_to_scan = readers.select("reader", "chart", lit(0).alias("page")).union(
        seen_masks.filter(bit_count("taken") > PAGE_SIZE - k).selectExpr(
            "reader", "chart", "page + 1"
        )
    )
    page_positions_sql = f"sequence(0, least({k} + bit_count(taken), {PAGE_SIZE}) - 1)"
    # Repartition explicitly: pages are small but explode into many rows, so size must not set parallelism.
    candidates = (
        pages_to_scan.repartition(
            task_count(readers.sparkSession), "reader", "chart", "page"
        )
        .join(seen_masks, ["reader", "chart", "page"], "left")
        .fillna(0, "taken")
        .selectExpr("*", f"explode({page_positions_sql}) AS line")
        .filter("getbit(taken, line) = 0")
        .selectExpr("reader", "chart", f"page * {PAGE_SIZE} + line AS place")
    )
    return (
        top_k(candidates, "reader", ["place"], k)
        .join(entries, ["chart", "place"])
        .select("reader", "rank", *charts.columns)
    )
