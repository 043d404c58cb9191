"""Euclidean distance joins. Every input has two columns: an id and its vector.

Targets are scanned more than once, so they should be materialized. Both sides are partitioned into
KD-tree cells, each query probes only the cells that can contain a match, and skewed cells are split
into tiles. If the target count is small enough, an exact search broadcasts the targets instead,
which produces the same rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, shiftright, struct
from pyspark.sql.types import StructType

from catalogrec.functions.vectors import euclidean_distance
from catalogrec.operators.cells import KDTree, fit_kd_tree
from catalogrec.operators.distances import closest, to_matrix
from catalogrec.operators.joins import lookup_join, union_all
from catalogrec.operators.ranking import with_row_index, top_k
from catalogrec.operators.tiles import TILE_ROWS, TileInput, Tiles, tiles
from catalogrec.schemas import DOUBLE, INT, LONG, build_schema, get_column_types
from catalogrec.session import task_count
from catalogrec.sources.tables import create_local_df
from catalogrec.storage.scratch import materialize_with_count, materialize

# Probe cells within this fraction of the radius first; their matches tighten the radius for the rest.
INITIAL_RADIUS_FRACTION = 0.5


@dataclass(frozen=True)
class KnnSettings:
    """Settings for a k-nearest-neighbour join.

    Attributes:
        k: The number of neighbours per query.
        skip_own_id: Whether to exclude targets with the same id as the query.
        repeated_ids: Whether an id can have multiple vectors. If so, the minimum distance is used
            for each pair of ids.
        reach: The radius for probing other cells, as a fraction of the distance to the current
            ``k``-th neighbour. 1 gives an exact search. Below 1, a returned neighbour is at most
            ``1 / reach`` times as far away as the true neighbour of the same rank.
        cell_rows: The number of targets per cell.
        broadcast_rows: The maximum number of targets to broadcast in an exact search.
        usual_exclusions: Queries with more excluded targets than this are searched separately.
    """

    k: int
    skip_own_id: bool = False
    repeated_ids: bool = False
    reach: float = 1.0
    cell_rows: int = 4096
    broadcast_rows: int = 32_768
    usual_exclusions: int = 500


def knn_join(
    queries: DataFrame,
    targets: DataFrame,
    settings: KnnSettings,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return the ``k`` nearest targets for each query, breaking ties by the smaller target id.

    The result has columns ``query_id``, ``rank``, ``target_id`` and ``norm``. ``excluded`` contains
    distinct (query id, target id) pairs to omit from the result.
    """
    queries = _prepare_queries(queries, settings.k, math.inf)
    targets = targets.toDF("target_id", "vector")
    target_count = targets.count()
    if excluded is not None:
        excluded = excluded.toDF("query_id", "target_id")
        excluded = materialize(excluded.join(targets, "target_id", "left_semi"))
        queries = lookup_join(
            queries, excluded.groupBy("query_id").count(), "query_id", "left"
        )
        queries = queries.withColumn(
            "wanted", expr("wanted + coalesce(count, 0)")
        ).drop("count")
    if target_count > (settings.broadcast_rows if settings.reach == 1 else 0):
        tree = fit_kd_tree(targets, settings.cell_rows)
        return _search_partitioned(queries, targets, tree, settings, excluded)
    if target_count > settings.cell_rows:
        queries = queries.repartition(task_count(queries.sparkSession), "query_id")
    matches = _search_broadcast(queries, targets, settings)
    is_final = excluded is None and not settings.repeated_ids
    return matches if is_final else _top_k_matches(matches, settings, excluded)


def find_pairs_within_radius(
    points: DataFrame, radius: float, cell_rows: int = TILE_ROWS
) -> DataFrame:
    """Return all pairs with ``query_id < target_id`` whose distance ``norm`` is below ``radius``."""
    targets = points.toDF("target_id", "vector")
    target_count = targets.count()
    if target_count == 0:
        return create_local_df(points.sparkSession, [], _matches(targets)).drop("rank")
    tree = fit_kd_tree(targets, cell_rows)
    queries = _prepare_queries(points, target_count, radius).withColumn(
        "searched", lit(-1.0)
    )
    probes = _explode_candidate_cells(queries, tree, reach=1.0)
    cell_targets = _assign_cells(targets, tree)
    matches = _search_tiles(
        probes,
        cell_targets,
        KnnSettings(target_count, skip_own_id=True, cell_rows=cell_rows),
    )
    pair_filter = (col("query_id") < col("target_id")) & (col("norm") < radius)
    return matches.filter(pair_filter).drop("rank")


def distance_table(
    points: DataFrame,
    size: int,
    tile_rows: int = 256,
    row_count: int | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Return ``query_id``, ``target_id`` and distance ``norm`` for all row pairs with different ids.

    The output is inherently quadratic, so it is computed in tiles distributed evenly across the
    cluster. Use ``knn_join`` if only the nearest rows are needed. Set ``numbered`` if the ids are
    zero-based row indices; each tile then pairs two contiguous id ranges.
    """

    def build_tile_input(side: str) -> TileInput:
        shard_key = f"{side}_id" if numbered else struct(f"{side}_id", side)
        return TileInput(
            points.toDF(f"{side}_id", side), shard_key, tile_rows, row_count, numbered
        )

    return _with_distances(
        tiles(build_tile_input("query"), build_tile_input("target")).join(), size
    )


def distance_table_by_query(
    points: DataFrame, size: int, num_partitions: int
) -> DataFrame:
    """Return the ``distance_table`` in up to ``num_partitions`` ascending query id range partitions.

    The targets are replicated to every partition, so the pairs themselves are never shuffled.
    """
    queries, targets = (points.toDF(f"{side}_id", side) for side in ("query", "target"))
    ids = with_row_index(
        queries.select("query_id").distinct(), ["query_id"], "position"
    )
    ids, id_count = materialize_with_count(ids)
    num_partitions = max(min(num_partitions, id_count), 1)
    ranges = ids.selectExpr(
        "query_id", f"int(position * {num_partitions} div {max(id_count, 1)}) AS part"
    )
    replicated_targets = targets.repartition(
        task_count(points.sparkSession)
    ).selectExpr("*", f"explode(sequence(0, {num_partitions - 1})) AS part")
    sides = (replicated_targets, queries.join(ranges, "query_id"))
    pairs = Tiles(
        *(side.repartitionById(num_partitions, "part") for side in sides), ["part"]
    ).join()
    return _with_distances(pairs, size)


def _with_distances(pairs: DataFrame, size: int) -> DataFrame:
    pairs = pairs.filter(col("query_id") != col("target_id"))
    return pairs.select(
        "query_id",
        "target_id",
        euclidean_distance("query", "target", size).alias("norm"),
    )


def _matches(targets: DataFrame) -> StructType:
    """Return the result schema. Query and target ids share one type, either string or numeric."""
    id_type = targets.schema["target_id"].dataType
    return build_schema(query_id=id_type, rank=INT, target_id=id_type, norm=DOUBLE)


def _prepare_queries(points: DataFrame, k: int, radius: float) -> DataFrame:
    limits = {"wanted": lit(k).cast(LONG), "radius": lit(float(radius))}
    return points.toDF("query_id", "vector").withColumns(limits)


def _top_k_matches(
    matches: DataFrame, settings: KnnSettings, excluded: DataFrame | None
) -> DataFrame:
    matches = matches.drop("rank")
    if settings.repeated_ids:
        matches = matches.groupBy("query_id", "target_id").agg(
            F.min("norm").alias("norm")
        )
    if excluded is not None:
        matches = matches.join(excluded, ["query_id", "target_id"], "left_anti")
    return top_k(matches, "query_id", ["norm", "target_id"], settings.k)


def _search_broadcast(
    queries: DataFrame, targets: DataFrame, settings: KnnSettings
) -> DataFrame:
    broadcast_targets = queries.sparkSession.sparkContext.broadcast(targets.toArrow())

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from closest(
                pa.table(batch), broadcast_targets.value, settings.skip_own_id
            ).to_batches()

    return queries.mapInArrow(search_batches, _matches(targets))


def _search_partitioned(
    queries: DataFrame,
    targets: DataFrame,
    tree: KDTree,
    settings: KnnSettings,
    excluded: DataFrame | None,
) -> DataFrame:
    """Search by cell after pruning duplicate vectors to the ids that can rank in the top ``k``.

    The KD-tree cannot split identical vectors, so they are capped at somewhat more than ``k`` ids.
    The rare queries with very many exclusions are searched against the unpruned targets.
    """
    queries = materialize(_assign_cells(queries, tree))
    candidate_limit = (
        settings.k if excluded is None else settings.k + settings.usual_exclusions
    )
    distinct_targets = targets.distinct() if settings.repeated_ids else targets
    pruned_targets = top_k(
        distinct_targets, "vector", ["target_id"], candidate_limit + 1
    ).drop("rank")
    search_inputs = [(queries.filter(col("wanted") <= candidate_limit), pruned_targets)]
    over_limit_queries = queries.filter(col("wanted") > candidate_limit)
    if excluded is not None and not over_limit_queries.isEmpty():
        search_inputs.append((over_limit_queries, targets))
    return union_all(
        _search_cells(*sides, tree, settings, excluded) for sides in search_inputs
    )


def _search_cells(
    queries: DataFrame,
    targets: DataFrame,
    tree: KDTree,
    settings: KnnSettings,
    excluded: DataFrame | None,
) -> DataFrame:
    """Search each query's own ``cell``, then probe other cells within the resulting radius."""
    targets = materialize(_assign_cells(targets, tree))

    def search_subtree(pending_queries: DataFrame, levels_up: int) -> DataFrame:
        ancestor = shiftright("cell", levels_up)
        sides = (df.withColumn("cell", ancestor) for df in (pending_queries, targets))
        return materialize(
            _top_k_matches(_search_tiles(*sides, settings), settings, excluded)
        )

    def get_kth_distances(matches: DataFrame, scale: float = 1.0) -> DataFrame:
        kth_matches = matches.filter(col("rank") == settings.k)
        return kth_matches.select("query_id", (col("norm") * scale).alias("norm"))

    matches = search_subtree(queries, 0)
    if tree.depth == 0:
        return matches
    bounds = [get_kth_distances(matches)]
    unbounded = queries
    # If a query's cell has too few targets, derive its radius from progressively larger subtrees.
    for levels_up in range(4, tree.depth, 4):
        unbounded, unbounded_count = materialize_with_count(
            unbounded.join(bounds[-1], "query_id", "left_anti")
        )
        if not unbounded_count:
            break
        bounds.append(
            get_kth_distances(
                search_subtree(unbounded, levels_up), scale=1 / settings.reach
            )
        )
    pending_queries = _tighten_radius(
        queries.withColumn("searched", lit(-1.0)), union_all(bounds)
    )

    def probe_other_cells(
        pending_queries: DataFrame, matches: DataFrame, reach: float
    ) -> DataFrame:
        probes = _explode_candidate_cells(
            pending_queries.withColumnRenamed("cell", "home"), tree, reach
        )
        new_matches = _search_tiles(
            probes.filter("cell != home").drop("home"), targets, settings
        )
        return _top_k_matches(matches.unionByName(new_matches), settings, excluded)

    if settings.reach > INITIAL_RADIUS_FRACTION:
        matches = materialize(
            probe_other_cells(pending_queries, matches, INITIAL_RADIUS_FRACTION)
        )
        pending_queries = pending_queries.withColumn(
            "searched", INITIAL_RADIUS_FRACTION * col("radius")
        )
        pending_queries = _tighten_radius(pending_queries, get_kth_distances(matches))
    return probe_other_cells(pending_queries, matches, settings.reach)


def _tighten_radius(queries: DataFrame, bounds: DataFrame) -> DataFrame:
    """Cap each query's ``radius`` at its ``norm`` in ``bounds``, if present."""
    joined = queries.join(bounds, "query_id", "left")
    return materialize(
        joined.withColumn("radius", least("radius", "norm")).drop("norm")
    )


def _assign_cells(df: DataFrame, tree: KDTree) -> DataFrame:
    def append_cell_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(tree.homes(to_matrix(batch["vector"])))
            )

    return df.mapInArrow(
        append_cell_ids, build_schema(**get_column_types(df.schema), cell=LONG)
    )


def _explode_candidate_cells(
    queries: DataFrame, tree: KDTree, reach: float
) -> DataFrame:
    """Emit one row per query and ``cell`` beyond ``searched`` and within ``reach * radius``.

    The output is many times larger than the input, so it is recomputed rather than materialized.
    """

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(TILE_ROWS):
                radii = reach * chunk["radius"].to_numpy()
                row_indices, cell_ids, cell_distances = tree.around(
                    to_matrix(chunk["vector"]), radii
                )
                is_unsearched = (
                    cell_distances > chunk["searched"].to_numpy()[row_indices]
                )
                probes = chunk.drop_columns("searched").take(row_indices[is_unsearched])
                yield probes.append_column("cell", pa.array(cell_ids[is_unsearched]))

    column_types = get_column_types(queries.drop("searched").schema)
    return queries.mapInArrow(explode_batches, build_schema(**column_types, cell=LONG))


def _search_tiles(
    queries: DataFrame, targets: DataFrame, settings: KnnSettings
) -> DataFrame:
    sides = [
        TileInput(df, struct(id_col, "vector"), 2 * settings.cell_rows)
        for df, id_col in ((queries, "query_id"), (targets, "target_id"))
    ]
    return tiles(*sides, "cell").compare(
        lambda query_tile, target_tile: closest(
            query_tile, target_tile, settings.skip_own_id
        ),
        _matches(targets),
    )
