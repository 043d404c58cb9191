"""Best-fit sequence packing in bulk-synchronous rounds.

Each round range-sorts the pending pieces together with the gaps in open sequences, largest first.
A sweep assigns each piece to the smallest free gap that fits it. Pieces competing for the same gap
are assigned in rank order, with later ones falling back to the next larger gaps. The gaps are then
updated, and unassigned pieces carry over to the next round.

Pieces and gaps stay in DataFrames. Only counts per size and partition are collected to the driver.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from catalogrec.llm.corpus import unique_column_name
from catalogrec.operators.joins import union_all
from catalogrec.schemas import INT, LONG, build_schema
from catalogrec.sources.tables import create_local_df
from catalogrec.storage.scratch import materialize, tidy


class _RoundPlan(NamedTuple):
    """The length range of the pending pieces and the number of sequences to open for them."""

    shortest: int
    longest: int
    openings: int


def pack_best_fit(
    pieces: DataFrame, capacity: int, rank_by: tuple[str, ...] = ("doc_id", "piece")
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and a contiguous ``offset`` within it.

    No sequence exceeds ``capacity`` and no piece is split. Ties on length are broken by a hash of
    the ``rank_by`` columns, so the result does not depend on input partitioning. Duplicate rows are
    packed individually. Rows whose length is null, below 1 or above the capacity cannot be packed
    and get nulls. Other columns pass through, and empty input gives empty output.
    """
    row_id_col = unique_column_name(pieces, "_row")
    pieces = pieces.drop("sequence_id", "offset")
    with_ids = materialize(pieces.withColumn(row_id_col, monotonically_increasing_id()))
    sizes = with_ids.filter(col("length").between(1, capacity)).select(
        col("length").cast(INT).alias("size"),
        xxhash64(*rank_by).alias("rank"),
        col(row_id_col).alias("row"),
    )
    assignments = _assign_pieces(sizes, capacity).withColumnRenamed("row", row_id_col)
    # Assignments are narrow with a unique join key, so hash join to avoid sorting the wide rows.
    return with_ids.join(assignments.hint("shuffle_hash"), row_id_col, "left").drop(
        row_id_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate token pieces into one row per sequence, with ``length``, ``ids`` and ``parts``."""
    part = struct("offset", "doc_id", "piece", "length", "ids")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            sort_array(collect_list(part)).alias("parts"),
        )
        .select(
            "sequence_id",
            "length",
            token_ids.alias("ids"),
            transform("parts", lambda part: part.dropFields("ids")).alias("parts"),
        )
    )


@tidy
def _assign_pieces(waiting: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``row``."""
    spark = waiting.sparkSession
    gaps = create_local_df(spark, [], build_schema(sequence_id=LONG, size=INT))
    assigned = [
        create_local_df(
            spark, [], build_schema(size=INT, rank=LONG, row=LONG, sequence_id=LONG)
        )
    ]
    num_sequences = 0
    while plan := _plan_round(waiting, gaps, capacity):
        matched = _match_pieces_to_slots(waiting, _split_gaps_into_slots(gaps, plan))
        round_result = materialize(
            _open_sequences(matched, plan, num_sequences, capacity)
        )
        num_sequences += plan.openings
        pieces = round_result.filter(col("row").isNotNull()).drop("new_room")
        assigned.append(pieces.filter(col("sequence_id").isNotNull()))
        waiting = pieces.filter(col("sequence_id").isNull()).drop("sequence_id")
        gaps = _get_remaining_gaps(round_result, plan.shortest)
    window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank", "row")
    offset = F.sum("size").over(window) - col("size")
    return union_all(assigned).select("row", "sequence_id", offset.alias("offset"))


def _plan_round(
    waiting: DataFrame, gaps: DataFrame, capacity: int
) -> _RoundPlan | None:
    """Plan a round using a lower bound on the new sequences needed by the longer pending pieces.

    Pieces at or above a given length need capacity for their total size, and one slot each. Shorter
    pieces open no sequences yet, since they may still fit the gaps left by the longer ones.
    """
    combined = waiting.selectExpr("0 AS kind", "size").union(
        gaps.selectExpr("1", "size")
    )
    piece_counts, gap_counts = counts = np.zeros((2, capacity + 1), np.int64)
    for kind, size, count in combined.groupBy("kind", "size").count().collect():
        counts[kind, size] = count
    lengths = np.flatnonzero(piece_counts).tolist()
    if not lengths:
        return None
    sizes = np.arange(capacity + 1)
    num_new_sequences = 0
    for length in (length for length in lengths if 2 * length > lengths[-1]):
        capacity_deficit = int((piece_counts - gap_counts)[length:] @ sizes[length:])
        slot_deficit = int(piece_counts[length:].sum() - gap_counts @ (sizes // length))
        slot_bound = -(-slot_deficit // (capacity // length))
        num_new_sequences = max(
            num_new_sequences, -(-capacity_deficit // capacity), slot_bound
        )
    return _RoundPlan(lengths[0], lengths[-1], num_new_sequences)


def _split_gaps_into_slots(gaps: DataFrame, plan: _RoundPlan) -> DataFrame:
    """Split gaps into slots sized for the longest piece, so short pieces are assigned in bulk."""
    extra_slots = greatest(expr(f"int(size div {plan.longest})") - 1, lit(0))
    slot_sizes = array_append(
        array_repeat(lit(plan.longest), extra_slots),
        col("size") - extra_slots * plan.longest,
    )
    usable_gaps = gaps.filter(col("size") >= plan.shortest)
    return usable_gaps.select(
        explode(slot_sizes).alias("size"),
        col("sequence_id").alias("rank"),
        "sequence_id",
    )


def _match_pieces_to_slots(waiting: DataFrame, slots: DataFrame) -> DataFrame:
    """Return all slots and pieces, giving each matched piece the ``sequence_id`` of its slot.

    In descending size order, slots are pushed onto a stack and each piece pops the top one. A slot
    and its piece are adjacent among the rows at the same stack ``level``, so levels are processed
    independently. A level has at most one slot and one piece per size, even if sizes are skewed.
    """
    step = when(col("row").isNull(), 1).otherwise(-1)
    events = waiting.unionByName(slots, allowMissingColumns=True).withColumn(
        "step", step
    )
    window = Window.partitionBy("level").orderBy("position")
    sequence_id = coalesce("sequence_id", lag("sequence_id").over(window))
    return _with_stack_depth(events).withColumn("sequence_id", sequence_id)


def _with_stack_depth(events: DataFrame) -> DataFrame:
    """Range-sort the events and add ``level``, the stack depth after a push or before a pop."""
    sort_cols = [desc("size"), desc("step"), "rank", "row"]
    sorted_events = materialize(
        events.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"part": spark_partition_id(), "position": monotonically_increasing_id()}
        )
    )
    run_key = ["part", "size", "step"]
    runs = sorted_events.groupBy(run_key).agg(
        F.min("position").alias("first"), F.count("*")
    )
    base_levels, depth = [], 0
    for partition_id, size, step, start, count in sorted(
        runs.collect(), key=lambda run: run["first"]
    ):
        base_levels.append((partition_id, size, step, start, depth + (step > 0)))
        depth += step * count
    schema = build_schema(part=INT, size=INT, step=INT, first=LONG, base=LONG)
    # Small enough to broadcast: at most two runs per size, plus one per partition.
    run_starts = broadcast(create_local_df(events.sparkSession, base_levels, schema))
    level = col("base") + col("step") * (col("position") - col("first"))
    return sorted_events.join(run_starts, run_key).withColumn("level", level)


def _open_sequences(
    matched: DataFrame, plan: _RoundPlan, first_id: int, capacity: int
) -> DataFrame:
    """Assign the longest unmatched pieces to new sequences round-robin, while guaranteed to fit.

    Unmatched pieces are those that popped an empty stack, so their levels count down from 0.
    """
    unmatched_index = -col("level")
    fits = unmatched_index < plan.openings * (capacity // plan.longest)
    new_sequence_id = when(fits, unmatched_index % max(plan.openings, 1) + first_id)
    return matched.select(
        "size",
        "rank",
        "row",
        coalesce("sequence_id", new_sequence_id).alias("sequence_id"),
        when(col("sequence_id").isNull(), capacity).otherwise(0).alias("new_room"),
    )


def _get_remaining_gaps(round_result: DataFrame, min_length: int) -> DataFrame:
    """Return each sequence's remaining capacity, dropping gaps too small for any pending piece."""
    size_delta = when(col("row").isNull(), col("size")).otherwise(-col("size"))
    return (
        round_result.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg((F.max("new_room") + F.sum(size_delta)).cast(INT).alias("size"))
        .filter(col("size") >= min_length)
    )
