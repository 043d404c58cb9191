"""PageRank of items that are linked by the groups they share."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
)

from catalogrec.operators.joins import BROADCAST_ROWS, lookup_join, force_shuffle_join
from catalogrec.storage.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    tidy,
)

STEPS_PER_CYCLE = 10
# Pools are replaced by direct links, which halves the shuffles, only within both of these limits.
MAX_CLIQUE_SIZE = 256
EDGES_PER_MEMBER = 8


@tidy
def shared_group_pagerank(
    items: DataFrame, members: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """The ``score`` of each ``item``, within a relative ``tolerance`` of the fixed point.

    ``members`` is a stored table of distinct ``group`` and ``item``. Two items are linked with the
    weight of their shared groups. Score flows from the items into one pool per group and back, so a
    step costs one row per membership however large a group is.

    The scores are proportional to the solution of ``mass = 1 + damping * inflow(mass)``. Once no
    item misses that equation by more than the tolerance, no score is off by more than that share.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    nodes, linked, hops = _build_graph(members, damping)
    start = nodes.select("node", lit(1 / (1 - damping)).alias("mass"))
    masses = _with_residual(start, hops)
    residual = math.inf
    while residual > tolerance:
        for step_size in _chebyshev_steps(damping, residual / tolerance):
            moved = masses.selectExpr(
                "node", f"mass + {step_size!r}D * residual AS mass"
            )
            masses = _with_residual(moved, hops)
        masses, (residual,) = materialize_with_metrics(
            masses, expr("coalesce(max(abs(residual)), 0)")
        )
    # An item without links has a mass of 1, and no step changes the sum of the other masses.
    total = items.count() - linked + linked / (1 - damping)
    score = (coalesce("mass", lit(1.0)) / total).alias("score")
    return items.join(nodes.join(masses, "node"), "item", "left").select("item", score)


def _build_graph(
    members: DataFrame, damping: float
) -> tuple[DataFrame, int, list[DataFrame]]:
    """The ``node`` number of each linked item, how many these are, and the hops of one step.

    A hop passes a ``share`` of each ``node`` to a ``target``. The pools of groups have negative
    numbers. Each node also has a pool of its own, which carries its mass through the step and takes
    away what the node would get back from itself.
    """
    serial = monotonically_increasing_id()
    others = members.groupBy("group").agg((F.count("*") - 1).alias("others"))
    pools, (links_are_few,) = materialize_with_metrics(
        others.filter(col("others") > 0).withColumn("pool", -1 - serial),
        (F.max("others") < MAX_CLIQUE_SIZE)
        & (F.sum(F.pow("others", 2)) <= EDGES_PER_MEMBER * F.sum("others")),
    )
    shared = members.join(pools, "group")
    weights = shared.groupBy("item").agg(
        F.sum("others").alias("weight"), F.count("*").alias("n")
    )
    nodes, linked = materialize_with_count(weights.withColumn("node", serial))
    weight = col("weight")
    flows = (
        shared.join(nodes, "item")
        .select(
            "node", "pool", (1 / weight).alias("gives"), lit(damping).alias("takes")
        )
        .union(nodes.select("node", "node", lit(1.0), -1 - damping * col("n") / weight))
    )
    inward = flows.select("node", "pool", "gives")
    outward = flows.selectExpr("pool", "node AS target", "takes")
    hops = [inward, outward]
    if links_are_few:
        links = inward.join(outward, "pool").groupBy("node", "target")
        hops = [links.agg(expr("sum(gives * takes)"))]
    stored = [
        materialize_with_count(hop.toDF("node", "target", "share")) for hop in hops
    ]
    # Beside a large hop, the masses would be gathered and broadcast anew in every single step.
    hops = [
        broadcast(hop) if row_count <= BROADCAST_ROWS else force_shuffle_join(hop)
        for hop, row_count in stored
    ]
    return nodes, linked, hops


def _chebyshev_steps(damping: float, reduction: float) -> list[float]:
    """The sizes of the next steps towards an error that is smaller by this factor.

    As links work both ways, these need less than a third of the steps of power iteration.
    """
    count = math.ceil(
        min(math.acosh(2 * reduction) / math.acosh(1 / damping), STEPS_PER_CYCLE)
    )
    angles = (math.pi * (step + 0.5) / count for step in range(count))
    return [1 / (1 - damping * math.cos(angle)) for angle in angles]


def _with_residual(masses: DataFrame, hops: list[DataFrame]) -> DataFrame:
    """By how much each mass misses its equation. The masses are read once, so steps can chain."""
    moving = masses.withColumn("flow", col("mass"))
    for hop in hops:
        moving = (
            lookup_join(hop, moving, "node")
            .groupBy(col("target").alias("node"))
            .agg(
                expr("sum(if(target = node, mass, 0)) mass"),
                expr("sum(share * flow) flow"),
            )
        )
    return moving.selectExpr("node", "mass", "1 + flow AS residual")
