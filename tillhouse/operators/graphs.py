"""Connected components and PageRank for undirected graphs given as ``(node, other)`` edge lists.

Each iteration is materialized to the shared scratch directory, which truncates the lineage and
limits recomputation after an executor loss to the current iteration.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.errors import ConvergenceError
from tillhouse.operators import joins
from tillhouse.operators.joins import Lookup
from tillhouse.sources.scratch import materialize, materialize_measured

MAX_PASSES = 200
EDGES_PER_TASK = 2_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every linked node. A component's ID is one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the
    neighbour with the lowest hash. Each new hash eliminates a constant fraction of the nodes, so
    even a long chain takes O(log n) iterations. Each hash is used for two iterations: in the first
    a hub takes its lowest-ranked neighbour's label, and in the second its other neighbours follow.
    """
    edges, mappings = _symmetrize_edges(links), []
    for iteration in range(MAX_PASSES):
        seed = iteration // 2
        leader = F.min(least(_hash_rank("node", seed), _hash_rank("other", seed)))[
            "name"
        ]
        leaders = Lookup(edges.groupBy("node").agg(leader.alias("leader")), "node")
        mappings.append(leaders)
        relabelled = leaders.join(
            leaders.join(edges), node="other", leader="other_leader"
        )
        edges, metrics = materialize_measured(
            relabelled.filter(col("leader") != col("other_leader"))
            .select(col("leader").alias("node"), col("other_leader").alias("other"))
            .distinct(),
            "contracted",
            rows=count("*"),
        )
        if not metrics["rows"]:
            break
    else:
        raise ConvergenceError(
            f"components are still merging after {MAX_PASSES} passes"
        )

    components = mappings.pop().table.toDF("node", "component")
    for mapping in reversed(mappings):
        leader_components = components.toDF("leader", "component")
        if mapping.is_small:
            resolved = mapping.table.join(leader_components, "leader", "left")
        else:
            # The join key can be skewed: most nodes may have merged into one leader.
            resolved = Lookup(leader_components, "leader").join(mapping.table, "left")
        components = resolved.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute PageRank as ``(node, neighbours, score)`` from unique edges with a ``weight``.

    With ``score = strength * x``, an undirected graph's PageRank solves a symmetric positive
    definite system. The conjugate gradient method needs far fewer iterations than power iteration,
    and the Chronopoulos and Gear (1989) variant takes one job per iteration. Iteration stops when
    every score is within the relative ``tolerance`` of its exact value.
    """
    edges = _symmetrize_edges(materialize(links, "links"))
    degrees = edges.groupBy("node").agg(
        count("*").alias("neighbours"), F.sum("weight").cast("double").alias("strength")
    )
    nodes = Lookup(degrees, "node", edges=F.sum("neighbours"))
    if not nodes.rows:
        return nodes.table.withColumnRenamed("strength", "score")

    teleport = (1 - damping) / nodes.rows
    initial_x = 1 / nodes.table.agg(F.sum("strength")).first()[0]
    strength = col("strength")
    residual = col("residual")
    # "direction" is the search direction for x; "effect" is the residual reduction per unit step.
    state = nodes.table.withColumns(
        {
            "x": lit(initial_x),
            "residual": teleport - (1 - damping) * initial_x * strength,
            "direction": lit(0.0),
            "effect": lit(0.0),
        }
    )
    scaled = residual / strength
    matvec = residual - damping * col("inflow")
    prev_norm = alpha = None

    with _neighbour_aggregator(edges, nodes) as sum_inflows:
        for _ in range(MAX_PASSES):
            state, metrics = materialize_measured(
                state.join(
                    sum_inflows(state.withColumn("value", scaled)).hint("merge"), "node"
                ),
                "pagerank",
                norm=F.sum(residual * scaled),
                curvature=F.sum(matvec * scaled),
                worst=F.max(F.abs(residual)),
            )
            if metrics["worst"] <= tolerance * teleport:
                return state.select(
                    "node", "neighbours", (strength * col("x")).alias("score")
                )
            norm, curvature = metrics["norm"], metrics["curvature"]
            beta = norm / prev_norm if prev_norm else 0.0
            alpha = norm / (curvature - beta * norm / alpha if prev_norm else curvature)
            prev_norm = norm
            direction = scaled + beta * col("direction")
            direction_matvec = matvec + beta * col("effect")
            state = state.withColumns(
                {
                    "x": col("x") + alpha * direction,
                    "residual": residual - alpha * direction_matvec,
                    "direction": direction,
                    "effect": direction_matvec,
                }
            ).drop("inflow")
    raise ConvergenceError(
        f"PageRank has not reached {tolerance} after {MAX_PASSES} passes"
    )


@contextmanager
def _neighbour_aggregator(
    edges: DataFrame, nodes: Lookup
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function computing each node's ``inflow``, the weighted sum of neighbours' ``value``.

    Edges are partitioned once, with hubs salted across several tasks, and each call shuffles the
    values to match. A broadcast would collect all values on the driver in every iteration.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    # Each task emits a partial sum per destination node, so more tasks mean a larger shuffle.
    tasks = max(math.ceil(nodes.measured["edges"] / EDGES_PER_TASK), parallelism)
    num_salts = ceil(col("neighbours") / joins.ROWS_PER_TASK)
    hubs = Lookup(
        nodes.table.filter(num_salts > 1).select("node", "neighbours"), "node"
    )
    salt = pmod(xxhash64("other"), coalesce(num_salts, lit(1)))
    partitioned_edges = (
        hubs.join(edges, "left")
        .select(*edges.columns, salt.alias("part"))
        .repartition(tasks, "node", "part")
        .sortWithinPartitions("node", "part")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    def sum_inflows(values: DataFrame) -> DataFrame:
        salts = explode(sequence(lit(0).cast("bigint"), num_salts - 1)).alias("part")
        replicated = values.select("node", salts, "value").repartition(
            tasks, "node", "part"
        )
        return (
            partitioned_edges.join(replicated.hint("merge"), ["node", "part"])
            .groupBy(col("other").alias("node"))
            .agg(F.sum(col("weight") * col("value")).alias("inflow"))
        )

    try:
        yield sum_inflows
    finally:
        partitioned_edges.unpersist()


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    forward = struct("node", "other")
    reverse = struct(col("other").alias("node"), col("node").alias("other"))
    attribute_cols = [name for name in links.columns if name not in ("node", "other")]
    return links.select(inline(array(forward, reverse)), *attribute_cols)


def _hash_rank(name: str, seed: int) -> Column:
    return struct(xxhash64(lit(seed), name).alias("rank"), col(name).alias("name"))
