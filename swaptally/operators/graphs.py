"""Graph algorithms implemented as iterative joins.

Intermediate results are checkpointed to shared storage, which truncates the lineage and limits
recomputation after an executor loss. Every loop runs to convergence, with no iteration limit.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaptally.functions.columns import alias_columns
from swaptally.operators.joins import lookup_join, union_all
from swaptally.sources.scratch import Snapshot, materialize

_STEPS_PER_SNAPSHOT = 10
_TELEPORT_NODE_ID = -1
_TELEPORT_SELF_LOOP_WEIGHT = 0.25


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` has `source` and `target`. This alternates the large-star and small-star operations of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
    grows, and the number of iterations is polylogarithmic in the length of the longest chain.
    """
    endpoints = alias_columns(
        node=F.greatest("source", "target"), root=F.least("source", "target")
    )
    current = Snapshot(
        edges.where("source != target").select(endpoints).distinct(), "components"
    )
    while not _is_star_forest(current.rows):
        previous = current
        current = Snapshot(_small_star(_large_star(current.rows)), "components")
        previous.discard()
    return current.rows


def propagate_from_seeds(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate seed values by breadth-first search, returning `node`, `hops`, `via` and `value`.

    `seeds` has `node` and `value`. `edges` contains every edge in both directions, as `source`,
    `target`, `strength` and `factor`. A node's value is its parent's value times the edge's factor.
    The parent is the previous level's neighbour with the strongest edge; ties go to the smallest.
    """
    null_node = F.lit(None).cast(seeds.schema["node"].dataType)
    seed_level = seeds.select(
        "node", *alias_columns(hops=F.lit(0), via=null_node), "value"
    )
    levels = [materialize(seed_level, "hops")]
    for hops in count(1):
        # Edges are bidirectional, so the frontier can only revisit nodes in the last two levels.
        visited = union_all(levels[-2:]).selectExpr("node AS target")
        frontier = levels[-1].selectExpr("node AS source", "value")
        discovered = (
            lookup_join(edges, frontier, ["source"])
            .groupBy("target")
            .agg(
                F.expr(
                    "min(struct(-strength, source, value * factor AS value)) AS best"
                )
            )
            .join(visited, "target", "left_anti")
            .selectExpr(
                "target AS node", f"{hops} AS hops", "best.source AS via", "best.value"
            )
        )
        level = materialize(discovered, "hops")
        if level.isEmpty():
            return union_all(levels)
        levels.append(level)
        if hops == 1:
            # Most nodes are adjacent to a seed, so pruning their in-edges makes later hops cheap.
            resolved = union_all(levels).selectExpr("node AS target")
            edges = materialize(
                lookup_join(edges, resolved, ["target"], "left_anti"), "open-links"
            )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` by power iteration.

    `nodes` has a non-null `node`; `edges` has `source`, `target` and a positive `weight`. Dangling
    nodes distribute their score uniformly, and scores sum to 1. Iteration stops when the relative
    change in every score is below `tolerance`.

    Every join has a strategy hint. Otherwise Spark underestimates the highly compressed graph and
    broadcasts all of it, followed by the scores in every iteration.
    """
    # Dozens of joins follow, and numeric join keys are much cheaper than addresses.
    ids = materialize(
        nodes.select("node", F.monotonically_increasing_id().alias("id")), "node-ids"
    )
    transitions = Snapshot(_build_transitions(ids, edges, damping), "transitions")
    # The first iteration starts with all mass on the teleport node. The update is linear, so the
    # score delta follows the same transitions and needs no separate join.
    scores = transitions.rows.where(f"source = {_TELEPORT_NODE_ID}").selectExpr(
        "target AS source",
        "share AS score",
        f"share - int(target = {_TELEPORT_NODE_ID}) AS change",
    )
    current = _run_power_iterations(scores, transitions.rows)
    while True:
        ranks = current.rows.where(f"source != {_TELEPORT_NODE_ID}").withColumnRenamed(
            "source", "id"
        )
        total, max_change = ranks.selectExpr(
            "sum(score)", "max(abs(change) / score)"
        ).first()
        if not total or max_change < tolerance:
            break
        previous = current
        current = _run_power_iterations(current.rows, transitions.rows)
        previous.discard()
    transitions.discard()
    node_scores = ids.join(ranks.hint("merge"), "id")
    return node_scores.select("node", (F.col("score") / F.lit(total)).alias("score"))


def _run_power_iterations(scores: DataFrame, transitions: DataFrame) -> Snapshot:
    """Run several iterations in one query plan, so Spark shuffles the transitions only once."""
    next_source = F.expr("target AS source")
    weighted_sums = [
        F.expr(f"sum(share * {name}) AS {name}") for name in ("score", "change")
    ]
    for _ in range(_STEPS_PER_SNAPSHOT):
        # A shuffle hash join on the scores (one per node) avoids sorting the transitions each time.
        contributions = lookup_join(
            transitions, scores.hint("shuffle_hash"), ["source"]
        )
        scores = contributions.groupBy(next_source).agg(*weighted_sums)
    return Snapshot(scores, "scores")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy(F.expr("node AS root")).agg(
        F.expr("min(root) AS smallest")
    )
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.expr("min(root) AS smallest"))
    joined = lookup_join(edges, min_neighbours, ["node"])
    new_edges = joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (end, is_larger)"
    )
    nodes = endpoints.groupBy("end").agg(
        F.expr("bool_or(is_larger) AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").isEmpty()


def _build_transitions(ids: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Build the transition matrix as rows of `source` id, `target` id and probability (`share`).

    Uniformly distributed mass is routed through a virtual teleport node, so an iteration needs no
    global sum. A self-loop on that node prevents oscillation without changing the relative scores
    of the other nodes.
    """
    outflows = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    sources = ids.selectExpr("node AS source", "id").join(
        outflows.hint("merge"), "source", "left"
    )
    targets = ids.selectExpr("node AS target", "id AS target_id")
    out_edges = lookup_join(edges, sources.hint("merge"), ["source"])
    indexed_edges = lookup_join(out_edges, targets.hint("merge"), ["target"])
    teleport_prob = F.when(F.isnull("outflow"), 1.0).otherwise(1 - damping)
    teleport_id = F.lit(_TELEPORT_NODE_ID)
    uniform_prob = F.lit((1 - _TELEPORT_SELF_LOOP_WEIGHT) / max(ids.count(), 1))
    transitions = [
        indexed_edges.select("id", "target_id", F.expr("weight / outflow") * damping),
        sources.select("id", teleport_id, teleport_prob),
        ids.select(teleport_id, "id", uniform_prob),
        ids.sparkSession.range(1, numPartitions=1).select(
            teleport_id, teleport_id, F.lit(_TELEPORT_SELF_LOOP_WEIGHT)
        ),
    ]
    return union_all(df.toDF("source", "target", "share") for df in transitions)
