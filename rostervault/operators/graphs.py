"""Graph algorithms over ``src``, ``dst`` edge lists with 64-bit node ids.

Each iteration is a join and an aggregation, materialized to shared storage so that query plans
stay short and a lost executor costs at most one iteration. Messages to a node are partially
aggregated before the shuffle, so no task ever holds all the edges of a high-degree node.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from rostervault.operators.frames import union_by_name
from rostervault.operators.skew import (
    broadcast_if_small,
    count_copies,
    salt_counts,
    salted_join,
)
from rostervault.operators.totals import with_group_totals
from rostervault.sources.scratch import MaterializedFrame, held, store

_MERGE_HOPS = 4
_STEPS_PER_STORE = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, in a single scan."""
    reverse = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reverse)))


def forest_roots(nodes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``root``, ``depth`` and ``tree_size`` to rows of ``node`` and ``parent``.

    Node ids are unique within ``scope``. A root has a null parent; every other parent must be a
    node. Uses pointer jumping, so a tree of depth d takes about log2(d) iterations. Raises
    ValueError on a cycle.
    """
    with_roots, root_count = _traverse_to_roots(nodes, scope, lit(True))
    return with_group_totals(
        with_roots, [*scope, "root"], root_count, tree_size=F.count("*")
    )


def find_roots(nodes: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Like `forest_roots`, but without tree sizes.

    Returns only the nodes matching ``predicate``, and stops iterating once they are resolved.
    """
    return _traverse_to_roots(nodes, (), lit(True) if predicate is None else predicate)[
        0
    ]


def _traverse_to_roots(
    nodes: DataFrame, scope: Sequence[str], predicate: Column
) -> tuple[DataFrame, int]:
    """Return the matching nodes with their ``root`` and ``depth``, and the number of trees."""
    is_root = col("parent").isNull()
    initial_cols = {"root": coalesce("parent", "node"), "depth": (~is_root).cast("int")}
    is_pending = ~col("settled")
    counts = {
        "unsettled": count_if(is_pending),
        "awaited": count_if(is_pending & predicate),
    }
    state = store(
        nodes.withColumns({**initial_cols, "settled": is_root}), "forest", **counts
    )
    root_count = state.count - state.totals["unsettled"]
    resolved_dfs = []
    while state.totals["awaited"]:
        pending_count = state.totals["unsettled"]
        ancestors = (
            union_by_name([*resolved_dfs, state.rows])
            .select(*scope, "node", "root", "depth", "settled")
            .toDF(*scope, "root", "up_root", "up_depth", "up_settled")
        )
        updates = {
            "root": col("up_root"),
            "depth": col("depth") + col("up_depth"),
            "settled": col("up_settled"),
        }
        pending = broadcast_if_small(state.rows.filter(is_pending), pending_count)
        updated = (
            pending.join(ancestors, [*scope, "root"])
            .withColumns(updates)
            .select(pending.columns)
        )
        resolved_dfs.append(state.rows.filter("settled"))
        state = store(updated, "forest", **counts)
        if state.totals["unsettled"] == pending_count:
            raise ValueError(
                f"{pending_count} nodes lie on or below a cycle of parents"
            )
    return (
        union_by_name([*resolved_dfs, state.rows]).filter(predicate).drop("settled"),
        root_count,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's minimum node id and size, ignoring direction.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020): every node merges into a
    nearby node with a low hash, and each iteration shrinks the graph by a constant factor
    regardless of its topology. Self-loops are ignored.
    """
    graph = store(_undirected(edges), "contracted")
    merges: list[MaterializedFrame] = []
    for seed in count():
        merge = _merge_targets(graph.rows, seed)
        merges.append(merge)
        contracted = (
            graph.rows.join(merge.lookup().toDF("src", "new_src"), "src")
            .join(merge.lookup().toDF("dst", "new_dst"), "dst")
            .select(col("new_src").alias("src"), col("new_dst").alias("dst"))
        )
        previous = graph
        graph = store(_undirected(contracted), "contracted")
        previous.discard()
        if not graph.count:
            break

    # A merged node that is absent from the next iteration is a fully contracted component.
    labels = merges[-1].rows
    label_count = merges[-1].count
    for merge in reversed(merges[:-1]):
        next_labels = broadcast_if_small(labels.toDF("into", "final"), label_count)
        labels = merge.rows.join(next_labels, "into", "left").select(
            "node", coalesce("final", "into").alias("into")
        )
        label_count = merge.count
    components = store(labels, "components")
    aggs = {"component_id": F.min("node"), "component_size": F.count("*")}
    return with_group_totals(
        components.rows, ["into"], components.count // 2, **aggs
    ).drop("into")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its ``in_degree`` and PageRank ``score`` after ``iterations``.

    Edges are deduplicated. Dangling nodes distribute their score evenly across all nodes.

    Each iteration propagates damped scores along the edges and adds a uniform teleport term that
    restores the sum to 1. The final score is therefore a weighted sum of the mass reaching a node
    in 0, 1, 2, ... steps from a uniform start. These walks need no global aggregate between steps
    and shrink as they hit dangling nodes; the weights are derived from their sums afterwards.
    """
    deduped = store(edges.select("src", "dst").distinct(), "edges")
    with_degree = with_group_totals(
        deduped.rows, ["src"], deduped.count, out_degree=F.count("*")
    )
    edge_weight = (damping / col("out_degree")).alias("share")
    links = store(
        with_degree.select(col("src").alias("node"), "dst", edge_weight), "links"
    )
    endpoints = deduped.rows.select(
        posexplode(array("src", "dst")).alias("incoming", "node")
    )
    nodes = store(
        endpoints.groupBy("node").agg(F.sum("incoming").alias("in_degree")), "nodes"
    )
    walks, mass_sums = _propagate_mass(nodes, links, iterations)

    step_weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * mass for weight, mass in zip(step_weights, mass_sums[1:])
        )
        step_weights.insert(0, (1 - propagated_mass) / max(nodes.count, 1))
    score = F.sum(col("mass") * lit(step_weights)[col("step")]).alias("score")
    return walks.groupBy("node").agg(score, F.max("in_degree").alias("in_degree"))


def degree_core(edges: DataFrame, min_degrees: dict[str, int]) -> DataFrame:
    """Find the bipartite core: the largest subgraph whose nodes meet their side's minimum degree.

    ``min_degrees`` is keyed by each side's column. Returns ``side``, ``node`` and ``degree``.
    Degrees are computed once. Each iteration then prunes nodes below the minimum and decrements
    their neighbours' degrees, so an edge is reshuffled only when one of its endpoints is pruned.
    """
    (left_col, left_min), (_, right_min) = min_degrees.items()
    below_min = col("degree") < when(col("side") == left_col, left_min).otherwise(
        right_min
    )
    sides, keys = list(min_degrees), ["side", "node"]
    with held(edges.select(sides).distinct(), "core") as graph:
        degrees = count_copies(graph.rows.unpivot([], sides, *keys), "degree")
        nodes = store(degrees, "degrees", weak=count_if(below_min))
        while pruned_count := nodes.totals["weak"]:
            pruned = broadcast_if_small(nodes.rows.filter(below_min), pruned_count)
            pruned_ids = (
                pruned.filter(pruned.side == side).select("node").toDF(side)
                for side in sides
            )
            pruned_edges = union_by_name(
                graph.rows.join(ids, ids.columns, "left_semi") for ids in pruned_ids
            )
            remaining = (
                union_by_name(
                    [
                        nodes.rows.filter(~below_min),
                        pruned_edges.unpivot([], sides, *keys),
                    ]
                )
                .groupBy(keys)
                .agg(
                    (F.max("degree") - count_if(col("degree").isNull())).alias("degree")
                )
                .filter(col("degree").isNotNull())
            )
            previous, nodes = nodes, store(
                remaining, "degrees", weak=count_if(below_min)
            )
            previous.discard()
    return nodes.rows


def _propagate_mass(
    nodes: MaterializedFrame, links: MaterializedFrame, max_steps: int
) -> tuple[DataFrame, list[float]]:
    """Return the ``mass`` per node and ``step``, starting at 1 per node, and each step's sum."""
    salts = None if links.is_small else salt_counts(links.rows, ["node"])
    walk = nodes.rows.select("node", lit(1.0).alias("mass"))
    walks = [nodes.rows.withColumns({"mass": lit(1.0), "step": lit(0)})]
    mass_sums = [float(nodes.count)]
    while len(mass_sums) <= max_steps and mass_sums[-1]:
        steps = range(
            len(mass_sums), min(len(mass_sums) + _STEPS_PER_STORE, max_steps + 1)
        )
        step_dfs = []
        for step in steps:
            contributions = salted_join(walk, links.lookup(), ["node"], salts)
            incoming_mass = F.sum(col("mass") * col("share")).alias("mass")
            walk = contributions.groupBy(col("dst").alias("node")).agg(incoming_mass)
            step_dfs.append(walk.withColumn("step", lit(step)))
        mass_aggs = {str(n): F.sum(when(col("step") == n, col("mass"))) for n in steps}
        materialized = store(union_by_name(step_dfs), "walks", **mass_aggs)
        mass_sums += [materialized.totals[str(step)] or 0.0 for step in steps]
        walks.append(materialized.rows)
        walk = materialized.rows.filter(col("step") == steps[-1]).drop("step")
    return union_by_name(walks), mass_sums


def _merge_targets(edges: DataFrame, seed: int) -> MaterializedFrame:
    """Map each ``node`` to its merge target, ``into``.

    From each node, follow the lowest-hash neighbour for a few hops. Such a walk eventually
    alternates between two nodes, so the target is whichever of its last two has the lower hash.
    """

    def node_hash(node_col: str) -> Column:
        return xxhash64(node_col, lit(seed))

    min_neighbour = min_by("dst", node_hash("dst")).alias("dst")
    with held(
        symmetrize_edges(edges).groupBy("src").agg(min_neighbour), "hops"
    ) as hops:
        walks = hops.rows.withColumn("node", col("src"))
        for _ in range(_MERGE_HOPS - 1):
            walks = walks.select("node", col("dst").alias("src")).join(
                hops.lookup(), "src"
            )
        target = when(node_hash("src") < node_hash("dst"), col("src")).otherwise(
            col("dst")
        )
        return store(walks.select("node", target.alias("into")), "merges")


def _undirected(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("src", "dst"), greatest("src", "dst")).toDF(
        "src", "dst"
    )
    return ordered.filter(col("src") != col("dst")).distinct()
