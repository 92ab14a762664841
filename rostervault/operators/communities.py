"""Community detection by modularity-maximizing label propagation (Barber and Clark, 2009)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from rostervault.operators.frames import top_per_key
from rostervault.operators.graphs import symmetrize_edges
from rostervault.operators.skew import broadcast_if_small
from rostervault.operators.totals import with_group_totals
from rostervault.session import SHUFFLE_CLEANUP_SETTINGS, scoped_settings
from rostervault.sources.scratch import MaterializedFrame, held, store

MAX_PASSES = 1_000
# One in this many nodes skips each update, to stop labels oscillating between neighbours.
_SKIP_ONE_IN = 4
# Broadcasts go through the driver on every iteration, so only broadcast up to this many labels.
_BROADCAST_NODES = 5_000
# Incremental updates pay off once less than this fraction of the nodes change label.
_INCREMENTAL_THRESHOLD = 1 / 8
# A margin below this fraction of a node's strength could be a rounding error.
_ROUNDING_TOLERANCE = 1e-6


def item_communities(
    owner_items: MaterializedFrame, resolution: float = 1.0
) -> MaterializedFrame:
    """Cluster items into communities based on shared owners.

    ``owner_items`` has distinct ``owner`` and ``item`` pairs. Returns each ``item`` with its
    ``community_id`` (the community's minimum item) and ``volume`` (the community's pair count).

    Each owner is first merged into their rarest item, and each of their other items gets an edge
    to it. This uses every input row without generating all pairs of an owner's items.
    """
    item_counts = store(owner_items.rows.groupBy("item").count(), "item-sizes")
    with_counts = owner_items.rows.select("owner", "item").join(
        item_counts.lookup(), "item"
    )
    rarest_item = min_by("item", struct("count", "item")).alias("anchor")
    with held(with_counts.groupBy("owner").agg(rarest_item), "anchors") as anchors:
        item_pairs = owner_items.rows.join(anchors.lookup(), "owner").filter(
            "item <> anchor"
        )
        edges = symmetrize_edges(item_pairs.select("item", "anchor").toDF("src", "dst"))
        weighted_edges = edges.groupBy("src", "dst").agg(count("*").alias("weight"))
        labels = propagate_labels(weighted_edges, resolution)

    # An item whose owners have no other items has no edges and forms a singleton community.
    labelled = item_counts.rows.join(
        labels.lookup().withColumnRenamed("node", "item"), "item", "left"
    )
    labelled = labelled.select(
        "item", "count", coalesce("label", "item").alias("label")
    )
    aggs = {"community_id": F.min("item"), "volume": F.sum("count")}
    items = with_group_totals(labelled, ["label"], item_counts.count, **aggs)
    return store(items.select("item", *aggs), "item-communities")


def propagate_labels(edges: DataFrame, resolution: float = 1.0) -> MaterializedFrame:
    """Assign a ``label`` to each ``node``, given symmetric ``src``, ``dst``, ``weight`` edges.

    A node adopts the label whose edge weight most exceeds the weight expected from the label's
    volume. Plain majority voting lacks that penalty and lets one label dominate the graph. A
    higher ``resolution`` gives smaller communities. The result is deterministic.

    Iterates until convergence, typically tens of iterations, and raises RuntimeError if the
    labels have not converged after `MAX_PASSES`. Later iterations change few labels, so they only
    shuffle the edges of nodes whose best label could have changed.
    """
    graph = store(edges, "graph", weight=F.sum("weight"))
    penalty = resolution / (graph.totals["weight"] or 1)
    strengths = graph.rows.groupBy("src").sum("weight").toDF("node", "strength")
    labels = store(strengths.withColumn("label", col("node")), "labels")
    for seed in range(MAX_PASSES):
        previous = labels
        with scoped_settings(edges.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            labels = _relabel(graph.rows, labels, penalty, seed)
        previous.discard()
        if not labels.totals["restless"]:
            graph.discard()
            return labels
    raise RuntimeError(
        f"{labels.totals['restless']} nodes still move after {MAX_PASSES} passes"
    )


def _relabel(
    edges: DataFrame, labels: MaterializedFrame, penalty: float, seed: int
) -> MaterializedFrame:
    few_changed = (
        labels.totals.get("moved", labels.count) < _INCREMENTAL_THRESHOLD * labels.count
    )
    if labels.count <= _BROADCAST_NODES or penalty < 0 or not few_changed:
        return _update_labels(_select_best_labels(edges, labels, penalty), seed)
    margins = _with_margin_bounds(edges, labels, penalty)
    with held(margins, "leads", unsure=count_if("unsure")) as nodes:
        active = nodes.rows.filter("unsure").select(col("node").alias("src"))
        active_edges = edges.join(
            broadcast_if_small(active, nodes.totals["unsure"]), "src", "left_semi"
        )
        stable = nodes.rows.filter("NOT unsure").drop("unsure")
        return _update_labels(
            stable.unionByName(_select_best_labels(active_edges, labels, penalty)), seed
        )


def _select_best_labels(
    edges: DataFrame, labels: MaterializedFrame, penalty: float
) -> DataFrame:
    """Return each ``src`` node's ``best`` label and its margin (``lead``) over any other label.

    The margin also covers labels that none of the node's neighbours currently have.
    """

    def with_join_hint(df: DataFrame) -> DataFrame:
        if labels.count <= _BROADCAST_NODES:
            return broadcast_if_small(df, labels.count)
        return df.hint("shuffle_hash")

    nodes = labels.rows.select("node", "label", "strength")
    volumes = nodes.groupBy("label").agg(F.sum("strength").alias("volume"))
    candidates = nodes.join(with_join_hint(volumes), "label").select(
        "node", "label", "volume"
    )
    votes = (
        edges.join(
            with_join_hint(candidates.toDF("dst", "offered", "offered_volume")), "dst"
        )
        .withColumnRenamed("src", "node")
        .repartition("node")
        .groupBy("node", "offered", "offered_volume")
        .agg(F.sum("weight").alias("weight"))
    )
    strength = col("strength")
    is_current = col("offered") == col("label")
    other_volume = col("offered_volume") - when(is_current, strength).otherwise(0)
    gains = votes.join(with_join_hint(nodes), "node")
    gains = gains.withColumn("gain", col("weight") - penalty * strength * other_volume)
    order_by = [desc("gain"), is_current.desc(), xxhash64("node", "offered").desc()]
    runner_up = F.max(when(col("rank") == 2, col("gain")).otherwise(0))
    return (
        top_per_key(gains, ["node"], order_by, 2)
        .groupBy("node", "strength", col("label").alias("previous"))
        .agg(
            min_by("offered", "rank").alias("best"),
            (F.max("gain") - runner_up).alias("lead"),
        )
    )


def _with_margin_bounds(
    edges: DataFrame, labels: MaterializedFrame, penalty: float
) -> DataFrame:
    """Lower-bound each node's margin (``lead``) and flag nodes whose best label may be stale.

    In the worst case, a label change shifts edge weight from the best label to a competing one,
    and volume in the opposite direction.
    """
    changed = labels.rows.filter("label <> previous").select(col("node").alias("dst"))
    changed_weights = (
        edges.join(
            broadcast_if_small(changed, labels.totals["moved"]), "dst", "left_semi"
        )
        .groupBy(col("src").alias("node"))
        .agg(F.sum("weight").alias("swing"))
    )
    penalty_delta = (
        penalty * float(labels.totals["moved_strength"] or 0) * col("strength")
    )
    margin = col("lead") - 2 * (coalesce("swing", lit(0)) + penalty_delta)
    return labels.rows.join(
        changed_weights.hint("shuffle_hash"), "node", "left"
    ).select(
        "node",
        "strength",
        col("label").alias("previous"),
        "best",
        margin.alias("lead"),
        (margin <= _ROUNDING_TOLERANCE * col("strength")).alias("unsure"),
    )


def _update_labels(best_labels: DataFrame, seed: int) -> MaterializedFrame:
    skip_update = pmod(xxhash64("node", lit(seed)), lit(_SKIP_ONE_IN)) == 0
    label = when(skip_update, col("previous")).otherwise(col("best"))
    has_changed = col("label") != col("previous")
    return store(
        best_labels.withColumn("label", label),
        "labels",
        restless=count_if(col("best") != col("previous")),
        moved=count_if(has_changed),
        moved_strength=F.sum(when(has_changed, col("strength"))),
    )
