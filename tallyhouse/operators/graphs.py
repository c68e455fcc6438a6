"""Algorithms on undirected graphs, given as one row per edge between nodes ``a`` and ``b``.

Every step is a join and an aggregation. A hub's edges are salted in the join and partially
aggregated before the shuffle, so no node's neighbourhood has to fit in one task.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.draws import DeterministicRandom
from tallyhouse.operators.skew import (
    HotKeys,
    deal,
    find_hot_keys,
    lookup_join,
    salted_join,
    task_count,
)
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import briefly_staged, release, materialise

STEPS_PER_STAGE = 5
# Fraction of nodes allowed to move in a sweep, and in each retry after a rejected sweep.
MOVE_PROBABILITIES = (0.75, 0.4, 0.2)
MIN_MODULARITY_GAIN = 1e-5
# Recompute node-to-community weights once this fraction of links points to nodes that have moved
# since the last computation. Affects performance only.
RECOUNT_SHARE = 0.05


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, as ``node``, ``neighbour`` and its other columns."""
    directions = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in (("a", "b"), ("b", "a"))
    ]
    return edges.select(inline(array(*directions)), "*").drop("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (lowest node id) and the component's ``size``.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018): nodes are ordered randomly, and
    each merges into the first node within two hops. A star collapses in one step and a chain
    shrinks to a third per step, so n nodes take about log n steps rather than n.
    """
    edges = materialise(edges.select("a", "b"), "edges")
    leader_maps = []
    while not leader_maps or not edges.isEmpty():
        links = symmetrise_edges(edges)
        hubs = find_hot_keys(links, "neighbour")
        leader_maps.append(
            materialise(_choose_leaders(links, hubs, step=len(leader_maps)), "leaders")
        )
        edges, previous_edges = (
            materialise(_contract(edges, leader_maps[-1], hubs), "edges"),
            edges,
        )
        release(previous_edges)

    roots = leader_maps[-1]
    for leader_map in reversed(leader_maps[:-1]):
        roots = lookup_join(
            leader_map, roots.toDF("leader", "root"), "leader", "left"
        ).select("node", coalesce("root", "leader").alias("leader"))
    roots = materialise(roots, "roots")
    release(edges, *leader_maps)
    return _relabel_groups(roots, "leader", "component")


def _choose_leaders(links: DataFrame, hubs: HotKeys, step: int) -> DataFrame:
    first_leader = min_by(
        "leader", DeterministicRandom(step, "contraction", "leader").bits("order")
    ).alias("leader")
    one_hop_leaders = (
        links.select("neighbour", explode(array("node", "neighbour")).alias("leader"))
        .groupBy("neighbour")
        .agg(first_leader)
    )
    return salted_join(links, one_hop_leaders, hubs).groupBy("node").agg(first_leader)


def _contract(edges: DataFrame, leaders: DataFrame, hubs: HotKeys) -> DataFrame:
    with_leaders = edges
    for endpoint in ("a", "b"):
        with_leaders = salted_join(
            with_leaders,
            leaders.toDF(endpoint, f"leader_{endpoint}"),
            hubs.under(endpoint),
        )
    leader_cols = ("leader_a", "leader_b")
    return (
        with_leaders.filter("leader_a != leader_b")
        .select(least(*leader_cols).alias("a"), greatest(*leader_cols).alias("b"))
        .distinct()
    )


def _relabel_groups(nodes: DataFrame, label_col: str, name: str) -> DataFrame:
    """Replace each arbitrary label with its group's lowest node id, and add the group ``size``."""
    groups = nodes.groupBy(label_col).agg(
        F.min("node").alias(name), F.count("*").alias("size")
    )
    return lookup_join(nodes, groups, label_col).drop(label_col)


def _weighted_adjacency(edges: DataFrame) -> tuple[DataFrame, HotKeys]:
    links = materialise(symmetrise_edges(edges.select("a", "b", "weight")), "links")
    return links, find_hot_keys(links, "neighbour")


def _degrees() -> list[Column]:
    return [F.count("*").alias("neighbours"), F.sum("weight").alias("strength")]


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its ``neighbours`` count and PageRank ``score`` by ``weight``."""
    links, hubs = _weighted_adjacency(edges)
    nodes = links.groupBy("node").agg(*_degrees())
    uniform_score = 1 / max(nodes.count(), 1)
    nodes = nodes.withColumn("score", lit(uniform_score))

    contribution_cols = [
        col("node").alias("neighbour"),
        (col("score") / col("strength")).alias("rate"),
    ]
    incoming_score = F.sum(col("rate") * col("weight"))
    agg_exprs = [
        *_degrees(),
        (incoming_score * damping + (1 - damping) * uniform_score).alias("score"),
    ]
    superseded = []
    for step in range(iterations):
        if step and step % STEPS_PER_STAGE == 0:
            nodes = materialise(nodes, "scores")
            release(*superseded)
            superseded = [nodes]
        nodes = (
            salted_join(links, nodes.select(contribution_cols), hubs)
            .groupBy("node")
            .agg(*agg_exprs)
        )
    return nodes.drop("strength")


def communities(
    edges: DataFrame, min_gain: float = MIN_MODULARITY_GAIN, seed: int = 0
) -> DataFrame:
    """Return each ``node`` with its ``neighbours``, ``community`` (lowest node id) and its size.

    Runs the local-move phase of the Louvain method (Blondel et al., 2008) on all nodes in parallel:
    in each sweep a node joins the neighbouring community with the highest modularity gain. To
    prevent oscillation, the first sweep only moves nodes towards those of higher strength (weighted
    degree), and later sweeps hold a deterministic random fraction of the nodes fixed.

    Sweeps continue while modularity improves by more than ``min_gain``. Otherwise the sweep is
    rejected and retried with fewer moving nodes before the search ends. Weights must be integers.

    Node-to-community weights are materialised. When few nodes move, the weights are updated
    incrementally from those nodes' edges, which avoids reshuffling all edges.
    """
    links, hubs = _weighted_adjacency(edges)
    # ``counted`` is the node's label when the community weights were last computed.
    initial_labels = dict.fromkeys(("label", "counted"), col("node"))
    singletons = materialise(
        links.groupBy("node").agg(*_degrees()).withColumns(initial_labels), "nodes"
    )
    link_count, total_strength = links.agg(F.count("*"), F.sum("weight")).first()
    total_strength = total_strength or 1
    initial_weights = links.selectExpr("node", "neighbour AS option", "weight")

    def evaluate_labels(
        nodes: DataFrame, weights: DataFrame
    ) -> tuple[DataFrame, DataFrame, float, int]:
        moved_nodes = nodes.filter("label != counted")
        stale_link_count = moved_nodes.agg(F.sum("neighbours")).first()[0] or 0
        if stale_link_count > link_count * RECOUNT_SHARE:
            weights = materialise(_count_ties(links, nodes, hubs), "ties")
            stale_link_count = 0
            nodes = nodes.withColumn("counted", col("label"))
        if stale_link_count:
            with briefly_staged(moved_nodes, "movers") as staged_moves:
                updated_weights = weights.unionByName(
                    _community_weight_deltas(links, staged_moves, hubs)
                )
                scored = _best_moves(nodes, updated_weights, hubs, total_strength)
        else:
            scored = _best_moves(nodes, weights, hubs, total_strength)
        expected = F.sum(col("strength").cast("decimal(19,0)") * col("volume"))
        pending_moves = count_if(col("best.label") != col("label"))
        internal_weight, expected, pending_moves = scored.agg(
            F.sum("inside"), expected, pending_moves
        ).first()
        scaled_modularity = (internal_weight or 0) * total_strength - int(expected or 0)
        return scored, weights, scaled_modularity / total_strength**2, pending_moves

    def release_state(
        nodes: DataFrame, weights: DataFrame, active_weights: DataFrame | None
    ) -> None:
        release(nodes)
        if weights is not active_weights and weights is not initial_weights:
            release(weights)

    (nodes, weights, modularity, pending_moves), retries = (
        evaluate_labels(singletons, initial_weights),
        0,
    )
    for sweep in count():
        if not pending_moves or retries == len(MOVE_PROBABILITIES):
            break
        if sweep == 0:
            should_move = expr("(best.volume, node) > (strength, best.label)")
        else:
            should_move = DeterministicRandom(seed, "communities", "node").chance(
                str(sweep), MOVE_PROBABILITIES[retries]
            )
        label = when(should_move, col("best.label")).otherwise(col("label"))
        proposed = nodes.withColumn("label", label).select(singletons.columns)
        new_nodes, new_weights, new_modularity, new_pending = evaluate_labels(
            proposed, weights
        )
        if new_modularity > modularity + min_gain:
            release_state(nodes, weights, new_weights)
            nodes, weights, modularity, pending_moves, retries = (
                new_nodes,
                new_weights,
                new_modularity,
                new_pending,
                0,
            )
        else:
            release_state(new_nodes, new_weights, weights)
            retries += 1
    release_state(singletons, weights, None)
    release(links)
    return _relabel_groups(
        nodes.select("node", "neighbours", "label"), "label", "community"
    )


def _count_ties(links: DataFrame, nodes: DataFrame, hubs: HotKeys) -> DataFrame:
    """Sum the edge ``weight`` from each ``node`` to each neighbouring community (``option``)."""
    neighbour_labels = nodes.selectExpr("node AS neighbour", "label AS option")
    labelled_links = salted_join(links, neighbour_labels, hubs)
    return labelled_links.groupBy("node", "option").agg(F.sum("weight").alias("weight"))


def _community_weight_deltas(
    links: DataFrame, moved_nodes: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Return the community weight deltas caused by nodes moving from ``counted`` to ``label``."""
    moves = moved_nodes.selectExpr("node AS neighbour", "label", "counted")
    return (
        salted_join(links, moves, hubs)
        .selectExpr(
            "node", "stack(2, label, weight, counted, -weight) AS (option, weight)"
        )
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )


def _best_moves(
    nodes: DataFrame, weights: DataFrame, hubs: HotKeys, total_strength: float
) -> DataFrame:
    """Materialise ``nodes`` with the ``best`` community for each; ties favour the current one.

    ``inside`` is a node's edge weight to its own community, and ``volume`` is that community's
    total strength.
    """
    volumes = nodes.groupBy(col("label").alias("option")).agg(
        F.sum("strength").alias("volume")
    )
    current_communities = nodes.selectExpr("node", "label AS option", "0 AS weight")
    # Salt a hub's weights by candidate community, so the aggregation and join share one shuffle.
    num_salts = hubs.under("node").salts(shuffle_partitions(nodes.sparkSession))
    salted_nodes = nodes.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    # The gain from joining a community is the node's edge weight to it minus the expected weight.
    volume_without_node = expr("volume - if(option = label, strength, 0)")
    loss = (
        volume_without_node / total_strength * col("strength") - col("weight")
    ).alias("loss")
    is_move = col("option") != col("label")
    best = F.min(struct(loss, is_move, col("option").alias("label"), "volume"))
    source_cols = {"inside": "weight", "volume": "volume"}
    current_stats = (
        F.max(when(~is_move, col(source_cols[name]))).alias(name)
        for name in source_cols
    )
    with briefly_staged(volumes, "volumes") as staged_volumes:
        candidates = lookup_join(
            weights.unionByName(current_communities), staged_volumes, "option"
        )
        salted_candidates = candidates.withColumn(
            "salt", pmod(F.hash("option"), num_salts)
        )
        scored = (
            deal(salted_candidates, task_count(weights), "node", "salt")
            .groupBy("node", "salt", "option", "volume")
            .agg(F.sum("weight").alias("weight"))
            .join(salted_nodes.hint("shuffle_hash"), ["node", "salt"])
            .filter((col("weight") != 0) | ~is_move)
            .groupBy(nodes.columns)
            .agg(best.dropFields("loss").alias("best"), *current_stats)
        )
        return materialise(scored, "communities")
