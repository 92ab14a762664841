"""Tests for the graph algorithms against brute-force reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from rostervault.model import ACTIVITY_LINK
from rostervault.operators import graphs
from rostervault.operators.communities import propagate_labels
from rostervault.operators.similarity import similar_sets
from rostervault.plans.network import queries
from rostervault.plans.network.memberships import communities
from rostervault.sources.scratch import store
from tests.support import to_multiset, make_df, get_physical_plan, fetch_sql_rows

EDGES_SCHEMA = "src bigint, dst bigint"
MEMBERSHIPS_SQL = "SELECT DISTINCT hk_user_id, hk_group_id FROM l_user_group_activity"


def reference_page_rank(
    edges: set[tuple[int, int]], iterations: int = 20
) -> dict[int, float]:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def reference_bipartite_core(
    edges: set[tuple[int, int]], min_groups: int, min_users: int
) -> Counter:
    while True:
        user_degrees, group_degrees = Counter(u for u, _ in edges), Counter(
            g for _, g in edges
        )
        remaining_edges = {
            (u, g)
            for u, g in edges
            if user_degrees[u] >= min_groups and group_degrees[g] >= min_users
        }
        if remaining_edges == edges:
            degrees = {"user": user_degrees, "group": group_degrees}
            return to_multiset(
                (node_type, *node)
                for node_type, nodes in degrees.items()
                for node in nodes.items()
            )
        edges = remaining_edges


def test_forest_roots_resolves_deep_chain(spark):
    nodes = [(node, node - 1 if node else None) for node in range(70)] + [(-5, None)]
    result = graphs.forest_roots(make_df(spark, nodes, "node bigint, parent bigint"))
    expected = [(node, 0, node, 70) for node in range(70)] + [(-5, -5, 0, 1)]
    assert to_multiset(result, "node", "root", "depth", "tree_size") == to_multiset(
        expected
    )


def test_forest_roots_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        graphs.forest_roots(
            make_df(spark, [(1, 2), (2, 1)], "node bigint, parent bigint")
        )


def test_connected_components_on_long_path_star_and_cycle(spark):
    path = random.Random(4).sample(range(100, 400), 300)
    edges = [*zip(path, path[1:]), *((leaf, 50) for leaf in range(-20, 0))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (1, 2), (9, 9)]
    expected = [(node, 100, 300) for node in path] + [
        (node, 1, 3) for node in (1, 2, 3)
    ]
    expected += [(node, -20, 21) for node in (*range(-20, 0), 50)]
    assert to_multiset(
        graphs.connected_components(make_df(spark, edges, EDGES_SCHEMA))
    ) == to_multiset(expected)


def test_inviter_influence_matches_page_rank_after_twenty_iterations(spark, messy_data):
    invitations_sql = "FROM group_log WHERE event = 'add' AND user_id <> user_id_from"
    edges = set(
        fetch_sql_rows(f"SELECT user_id, user_id_from {invitations_sql}", messy_data)
    )
    result = queries.inviter_influence(spark, messy_data).collect()
    scores = {row.user_id: row.influence for row in result}
    assert scores == pytest.approx(reference_page_rank(edges), rel=1e-12)
    invitee_counts = Counter(inviter for _, inviter in edges)
    assert all(row.invitees == invitee_counts[row.user_id] for row in result)


@pytest.mark.parametrize("iterations", [2, 20])
def test_page_rank_on_dag_with_dangling_node(spark, as_if_huge, iterations):
    edges = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 4), (5, 4)]
    result = graphs.page_rank(make_df(spark, edges, EDGES_SCHEMA), iterations).select(
        "node", "score"
    )
    expected = reference_page_rank(set(edges), iterations)
    assert dict(result.collect()) == pytest.approx(expected, rel=1e-12)


def test_page_rank_with_high_out_degree_node(spark, as_if_huge):
    edges = [(0, node) for node in range(1, 40)] + [
        (node, node // 2) for node in range(1, 40)
    ]
    result = graphs.page_rank(make_df(spark, edges, EDGES_SCHEMA), 3).select(
        "node", "score"
    )
    assert dict(result.collect()) == pytest.approx(
        reference_page_rank(set(edges), 3), rel=1e-12
    )


def test_engaged_core_matches_reference_bipartite_core(spark, messy_data):
    expected = reference_bipartite_core(
        set(fetch_sql_rows(MEMBERSHIPS_SQL, messy_data)), 3, 10
    )
    assert expected and to_multiset(queries.engaged_core(spark, messy_data)) == expected


def test_degree_core_handles_cascading_removals(spark):
    core = [(user, group) for user in (0, -1) for group in (0, -1)]
    tail = [(user, user - step) for user in range(1, 7) for step in (0, 1)]
    edges = make_df(spark, core + tail + core, "user bigint, group bigint")
    result = graphs.degree_core(edges, {"user": 2, "group": 2})
    assert (
        to_multiset(result)
        == reference_bipartite_core({*core, *tail}, 2, 2)
        == reference_bipartite_core(set(core), 2, 2)
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_similar_sets_finds_all_pairs_meeting_threshold(spark, threshold):
    rng, sets = random.Random(6), {}
    for cluster in range(12):
        base = rng.sample(range(1, 150), rng.randint(3, 40))
        for member in range(6):
            sampled_items = (
                base if member < 2 else [item for item in base if rng.random() < 0.7]
            )
            sets[10 * cluster + member] = {0, *sampled_items}
    sets |= {-1: set(range(200, 210)), -2: set(range(200, 220))}
    expected = [
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in combinations(
            sorted(set_id for set_id in sets if len(sets[set_id]) >= 4), 2
        )
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    members = make_df(spark, rows + rows[:50], "set_id bigint, item bigint")
    assert to_multiset(similar_sets(members, threshold, min_size=4)) == to_multiset(
        expected
    )


def test_similar_sets_handles_frequent_items_and_many_duplicates(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr("rostervault.operators.similarity._COPIES_PER_SALT", 4)
    rng = random.Random(2)
    sets = {
        set_id: {*rng.sample(range(24), 8), -set_id, -set_id - 1_000}
        for set_id in range(1, 400)
    }
    sets |= {set_id: sets[1] for set_id in range(400, 430)}
    expected = to_multiset(
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in combinations(sets, 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= 0.5
    )
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    actual = to_multiset(
        similar_sets(make_df(spark, rows, "set_id bigint, item bigint"), 0.5)
    )
    assert actual <= expected and actual.total() >= 0.99 * expected.total() > 465
    assert sum(similarity == 1 for *_, similarity in actual) == 31 * 30 // 2


def test_label_propagation_converges_or_raises(spark, monkeypatch):
    ring = [
        (node, (node + step) % 60, 1) for node in range(60) for step in (-2, -1, 1, 2)
    ]
    edges = make_df(spark, ring, "src bigint, dst bigint, weight bigint")
    assert propagate_labels(edges).rows.filter("best <> label").isEmpty()
    monkeypatch.setattr("rostervault.operators.communities.MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="still move"):
        propagate_labels(edges)


def test_label_propagation_is_identical_without_label_broadcast(spark, monkeypatch):
    rng, edge_weights = random.Random(3), Counter()
    for _ in range(600):
        node = rng.randrange(150)
        neighbor = (node + rng.choice([1, 2, 3, 4, rng.randrange(1, 150)])) % 150
        edge_weights.update([(node, neighbor), (neighbor, node)])
    rows = [(*pair, weight) for pair, weight in edge_weights.items()]
    edges = make_df(spark, rows, f"{EDGES_SCHEMA}, weight bigint").coalesce(1)

    def run_propagation(broadcast_threshold):
        snapshots, plans = [], []

        def store_spy(df, purpose, **metrics):
            stored = store(df, purpose, **metrics)
            if "restless" in metrics:
                snapshots.append(to_multiset(stored.rows, "node", "best", "label"))
                plans.append(get_physical_plan(df))
            return stored

        module = "rostervault.operators.communities"
        monkeypatch.setattr(f"{module}.store", store_spy)
        monkeypatch.setattr(
            f"{module}._BROADCAST_NODES", broadcast_threshold, raising=False
        )
        propagate_labels(edges)
        return snapshots, re.findall(r"BroadcastExchange\nInput .*", "".join(plans))

    snapshots, broadcasts = run_propagation(0)
    assert broadcasts and all(
        re.search(r": \[(src|dst)#\d+L\]$", exchange) for exchange in broadcasts
    )
    assert snapshots == run_propagation(150)[0]


def test_recovers_planted_communities_despite_group_with_all_users(spark):
    rng, pairs = random.Random(8), [(900, 900)]
    for user in range(400):
        community_groups = range(10 * (user % 4), 10 * (user % 4) + 6)
        pairs += [(user, group) for group in (*rng.sample(community_groups, 3), 99)]
    link = make_df(
        spark, [(0, *pair) for pair in pairs + pairs[:20]], ACTIVITY_LINK.ddl
    )
    result = {(row.node_type, row.hub_key): row for row in communities(link).collect()}
    assert len(result) == 401 + 26
    assignments = {(user % 4, result["user", user].community_id) for user in range(400)}
    assert assignments == {(planted, 10 * planted) for planted in range(4)}
    assert result["user", 0].community_users == 100
    assert result["user", 900][2:] == result["group", 900][2:] == (900, 1, 1)


def test_sample_data_communities_have_high_modularity_and_balanced_sizes(
    spark, medium_data
):
    nodes = queries.user_communities(spark, medium_data).collect()
    community = {(row.node_type, row.hub_key): row.community_id for row in nodes}
    edges = fetch_sql_rows(MEMBERSHIPS_SQL, medium_data)
    volumes, internal_edges = defaultdict(Counter), 0
    for user, group in edges:
        volumes[community["user", user]]["users"] += 1
        volumes[community["group", group]]["groups"] += 1
        internal_edges += community["user", user] == community["group", group]
    expected_internal_edges = sum(
        volume["users"] * volume["groups"] for volume in volumes.values()
    ) / len(edges)
    assert (internal_edges - expected_internal_edges) / len(edges) > 0.5
    assert (
        max(row.community_users for row in nodes) < len({user for user, _ in edges}) / 3
    )


def test_find_roots_resolves_only_selected_nodes(spark):
    chain = [(1, None), (2, 1), (3, 2), (4, 3)]
    cycle = [(8, 9), (9, 8)]
    nodes = make_df(spark, chain + cycle, "node bigint, parent bigint")
    result = graphs.find_roots(nodes, col("node").isin(1, 4))
    assert to_multiset(result, "node", "root", "depth") == to_multiset(
        [(1, 1, 0), (4, 1, 3)]
    )
