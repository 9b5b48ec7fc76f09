import random
from pathlib import Path

import pytest

from lexiloom.graphs.communities import modularity_communities
from lexiloom.graphs.components import connected_components
from lexiloom.graphs.pagerank import pagerank
from lexiloom.graphs.threads import find_thread_roots
from lexiloom.plans.networks import bigram_pagerank, word_communities
from lexiloom.plans.networks_sql import BIGRAM_NETWORK_SQL
from tests import brute_force
from tests.building import make_df, collect_sorted_rows
from tests.comparing import fetch_sql_rows

EDGES_SCHEMA = "src string, dst string, n bigint"


def assert_modularity_near_greedy(edges, community_by_vertex):
    non_loop_edges = [(src, dst) for src, dst, _ in edges if src != dst]
    internal_edges = [
        (src, dst)
        for src, dst in non_loop_edges
        if community_by_vertex[src] == community_by_vertex[dst]
    ]
    self_loops = [(vertex, vertex) for edge in non_loop_edges for vertex in edge]
    assert community_by_vertex == brute_force.components(internal_edges + self_loops)
    assert (
        brute_force.modularity(edges, community_by_vertex)
        >= 0.85 * brute_force.greedy_modularity(edges) - 1e-12
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_components_span_partitions(spark, configure, adaptive):
    configure({"spark.sql.adaptive.enabled": adaptive})
    vertices = random.Random(1).sample([f"v{i}" for i in range(400)], 400)
    path_edges = list(zip(vertices[:200], vertices[1:200]))
    star_edges = [(vertex, "𝐚 hub") for vertex in vertices[200:]]
    edges = [
        *path_edges,
        *star_edges,
        ("ｚ", "𝐳"),
        ("loop", "loop"),
        (vertices[7], vertices[7]),
        ("𝐚 hub", "𝐚 hub"),
    ]
    expected = brute_force.components(edges)
    result = connected_components(make_df(spark, EDGES_SCHEMA, edges), chunk=50)
    assert collect_sorted_rows(result) == sorted(
        (vertex, root, [*expected.values()].count(root))
        for vertex, root in expected.items()
    )


def test_components_are_computed_per_group(spark):
    edges_df = make_df(
        spark,
        "book string, src string, dst string",
        [("A", "a", "b"), ("B", "c", "b"), ("B", "d", "c")],
    )
    expected = [
        ("A", "a", "a", 2),
        ("A", "b", "a", 2),
        ("B", "b", "b", 3),
        ("B", "c", "b", 3),
        ("B", "d", "b", 3),
    ]
    assert collect_sorted_rows(connected_components(edges_df, ["book"])) == expected


def test_components_when_groups_converge_at_different_iterations(spark):
    edges = [("short", "a", "b"), *(("long", f"v{i}", f"v{i + 1}") for i in range(8))]
    result = connected_components(
        make_df(spark, "book string, src string, dst string", edges), ["book"], chunk=4
    )
    assert set(collect_sorted_rows(result.drop("name"))) == {
        ("long", "v0", 9),
        ("short", "a", 2),
    }


@pytest.mark.parametrize("algorithm", [modularity_communities, pagerank])
def test_intermediate_checkpoints_are_deleted(spark, algorithm):
    def count_checkpoints():
        return len(
            list(Path(spark.conf.get("spark.checkpoint.dir")).glob("lexiloom-*/*"))
        )

    initial_count = count_checkpoints()
    assert (
        algorithm(
            make_df(spark, EDGES_SCHEMA, [(f"v{i}", f"v{i + 1}", 1) for i in range(9)])
        ).count()
        == 10
    )
    assert count_checkpoints() == initial_count + 1


def test_bigram_pagerank_matches_brute_force(spark, folder):
    expected = brute_force.pagerank(fetch_sql_rows(BIGRAM_NETWORK_SQL, folder))
    scores = dict(bigram_pagerank(spark, folder).collect())
    assert scores == pytest.approx(expected, rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_pagerank_with_self_loops_cycles_dangling_nodes_and_hub(spark):
    edges = [(f"fan{i}", "hub", 1 + i) for i in range(60)]
    edges += [
        ("hub", "a", 5),
        ("hub", "end", 1),
        ("a", "b", 1),
        ("b", "c", 1),
        ("c", "a", 1),
        ("loop", "loop", 9),
    ]
    assert dict(
        pagerank(make_df(spark, EDGES_SCHEMA, edges)).collect()
    ) == pytest.approx(brute_force.pagerank(edges), rel=1e-3)


def test_bigram_communities_have_near_greedy_modularity(spark, folder):
    assert_modularity_near_greedy(
        fetch_sql_rows(BIGRAM_NETWORK_SQL, folder),
        dict(word_communities(spark, folder).collect()),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_communities_recover_planted_cliques(spark):
    edges = [
        (f"{group}{i}", f"{group}{j}", 30)
        for group in "abc"
        for i in range(4)
        for j in range(i)
    ]
    edges += [
        ("a0", "b0", 21),
        ("b0", "a0", 2),
        ("b1", "c1", 21),
        ("a2", "a2", 900),
        ("loop", "loop", 50),
    ]
    actual = dict(modularity_communities(make_df(spark, EDGES_SCHEMA, edges)).collect())
    assert actual == {f"{group}{i}": f"{group}0" for group in "abc" for i in range(4)}


def test_communities_on_path_graph_with_increasing_weights(spark):
    edges = [(f"v{i}", f"v{i + 1}", 21 + i**2) for i in range(40)]
    assert_modularity_near_greedy(
        edges,
        dict(modularity_communities(make_df(spark, EDGES_SCHEMA, edges)).collect()),
    )


@pytest.mark.parametrize(
    "algorithm", [connected_components, pagerank, modularity_communities]
)
def test_empty_graph_returns_no_rows(spark, algorithm):
    assert algorithm(make_df(spark, EDGES_SCHEMA, [])).isEmpty()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_find_thread_roots_resolves_replies_and_excludes_cycles(spark):
    deep_thread = [
        ("c0", "deleted"),
        *((f"c{depth}", f"c{depth - 1}") for depth in range(1, 41)),
    ]
    wide_thread = [("viral", None), *((f"r{i}", "viral") for i in range(300))]
    cycles = [("self", "self"), ("x", "y"), ("y", "x"), ("under", "x")]
    expected = [(f"c{depth}", "c0", depth) for depth in range(1, 41)] + [
        (post_id, "viral", 1) for post_id, _ in wide_thread[1:]
    ]
    posts_df = make_df(
        spark, "id string, reply_to_sid string", deep_thread + wide_thread + cycles
    )
    assert collect_sorted_rows(find_thread_roots(posts_df)) == sorted(expected)
