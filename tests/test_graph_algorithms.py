"""Compare the graph algorithms with brute-force implementations on a small graph of edge cases."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from brocante.graph import components, ranking, traversal
from brocante.graph.cores import core_numbers
from brocante.graph.layout import force_layout
from brocante.graph.links import Arcs, to_undirected
from brocante.graph.reach import estimate_reach
from brocante.plans.graph import queries
from brocante.sources.store import Store
from tests.builders import table
from tests.compare import query_rows, collect_sorted_rows


def make_edge_case_pairs():
    """Return the edges of a random graph with a hub, a long tail and a clique, plus a cycle and self-loops."""
    rng = random.Random(3)
    pairs = [(f"v{rng.randrange(40)}", f"v{rng.randrange(40)}") for _ in range(90)]
    pairs += [("hub", f"v{n}") for n in range(30)]
    pairs += itertools.pairwise(["v1", *[f"tail{n}" for n in range(14)]])
    pairs += itertools.combinations(["v2", "", "k1", "k2", "k3", "k4", "\U0001f600"], 2)
    pairs += [(f"ring{n}", f"ring{(n + 1) % 5}") for n in range(5)]
    return [*pairs, ("alone", "alone"), ("hub", "hub"), ("v0", "hub")]


PAIRS = make_edge_case_pairs()


def make_undirected_edges(spark, pairs):
    return to_undirected(table(spark, "src string, dst string", pairs))


def build_adjacency(pairs):
    neighbors = defaultdict(set)
    for a, b in pairs:
        neighbors[a] |= {b} - {a}
        neighbors[b] |= {a} - {b}
    return dict(neighbors)


def compute_distances(neighbors, source, max_hops=None):
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        if hops == max_hops:
            break
        frontier, hops = (
            set().union(*(neighbors[v] for v in frontier)) - distances.keys(),
            hops + 1,
        )
    return distances


def compute_connected_components(pairs):
    neighbors = build_adjacency(pairs)
    return {vertex: min(compute_distances(neighbors, vertex)) for vertex in neighbors}


@pytest.fixture
def links(spark, eager_salting):
    return make_undirected_edges(spark, PAIRS)


@pytest.fixture(scope="module")
def market(small_dir):
    """Return the adjacency sets of the graph built from the recorded interactions."""
    return build_adjacency(query_rows(small_dir, "SELECT src, dst FROM distinct_edges"))


def test_components_converge_on_long_paths(spark, eager_salting):
    pairs = [*PAIRS, *itertools.pairwise(f"path{n:03d}" for n in range(300))]
    expected = compute_connected_components(pairs)
    sizes = Counter(expected.values())
    result_df = components.connected_components(make_undirected_edges(spark, pairs))
    assert sorted(collect_sorted_rows(result_df)) == sorted(
        (v, c, sizes[c]) for v, c in expected.items()
    )


def test_new_edges_merge_stored_components(spark, links, tmp_path):
    new_pairs = [("ring0", "new"), ("new", "tail13"), ("a", "b")]
    store = Store(spark, str(tmp_path), "components")
    components.update_components(store, links)
    old = compute_connected_components(PAIRS)
    new = compute_connected_components(PAIRS + new_pairs)
    merge_counts = Counter(new[component] for component in set(old.values()))
    result_df = components.update_components(
        store, make_undirected_edges(spark, new_pairs)
    )
    assert set(collect_sorted_rows(result_df)) == {
        (v, old.get(v), c, merge_counts[c]) for v, c in new.items()
    }


@pytest.mark.parametrize("source", [None, "alone"])
def test_hop_distances_follow_shortest_paths(links, source):
    neighbors = build_adjacency(PAIRS)
    hops = compute_distances(neighbors, source or "hub")
    predecessors = {
        v: min((n for n in neighbors[v] if hops[n] < hops[v]), default=None)
        for v in hops
    }
    actual = collect_sorted_rows(traversal.hop_distances(links, source))
    assert sorted(actual) == sorted(
        (v, hops.get(v), predecessors.get(v)) for v in neighbors
    )


def compute_core_numbers(pairs):
    neighbors = build_adjacency(pairs)
    remaining, cores, core = set(neighbors), [], 0
    while remaining:
        vertex = min(remaining, key=lambda v: len(neighbors[v] & remaining))
        core = max(core, len(neighbors[vertex] & remaining))
        cores.append((vertex, len(neighbors[vertex]), core))
        remaining.remove(vertex)
    return sorted(cores)


def test_core_numbers_match_peeling_algorithm(links):
    assert sorted(collect_sorted_rows(core_numbers(links))) == compute_core_numbers(
        PAIRS
    )


def test_late_iterations_process_only_tail_and_preserve_session_conf(
    spark, monkeypatch
):
    pairs = [*itertools.combinations([f"v{n}" for n in range(60)], 2)]
    pairs += itertools.pairwise(["v0", *[f"tail{n}" for n in range(18)]])
    original_conf = spark.conf.getAll
    arc_counts = []
    original_send = Arcs.send

    def send_spy(arcs, values):
        assert spark.conf.getAll == original_conf
        arc_counts.append(arcs.rows.count())
        return original_send(arcs, values)

    monkeypatch.setattr(Arcs, "send", send_spy)
    cores_df = core_numbers(make_undirected_edges(spark, pairs))
    assert (
        sorted(collect_sorted_rows(cores_df)) == compute_core_numbers(pairs)
        and cores_df.sparkSession is spark
    )
    hops_df = traversal.hop_distances(make_undirected_edges(spark, pairs)).select(
        "id", "hops"
    )
    assert dict(collect_sorted_rows(hops_df)) == compute_distances(
        build_adjacency(pairs), "v0"
    )
    # Each algorithm runs five iterations and one pruning pass on the full graph; predecessors need one more pass.
    assert sum(count > 60 for count in arc_counts) == 13 < len(arc_counts) / 3


def test_pagerank_redistributes_score_of_isolated_vertices(links):
    neighbors = build_adjacency(PAIRS)
    scores = dict.fromkeys(neighbors, 1 / len(neighbors))
    for _ in range(7):
        base_score = (0.15 + 0.85 * scores["alone"]) / len(neighbors)
        scores = {
            vertex: base_score
            + 0.85 * sum(scores[n] / len(neighbors[n]) for n in adjacent)
            for vertex, adjacent in neighbors.items()
        }
    result_df = ranking.pagerank(links, iterations=7).select("id", "score")
    assert dict(collect_sorted_rows(result_df)) == pytest.approx(scores)


def test_reach_estimates_are_within_tolerance(spark, small_dir, market):
    actual = collect_sorted_rows(queries.graph_reach_approx(spark, small_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (v, len(n)) for v, n in market.items()
    )
    for vertex, _, two_hop_reach, three_hop_reach in actual:
        assert two_hop_reach <= three_hop_reach
        assert two_hop_reach == pytest.approx(
            len(compute_distances(market, vertex, 2)), rel=0.15, abs=2
        )
        assert three_hop_reach == pytest.approx(
            len(compute_distances(market, vertex, 3)), rel=0.15, abs=2
        )


def test_layout_keeps_edges_short_and_avoids_vertex_overlap(spark, small_dir, market):
    actual = collect_sorted_rows(
        queries.graph_force_layout(spark, small_dir).select("id", "x", "y")
    )
    positions = {vertex: complex(x, y) for vertex, x, y in actual}
    points = np.array(list(positions.values()))
    assert positions.keys() == market.keys()
    assert max(np.abs(points.real).max(), np.abs(points.imag).max()) <= 1
    mean_edge_length = np.mean(
        [
            abs(positions[v] - positions[n])
            for v, adjacent in market.items()
            for n in adjacent
        ]
    )
    assert mean_edge_length < 0.7 * np.abs(points[:, None] - points[None, :]).mean()
    assert len(set(np.round(points, 2))) > 0.9 * len(points)


@pytest.mark.parametrize("pairs", [[], [("alone", "alone")]], ids=["empty", "unlinked"])
@pytest.mark.parametrize(
    ("algorithm", "options"),
    [
        (components.connected_components, {}),
        (traversal.hop_distances, {}),
        (core_numbers, {}),
        (estimate_reach, {}),
        (ranking.pagerank, {"iterations": 2}),
        (force_layout, {"steps": 1}),
    ],
)
def test_edgeless_graphs_preserve_vertex_ids(spark, algorithm, options, pairs):
    actual = collect_sorted_rows(
        algorithm(make_undirected_edges(spark, pairs), **options)
    )
    assert [row[0] for row in actual] == [src for src, _ in pairs]
