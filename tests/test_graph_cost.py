"""Tests for graph algorithm correctness and shuffle volume across many partitions, using synthetic graphs."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from brocante.graph import blocks
from brocante.graph.cores import core_numbers
from brocante.graph.layout import force_layout
from brocante.graph.ranking import pagerank, seed_affinity
from brocante.graph.reach import estimate_reach
from tests.builders import table
from tests.compare import collect_sorted_rows
from tests.metrics import measured
from tests.test_graph_algorithms import (
    compute_distances,
    make_undirected_edges,
    build_adjacency,
    compute_core_numbers,
)

RNG = random.Random(5)
PAIRS = [(f"v{RNG.randrange(600)}", f"v{RNG.randrange(600)}") for _ in range(3000)]
PAIRS += [*[("hub", f"v{n}") for n in range(300)], ("alone", "alone")]
NEIGHBORS = build_adjacency(PAIRS)


@pytest.fixture
def links(spark, eager_salting):
    return make_undirected_edges(spark, PAIRS)


def test_reach_shuffles_under_two_sketches_per_vertex_per_hop(spark, links):
    with measured(spark) as metrics:
        actual = collect_sorted_rows(estimate_reach(links))
    assert metrics.shuffled_bytes < 2 * 2 * 1024 * len(NEIGHBORS)
    assert sorted(row[:2] for row in actual) == sorted(
        (v, len(adjacent)) for v, adjacent in NEIGHBORS.items()
    )
    for vertex, _, *estimates in actual:
        assert estimates == pytest.approx(
            [len(compute_distances(NEIGHBORS, vertex, hops)) for hops in (2, 3)],
            rel=0.15,
            abs=2,
        )


def test_reach_is_independent_of_band_size(links, monkeypatch):
    expected = collect_sorted_rows(estimate_reach(links))
    monkeypatch.setattr("brocante.graph.reach.BAND_BYTES", 150_000)
    assert collect_sorted_rows(estimate_reach(links)) == expected


def test_hash_collisions_do_not_merge_vertices(spark, eager_salting, monkeypatch):
    original_key = blocks._key
    monkeypatch.setattr(
        blocks,
        "_key",
        lambda name, seed: (
            original_key(name, seed) if seed else F.length(name).cast("bigint")
        ),
    )
    result_df = estimate_reach(make_undirected_edges(spark, itertools.pairwise("abcd")))
    assert collect_sorted_rows(result_df) == [
        ("a", 1, 3, 4),
        ("b", 2, 4, 4),
        ("c", 2, 4, 4),
        ("d", 1, 3, 4),
    ]


def test_cascading_core_number_updates_do_not_reshuffle_edges(spark, eager_salting):
    pairs = [*PAIRS, *itertools.pairwise(["hub", *[f"tail{n}" for n in range(34)]])]
    with measured(spark) as metrics:
        actual = collect_sorted_rows(core_numbers(make_undirected_edges(spark, pairs)))
    assert metrics.shuffled < 6 * len(pairs)
    assert sorted(actual) == compute_core_numbers(pairs)


def test_layout_avoids_per_edge_shuffle_and_is_independent_of_partitioning(
    spark, links, monkeypatch
):
    with measured(spark) as metrics:
        partitioned_rows = collect_sorted_rows(force_layout(links, steps=4))
    assert metrics.shuffled < 10 * len(PAIRS)
    monkeypatch.undo()
    assert partitioned_rows == [
        pytest.approx(row) for row in collect_sorted_rows(force_layout(links, steps=4))
    ]


def test_affinity_avoids_per_edge_shuffle_in_each_iteration(spark, links):
    seeds = ["v1", "hub", "alone", "absent"]
    scores = weights = {vertex: (vertex in seeds) / len(seeds) for vertex in NEIGHBORS}
    for _ in range(6):
        scores = {
            vertex: 0.15 * weights[vertex]
            + 0.85 * sum(scores[n] / len(NEIGHBORS[n]) for n in adjacent)
            for vertex, adjacent in NEIGHBORS.items()
        }
    with measured(spark) as metrics:
        actual = collect_sorted_rows(
            seed_affinity(links, table(spark, "id string", zip(seeds)), iterations=6)
        )
    assert metrics.shuffled < 6 * len(PAIRS)
    assert sorted(actual) == [
        (vertex, vertex in seeds, pytest.approx(scores[vertex]))
        for vertex in sorted(scores)
    ]


def test_pagerank_avoids_per_edge_shuffle_in_each_iteration(spark, links):
    with measured(spark) as metrics:
        actual = collect_sorted_rows(pagerank(links, iterations=6))
    assert metrics.shuffled < 6 * len(PAIRS)
    assert len(actual) == len(NEIGHBORS) and sum(
        score for *_, score in actual
    ) == pytest.approx(1)
