"""Tests that the pruned similarity searches exactly match a brute-force comparison of all pairs."""

import itertools
import random

import pytest

from brocante.operators import similarity
from tests.builders import table
from tests.compare import collect_sorted_rows
from tests.metrics import measured


@pytest.fixture(autouse=True)
def eager_pruning(monkeypatch, eager_salting):
    monkeypatch.setattr(similarity, "COMMON_ITEM_OWNERS", 8)


@pytest.fixture(params=[1, 2])
def sets(request):
    """Return sets with a few frequent items, plus duplicate sets, a superset of those and a disjoint set."""
    rng = random.Random(request.param)
    items = [f"i{n}" for n in range(40)]
    random_sets = {
        f"o{n}": {
            item
            for rank, item in enumerate(items, 1)
            if rng.random() < 1.6 / (rank + 1)
        }
        for n in range(70)
    }
    duplicate_sets = {f"copy{n}": {"i0", "i1", "i2", "i30"} for n in range(12)}
    return {**random_sets, **duplicate_sets, "": set(items), "loner": {"unique"}}


def members(spark, sets):
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    return table(spark, "owner string, item string", rows + rows[:20])


def overlap(a, b):
    return len(a & b), len(a & b) / max(len(a | b), 1)


@pytest.mark.parametrize(
    ("threshold", "min_shared", "min_size"), [(0.5, 3, 1), (0.4, 1, 5)]
)
def test_similar_pairs_match_brute_force(spark, sets, threshold, min_shared, min_size):
    eligible_owners = sorted(
        owner for owner, items in sets.items() if len(items) >= min_size
    )
    pairs = [
        (a, b, *overlap(sets[a], sets[b]))
        for a, b in itertools.combinations(eligible_owners, 2)
    ]
    result_df = similarity.find_similar_pairs(
        members(spark, sets), threshold, min_shared, min_size
    )
    assert sorted(collect_sorted_rows(result_df)) == [
        p for p in pairs if p[2] >= min_shared and p[3] >= threshold
    ]


@pytest.mark.parametrize("items_with_bits", [4, similarity.ITEMS_WITH_BITS])
def test_nearest_neighbors_are_exact(spark, sets, monkeypatch, items_with_bits):
    monkeypatch.setattr(similarity, "ITEMS_WITH_BITS", items_with_bits)
    assert_nearest_neighbors_exact(spark, sets)


def test_nearest_neighbors_are_exact_with_multiword_signatures(spark):
    rng = random.Random(3)
    items = [f"i{n}" for n in range(150)]
    assert_nearest_neighbors_exact(
        spark, {f"o{n}": set(rng.sample(items, n)) for n in range(1, 80)}
    )


def generate_random_owner_sets(item_count, owners_per_item):
    """Assign each item to random owners, averaging four items per owner."""
    rng, sets = random.Random(5), {}
    for item in range(item_count):
        for owner in rng.sample(
            range(item_count * owners_per_item // 4), owners_per_item
        ):
            sets.setdefault(f"o{owner}", set()).add(f"i{item}")
    return sets


def test_nearest_neighbors_are_exact_with_mixed_item_correlation_and_large_set(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "ITEMS_WITH_BITS", 2)
    sets = generate_random_owner_sets(80, 30)
    for index, items in enumerate(sets.values()):
        items |= {f"rare{index // 3}"} | ({"a", "b", "c"} if index % 20 == 0 else set())
    assert_nearest_neighbors_exact(spark, sets | {"huge": set.union(*sets.values())})


def test_shuffle_scales_linearly_with_input_and_output_for_uncorrelated_items(
    spark, monkeypatch
):
    """Doubling the owners per item doubles the input and quadruples the pairs that share two items."""
    monkeypatch.undo()
    monkeypatch.setattr(similarity, "COMMON_ITEM_OWNERS", 20)
    shuffled_per_row = []
    for owners_per_item in (25, 50):
        with measured(spark) as metrics:
            result_count = similarity.find_nearest_neighbors(
                members(spark, generate_random_owner_sets(600, owners_per_item)), 10
            ).count()
        shuffled_per_row.append(
            metrics.shuffled / (600 * owners_per_item + result_count)
        )
    assert shuffled_per_row[1] <= shuffled_per_row[0]


def assert_nearest_neighbors_exact(spark, sets):
    expected = []
    for owner, items in sets.items():
        candidates = [
            (o, len(sets[o]), *overlap(items, sets[o])) for o in sets if o != owner
        ]
        ranked = sorted(
            (row for row in candidates if row[2] >= 2),
            key=lambda row: (-row[3], row[0]),
        )
        expected += [(owner, rank, *row) for rank, row in enumerate(ranked[:3], 1)]
    assert sorted(
        collect_sorted_rows(similarity.find_nearest_neighbors(members(spark, sets), 3))
    ) == sorted(expected)
