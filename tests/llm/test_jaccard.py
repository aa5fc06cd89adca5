"""Tests for the Jaccard similarity join against an all-pairs reference."""

from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from brocante.llm import queries
from brocante.llm.jaccard import JaccardJoin, drop_near_duplicates
from brocante.llm.prefixes import PrefixIndex
from tests.compare import assert_same, run_duckdb_query, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    perturb_text,
    generate_text,
    reference_connected_components,
    words_of,
)


def shingle_set(text, width=5):
    words = words_of(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard(rows, threshold=Fraction(3, 4), width=5):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    edges = {
        (src, dst): overlap / (len(shingles[src]) + len(shingles[dst]) - overlap)
        for src, dst in combinations(sorted(shingles), 2)
        if (overlap := len(shingles[src] & shingles[dst]))
        and overlap >= threshold * (len(shingles[src]) + len(shingles[dst]) - overlap)
    }
    components = reference_connected_components(shingles, edges)
    return edges, sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    )


def families():
    """Generate edited and truncated copies above and below the threshold, some with a shared passage."""
    texts = []
    for cluster_id, num_copies in enumerate([70, 25, 4, 3, 2, 2, 1, 1]):
        original = generate_text(cluster_id, 80 + 10 * cluster_id)
        for copy_index in range(num_copies):
            words = perturb_text(
                original, 100 * cluster_id + copy_index, copy_index % 6 / 100
            ).split()
            texts.append(
                " ".join(words[copy_index % 5 * 6 :])
                + f" {generate_text(99, 25)}" * (copy_index % 3 == 0)
            )
    return [(i * 7919 % 1009, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("threshold", "width", "tile_load"), [(0.75, 5, 40_000), (0.5, 2, 10**6)]
)
def test_edges_and_components_match_brute_force(
    spark, eager_salting, threshold, width, tile_load
):
    edges, components = brute_force_jaccard(families(), Fraction(threshold), width)
    join = JaccardJoin(documents(spark, families()), threshold, width, tile_load)
    assert sorted(join.components().collect()) == components
    representatives = {row.representative for row in join.members.collect()}
    expected = {
        pair: similarity
        for pair, similarity in edges.items()
        if representatives.issuperset(pair)
    }
    assert {
        (src, dst): similarity for src, dst, similarity in join.links().collect()
    } == expected


def test_handles_edge_case_rows_and_threshold_is_inclusive(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "Two  WORDS"),
            (5, "two\twords"),
            (6, "two words É"),
        ],
        *[
            (7, "two words é"),
            (8, "a b c d e f g"),
            (9, "a b c d e f g h"),
            (10, "b c d e f g h i j"),
        ],
        *[
            (-11, long_text),
            (2**62, perturb_text(long_text, 0, 0.01)),
            (13, "z " * 5),
            (14, "z " * 99),
        ],
    ]
    ambiguous_id_rows = [(20, "two words"), (20, "a b c d e f g"), (None, "two words")]
    actual = (
        JaccardJoin(documents(spark, rows + rows[3:9] + ambiguous_id_rows))
        .components()
        .collect()
    )
    assert sorted(actual) == sorted([*brute_force_jaccard(rows)[1], (20, 3, 20)])
    assert {(9, 4, 8), (2**62, len(shingle_set(rows[11][1])), -11)} <= set(actual)


def test_keeps_one_document_per_cluster_and_handles_empty_input(spark):
    docs_df = documents(
        spark,
        [
            (3, generate_text(1, 50)),
            (2, generate_text(1, 51)),
            *[(5, generate_text(2, 50))] * 3,
            (None, "x"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df.select("score", "text", "doc_id"))
    assert deduplicated_df.columns == ["score", "text", "doc_id"]
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (2,),
        (5,),
        (None,),
    ]
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_extends_prefix_only_when_it_reduces_verifications():
    def probe(other_sets):
        shingle_sets = [*other_sets, list(range(100, 200))]
        batch = pa.record_batch(
            {
                "doc_id": range(len(shingle_sets)),
                "size": [100] * len(shingle_sets),
                "shingles": shingle_sets,
            }
        )
        candidates, required_overlap = PrefixIndex([batch], Fraction(3, 4)).candidates(
            len(other_sets)
        )
        return candidates.tolist(), required_overlap

    def make_dissimilar_set(index, overlap):
        return [
            *range(100, 100 + overlap),
            *range(1000 * index, 1000 * index + 100 - overlap),
        ]

    near_duplicate = list(range(100, 199)) + [999]
    assert probe([near_duplicate]) == ([0], 1)
    assert probe(
        [near_duplicate, make_dissimilar_set(1, 1), make_dissimilar_set(2, 2)]
    ) == ([0], 3)


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_duckdb_query(medium_dir, queries.SQL_DEFINITIONS["near_copy_groups"])
    assert_same(queries.near_copy_groups(spark, medium_dir), expected)
