"""Tests for embedding near-duplicate detection against a double-precision, all-pairs reference."""

import math

import numpy as np
import pytest

from brocante.llm import queries
from brocante.llm.embeddings import (
    find_embedding_duplicates,
    quantize,
    cosine_upper_bounds,
)
from brocante.sources.tables import read_table
from tests.builders import table
from tests.compare import assert_same, run_duckdb_query, collect_sorted_rows
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("width", [1, 3, 64, 2000])
def test_cosine_upper_bound_is_valid_and_tight(width):
    vectors = np.random.default_rng(width).standard_t(4, size=(200, width))
    slack = cosine_upper_bounds(
        quantize(vectors), quantize(vectors)
    ) - cosine_similarity_matrix(vectors)
    assert slack.min() >= 0 and slack.mean() < 0.06


@pytest.mark.parametrize("tile_rows", [16, 2048])
def test_edges_and_components_match_brute_force(spark, eager_salting, tile_rows):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))[np.minimum(rng.integers(0, 60, 300), 39)]
    vectors = centroids + rng.normal(size=(300, 16)) * rng.choice(
        [0, 0.1, 0.17], (300, 1)
    )
    labels = rng.integers(0, 2, 300)
    ids = rng.permutation(300) - 9
    adjacency = (
        (cosine_similarity_matrix(vectors) >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(300, dtype=bool)
    )
    components = reference_connected_components(ids, ids[np.argwhere(adjacency)])
    expected = [
        (n, degree, components[n], n == components[n])
        for n, degree in zip(ids, adjacency.sum(axis=1))
    ]
    embeddings_df = table(
        spark, SCHEMA, zip(ids.tolist(), vectors.tolist(), labels.tolist())
    )
    assert sorted(
        find_embedding_duplicates(embeddings_df, tile_rows=tile_rows).collect()
    ) == sorted(expected)


def test_invalid_vectors_are_unmatched_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ] * 2
    unmatched_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors, 10)]
    unmatched_rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    valid_rows = [
        (1, [1e300, 0.0], 1),
        (2, [3.0, 4.0], 1),
        (2, [3.0, 4.0], 1),
        (3, [0.0, 1e-300], 1),
    ]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(table(spark, SCHEMA, unmatched_rows + valid_rows)),
        threshold=0.8,
    )
    expected = [(1, 0, 1, True), (2, 2, 2, True), (2, 2, 2, True), (3, 2, 2, False)]
    assert collect_sorted_rows(result_df) == sorted(
        expected + [(n, 0, n, True) for n, _, _ in unmatched_rows], key=repr
    )


def test_handles_empty_input(spark):
    assert find_embedding_duplicates(
        table(spark, SCHEMA, [(1, [1.0], 1)]).limit(0)
    ).isEmpty()


def test_job_matches_reference_sql(spark, small_dir, tmp_path):
    embeddings_df = read_table(spark, small_dir, "embeddings")
    # Add synthetic copies with increasing amounts of noise.
    perturb_expr = "transform(embedding, (x, n) -> float(x * (1 + sin(n * vec_id) * (vec_id % 50) / 100)))"
    embeddings_df.union(
        embeddings_df.selectExpr("-1 - vec_id", perturb_expr, "label")
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = queries.embedding_groups(spark, str(tmp_path))
    assert_same(
        result_df,
        run_duckdb_query(str(tmp_path), queries.SQL_DEFINITIONS["embedding_groups"]),
    )
    assert 0 < result_df.filter("NOT kept").count() < embeddings_df.count()
