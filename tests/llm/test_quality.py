"""Tests for the additive quality model. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brocante.llm import queries
from brocante.llm.additive import fit_additive_model
from brocante.llm.quality import (
    FEATURE_NAMES,
    fit_quality_model,
    filter_by_quality,
    extract_features,
    score_quality,
)
from brocante.sources.tables import read_table
from tests.builders import table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, get_physical_plan, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(0).random((4000, 5))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(float)

    def accuracy(model):
        logits = model.intercept + model.contributions(features[3000:]).sum(axis=0)
        return ((logits > 0) == labels[3000:]).mean()

    baseline_model, pairwise_model = (
        fit_additive_model(features[:3000], labels[:3000], n, 50) for n in (0, 1)
    )
    assert (1, 3) in pairwise_model.tables
    assert accuracy(baseline_model) < 0.6 < 0.95 < accuracy(pairwise_model)


def test_features_match_known_values_regardless_of_adjacent_rows():
    single = extract_features(pa.array(["Go go\nfar"]))[0]
    batched = extract_features(pa.array(["go", "Go go\nfar", ""]))[1]
    assert single.tolist() == batched.tolist()
    actual = dict(zip(FEATURE_NAMES, single))
    expected = {
        "words": 3,
        "words_per_line": 1.5,
        "top_word": 2 / 3,
        "stutter": 1 / 3,
        "capitals": 1 / 11,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_scores_edge_case_rows_and_detects_junk_at_end_of_long_text(spark):
    texts = [(n, generate_text(n, 60) + " $$$" * 40 * (n % 2)) for n in range(200)]
    labels = [(n, 1 - n % 2) for n in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        documents(spark, texts), table(spark, LABELS_SCHEMA, labels)
    )
    long_text = generate_text(7, 150_000)
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, texts[0][1]),
            (3, texts[0][1]),
            (4, long_text + " $$$" * 150_000),
        ],
    )
    null_score, empty_score, good_score, duplicate_score, junk_score = (
        row[1] for row in collect_sorted_rows(score_quality(docs_df, model))
    )
    assert (
        0 <= null_score == empty_score <= 1
        and junk_score < 0.5 < good_score == duplicate_score
    )
    filtered_df = filter_by_quality(docs_df.filter("doc_id > 2"), model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df.select("doc_id")
    ) == [(3,), (3,)]


def test_empty_training_set_gives_neutral_score(spark):
    model = fit_quality_model(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert score_quality(documents(spark, []), model).isEmpty()
    assert score_quality(documents(spark, [(1, "text")]), model).first().score == 0.5


def test_predicts_held_out_labels_without_shuffle(spark, medium_dir):
    scores_df = queries.quality_scores(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(scores_df)
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    recall_df = held_out_df.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    )
    assert min(recall for _, recall in recall_df.collect()) > 0.85
