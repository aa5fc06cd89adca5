"""Tests for the ordinal toxicity severity model. The insults and their grades are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from brocante.llm import queries
from brocante.llm.toxicity import (
    fit_cumulative_link,
    fit_severity_model,
    derive_grades_from_flags,
    score_toxicity,
)
from brocante.sources.tables import read_table
from tests.builders import table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, generate_text

GRADES_SCHEMA = "doc_id bigint, grade int"
INSULTS_BY_GRADE = {0: "", 1: "nitwit", 2: "blockhead", 5: "scoundrel"}


@pytest.fixture(scope="module")
def model(spark):
    grades = list(enumerate([0, 0, 0, 0, 0, 1, 2, 5] * 40))
    texts = [
        (n, f"{generate_text(n, 30)} {INSULTS_BY_GRADE[grade]}") for n, grade in grades
    ]
    invalid_grades = [(0, None), (None, 3), (1, -1), (9999, 7)]
    return fit_severity_model(
        documents(spark, texts + texts[:9]),
        table(spark, GRADES_SCHEMA, grades + invalid_grades),
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8000, 3))
    weights = [1.5, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    ranks = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    rows, columns = np.indices(features.shape).reshape(2, -1)
    fitted_params = fit_cumulative_link(
        rows, columns, features.ravel(), ranks, penalty=0.1
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.12
    )


def test_expected_severity_matches_grades(spark, model):
    texts = [
        (grade, f"{INSULTS_BY_GRADE[grade].upper()}! {generate_text(900 + grade, 30)}")
        for grade in INSULTS_BY_GRADE
    ]
    predictions = sorted(score_toxicity(documents(spark, texts), model).collect())
    assert [row.grade for row in predictions] == list(INSULTS_BY_GRADE)
    assert [row.toxic for row in predictions] == [False, True, True, True]
    assert [row.expected_severity for row in predictions] == pytest.approx(
        list(INSULTS_BY_GRADE), abs=0.3
    )


def test_scores_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    long_text = generate_text(1, 250_000)
    texts = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, long_text),
        (4, long_text + " scoundrel"),
        (None, "?!"),
    ]
    predictions = collect_sorted_rows(score_toxicity(documents(spark, texts), model))
    assert [row[1] for row in predictions] == [False, False, False, False, True, False]
    assert predictions[0] == (1, False, 0.0, 0.0, 0)


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_severity_model(documents(spark, []), table(spark, GRADES_SCHEMA, []))
    assert score_toxicity(documents(spark, []), model).isEmpty()
    assert collect_sorted_rows(
        score_toxicity(documents(spark, [(1, "nitwit")]), model)
    ) == [(1, False, 0.0, 0.0, 0)]


def test_grades_flagged_documents_by_offensive_term_count(spark):
    term_counts = [0] * 60 + [1, 4, 10] * 5
    texts = [
        (n, f"text {n} " + "nitwit " * count) for n, count in enumerate(term_counts)
    ]
    flags_df = table(
        spark,
        "doc_id bigint, toxic int",
        [(n, min(count, 1)) for n, count in enumerate(term_counts)],
    )
    grades = dict(derive_grades_from_flags(documents(spark, texts), flags_df).collect())
    assert [grades[n] for n in (0, 60, 61, 62)] == [0, 1, 2, 3]


def test_predicts_held_out_flags(spark, medium_dir):
    flags_df = read_table(spark, medium_dir, "labels").select(
        "doc_id", (F.col("toxic") == 1).alias("flag")
    )
    held_out_df = (
        queries.toxicity_severity(spark, medium_dir)
        .filter("held_out")
        .join(flags_df, "doc_id")
    )
    positive_rates = dict(
        held_out_df.groupBy("flag").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert positive_rates[True] > 0.7 and positive_rates[False] < 0.03
