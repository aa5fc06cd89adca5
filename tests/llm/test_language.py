"""Tests for language identification. All sentences and toy languages are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from brocante.llm import queries
from brocante.llm.fitting import sample_labelled_documents
from brocante.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from brocante.sources.tables import read_table
from tests.builders import table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, get_physical_plan, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string"
# Three related languages that differ by one syllable, one from another family, and one with no listed family.
SYLLABLES = {
    "da": "ska hed og jeg tøj",
    "nb": "ska hed og jeg tøy",
    "sv": "ska hed og jeg tyg",
    "ru": "ска ние жи что",
    "xx": "東 京 山 川",
}


def generate_text(lang, seed, num_words=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(lang, n), lang) for n, lang in enumerate([*SYLLABLES] * 12)
    ]
    invalid_rows = [
        (900, None, "da"),
        (901, "12 34", "zz"),
        (902, "abc", None),
        (None, "abc", "yy"),
    ]
    return fit_language_model(
        with_conflicting_columns(table(spark, SCHEMA, rows + rows[:3] + invalid_rows))
    )


def test_distinguishes_related_languages_within_a_family(spark, model):
    rows = [
        (n, generate_text(lang, 1000 + n).upper()) for n, lang in enumerate(SYLLABLES)
    ]
    predictions = collect_sorted_rows(identify_languages(documents(spark, rows), model))
    assert [row[1] for row in predictions] == list(SYLLABLES)
    assert [row[3] for row in predictions] == ["germanic"] * 3 + ["slavic", "other"]
    assert all(0.5 < row[2] <= 1 for row in predictions)
    assert len(model.languages["germanic"].weights) == len(model.families.weights) == 3


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    non_alphabetic_rows = [(1, None), (2, ""), (3, "12 -- ²😀"), (3, "12 -- ²😀")]
    docs_df = documents(spark, [*non_alphabetic_rows, (None, generate_text("ru", 0))])
    predictions = collect_sorted_rows(identify_languages(docs_df, model))
    assert predictions[:4] == [
        (doc_id, "und", 0.0, None) for doc_id, _ in non_alphabetic_rows
    ]
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df.select("doc_id")
    ) == [(None,)]
    assert filter_by_language(docs_df, model, wanted=["sv"]).isEmpty()


def test_detects_language_at_end_of_long_text(spark, model):
    docs_df = documents(spark, [(1, "0123456789 " * 200_000 + generate_text("sv", 5))])
    assert identify_languages(docs_df, model).first().lang_pred == "sv"


def test_handles_empty_inputs_and_single_language(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    docs_df = documents(spark, [(1, "hello")])
    for training_rows, expected in (
        ([], ("und", 0.0)),
        ([(1, "hi", "en")], ("en", 1.0)),
    ):
        fitted_model = fit_language_model(table(spark, SCHEMA, training_rows))
        assert identify_languages(docs_df, fitted_model).first()[1:3] == expected


def test_sample_is_bounded_and_keeps_rare_languages(spark):
    docs_df = table(
        spark, SCHEMA, [(n, f"t{n}", "en" if n >= 10 else "fr") for n in range(2000)]
    )
    sample_df = sample_labelled_documents(docs_df, docs_df, "lang", 50, balanced=True)
    assert collect_sorted_rows(sample_df.groupBy("label").count()) == [
        ("en", 40),
        ("fr", 10),
    ]


def test_classifies_held_out_documents_without_a_shuffle(spark, medium_dir):
    predictions_df = queries.language_id(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(predictions_df)
    held_out_df = predictions_df.filter("held_out").join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )
