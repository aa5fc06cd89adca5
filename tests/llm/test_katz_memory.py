"""Tests for the Katz model's per-task memory usage. All texts are synthetic."""

import tracemalloc
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brocante.llm import katz, trigrams
from brocante.llm.batches import map_batches
from brocante.session import overrides
from tests.llm.corpus import documents, generate_text
from tests.llm.test_katz import TRAINING_TEXTS, log_probability, build_reference_model
from tests.metrics import measured

CORPUS = [*TRAINING_TEXTS, generate_text(1, 60_000)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("katz") / "model"


@pytest.fixture(scope="module")
def model(spark, folder):
    return katz.fit_katz(
        documents(spark, enumerate(CORPUS)), str(folder), min_shards=12
    )


def capture_scorer_input(docs_df, model, monkeypatch):
    """Return the DataFrame that is passed to the scoring tasks."""
    captured_dfs = []
    monkeypatch.setattr(
        katz,
        "map_batches",
        lambda df, *args: captured_dfs.append(df) or map_batches(df, *args),
    )
    katz.score_katz(docs_df, model)
    return captured_dfs[0]


def test_scorer_input_row_size_stays_bounded_as_corpus_grows(spark, model, monkeypatch):
    monkeypatch.setattr(katz, "_CHUNK_BYTES", 1 << 18)

    def get_max_row_size(num_docs):
        docs_df = spark.range(0, num_docs, 1, 1).select(
            F.col("id").alias("doc_id"), F.lit(generate_text(2, 5000)).alias("text")
        )
        return (
            capture_scorer_input(docs_df, model, monkeypatch)
            .agg(F.max(F.length(F.to_json(F.struct("*")))))
            .first()[0]
        )

    assert get_max_row_size(200) < 1.2 * get_max_row_size(20)


def test_each_shard_is_stored_in_its_own_row_group(model, folder):
    buckets = [pq.read_metadata(path) for path in (folder / "shards").glob("*.parquet")]
    assert (
        len(buckets)
        < sum(bucket.num_row_groups for bucket in buckets)
        == model.layout.shards
    )


def test_trigram_extraction_peak_memory_is_at_most_about_twice_output_size(model):
    texts = pa.array([generate_text(3, 1000)] * 1000)
    tracemalloc.start()
    try:
        _, columns = model.layout.trigrams(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2.2 * sum(column.nbytes for column in columns)


def test_scoring_does_not_shuffle_the_model(spark, model):
    (model_bytes,) = model.shards().agg(F.sum(F.length("counts"))).first()
    with measured(spark) as metrics:
        katz.score_katz(documents(spark, [(1, generate_text(4, 100))]), model)
    assert metrics.shuffled_bytes < model_bytes / 4


def test_small_token_and_document_buffers_produce_same_totals(
    spark, model, monkeypatch
):
    scorer_input_df = capture_scorer_input(
        documents(spark, enumerate(TRAINING_TEXTS)), model, monkeypatch
    )
    batches = scorer_input_df.orderBy("shard", "size").toArrow().to_batches(3)

    def compute_totals():
        totals = Counter()
        for scored_batch in trigrams.score_shards(
            model.layout, model.totals.discounts, model.totals.denominator, batches
        ):
            for row in pa.table(scored_batch).to_pylist():
                key = tuple(row[name] for name in ("doc_id", *trigrams.NGRAM_COLUMNS))
                totals.update(
                    {(*key, name): row[name] for name in ("n_tokens", "score")}
                )
        return dict(totals)

    expected = compute_totals()
    monkeypatch.setattr(trigrams, "_TOKENS_HELD", 1)
    monkeypatch.setattr(trigrams, "_SUMS_PER_BATCH", 7)
    for max_buffered_docs in (40, 400):
        monkeypatch.setattr(trigrams, "_DOCUMENTS_HELD", max_buffered_docs)
        assert compute_totals() == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize(
    "feature",
    ["adaptive.enabled", "sources.bucketing.enabled", "unionOutputPartitioning"],
)
def test_tokens_are_colocated_with_their_shard_when_spark_feature_is_disabled(
    spark, model, feature
):
    texts, (ngram_prob, _) = [
        generate_text(n, 200, 9000) for n in range(5)
    ], build_reference_model(CORPUS)
    with overrides(spark, {f"spark.sql.{feature}": "false"}):
        actual = katz.score_katz(documents(spark, enumerate(texts)), model).collect()
    assert [row.score for row in sorted(actual)] == pytest.approx(
        [log_probability(ngram_prob, t) for t in texts], rel=1e-10
    )
