"""Stage-by-stage tests for the corpus pipeline, with one bad document injected per filter."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from brocante.scratch import materialize_to_parquet
from brocante.sources.tables import read_table


@pytest.fixture(scope="module")
def stages(spark, medium_dir):
    """Return the pipeline input and each stage's output. Documents with IDs from 9001 are synthetic."""
    docs_df = read_table(spark, medium_dir, "documents")
    high_quality_df = docs_df.join(
        read_table(spark, medium_dir, "labels").filter("quality = 1"), "doc_id"
    )
    original_text = (
        high_quality_df.filter("n_chars > 2000").orderBy("doc_id").first().text
    )
    benchmark_text = read_table(spark, medium_dir, "benchmark").first().text
    injected_rows = [
        (9001, "404 - 500 - 503"),
        (9002, "the the " * 300),
        (9003, f"{original_text} and one more line."),
        (9004, f"{benchmark_text} {benchmark_text.split()[0]}."),
    ]
    injected_df = spark.createDataFrame(injected_rows, "doc_id bigint, text string")
    results = [docs_df.unionByName(injected_df, allowMissingColumns=True)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_to_parquet(stage(spark, results[-1], medium_dir)))
    return results


def test_each_filter_drops_its_injected_document_and_keeps_most_others_unchanged(
    stages,
):
    for dropped_id, (input_df, output_df) in enumerate(zip(stages, stages[1:5]), 9001):
        remaining_injected_ids = {
            row.doc_id for row in output_df.filter("doc_id > 9000").collect()
        }
        assert remaining_injected_ids == set(range(dropped_id + 1, 9005))
        assert (
            output_df.columns == input_df.columns
            and output_df.exceptAll(input_df).isEmpty()
        )
        assert output_df.count() > 0.8 * input_df.count()


def test_packs_every_document_that_passes_the_filters(stages):
    totals_df = (
        stages[5]
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum(F.length("token_ids")).alias("size"))
    )
    fully_packed_df = totals_df.filter(F.col("size") == 4 * F.col("doc_tokens"))
    assert sorted(fully_packed_df.select("doc_id").collect()) == sorted(
        stages[4].select("doc_id").collect()
    )


def test_handles_empty_corpus(spark, small_dir, tmp_path):
    for table_name in ("documents", "labels", "benchmark"):
        read_table(spark, small_dir, table_name).limit(0).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
