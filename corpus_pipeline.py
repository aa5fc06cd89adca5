"""Five-stage pipeline that turns raw documents into training sequences.

Each stage consumes the full output of the previous one. All but the last return ``documents`` rows
unchanged, including any extra columns. The classifiers are trained on their stage's input, excluding
held-out documents.

Edge cases: null and empty texts have no language and are dropped in the first stage; later stages
treat null as empty. Texts are never truncated. A null ``lang`` only excludes a document from classifier
training, and no stage reads ``source`` or ``n_chars``. Documents scoring exactly at a threshold are
kept. The third stage deduplicates repeated rows and passes through rows without a ``doc_id``. Empty
input produces empty output.

Lazily evaluated stages leave `SMALL_BATCH_CONF` set as a session default, since their results are only
computed on write; `run` restores the previous settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brocante.llm.batches import SMALL_BATCH_CONF, use_small_batches
from brocante.llm.decontamination import drop_contaminated, find_leaks
from brocante.llm.jaccard import drop_near_duplicates
from brocante.llm.language import fit_language_model, filter_by_language
from brocante.llm.quality import fit_quality_model, filter_by_quality
from brocante.llm.queries import held_out, pack_documents
from brocante.scratch import materialize_to_parquet
from brocante.session import set_defaults
from brocante.sources.tables import read_table

# Keep a document if its language is at least about twice as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.65


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or are not confidently classified as a corpus language."""
    set_defaults(spark, SMALL_BATCH_CONF)
    model = fit_language_model(docs.filter(~held_out()))
    return filter_by_language(docs, model, min_score=MIN_LANGUAGE_SCORE)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose predicted probability of being low quality exceeds 0.5."""
    set_defaults(spark, SMALL_BATCH_CONF)
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return filter_by_quality(docs, fit_quality_model(docs, labels))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into bucketed sequences of token ids."""
    set_defaults(spark, SMALL_BATCH_CONF)
    return pack_documents(docs)


STAGES = [
    ("language_id", known_language),
    ("quality_classifier", good_quality),
    ("jaccard_near_duplicates", one_of_each_group),
    ("benchmark_decontamination", free_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with use_small_batches(spark):
        for _, stage in STAGES:
            docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
