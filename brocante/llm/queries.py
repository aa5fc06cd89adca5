"""Predefined corpus jobs. Each takes a Spark session and a directory of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brocante.llm import chat, katz, language, packing, quality, toxicity, urls
from brocante.llm.decontamination import find_leaks, flag_contaminated
from brocante.llm.embeddings import find_embedding_duplicates
from brocante.llm.jaccard import JaccardJoin
from brocante.sources.tables import read_table

# Hold out a third of the documents for classifiers and a fifth for the language model.
CLASSIFIER_FOLDS, LANGUAGE_MODEL_FOLDS = 3, 5

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2

URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)

# Reference DuckDB queries by job name, for the jobs that can be expressed in SQL.
SQL_DEFINITIONS = {
    path.stem: path.read_text(encoding="utf-8")
    for path in Path(__file__).parent.glob("*.sql")
}


def held_out(folds: int = CLASSIFIER_FOLDS) -> Column:
    """Return a boolean column marking the documents held out from training as the test set."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds == 1).alias("held_out")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(documents.filter(~held_out()))
    predictions = language.identify_languages(documents, model)
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "family")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's probability of good quality, fitting on the training labels."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(documents, labels.filter(~held_out()))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores = quality.score_quality(documents, model)
    return scores.select("doc_id", held_out(), "score", predicted, "weakest")


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's severity from 0 to 3, fitting on the training split's toxic flags."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    grades = toxicity.derive_grades_from_flags(documents, labels.filter(~held_out()))
    model = toxicity.fit_severity_model(documents, grades)
    return toxicity.score_toxicity(documents, model).select("*", held_out())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL using `URL_RULES`, falling back to a character-level model."""
    pages = read_table(spark, data_dir, "pages")
    model = urls.fit_url_model(urls.build_weak_labels(pages, URL_RULES))
    return urls.classify_urls(pages, URL_RULES, model)


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into sequences of at most 4,096 tokens, with ``token_ids`` and a checksum.

    ``tokenizer_dir`` contains `TOKENIZER_FILE` and defaults to the ``TOKENIZER_DIR`` env variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = packing.decompose_documents(documents, tokenizer_path, END_ID)
    return packing.bucket_by_length(
        pieces.withColumn("ids_crc32", F.crc32("token_ids"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence assignment and checksum of every document piece."""
    return pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "bucket",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates into connected components at 0.75 Jaccard on five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a verbatim or paraphrased benchmark item, and locate the match."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(documents, find_leaks(documents, benchmark))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and select one to keep per group."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log probability under a trigram model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    is_test = held_out(LANGUAGE_MODEL_FOLDS)
    model = katz.fit_katz(documents.filter(~is_test))
    scores = katz.score_katz(documents, model).join(
        katz.score_unigrams(documents, model), "doc_id"
    )
    return scores.select(
        "doc_id",
        is_test,
        "n_tokens",
        "n_known",
        F.lit(model.totals.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def compute_conversation_digests(messages: DataFrame) -> DataFrame:
    """Format plain-text messages, then parse each conversation back and hash the result.

    ``turns_sha256`` hashes a role line and a text line per turn, and ``loss_sha256`` hashes the
    text under the loss mask. Turns with a null index sort last. A digest needs the whole
    conversation, so unlike the formatter, this audit concatenates each conversation's segments.
    """
    formatted = F.col("formatted")
    turns = F.col("turns")
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    segments = chat.format_conversations(chat.to_text_turns(messages))
    parsed_segment = F.struct(
        F.col("segment").isNull(),
        "segment",
        F.array_join(lines, "").alias("lines"),
        chat.extract_loss_text(formatted, F.col("loss_spans")).alias("loss"),
    )
    conversations = (
        segments.withColumn("turns", chat.parse_turns(formatted))
        .groupBy("conv_id")
        .agg(
            F.sum(F.size(turns)).alias("n_turns"),
            F.sort_array(F.collect_list(parsed_segment)).alias("read"),
            F.sum(F.length(formatted)).alias("formatted_chars"),
            F.sum(F.size("attachments")).alias("n_attachments"),
            F.sum("expanded_tokens").alias("expanded_tokens"),
        )
    )
    loss_text = F.array_join("read.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("read.lines", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_attachments",
        "expanded_tokens",
    )
