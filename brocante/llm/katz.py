"""A Katz backoff trigram model with Good-Turing discounting, trained on a full corpus.

The probability of an observed n-gram is its discounted count divided by its context's count. An
unseen n-gram backs off to the next lower order, scaled by a backoff weight that normalizes the
context's probabilities to exactly one. Probability mass discounted from unigrams is assigned to
the unknown word. A context with no discounted mass gets one extra count to avoid zero probabilities.

No n-grams are pruned. Most are stored in a table of packed shards (see `trigrams`), bucketed so that
scoring shuffles the tokens but never the table. Unigrams and the n-grams of very frequent (hot)
contexts are stored in regular *common* tables, which are joined to complete the backoff recursion.

Tokenization splits on ASCII whitespace, lowercases A-Z and appends one end-of-text token.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brocante.llm import trigrams
from brocante.llm.arrays import build_list_array, sizes_to_row_indices
from brocante.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    map_texts,
    use_small_batches,
    apply_text_udf,
)
from brocante.llm.blocks import BLOCK_SCHEMA
from brocante.llm.trigrams import (
    NGRAM_COLUMNS,
    NGRAM_SCHEMA,
    BACKOFF_KEY,
    MAX_DISCOUNTED_COUNT,
    Discounts,
    ShardLayout,
)
from brocante.operators.joins import HotKeys, salted_join, union_by_name
from brocante.scratch import (
    passing_tables,
    create_scratch_folder,
    materialize_to_parquet,
)
from brocante.session import default_settings, shuffle_cleanup
from brocante.sources import files

# Maximum number of frequent words in the broadcast vocabulary. Other words are looked up with joins.
MAX_VOCAB_SIZE = 500_000
# Approximate number of training tokens per shard.
SHARD_TOKENS = 500_000
# The shard count bounds the number of hot contexts, which are broadcast.
MIN_SHARDS, MAX_SHARDS = 256, 800_000
SHARDS_PER_BUCKET = 8

_CHUNK_BYTES = 4 << 20
_WEIGHTS_TYPE = "array<struct<places binary, logarithms binary>>"
_SHARD_SCHEMA = (
    f"shard int, counts binary, probabilities {_WEIGHTS_TYPE}, backoffs {_WEIGHTS_TYPE}"
)
# The Parquet reader defaults to 4,096 rows per batch regardless of row size, which inflates heap usage.
_SMALL_READ_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "64"}
# Each shard is megabytes of compressed data. By default, Parquet would buffer and recompress a whole bucket.
_SHARD_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "1",
}


@dataclass(frozen=True)
class WordTotals:
    """Training totals: ``tokens``, ``distinct`` words and the counts of counts (``spectrum``) of rare words."""

    tokens: int
    distinct: int
    spectrum: Sequence[tuple[int, int]]

    @property
    def discounts(self) -> Discounts:
        return Discounts.good_turing(dict(self.spectrum))

    @property
    def denominator(self) -> int:
        """The normalizing constant for discounted unigram counts."""
        return self.tokens + (not self._spared)

    @property
    def unknown(self) -> float:
        """The probability of the unknown word."""
        return (self._spared or 1) / self.denominator

    @property
    def _spared(self) -> float:
        return float(
            sum(
                num_words * (count - self.discounts.kept(count))
                for count, num_words in self.spectrum
            )
        )


class KatzModel:
    """A Katz backoff model loaded from a folder written by `fit_katz`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = files.qualify_path(spark, folder)
        metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
        self.totals = WordTotals(**metadata["totals"])
        self.layout = _read_layout(spark, folder, metadata["shards"])

    def shards(self) -> DataFrame:
        """Read the bucketed table of packed ``counts``, ``probabilities`` and ``backoffs`` per ``shard``."""
        with _temp_table_name(self._spark) as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({_SHARD_SCHEMA}) USING parquet "
                f"CLUSTERED BY (shard) INTO {_get_num_buckets(self.layout)} BUCKETS LOCATION {{folder}}",
                folder=f"{self._folder}/shards",
            )
            return self._spark.table(table_name)

    def common(self, order: int) -> DataFrame:
        """Read the probability ``p`` of each unigram (with its ``count``) or each hot-context n-gram."""
        return self._spark.read.parquet(f"{self._folder}/common_{order}")

    def hot_backoffs(self, order: int) -> DataFrame:
        """Read the ``backoff`` weight of each hot context."""
        return self._spark.read.parquet(f"{self._folder}/contexts_{order}").drop(
            "total"
        )


def fit_katz(
    documents: DataFrame,
    folder: str | None = None,
    min_shards: int = MIN_SHARDS,
    max_vocab_size: int = MAX_VOCAB_SIZE,
) -> KatzModel:
    """Fit a model on every row's full ``text``, treating null as empty. With no rows, all words are unknown.

    The model is written to a new ``folder``, by default a scratch folder scoped to the application.
    ``min_shards`` and ``max_vocab_size`` only affect the storage layout, never the probabilities.
    """
    spark = documents.sparkSession
    folder = files.qualify_path(spark, folder or create_scratch_folder(spark))
    with shuffle_cleanup(spark), _use_small_buffers(spark), passing_tables(
        spark
    ) as materialize_temp:
        schema = "is_context boolean, key bigint, count bigint"
        counts = map_texts(
            documents, trigrams.count_words, schema, chunk_bytes=_CHUNK_BYTES
        )
        counts = materialize_temp(_sum_by_key(counts, "is_context", "key"))
        words = counts.filter(~F.col("is_context")).drop("is_context")
        totals = _compute_word_totals(words)
        num_shards = min(
            max(min_shards, math.ceil(totals.tokens / SHARD_TOKENS)), MAX_SHARDS
        )
        hot_contexts = counts.filter(
            F.col("is_context") & (F.col("count") > totals.tokens / num_shards)
        )
        _write_and_reload(hot_contexts.select("key"), f"{folder}/hot")
        _write_and_reload(
            _get_most_frequent_words(words, max_vocab_size), f"{folder}/listed"
        )
        layout = _read_layout(spark, folder, num_shards)

        shard_counts = materialize_temp(_count_shards(documents, layout))
        common_counts = materialize_temp(_sum_common_counts(shard_counts))
        discounts = {1: totals.discounts} | _compute_higher_order_discounts(
            shard_counts, common_counts
        )
        unigrams = _encode_words(words, layout).withColumn(
            "p", _discounted_count(discounts[1]) / totals.denominator
        )
        common = {1: _write_and_reload(unigrams, f"{folder}/common_1")}
        for order in (2, 3):
            ngrams = common_counts.filter(F.col("order") == order).withColumn(
                "kept", _discounted_count(discounts[order])
            )
            common[order] = _write_common_weights(
                ngrams, common[order - 1], order, folder
            )

        compute_weights = partial(
            trigrams.weigh_shard, layout, discounts, totals.denominator
        )
        shard_inputs = _repartition_by_shard(
            union_by_name(
                shard_counts.select("shard", "counts"),
                _get_shard_backoff_probs(shard_counts, common),
            ),
            layout,
        )
        with _temp_table_name(spark) as table_name:
            writer = map_groups(
                shard_inputs, ["shard"], compute_weights, _SHARD_SCHEMA
            ).write.bucketBy(_get_num_buckets(layout), "shard")
            writer.saveAsTable(
                table_name, "parquet", path=f"{folder}/shards", **_SHARD_WRITE_OPTIONS
            )
    files.write_text(
        spark,
        f"{folder}/model.json",
        json.dumps({"totals": asdict(totals), "shards": num_shards}),
    )
    return KatzModel(spark, folder)


def score_katz(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Return ``n_tokens`` and ``score``, the log10 probability of the text, for each ``doc_id``.

    Null text is treated as empty and has only the end token. Rows sharing an id are summed,
    including duplicates. Rows with a null id are dropped, and other columns are ignored.
    """
    partition_tokens = partial(trigrams.deal_tokens, model.layout)
    texts = documents.dropna(subset="doc_id")
    token_blocks = map_texts(
        texts, partition_tokens, BLOCK_SCHEMA, "doc_id", chunk_bytes=_CHUNK_BYTES
    )
    # The tables are co-partitioned, so Spark unions them bucket by bucket without shuffling the model.
    shard_inputs = _repartition_by_shard(
        union_by_name(
            _repartition_by_shard(token_blocks, model.layout), model.shards()
        ),
        model.layout,
    )
    shard_inputs = shard_inputs.sortWithinPartitions("shard", F.isnotnull("block"))
    score_batches = partial(
        trigrams.score_shards,
        model.layout,
        model.totals.discounts,
        model.totals.denominator,
    )
    partial_scores = map_batches(
        shard_inputs,
        score_batches,
        f"doc_id bigint, {NGRAM_SCHEMA}, n_tokens bigint, score double",
    )
    with shuffle_cleanup(documents.sparkSession), _use_small_buffers(
        documents.sparkSession
    ):
        partial_scores = materialize_to_parquet(
            _sum_by_key(partial_scores, "doc_id", *NGRAM_COLUMNS)
        )
    is_subtotal = F.col("word") == 0
    backoff_scores = _complete_backoff(
        partial_scores.filter(~is_subtotal), model
    ).withColumn("score", F.col("n_tokens") * F.log10("p"))
    return _sum_by_key(
        union_by_name(partial_scores.filter(is_subtotal), backoff_scores).select(
            "doc_id", "n_tokens", "score"
        ),
        "doc_id",
    )


def score_unigrams(
    documents: DataFrame, model: KatzModel, pseudo_count: float = 0.5
) -> DataFrame:
    """Compute a unigram baseline for `score_katz`, with the same handling of nulls and duplicates.

    ``base_score`` is the unigram log10 probability with additive smoothing by ``pseudo_count``.
    ``n_known`` is the number of the document's tokens that were seen in training.
    """
    layout = model.layout
    smoothed_total = model.totals.tokens + pseudo_count * (model.totals.distinct + 1)

    def score_frequent_words(texts: pa.Array) -> Columns:
        sizes, tokens, positions = trigrams.tokenize(texts)
        codes = layout.codes(tokens[positions])
        row_indices = sizes_to_row_indices(sizes)
        is_frequent = codes >= 0
        log_p = np.log10(
            (layout.listed_counts[codes[is_frequent]] + pseudo_count) / smoothed_total
        )
        num_known = np.bincount(row_indices[is_frequent], minlength=len(sizes))
        return {
            "n_known": num_known,
            "base_score": np.bincount(row_indices[is_frequent], log_p, len(sizes)),
            "others": build_list_array(sizes - num_known, codes[~is_frequent]),
        }

    score_struct = apply_text_udf(
        score_frequent_words, "n_known bigint, base_score double, others array<bigint>"
    )
    texts = documents.dropna(subset="doc_id")
    with _use_small_buffers(documents.sparkSession):
        partial_scores = materialize_to_parquet(
            texts.select("doc_id", score_struct.alias("found")).select(
                "doc_id", "found.*"
            )
        )
    rare_words = partial_scores.select("doc_id", F.explode("others").alias("word"))
    rare_words = salted_join(rare_words, model.common(1), "word", "left").select(
        "doc_id",
        F.col("count").isNotNull().cast("bigint").alias("n_known"),
        F.log10((F.zeroifnull("count") + pseudo_count) / smoothed_total).alias(
            "base_score"
        ),
    )
    return _sum_by_key(
        union_by_name(partial_scores.drop("others"), rare_words), "doc_id"
    )


def _compute_word_totals(words: DataFrame) -> WordTotals:
    count_classes = words.groupBy(
        F.least("count", F.lit(MAX_DISCOUNTED_COUNT + 2)).alias("count_class")
    )
    rows = sorted(
        count_classes.agg(
            F.count("*").alias("words"), F.sum("count").alias("tokens")
        ).collect()
    )
    spectrum = [
        (row.count_class, row.words)
        for row in rows
        if row.count_class <= MAX_DISCOUNTED_COUNT + 1
    ]
    return WordTotals(
        sum(row.tokens for row in rows), sum(row.words for row in rows), spectrum
    )


def _get_most_frequent_words(words: DataFrame, max_words: int) -> DataFrame:
    # Safe to collect: there are fewer than sqrt(2 * tokens) distinct counts.
    histogram = sorted(words.groupBy("count").agg(F.count("*")).collect(), reverse=True)
    counts, num_words = np.array(histogram, np.int64).reshape(-1, 2).T
    return words.filter(
        F.col("count") > int(counts[num_words.cumsum() > max_words].max(initial=0))
    )


def _read_layout(spark: SparkSession, folder: str, shards: int) -> ShardLayout:
    vocab = (
        spark.read.schema("key bigint, count bigint")
        .parquet(f"{folder}/listed")
        .toArrow()
    )
    vocab = vocab.sort_by([("count", "descending"), ("key", "ascending")])
    vocab_arrays = np.append(trigrams.START, vocab["key"].to_numpy()), np.append(
        0, vocab["count"].to_numpy()
    )
    hot_contexts = spark.read.schema("key bigint").parquet(f"{folder}/hot").toArrow()
    return ShardLayout(
        spark.sparkContext.broadcast(vocab_arrays),
        hot_contexts["key"].to_numpy(),
        shards,
    )


def _encode_words(words: DataFrame, layout: ShardLayout) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "word": layout.codes(batch["key"].to_numpy()),
                "count": batch["count"],
            }

    return map_batches(words, encode_batches, "word bigint, count bigint")


def _count_shards(documents: DataFrame, layout: ShardLayout) -> DataFrame:
    partition_counts = partial(trigrams.deal_counts, layout)
    schema = (
        "shard int, counts binary, spectra array<struct<order int, count int, number bigint>>, "
        f"common array<struct<order bigint, {NGRAM_SCHEMA}, count bigint>>"
    )
    count_blocks = map_texts(
        documents, partition_counts, BLOCK_SCHEMA, chunk_bytes=_CHUNK_BYTES
    )
    return map_groups(count_blocks, ["shard"], trigrams.count_shard, schema)


def _sum_common_counts(shard_counts: DataFrame) -> DataFrame:
    partial_counts = shard_counts.select(F.inline("common")).filter(F.col("order") > 1)
    return _sum_by_key(partial_counts, "order", *NGRAM_COLUMNS)


def _compute_higher_order_discounts(
    shard_counts: DataFrame, common: DataFrame
) -> dict[int, Discounts]:
    """Compute bigram and trigram discounts from the counts in all shards and the common tables."""
    rare_ngrams = common.filter(F.col("count") <= MAX_DISCOUNTED_COUNT + 1)
    partial_spectra = union_by_name(
        shard_counts.select(F.inline("spectra")),
        rare_ngrams.select("order", "count", F.lit(1).alias("number")),
    )
    spectra = _sum_by_key(partial_spectra, "order", "count").collect()
    return {
        order: Discounts.good_turing(
            {
                count: num_ngrams
                for row_order, count, num_ngrams in spectra
                if row_order == order
            }
        )
        for order in (2, 3)
    }


def _write_common_weights(
    ngrams: DataFrame, lower_order_probs: DataFrame, order: int, folder: str
) -> DataFrame:
    """Write backoff weights and probabilities for one order's common n-grams, and return the probabilities.

    Each lower-order n-gram matches at most one row per hot context, so these joins have no hot keys.
    """
    context_cols = list(NGRAM_COLUMNS[-order:-1])
    suffix_cols = list(NGRAM_COLUMNS[1 - order :])
    total = F.sum("count") + (F.sum("count") == F.sum("kept")).cast("int")
    backoff = trigrams.backoff_weight(total, F.sum("kept"), F.sum("p"))
    contexts = ngrams.join(
        lower_order_probs.select(*suffix_cols, "p"), _ngram_join_key(suffix_cols)
    ).groupBy(*context_cols)
    contexts = _write_and_reload(
        contexts.agg(total.alias("total"), backoff.alias("backoff")),
        f"{folder}/contexts_{order}",
    )
    prob = (F.col("kept") / F.col("total")).alias("p")
    return _write_and_reload(
        ngrams.join(F.broadcast(contexts), context_cols).select(
            *NGRAM_COLUMNS[-order:], prob
        ),
        f"{folder}/common_{order}",
    )


def _get_shard_backoff_probs(
    shard_counts: DataFrame, common: Mapping[int, DataFrame]
) -> DataFrame:
    """Look up the common-table probabilities that each shard's contexts back off to."""
    common_probs = union_by_name(
        *[
            common[order].withColumn("order", F.lit(order).cast("bigint"))
            for order in (1, 2)
        ]
    )
    # Sorting on a single hashed join key is much faster than sorting on three columns.
    join_key = F.xxhash64(*BACKOFF_KEY).alias("key")
    lookup_keys = (
        shard_counts.select("shard", F.inline("common"))
        .filter(F.col("order") < 3)
        .select("shard", join_key)
    )
    return lookup_keys.join(
        common_probs.fillna(0, "previous").select(join_key, *BACKOFF_KEY, "p"), "key"
    ).drop("key")


def _complete_backoff(trigram_rows: DataFrame, model: KatzModel) -> DataFrame:
    """Add ``p`` by completing the Katz backoff recursion for trigrams not resolved within their shard."""
    result = trigram_rows
    fallback_prob = F.lit(model.totals.unknown)
    for order in (1, 2, 3):
        key = list(NGRAM_COLUMNS[-order:])
        observed_probs = model.common(order).select(*key, F.col("p").alias("seen"))
        result = salted_join(
            result,
            observed_probs,
            _ngram_join_key(key),
            "left",
            HotKeys.find(trigram_rows, _ngram_join_key(key)),
        )
        if order > 1:
            result = result.join(
                F.broadcast(model.hot_backoffs(order)), key[:-1], "left"
            )
            fallback_prob = F.coalesce("backoff", F.lit(1.0)) * F.col("p")
        result = result.withColumn("p", F.coalesce("seen", fallback_prob)).drop(
            "seen", "backoff"
        )
    return result


def _ngram_join_key(key: list[str]) -> list[str]:
    """Reverse n-gram columns for use as a join key. A high-cardinality first column speeds up sorting."""
    return key[::-1]


@contextmanager
def _use_small_buffers(spark: SparkSession) -> Iterator[None]:
    with use_small_batches(spark), default_settings(spark, _SMALL_READ_BATCH_CONF):
        yield


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Bucketing requires a catalog table. Its files survive the drop, and existing plans keep its bucketing.
    """
    table_name = f"katz_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_num_buckets(layout: ShardLayout) -> int:
    return math.ceil(layout.shards / SHARDS_PER_BUCKET)


def _repartition_by_shard(rows: DataFrame, layout: ShardLayout) -> DataFrame:
    return rows.repartition(_get_num_buckets(layout), "shard")


def _discounted_count(discounts: Discounts) -> Column:
    discount_ratios = F.array(*map(F.lit, discounts.shares.tolist()))
    return (
        F.col("count")
        * discount_ratios[F.least("count", F.lit(MAX_DISCOUNTED_COUNT + 1))]
    )


def _sum_by_key(rows: DataFrame, *key: str) -> DataFrame:
    return rows.groupBy(*key).agg(
        *[F.sum(name).alias(name) for name in rows.columns if name not in key]
    )
