"""Task-side code for the Katz backoff model: trigram extraction, and per-shard counting, estimation and scoring.

Trigrams are sharded by their ``previous`` word. A shard therefore holds all bigrams and trigrams
of its contexts, and can normalise them locally. Contexts that are too frequent for one shard are
*hot*. A trigram's ``depth`` is 1 plus its number of hot contexts: at depth 2 the shard key uses
both context words, and at depth 3 it is also salted. An n-gram whose order does not exceed its
depth spans several shards, and Spark aggregates it in the common (cross-shard) tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column

from brocante.llm import blocks
from brocante.llm.arrays import (
    IntHashTable,
    IntIndexer,
    build_list_array,
    concat_ranges,
    hash_rows,
    find_runs,
    sizes_to_offsets,
)
from brocante.llm.batches import Columns, iter_rows, iter_text_chunks
from brocante.llm.words import Words

Numbers = TypeVar("Numbers", np.ndarray, Column)

NGRAM_COLUMNS = ("earlier", "previous", "word")
NGRAM_SCHEMA = "earlier bigint, previous bigint, word bigint"
BACKOFF_KEY = ("order", "previous", "word")
# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# Word hashes are forced negative to distinguish them from vocabulary indices.
START, END = -1, -2
_SIGN_BIT = np.int64(-1 << 63)
# Sampling interval for detecting hot contexts.
_PROBE_STEP = 101
# A task aggregates scores by document across its shards, and flushes above this many documents.
_DOCUMENTS_HELD = 500_000
# The equivalent flush threshold for word counts aggregated across chunks.
_WORDS_HELD = 1_000_000
# Approximate number of tokens to decompress and score at a time.
_TOKENS_HELD = 50_000
_SUMS_PER_BATCH = 20_000


@dataclass(frozen=True)
class Discounts:
    """Discount ratios for n-gram counts from 0 to `MAX_DISCOUNTED_COUNT` + 1."""

    shares: np.ndarray

    @classmethod
    def good_turing(cls, count_of_counts: Mapping[int, int]) -> Discounts:
        """Estimate Katz discounts from the number of n-grams with each count.

        Falls back to an absolute discount of 0.5 where there is no ratio in (0, 1), as in a tiny corpus.
        """
        counts = np.arange(1, MAX_DISCOUNTED_COUNT + 2)
        tokens = counts * np.array(
            [count_of_counts.get(count, 0) for count in counts], float
        )
        with np.errstate(all="ignore"):
            cutoff_ratio = tokens[-1] / tokens[0]
            ratios = (tokens[1:] / tokens[:-1] - cutoff_ratio) / (1 - cutoff_ratio)
        is_valid = (cutoff_ratio < 1) & (ratios > 0) & (ratios < 1)
        return cls(
            np.concatenate(
                [[1], np.where(is_valid, ratios, 1 - 0.5 / counts[:-1]), [1]]
            )
        )

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts."""
        return counts * self.shares[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]


def backoff_weight(
    total: Numbers, discounted_total: Numbers, lower_order_mass: Numbers
) -> Numbers:
    """Compute the weight that redistributes a context's leftover probability mass to unseen words.

    ``lower_order_mass`` is the mass that the shorter context assigns to the words seen in this context.
    """
    return (total - discounted_total) / total / (1 - lower_order_mass)


class ShardLayout:
    """Encodes words and partitions trigrams into shards.

    The most frequent words form a vocabulary, with `START` first, and are encoded by their index.
    Other words are encoded by their hash. ``listed`` holds the vocabulary's hashes and counts.
    """

    def __init__(
        self, listed: Broadcast, hot_contexts: np.ndarray, shards: int
    ) -> None:
        self._listed, self.shards = listed, shards
        self._hot = IntIndexer(hot_contexts)
        self._places: IntIndexer | None = None

    @property
    def listed_counts(self) -> np.ndarray:
        return self._listed.value[1]

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Encode each word as its vocabulary index, or as its hash if it is out of vocabulary."""
        if self._places is None:
            self._places = IntIndexer(self._listed.value[0])
        indices = self._places[hashes]
        return np.where(indices < 0, hashes, indices)

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the token count per text, and each token's three word codes and depth."""
        sizes, *columns = map(
            np.concatenate, zip(*map(self._piece_trigrams, iter_text_chunks(texts)))
        )
        return sizes, columns

    def deal(self, columns: Sequence[np.ndarray], spread: np.ndarray) -> Columns:
        """Partition `trigrams` and any extra columns into blocks by shard. ``spread`` is the salt at depth 3."""
        return blocks.compress_by_shard(self._shards_of(columns, spread), columns)

    def _piece_trigrams(self, texts: pa.Array) -> list[np.ndarray]:
        sizes, stream, positions = tokenize(texts)
        depth = (self._hot[stream[positions - 1]] >= 0) + np.int8(1)
        codes = self.codes(stream)
        hot_rows = np.flatnonzero(depth == 2)
        depth[hot_rows] += (
            self._hot[
                hash_rows(
                    stream[positions[hot_rows] - 2], stream[positions[hot_rows] - 1]
                )
            ]
            >= 0
        )
        starts = positions - 2
        return [sizes, *[codes[offset:].take(starts) for offset in range(3)], depth]

    def _shards_of(
        self, columns: Sequence[np.ndarray], spread: np.ndarray
    ) -> np.ndarray:
        earlier, previous, _, depth = columns[:4]
        # Codes are ordered by descending frequency, so the most frequent words are assigned round-robin.
        keys = previous.copy()
        hot_rows = np.flatnonzero(depth > 1)
        keys[hot_rows] = hash_rows(
            previous[hot_rows],
            earlier[hot_rows],
            spread[hot_rows] * (depth[hot_rows] > 2),
        )
        return (keys.view(np.uint64) % np.uint64(self.shards)).astype(
            np.min_scalar_type(self.shards)
        )


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token counts per text, all hashes with two `START` markers before each text, and token positions."""
    words = Words.between_blanks(texts)
    sizes = words.counts + 1
    stream = np.full((sizes + 2).sum(), START)
    positions = concat_ranges(sizes_to_offsets(sizes + 2) + 2, sizes)
    stream[positions] = np.insert(
        words.hashes() | _SIGN_BIT, np.cumsum(words.counts), END
    )
    return sizes, stream, positions


def count_words(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield token counts, and estimated context counts that are only used to detect hot contexts."""

    def build_count_columns(
        is_context: bool, keys: np.ndarray, counts: np.ndarray
    ) -> Columns:
        return {
            "is_context": np.full(len(keys), is_context),
            "key": keys,
            "count": counts.astype(np.int64),
        }

    def tokenize_and_sample_contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        _, stream, positions = tokenize(texts)
        earlier, previous = (stream[positions[::_PROBE_STEP] - lag] for lag in (2, 1))
        return stream[positions], np.append(previous, hash_rows(earlier, previous))

    totals = [np.zeros(0, np.int64)] * 2
    for chunk in chunks:
        tokens, samples = map(
            np.concatenate,
            zip(*map(tokenize_and_sample_contexts, iter_text_chunks(chunk["text"]))),
        )
        contexts, counts = np.unique(samples, return_counts=True)
        yield build_count_columns(True, contexts, _PROBE_STEP * counts)
        words, counts = map(np.append, totals, np.unique(tokens, return_counts=True))
        # A stable sort only has to merge the two sorted runs.
        order = np.argsort(words, kind="stable")
        starts, sizes = find_runs(words.take(order))
        totals = [
            words.take(order[starts]),
            _sum_runs(counts.take(order), starts + sizes),
        ]
        if len(starts) > _WORDS_HELD:
            yield build_count_columns(False, *totals)
            totals = [column[:0] for column in totals]
    yield build_count_columns(False, *totals)


def deal_counts(
    layout: ShardLayout, chunks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Partition each chunk's trigrams and their counts into blocks by shard."""

    def partition_chunk(chunk: pa.RecordBatch) -> Columns:
        sizes, columns = layout.trigrams(chunk["text"])
        columns = _merged(*columns, np.ones(sizes.sum(), np.int8))
        return layout.deal(columns, spread=columns[2])

    return map(partition_chunk, chunks)


def deal_tokens(
    layout: ShardLayout, chunks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Partition each chunk's trigrams and their document IDs into blocks by shard."""

    def partition_chunk(chunk: pa.RecordBatch) -> Columns:
        sizes, columns = layout.trigrams(chunk["text"])
        ids = np.repeat(chunk["doc_id"].to_numpy().astype(np.int64), sizes)
        return layout.deal([*columns, ids], spread=ids)

    return map(partition_chunk, chunks)


def count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield a shard's merged counts, the count-of-counts of its local n-grams, and its common table entries."""
    table = pa.Table.from_batches(batches)
    *ngrams, depth, counts = _merged(
        *blocks.decompress_columns(table["block"].to_pylist())
    )
    count_of_counts, common = [], []
    for order in (1, 2, 3):
        # The common unigram table is already complete; the shard only requests out-of-vocabulary words.
        rows = (depth == 1) & (ngrams[2] < 0) if order == 1 else slice(None)
        ids, first_rows = _factorize_rows(*[column[rows] for column in ngrams[-order:]])
        totals = np.bincount(ids, counts[rows]).astype(np.int64)
        is_common = depth[rows][first_rows] >= order
        histogram = np.bincount(
            totals[~is_common & (totals <= MAX_DISCOUNTED_COUNT + 1)]
        )
        count_of_counts += [
            (order, count, frequency)
            for count, frequency in enumerate(histogram.tolist())
        ]
        common_rows = first_rows[is_common]
        words = [
            column[rows][common_rows] * (3 - position <= order)
            for position, column in enumerate(ngrams)
        ]
        common.append([np.full(len(common_rows), order), *words, totals[is_common]])
    entries = pa.StructArray.from_arrays(
        np.concatenate(common, axis=1), ["order", *NGRAM_COLUMNS, "count"]
    )
    yield {
        "shard": table["shard"][:1].combine_chunks(),
        "counts": [
            blocks.compress_columns(
                [column[depth < 3] for column in (*ngrams, depth, counts)]
            )
        ],
        "spectra": [count_of_counts],
        "common": build_list_array([len(entries)], entries),
    }


def weigh_shard(
    layout: ShardLayout,
    discounts: Mapping[int, Discounts],
    tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Add bigram and trigram probabilities and backoff weights to a shard's counts.

    One input row holds the ``counts``; every other row holds the probability ``p`` of a common n-gram.
    Both outputs are ordered by the first occurrence of their n-grams and contexts in the counts.
    """
    table = pa.Table.from_batches(batches)
    compressed_counts = table["counts"].drop_null().to_pylist()
    *ngrams, depth, counts = blocks.decompress_columns(compressed_counts)
    *key, common_probs = [
        table[name].drop_null().to_numpy() for name in (*BACKOFF_KEY, "p")
    ]
    common_lookup = IntHashTable(hash_rows(*key), common_probs, np.nan)
    probabilities = []
    backoffs = []

    def estimate_order(order: int, lower_probs: np.ndarray) -> np.ndarray:
        """Store this order's tables and return each trigram's probability, given its lower-order probability."""
        ids, first_rows = _factorize_rows(*ngrams[-order:])
        context_ids, _ = _factorize_rows(
            *[column.take(first_rows) for column in ngrams[-order:-1]]
        )
        ngram_counts = np.bincount(ids, counts).astype(np.int64)
        discounted = discounts[order].kept(ngram_counts)
        total, discounted_total, lower_order_mass = (
            np.bincount(context_ids, weights)
            for weights in (ngram_counts, discounted, lower_probs[first_rows])
        )
        total = total + (total == discounted_total)
        probs = discounted / total[context_ids]
        is_common = depth[first_rows] >= order
        probs[is_common] = common_lookup[
            _hash_common_key(
                order, *[column[first_rows[is_common]] for column in ngrams[1:]]
            )
        ]
        probabilities.append(_encode_log_values(probs))
        backoffs.append(
            _encode_log_values(
                backoff_weight(total, discounted_total, lower_order_mass)
            )
        )
        return probs[ids]

    unigram_probs = (
        discounts[1].kept(layout.listed_counts[np.maximum(ngrams[2], 0)]) / tokens
    )
    is_oov = ngrams[2] < 0
    unigram_probs[is_oov] = common_lookup[_hash_common_key(1, 0, ngrams[2][is_oov])]
    estimate_order(3, estimate_order(2, unigram_probs))
    passthrough = {
        "shard": table["shard"][:1].combine_chunks(),
        "counts": compressed_counts,
    }
    yield passthrough | {"probabilities": [probabilities], "backoffs": [backoffs]}


def score_shards(
    layout: ShardLayout,
    discounts: Discounts,
    tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield partial scores per document, and the unresolved trigrams that need the common tables.

    Input rows are grouped by shard: first the `weigh_shard` row, if any, then the token blocks.
    Partial score rows use the code of `START`, which is never predicted, as a sentinel word.
    """
    vocab_log_probs = np.log10(
        np.append(np.nan, discounts.kept(layout.listed_counts[1:]) / tokens)
    )
    accumulator = _ScoreAccumulator()
    for _, rows in groupby(iter_rows(batches), lambda row: row["shard"].as_py()):
        first_row = next(rows)
        for partial_scores, unresolved_trigrams in map(
            _Shard(first_row, vocab_log_probs).score,
            _batch_blocks(chain([first_row], rows)),
        ):
            yield unresolved_trigrams
            accumulator.add(*partial_scores)
            if accumulator.documents > _DOCUMENTS_HELD:
                yield from accumulator.rows()
                accumulator = _ScoreAccumulator()
    yield from accumulator.rows()


def _batch_blocks(rows: Iterable[pa.StructScalar]) -> Iterator[list[bytes]]:
    """Yield the non-null blocks in batches of about `_TOKENS_HELD` tokens."""
    batch, size = [], 0
    for row in rows:
        if (block := row["block"]).is_valid:
            batch.append(block.as_py())
            size += row["size"].as_py()
        if size >= _TOKENS_HELD:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class _ScoreAccumulator:
    """Sums token counts and scores by document. New documents are buffered to amortize reindexing."""

    def __init__(self) -> None:
        self._columns = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        self._waiting, self._waiting_rows = [], 0
        self._merge()

    @property
    def documents(self) -> int:
        return len(self._columns[0])

    def add(self, ids: np.ndarray, *figures: np.ndarray) -> None:
        indices = self._places[ids]
        existing_rows = np.flatnonzero(indices >= 0)
        new_rows = np.flatnonzero(indices < 0)
        for total, metric in zip(self._columns[1:], figures):
            np.add.at(total, indices.take(existing_rows), metric.take(existing_rows))
        if len(new_rows):
            self._waiting.append([column.take(new_rows) for column in (ids, *figures)])
            self._waiting_rows += len(new_rows)
        if self._waiting_rows > _DOCUMENTS_HELD // 4:
            self._merge()

    def rows(self) -> Iterator[Columns]:
        """Yield all totals in small batches, because the executor retains memory for the largest batch it receives."""
        self._merge()
        for start in range(0, self.documents, _SUMS_PER_BATCH):
            yield _build_score_columns(
                *[column[start : start + _SUMS_PER_BATCH] for column in self._columns]
            )

    def _merge(self) -> None:
        ids, *metrics = map(np.concatenate, zip(self._columns, *self._waiting))
        self._waiting, self._waiting_rows = [], 0
        group_ids, first_rows = _factorize_rows(ids)
        self._columns = [
            ids.take(first_rows),
            *[
                np.bincount(group_ids, metric).astype(metric.dtype)
                for metric in metrics
            ],
        ]
        self._places = IntIndexer(self._columns[0])


def _build_score_columns(
    ids: np.ndarray,
    tokens: np.ndarray,
    score: np.ndarray,
    ngrams: Sequence[np.ndarray] = (),
) -> Columns:
    return {
        "doc_id": ids,
        **dict(zip(NGRAM_COLUMNS, ngrams or [0 * ids] * 3)),
        "n_tokens": tokens,
        "score": score,
    }


class _Shard:
    """Scores tokens from a `weigh_shard` row (nulls if the shard has no counts) and vocabulary log probabilities."""

    def __init__(self, row: pa.StructScalar, listed: np.ndarray) -> None:
        self._row = row
        self._listed = listed
        self._tables = {}
        self._grams = (
            blocks.decompress_columns([row["counts"].as_py()])[:3].copy()
            if row["counts"].is_valid
            else None
        )

    def score(self, token_blocks: Sequence[bytes]) -> tuple[list[np.ndarray], Columns]:
        """Return the document ID, resolved token count and score per run of tokens, and the unresolved trigrams."""
        *ngrams, depth, ids = blocks.decompress_columns(token_blocks)
        log_p, is_unresolved = self._evaluate(ngrams, depth)
        ones = np.ones(is_unresolved.sum())
        unresolved_trigrams = _build_score_columns(
            ids[is_unresolved],
            ones,
            0 * ones,
            [column[is_unresolved] for column in ngrams],
        )
        starts, sizes = find_runs(ids)
        return [
            ids.take(starts),
            _sum_runs(~is_unresolved, starts + sizes),
            np.add.reduceat(log_p, starts),
        ], unresolved_trigrams

    def _evaluate(
        self, ngrams: Sequence[np.ndarray], depth: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Apply Katz backoff within this shard, returning log probabilities and a mask of unresolved tokens."""
        order = len(ngrams)
        if order == 1:
            log_p = self._listed[np.maximum(ngrams[0], 0)]
        else:
            log_p = self._find("probabilities", order, ngrams, np.nan)
        is_unresolved = np.isnan(log_p)
        unseen = np.flatnonzero(is_unresolved & (depth < order))
        log_p[is_unresolved] = 0
        if len(unseen):
            ngrams = [column[unseen] for column in ngrams]
            lower_log_p, is_unresolved[unseen] = self._evaluate(
                ngrams[1:], depth[unseen]
            )
            log_p[unseen] = (
                self._find("backoffs", order, ngrams[:-1], 0.0) + lower_log_p
            )
        return log_p, is_unresolved

    def _find(
        self, name: str, order: int, words: Sequence[np.ndarray], default: float
    ) -> np.ndarray:
        if self._grams is None:
            return np.full(len(words[0]), default)
        if (name, order) not in self._tables:
            self._tables[name, order] = self._unpack(name, order, len(words), default)
        indexer, log_values = self._tables[name, order]
        return log_values.take(indexer[hash_rows(*words)])

    def _unpack(
        self, name: str, order: int, width: int, default: float
    ) -> tuple[IntIndexer, np.ndarray]:
        """Decode a table into an index of its n-grams or contexts, and their log values followed by ``default``."""
        table = self._row[name][order - 2].as_py()
        keys = hash_rows(*self._grams[-order:][:width])
        log_values = np.append(
            np.frombuffer(table["logarithms"]).take(
                blocks.decompress_columns([table["places"]])
            ),
            default,
        )
        return IntIndexer(keys.take(find_runs(keys)[0])), log_values


def _merged(*columns: np.ndarray) -> list[np.ndarray]:
    """Sort trigrams by the low bits of their codes and sum the counts of adjacent duplicates."""
    (earlier, previous, word, depth, counts), mask = columns, (1 << 21) - 1
    order = np.argsort((previous & mask) << 42 | (earlier & mask) << 21 | word & mask)
    starts, sizes = find_runs(
        *[column.take(order) for column in (earlier, previous, word)]
    )
    totals = _sum_runs(counts.take(order), starts + sizes)
    first_rows = order.take(starts)
    del order, starts, sizes
    return [
        *[
            column.take(first_rows)
            for column in (earlier, previous, word, depth.astype(np.int8))
        ],
        totals,
    ]


def _sum_runs(counts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(counts.cumsum().take(ends - 1), prepend=0)


def _factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal rows, returning each row's group ID and each group's first row index."""
    groups = IntIndexer(hash_rows(*columns))
    return groups.numbers, groups.firsts


def _hash_common_key(
    order: int, previous: np.ndarray | int, word: np.ndarray
) -> np.ndarray:
    return hash_rows(np.full(len(word), order), previous, word)


def _encode_log_values(values: np.ndarray) -> dict[str, bytes]:
    """Dictionary-encode low-cardinality values, storing the log10 of each distinct value."""
    encoded = pa.array(values).dictionary_encode()
    log_values = np.log10(encoded.dictionary.to_numpy())
    return {
        "places": blocks.compress_columns([encoded.indices.to_numpy()]),
        "logarithms": log_values.tobytes(),
    }
