"""Detect benchmark contamination in a corpus, including paraphrases, using latent semantic retrieval.

Documents are split into overlapping passages, which are projected into a latent space (`latent`)
and compared with the benchmark. Candidates with high cosine similarity are verified by checking
the surrounding text for in-order word overlap with the item and for the item's answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brocante.llm.arrays import sizes_to_offsets
from brocante.llm.batches import Columns, map_texts, use_small_batches, sanitize_text
from brocante.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
    compute_passage_idf,
)
from brocante.llm.words import Words
from brocante.operators.joins import broadcast_if_small, union_by_name
from brocante.schema import parse_column_types
from brocante.scratch import materialize_to_parquet
from brocante.sources.tables import create_empty_table

LEAK_SCHEMA = (
    "doc_id bigint, item_id bigint, cosine double, overlap double, answer_found boolean, "
    "first_word bigint, n_words bigint"
)

# Longer items are split into overlapping excerpts of this many words.
EXCERPT_WORDS = 64
# Number of trailing words used as the answer when an item has no explicit one.
CLOSING_WORDS = 3

_PASSAGE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        min_cosine: Minimum latent cosine similarity for a passage to become a candidate.
        sure_overlap: Fraction of an excerpt's words, matched in order, that alone counts as a leak.
        likely_overlap: Fraction that counts as a leak when the item's answer is also present.
        min_words: Minimum number of matching words. Fewer are inconclusive, so shorter items are
            never detected.
        stretch: Maximum length of a paraphrase, as a multiple of the excerpt length.
    """

    min_cosine: float = 0.2
    sure_overlap: float = 0.7
    likely_overlap: float = 0.5
    min_words: int = 8
    stretch: float = 1.5


@dataclass(frozen=True)
class _Excerpt:
    item_id: int | None
    words: list[int]
    answer: list[int]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    rank: int = 128,
    passes: int = 1,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Return one row for the first match of each benchmark excerpt in each document.

    ``overlap`` is the length of the longest common subsequence as a fraction of the excerpt, and
    ``first_word`` and ``n_words`` give its span. Words are alphanumeric and case-insensitive.
    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer`` column. Null or empty text
    never matches. Items are deduplicated, documents are not, and other columns are ignored.

    The benchmark is sent to the executors, so documents are never shuffled. Its size is computed
    first to split it into partitions of about ``part_bytes``. Each partition gets its own latent
    space of ``rank`` dimensions and requires ``passes`` + 1 scans.
    """
    answer = sanitize_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        "item_id", sanitize_text().alias("text"), answer.alias("answer")
    )
    (num_bytes,) = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("answer") + 16)
    ).first()
    num_parts = math.ceil((num_bytes or 0) / part_bytes)
    leaks = [create_empty_table(items.sparkSession, LEAK_SCHEMA)]
    with use_small_batches(documents.sparkSession):
        idf = compute_passage_idf(documents) if num_parts else None
        for part in range(num_parts):
            table = (
                items.filter(
                    F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)) == part
                )
                .distinct()
                .toArrow()
            )
            queries, excerpts = _build_excerpts(
                table.sort_by([("item_id", "ascending"), ("text", "ascending")])
            )
            if excerpts:
                space = fit_latent_space(documents, idf, queries, rank, passes)
                search = partial(
                    _find_leaks_in_chunks,
                    space,
                    _build_target_matrix(space.project(queries)),
                    excerpts,
                    criteria,
                )
                leaks.append(
                    materialize_to_parquet(
                        map_texts(documents, search, LEAK_SCHEMA, "doc_id")
                    )
                )
    return union_by_name(*leaks)


def flag_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each distinct ``doc_id`` with a ``contaminated`` flag and its highest-overlap leak.

    Ties are broken by the lowest ``item_id``. The leak columns are null for clean documents.
    """
    leak_columns = [name for name in leaks.columns if name != "doc_id"]
    top_leak = F.min(
        F.when(F.col("overlap") > 0, F.struct(-F.col("overlap"), *leak_columns))
    ).alias("leak")
    leaks_by_doc = (
        union_by_name(documents.select("doc_id"), leaks).groupBy("doc_id").agg(top_leak)
    )
    is_contaminated = F.col("leak").isNotNull().alias("contaminated")
    return leaks_by_doc.select(
        "doc_id", is_contaminated, *[f"leak.{name}" for name in leak_columns]
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` has a leak. A leak with a null ID drops every row with a null ID."""
    contaminated_ids = broadcast_if_small(leaks.select("doc_id"))
    return documents.join(
        contaminated_ids,
        documents.doc_id.eqNullSafe(contaminated_ids.doc_id),
        "left_anti",
    )


def longest_common_subsequence(
    pattern: Sequence[int], words: Iterable[int]
) -> tuple[int, int]:
    """Return the LCS length and the length of the shortest prefix of ``words`` that achieves it.

    Uses a bit-parallel algorithm: each row of the dynamic programming table is one integer, with a
    cleared bit wherever the row's value increases.
    """
    position_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(pattern)) - 1
    length = prefix_len = 0
    for count, word in enumerate(words, 1):
        if matches := row & position_masks.get(word, 0):
            if row + matches > full_mask:
                length, prefix_len = length + 1, count
            row = (row + matches | row - matches) & full_mask
    return length, prefix_len


def _build_excerpts(items: pa.Table) -> tuple[Passages, list[_Excerpt]]:
    texts, answers = (
        Words.of_letters(items[name].combine_chunks()) for name in ("text", "answer")
    )
    hashes = texts.hashes()
    ids = items["item_id"].to_pylist()
    answer_hashes = np.split(answers.hashes(), np.cumsum(answers.counts))
    passages = Passages.of(hashes, texts.counts, EXCERPT_WORDS, EXCERPT_WORDS // 2)
    excerpts = []
    for item_idx, start, size in zip(passages.owners, passages.starts, passages.sizes):
        words = hashes[start : start + size].tolist()
        excerpts.append(
            _Excerpt(
                ids[item_idx],
                words,
                answer_hashes[item_idx].tolist() or words[-CLOSING_WORDS:],
            )
        )
    return passages, excerpts


def _build_target_matrix(vectors: np.ndarray) -> np.ndarray:
    """Build a matrix that maps a latent vector to cosine scores, scaled so an exact copy scores 1.

    Scaling compensates for each excerpt's projection loss, so all excerpts are equally detectable.
    """
    return (vectors / np.maximum((vectors**2).sum(axis=1, keepdims=True), 1e-12)).T


def _find_leaks_in_chunks(
    space: LatentSpace,
    targets: np.ndarray,
    excerpts: Sequence[_Excerpt],
    criteria: LeakCriteria,
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for chunk in chunks:
        words = Words.of_letters(chunk["text"])
        ids = chunk["doc_id"].to_pylist()
        leaks = {}
        hashes = words.hashes()
        doc_offsets = sizes_to_offsets(words.counts)
        passages = Passages.of(hashes, words.counts, PASSAGE_WORDS, PASSAGE_WORDS // 2)
        for passage_idx, excerpt_idx, cosine in _find_similar_passages(
            space.project(passages), targets, criteria.min_cosine
        ):
            doc_idx = passages.owners[passage_idx]
            excerpt = excerpts[excerpt_idx]
            if (doc_idx, excerpt_idx) not in leaks:
                doc_words = hashes[doc_offsets[doc_idx] :][: words.counts[doc_idx]]
                offset = passages.starts[passage_idx] - doc_offsets[doc_idx]
                if evidence := _verify_leak(excerpt, doc_words, offset, criteria):
                    leaks[doc_idx, excerpt_idx] = (
                        ids[doc_idx],
                        excerpt.item_id,
                        min(cosine, 1.0),
                        *evidence,
                    )
        if leaks:
            yield dict(zip(parse_column_types(LEAK_SCHEMA), zip(*leaks.values())))


def _find_similar_passages(
    vectors: np.ndarray, targets: np.ndarray, min_cosine: float
) -> Iterator[tuple[int, int, float]]:
    for start in range(0, len(vectors), _PASSAGE_BATCH_SIZE):
        cosines = vectors[start : start + _PASSAGE_BATCH_SIZE] @ targets
        rows, columns = np.divmod(
            np.flatnonzero(cosines >= min_cosine), cosines.shape[1]
        )
        yield from zip(
            (start + rows).tolist(), columns.tolist(), cosines[rows, columns].tolist()
        )


def _verify_leak(
    excerpt: _Excerpt, doc_words: np.ndarray, offset: int, criteria: LeakCriteria
) -> tuple | None:
    """Return (overlap, answer_found, first_word, n_words) for a leak near the passage at ``offset``, or None."""
    excerpt_len = len(excerpt.words)
    max_span = math.ceil(criteria.stretch * len(excerpt.words))
    context_start = max(offset - max_span, 0)
    context_end = min(offset + PASSAGE_WORDS + max_span, len(doc_words))
    context = doc_words[context_start:context_end].tolist()
    upper_bound, _ = longest_common_subsequence(excerpt.words, context)
    min_len = max(criteria.likely_overlap * excerpt_len, criteria.min_words)
    if upper_bound < min_len:
        return None
    best_len = end = 0
    for start in (start for start, word in enumerate(context) if word in excerpt.words):
        length, prefix_len = longest_common_subsequence(
            excerpt.words, context[start : start + max_span]
        )
        if length > best_len:
            best_len, end = length, start + prefix_len
        if best_len == upper_bound:
            break
    _, span_len = longest_common_subsequence(
        excerpt.words[::-1], reversed(context[max(end - max_span, 0) : end])
    )
    first_word = context_start + end - span_len
    answer_window = doc_words[
        first_word : context_start + end + EXCERPT_WORDS + len(excerpt.answer)
    ]
    answer_found = np.array(excerpt.answer).tobytes() in answer_window.tobytes()
    if best_len >= min_len and (
        answer_found or best_len >= criteria.sure_overlap * excerpt_len
    ):
        return best_len / excerpt_len, answer_found, first_word, span_len
    return None
