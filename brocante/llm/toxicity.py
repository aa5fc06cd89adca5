"""Grade toxicity severity with cumulative-link ordinal regression on words and their stems.

Per-term weights give each text a latent severity ``s``, and ordered thresholds divide that scale
into grades: P(grade above the k-th) = sigmoid(s - threshold k). Weights are shared across
thresholds, so rare severe grades benefit from mild examples and the probabilities never cross.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brocante.llm.arrays import (
    IntHashTable,
    flatten_list_array,
    build_list_array,
    sizes_to_row_indices,
    tally,
)
from brocante.llm.batches import Columns, map_texts, apply_text_udf
from brocante.llm.fitting import sample_labelled_documents, minimize, sigmoid
from brocante.llm.words import Words
from brocante.scratch import materialize_to_parquet

STEM_BYTES = 6
# Minimum likelihood-ratio statistic for selecting a term (p = 0.001).
MIN_CHI_SQUARED = 10.83
# Also require a minimum effect size, or a large sample would select every common word.
MIN_ODDS_RATIO = 2.0
# Maximum number of (example, term) pairs held in memory during fitting.
MAX_ENTRIES = 4_000_000

_RESULT_SCHEMA = (
    "toxic boolean, toxic_probability double, expected_severity double, grade int"
)


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with ordered ``grades``, the ``thresholds`` between them and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: IntHashTable
    length_weight: float

    def prediction(self) -> Column:
        """Return a struct of the `score_toxicity` fields, computed from the ``text`` column."""
        return apply_text_udf(self._predict, _RESULT_SCHEMA)

    def _predict(self, texts: pa.Array) -> Columns:
        lengths, text_indices, terms, counts = _extract_terms(texts)
        latent = np.bincount(
            text_indices, self.weights[terms] * np.log1p(counts), len(texts)
        )
        latent = latent + self.length_weight * np.log1p(lengths)
        exceedance_probs = (
            sigmoid(latent[:, None] - self.thresholds) * (lengths > 0)[:, None]
        )
        toxic_probability = exceedance_probs.max(axis=1, initial=0)
        return {
            "toxic": toxic_probability >= 0.5,
            "toxic_probability": toxic_probability,
            "expected_severity": self.grades[0]
            + exceedance_probs @ np.diff(self.grades),
            "grade": self.grades[(exceedance_probs >= 0.5).sum(axis=1)],
        }


def fit_severity_model(
    documents: DataFrame,
    grades: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 20_000,
    penalty: float = 0.2,
) -> SeverityModel:
    """Fit a model of the integer ``grade`` (0 is non-toxic) on up to ``max_examples`` documents.

    The features are the text length and the ``max_terms`` terms most strongly associated with toxic
    documents. ``penalty`` is the L1 regularisation strength. Null and negative grades are ignored.
    With no toxic examples, the model predicts non-toxic for every text.
    """
    valid_grades = grades.filter(F.col("grade") >= 0)
    sample = materialize_to_parquet(
        sample_labelled_documents(documents, valid_grades, "grade", max_examples)
    )
    vocabulary = _select_toxic_terms(sample, max_terms)["term"].to_numpy()
    table = _count_terms(sample, vocabulary).toArrow().sort_by("doc_id")
    labels = table["label"].to_numpy()
    levels = np.union1d([0], labels)
    if len(levels) == 1:
        return SeverityModel(
            levels, np.zeros(0), IntHashTable(vocabulary, np.zeros(0), 0.0), 0.0
        )
    (sizes, columns), (_, counts) = flatten_list_array(
        table["columns"]
    ), flatten_list_array(table["counts"])
    log_lengths = np.log1p(table["length"].to_numpy())
    weights, thresholds = fit_cumulative_link(
        rows=np.append(sizes_to_row_indices(sizes), np.arange(len(sizes))),
        columns=np.append(columns, np.full(len(sizes), len(vocabulary))),
        values=np.append(np.log1p(counts), log_lengths - log_lengths.mean()),
        ranks=levels.searchsorted(labels),
        penalty=penalty,
    )
    thresholds = thresholds + weights[-1] * log_lengths.mean()
    return SeverityModel(
        levels, thresholds, IntHashTable(vocabulary, weights[:-1], 0.0), weights[-1]
    )


def derive_grades_from_flags(
    documents: DataFrame,
    flags: DataFrame,
    cutoffs: Sequence[int] = (8, 20),
    max_examples: int = 30_000,
    max_terms: int = 20_000,
) -> DataFrame:
    """Derive a ``grade`` from the binary ``toxic`` flag for up to ``max_examples`` documents.

    A selected term is offensive if at least 80% of its documents are flagged. Flagged documents get
    grade 1, plus one for each of the ``cutoffs`` their offensive term count reaches; others get 0.
    """
    sample = materialize_to_parquet(
        sample_labelled_documents(documents, flags, "toxic", max_examples)
    )
    toxic_terms = _select_toxic_terms(sample, max_terms)
    offensive_terms = toxic_terms["term"].to_numpy()[
        toxic_terms["share"].to_numpy() >= 0.8
    ]
    offensive_count = F.aggregate(
        "counts", F.lit(0).cast("bigint"), lambda total, count: total + count
    )
    toxic_grade = sum(
        ((offensive_count >= cutoff).cast("int") for cutoff in cutoffs), F.lit(1)
    )
    grade = F.when(F.col("label") > 0, toxic_grade).otherwise(0).alias("grade")
    return materialize_to_parquet(
        _count_terms(sample, offensive_terms).select("doc_id", grade)
    )


def score_toxicity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``expected_severity`` and median ``grade`` (ties round up).

    ``toxic_probability`` is P(grade > 0), and ``toxic`` is true when it is at least 0.5. Only
    ``text`` is used; text that is null or has no words is non-toxic. Duplicate rows are each
    scored, and no shuffle is needed.
    """
    return documents.select("doc_id", model.prediction().alias("found")).select(
        "doc_id", "found.*"
    )


def fit_cumulative_link(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    ranks: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to the ``ranks`` of a COO matrix by penalised maximum likelihood.

    Thresholds are parameterised as the first threshold and the log gaps, which keeps them ordered.
    """
    num_features = columns.max() + 1
    num_thresholds = ranks.max()

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps = np.exp(np.clip(params[num_features + 1 :], -20, 20))
        return params[:num_features], np.cumsum(np.append(params[num_features], gaps))

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        latent = np.bincount(rows, weights[columns] * values, len(ranks))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        low = bounds[ranks] - latent
        high = bounds[ranks + 1] - latent
        # Factor sigmoid(high) - sigmoid(low) into three terms to avoid catastrophic cancellation.
        gap_factor = -np.expm1(low - high)
        nll = (np.logaddexp(0, -high) + np.logaddexp(0, low) - np.log(gap_factor)).sum()
        grad_low = sigmoid(low) - 1 + 1 / gap_factor
        grad_high = sigmoid(high) - 1 / gap_factor
        grad_bounds = np.bincount(ranks, grad_low, num_thresholds + 2) + np.bincount(
            ranks + 1, grad_high, num_thresholds + 2
        )
        grad_threshold_params = np.cumsum(grad_bounds[num_thresholds:0:-1])[
            ::-1
        ] * np.append(1, np.diff(thresholds))
        grad_weights = np.bincount(
            columns, -(grad_low + grad_high)[rows] * values, num_features
        )
        smooth_abs = np.hypot(weights, 0.05)
        return nll + penalty * smooth_abs.sum(), np.append(
            grad_weights + penalty * weights / smooth_abs, grad_threshold_params
        )

    return unpack(
        minimize(loss_and_grad, np.zeros(num_features + num_thresholds), steps=500)
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return word counts per text, then the text index, hash and count of each distinct word or stem."""
    words = Words.of_letters(texts)
    terms = np.column_stack([words.hashes(), words.stems(STEM_BYTES)]).ravel()
    return words.counts, *tally(sizes_to_row_indices(2 * words.counts), terms)


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> pa.Table:
    """Return terms overrepresented in toxic examples, most significant first, with their toxic rate."""

    def count_doc_freqs(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            _, text_indices, terms, _ = _extract_terms(chunk["text"])
            distinct_terms, term_indices, doc_freqs = np.unique(
                terms, return_inverse=True, return_counts=True
            )
            toxic_freqs = np.bincount(
                term_indices, chunk["label"].to_numpy()[text_indices] > 0
            )
            yield {"term": distinct_terms, "users": doc_freqs, "harmful": toxic_freqs}

    num_toxic, num_examples = sample.agg(
        F.count_if(F.col("label") > 0), F.count("*")
    ).first()
    base_rate = (num_toxic + 0.5) / (num_examples + 1)
    toxic_rate = F.col("share")
    kl_divergence = toxic_rate * F.log(toxic_rate / base_rate) + F.zeroifnull(
        (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate))
    )
    table = (
        map_texts(
            sample,
            count_doc_freqs,
            "term bigint, users bigint, harmful double",
            "label",
        )
        .groupBy("term")
        .agg(
            F.sum("users").alias("users"),
            (F.sum("harmful") / F.sum("users")).alias("share"),
        )
        .withColumn("evidence", 2 * F.col("users") * kl_divergence)
        .filter(
            toxic_rate * (1 - base_rate)
            >= MIN_ODDS_RATIO * base_rate * (1 - toxic_rate)
        )
        .filter(F.col("evidence") >= MIN_CHI_SQUARED)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
    return table.filter(np.cumsum(table["users"].to_numpy()) <= MAX_ENTRIES)


def _count_terms(sample: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Return each example's ``length`` and sparse term vector as vocabulary ``columns`` and ``counts``."""
    term_to_column = IntHashTable(vocabulary, np.arange(len(vocabulary)), -1)

    def vectorize(texts: pa.Array) -> Columns:
        lengths, text_indices, terms, counts = _extract_terms(texts)
        columns = term_to_column[terms]
        in_vocabulary = columns >= 0
        sizes = np.bincount(text_indices[in_vocabulary], minlength=len(texts))
        return {
            "length": lengths,
            "columns": build_list_array(sizes, columns[in_vocabulary]),
            "counts": build_list_array(sizes, counts[in_vocabulary]),
        }

    features = apply_text_udf(
        vectorize, "length bigint, columns array<int>, counts array<bigint>"
    )
    return sample.withColumn("found", features).select("doc_id", "label", "found.*")
