"""Score document quality from document-level features with an interpretable additive model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from brocante.llm.additive import AdditiveModel, fit_additive_model
from brocante.llm.arrays import (
    flatten_list_array,
    build_list_array,
    sizes_to_row_indices,
    tally,
)
from brocante.llm.batches import Columns, apply_text_udf
from brocante.llm.fitting import sample_labelled_documents, sigmoid
from brocante.llm.words import Words, encode_characters, shingles

# Order matters: each character is assigned to the first class that it matches.
CHAR_CLASSES = {
    "capitals": str.isupper,
    "small_letters": str.isalpha,
    "digits": str.isdigit,
    "line_breaks": "\n".__contains__,
    "blanks": str.isspace,
    "stops": ".,;:。，、".__contains__,
    "exclamations": "!?¡¿！？".__contains__,
    "symbols": bool,
}
FEATURE_NAMES = (
    *CHAR_CLASSES,
    *("words", "word_length", "words_per_line", "short_words", "long_words"),
    *("top_word", "stutter", "distinct_words", "distinct_pairs", "distinct_phrases"),
)


@dataclass(frozen=True)
class QualityModel:
    """An additive model of lookup tables over the features in `FEATURE_NAMES`."""

    tables: AdditiveModel

    def prediction(self) -> Column:
        """Return a (``score``, ``weakest``) struct computed from the ``text`` column."""
        return apply_text_udf(self._predict, "score double, weakest string")

    def _predict(self, texts: pa.Array) -> Columns:
        contributions = self.tables.contributions(extract_features(texts))
        term_names = np.array(
            [" & ".join(FEATURE_NAMES[i] for i in term) for term in self.tables.tables]
        )
        score = sigmoid(self.tables.intercept + contributions.sum(axis=0))
        return {"score": score, "weakest": term_names[contributions.argmin(axis=0)]}


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    num_interactions: int = 8,
    max_cycles: int = 100,
) -> QualityModel:
    """Fit a model of ``labels.quality`` (1 is good) on the text of up to ``max_examples`` documents.

    Null labels and labels with no matching document are ignored. With no training examples, every
    text scores 0.5. ``num_interactions`` is the number of pairwise feature interaction terms.
    """

    def featurize(texts: pa.Array) -> Columns:
        return {
            "row": build_list_array(
                np.full(len(texts), len(FEATURE_NAMES)), extract_features(texts).ravel()
            )
        }

    sample = sample_labelled_documents(documents, labels, "quality", max_examples)
    featurized = sample.select(
        "doc_id",
        "label",
        apply_text_udf(featurize, "row array<double>").row.alias("row"),
    )
    table = featurized.toArrow().sort_by("doc_id")
    features = flatten_list_array(table["row"])[1].reshape(-1, len(FEATURE_NAMES))
    is_good = (table["label"].to_numpy() == 1).astype(float)
    return QualityModel(
        fit_additive_model(features, is_good, num_interactions, max_cycles)
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (probability of good quality) and ``weakest`` feature.

    ``weakest`` names the model term with the lowest contribution; ties go to the first. Only
    ``text`` is used, and null text is treated as empty. Duplicate rows are each scored, and no
    shuffle is needed.
    """
    return documents.select("doc_id", model.prediction().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return documents.filter(model.prediction().score >= min_score)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Compute each text's character and word ratios, counts and averages, in `FEATURE_NAMES` order."""
    num_texts = len(texts)
    predicates = list(CHAR_CLASSES.values())
    char_rows, class_ids = encode_characters(
        texts, lambda char: [predicate(char) for predicate in predicates].index(True)
    )
    class_counts = np.bincount(
        class_ids * num_texts + char_rows, minlength=len(CHAR_CLASSES) * num_texts
    ).reshape(-1, num_texts)
    words = Words.between_blanks(texts)
    word_rows = sizes_to_row_indices(words.counts)
    hashes = words.hashes()
    totals = np.maximum(words.counts, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_rows, values, num_texts) / totals

    def distinct_ngram_ratio(n: int) -> np.ndarray:
        ngram_rows, ngrams = shingles(hashes, words.counts, n)
        distinct_counts = np.bincount(tally(ngram_rows, ngrams)[0], minlength=num_texts)
        return distinct_counts / np.maximum(
            np.bincount(ngram_rows, minlength=num_texts), 1
        )

    term_rows, _, term_counts = tally(word_rows, hashes)
    max_term_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_term_counts, term_rows, term_counts)
    features = dict(zip(CHAR_CLASSES, class_counts / class_counts.sum(axis=0))) | {
        "words": words.counts,
        "word_length": mean_per_text(words.lengths),
        "words_per_line": words.counts
        / (class_counts[list(CHAR_CLASSES).index("line_breaks")] + 1),
        "short_words": mean_per_text(words.lengths <= 3),
        "long_words": mean_per_text(words.lengths >= 15),
        "top_word": max_term_counts / totals,
        "stutter": mean_per_text(
            (np.diff(hashes, prepend=0) == 0) & (np.diff(word_rows, prepend=-1) == 0)
        ),
        "distinct_words": np.bincount(term_rows, minlength=num_texts) / totals,
        "distinct_pairs": distinct_ngram_ratio(2),
        "distinct_phrases": distinct_ngram_ratio(5),
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])
