"""Two-stage language identification: predict the family, then the language within it.

Each stage is a one-vs-one ensemble of linear support vector machines (SVMs) over the hashed
character n-grams of the full text. An SVM for two related languages is trained only on that pair,
so its weights focus on the features that distinguish them.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from brocante.llm.arrays import hash_int64
from brocante.llm.batches import Columns, apply_text_udf
from brocante.llm.fitting import calibrate, sample_labelled_documents, minimize
from brocante.llm.words import encode_characters

UNDETERMINED = "und"

# ISO 639-1 codes by family. Unlisted languages are grouped under `OTHER_FAMILY`.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "tl"),
}
OTHER_FAMILY = "other"

NUM_FEATURES = 1 << 12
MAX_NGRAM_LENGTH = 3


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of classes in ``names``, each predicting the log-odds of its first class."""

    names: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, l2_penalty: float
    ) -> OneVsOneClassifier:
        classes = np.unique(labels)
        svm_params = np.zeros(
            (len(classes) * (len(classes) - 1) // 2, NUM_FEATURES + 1), np.float32
        )
        for params, first, second in zip(svm_params, *np.triu_indices(len(classes), 1)):
            in_pair = np.isin(labels, classes[[first, second]])
            pair_features = features[in_pair].astype(np.float32)
            params[:] = _fit_linear_svm(
                pair_features, labels[in_pair] == classes[first], l2_penalty
            )
        return cls(classes, svm_params[:, :-1], svm_params[:, -1])

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its probability for each row, breaking ties by probability."""
        logits = np.clip(features @ self.weights.T + self.biases, -50, 50).astype(
            np.float64
        )
        first_one_hot, second_one_hot = np.eye(len(self.names))[
            np.array(np.triu_indices(len(self.names), 1))
        ]
        votes = (logits >= 0) @ first_one_hot + (logits < 0) @ second_one_hot
        probs = 1 / (
            1 + np.exp(-logits) @ first_one_hot + np.exp(logits) @ second_one_hot
        )
        probs /= probs.sum(axis=1, keepdims=True)
        class_indices = np.argmax(2 * votes + probs, axis=1)
        return (
            self.names[class_indices],
            probs[np.arange(len(class_indices)), class_indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A `OneVsOneClassifier` over language families, plus one over the languages in each family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def prediction(self) -> Column:
        """Return a (``lang_pred``, ``score``, ``family``) struct predicted from the ``text`` column."""
        return apply_text_udf(
            self._predict, "lang_pred string, score double, family string"
        )

    def _predict(self, texts: pa.Array) -> Columns:
        features = _extract_features(texts)
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        family = np.full(len(texts), None, object)
        if self.languages:
            has_letter = features.any(axis=1)
            family[has_letter], score[has_letter] = self.families.play(
                features[has_letter]
            )
        for family_name, classifier in self.languages.items():
            in_family = family == family_name
            language[in_family], language_prob = classifier.play(features[in_family])
            score[in_family] *= language_prob
        return {"lang_pred": language, "score": score, "family": family}


def fit_language_model(
    documents: DataFrame,
    max_examples: int = 4000,
    families: Mapping[str, Collection[str]] = FAMILIES,
    l2_penalty: float = 1e-3,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of at most ``max_examples`` documents.

    The sample is balanced across languages and uses 8 kB per document. Documents with no id, no
    language or no letters are ignored. ``l2_penalty`` scales the squared L2 norm of each SVM's
    weights relative to its mean loss.
    """
    features, langs = _collect_examples(
        sample_labelled_documents(
            documents, documents, "lang", max_examples, balanced=True
        )
    )
    family_by_lang = {
        lang: family for family, members in families.items() for lang in members
    }
    family_labels = np.array(
        [family_by_lang.get(lang, OTHER_FAMILY) for lang in langs], object
    )
    return LanguageModel(
        OneVsOneClassifier.fit(features, family_labels, l2_penalty),
        {
            f: OneVsOneClassifier.fit(
                features[family_labels == f], langs[family_labels == f], l2_penalty
            )
            for f in np.unique(family_labels)
        },
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (its probability) and ``family`` for each row.

    Prediction uses only ``text`` and needs no shuffle. Text that is null or has no letters gets
    ``und`` with score 0 and a null family, as does all text if the model had no training examples.
    Duplicate rows are preserved. Exact ties are broken by language code order.
    """
    return documents.select("doc_id", model.prediction().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows, unchanged, predicted as a ``wanted`` language (default: any) with at least ``min_score``."""
    prediction = model.prediction()
    is_wanted = (
        prediction.lang_pred != UNDETERMINED
        if wanted is None
        else prediction.lang_pred.isin(*wanted)
    )
    return documents.filter(is_wanted & (prediction.score >= min_score))


def _collect_examples(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect float16 features and language labels to the driver, skipping examples with no letters."""

    def serialize_features(texts: pa.Array) -> Columns:
        return {
            "row": [
                row.tobytes() if row.any() else None
                for row in _extract_features(texts).astype(np.float16)
            ]
        }

    featurized = sample.select(
        "doc_id",
        "label",
        apply_text_udf(serialize_features, "row binary").row.alias("features"),
    )
    rows = sorted(row for row in featurized.collect() if row.features)
    features = np.frombuffer(b"".join(row.features for row in rows), np.float16)
    return features.reshape(-1, NUM_FEATURES), np.array(
        [row.label for row in rows], object
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return log-scaled, L2-normalized counts of hashed character n-grams for each text.

    Non-letters are treated as separators, and n-grams containing only separators are skipped.
    """
    row_indices, char_codes = encode_characters(
        texts, lambda char: ord(char.lower()[0]) if char.isalpha() else 0
    )
    counts = np.zeros(len(texts) * NUM_FEATURES, np.float32)
    ngram_hashes = hash_int64(char_codes)
    has_letter = char_codes > 0
    for offset in range(MAX_NGRAM_LENGTH):
        if offset:
            ngram_hashes = hash_int64(ngram_hashes[:-1] + char_codes[offset:])
            has_letter = has_letter[:-1] | (char_codes[offset:] > 0)
        is_valid = has_letter & (
            row_indices[offset:] == row_indices[: len(ngram_hashes)]
        )
        flat_indices = row_indices[offset:] * NUM_FEATURES + (
            ngram_hashes & (NUM_FEATURES - 1)
        )
        counts += np.bincount(flat_indices[is_valid], minlength=len(counts))
    features = np.log1p(counts).reshape(-1, NUM_FEATURES)
    return features / np.maximum(np.linalg.norm(features, axis=1, keepdims=True), 1e-9)


def _fit_linear_svm(
    features: np.ndarray, is_positive: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit an SVM with class-balanced squared hinge loss; return weights and bias calibrated to log-odds."""
    signs = np.where(is_positive, 1.0, -1.0)
    sample_weights = 0.5 / np.where(
        is_positive, is_positive.sum(), (~is_positive).sum()
    )

    def decision_function(params: np.ndarray) -> np.ndarray:
        return features @ params[:-1].astype(np.float32) + params[-1]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(0, 1 - signs * decision_function(params))
        margin_gradient = -2 * sample_weights * signs * slack
        gradient = np.append(
            margin_gradient.astype(np.float32) @ features, margin_gradient.sum()
        )
        return (
            sample_weights @ slack**2 + l2_penalty * params @ params,
            gradient + 2 * l2_penalty * params,
        )

    params = minimize(loss_and_gradient, np.zeros(NUM_FEATURES + 1))
    scaled_weights = sample_weights * len(sample_weights)
    slope, intercept = calibrate(
        decision_function(params),
        scaled_weights * is_positive,
        scaled_weights * ~is_positive,
    )
    return np.append(slope * params[:-1], slope * params[-1] + intercept)
