"""Rule-based URL filtering, falling back to the likelihood ratio of two character language models.

One Markov model is trained on accepted URLs and one on rejected URLs. A URL's score is the difference
of their per-character log-likelihoods, calibrated to a probability on held-out examples.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brocante.llm.arrays import (
    IntHashTable,
    sizes_to_row_indices,
    concat_ranges,
    sizes_to_offsets,
)
from brocante.llm.batches import Columns, map_texts, apply_text_udf
from brocante.llm.fitting import calibrate, sigmoid
from brocante.llm.words import encode_utf8
from brocante.scratch import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"

# Seed keywords for `build_weak_labels` that indicate gambling, pharmacy, adult and advertising hosts.
SPAM_WORDS = (
    *("casino", "poker", "bet", "bets", "betting", "slots", "lottery"),
    *("pills", "viagra", "cialis", "adult", "porn", "xxx", "escort"),
    *("ads", "adserver", "tracker", "spam", "warez"),
)

# Pseudo-count given to the prediction of the next shorter context.
SMOOTHING = 4.0
CALIBRATION_FOLDS = 5

# Sentinel bytes that never occur in UTF-8.
_START, _END = b"\xfe", b"\xff"
_EMPTY_CONTEXT = 1


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MarkovModel:
    """A variable-order byte model with contexts of up to ``order`` bytes and rare counts pruned.

    Each context is interpolated with the next shorter one. The shorter context is weighted by
    `SMOOTHING` plus the pruned counts, so that probabilities sum to one.
    """

    order: int
    counts: IntHashTable
    totals: IntHashTable
    spare: IntHashTable

    @classmethod
    def of(cls, order: int, table: pa.Table) -> MarkovModel:
        keys = table["key"].to_numpy()
        counts = table["count"].to_numpy()
        contexts = -keys[keys < 0]
        totals = counts[keys < 0]
        ngrams, counts = keys[keys > 0], counts[keys > 0]
        prefixes, prefix_ids = np.unique(ngrams >> 8, return_inverse=True)
        pruned_counts = (
            totals
            - IntHashTable(prefixes, np.bincount(prefix_ids, counts), 0)[contexts]
        )
        return cls(
            order,
            IntHashTable(ngrams, counts, 0),
            IntHashTable(contexts, totals, 0),
            IntHashTable(contexts, pruned_counts, 0),
        )

    def chances(
        self, contexts: Sequence[np.ndarray], next_bytes: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each next byte, given its contexts from shortest to longest."""
        probs = np.full(len(next_bytes), 1 / 256)
        for context in contexts:
            ngram_counts = self.counts[context << 8 | next_bytes]
            probs = ngram_counts + (SMOOTHING + self.spare[context]) * probs
            probs /= self.totals[context] + SMOOTHING
        return probs


@dataclass(frozen=True)
class UrlModel:
    """Two language models and a linear calibration from their log-likelihood ratio to rejection log-odds."""

    accepted: MarkovModel
    rejected: MarkovModel
    slope: float = 1.0
    intercept: float = 0.0

    def evidence(self, url_col: str = "url") -> Column:
        """Score a URL column, returning a (``log_ratio``, ``block_probability``) struct."""
        return apply_text_udf(
            self._weigh, "log_ratio double, block_probability double", url_col
        )

    def _weigh(self, urls: pa.Array) -> Columns:
        sizes, contexts, next_bytes = _extract_transitions(urls, self.accepted.order)
        likelihood_ratios = self.rejected.chances(
            contexts, next_bytes
        ) / self.accepted.chances(contexts, next_bytes)
        log_ratio = (
            np.add.reduceat(np.log(likelihood_ratios), sizes_to_offsets(sizes)) / sizes
        )
        return {
            "log_ratio": log_ratio,
            "block_probability": sigmoid(self.slope * log_ratio + self.intercept),
        }


def match_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host``, ``path``, longest matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with ASCII letters lowercased, and
    the path from there to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    Block rules win ties on length. If no rule matches, rule and verdict are null.
    """
    host, path = (
        F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))

    def build_match_expr(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        is_match = host_matches & F.col("path").startswith(rule.path)
        return F.when(is_match, F.array(F.lit(rule.name), F.lit(rule.verdict)))

    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    best_match = F.coalesce(
        *map(build_match_expr, ranked_rules), F.lit(None).cast("array<string>")
    )
    return parsed_urls.fillna("", ["host", "path"]).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def build_weak_labels(
    pages: DataFrame, rules: Sequence[Rule], spam_words: Collection[str] = SPAM_WORDS
) -> DataFrame:
    """Build weak labels for unlabeled URLs: ``rejected`` if blocked by a rule or the host has a spam word."""
    host_words = F.split("host", "[^a-z]+")
    is_spam = F.exists(host_words, lambda word: word.isin(*spam_words))
    rejected = is_spam | F.col("verdict").eqNullSafe(BLOCK)
    return match_rules(pages, rules).select("url", rejected.alias("rejected"))


def fit_url_model(
    examples: DataFrame, order: int = 5, min_share: float = 1e-5
) -> UrlModel:
    """Fit the model on all (``url``, ``rejected``) rows without nulls.

    A context or continuation is kept if it accounts for at least ``min_share`` of its class's characters.
    This adapts the order to the data, and limits the entries of each length to 1 / ``min_share``.
    A fifth of the URLs are held out to calibrate the ratio, using models fitted on the rest. If the
    holdout lacks either class, the log ratio is used directly as the log-odds.
    """
    if not 0 <= order <= 5:
        raise ValueError("order must be between 0 and 5")
    examples = examples.select(F.col("url").alias("text"), "rejected").dropna()
    examples = examples.withColumn(
        "calibrates", F.xxhash64("text") % CALIBRATION_FOLDS == 0
    )
    group_cols = ["calibrates", "rejected"]
    schema = "calibrates boolean, rejected boolean, key bigint, count bigint"
    partial_counts = map_texts(
        examples, partial(_count_transitions, order), schema, *group_cols
    )
    counts = materialize_to_parquet(
        partial_counts.groupBy(*group_cols, "key").agg(F.sum("count").alias("count"))
    )
    calibration_model = _build_pruned_model(
        counts.filter(~F.col("calibrates")), order, min_share
    )
    model = _build_pruned_model(counts, order, min_share)
    # The per-character ratio is bounded, so the histogram's size is bounded too.
    histogram = (
        examples.filter("calibrates")
        .select(
            F.round(calibration_model.evidence("text").log_ratio, 3).alias("ratio"),
            "rejected",
        )
        .groupBy("ratio")
        .agg(F.count_if("rejected"), F.count_if(~F.col("rejected")))
    )
    ratios, rejected, accepted = np.array(sorted(histogram.collect())).reshape(-1, 3).T
    if not (rejected.any() and accepted.any()):
        return model
    slope, intercept = calibrate(ratios, rejected, accepted)
    return replace(model, slope=slope, intercept=intercept)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    max_probability: float = 0.5,
) -> DataFrame:
    """Apply `match_rules` and add the model's ``log_ratio`` and ``block_probability`` to every row.

    If no rule matches, the URL is blocked when that probability exceeds ``max_probability``.
    Null URLs are treated as empty. Duplicate rows are preserved, other columns are
    ignored, and no shuffle is needed.
    """
    model_verdict = F.when(
        F.col("evidence.block_probability") > max_probability, BLOCK
    ).otherwise(ALLOW)
    return (
        match_rules(pages, rules)
        .withColumn("evidence", model.evidence())
        .withColumn("verdict", F.coalesce("verdict", model_verdict))
        .select("page_id", "host", "path", "rule", "verdict", "evidence.*")
    )


def _build_pruned_model(counts: DataFrame, order: int, min_share: float) -> UrlModel:
    counts = counts.groupBy("rejected", "key").agg(F.sum("count").alias("count"))
    totals = (
        counts.filter(F.col("key") == -_EMPTY_CONTEXT)
        .drop("key")
        .toDF("rejected", "total")
    )
    counts_with_totals = counts.join(F.broadcast(totals), "rejected")
    frequent_counts = counts_with_totals.filter(
        F.col("count") >= min_share * F.col("total")
    ).toArrow()
    class_tables = [
        frequent_counts.filter(pc.field("rejected") == label) for label in (False, True)
    ]
    return UrlModel(*[MarkovModel.of(order, table) for table in class_tables])


def _extract_transitions(
    urls: pa.Array, order: int
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return the transition count per URL (including the end marker), and each transition's contexts and byte.

    A context is encoded as a base-256 integer: a leading 1 followed by its bytes, most recent first.
    """
    sizes = pc.binary_length(urls).to_numpy() + 1
    joined = b"".join(_START * order + url + _END for url in encode_utf8(urls)).lower()
    data = np.frombuffer(joined, np.uint8)
    positions = concat_ranges(sizes_to_offsets(sizes + order) + order, sizes)
    contexts = [np.full(len(positions), _EMPTY_CONTEXT)]
    for lag in range(1, order + 1):
        contexts.append(contexts[-1] << 8 | data[positions - lag])
    return sizes, contexts, data[positions]


def _count_transitions(
    order: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield continuation and context counts, using negated keys for contexts."""
    for chunk in chunks:
        sizes, contexts, next_bytes = _extract_transitions(chunk["text"], order)
        is_holdout, rejected = (
            np.array(chunk[name]) for name in ("calibrates", "rejected")
        )
        group_ids = (2 * is_holdout + rejected)[sizes_to_row_indices(sizes)]
        for context in contexts:
            for keys in (-context, context << 8 | next_bytes):
                packed_keys, counts = np.unique(
                    keys << 2 | group_ids, return_counts=True
                )
                group_flags = {
                    "calibrates": packed_keys & 2 > 0,
                    "rejected": packed_keys & 1 > 0,
                }
                yield group_flags | {"key": packed_keys >> 2, "count": counts}
