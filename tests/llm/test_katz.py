"""Tests for Katz backoff against a dict-based reference that explicitly sums each context's probabilities."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest

from brocante.llm import katz, queries, trigrams
from brocante.llm.trigrams import Discounts
from brocante.sources.tables import read_table
from tests.llm.corpus import documents, get_physical_plan, generate_text, words_of


def extract_trigrams(text):
    tokens = ["<s>", "<s>", *words_of(text), "</s>"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def build_reference_model(texts):
    """Return an n-gram probability function and the word counts for each context."""
    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for text in texts for ngram in extract_trigrams(text)):
        for start in range(3):
            counts_by_context[ngram[start:2]][ngram[2]] += 1
    counts_of_counts = defaultdict(Counter)
    for context, word_counts in counts_by_context.items():
        counts_of_counts[len(context)].update(word_counts.values())

    def discount_count(count, n):
        cutoff_ratio = 6 * n[6] / n[1] if n[1] else 1
        discount = ((count + 1) * n[count + 1] / (count * n[count]) - cutoff_ratio) / (
            1 - cutoff_ratio or 1
        )
        return (
            count
            if count > 5
            else (
                count * discount
                if cutoff_ratio < 1 and 0 < discount < 1
                else count - 0.5
            )
        )

    @cache
    def estimate_distribution(context):
        counts = counts_by_context.get(context, {})
        total = sum(counts.values()) + all(count > 5 for count in counts.values())
        seen_probs = {
            word: discount_count(count, counts_of_counts[len(context)]) / total
            for word, count in counts.items()
        }
        lower_order_mass = (
            sum(ngram_prob((*context[1:], word)) for word in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def ngram_prob(ngram):
        seen_probs, backoff_weight = estimate_distribution(ngram[:-1])
        return seen_probs.get(ngram[-1]) or backoff_weight * (
            ngram_prob(ngram[1:]) if ngram[1:] else 1
        )

    return ngram_prob, counts_by_context


def log_probability(ngram_prob, text):
    return sum(math.log10(ngram_prob(ngram)) for ngram in extract_trigrams(text))


TRAINING_TEXTS = [
    generate_text(n, n % 90, 400) + " of THE" * (n % 4) for n in range(300)
] + [None, "", "so so so " * 300]
HELD_OUT_TEXTS = [
    generate_text(n, 60, 900) + " of the so so w1 É" for n in range(500, 540)
] + [generate_text(1, 40_000, 900)]


def test_good_turing_discounts_match_worked_example():
    discounts = Discounts.good_turing(
        {1: 600, 2: 150, 3: 60, 4: 50, 5: 20, 6: 10}
    ).shares
    assert discounts == pytest.approx([1, 4 / 9, 5 / 9, 2.5 / 3, 4 / 9, 5 / 9, 1])


def count_partition_words(chunks):
    batches = trigrams.count_words(pa.record_batch({"text": texts}) for texts in chunks)
    rows = [row for batch in batches for row in pa.table(batch).to_pylist()]
    return [(row["key"], row["count"]) for row in rows if not row["is_context"]]


def test_task_emits_one_count_per_word_across_chunks():
    chunks = [[generate_text(n, 200, 50), ""] for n in range(10)]
    expected = Counter(
        word
        for texts in chunks
        for text in texts
        for _, _, word in extract_trigrams(text)
    )
    assert sorted(count for _, count in count_partition_words(chunks)) == sorted(
        expected.values()
    )


def test_task_flushes_full_word_buffer_without_losing_counts(monkeypatch):
    chunks = [[generate_text(n, 200, 500)] for n in range(10)]
    total_counts = count_partition_words(chunks)
    monkeypatch.setattr(trigrams, "_WORDS_HELD", 150)
    partial_counts = count_partition_words(chunks)
    assert len(partial_counts) > len(total_counts)
    assert sum(
        (Counter({key: count}) for key, count in partial_counts), Counter()
    ) == dict(total_counts)


@pytest.mark.parametrize(("min_shards", "listed_words"), [(1, 10**6), (90, 40)])
def test_scores_match_reference_model_regardless_of_sharding(
    spark, eager_salting, monkeypatch, tmp_path, min_shards, listed_words
):
    monkeypatch.setattr(katz, "SHARD_TOKENS", 20_000)
    katz.fit_katz(
        documents(spark, enumerate(TRAINING_TEXTS)),
        f"{tmp_path}/a model",
        min_shards,
        listed_words,
    )
    model = katz.KatzModel(spark, f"{tmp_path}/a model")
    assert (
        "Exchange" not in get_physical_plan(model.shards().groupBy("shard").count())
        and not spark.catalog.listTables()
    )
    texts = {
        i * 10**9 - 5: text for i, text in enumerate(TRAINING_TEXTS + HELD_OUT_TEXTS)
    }
    actual = katz.score_katz(documents(spark, texts.items()), model).collect()
    ngram_prob, _ = build_reference_model(TRAINING_TEXTS)
    assert {row.doc_id: row.n_tokens for row in actual} == {
        n: len(words_of(t)) + 1 for n, t in texts.items()
    }
    expected = {
        doc_id: log_probability(ngram_prob, text) for doc_id, text in texts.items()
    }
    assert {row.doc_id: row.score for row in actual} == pytest.approx(
        expected, rel=1e-10
    )
    assert model.common(3).isEmpty() == (min_shards == 1)


@pytest.mark.parametrize(
    "context", [(), (b"w1",), (b"so", b"so"), (b"the", b"of"), (b"new", b"w2")]
)
def test_context_probabilities_sum_to_one_including_unknown_word(context):
    ngram_prob, counts_by_context = build_reference_model(TRAINING_TEXTS)
    assert sum(
        ngram_prob((*context, word)) for word in [*counts_by_context[()], None]
    ) == pytest.approx(1, abs=1e-12)


def test_handles_empty_model_duplicate_rows_and_null_ids(spark):
    model = katz.fit_katz(documents(spark, []), min_shards=4)
    docs_df = documents(spark, [(1, "a b"), (1, "a b"), (None, "c")])
    assert katz.score_katz(docs_df, model).collect() == [(1, 6, 0.0)]
    assert katz.score_unigrams(docs_df, model).collect() == [(1, 0, 0.0)]
    assert katz.score_katz(documents(spark, []), model).isEmpty()


def test_job_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, small_dir
):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    ngram_prob, counts_by_context = build_reference_model(
        t for n, t in texts.items() if zlib.crc32(str(n).encode()) % 5 != 1
    )
    unigram_counts = counts_by_context[()]
    actual = queries.language_model_scores(spark, small_dir).collect()
    smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
    for row in actual:
        token_counts = [
            unigram_counts[word] for _, _, word in extract_trigrams(texts[row.doc_id])
        ]
        assert (row.n_known, row.train_tokens) == (
            sum(map(bool, token_counts)),
            unigram_counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts)
        )
        assert row.score == pytest.approx(
            log_probability(ngram_prob, texts[row.doc_id])
        )
    assert len(actual) == len(texts)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
