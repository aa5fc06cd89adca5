"""Tests for benchmark decontamination. All questions and paraphrases are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brocante.llm import latent, queries
from brocante.llm.decontamination import (
    longest_common_subsequence,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from brocante.llm.words import Words
from brocante.sources.tables import read_table
from tests.builders import table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    perturb_text,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = (
    "A copper kettle holds three litres and leaks a quarter litre every hour, "
    "so how many hours pass until it is empty?"
)
PARAPHRASED_QUESTION = "One copper pot holds three litres, leaking a quarter litre each hour. How many hours till dry?"


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=40)
)
def test_lcs_matches_dynamic_programming_reference(pattern, words):
    row, lengths = [0] * (len(pattern) + 1), [0]
    for word in words:
        prev_row, row = row, [0]
        for i, pattern_word in enumerate(pattern):
            row.append(
                prev_row[i] + 1
                if word == pattern_word
                else max(row[-1], prev_row[i + 1])
            )
        lengths.append(row[-1])
    assert longest_common_subsequence(pattern, words) == (
        row[-1],
        lengths.index(row[-1]),
    )


def test_randomized_svd_finds_leading_singular_vectors(spark):
    corpus_texts = [generate_text(n, 64, 60) for n in range(300)]
    query_texts = [generate_text(n, 32, 60) for n in range(900, 920)]

    def build_passages(texts):
        words = Words.of_letters(pa.array(texts))
        return latent.Passages.of(words.hashes(), words.counts, 32, 32)

    corpus_df = documents(spark, enumerate(corpus_texts))
    space = latent.fit_latent_space(
        corpus_df,
        latent.compute_passage_idf(corpus_df),
        build_passages(query_texts),
        6,
        3,
    )
    full_space = latent.LatentSpace(
        space.idf, space.row_of, np.eye(len(space.basis), dtype="f4")[:, :-1]
    )
    matrix = np.vstack(
        [
            full_space.project(build_passages(corpus_texts)) / 600**0.5,
            full_space.project(build_passages(query_texts)) / 20**0.5,
        ]
    )
    singular_values = np.linalg.svd(matrix, compute_uv=False)[:6]
    assert np.linalg.norm(matrix @ space.basis[:-1], axis=0) == pytest.approx(
        singular_values, rel=0.01
    )


@pytest.mark.parametrize("part_bytes", [10**6, 25_000])
def test_flags_exact_and_fuzzy_matches_but_not_clean_documents(spark, part_bytes):
    items = [
        (n, generate_text(1000 + n, 18 + n % 40 + 200 * (n == 4))) for n in range(200)
    ]
    injected_items = {
        n: perturb_text(items[n][1], n, 0.1 * (n % 2)).upper() for n in range(60)
    }
    texts = [
        (
            n,
            f"{generate_text(n, n % 50)} {injected_items.get(n, '')}, {generate_text(-n - 1, 90)}",
        )
        for n in range(300)
    ]
    corpus_df = documents(spark, texts)
    benchmark_df = table(spark, ITEM_SCHEMA, items)
    leaks_df = find_leaks(corpus_df, benchmark_df, part_bytes=part_bytes)
    flagged = {
        row.doc_id: row
        for row in flag_contaminated(corpus_df, leaks_df).collect()
        if row.contaminated
    }
    assert {doc_id: row.item_id for doc_id, row in flagged.items()} == {
        n: n for n in injected_items
    }
    assert (flagged[6].overlap, flagged[6].first_word, flagged[6].n_words) == (
        1.0,
        6,
        24,
    )


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    benchmark_df = table(
        spark, f"{ITEM_SCHEMA}, answer string", [(1, QUESTION, "Twelve hours")]
    )
    texts = [
        (1, f"{PARAPHRASED_QUESTION} That takes twelve hours."),
        (2, f"{PARAPHRASED_QUESTION} Nobody knows."),
        (3, "Twelve hours"),
    ]
    leaks_df = find_leaks(documents(spark, texts), benchmark_df)
    assert collect_sorted_rows(leaks_df.select("doc_id", "answer_found")) == [(1, True)]


def test_handles_edge_case_rows_and_item_leaked_in_most_documents(spark):
    items = [
        (2, QUESTION),
        (1, QUESTION),
        (1, QUESTION),
        (3, None),
        (4, ""),
        (5, "Yes it is"),
        (None, "x"),
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "Yes it is"),
        (3, "Yes it is"),
        (4, " ".join(sorted(QUESTION.split()))),
    ]
    contaminated_rows = [
        (n, f"{generate_text(n, 25)} {QUESTION}") for n in range(10, 60)
    ]
    contaminated_rows += [
        (5, f"{generate_text(5, 250_000)} {QUESTION}"),
        (None, QUESTION),
    ]
    corpus_df = documents(spark, clean_rows + contaminated_rows)
    leaks_df = find_leaks(
        corpus_df, with_conflicting_columns(table(spark, ITEM_SCHEMA, items))
    )
    flag_counts_df = (
        flag_contaminated(corpus_df, leaks_df)
        .groupBy("contaminated", "item_id")
        .count()
    )
    assert collect_sorted_rows(flag_counts_df) == [(False, None, 4), (True, 1, 52)]
    clean_df = drop_contaminated(corpus_df, leaks_df)
    assert (
        clean_df.columns == corpus_df.columns
        and collect_sorted_rows(clean_df.select("doc_id", "text")) == clean_rows
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, QUESTION)]), ([(1, QUESTION)], [])]
)
def test_empty_corpus_or_benchmark_has_no_leaks(spark, texts, items):
    assert find_leaks(
        documents(spark, texts), table(spark, ITEM_SCHEMA, items)
    ).isEmpty()


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        row.text.casefold()
        for row in read_table(spark, medium_dir, "benchmark").collect()
    ]
    texts = [
        (row.doc_id, row.text.casefold())
        for row in read_table(spark, medium_dir, "documents").collect()
    ]
    expected = {doc_id: any(item in text for item in items) for doc_id, text in texts}
    assert (
        dict(
            queries.benchmark_leaks(spark, medium_dir)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
