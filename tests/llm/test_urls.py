"""Tests for URL rules and the fallback character n-gram models. All URLs are synthetic."""

import random

import numpy as np
import pytest

from brocante.llm import queries, urls
from brocante.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    match_rules,
)
from tests.builders import table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

EXAMPLES_SCHEMA = "url string, rejected boolean"
CASES = [
    (
        "http://Shop.Example.NET/en/1?x=/de/",
        "shop.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
    ("http://example.net", "example.net", "", None, None),
    ("http://cabinet/x#y", "cabinet", "/x", None, None),
    ("x://org/fr/a://b", "org", "/fr/a://b", "org/fr/", ALLOW),
    ("https://É.example.com:80/de/", "É.example.com:80", "/de/", None, None),
    ("https://a.com?b.net/", "a.com", "", None, None),
    ("example.net/en/", "", "", None, None),
    (None, "", "", None, None),
]


def pages(spark, page_urls):
    return with_conflicting_columns(
        table(spark, "page_id bigint, url string", enumerate(page_urls))
    )


def generate_url(seed, rejected):
    rng = random.Random(seed)
    parts = (
        ["win", "cash", "bet", "777", "xx"]
        if rejected
        else ["lib", "news", "uni", "wiki", "art"]
    )
    return f"https://{''.join(rng.choices(parts, k=4))}.test/{rng.randrange(1000)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_url(n, n % 4 == 0), n % 4 == 0) for n in range(800)]
    return fit_url_model(
        table(spark, EXAMPLES_SCHEMA, [*rows, (None, True), ("x", None)]),
        min_share=1e-3,
    )


def test_longest_matching_rule_takes_precedence(spark):
    result_df = match_rules(
        pages(spark, [case[0] for case in CASES]), queries.URL_RULES
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == CASES


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [Rule(ALLOW, "a.b", "/"), Rule(BLOCK, "b", "/cd")]
    assert match_rules(pages(spark, ["http://a.b/cd"]), rules).first().verdict == BLOCK


def test_model_classifies_unseen_urls_when_no_rule_matches(spark, model):
    page_urls = [generate_url(5000 + n, n % 2 == 1) for n in range(100)] + [
        "https://cashbet.good/"
    ]
    predictions = sorted(
        classify_urls(pages(spark, page_urls), [Rule(ALLOW, "good")], model).collect()
    )
    assert [row.verdict for row in predictions] == [ALLOW, BLOCK] * 50 + [ALLOW]
    assert model.slope > 1


@pytest.mark.parametrize("history", [b"https://win", b"never seen", b"s.test/12"])
def test_probabilities_sum_to_one_for_any_context(model, history):
    contexts = [
        int.from_bytes(b"\x01" + history[::-1][:length], "big") for length in range(6)
    ]
    for class_model in (model.accepted, model.rejected):
        probabilities = class_model.chances(
            [np.full(256, context) for context in contexts], np.arange(256)
        )
        assert probabilities.min() > 0 and probabilities.sum() == pytest.approx(
            1, abs=1e-12
        )


def test_log_ratio_is_length_normalized_and_edge_case_urls_are_classified(spark, model):
    page_urls = ["cash" * 100, "cash" * 300_000, None, "", ""]
    predictions = sorted(classify_urls(pages(spark, page_urls), [], model).collect())
    assert predictions[0].log_ratio == pytest.approx(predictions[1].log_ratio, rel=0.05)
    assert predictions[2][1:] == predictions[3][1:] == predictions[4][1:]
    assert {row.verdict for row in predictions} <= {ALLOW, BLOCK}


def test_empty_training_set_allows_all_urls(spark):
    empty_model = fit_url_model(urls.build_weak_labels(pages(spark, []), []))
    assert classify_urls(pages(spark, []), [], empty_model).isEmpty()
    assert classify_urls(pages(spark, ["http://a.b/"]), [], empty_model).first()[
        -3:
    ] == (ALLOW, 0.0, 0.5)


def test_job_blocks_spam_hosts_without_matching_rule(spark, medium_dir):
    for row in queries.url_verdicts(spark, medium_dir).filter("rule IS NULL").collect():
        words = set(row.host.replace("-", ".").split("."))
        assert (row.verdict == BLOCK) == bool(words & set(urls.SPAM_WORDS))
