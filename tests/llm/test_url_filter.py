"""Tests for URL filtering. All URLs are synthetic."""

from collections import Counter
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from swaptally.llm import url_filter
from swaptally.llm.queries import URL_RULES, url_verdicts
from swaptally.llm.url_filter import (
    SMOOTHING,
    MarkovModel,
    classify_urls,
    train_classifier,
)
from tests.builders import create_df, values
from tests.llm.texts import collect_by_id, generate_random_text

PAGES_SCHEMA = "page_id long, url string"


def test_parses_host_and_path_and_matches_rules(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/#top": ("example.net", "/EN/", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "ftp://example.com/de/\nx": (
            "example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        "://org/fr/http://net/": ("org", "/fr/http://net/", "org/fr/", "allow"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://ÄB.internet/": ("Äb.internet", "/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://net/" + "x" * 100_000: ("net", "/" + "x" * 100_000, "net/", "block"),
    }
    pages_df = create_df(spark, enumerate(cases), PAGES_SCHEMA)
    untrained = train_classifier(create_df(spark, [], "url string, rejected boolean"))
    conflicting_columns = {
        name: F.lit("mine") for name in ("host", "rule", "verdict", "by", "log_ratio")
    }
    rows = collect_by_id(
        classify_urls(pages_df.withColumns(conflicting_columns), URL_RULES, untrained),
        "page_id",
    )
    assert [tuple(rows[page_id])[1:5] for page_id in range(len(cases))] == list(
        cases.values()
    )


def test_classifier_is_accurate_and_calibrated_on_held_out_urls(spark):
    rng = Random(1)
    spam_words = ["casino", "pills", "free", "bets", "win", "cheap"]

    def make_labelled_row(page_id):
        is_spam = page_id % 3 == 0
        domain = (
            "-".join(rng.sample(spam_words, 2))
            if is_spam
            else generate_random_text(page_id, 1)
        )
        is_mislabelled = rng.random() < 0.05
        return (
            page_id,
            f"https://{domain}.example/{rng.randrange(10**6)}",
            is_spam != is_mislabelled,
        )

    labelled_df = create_df(
        spark, map(make_labelled_row, range(4000)), f"{PAGES_SCHEMA}, rejected boolean"
    )
    classifier = train_classifier(labelled_df.where("page_id < 3000"), max_ngrams=2000)
    predictions = classify_urls(
        labelled_df.where("page_id >= 3000"), [], classifier, 0.5
    ).collect()
    assert (
        np.mean(
            [(row.verdict == "block") == (row.page_id % 3 == 0) for row in predictions]
        )
        > 0.98
    )
    spam_probabilities = [
        row.block_probability for row in predictions if row.page_id % 3 == 0
    ]
    assert np.mean(spam_probabilities) == pytest.approx(0.95, abs=0.04)


def test_log_likelihood_matches_interpolated_ngram_reference():
    def extract_ngrams(url):
        padded = "^" * 5 + url + "$"
        return [
            [padded[i - n : i + 1] for n in range(6)] for i in range(5, len(padded))
        ]

    training_urls = ["abab/c", "abc", "", "b/ab"]
    counts = Counter(
        ngram
        for url in training_urls
        for ngrams in extract_ngrams(url)
        for ngram in ngrams
    )
    expected = 0
    for ngrams in extract_ngrams("ab/abx"):
        probability = 1 / 257
        for ngram in ngrams:
            context_count = sum(
                count for other, count in counts.items() if other[:-1] == ngram[:-1]
            )
            probability = (counts[ngram] + SMOOTHING * probability) / (
                context_count + SMOOTHING
            )
        expected += log(probability) / 7

    keys = np.concatenate(
        list(url_filter._ngrams(url_filter._encode_urls(pa.array(training_urls))))
    )
    model = MarkovModel(*np.unique(keys, return_counts=True))
    assert model.mean_log_likelihood(pa.array(["AB/abx"])) == pytest.approx(expected)


def test_sample_model_agrees_with_rule_based_training_labels(spark, large_dir):
    rows = url_verdicts(spark, large_dir).collect()
    matched_rows = [row for row in rows if row.rule]
    assert {row.verdict for row in rows if not row.rule} == {"allow", "block"}
    agreements = [
        (row.block_probability > 0.5) == (row.verdict == "block")
        for row in matched_rows
    ]
    assert np.mean(agreements) > 0.9


def test_blocks_only_by_rule_on_single_class_duplicate_and_empty_input(spark):
    rows = [(None, "http://a.net/")] * 30 + [(1, "http://a.nett/")]
    verdicts = values(
        classify_urls(create_df(spark, rows, PAGES_SCHEMA), URL_RULES), "verdict"
    )
    assert verdicts == [("allow",), *[("block",)] * 30]
    assert classify_urls(create_df(spark, [], PAGES_SCHEMA), URL_RULES).isEmpty()
