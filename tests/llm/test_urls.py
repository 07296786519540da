"""Test listed and mined URL rules. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from lapledger.llm.queries import LISTED_URL_RULES
from lapledger.llm.urls import classify_urls, mine_rules
from tests.compare import rows
from tests.llm.corpora import with_conflicting_columns

LABELLED_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(rng, count):
    """Yield (url, blocked) pairs where only host `games` with path `win` is blocked, with 5% label noise."""
    for i in range(count):
        host = rng.choice(["games", "news", "shop", "wiki"])
        topic = rng.choice(["win", "read", "help", "ask"])
        yield f"https://{host}.test/{topic}/{i}", (
            (host, topic) == ("games", "win")
        ) != (rng.random() < 0.05)


@pytest.fixture(scope="module")
def training():
    return list(generate_labelled_urls(random.Random(1), 1200))


@pytest.fixture(scope="module")
def mined(spark, training):
    noise = [*[training[0]] * 600, (None, True), ("https://games.test/win/x", None)]
    return mine_rules(
        with_conflicting_columns(
            spark.createDataFrame(training + noise, LABELLED_SCHEMA),
            "tokens",
            "verdict",
        )
    )


def test_rule_support_and_confidence_match_brute_force(mined, training):
    counts = Counter()
    for url, blocked in training:
        _, host, suffix, topic = re.findall("[a-z]+", url)
        tokens = sorted([f"host:{host}", f"host:{suffix}", f"path:{topic}"])
        counts.update(
            (itemset, "block" if blocked else "allow")
            for n in (1, 2, 3)
            for itemset in combinations(tokens, n)
        )
    confidences = {
        rule: count / (counts[rule[0], "block"] + counts[rule[0], "allow"])
        for rule, count in counts.items()
    }
    strong_rules = {
        rule: confidence
        for rule, confidence in confidences.items()
        if confidence >= 0.7 and counts[rule] >= 20
    }
    expected = [
        (list(tokens), verdict, confidence, counts[tokens, verdict])
        for (tokens, verdict), confidence in strong_rules.items()
        if all(
            confidence > strong_rules.get((subset, verdict), 0)
            for subset in combinations(tokens, len(tokens) - 1)
        )
    ]
    assert rows(mined.drop("anchor")) == sorted(expected)


def test_blocks_only_injected_pattern_in_unseen_urls(spark, mined):
    pages_df = spark.createDataFrame(
        generate_labelled_urls(random.Random(2), 300), LABELLED_SCHEMA
    )
    verdicts = rows(classify_urls(pages_df, mined), "url", "verdict")
    assert all(
        (verdict == "block") == ("games.test/win" in url) for url, verdict in verdicts
    )


def test_longest_listed_rule_takes_precedence_over_mined_rules(spark, mined):
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net/", "a.net", "/", "net/", "block"),
        ("http://a.net/", "a.net", "/", "net/", "block"),
        ("http://a.net:80/?u=x://b.org/fr/", "a.net:80", "/", None, "allow"),
        ("http://games.org/fr/win", "games.org", "/fr/win", "org/fr/", "allow"),
        (
            "http://games.org/win/" + "a/" * 50_000,
            "games.org",
            "/win/" + "a/" * 50_000,
            None,
            "block",
        ),
        ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        (
            "http://É.Example.NET/en/A\nB#/de/",
            "É.example.net",
            "/en/A\nB",
            "example.net/en/",
            "allow",
        ),
        ("x://example.com/de/?a", "example.com", "/de/", "example.com/de/", "block"),
    ]
    pages_df = spark.createDataFrame([case[:1] for case in cases], "url string")
    verdicts_df = classify_urls(
        with_conflicting_columns(
            pages_df, "tokens", "best", "host", "verdict", "_route"
        ),
        mined,
        LISTED_URL_RULES,
    )
    assert rows(verdicts_df, "url", "host", "path", "rule", "verdict") == cases
    assert set(rows(verdicts_df, "tokens", "best", "`a.b`", "_route")) == {
        ("mine",) * 4
    }


def test_long_common_path_avoids_combinatorial_explosion(spark):
    path = "/".join(first + second for first in "abcdef" for second in "ghijklm")
    labelled_df = spark.createDataFrame(
        [(f"http://a.test/{path}/{i}", True) for i in range(30)], LABELLED_SCHEMA
    )
    assert (
        rows(mine_rules(labelled_df).selectExpr("size(tokens)", "verdict"))
        == [(1, "block")] * 44
    )


def test_common_tokens_in_long_urls_lower_rule_confidence(spark):
    long_urls = [
        (f"http://a.test/{'/'.join('bcdefghijklmn')}/{i}", True) for i in range(30)
    ]
    short_urls = [(f"http://a.test/{i}", False) for i in range(90)]
    rules_df = mine_rules(
        spark.createDataFrame(long_urls + short_urls, LABELLED_SCHEMA)
    ).where("verdict = 'allow'")
    assert rows(rules_df, "tokens", "confidence", "support") == [
        (["host:a"], 0.75, 90),
        (["host:test"], 0.75, 90),
    ]


def reference_rules(labelled_urls):
    counts = Counter()
    for (url_prefix, blocked), frequency in Counter(
        (url.rpartition("/")[0], blocked) for url, blocked in labelled_urls
    ).items():
        _, host, suffix, *path = re.findall("[a-z]+", url_prefix)
        tokens = sorted(
            {f"host:{host}", f"host:{suffix}", *(f"path:{word}" for word in path)}
        )
        for size in range(1, len(tokens) + 1):
            counts.update(
                {
                    (itemset, "block" if blocked else "allow"): frequency
                    for itemset in combinations(tokens, size)
                }
            )
    confidences = {
        rule: count / (counts[rule[0], "block"] + counts[rule[0], "allow"])
        for rule, count in counts.items()
    }
    strong_rules = {
        rule: confidence
        for rule, confidence in confidences.items()
        if confidence >= 0.7 and counts[rule] >= 20
    }
    return sorted(
        (list(tokens), verdict, confidence, counts[tokens, verdict])
        for (tokens, verdict), confidence in strong_rules.items()
        if all(
            confidence > strong_rules.get((subset, verdict), 0)
            for subset in combinations(tokens, len(tokens) - 1)
        )
    )


def test_mines_rule_combining_rarest_and_common_tokens_in_long_urls(spark):
    slug = "-".join("abcdefghijkl")
    url_specs = [
        ("games", f"win/{slug}", 30),
        ("news", f"win/{slug}", 30),
        ("games", slug, 60),
        ("games", "read", 90),
    ]
    labelled_urls = [
        (f"http://{host}.test/{path}/{i}", host == "games" and "win" in path)
        for host, path, count in url_specs
        for i in range(count)
    ]
    rules_df = mine_rules(
        pages_df := spark.createDataFrame(labelled_urls, LABELLED_SCHEMA)
    )
    assert (
        (["host:games", "path:win"], "block", 1, 30)
        in reference_rules(labelled_urls)
        == rows(rules_df.drop("anchor"))
    )
    assert set(rows(classify_urls(pages_df, rules_df), "blocked", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }


def test_rule_support_counts_both_short_and_long_urls(spark):
    rng = random.Random(3)
    paths = [
        "/".join(word for word in "bcdefgh" if rng.random() < 0.6) for _ in range(400)
    ]
    labelled_urls = [
        (f"http://a.test/{path}/{n}", ("b/c/d" in path) != (n % 9 == 0))
        for n, path in enumerate(paths)
    ]
    rules_df = mine_rules(
        spark.createDataFrame(labelled_urls, LABELLED_SCHEMA), max_tokens=6
    )
    assert rows(rules_df.drop("anchor")) == reference_rules(labelled_urls)


def test_empty_training_data_produces_no_rules(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    assert (rules_df := mine_rules(empty_df)).isEmpty() and classify_urls(
        empty_df, rules_df
    ).isEmpty()
    assert rows(
        classify_urls(spark.sql("SELECT 'http://a.test/' AS url"), rules_df), "verdict"
    ) == [("allow",)]
