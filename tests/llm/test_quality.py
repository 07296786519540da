"""Tests for text statistics against a pure-Python reference, and the learned quality ratio on synthetic spam."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm.quality import fit_quality_model, score_quality, compute_text_stats
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    generate_prose,
    with_conflicting_columns,
)

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeated_positions = {
        i + offset
        for i in range(len(words) - 2)
        if trigram_counts[*words[i : i + 3]] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "b\n", *"Aé🐌#\r\v\n\u00a0"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_text_stats_match_reference(texts):
    assert list(zip(*compute_text_stats(pa.array(texts)), strict=True)) == [
        reference_counts(text) for text in texts
    ]


def test_rejects_texts_unlike_trusted_set_regardless_of_length(spark):
    rng = random.Random(1)
    clean = [generate_prose(rng, rng.choice([60, 600])) for _ in range(160)]
    spam = [
        generate_prose(rng, rng.choice([60, 600])).upper().replace(" ", "!!! ")
        for _ in range(30)
    ]
    corpus_df = documents(spark, clean + spam)
    trusted_df = spark.createDataFrame(
        [(None,), (3,), (999,), *zip(range(80))], "doc_id long"
    )
    scored_df = score_quality(
        corpus_df, fit_quality_model(corpus_df, trusted_df, max_trusted=60)
    )
    assert [row[1:] for row in rows(scored_df, "doc_id", "base_failed", "kept")] == [
        (False, n < 160) for n in range(190)
    ]
    model = fit_quality_model(corpus_df.repartition(5), trusted_df, max_trusted=60)
    assert rows(score_quality(corpus_df.coalesce(1), model), "log_ratio") == rows(
        scored_df, "log_ratio"
    )


def test_applies_only_base_rules_when_trusted_set_is_empty(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        distinct_words[:49],
        distinct_words,
        distinct_words[:25] + ["x"] * 25,
        distinct_words[:25] + ["x"] * 26,
    ]
    texts = [*map(" ".join, boundary_cases), *EDGE_CASE_TEXTS, make_long_text()]
    corpus_df = with_conflicting_columns(
        documents(spark, texts), "kept", "n_words", "key", "is_trusted"
    )
    results = rows(
        score_quality(corpus_df, fit_quality_model(corpus_df, corpus_df.limit(0))),
        "doc_id",
        *COUNT_COLUMNS,
        "log_ratio",
        "kept",
    )
    assert [row[1:7] for row in results] == [
        (*reference_counts(text), 0) for text in texts
    ]
    assert [row[0] for row in results if row[7]] == [1, 2, len(texts) - 1]


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_or_all_null_corpus(spark, texts):
    corpus_df = documents(spark, texts, doc_id=texts)
    assert rows(
        score_quality(corpus_df, fit_quality_model(corpus_df, corpus_df)), "kept"
    ) == [(False,)] * len(texts)
