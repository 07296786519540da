"""Tests for language identification: code lengths against a reference coder, and edge-case predictions."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lapledger.llm.language import (
    ContextTree,
    extract_byte_ngrams,
    identify_languages,
    train_language_model,
)
from tests.compare import rows
from tests.llm.corpora import (
    documents,
    make_long_text,
    generate_prose,
    with_conflicting_columns,
)

SYLLABLES = {
    "north": "ba de ki lo mu na re si to vu",
    "south": "ach ein ge ung tz ö pf ba de",
}


def reference_code_length(training_data: bytes, ngram: bytes, order: int) -> float:
    """Compute the textbook PPM code length, backing off from the longest context and excluding bytes ruled out."""
    padded, bits, excluded = b" " * order + training_data, 0.0, set()
    for depth in range(order, -1, -1):
        context = ngram[order - depth : order]
        byte_counts = Counter(
            padded[i]
            for i in range(order, len(padded))
            if padded[i - depth : i] == context
        )
        if byte_counts:
            total = len(byte_counts) + sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            )
            if ngram[-1] in byte_counts:
                return bits + math.log2(total / byte_counts[ngram[-1]])
            bits, excluded = bits + math.log2(total / len(byte_counts)), excluded | set(
                byte_counts
            )
    return bits + math.log2(256 - len(excluded))


@pytest.mark.parametrize("order", [0, 2, 4])
def test_code_lengths_match_reference_and_probabilities_sum_to_one(order):
    training_text = "abra cadabra abracadabra a cab a bar"
    tree = ContextTree(
        *np.unique(
            extract_byte_ngrams(pa.array([training_text]), order).values,
            return_counts=True,
        ),
        order
    )
    ngrams = extract_byte_ngrams(
        pa.array(["Abracad, 42 zebra!", "é cab"]), order
    ).values
    assert bytes((ngrams & 0xFF).tolist()).decode() == "abracad zebra é cab"
    expected = [
        reference_code_length(training_text.encode(), ngram.to_bytes(order + 1), order)
        for ngram in ngrams.tolist()
    ]
    assert tree.code_lengths(ngrams) == pytest.approx(expected)
    for ngram in ngrams:
        assert np.exp2(
            -tree.code_lengths(ngram & ~0xFF | np.arange(256))
        ).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def labelled(spark):
    rng, labels = random.Random(1), [*SYLLABLES] * 30
    texts = [generate_prose(rng, 80, SYLLABLES[label]) for label in labels]
    return documents(
        spark, [*texts, None, "123", "qqq"], lang=[*labels, "north", "mute", None]
    )


def test_edge_case_rows_are_classified_or_undetermined(spark, labelled):
    model = train_language_model(
        with_conflicting_columns(labelled, "draw", "gram"), max_documents=20
    )
    assert list(model.trees) == ["north", "south"]
    texts = [
        None,
        "",
        "12 + 3 ½",
        "EINÖPF!! UNGTZ!!",
        "kilomu sito",
        "kilomu sito",
        "einöpf ungtz " * 99 + make_long_text(),
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, texts), "score"), model
    )
    _, predicted, scores = zip(
        *rows(predictions_df, "doc_id", "lang_pred", "score"), strict=True
    )
    assert predicted == ("und", "und", "und", "south", "north", "north", "north")
    assert (
        scores[:3] == (0, 0, 0)
        and scores[4] == scores[5]
        and all(0.99 < score <= 1 for score in scores[3:])
    )


def test_breaks_ties_alphabetically(spark):
    tied_df = documents(spark, ["same words"] * 2, lang=["b", "a"])
    assert (
        rows(
            identify_languages(tied_df, train_language_model(tied_df)),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )


def test_model_respects_max_grams(labelled):
    assert [
        len(tree.levels[-1].grams)
        for tree in train_language_model(labelled, max_grams=30).trees.values()
    ] == [10, 10]


def test_empty_training_set_predicts_undetermined(spark, labelled):
    model = train_language_model(labelled.limit(0))
    assert identify_languages(labelled.limit(0), model).isEmpty()
    assert rows(
        identify_languages(documents(spark, ["word"]), model), "lang_pred", "score"
    ) == [("und", 0)]
