"""Document quality scoring based on length and repetition counts and on similarity to a trusted corpus.

Similarity is the log-likelihood ratio of two multinomials over hashed n-grams, as in Xie et al., "Data Selection for
Language Models via Importance Resampling" (2023). Here it is normalized by length and compared with a threshold,
so filtering is deterministic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, xxhash64

from lapledger.llm.arrays import (
    PUNCTUATION,
    WHITESPACE,
    Lists,
    build_byte_classes,
    extend_hashes,
    factorize,
    split_words,
)
from lapledger.llm.columns import (
    configure_workers,
    iter_text_slices,
    sanitize_text,
    with_text_columns,
)

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
# True for the first byte of every non-whitespace character.
IS_WORD_CHAR_START = ~np.isin(np.arange(256), [*WHITESPACE, *range(0x80, 0xC0)])
LINE_BYTE_CLASSES = build_byte_classes(b"\n")
TOKEN_BYTE_CLASSES = build_byte_classes(WHITESPACE, apart=PUNCTUATION)
DEFAULT_MIN_LOG_RATIO = math.log(0.5)
QUALITY_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


@dataclass(frozen=True)
class QualityModel:
    """The log probability ratio of each hash bucket between the trusted corpus and the raw corpus."""

    log_ratios: np.ndarray

    def measure(self, texts: pa.Array) -> list[np.ndarray]:
        """Compute the `QUALITY_METRICS_SCHEMA` columns for a batch of texts."""
        ngrams_by_order = hash_ngrams(texts, len(self.log_ratios))
        totals = sum(
            ngrams.holding(self.log_ratios.take(ngrams.values)).sums(np.float64)
            for ngrams in ngrams_by_order
        )
        return [
            *compute_text_stats(texts),
            totals / np.maximum(sum(ngrams.lengths for ngrams in ngrams_by_order), 1),
        ]


def hash_ngrams(texts: pa.Array, n_buckets: int) -> list[Lists]:
    """Return the hash buckets of each text's unigrams and bigrams. A run of punctuation counts as a token."""
    unigrams = split_words(Lists.of_bytes(texts), TOKEN_BYTE_CLASSES).hashes()
    bigrams = unigrams.holding(
        extend_hashes(unigrams.values, np.roll(unigrams.values, -1))
    ).where(unigrams.begins_window(2))
    return [
        ngrams.holding((ngrams.values % np.uint64(n_buckets)).view(np.int64))
        for ngrams in (unigrams, bigrams)
    ]


def compute_text_stats(texts: pa.Array) -> list[np.ndarray]:
    """Return exact counts of words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    data = Lists.of_bytes(texts)
    words, vocabulary = split_words(data)
    lines, distinct_lines = split_words(data, LINE_BYTE_CLASSES)
    is_blank = pc.ascii_is_space(distinct_lines.view(pa.large_string())).to_numpy(
        zero_copy_only=False
    )
    lines = lines.where(~is_blank[lines.values])
    distinct_line_text_indices = np.unique(
        lines.values.astype(np.int64) * len(texts) + lines.owners
    ) % len(texts)
    return [
        words.lengths,
        data.holding(IS_WORD_CHAR_START.take(data.values)).sums(),
        data.where(IS_SYMBOL.take(data.values)).lengths,
        lines.lengths - np.bincount(distinct_line_text_indices, minlength=len(texts)),
        words.holding(_in_repeated_window(words, len(vocabulary), width=3)).sums(),
    ]


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    text_col: str = "text",
    key_col: str = "doc_id",
    n_buckets: int = 1 << 16,
    max_trusted: int = 100_000,
    prior: float = 2.0,
) -> QualityModel:
    """Fit a model in one pass, counting n-grams in all documents and in those whose integer `key_col` is in `trusted`.

    The target distribution is fitted on at most `max_trusted` keys, which are sampled by hash and broadcast. Each task
    emits one array of counts, and `n_buckets` bounds the model size. The target is smoothed towards the raw corpus
    with `prior` pseudo-counts per bucket, so a bucket only gains weight when there is enough trusted text to show a
    difference. With no trusted text, all weights are 0.
    """
    trusted_keys_df = (
        trusted.select(col(key_col).cast("long").alias("key")).dropna().distinct()
    )
    sample_df = (
        trusted_keys_df.orderBy(xxhash64("key"))
        .limit(max_trusted)
        .withColumn("is_trusted", lit(True))
    )
    texts_df = documents.select(
        col(key_col).cast("long").alias("key"), sanitize_text(text_col).alias("text")
    )
    flagged_df = texts_df.join(broadcast(sample_df), "key", "left").select(
        "text", isnotnull("is_trusted").alias("is_trusted")
    )

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, n_buckets), np.int64)
        for batch in batches:
            for is_trusted, class_counts in zip((False, True), counts):
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["is_trusted"], is_trusted))
                ):
                    class_counts += sum(
                        np.bincount(ngrams.values, minlength=n_buckets)
                        for ngrams in hash_ngrams(texts, n_buckets)
                    )
        nonzero_buckets = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {
                "bucket": nonzero_buckets,
                "raw": counts.sum(axis=0)[nonzero_buckets],
                "target": counts[1, nonzero_buckets],
            }
        )

    configure_workers(documents.sparkSession)
    partial_counts_df = flagged_df.mapInArrow(
        count_buckets, "bucket long, raw long, target long"
    )
    totals = (
        partial_counts_df.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw_counts, target_counts = (
        np.bincount(totals["bucket"].to_numpy(), totals[name], n_buckets)
        for name in ("raw", "target")
    )
    if not target_counts.any():
        return QualityModel(np.zeros(n_buckets))
    raw_probs = raw_counts / raw_counts.sum()
    ratios = (target_counts + prior) / (raw_probs * target_counts.sum() + prior)
    return QualityModel(np.log(ratios / (raw_probs @ ratios)))


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_log_ratio: float = DEFAULT_MIN_LOG_RATIO,
) -> DataFrame:
    """Add quality metrics for each full text, plus the `base_failed` and `kept` flags.

    Words are delimited by ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words in any trigram that occurs more than once. `log_ratio` is in nats per n-gram, and is
    near 0 when a text is equally likely under the trusted and raw corpus models. A document is kept if `base_failed`
    is false and `log_ratio` is at least `min_log_ratio`.

    Null or empty text scores 0 on all metrics and fails the minimum word count. All rows are returned, and columns
    with the same names are overwritten.
    """
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        with_text_columns(documents, text_col, model.measure, QUALITY_METRICS_SCHEMA)
        .withColumn("base_failed", (col("n_words") < min_words) | too_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio))
    )


def _in_repeated_window(words: Lists, vocabulary_size: int, width: int) -> np.ndarray:
    """Return a mask of the words covered by a `width`-word n-gram that repeats within the same text."""
    starts = np.flatnonzero(words.begins_window(width))
    window_ids = words.owners[starts]
    for offset in range(width):
        window_ids, _ = factorize(
            window_ids * vocabulary_size + words.values[starts + offset]
        )
        is_repeated = np.bincount(window_ids)[window_ids] > 1
        starts = starts[is_repeated]
        window_ids = window_ids[is_repeated]
    is_covered = np.zeros(len(words.values), bool)
    for offset in range(width):
        is_covered[starts + offset] = True
    return is_covered
