"""Language identification using prediction by partial matching (PPM): predict the language that compresses best.

Each language has a byte-level context tree with escape method C and full exclusion (Moffat, "Implementing the PPM
Data Compression Scheme", 1990). The statistics are frozen after training, so a text's code length is independent of
other texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, desc, lit, pmod, when, xxhash64

from lapledger.llm.arrays import LETTERS, Lists, factorize, find_sorted_indices
from lapledger.llm.columns import (
    configure_workers,
    iter_text_slices,
    sanitize_text,
    with_text_columns,
)
from lapledger.operators.ordering import top_k

UNDETERMINED = "und"
ALPHABET = 256
MAX_ORDER = 6
MAX_LANGUAGES = 1000
# Spark only pushes a per-group limit below the shuffle up to this size, so larger samples are split into buckets.
SAMPLING_BUCKET_SIZE = 1000
MAX_SAMPLE_HASH = 2**63 - 1
SPACE = ord(" ")
BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte in LETTERS or byte >= 0x80 else SPACE for byte in range(ALPHABET)],
    np.uint8,
)


@dataclass(frozen=True)
class ContextTreeLevel:
    """The nodes at one depth of a context tree. An n-gram is a context plus one byte, packed as a big-endian integer.

    Encoding a byte costs its n-gram's `symbol_bits` plus the context's `entry_bits`, the log of the context's total
    weight. When a context is reached through an escape, the excluded bytes are subtracted from that weight. These are
    exactly the bytes seen in the longer context, so the correction is precomputed in `escape_bits`.
    """

    contexts: np.ndarray
    entry_bits: np.ndarray
    escape_bits: np.ndarray
    grams: np.ndarray
    symbol_bits: np.ndarray


class ContextTree:
    """Frozen PPM statistics for one language, built from the counts of its n-grams of `order` + 1 bytes."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[ContextTreeLevel] = []
        parent_counts = parent_weights = None
        for depth in range(order + 1):
            level_grams, gram_indices = np.unique(
                _last_bytes(grams, depth + 1), return_inverse=True
            )
            level_counts = np.bincount(gram_indices, counts, len(level_grams))
            contexts, context_indices, escape_counts = np.unique(
                level_grams >> 8, return_inverse=True, return_counts=True
            )
            weights = (
                np.bincount(context_indices, level_counts, len(contexts))
                + escape_counts
            )
            if depth == 0:
                fallback_weights = np.maximum(ALPHABET - escape_counts, 1)
            else:
                parent_level = self.levels[-1]
                excluded_counts = parent_counts[
                    find_sorted_indices(
                        parent_level.grams, _last_bytes(level_grams, depth)
                    )
                ]
                parent_indices = find_sorted_indices(
                    parent_level.contexts, _last_bytes(contexts, depth - 1)
                )
                fallback_weights = parent_weights[parent_indices] - np.bincount(
                    context_indices, excluded_counts, len(contexts)
                )
            escape_bits = np.log2(fallback_weights) - np.log2(escape_counts)
            self.levels.append(
                ContextTreeLevel(
                    contexts,
                    np.log2(weights),
                    escape_bits,
                    level_grams,
                    -np.log2(level_counts),
                )
            )
            parent_counts = level_counts
            parent_weights = weights

    @property
    def byte_entropy(self) -> float:
        """The order-0 entropy in bits per byte. Contexts only improve on this for texts in the same language."""
        bits = self.levels[0].symbol_bits
        counts = np.exp2(-bits)
        return float(np.average(bits, weights=counts) + np.log2(counts.sum()))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the bits needed for each n-gram's last byte, backing off from the longest known context to a match."""
        bits = np.zeros(len(grams))
        context_found = np.zeros(len(grams), bool)
        pending = np.arange(len(grams))
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(grams[pending], depth + 1)
            context_indices = find_sorted_indices(level.contexts, suffixes >> 8)
            gram_indices = find_sorted_indices(level.grams, suffixes)
            has_context = context_indices >= 0
            level_bits = np.where(
                gram_indices >= 0,
                level.symbol_bits[gram_indices],
                level.escape_bits[context_indices],
            )
            bits[pending] += has_context * (
                level_bits + ~context_found[pending] * level.entry_bits[context_indices]
            )
            context_found[pending] |= has_context
            pending = pending[gram_indices < 0]
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one context tree per language."""

    order: int
    trees: dict[str, ContextTree]

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return, for each text, the language with the shortest code length, its posterior and its bits per byte."""
        if not self.trees:
            return [
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            ]
        grams = extract_byte_ngrams(texts, self.order)
        gram_indices, distinct_grams = factorize(grams.values)
        # Look up n-grams in ascending order for better cache locality.
        sort_order = np.argsort(distinct_grams)
        gram_bits = np.empty(len(distinct_grams))
        code_lengths = []
        for tree in self.trees.values():
            gram_bits[sort_order] = tree.code_lengths(distinct_grams[sort_order])
            code_lengths.append(
                grams.holding(gram_bits.take(gram_indices)).sums(np.float64)
            )
        min_lengths = np.min(code_lengths, axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return [
            np.where(
                has_letter,
                np.array(list(self.trees), object)[np.argmin(code_lengths, axis=0)],
                UNDETERMINED,
            ),
            has_letter / np.exp2(min_lengths - code_lengths).sum(axis=0),
            has_letter * min_lengths / np.maximum(grams.lengths, 1),
        ]


def extract_byte_ngrams(texts: pa.Array, order: int) -> Lists:
    """Return one n-gram per byte, made up of that byte and the `order` before it. Texts are left-padded with spaces.

    Texts are lowercased and each run of ASCII digits, punctuation and whitespace is collapsed to one space, because
    capitalization and markup carry no language signal.
    """
    text_bytes = Lists.of_bytes(pc.utf8_lower(texts))
    text_bytes = text_bytes.holding(BYTE_NORMALIZATION_TABLE.take(text_bytes.values))
    text_bytes = text_bytes.where(
        (text_bytes.values != SPACE) | (_previous_bytes(text_bytes) != SPACE)
    )
    grams = np.zeros((len(text_bytes.values), 8), np.uint8)
    for lag in range(order + 1):
        grams[:, lag] = text_bytes.values
        text_bytes = text_bytes.holding(_previous_bytes(text_bytes))
    return text_bytes.holding(grams.view("<i8").ravel())


def train_language_model(
    documents: DataFrame,
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
    order: int = 4,
    max_documents: int = 5_000,
    max_grams: int = 1_000_000,
) -> LanguageModel:
    """Train a language identification model on the documents with a non-null label.

    Each language is trained on the full text of at most `max_documents` documents, sampled by the hash of `key`. The
    model keeps at most `max_grams` n-grams, split equally across languages and selected by frequency, which bounds
    the data collected and broadcast. Languages whose texts produce no n-grams are omitted.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")
    labelled_df = documents.select(
        col(label).cast("string").alias("lang"),
        xxhash64(key).alias("draw"),
        sanitize_text(text).alias("text"),
    ).where("lang IS NOT NULL")
    num_buckets = math.ceil(max_documents / SAMPLING_BUCKET_SIZE)
    bucketed_df = labelled_df.select(
        "lang", "draw", pmod("draw", num_buckets).alias("lot")
    )
    sampled_df = top_k(
        bucketed_df, ["lang", "lot"], ["draw"], max_documents // num_buckets
    )
    min_bucket_cutoff = F.min(
        when(col("position") == max_documents // num_buckets, col("draw")).otherwise(
            MAX_SAMPLE_HASH
        )
    )
    language_cutoffs = (
        sampled_df.groupBy("lang")
        .agg(min_bucket_cutoff)
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_cutoffs) > MAX_LANGUAGES:
        raise ValueError(f"Column {label} names more than {MAX_LANGUAGES} languages.")
    if not language_cutoffs:
        return LanguageModel(order, {})
    hash_cutoff = create_map(
        *(lit(value) for row in language_cutoffs for value in row)
    )[col("lang")]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    grams, counts = pc.value_counts(
                        extract_byte_ngrams(texts, order).values
                    ).flatten()
                    yield pa.record_batch(
                        [pa.repeat(language, len(grams)), grams, counts],
                        ["lang", "gram", "n"],
                    )

    configure_workers(documents.sparkSession)
    partial_counts = labelled_df.where(col("draw") <= hash_cutoff).mapInArrow(
        count_ngrams, "lang string, gram long, n long"
    )
    total_counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top_grams = (
        top_k(
            total_counts,
            ["lang"],
            [desc("n"), "gram"],
            max_grams // len(language_cutoffs),
        )
        .drop("position")
        .toArrow()
    )
    trees = {}
    for language in sorted(top_grams["lang"].unique().to_pylist()):
        language_grams = top_grams.filter(pc.equal(top_grams["lang"], language))
        trees[language] = ContextTree(
            language_grams["gram"].to_numpy(), language_grams["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred`, its posterior `score`, and `bits_per_byte` over the whole text.

    Texts that are null or contain no letters get `und` with both metrics set to 0, as do all texts if the model has
    no languages. Ties are broken by language name. All rows are preserved, and existing columns with the same names
    are replaced.
    """
    return with_text_columns(
        documents,
        text,
        model.predict,
        "lang_pred string, score double, bits_per_byte double",
    )


def matches_predicted_language(model: LanguageModel) -> Column:
    """Return a predicate that checks `bits_per_byte` does not exceed the predicted language's `byte_entropy`.

    The posterior only compares the trained languages, so it is close to 1 for any long text, even one in an unknown
    language.
    """
    thresholds = {UNDETERMINED: -math.inf} | {
        language: tree.byte_entropy for language, tree in model.trees.items()
    }
    threshold = create_map(
        *(lit(value) for pair in thresholds.items() for value in pair)
    )[col("lang_pred")]
    return col("bits_per_byte") <= threshold


def _last_bytes(grams: np.ndarray, num_bytes: int) -> np.ndarray:
    return grams & ((1 << 8 * num_bytes) - 1)


def _previous_bytes(text_bytes: Lists) -> np.ndarray:
    previous = np.concatenate([np.zeros(1, np.uint8), text_bytes.values])
    previous[text_bytes.offsets] = SPACE
    return previous[:-1]
