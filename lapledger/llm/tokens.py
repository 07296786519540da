"""Tokenization with a `tokenizers` vocabulary, cached so that each frequent word is encoded only once.

In tables, a token sequence is stored as one binary value of little-endian unsigned 32-bit ids. Spark can slice,
concatenate and checksum it without decoding, and a trainer can read it with `numpy.frombuffer`.
"""

import json
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from lapledger.llm.arrays import (
    LETTERS,
    PUNCTUATION,
    Lists,
    TokenizedBatch,
    split_words,
    to_list,
)
from lapledger.llm.columns import with_text_columns

WORD_CACHE_SIZE = 500_000
MAX_CACHED_WORD_LENGTH = 48
TOKEN_ID_DTYPE = np.dtype("<u4")

# The normalizer and pre-tokenizer steps of vocabularies with an end-of-word suffix. With these steps, a word's ids
# are independent of its context and of ASCII case, and no token spans a letter and the punctuation after it.
WORD_CACHEABLE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
WORD_CACHEABLE_SPECIAL_TOKENS = {"<|startoftext|>", "<|endoftext|>"}
# Latin, Greek and Cyrillic letters. No two of them compose under NFC, so their words can be normalized per character.
ALPHABETIC_CHARS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
IS_LETTER = np.isin(np.arange(256), list(LETTERS))
IS_WORD_TERMINATOR = np.isin(np.arange(256), list(PUNCTUATION.replace(b"|", b"")))


class WordCache:
    """Caches the token ids of up to `capacity` short words. Evicted words are re-encoded with the same result."""

    def __init__(
        self,
        encode: Callable[[list[bytes]], Iterable[Sequence[int]]],
        capacity: int = WORD_CACHE_SIZE,
    ):
        self._encode, self._capacity = encode, capacity
        self._known: dict[bytes, bytes] = {}

    def ids(self, words: TokenizedBatch) -> Lists:
        """Return the token ids of each text by concatenating the ids of its words."""
        packed = pa.array(
            self._packed_ids(to_list(words.vocabulary)), pa.large_binary()
        )
        data, offsets = Lists.of_bytes(packed.take(words.codes.values))
        return Lists(data.view(np.int32), offsets[words.codes.offsets] // 4)

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > self._capacity:
            # Frequent words tend to appear early, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        packed = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for index, ids in zip(
            cache_misses,
            (
                self._encode([words[index] for index in cache_misses])
                if cache_misses
                else ()
            ),
        ):
            packed[index] = array("i", ids).tobytes()
            if len(words[index]) <= MAX_CACHED_WORD_LENGTH:
                self._known[words[index]] = packed[index]
        return packed


class TextEncoder:
    """Encodes like `Tokenizer.encode(text, add_special_tokens=False)` and appends `end_id` to each text."""

    def __init__(self, tokenizer_json: bytes, end_id: int):
        self.definition = tokenizer_json
        self.end_id = end_id
        self.is_wordwise = _supports_word_cache(json.loads(tokenizer_json))

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    def encode(self, texts: pa.Array) -> Lists:
        """Return the token ids of each text. The batch must not contain nulls."""
        if self.is_wordwise:
            return self._cache.ids(_pretokenize(texts)).appended(self.end_id)
        encoded = (
            self._library.encode(text, add_special_tokens=False).ids
            for text in to_list(texts)
        )
        return Lists.of(
            [np.array(ids, np.int32) for ids in encoded], np.int32
        ).appended(self.end_id)

    def id_column(self, texts: pa.Array) -> list[pa.Array]:
        """Encode the texts into a single column of packed token ids."""
        return [pack_ids(self.encode(texts))]

    @property
    def largest_id(self) -> int:
        """The largest token id the encoder can produce."""
        return max(*self._library.get_vocab().values(), self.end_id)

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _prepared_letters(self) -> dict[str, str]:
        """The normalized, pre-tokenized form of each letter, excluding letters that split a word."""
        normalize = self._library.normalizer.normalize_str
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        parts_by_letter = {
            letter: pre_tokenize(normalize(f"a{letter}a"))
            for letter in ALPHABETIC_CHARS
        }
        return {
            letter: parts[0][0][1:-1]
            for letter, parts in parts_by_letter.items()
            if len(parts) == 1
        }

    def _encode_words(self, words: list[bytes]) -> Iterator[list[int]]:
        """Encode words, passing alphabetic ones directly to the BPE model, which takes a third of the full pipeline's time."""
        model_tokenize = self._library.model.tokenize
        letters = set(self._prepared_letters)
        translation_table = str.maketrans(self._prepared_letters)
        for word in map(bytes.decode, words):
            if letters.issuperset(word):
                yield [
                    token.id
                    for token in model_tokenize(word.translate(translation_table))
                ]
            else:
                yield self._library.encode(word, add_special_tokens=False).ids


def tokenize(
    documents: DataFrame, encoder: TextEncoder, text_col: str = "text"
) -> DataFrame:
    """Add or replace `ids` with the packed token ids of each untruncated text. A null text yields only the end id."""
    return with_text_columns(documents, text_col, encoder.id_column, "ids binary")


def pack_ids(ids: Lists) -> pa.Array:
    """Pack each list of token ids into one binary value."""
    return ids.holding(ids.values.astype(TOKEN_ID_DTYPE)).to_binary().cast(pa.binary())


def unpack_ids(ids_col: str) -> Column:
    """Decode packed token ids into an integer array for use in SQL."""
    hex_bytes = (
        f"hex(substring({ids_col}, place + {byte}, 1))"
        for byte in range(TOKEN_ID_DTYPE.itemsize, 0, -1)
    )
    offsets = f"slice(sequence(0, length({ids_col}), {TOKEN_ID_DTYPE.itemsize}), 1, int(length({ids_col}) div {TOKEN_ID_DTYPE.itemsize}))"
    return expr(
        f"transform({offsets}, place -> bigint(conv(concat({', '.join(hex_bytes)}), 16, 10)))"
    )


def _supports_word_cache(config: dict) -> bool:
    normalizers = (config["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    added_tokens = {token["content"] for token in config["added_tokens"]}
    return (
        normalizers + pre_tokenizers == WORD_CACHEABLE_STEPS
        and added_tokens <= WORD_CACHEABLE_SPECIAL_TOKENS
    )


def _pretokenize(texts: pa.Array) -> TokenizedBatch:
    """Split off trailing punctuation and lowercase ASCII words, so that variants of a word share one cache entry."""
    data = Lists.of_bytes(texts)
    terminator_indices = np.flatnonzero(IS_WORD_TERMINATOR.take(data.values))
    codes, words = split_words(
        data, cuts=terminator_indices[IS_LETTER[data.values[terminator_indices - 1]]]
    )
    words = words.view(pa.large_string())
    return TokenizedBatch(
        codes,
        pc.if_else(pc.ascii_is_alpha(words), pc.ascii_lower(words), words).view(
            pa.large_binary()
        ),
    )
