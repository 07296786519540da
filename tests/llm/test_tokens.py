"""Test the per-word encoder against full-text encoding by the tokenizers library. All texts are synthetic."""

import random

import pyarrow as pa
from tokenizers import Tokenizer

from lapledger.llm.queries import EOS_TOKEN_ID, load_word_encoder
from lapledger.llm.tokens import ALPHABETIC_CHARS
from tests.llm.corpora import EDGE_CASE_TEXTS


def test_encoder_matches_reference_tokenizer_across_characters_and_contexts():
    rng = random.Random(1)
    per_char_texts = [
        f"{char} {char}{char} a{char} {char}a, {char}\u0301 {char}'s"
        for char in map(chr, range(0x600))
    ]
    random_words = [
        "".join(rng.choices(ALPHABETIC_CHARS, k=rng.randint(1, 8))) for _ in range(5000)
    ]
    texts = [*per_char_texts, *random_words, *filter(None, EDGE_CASE_TEXTS)]
    encoder = load_word_encoder()
    tokenizer = Tokenizer.from_buffer(encoder.definition)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts)).each()] == expected
