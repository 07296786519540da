"""Tests for piece IDs, byte spans and decoding against the SentencePiece library."""

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm.columns import read_tokenizer_file
from lapledger.llm.piece_model import PIECE_TYPE, PIECES, fields
from lapledger.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from lapledger.llm.queries import PIECE_MODEL_FILE
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    with_conflicting_columns,
)

BYTE_PIECE_TYPE = 6
FRAGMENTS = [
    *" ▁\t\n\x01\u00a0\u3000\u200b\ufeffae\u0301\u0308¨ﬁ½㍿ｶﾞＡ𝔘🐌ᄀ\u1161\u11a8",
    "  ",
    "the",
    "<Ａ>",
    "𓀀𓀀",
]


def field(field_number: int, value: int | bytes) -> bytes:
    """Encode a single protobuf field."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 0x80
            else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
        )

    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


@pytest.fixture(scope="module")
def model():
    return read_tokenizer_file(PIECE_MODEL_FILE)


@pytest.fixture(
    scope="module",
    params=["as given", "character map", "tidy spaces", "suffix", "symbols, no bytes"],
)
def variant(request, model):
    """Return a codec and a reference SentencePiece processor for each normaliser variant of the base model."""
    charmap = field(
        2,
        read_tokenizer_file(
            "nmt_nfkc.bin", f"{sentencepiece.__path__[0]}/package_data"
        ),
    )
    normaliser_spec = field(3, charmap + field(4, 1))
    non_byte_fields = [
        entry
        for entry in fields(model)
        if entry[0] != PIECES
        or dict(fields(entry[1])).get(PIECE_TYPE) != BYTE_PIECE_TYPE
    ]
    user_symbol = field(PIECES, field(1, "<Ａ>".encode()) + field(PIECE_TYPE, 4))
    model_proto = {
        "as given": model,
        "character map": model + field(3, charmap + field(3, 0)),
        "tidy spaces": model + normaliser_spec,
        "suffix": model + normaliser_spec + field(2, field(24, 1)),
        "symbols, no bytes": b"".join(field(*entry) for entry in non_byte_fields)
        + user_symbol
        + normaliser_spec
        + field(2, field(35, 0)),
    }[request.param]
    return PieceCodec(model_proto, add_end=False), sentencepiece.SentencePieceProcessor(
        model_proto=model_proto
    )


@settings(max_examples=60)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join) | st.text(),
        min_size=8,
    )
)
def test_ids_and_byte_spans_match_sentencepiece(variant, texts):
    codec, reference = variant
    results = zip(
        *(column.to_pylist() for column in codec.encode(pa.array(texts))), strict=True
    )
    for text, (ids, starts, ends) in zip(texts, results, strict=True):
        expected = reference.encode_as_offset_mapping(text.encode())
        assert (ids, list(zip(starts, ends, strict=True))) == (
            expected["ids"],
            expected["offsets"],
        ), text


def test_edge_case_texts_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, make_long_text()]
    codec = PieceCodec(model)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, texts), "ids", "decoded"), codec
    )
    results = rows(
        decode_pieces(encoded_df, codec),
        "doc_id",
        "ids",
        "starts",
        "ends",
        "decoded",
        "computed",
    )
    for text, (_, ids, starts, ends, decoded, passthrough) in zip(
        texts, results, strict=True
    ):
        source = (text or "").encode()
        assert (
            ids == reference.encode(text or "", add_eos=True)
            and decoded == reference.decode(ids)
            and passthrough == "mine"
        )
        assert (
            b"".join(source[start:end] for start, end in zip(starts, ends, strict=True))
            == source
        )


def test_handles_null_ids_invalid_utf8_and_empty_input(spark, model):
    codec = PieceCodec(model)
    assert encode_pieces(documents(spark, []), codec).isEmpty()
    invalid_utf8_df = spark.sql("SELECT string(unhex('61FF')) AS text")
    assert rows(encode_pieces(invalid_utf8_df, codec, decode=True), "decoded") == [
        ("a\ufffd",)
    ]
    sequences_df = spark.createDataFrame([(None,), ([264, None],)], "ids array<long>")
    assert rows(decode_pieces(sequences_df, codec), "decoded") == [("",), ("a",)]
