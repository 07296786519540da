"""Test token IDs against the tokenizers library, and their round trip through binary records."""

import io
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapledger.llm import records
from lapledger.llm.arrays import Lists, split_words
from lapledger.llm.columns import read_tokenizer_file
from lapledger.llm.queries import load_word_encoder
from lapledger.llm.tokens import TextEncoder, WordCache
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    packed,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\u00a0'.,!|<>=7aZJSİΣé”\u0301\u030c\u0338🐌",
    "'s",
    "'LL",
    "The",
    "<|endoftext|>",
    "<|startoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return load_word_encoder()


@pytest.fixture(scope="module")
def library_ids(encoder):
    tokenizer = Tokenizer.from_buffer(encoder.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join) | st.text(),
        min_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert encoder.is_wordwise
    assert encoder.encode(pa.array(texts)).to_arrow().to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_other_vocabularies_use_full_text_encoding():
    encoder = TextEncoder(read_tokenizer_file("byte_bpe_50k.json"), end_id=50256)
    expected = Tokenizer.from_buffer(encoder.definition).encode("Two  Words.").ids
    assert encoder.encode(pa.array(["Two  Words.", ""])).to_arrow().to_pylist() == [
        [*expected, 50256],
        [50256],
    ]


def test_cache_eviction_does_not_change_results():
    cache = WordCache(lambda words: [list(word) for word in words], capacity=2)
    for text in ("a bc a d e", "e d f bc"):
        ids = cache.ids(split_words(Lists.of_bytes(pa.array([text]))))
        assert ids.values.tolist() == list(text.replace(" ", "").encode())


def test_record_frame_has_length_and_payload_with_masked_checksums():
    def masked_crc32(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBBHH", -3, 1, 2, 500, 1)
    serialized = records.serialize_record(records.Record(-3, np.array([500, 1], "<u2")))
    assert serialized == length + masked_crc32(length) + payload + masked_crc32(payload)
    for offset in range(len(serialized)):
        # Simulate corruption with a bit flip or a truncation at every byte offset.
        for corrupted in (
            serialized[:offset]
            + bytes([serialized[offset] ^ 4])
            + serialized[offset + 1 :],
            serialized[:offset],
        ):
            with pytest.raises(records.CorruptShardError):
                records.read_next_record(io.BytesIO(corrupted))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_rows_round_trip_in_key_order_or_shuffled(
    spark, tmp_path, encoder, library_ids
):
    texts = [*EDGE_CASE_TEXTS, make_long_text()]
    output_dir = str(tmp_path / "my records")
    keys = [5, None, -2, 2**40, 0, 9, 8, 7, 5, 30, 20, 11, 11, 12, 1]
    records.write_records(
        with_conflicting_columns(documents(spark, texts, doc_id=keys), "key", "shard"),
        output_dir,
        encoder,
    )
    sorted_docs = sorted(
        zip(keys, texts, strict=True),
        key=lambda row: (row[0] is not None, row[0], row[1] or ""),
    )
    ids = [library_ids(text) for _, text in sorted_docs]
    expected = list(
        zip(
            (key for key, _ in sorted_docs),
            accumulate(map(len, ids), initial=0),
            map(packed, ids),
        )
    )

    assert [
        tuple(row) for row in records.read_records(spark, output_dir).collect()
    ] == expected
    shuffled, same_seed_rows, other_seed_rows = (
        records.read_shuffled(spark, output_dir, seed).collect() for seed in (1, 1, 2)
    )
    assert (
        shuffled == same_seed_rows != other_seed_rows
        and sorted(map(tuple, shuffled), key=lambda row: row[1]) == expected
    )
    shards = list((tmp_path / "my records").glob("shard-*.records"))
    assert len(shards) > 1
    assert rows(records.read_index(spark, output_dir).selectExpr("sum(size)")) == [
        (sum(s.stat().st_size for s in shards),)
    ]

    shards[0].write_bytes(shards[0].read_bytes()[:-1])
    with pytest.raises(Exception, match="cut short"):
        records.read_records(spark, output_dir).collect()


def test_large_token_ids_use_four_bytes(spark, tmp_path, encoder):
    records.write_records(
        documents(spark, [None]),
        str(tmp_path / "wide"),
        TextEncoder(encoder.definition, 70_000),
    )
    assert rows(records.read_records(spark, str(tmp_path / "wide"))) == [
        (0, 0, packed([70_000]))
    ]


def test_handles_empty_table_existing_directory_and_incomplete_output(
    spark, tmp_path, encoder
):
    records.write_records(documents(spark, []), str(tmp_path / "empty"), encoder)
    assert records.read_records(spark, str(tmp_path / "empty")).isEmpty()
    with pytest.raises(FileExistsError):
        records.write_records(documents(spark, ["a"]), str(tmp_path), encoder)
    with pytest.raises(FileNotFoundError):
        records.read_records(spark, str(tmp_path))
