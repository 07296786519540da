"""Store token ids as length-delimited binary records, with an offset index for random access.

A dataset is a folder of shards. `shard-N.records` holds one frame per document, and all numbers are little-endian:

    uint64 length | uint32 masked checksum of the length | payload | uint32 masked checksum of the payload
    payload: int64 key | uint8 1 if there is a key | uint8 bytes per id | the ids, unsigned

This is TFRecord framing, but with zlib's CRC-32. `shard-N.index` holds one `INDEX_ENTRY_DTYPE` entry per
frame. The JSON table `manifest` lists the shards and is committed last, so a folder without it is incomplete.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from lapledger.llm.arrays import Lists, lengths_to_offsets
from lapledger.llm.columns import configure_workers, iter_text_slices, sanitize_text
from lapledger.llm.tokens import TOKEN_ID_DTYPE, TextEncoder, pack_ids
from lapledger.storage.folders import (
    exists,
    is_complete,
    qualify_path,
    make_overwrite_writer,
)

LENGTH = struct.Struct("<Q")
CHECKSUM = struct.Struct("<I")
HEADER = struct.Struct("<q?B")
INDEX_ENTRY_DTYPE = np.dtype([("offset", "<u8"), ("size", "<u8"), ("n_tokens", "<u8")])
CRC_MASK_DELTA = 0xA282EAD8
BUFFER_BYTES = 1 << 20
TOKENS_PER_BATCH = 1 << 20

MANIFEST_SCHEMA = "shard int, n_records long, n_tokens long"
INDEX_SCHEMA = "shard int, offset long, size long, start long, n_tokens long"
RECORDS_SCHEMA = "doc_id long, start long, ids binary"


class CorruptShardError(ValueError):
    """Raised when a shard is truncated or does not match its checksums or manifest."""


class Record(NamedTuple):
    """The key and token ids of one document."""

    key: int | None
    ids: np.ndarray


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32, rotated and offset so that it stays robust for data containing embedded checksums."""
    crc = zlib.crc32(data)
    return CHECKSUM.pack((((crc >> 15) | (crc << 17)) + CRC_MASK_DELTA) & 0xFFFFFFFF)


def serialize_record(record: Record) -> bytes:
    """Serialize a record as one frame. Its ids must be unsigned little-endian integers."""
    payload = (
        HEADER.pack(record.key or 0, record.key is not None, record.ids.itemsize)
        + record.ids.tobytes()
    )
    length = LENGTH.pack(len(payload))
    return length + masked_checksum(length) + payload + masked_checksum(payload)


def read_next_record(stream: BinaryIO) -> Record:
    """Read the record at the current stream position, verifying the length's checksum before using the length."""
    (length,) = LENGTH.unpack(_read_checked(stream, LENGTH.size))
    payload = _read_checked(stream, length)
    key, has_key, bytes_per_id = HEADER.unpack_from(payload)
    return Record(
        key if has_key else None,
        np.frombuffer(payload, f"<u{bytes_per_id}", offset=HEADER.size),
    )


def write_records(
    documents: DataFrame,
    folder: str,
    encoder: TextEncoder,
    text_col: str = "text",
    key_col: str = "doc_id",
) -> None:
    """Tokenize each full text and write the ids to a new folder, in ascending order of the integer `key_col`.

    Each range partition is encoded and written by one task. Ids use two bytes if the vocabulary allows it. Shards are
    renamed into place only once complete, and retried tasks write identical bytes, so executor loss is safe.
    The folder must be on a file system accessible to both Spark and PyArrow.

    Every row becomes a record: null text is treated as empty, null keys sort first, and ties are broken by text.
    Other columns are ignored. Empty input produces a dataset with no shards.
    """
    spark = documents.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    configure_workers(spark)
    folder_uri = qualify_path(spark, folder)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    id_dtype = "<u2" if encoder.largest_id < 1 << 16 else "<u4"

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for batch in batches:
            id_lists = chain.from_iterable(
                broadcast_encoder.value.encode(texts).each()
                for texts in iter_text_slices(batch["text"])
            )
            yield from (
                Record(key, ids.astype(id_dtype))
                for key, ids in zip(batch["key"].to_pylist(), id_lists)
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = encode_batches(batches)
        shard_id = TaskContext.get().partitionId()
        if first_record := next(records, None):
            index = _write_shard(folder_uri, shard_id, chain([first_record], records))
            counts = {
                "n_records": [len(index)],
                "n_tokens": [int(index["n_tokens"].sum())],
            }
            yield pa.record_batch({"shard": pa.array([shard_id], pa.int32()), **counts})

    texts_df = documents.select(
        col(key_col).cast("long").alias("key"), sanitize_text(text_col).alias("text")
    )
    manifest_df = (
        texts_df.repartitionByRange("key")
        .sortWithinPartitions("key", "text")
        .mapInArrow(write_partition, MANIFEST_SCHEMA)
    )
    make_overwrite_writer(manifest_df).json(f"{folder}/manifest")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records in stored order as `doc_id` (the key), `start` (the global token offset) and packed `ids`."""
    folder_uri = qualify_path(spark, folder)

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Record]]:
        for shard in _iter_rows(batches):
            filesystem, path = _resolve_shard_path(
                folder_uri, shard["shard"], "records"
            )
            with filesystem.open_input_stream(path, buffer_size=BUFFER_BYTES) as stream:
                start = shard["start"]
                for _ in range(shard["n_records"]):
                    yield start, (record := read_next_record(stream))
                    start += len(record.ids)
                if stream.read(1):
                    raise CorruptShardError(f"{path} is longer than its manifest says.")

    return _read_manifest(spark, folder).mapInArrow(
        lambda batches: _to_record_batches(scan_shards(batches)), RECORDS_SCHEMA
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's location (`shard`, `offset`, `size`), `start` and `n_tokens` without opening record files."""
    folder_uri = qualify_path(spark, folder)

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            filesystem, path = _resolve_shard_path(folder_uri, shard["shard"], "index")
            with filesystem.open_input_stream(path) as stream:
                index = np.frombuffer(stream.read(), INDEX_ENTRY_DTYPE)
            if (
                len(index) != shard["n_records"]
                or index["n_tokens"].sum() != shard["n_tokens"]
            ):
                raise CorruptShardError(f"{path} does not fit its manifest.")
            offset, size, n_tokens = (
                index[name].astype(np.int64) for name in INDEX_ENTRY_DTYPE.names
            )
            location_columns = {
                "shard": np.full(len(index), shard["shard"], np.int32),
                "offset": offset,
                "size": size,
            }
            yield pa.record_batch(
                {
                    **location_columns,
                    "start": shard["start"] + lengths_to_offsets(n_tokens)[:-1],
                    "n_tokens": n_tokens,
                }
            )

    return _read_manifest(spark, folder).mapInArrow(read_entries, INDEX_SCHEMA)


def fetch_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Fetch the records referenced by the given index rows, in row order, with one range read per record."""
    folder_uri = qualify_path(index_df.sparkSession, folder)

    def fetch_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Record]]:
        filesystem, root = _resolve_filesystem(folder_uri)
        for entry in _iter_rows(batches):
            with filesystem.open_input_file(
                f"{root}/{_shard_file_name(entry['shard'], 'records')}"
            ) as file:
                yield entry["start"], read_next_record(
                    pa.BufferReader(file.read_at(entry["size"], entry["offset"]))
                )

    return index_df.select("shard", "offset", "size", "start").mapInArrow(
        lambda batches: _to_record_batches(fetch_partition(batches)), RECORDS_SCHEMA
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read each record once, in a pseudorandom order determined by `seed`. Only index entries are shuffled."""
    return fetch_records(
        read_index(spark, folder).orderBy(xxhash64("start", lit(seed))), folder
    )


def _write_shard(
    folder_uri: str, shard_id: int, records: Iterable[Record]
) -> np.ndarray:
    filesystem, root = _resolve_filesystem(folder_uri)
    filesystem.create_dir(root)
    temp_paths = {
        extension: f"{root}/.{uuid.uuid4().hex}.{extension}"
        for extension in ("records", "index")
    }
    entries, offset = [], 0
    with filesystem.open_output_stream(
        temp_paths["records"], buffer_size=BUFFER_BYTES
    ) as stream:
        for record in records:
            size = stream.write(serialize_record(record))
            entries.append((offset, size, len(record.ids)))
            offset += size
    index = np.array(entries, INDEX_ENTRY_DTYPE)
    with filesystem.open_output_stream(temp_paths["index"]) as stream:
        stream.write(index.tobytes())
    for extension, temp_path in temp_paths.items():
        filesystem.move(temp_path, f"{root}/{_shard_file_name(shard_id, extension)}")
    return index


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest and add each shard's `start`, one shard per partition. It has at most one row per write task."""
    if not is_complete(spark, f"{folder}/manifest"):
        raise FileNotFoundError(f"{folder} holds no complete dataset.")
    configure_workers(spark)
    shards = sorted(
        spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifest").collect()
    )
    starts = accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest_df = spark.createDataFrame(
        [(*shard, start) for shard, start in zip(shards, starts)],
        f"{MANIFEST_SCHEMA}, start long",
    )
    return manifest_df.repartitionById(shards[-1].shard + 1 if shards else 1, "shard")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_record_batches(
    records: Iterator[tuple[int, Record]],
) -> Iterator[pa.RecordBatch]:
    while True:
        keys, starts, id_lists, n_tokens = [], [], [], 0
        while n_tokens < TOKENS_PER_BATCH and (item := next(records, None)):
            start, (key, ids) = item
            keys.append(key)
            starts.append(start)
            id_lists.append(ids)
            n_tokens += len(ids)
        if not keys:
            return
        columns = [
            pa.array(keys, pa.int64()),
            pa.array(starts, pa.int64()),
            pack_ids(Lists.of(id_lists, TOKEN_ID_DTYPE)),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "ids"])


def _read_checked(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) != size or stream.read(CHECKSUM.size) != masked_checksum(data):
        raise CorruptShardError("A record is cut short or does not fit its checksum.")
    return data


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def _shard_file_name(shard_id: int, extension: str) -> str:
    return f"shard-{shard_id:07d}.{extension}"


def _resolve_shard_path(
    folder_uri: str, shard_id: int, extension: str
) -> tuple[fs.FileSystem, str]:
    filesystem, root = _resolve_filesystem(folder_uri)
    return filesystem, f"{root}/{_shard_file_name(shard_id, extension)}"
