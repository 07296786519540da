"""Tests for text slicing and Arrow batch size limits."""

import pyarrow as pa

from lapledger.llm.columns import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    configure_workers,
    iter_text_slices,
)
from tests.compare import rows


def test_slices_preserve_order_without_splitting_texts():
    texts = ["ab", "", "cd", "e" * 9, "f"]
    assert [
        chunk.to_pylist() for chunk in iter_text_slices(pa.array(texts), size=4)
    ] == [texts[:3], texts[3:4], texts[4:]]


def test_long_text_batches_respect_byte_limit(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})
            for batch in batches
        )

    configure_workers(spark)
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "concat(id, repeat('x', 100000)) AS text"
    )
    row_counts, byte_sizes = zip(
        *rows(texts_df.mapInArrow(measure_batches, "rows long, bytes long")),
        strict=True
    )
    assert sum(row_counts) == 200 and max(byte_sizes) < 1.1 * BATCH_BYTES


def test_preserves_user_configured_batch_size(spark, configure):
    configure({BATCH_BYTES_CONFIG_KEY: "12345678"})
    configure_workers(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "12345678"
