"""Helpers for applying operators to a text column and distributing models to executors."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lapledger.llm.arrays import Lists

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 * SLICE_BYTES
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def sanitize_text(column: str) -> Column:
    """Cast a column to string, mapping null to the empty string and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `size` bytes without splitting a text. A longer text gets its own slice.

    Unused Arrow memory is released after the last slice. Python workers are reused across jobs and would otherwise
    retain each job's peak allocation.
    """
    offsets, start = Lists.of_bytes(texts).offsets, 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1, start + 1
        )
        yield texts[start:end]
        start = end
    pa.default_memory_pool().release_unused()


def with_text_columns(
    df: DataFrame,
    text: str,
    compute: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to batches of text, replacing columns with the same names.

    All rows are preserved, there is no shuffle, and only the text column leaves the JVM. `compute` receives about
    1 MB at a time, so task memory scales with the longest text rather than the partition size. `compute` is broadcast
    along with the model it is bound to and cached in each worker across tasks, so the caller must limit the model size.
    """
    configure_workers(df.sparkSession)
    broadcast_fn = df.sparkSession.sparkContext.broadcast(compute)
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch):
                columns = [
                    pa.array(column, field.type)
                    for column, field in zip(broadcast_fn.value(texts), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
    compute_udf = arrow_udf(compute_batches, result_schema).asNondeterministic()
    struct_col = unique_column_name(df, "computed")
    new_columns = {name: col(struct_col)[name] for name in result_schema.names}
    return (
        df.withColumn(struct_col, compute_udf(sanitize_text(text)))
        .withColumns(new_columns)
        .drop(struct_col)
    )


def filter_by_annotation(
    df: DataFrame,
    annotate: Callable[[DataFrame], DataFrame],
    condition: Column,
    text: str = "text",
) -> DataFrame:
    """Filter rows on the columns added by `annotate`. Input columns are returned unchanged, even if names collide."""
    nested_df = df.select(struct("*").alias("sealed"))
    return (
        annotate(nested_df.withColumn("text", col("sealed")[text]))
        .where(condition)
        .select("sealed.*")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def configure_workers(spark: SparkSession) -> None:
    """Add the library to the `PYTHONPATH` of local workers. Remote workers need it shipped with `--py-files`.

    Also caps the session's Arrow batches at `BATCH_BYTES` unless a size is already configured. Each running task
    holds several off-heap copies of a batch, and whole documents fill Spark's default of 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def read_tokenizer_file(name: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file from `directory` (default: `$TOKENIZER_DIR`). The file is only needed on the driver."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_bytes()
