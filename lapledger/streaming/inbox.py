"""Read stored inputs as streams. Progress is tracked per file, so a source may grow between runs."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from lapledger.sources.schemas import INPUT_SCHEMAS
from lapledger.sources.tables import locate_table, read_table
from lapledger.storage.folders import (
    children,
    is_folder,
    make_folder,
    move,
    make_overwrite_writer,
    get_size_bytes,
)
from lapledger.storage.versioned import AppendLog

# The timestamp column that defines each input's arrival order.
ARRIVAL_TIME_COLUMNS = {
    "race_records": "fetched_at",
    "landed_responses": "fetched_at",
    "team_edits": "edited_at",
}
BATCH_BYTES = 64 << 30
MIN_BATCHES = 3
FILE_VERSION_COLUMNS = ["path", "length", "modificationTime"]


def stream_parquet_files(
    spark: SparkSession, folder: str, table: str, **options: str
) -> DataFrame:
    """Stream an input table's Parquet files from a folder and its subfolders, regardless of file age."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    return reader.options(
        recursiveFileLookup="true", maxFileAge="36500d", **options
    ).parquet(folder)


class StreamingInput:
    """A streaming source for the live table stored in `base_dir`.

    A folder of Parquet files is streamed in place, `batch_bytes` at a time, and the query's checkpoint tracks the
    processed files. Files must be added under new names.

    A file stream cannot split a single file or sort by arrival time, so sources that need either are staged first:
    files whose current version is not in the ledger are partitioned by arrival period in one pass. A modified file
    is restaged in full, which is safe because duplicates are ignored downstream.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        data_dir: str,
        table: str,
        in_order: bool,
        batch_bytes: int = BATCH_BYTES,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.table = table
        self.batch_bytes = batch_bytes
        self.source = locate_table(spark, data_dir, table)
        self.is_direct = (
            not in_order
            and self.source.endswith(".parquet")
            and is_folder(spark, self.source)
        )
        self.folder = f"{base_dir}/inbox/{table}"
        self._landing = f"{base_dir}/landing/{table}"
        schema = "path string, length bigint, modificationTime timestamp, last_arrival bigint"
        self._ledger = AppendLog(spark, f"{base_dir}/ledger/{table}", schema)

    def stream(self) -> DataFrame:
        """Return the input as a streaming DataFrame."""
        if not self.is_direct:
            make_folder(self.spark, self.folder)
            return stream_parquet_files(self.spark, self.folder, self.table)
        size_bytes = get_size_bytes(self.spark, self.source)
        return stream_parquet_files(
            self.spark,
            self.source,
            self.table,
            maxBytesPerTrigger=str(size_bytes // self._batches(size_bytes) + 1),
        )

    def deliveries(self) -> Iterator[str]:
        """Stage new files, then move pending partitions into the watched folder in order, yielding each new path."""
        if self.is_direct:
            return
        self._land()
        for version in range(self._ledger.next_version()):
            partition_dirs = children(self.spark, f"{self._landing}/{version}")
            for period in sorted(
                int(name.removeprefix("period=")) for name in partition_dirs
            ):
                target_path = f"{self.folder}/history-{version}-{period}"
                move(
                    self.spark,
                    f"{self._landing}/{version}/period={period}",
                    target_path,
                )
                yield target_path

    def rewrites_history(self) -> bool:
        """Return whether any new source row has an arrival time at or before the latest one already staged."""
        (high_watermark,) = self._ledger.read().agg(F.max("last_arrival")).first()
        if high_watermark is None or not (files := self._new_files().collect()):
            return False
        min_arrival, _ = self._arrival_span(self._rows_of(files))
        return min_arrival is not None and min_arrival <= high_watermark

    def _land(self) -> None:
        new_files_df = self._new_files()
        # This collects one row per file, no more than the file listing of any scan of the source.
        if not (files := new_files_df.collect()):
            return
        df = self._rows_of(files)
        version = self._ledger.next_version()
        min_arrival, max_arrival = self._arrival_span(df)
        period_micros = (
            1
            if min_arrival is None
            else (max_arrival - min_arrival)
            // self._batches(sum(file.length for file in files))
            + 1
        )
        period_expr = f"coalesce((unix_micros({ARRIVAL_TIME_COLUMNS[self.table]}) - {min_arrival or 0}L) div {period_micros}, 0)"
        make_overwrite_writer(df.withColumn("period", expr(period_expr))).parquet(
            f"{self._landing}/{version}", partitionBy="period"
        )
        self._ledger.append(
            new_files_df.withColumn("last_arrival", lit(max_arrival).cast("bigint")),
            version,
        )

    def _new_files(self) -> DataFrame:
        source_files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(self.source)
        )
        return source_files.select(FILE_VERSION_COLUMNS).join(
            self._ledger.read(), FILE_VERSION_COLUMNS, "left_anti"
        )

    def _rows_of(self, files: list) -> DataFrame:
        if not self.source.endswith(".parquet") or not is_folder(
            self.spark, self.source
        ):
            return read_table(self.spark, self.data_dir, self.table)
        return self.spark.read.schema(INPUT_SCHEMAS[self.table]).parquet(
            *(file.path for file in files)
        )

    def _arrival_span(self, df: DataFrame) -> tuple[int | None, int | None]:
        return df.selectExpr(
            *(
                f"unix_micros({agg}({ARRIVAL_TIME_COLUMNS[self.table]}))"
                for agg in ("min", "max")
            )
        ).first()

    def _batches(self, size_bytes: int) -> int:
        return max(math.ceil(size_bytes / self.batch_bytes), MIN_BATCHES)
