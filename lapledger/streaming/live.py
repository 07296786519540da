"""Base classes and helpers for starting, resuming and backfilling live tables."""

from abc import ABC, abstractmethod
from itertools import count, zip_longest
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lapledger.session import (
    SHUFFLE_PARTITIONS_KEY,
    fallback_settings,
    get_static_partition_count,
)
from lapledger.storage.folders import exists, resolve_output_folder
from lapledger.storage.versioned import KeyedTable
from lapledger.streaming.inbox import BATCH_BYTES, StreamingInput

# Late rows are always accepted, so no watermark evicts state. RocksDB keeps it on disk, with changelog checkpointing.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

Live = TypeVar("Live", bound="LiveTable")


class LiveTable(ABC):
    """A table in `out/NAME` maintained by a streaming query, which resumes from its checkpoint on restart."""

    name: str
    inputs: tuple[str, ...] = ("race_records",)
    # Whether rows must be processed in arrival order.
    in_order = False

    def __init__(self, spark: SparkSession, out: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, out, self.name)

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer that updates this table from the streams named in `inputs`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the query. By default, process all available data and stop."""
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with fallback_settings(
            self.spark,
            {
                **STATE_STORE_SETTINGS,
                SHUFFLE_PARTITIONS_KEY: str(get_static_partition_count(self.spark)),
            },
        ):
            return writer.trigger(**(trigger or {"availableNow": True})).start()


class BatchMergeTable(LiveTable):
    """A live table that stores its state in its own tables and merges each batch into them with `foreachBatch`.

    `merge` reads the table versions preceding the batch and writes under the batch ID. This makes it idempotent:
    a batch retried after a restart completes any missing writes without creating duplicates.
    """

    @abstractmethod
    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of raw rows into the stored tables."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.merge)


def make_upsert_writer(table: KeyedTable, aggregate: DataFrame) -> DataStreamWriter:
    """Build a writer that upserts the updated rows of a streaming aggregate into `table`."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Already written before a restart. The batch must still run so that its state is committed.
            batch.write.format("noop").mode("append").save()
        else:
            table.upsert(batch, batch_id)

    return aggregate.writeStream.outputMode("update").foreachBatch(upsert_batch)


def backfill(live_table: Live, data_dir: str, batch_bytes: int = BATCH_BYTES) -> Live:
    """Load all unprocessed stored input into a live table and return the table.

    Each batch is about `batch_bytes` in size. Call again to resume after an interruption or to pick up new input.
    """
    sources = [
        StreamingInput(
            live_table.spark,
            live_table.folder,
            data_dir,
            table,
            live_table.in_order,
            batch_bytes,
        )
        for table in live_table.inputs
    ]

    def process_available() -> None:
        live_table.start(*(source.stream() for source in sources)).awaitTermination()

    needs_run = True
    for _ in zip_longest(*(source.deliveries() for source in sources)):
        process_available()
        needs_run = False
    if needs_run:
        process_available()
    return live_table


def replay_in_order(
    table_cls: type[Live], spark: SparkSession, data_dir: str, out: str | None = None
) -> Live:
    """Backfill a table whose result depends on arrival order.

    Such a table cannot accept rows that arrived before those already processed. If the inputs have new out-of-order
    rows, the full history is replayed into a new table in `out/replay-N`, leaving the old table unchanged.
    """
    live_table = table_cls(spark, out)
    for replay_number in count(1) if out else ():
        next_table = table_cls(spark, f"{out}/replay-{replay_number}")
        sources = (
            StreamingInput(spark, live_table.folder, data_dir, table, in_order=True)
            for table in live_table.inputs
        )
        if not exists(spark, next_table.folder) and not any(
            source.rewrites_history() for source in sources
        ):
            break
        live_table = next_table
    return backfill(live_table, data_dir)
