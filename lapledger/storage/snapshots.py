"""Run history, stored as one CSV snapshot per table and run timestamp."""

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lapledger.functions.instants import in_utc
from lapledger.session import run_concurrently
from lapledger.storage.csv_files import make_csv_writer, read_csv
from lapledger.storage.folders import (
    StagingFolder,
    list_complete_partitions,
    is_large_input,
    replace_folder,
    commit_staged_folders,
)

# In this format, lexicographic order matches chronological order.
STAMP_FORMAT = "%Y-%m-%d-%H-%M-%S"


def format_run_stamp(run_time: datetime) -> str:
    """Format the UTC timestamp that identifies a run in the archive."""
    return in_utc(run_time).strftime(STAMP_FORMAT)


def write_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite `folder` with archival CSV files that include a header, gzipped unless the input is small.

    Strings may contain line breaks, so the files are not splittable anyway and gzip costs no read parallelism.
    """
    replace_folder(
        rows.sparkSession, folder, make_csv_writer(rows, compress=is_large_input(rows))
    )


@dataclass(frozen=True)
class SnapshotArchive:
    """Snapshots stored in `folder/TABLE/stamp=STAMP`. Incomplete snapshots are not visible to readers."""

    spark: SparkSession
    folder: str

    def write(self, table: str, stamp: str, rows: DataFrame) -> None:
        """Write a snapshot of one table. Reusing a timestamp overwrites only that snapshot."""
        self.write_run(stamp, {table: rows})

    def write_run(self, stamp: str, tables: Mapping[str, DataFrame]) -> None:
        """Snapshot several tables under one timestamp, committing only after all of them are written."""
        with ExitStack() as stack:
            staging_by_table = {
                table: stack.enter_context(StagingFolder(self.spark, self.folder))
                for table in tables
            }
            run_concurrently(
                self.spark,
                lambda table: write_csv(tables[table], staging_by_table[table].folder),
                tables,
            )
            commit_staged_folders(
                {
                    self.location(table, stamp): staging
                    for table, staging in staging_by_table.items()
                }
            )

    def location(self, table: str, stamp: str) -> str:
        """Return the path to a snapshot's folder."""
        return f"{self.folder}/{table}/stamp={stamp}"

    def stamps(self, table: str) -> list[str]:
        """List the table's snapshot timestamps, oldest first."""
        return list_complete_partitions(self.spark, f"{self.folder}/{table}", "stamp")

    def read(
        self, table: str, schema: str, stamps: list[str] | None = None
    ) -> DataFrame:
        """Read the given snapshots (all by default), with `stamp` as the first column."""
        stamps = self.stamps(table) if stamps is None else stamps
        if not stamps:
            raise FileNotFoundError(
                f"There is no snapshot of {table} in {self.folder}."
            )
        folders = [self.location(table, stamp) for stamp in stamps]
        df = read_csv(
            self.spark,
            folders,
            f"{schema}, stamp string",
            basePath=f"{self.folder}/{table}",
        )
        return df.select("stamp", *df.columns[:-1])
