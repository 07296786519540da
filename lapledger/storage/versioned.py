"""Versioned, partitioned Parquet tables whose writes, and the reads they need, touch only the affected partitions.

Data is written to `version=N/part=P` and committed by the manifest `commits/N`, which lists the versions that make
up each partition. An interrupted write therefore leaves the table unchanged, and rewriting a committed version is a
no-op. A stream that uses its batch ID as the version gets exactly-once output.
"""

import json
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    transform,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from lapledger.functions.instants import MICROS_PER_DAY
from lapledger.functions.integers import floor_div
from lapledger.operators.joins import split_by_bloom_filter, skew_join
from lapledger.session import get_static_partition_count
from lapledger.storage.folders import (
    StagingFolder,
    children,
    exists,
    read_text_file,
    make_overwrite_writer,
    overwrite_parquet,
    get_size_bytes,
    write_text_atomic,
)

PERIOD_MICROS = 28 * MICROS_PER_DAY


class TableManifest(NamedTuple):
    """Table metadata as of one commit: the bucket count and the versions that hold each partition's data."""

    buckets: int
    parts: dict[str, list[int]]


def explode_periods(start: str, end: str) -> Column:
    """Explode a time range into one timestamp per period. Pass the rows as `near` to read that range's partitions."""
    periods = sequence(
        *(
            floor_div(unix_micros(expr(timestamp_expr)), PERIOD_MICROS)
            for timestamp_expr in (start, end)
        )
    )
    return explode(
        transform(periods, lambda period: timestamp_micros(period * PERIOD_MICROS))
    )


class VersionedTable:
    """Base class for partitioned tables with an explicit schema and versioned writes.

    Rows are partitioned by a hash bucket of the `bucket_by` columns and the four-week period of the `dated_by`
    timestamp. The first write fixes the bucket count, which defaults to the session's shuffle partition count.
    """

    # Whether to rebalance even a single-partition table, to avoid writing many small files.
    GATHERS_FILES = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        bucket_by: Sequence[str] = (),
        dated_by: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.fields = StructType.fromDDL(schema)
        self.bucket_by = list(bucket_by)
        self.dated_by = dated_by
        self._first_layout = TableManifest(
            buckets or get_static_partition_count(spark), {}
        )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version, or the last one prior to `before`. `near` prunes to the partitions its rows map to."""
        manifest = self._layout(before)
        partitions = (
            manifest.parts
            if near is None or not manifest.parts
            else self._parts_of(near, manifest)
        )
        return self._scan(manifest, partitions)

    def has(self, version: int) -> bool:
        """Return whether `version` has been committed."""
        return exists(self.spark, f"{self.folder}/commits/{version}")

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if the table has no commits."""
        return (
            max(map(int, children(self.spark, f"{self.folder}/commits")), default=-1)
            + 1
        )

    def superseded(self) -> list[str]:
        """List the folders needed neither by readers nor by a retry of the last write. Cleanup is up to the caller."""
        latest_version = self.next_version() - 1
        manifests = self._layout(latest_version), self._layout(latest_version + 1)
        referenced_paths = {
            path
            for manifest in manifests
            for path in self._paths(manifest, manifest.parts)
        }
        written_paths = (
            self._path(version, partition)
            for version in range(latest_version)
            for partition in self._written_parts(version)
        )
        return [path for path in written_paths if path not in referenced_paths]

    def _layout(self, before: int | None) -> TableManifest:
        """Load the last manifest prior to `before`, searching backward so a batch never lists the full commit log."""
        for version in reversed(
            range(self.next_version() if before is None else before)
        ):
            if self.has(version):
                return TableManifest(
                    *json.loads(
                        read_text_file(self.spark, f"{self.folder}/commits/{version}")
                    )
                )
        return self._first_layout

    def _part(self, manifest: TableManifest) -> Column:
        period = (
            [floor_div(unix_micros(self.dated_by), PERIOD_MICROS)]
            if self.dated_by
            else []
        )
        bucket = (
            pmod(xxhash64(*self.bucket_by), manifest.buckets)
            if self.bucket_by
            else lit(0)
        )
        return concat_ws("_", *period, bucket)

    def _parts_of(self, df: DataFrame, manifest: TableManifest) -> list[str]:
        """Return the partitions that `df` maps to. Collects at most one value per bucket and period to the driver."""
        return [
            partition
            for (partition,) in df.select(self._part(manifest)).distinct().collect()
        ]

    def _path(self, version: int, partition: str) -> str:
        return f"{self.folder}/version={version}/part={partition}"

    def _paths(self, manifest: TableManifest, partitions: Iterable[str]) -> list[str]:
        return [
            self._path(version, partition)
            for partition in partitions
            for version in manifest.parts.get(partition, ())
        ]

    def _written_parts(self, version: int) -> list[str]:
        return [
            name.removeprefix("part=")
            for name in children(self.spark, f"{self.folder}/version={version}")
        ]

    def _scan(self, manifest: TableManifest, partitions: Iterable[str]) -> DataFrame:
        if paths := self._paths(manifest, partitions):
            return self.spark.read.schema(self.schema).parquet(*paths)
        return self.spark.createDataFrame([], self.fields).limit(0)

    def _write(
        self,
        df: DataFrame,
        version: int,
        manifest: TableManifest,
        replaced_partitions: Iterable[str],
        passthrough_df: DataFrame | None = None,
    ) -> None:
        """Write and commit `df`, overwriting `replaced_partitions` and appending to any other partitions.

        `passthrough_df` is written alongside it. Its rows come straight from the table's files and need no shuffle.
        """
        columns = [*self.fields.names, self._part(manifest).alias("part")]
        output_df = df.select(columns)
        if self.bucket_by or self.dated_by or self.GATHERS_FILES:
            output_df = output_df.hint("rebalance", "part")
        if passthrough_df is not None:
            output_df = output_df.union(passthrough_df.select(columns))
        make_overwrite_writer(output_df).parquet(
            f"{self.folder}/version={version}", partitionBy="part"
        )
        partition_versions = {
            partition: manifest.parts[partition]
            for partition in manifest.parts.keys() - set(replaced_partitions)
        }
        partition_versions |= {
            partition: [*partition_versions.get(partition, ()), version]
            for partition in self._written_parts(version)
        }
        write_text_atomic(
            self.spark,
            f"{self.folder}/commits/{version}",
            json.dumps(TableManifest(manifest.buckets, partition_versions)),
        )


class AppendLog(VersionedTable):
    """An append-only table. A partition is compacted once it has accumulated `COMPACT_AFTER` writes."""

    COMPACT_AFTER = 16
    GATHERS_FILES = True

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append `df` to the table."""
        version = self.next_version() if version is None else version
        if not self.has(version):
            manifest = self._layout(version)
            to_compact = [
                partition
                for partition, versions in manifest.parts.items()
                if len(versions) >= self.COMPACT_AFTER
            ]
            self._write(
                df.select(self.fields.names).union(self._scan(manifest, to_compact)),
                version,
                manifest,
                to_compact,
            )


class KeyedTable(VersionedTable):
    """A table whose upserts replace all rows with a matching key. It is bucketed by some or all of the key columns."""

    # An upsert may add a file to each partition. At this average file count, it compacts the affected partitions.
    MAX_FILES_PER_PART = 8
    # Minimum average partition size for the Bloom filter split. Smaller partitions do not justify a second file.
    MIN_SIEVED_BYTES = 32 << 10

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        **partition_options,
    ):
        super().__init__(
            spark, folder, schema, **{"bucket_by": keys, **partition_options}
        )
        self.keys = list(keys)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the entire table with `df`."""
        version = self.next_version() if version is None else version
        if not self.has(version):
            manifest = self._layout(version)
            self._write(df, version, manifest, manifest.parts)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the rows for every key in `df`. A row whose optional `deleted` flag is true only deletes its key.

        `df` is evaluated only once, as stateful streaming requires.
        """
        version = self.next_version() if version is None else version
        if self.has(version):
            return
        manifest = self._layout(version)
        changes_df = df.selectExpr(
            *self.fields.names,
            "deleted" if "deleted" in df.columns else "false AS deleted",
        )
        if not manifest.parts:
            return self._write(changes_df.where("NOT deleted"), version, manifest, ())
        with StagingFolder(self.spark, self.folder) as staging:
            changes_df = overwrite_parquet(changes_df, staging.folder)
            affected_partitions = self._parts_of(changes_df, manifest)
            existing_df, passthrough_df = (
                self._scan(manifest, affected_partitions),
                None,
            )
            size_bytes = sum(
                get_size_bytes(self.spark, path)
                for path in self._paths(manifest, affected_partitions)
            )
            is_large = size_bytes >= self.MIN_SIEVED_BYTES * len(affected_partitions)
            if is_large and len(
                existing_df.inputFiles()
            ) < self.MAX_FILES_PER_PART * len(affected_partitions):
                existing_df, passthrough_df = split_by_bloom_filter(
                    existing_df, changes_df, self.keys
                )
            unmatched_df = skew_join(
                existing_df,
                changes_df.select(self.keys).distinct(),
                self.keys,
                "left_anti",
            )
            self._write(
                unmatched_df.union(changes_df.where("NOT deleted").drop("deleted")),
                version,
                manifest,
                affected_partitions,
                passthrough_df,
            )
