"""Parquet and JDBC targets for published tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from lapledger.storage.conform import conform, require_fit
from lapledger.storage.folders import (
    StagingFolder,
    overwrite_parquet,
    commit_staged_folders,
)


class Target(Protocol):
    """A destination that stores tables by name."""

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with `df`."""

    def read(self, table: str) -> DataFrame:
        """Read the table's current contents."""


@dataclass(frozen=True)
class FolderTarget:
    """Stores each table as Parquet in `folder/NAME`. A failed write leaves the table unchanged."""

    spark: SparkSession
    folder: str

    def replace(self, table: str, df: DataFrame) -> None:
        overwrite_parquet(df, f"{self.folder}/{table}")

    def adopt(self, table: str, staging: StagingFolder) -> None:
        """Commit a fully written staging folder as the table without copying. It must be on the same file system."""
        commit_staged_folders({f"{self.folder}/{table}": staging})

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}")


@dataclass(frozen=True)
class JdbcTarget:
    """Drops, recreates and loads database tables using at most `connections` concurrent connections.

    `options` are Spark's JDBC options, including credentials. `text_length` sets the VARCHAR length of string columns.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    text_length: int | None = None
    connections: int = 16

    def replace(self, table: str, df: DataFrame) -> None:
        options = {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.options,
        }
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        if self.text_length and string_columns:
            column_types = (
                f"{name} VARCHAR({self.text_length})" for name in string_columns
            )
            options["createTableColumnTypes"] = ", ".join(column_types)
        df.write.jdbc(self.url, table, mode="overwrite", properties=options)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=dict(self.options))


def publish(
    tables: Mapping[str, DataFrame], target: Target, max_length: int | None = None
) -> None:
    """Validate the column types and string lengths of all tables, then overwrite them one at a time, in order."""
    conformed_tables = {table: conform(df) for table, df in tables.items()}
    if max_length is not None:
        for table, df in conformed_tables.items():
            require_fit(table, df, max_length)
    for table, df in conformed_tables.items():
        target.replace(table, df)
