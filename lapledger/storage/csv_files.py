"""Lossless reading and writing of standard CSV, and a CSV-backed read-through cache."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lapledger.storage.folders import is_complete, replace_folder, make_overwrite_writer

log = logging.getLogger(__name__)

CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Null is written as an empty field and the empty string as "". Spark reads both as null unless `nullValue` is
# set to something else. This sentinel uses Unicode noncharacters and is never written to a file.
NULL_SENTINEL = "\ufdd0null\ufdd1"

SUFFIXES = (".csv", ".csv.gz")


def make_csv_writer(df: DataFrame, compress: bool = False) -> Callable[[str], None]:
    """Return a function that writes `df` to a folder as CSV files with a header, gzipped if `compress` is set."""
    writer = make_overwrite_writer(df).options(**CSV_OPTIONS, header=True)
    return (writer.option("compression", "gzip") if compress else writer).csv


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite `folder` with CSV files that include a header. A failed write leaves existing data unchanged."""
    replace_folder(df.sparkSession, folder, make_csv_writer(df))


def read_csv(
    spark: SparkSession, location: str | list[str], schema: str, **options: str
) -> DataFrame:
    """Read CSV files written by `write_csv`, failing on a header mismatch or a malformed row."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, **options)
    return reader.csv(
        location,
        header=True,
        multiLine=True,
        nullValue=NULL_SENTINEL,
        enforceSchema=False,
        mode="FAILFAST",
    )


def overwrite_csv(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the CSV table in `folder` and read it back."""
    write_csv(df, folder)
    return read_csv(df.sparkSession, folder, df.schema.toDDL())


class CacheResult(NamedTuple):
    """A cached table and whether this call rebuilt it."""

    rows: DataFrame
    rebuilt: bool


def read_through_cache(
    spark: SparkSession,
    folder: str,
    schema: str,
    build: Callable[[], DataFrame],
    force: bool = False,
) -> CacheResult:
    """Return the table cached in `folder`, calling `build` only if there is no complete copy or `force` is set."""
    needs_rebuild = force or not is_complete(spark, folder)
    if needs_rebuild:
        log.info("Building %s", folder)
        write_csv(build(), folder)
    return CacheResult(read_csv(spark, folder, schema), needs_rebuild)
