"""Locate and read the input tables in a data directory, whether stored as Parquet, CSV or JSON."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapledger.sources import raw_files
from lapledger.sources.schemas import INPUT_SCHEMAS
from lapledger.storage.folders import exists

RAW_FORMATS = {
    "team_list": ("csv", raw_files.read_team_csv),
    "account_lookups": ("json", raw_files.read_lookup_files),
    "landed_responses": ("json", raw_files.read_response_files),
    **{
        table: ("json", partial(raw_files.read_pages, table=table))
        for table in raw_files.PAGED_TABLES
    },
}


def locate_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the path to `TABLE.parquet`, falling back to the raw `TABLE.csv` or `TABLE.json`. Each may be a folder."""
    parquet_path = f"{data_dir}/{table}.parquet"
    if table not in RAW_FORMATS or exists(spark, parquet_path):
        return parquet_path
    raw_path = f"{data_dir}/{table}.{RAW_FORMATS[table][0]}"
    if not exists(spark, raw_path):
        raise FileNotFoundError(f"Found neither {parquet_path} nor {raw_path}.")
    return raw_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table using the reader for its file format."""
    location = locate_table(spark, data_dir, table)
    if location.endswith(".parquet"):
        return spark.read.schema(INPUT_SCHEMAS[table]).parquet(location)
    return RAW_FORMATS[table][1](spark, location)
