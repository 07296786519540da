"""Readers that load raw source files into the schemas of the Parquet tables.

Each JSON file holds one response. The lexicographic order of the file names gives the request order, and file
modification times are used as fetch timestamps.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lapledger.operators.ordering import with_global_row_number
from lapledger.sources.responses import HTTP_OK, explode_entries
from lapledger.sources.schemas import INPUT_SCHEMAS

# The paginated endpoint that each table is loaded from.
PAGED_TABLES = {
    "race_records": "records",
    "official_campaigns": "official",
    "club_campaigns": "club",
    "map_details": "details",
    "favorite_list": "favorites",
}


def read_team_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read the manually maintained team list, a headerless CSV of `username,team` rows."""
    return spark.read.schema(INPUT_SCHEMAS["team_list"]).csv(
        location, header=False, escape='"', multiLine=True
    )


def read_lookup_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the name service's responses, each a JSON object mapping usernames to account IDs."""
    return _with_file_number(_read_bodies(spark.read, location), "lookup_id").select(
        "lookup_id", "fetched_at", "body"
    )


def read_response_files(
    spark: SparkSession, location: str, endpoint: str | None = None
) -> DataFrame:
    """Read unvalidated responses. `endpoint` defaults to the name of each file's parent folder."""
    return _to_responses(
        _with_file_number(_read_bodies(spark.read, location), "response_id"), endpoint
    )


def stream_response_files(
    spark: SparkSession, location: str, endpoint: str | None = None, **options: str
) -> DataFrame:
    """Read responses like `read_response_files`, but as a stream, using a hash of the file path as the response ID."""
    bodies = _read_bodies(spark.readStream.options(**options), location)
    return _to_responses(bodies.withColumn("response_id", xxhash64("file")), endpoint)


def read_pages(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one of `PAGED_TABLES` from the service's paginated responses.

    An unreadable page fails the job, since skipping it would publish incorrect standings. Responses that may be
    corrupt belong in `landed_responses`, whose jobs quarantine bad data.
    """
    endpoint = PAGED_TABLES[table]
    columns = StructType.fromDDL(INPUT_SCHEMAS[table]).names
    pages = _read_bodies(spark.read, location).withColumns(
        {"endpoint": lit(endpoint), "http_status": lit(HTTP_OK)}
    )
    entries = explode_entries(pages, endpoint, keep_unreadable=True).where(
        "assert_true(fault IS NULL, concat('Unreadable page ', file, ': ', fault)) IS NULL"
    )
    if "list_pos" in columns:
        entries = with_global_row_number(
            entries.drop("raw_text"), ["file", "entry_pos"], "place"
        )
        entries = entries.withColumn("list_pos", col("place") - 1)
    return entries.select(columns)


def _read_bodies(
    reader: DataFrameReader | DataStreamReader, location: str
) -> DataFrame:
    files = reader.text(location, wholetext=True, recursiveFileLookup=True)
    return files.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_modification_time AS fetched_at",
        "value AS body",
    )


def _to_responses(bodies: DataFrame, endpoint: str | None) -> DataFrame:
    endpoint_expr = lit(endpoint) if endpoint else expr("split_part(file, '/', -2)")
    responses = bodies.withColumns(
        {"endpoint": endpoint_expr, "http_status": lit(HTTP_OK)}
    )
    return responses.select(
        "response_id", "endpoint", "fetched_at", "http_status", "body"
    )


def _with_file_number(bodies: DataFrame, output_column: str) -> DataFrame:
    """Number the files in path order, sorting only the paths and not the bodies."""
    return bodies.join(
        with_global_row_number(bodies.select("file"), ["file"], output_column), "file"
    )
