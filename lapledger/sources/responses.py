"""Validate the game service's JSON responses and parse them into the columns of the input tables.

Arrays are first split into raw entries, which are parsed individually so that an entry of the wrong type cannot
corrupt the others. Splitting strips the quotes from string entries, so a string containing serialized JSON could be
mistaken for an object. Masking escape sequences tells them apart: only a real object still contains quotes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    contains,
    from_json,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    to_json,
    when,
    zip_with,
)

from lapledger.functions.evaluation import evaluate_once
from lapledger.functions.json_text import STRICT_JSON_OPTIONS, is_valid_json
from lapledger.sources.schemas import ENTRY_SCHEMAS, LIST_FIELDS, PLAYLIST_ENTRY_SCHEMA

HTTP_OK = 200


def _build_playlist_expr(field: str) -> str:
    has_fields = f"contains(get(unescaped.{field}, place), '\"') IS NOT FALSE"
    uid = f"if({has_fields}, from_json(item, '{PLAYLIST_ENTRY_SCHEMA}').mapUid, NULL)"
    return f"transform(entry.{field}, (item, place) -> named_struct('map_uid', {uid}))"


MAP_COLUMNS = [
    "entry.uid AS map_uid",
    "entry.mapId AS map_id",
    "entry.name AS map_name",
]
ENTRY_COLUMNS = {
    "records": [
        "entry.mapId AS map_id",
        "entry.accountId AS account_id",
        "entry.timestamp AS driven_at",
        "named_struct('time_ms', entry.recordScore.time) AS record_score",
        "entry.medal AS medal",
    ],
    "official": [
        "entry.name AS campaign_name",
        f"{_build_playlist_expr('playlist')} AS playlist",
    ],
    "club": [
        "entry.campaignId AS campaign_id",
        f"struct(entry.campaign.name AS campaign_name, {_build_playlist_expr('campaign.playlist')} AS playlist) AS campaign",
    ],
    "details": MAP_COLUMNS,
    "favorites": [*MAP_COLUMNS, "entry.author AS author"],
}


def _strip_escapes(column: str) -> Column:
    """Mask escape sequences so JSON keeps its structure but its strings hold no quotes; null if there are none."""
    return when(contains(column, lit("\\")), regexp_replace(column, r"\\.", "_"))


def _extract_entries(endpoint: str, body: Column | str = "body") -> Column:
    """Extract the raw text of each entry from a well-formed body; null if the endpoint's expected array is missing."""
    field = LIST_FIELDS[endpoint]
    if field is None:
        return from_json(body, "array<string>", STRICT_JSON_OPTIONS)
    return from_json(body, f"{field} array<string>", STRICT_JSON_OPTIONS)[field]


def _entries(endpoint: str) -> Column:
    """Extract the raw entries, re-quoting any strings that would otherwise be parsed as objects."""

    def restore_quotes(entry: Column, masked_entry: Column) -> Column:
        quoted = regexp_extract(to_json(array(entry)), r"(?s)^\[(.*)\]$", 1)
        return when(
            entry.contains('"') & ~masked_entry.contains('"'), quoted
        ).otherwise(entry)

    masked_entries = coalesce(
        _extract_entries(endpoint, _strip_escapes("body")), array()
    )
    return zip_with(_extract_entries(endpoint), masked_entries, restore_quotes)


def _get_transport_error() -> Column:
    """Return `http_error` for a null or non-200 status, `bad_json` for a malformed body, and null otherwise."""
    is_http_error = ~col("http_status").eqNullSafe(HTTP_OK)
    return when(is_http_error, "http_error").when(
        ~is_valid_json(col("body")), "bad_json"
    )


def _classify_response(is_readable: Column) -> Column:
    return when(is_readable, "ok").otherwise(
        coalesce(_get_transport_error(), lit("wrong_shape"))
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add `entries`, the response's entry count, and a `verdict`: ok, http_error, bad_json or wrong_shape."""
    lengths = [
        when(col("endpoint") == endpoint, array_size(_extract_entries(endpoint)))
        for endpoint in LIST_FIELDS
    ]
    entry_count = when(_get_transport_error().isNull(), coalesce(*lengths)).cast(
        "bigint"
    )
    return responses.withColumn("entries", entry_count).withColumn(
        "verdict", _classify_response(isnotnull("entries"))
    )


def explode_entries(
    responses: DataFrame, endpoint: str, keep_unreadable: bool = False
) -> DataFrame:
    """Explode the endpoint's responses into one row per entry, with the entry's fields as columns.

    All response columns are kept except `body` and `http_status`. `entry_pos` is zero-based and `raw_text` is
    the entry's JSON. With `keep_unreadable`, a response without a readable array also produces one row, with
    the whole body in `raw_text` and the error type in `fault`.
    """
    passthrough_columns = [
        name for name in responses.columns if name not in ("body", "http_status")
    ]
    with_entries = responses.where(col("endpoint") == endpoint).withColumn(
        "listed", when(_get_transport_error().isNull(), _entries(endpoint))
    )
    is_unreadable = isnull("listed")
    entries = with_entries.select(
        *passthrough_columns,
        "listed",
        when(is_unreadable, _classify_response(~is_unreadable)).alias("fault"),
        when(is_unreadable, col("body")).alias("unreadable_body"),
    ).selectExpr(
        *passthrough_columns,
        "fault",
        "unreadable_body",
        "posexplode_outer(listed) AS (entry_pos, entry_text)",
    )
    return (
        entries.where(
            "entry_pos IS NOT NULL OR fault IS NOT NULL"
            if keep_unreadable
            else "entry_pos IS NOT NULL"
        )
        .withColumn(
            "entry",
            evaluate_once(
                from_json("entry_text", ENTRY_SCHEMAS[endpoint], STRICT_JSON_OPTIONS)
            ),
        )
        .withColumn(
            "unescaped",
            from_json(
                _strip_escapes("entry_text"),
                ENTRY_SCHEMAS[endpoint],
                STRICT_JSON_OPTIONS,
            ),
        )
        .selectExpr(
            *passthrough_columns,
            "bigint(entry_pos) AS entry_pos",
            *ENTRY_COLUMNS[endpoint],
            "coalesce(entry_text, unreadable_body) AS raw_text",
            "fault",
        )
    )
