"""Build the fetcher's next requests to the game service, batched to fit the service's size limits."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    desc,
    expr,
    length,
    lit,
    replace,
    url_encode,
)

from lapledger.league.catalog import explode_playlist
from lapledger.league.roster import clean_roster_rows, resolve_account_ids
from lapledger.operators.ordering import (
    Running,
    with_global_row_number,
    with_group_row_number,
    with_preceding_aggregates,
)
from lapledger.plans.league import League
from lapledger.storage.folders import resolve_output_folder, overwrite_parquet

KEYS_PER_REQUEST = 200
# The service rejects URLs of this length or longer.
MAX_URL_LENGTH = 8000
# Characters reserved for the parts of the URL that the fetcher adds around the key list.
BASE_URL_RESERVED_LENGTH = 300
NAME_SERVICE_URL = "https://names.example/ids?"
# Names are packed in chunks (runs) sized to fill this many requests. A chunk's last request may be only partly full.
REQUESTS_PER_RUN = 32


def percent_encode(col_name: str) -> Column:
    """Percent-encode every UTF-8 byte as %XX, except ASCII letters, digits and `-._~`."""
    encoded = url_encode(col_name)
    for form_encoded, replacement in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = replace(encoded, lit(form_encoded), lit(replacement))
    return encoded


def pack_requests(
    items_df: DataFrame, group_cols: Sequence[str], room: int
) -> DataFrame:
    """Pack each group's rows into batches of `items` whose joined `part` values fit in `room` characters.

    Parts are joined with a one-character separator. Rows are packed greedily in `key` order, starting a new batch
    whenever the next part does not fit. An oversized part gets its own batch. Callers must keep groups small,
    because each one is collected into a single row.
    """
    grouped_df = items_df.groupBy(*group_cols).agg(
        expr("sort_array(collect_list(struct(key, part))) AS items")
    )
    initial_state = f"named_struct('firsts', cast(array() AS array<int>), 'used', {room}, 'seen', 0)"
    merge_expr = f"""(so_far, item) -> if(
        so_far.used + 1 + length(item.part) <= {room},
        struct(so_far.firsts, so_far.used + 1 + length(item.part) AS used, so_far.seen + 1 AS seen),
        struct(array_append(so_far.firsts, so_far.seen) AS firsts, length(item.part) AS used, so_far.seen + 1 AS seen)
    )"""
    slice_expr = "(first, place) -> slice(items, first + 1, coalesce(get(done.firsts, place + 1), done.seen) - first)"
    batches_expr = f"aggregate(items, {initial_state}, {merge_expr}, done -> transform(done.firsts, {slice_expr}))"
    return grouped_df.selectExpr(*group_cols, f"explode({batches_expr}) AS items")


def batch_requests(
    keys_df: DataFrame,
    size: int = KEYS_PER_REQUEST,
    room: int = MAX_URL_LENGTH - BASE_URL_RESERVED_LENGTH - 1,
) -> DataFrame:
    """Batch each `endpoint`'s `key` values into one row per request, sorted, URL-encoded and comma-separated.

    A batch has at most `size` keys and `room` characters. A key longer than `room` gets a null `request_no`.
    """
    numbered_df = with_group_row_number(keys_df, ["endpoint"], ["key"], "position")
    items_df = numbered_df.selectExpr(
        "endpoint", f"position div {size} AS run", "key", "url_encode(key) AS part"
    )
    batches_df = pack_requests(items_df, ["endpoint", "run"], room).selectExpr(
        "endpoint",
        "items[0].key AS first",
        "bigint(size(items)) AS key_count",
        "array_join(items.part, ',') key_list",
    )
    requests_df = with_group_row_number(
        batches_df, ["endpoint"], [length("key_list") > room, "first"], "place"
    )
    return requests_df.selectExpr(
        "endpoint",
        f"if(length(key_list) <= {room}, place + 1, NULL) AS request_no",
        "key_count",
        "key_list",
    )


def name_requests(names_df: DataFrame, prefix: str = NAME_SERVICE_URL) -> DataFrame:
    """Build lookup requests for distinct `username` values, each with its `request_no`, full `url` and `items`.

    A name too long to fit in a URL gets its own row with a null `request_no` and `url`.
    """
    max_query_length = MAX_URL_LENGTH - 1 - len(prefix)
    query_param = concat(lit("displayName[]="), percent_encode("username"))
    items_df = names_df.select(col("username").alias("key"), query_param.alias("part"))
    cumulative_length = Running.sum(
        f"if(length(part) <= {max_query_length}, length(part) + 1, 0)"
    )
    chunk_expr = f"if(length(part) <= {max_query_length}, string(before div {REQUESTS_PER_RUN * (max_query_length + 1)}), part)"
    chunked_df = with_preceding_aggregates(
        items_df, [], ["key"], before=cumulative_length
    ).withColumn("run", expr(chunk_expr))
    batches_df = pack_requests(chunked_df, ["run"], max_query_length).withColumn(
        "fits", expr(f"length(items[0].part) <= {max_query_length}")
    )
    numbered_df = with_global_row_number(
        batches_df, [desc("fits"), expr("items[0].key")], "request_no"
    )
    url = concat(lit(prefix), array_join("items.part", "&"))
    return numbered_df.withColumn("url", url).selectExpr(
        "if(fits, request_no, NULL) AS request_no",
        "if(fits, url, NULL) AS url",
        "items",
    )


def fetch_requests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the next fetch's requests: IDs for unresolved names, details for unknown maps, records for the catalog."""
    league = League(spark, data_dir)
    names_df = (
        clean_roster_rows(league.table("team_list")).select("username").distinct()
    )
    map_uids_df = (
        explode_playlist(league.campaigns).select("map_uid").dropna().distinct()
    )
    keys_by_endpoint = {
        "accounts": names_df.join(
            resolve_account_ids(league.table("account_lookups")),
            "username",
            "left_anti",
        ),
        "details": map_uids_df.join(
            league.table("map_details").select("map_uid").distinct(),
            "map_uid",
            "left_anti",
        ),
        "records": league.catalog.select("map_id").distinct(),
    }
    endpoint_dfs = (
        keys_df.toDF("key").withColumn("endpoint", lit(endpoint))
        for endpoint, keys_df in keys_by_endpoint.items()
    )
    requests_df = batch_requests(reduce(DataFrame.unionByName, endpoint_dfs))
    return overwrite_parquet(
        requests_df, resolve_output_folder(spark, out, "fetch_requests")
    )


def name_lookup_requests(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    prefix: str = NAME_SERVICE_URL,
) -> DataFrame:
    """Write the name service requests for a forced roster rebuild, and return each username's request number."""
    names_df = (
        clean_roster_rows(League(spark, data_dir).table("team_list"))
        .select("username")
        .distinct()
    )
    stored_df = overwrite_parquet(
        name_requests(names_df, prefix),
        resolve_output_folder(spark, out, "name_requests"),
    )
    with_length_df = stored_df.withColumn("url_length", length("url").cast("bigint"))
    return with_length_df.selectExpr(
        "inline(items) AS (username, parameter)", "request_no", "url_length"
    )
