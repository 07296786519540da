"""String column expressions for names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, get, lit, regexp_extract, split

from lapledger.functions.integers import floor_div

# Official maps are named like "CAMPAIGN - 07", and each block of five numbers is one difficulty level.
NUMBER_SEPARATOR = " - "
MAPS_PER_LEVEL = 5
UNKNOWN_LEVEL = -1

MAP_NUMBER_PATTERN = r"\A *([+-]?[0-9]{1,18}) *\z"


def map_level(
    map_name: Column | str = "map_name", maps_per_level: int = MAPS_PER_LEVEL
) -> Column:
    """Derive the difficulty level from the number in a map name: 0 for 1-5, 1 for 6-10 and so on, or -1 if absent."""
    number_part = get(split(map_name, NUMBER_SEPARATOR), 1)
    number = regexp_extract(number_part, MAP_NUMBER_PATTERN, 1).try_cast("bigint")
    return coalesce(floor_div(number - 1, maps_per_level), lit(UNKNOWN_LEVEL))


def is_non_empty(column: str) -> Column:
    """Return a filter predicate that matches strings that are neither null nor empty."""
    return expr(f"`{column}` <> ''")


def empty_to_null(column: str) -> Column:
    """Replace empty strings with null, preserving the column name."""
    return expr(f"nullif(`{column}`, '') AS `{column}`")
