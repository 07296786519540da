"""Integer surrogate keys that replace long string IDs while large tables are shuffled, sorted and joined."""

from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, lit, when, xxhash64

from lapledger.operators.joins import skew_join
from lapledger.operators.ordering import with_global_row_number
from lapledger.storage.folders import materialize

ID_COLUMNS = ("map_id", "account_id", "player_id")


def _get_string_id_columns(df: DataFrame) -> list[str]:
    return [
        name for name, dtype in df.dtypes if name in ID_COLUMNS and dtype == "string"
    ]


@dataclass(frozen=True, eq=False)
class IdCodes:
    """A collision-free 64-bit encoding of every `_id` in the dictionary table `book`.

    Codes are hashes, so rows can be encoded on read without a join. Codes preserve equality but not sort order; use
    ranks where the order of the IDs matters.
    """

    book: DataFrame
    attempt: int = 0

    @classmethod
    def covering(cls, *tables: DataFrame, keep_book: bool = True) -> "IdCodes":
        """Build codes for the string `ID_COLUMNS` of the tables, retrying with a different hash on a collision.

        If `keep_book` is false, the dictionary is not materialized, so decoding rescans the tables.
        """
        id_dfs = (
            df.select(explode(array(_get_string_id_columns(df))).alias("_id"))
            for df in tables
        )
        distinct_ids = reduce(DataFrame.union, id_dfs).dropna().distinct()
        distinct_ids = materialize(distinct_ids) if keep_book else distinct_ids
        return next(
            codes
            for codes in (cls(distinct_ids, attempt) for attempt in count())
            if codes._are_distinct()
        )

    def code(self, column: str) -> Column:
        """Return the code for the ID in `column`, or null if the ID is null."""
        return when(isnotnull(column), xxhash64(*[lit(0)] * self.attempt, column))

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode the `ID_COLUMNS` that are still strings. All of their IDs must be in `book`."""
        return df.withColumns(
            {column: self.code(column) for column in _get_string_id_columns(df)}
        )

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the codes in `columns` with the original IDs."""
        return _map_ids(df, columns, self.book.select(self.code("_id"), "_id"))

    def to_ranks(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the codes in `columns` with order-preserving ranks."""
        return _map_ids(df, columns, self._ranks.select(self.code("_id"), "_rank"))

    def from_ranks(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the ranks in `columns` with the original IDs."""
        return _map_ids(df, columns, self._ranks.select("_rank", "_id"))

    @cached_property
    def _ranks(self) -> DataFrame:
        return with_global_row_number(self.book, ["_id"], "_rank")

    def _are_distinct(self) -> bool:
        return self.book.groupBy(self.code("_id")).count().where("count > 1").isEmpty()


def _map_ids(df: DataFrame, columns: tuple[str, ...], mapping: DataFrame) -> DataFrame:
    for column in columns:
        df = skew_join(df, mapping.toDF(column, "_meaning"), column, "left")
        df = df.withColumn(column, col("_meaning")).drop("_meaning")
    return df
