"""Compare Spark and DuckDB results by column names, types and rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error

from lapledger.definitions import inline_sql_dependencies
from lapledger.sources.schemas import INPUT_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the input tables, inlining the definitions listed on its `-- uses:` line."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(inline_sql_dependencies(sql)))


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return _sorted_rows((frame.select(*columns) if columns else frame).toArrow())


def make_failing_df(frame: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return frame.where(raise_error("made-up outage").isNull())


def assert_frame_equal(frame: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding differences."""
    actual = frame.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    if len(actual_rows) == len(expected_rows) and all(
        map(_rows_almost_equal, actual_rows, expected_rows)
    ):
        return
    extra = list(Counter(actual_rows) - Counter(expected_rows))
    missing = list(Counter(expected_rows) - Counter(actual_rows))
    raise AssertionError(
        f"{len(actual_rows)} rows for {len(expected_rows)}; unexpected {extra[:3]}, missing {missing[:3]}"
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_").split("[")[0])
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    tuples = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def _rows_almost_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
