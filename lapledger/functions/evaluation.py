"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(value: Column) -> Column:
    """Wrap an expression so that it is evaluated only once per row.

    Spark inlines an ordinary expression into every filter that references it, which doubles the cost of parsing.
    Generator output is never inlined. Like any generator, this must be a top-level column of its `select`.
    """
    return explode(array(value))
