"""Strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, from_json, lit, when, xxhash64

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON value. The result is never null.

    Spark's parser stops after the first value and ignores trailing content. To detect that content, the text is
    wrapped in an array with its own hash as a sentinel, which must then parse as the second and last element.
    """
    sentinel = xxhash64(text).cast("string")
    elements = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return F.slice(elements, 2, 2).eqNullSafe(array(sentinel))


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON with the given schema. Malformed JSON yields null, never a partial result."""
    return when(is_valid_json(text), from_json(text, schema, STRICT_JSON_OPTIONS))
