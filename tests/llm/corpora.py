"""Small corpora for tests. All texts are synthetic."""

import random
import struct

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "one",
    "  two  words ",
    "It's NOT what you'd think... 'S 42% <|endoftext|> <|ENDOFTEXT|>x",
    "a=\u0338b J\u030c İ ΟΔΟΣ, e\u0301. “quoted.”",
    "no\u00a0break\u2003space\x85and\x1fcontrols\x00 ▁marked▁▁ twice",
    "中文，没有空格。🐌 𝔘 ﬁ ½ \ufffd \ufeff",
    "line\nline\r\nline\n \n \nline",
    "same same same same",
    "same same same same",
    "x" * 5000,
]


def generate_prose(
    rng: random.Random, num_words: int, syllables: str = "ba de ki lo mu na re si to vu"
) -> str:
    """Generate sentences of pseudowords from random syllables."""
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 9 + [",", ".", ".\n"]) for word in words)


def make_long_text() -> str:
    """Generate a text that exceeds the slice size used by Spark tasks."""
    return generate_prose(random.Random(0), 220_000)


def packed(ids: list[int] | None) -> bytes | None:
    """Serialize token IDs to their table storage format (little-endian uint32)."""
    return None if ids is None else struct.pack(f"<{len(ids)}I", *ids)


def documents(
    spark: SparkSession, texts: list[str | None], **extra_columns: list
) -> DataFrame:
    """Create a documents DataFrame. IDs are sequential from 0 unless a `doc_id` column is provided."""
    ids = pa.array(extra_columns.pop("doc_id", range(len(texts))), pa.int64())
    table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or temporary columns, or require quoting."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*names, "computed", "sealed", "a.b"))
    )
