"""Readers for the tables in a corpus directory.

documents   doc_id, text, lang, source, n_chars
labels      doc_id, quality and toxic (each 0 or 1), for a subset of the documents
pages       page_id, url, html
embeddings  vec_id, embedding
"""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `TABLE.parquet`, which may be a file or a directory, keeping any extra columns."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `doc_id` of documents that are labelled high quality and not labelled toxic."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .where("quality = 1 AND NOT toxic <=> 1")
        .select("doc_id")
    )
