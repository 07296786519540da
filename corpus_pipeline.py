"""Corpus preprocessing pipeline: language filtering, quality filtering, near-deduplication and sequence packing.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Filter stages do not
modify the rows they retain. `sf_dir` is the corpus directory, from which a stage reads any other tables it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from lapledger.llm.columns import filter_by_annotation
from lapledger.llm.jaccard import drop_near_duplicates
from lapledger.llm.language import (
    matches_predicted_language,
    identify_languages,
    train_language_model,
)
from lapledger.llm.packing import split_into_pieces, pack_pieces
from lapledger.llm.quality import fit_quality_model, score_quality
from lapledger.llm.queries import load_word_encoder
from lapledger.llm.tables import read_corpus_table, trusted_documents
from lapledger.llm.tokens import tokenize
from lapledger.storage.folders import new_temp_path, overwrite_parquet

MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or cannot be classified as one of the labelled languages.

    The top language must reach `MIN_LANGUAGE_SCORE`, and its model must compress the text about as well as it does
    text in that language. If no document has a `lang` label, all documents are dropped.
    """
    model = train_language_model(docs)
    is_known = (col("score") >= MIN_LANGUAGE_SCORE) & matches_predicted_language(model)
    return filter_by_annotation(
        docs, lambda texts: identify_languages(texts, model), is_known
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or dissimilar to the trusted documents."""
    model = fit_quality_model(docs, trusted_documents(spark, sf_dir))
    return filter_by_annotation(
        docs, lambda texts: score_quality(texts, model), col("kept")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, split them into pieces and pack those into sequences of 4,096 tokens.

    Each piece retains its token `ids`, so `assemble_sequences` can build one row per sequence from the result alone.
    """
    pieces = split_into_pieces(tokenize(docs, load_word_encoder()))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to shared storage as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = overwrite_parquet(stage(spark, docs, sf_dir), new_temp_path(spark, name))
    return docs
