"""Queries that run each corpus operator on a full table from a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_extract

from lapledger.llm.columns import read_tokenizer_file
from lapledger.llm.jaccard import JaccardJoin
from lapledger.llm.language import identify_languages, train_language_model
from lapledger.llm.licences import scan_licences, train_licence_model
from lapledger.llm.main_text import extract_main_text
from lapledger.llm.neighbours import find_nearest_neighbours
from lapledger.llm.packing import split_into_pieces, pack_pieces
from lapledger.llm.pieces import PieceCodec, encode_pieces
from lapledger.llm.quality import fit_quality_model, score_quality
from lapledger.llm.records import read_records, write_records
from lapledger.llm.tables import read_corpus_table, trusted_documents
from lapledger.llm.tokens import TOKEN_ID_DTYPE, TextEncoder, tokenize
from lapledger.llm.urls import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    mine_rules,
    extract_path,
)
from lapledger.operators.joins import skew_join
from lapledger.storage.folders import resolve_output_folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
LISTED_URL_RULES = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through SentencePiece, returning id and text digests and the bytes its spans cover."""
    codec = PieceCodec(read_tokenizer_file(PIECE_MODEL_FILE, tokenizer_dir))
    return encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), codec, decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(ids, ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(element_at(ends, -1) - starts[0]) AS covered_bytes",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. A quarter of the documents are held out of training to measure accuracy."""
    documents = read_corpus_table(spark, data_dir, "documents")
    documents = documents.withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 4 == 2
    )
    predictions_df = identify_languages(
        documents, train_language_model(documents.where("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids as binary records, then read them back and summarize each document."""
    folder = resolve_output_folder(spark, out, "token_records")
    write_records(
        read_corpus_table(spark, data_dir, "documents"),
        folder,
        load_word_encoder(tokenizer_dir),
    )
    summary_exprs = (
        f"length(ids) div {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )
    return read_records(spark, folder).selectExpr("doc_id", "start", *summary_exprs)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes a filter fitted on the trusted documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_quality(
        documents, fit_quality_model(documents, trusted_documents(spark, data_dir))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where("vec_id % 100 = 0"), k=10
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families declared in each document and the paragraphs that declare them."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return scan_licences(documents, train_licence_model(documents)).select(
        "doc_id", "licences", "findings"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to rules mined from pages of labelled documents.

    The last number in a page's URL path is its document id. Pages of low-quality or toxic documents should be blocked.
    """
    pages, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("pages", "labels")
    )
    doc_id = (
        regexp_extract(extract_path("url"), r"(?<!\d)(\d++)\D*+$", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    block_flags_df = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "quality = 0 OR toxic = 1 AS blocked"
    )
    mined_rules = mine_rules(
        skew_join(pages.select("url", doc_id).dropna(), block_flags_df, "doc_id")
    )
    classified_df = classify_urls(
        pages.select("page_id", "url"), mined_rules, LISTED_URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 4,096-token training sequences and return the position of each piece."""
    return build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents"),
        load_word_encoder(tokenizer_dir),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).components()


def load_word_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the encoder used for token records and packed sequences."""
    return TextEncoder(
        read_tokenizer_file(WORD_VOCABULARY_FILE, tokenizer_dir), EOS_TOKEN_ID
    )


def build_packing_manifest(documents: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return each piece with its packed position. Token ids are replaced by a checksum to avoid shuffling them."""
    pieces = split_into_pieces(tokenize(documents, encoder))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
