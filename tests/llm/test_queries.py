"""Test the queries and the pipeline on a full corpus against simple reference implementations."""

import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from lapledger.llm import queries
from lapledger.llm.columns import read_tokenizer_file
from lapledger.llm.packing import assemble_sequences
from lapledger.storage.folders import materialize
from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.llm.test_jaccard import reference_components, reference_shingles
from tests.llm.test_quality import COUNT_COLUMNS, reference_counts

TABLES = "documents", "labels", "pages", "embeddings"


def read(data_dir, table, *columns):
    values = (
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
        .to_pydict()
        .values()
    )
    return sorted(zip(*values, strict=True))


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def texts(season):
    return dict(read(season, "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(queries.WORD_VOCABULARY_FILE))
    return {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }


def test_piece_round_trips(spark, season, texts):
    tokenizer = SentencePieceProcessor(
        model_proto=read_tokenizer_file(queries.PIECE_MODEL_FILE)
    )
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_eos=True)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), tokenizer.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert rows(queries.piece_round_trips(spark, season)) == expected


def test_language_accuracy_on_held_out_documents(spark, season):
    labels = dict(read(season, "documents", "doc_id", "lang"))
    actual = rows(
        queries.document_languages(spark, season), "doc_id", "held_out", "lang_pred"
    )
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels
    ]
    assert (
        np.mean(
            [
                labels[doc_id] == predicted
                for doc_id, held_out, predicted in actual
                if held_out
            ]
        )
        > 0.98
    )


def test_page_texts(spark, season):
    articles = [
        re.search("(?s)<article>.*</article>", page)[0]
        for _, page in read(season, "pages", "page_id", "html")
    ]
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert [row[2:] for row in rows(queries.page_texts(spark, season))] == [
        (text, len(text)) for text in expected
    ]


def test_token_records(spark, season, token_ids):
    starts = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(token_ids.items(), starts)
    ]
    assert rows(queries.token_records(spark, season)) == expected


def test_document_quality(spark, season, texts):
    actual = rows(
        queries.document_quality(spark, season),
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
    )
    assert [row[:6] for row in actual] == [
        (doc_id, *reference_counts(text)) for doc_id, text in texts.items()
    ]
    labels = dict(read(season, "labels", "doc_id", "quality"))
    assert all(
        kept == (labels[doc_id] == 1 and not failed)
        for doc_id, *_, failed, kept in actual
        if doc_id in labels
    )


def test_embedding_neighbours(spark, season):
    vec_ids, vectors = map(
        np.array, zip(*read(season, "embeddings", "vec_id", "embedding"), strict=True)
    )
    expected = [
        (vec_ids[query], rank, neighbour)
        for query in np.flatnonzero(vec_ids % 100 == 0)
        for rank, neighbour in enumerate(
            vec_ids[np.linalg.norm(vectors - vectors[query], axis=1).argsort()[1:11]], 1
        )
    ]
    assert rows(queries.embedding_neighbours(spark, season).drop("score")) == expected


def test_document_licences(spark, season, texts):
    markers = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
        "Proprietary": "All rights",
    }
    expected = [
        (doc_id, [family for family, marker in markers.items() if marker in text])
        for doc_id, text in texts.items()
    ]
    assert (
        rows(queries.document_licences(spark, season), "doc_id", "licences") == expected
    )


def test_url_verdicts(spark, season, capsys):
    verdicts_df = queries.url_verdicts(spark, season)
    verdicts_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    listed_rules = {
        "example.net/en/": "allow",
        "example.com/de/": "block",
        "org/fr/": "allow",
        "net/": "block",
    }
    for (page_id, url), actual in zip(
        read(season, "pages", "page_id", "url"), rows(verdicts_df), strict=True
    ):
        rule = next((rule for rule in listed_rules if f".{rule}" in url), None)
        assert actual[:4] == (
            page_id,
            *re.search("://([^/]*)([^?#]*)", url).groups(),
            rule,
        )
        assert rule is None or actual[4] == listed_rules[rule]


def test_packed_documents(spark, season, token_ids):
    packed_df = queries.packed_documents(spark, season)
    chunks = [
        (doc_id, start, ids[start : start + 4096])
        for doc_id, ids in token_ids.items()
        for start in range(0, len(ids), 4096)
    ]
    expected = [
        (doc_id, start // 4096, start, len(ids), checksum(ids))
        for doc_id, start, ids in chunks
    ]
    assert [row[:5] for row in rows(packed_df)] == expected
    sequence_lengths = {}
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length
    assert max(sequence_lengths.values()) == 4096 and len(sequence_lengths) == -(
        -sum(sequence_lengths.values()) // 4096
    )


def test_near_copy_groups(spark, season, texts):
    expected = reference_components(
        [set(map(hash, reference_shingles(text))) for text in texts.values()]
    )
    assert rows(queries.near_copy_groups(spark, season)) == expected


def test_each_stage_transforms_previous_stage_output(spark, small_season):
    source_df = spark.read.parquet(f"{small_season}/documents.parquet")
    edge_cases_df = documents(
        spark, EDGE_CASE_TEXTS, doc_id=range(-len(EDGE_CASE_TEXTS), 0)
    )
    docs_df = with_conflicting_columns(
        source_df.union(source_df).unionByName(edge_cases_df, allowMissingColumns=True),
        "score",
        "kept",
        "ids",
    )
    snapshots = [rows(docs_df)]
    for _, stage in corpus_pipeline.STAGES:
        snapshots.append(
            rows(docs_df := materialize(stage(spark, docs_df, small_season)))
        )
    input_rows, language_filtered, quality_filtered, deduplicated, packed = snapshots
    assert (
        set(input_rows)
        > set(language_filtered)
        > set(quality_filtered)
        > set(deduplicated)
    )
    assert all(
        row[1] is None or len(row[1].split()) < 20
        for row in set(input_rows) - set(language_filtered)
    )
    labels = dict(read(small_season, "labels", "doc_id", "quality"))
    assert all(
        labels.get(row[0], 1) == 1 and len(row[1].split()) >= 50
        for row in quality_filtered
    )
    components = reference_components(
        [reference_shingles(row[1]) for row in quality_filtered]
    )
    assert deduplicated == [
        quality_filtered[index] for index, _, label in components if index == label
    ]
    assert [row[0] for row in packed if row[1] == 0] == [row[0] for row in deduplicated]


def test_drops_long_texts_in_unknown_languages(spark, small_season):
    # Synthetic texts: a script and a language absent from the training data, plus gibberish.
    unknown_texts = [
        "слово за словом " * 99,
        "hyvää huomenta kaikille ystäville " * 99,
        "qzx wvk jjq xkcd " * 99,
    ]
    source_df = spark.read.parquet(f"{small_season}/documents.parquet")
    is_held_out = col("doc_id") % 10 == 0
    known_texts = [
        text
        for (text,) in rows(source_df.where(is_held_out), "text")
        if len(text.split()) >= 20
    ]
    unlabelled_df = documents(
        spark,
        unknown_texts + known_texts,
        doc_id=range(-len(unknown_texts + known_texts), 0),
    )
    docs_df = source_df.where(~is_held_out).unionByName(
        unlabelled_df, allowMissingColumns=True
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, small_season)
    assert (
        known_texts
        and [text for (text,) in rows(filtered_df.where("doc_id < 0"), "text")]
        == known_texts
    )


def test_packing_stage_preserves_all_tokens(spark, season, token_ids):
    docs_df = spark.read.parquet(f"{season}/documents.parquet")
    packed_df = materialize(corpus_pipeline.pack_sequences(spark, docs_df, season))
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    actual = {}
    for doc_id, _, sequence_id, offset, length in rows(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        actual.setdefault(doc_id, []).extend(
            np.frombuffer(sequences[sequence_id], "<u4")[
                offset : offset + length
            ].tolist()
        )
    assert actual == token_ids


def test_empty_tables_give_empty_results(spark, season, tmp_path):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{season}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    jobs = [
        corpus_pipeline.run,
        queries.url_verdicts,
        queries.embedding_neighbours,
        queries.token_records,
    ]
    with ThreadPoolExecutor() as pool:
        assert list(pool.map(lambda job: job(spark, str(tmp_path)).count(), jobs)) == [
            0
        ] * len(jobs)
