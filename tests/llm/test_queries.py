"""Test the corpus queries on the sample tables against SQL, tokenizer library and pure Python references."""

import hashlib
import zlib
from collections import Counter
from statistics import fmean

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sitecast.llm import plain_sql, queries
from sitecast.llm.tokenization import tokenizer_file
from tests.llm.test_language import reference_ppm_bits
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_pii import REFERENCE_RULES, find_reference_spans
from tests.support.compare import assert_results_equal, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def folder(data_dirs):
    return data_dirs["small"]


@pytest.fixture(scope="module")
def docs(folder):
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def encode_with_reference(docs, vocabulary):
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    return {
        doc["doc_id"]: tokenizer.encode(doc["text"], add_special_tokens=False).ids
        for doc in docs
    }


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.embedding_neighbors, plain_sql.EMBEDDING_NEIGHBORS, "embeddings"),
        (queries.warc_round_trip, plain_sql.WARC_ROUND_TRIP, "pages"),
    ],
    ids=["neighbors", "warc"],
)
def test_query_matches_reference_sql(spark, folder, query, statement, table):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        assert_results_equal(
            query(spark, folder), connection.sql(statement).to_arrow_table()
        )


def test_duplicate_classes(spark, folder, docs):
    ids = [doc["doc_id"] for doc in docs]
    clusters = brute_force_clusters([doc["text"] for doc in docs], "log")
    cluster_sizes = Counter(clusters.values())
    actual = queries.duplicate_classes(spark, folder).toArrow()
    expected = [
        (ids[i], ids[root], cluster_sizes[root], i == root)
        for i, root in clusters.items()
    ]
    assert (
        collect_sorted_rows(actual, "doc_id", "class_id", "class_size", "keep")
        == expected
    )
    for size, num_links, similarity in collect_sorted_rows(
        actual, "class_size", "n_links", "similarity"
    ):
        assert (
            (num_links, similarity) == (0, None)
            if size == 1
            else 0 < num_links < size and 0.8 <= similarity <= 1
        )


def test_bpe_round_trip(spark, folder, docs):
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(doc["text"]))
        for doc, (doc_id, ids) in zip(
            docs,
            encode_with_reference(docs, queries.BYTE_VOCABULARY).items(),
            strict=True,
        )
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, folder)) == expected


def test_sentence_piece_round_trip(spark, folder, docs):
    processor = SentencePieceProcessor(
        model_file=tokenizer_file(queries.PIECE_VOCABULARY)
    )
    expected = [
        (
            doc["doc_id"],
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(processor.decode(ids)),
        )
        for doc, ids in zip(
            docs, processor.encode([doc["text"] for doc in docs]), strict=True
        )
    ]
    assert (
        collect_sorted_rows(queries.sentence_piece_round_trip(spark, folder))
        == expected
    )


def test_phrase_collocations_match_reference_sql(spark, data_dirs):
    expected = run_sql(data_dirs["medium"], plain_sql.PHRASE_COLLOCATIONS)
    assert expected.num_rows > 0
    assert_results_equal(
        queries.phrase_collocations(spark, data_dirs["medium"]), expected
    )


def test_pii_spans_match_regex_reference(spark, folder, docs):
    for doc, row in zip(
        docs, collect_sorted_rows(queries.pii_spans(spark, folder)), strict=True
    ):
        spans = find_reference_spans(doc["text"])
        span_strings, kind_counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(kind for kind, _, _ in spans)
        assert row[:6] == (
            doc["doc_id"],
            *(kind_counts[kind] for kind in REFERENCE_RULES),
            sha256(",".join(span_strings)),
        )
        assert set(span_strings) <= set(row[6].split(","))
        assert row[7] == (len(row[6].split(",")) if row[6] else 0)


@pytest.mark.parametrize(
    ("query", "vocabulary", "end_id", "sequence"),
    [
        (queries.packed_sequences, queries.WORD_VOCABULARY, 0, "sequence_id"),
        (
            queries.token_shard_index,
            queries.BYTE_VOCABULARY,
            queries.BYTE_VOCABULARY_END_ID,
            "(shard, row)",
        ),
    ],
    ids=["packing", "shards"],
)
def test_pieces_match_reference_and_are_packed_tightly(
    spark, folder, docs, query, vocabulary, end_id, sequence
):
    expected = []
    for doc_id, ids in encode_with_reference(docs, vocabulary).items():
        for start in range(0, len(ids) + 1, 2048):
            piece = [*ids, end_id][start : start + 2048]
            expected.append(
                (
                    doc_id,
                    start,
                    len(piece),
                    zlib.crc32(b"".join(n.to_bytes(4, "little") for n in piece)),
                )
            )
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "offset",
        f"{sequence} AS sequence_id",
    )
    rows = sorted(query(spark, folder).selectExpr(*columns).collect())
    assert [row[:4] for row in rows] == expected
    assert (
        count_gapless_sequences(rows, 2048)
        <= sum(row.length for row in rows) / 2048 + 2
    )


def test_predicts_language_of_held_out_documents(spark, folder, docs):
    rows = collect_sorted_rows(queries.predicted_languages(spark, folder))
    assert [row[1] for row in rows] == [
        zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0 for doc in docs
    ]
    assert (
        fmean(
            row[2] == doc["lang"] for doc, row in zip(docs, rows, strict=True) if row[1]
        )
        >= 0.95
    )
    assert all(0 <= row[3] <= 1 for row in rows)

    train_docs = [doc for doc, row in zip(docs, rows, strict=True) if not row[1]]
    doc, (_, _, lang, _, bits_per_byte) = next(
        pair for pair in zip(docs, rows, strict=True) if pair[1][1]
    )
    expected_bits = reference_ppm_bits(
        [train_doc["text"] for train_doc in train_docs if train_doc["lang"] == lang],
        doc["text"],
    )
    assert bits_per_byte * len(doc["text"].encode()) == pytest.approx(expected_bits)


def test_rendering_deduplicates_per_turn_conversation_snapshots(
    spark, folder, tmp_path
):
    turns = pq.read_table(f"{folder}/conversations.parquet")
    snapshots = duckdb.from_arrow(turns).query(
        "turns",
        "SELECT said.* REPLACE (conv_id * 1000 + last.turn AS conv_id) "
        "FROM turns said JOIN turns last USING (conv_id) WHERE said.turn <= last.turn",
    )
    snapshots.write_parquet(str(tmp_path / "conversations.parquet"))
    rendered_by_id = {}
    for conv_id, _, role, text in collect_sorted_rows(turns):
        rendered_by_id[conv_id] = (
            f"{rendered_by_id.get(conv_id, '')}<|im_start|>{role}\n{text}<|im_end|>\n"
        )
    distinct_texts = set(rendered_by_id.values())
    expected = sorted(
        (text,)
        for text in distinct_texts
        if not any(other.startswith(text) for other in distinct_texts - {text})
    )
    for data_dir in (folder, str(tmp_path)):
        assert (
            collect_sorted_rows(queries.rendered_conversations(spark, data_dir), "text")
            == expected
        )
