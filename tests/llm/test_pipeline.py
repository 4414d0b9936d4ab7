import random
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct
from tokenizers import Tokenizer

import corpus_pipeline
from sitecast.errors import UnsafeWriteError
from sitecast.llm.queries import WORD_VOCABULARY
from sitecast.llm.tokenization import tokenizer_file
from sitecast.session import checkpoint, small_frame
from tests.llm.texts import generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_chains_stages_and_resumes_after_interruption(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 150) for _ in range(20)]
    # The email address is synthetic.
    pii_text = f"{generate_text(rng, 50)} jo@example.org"
    edge_cases = [
        None,
        "",
        "12345 !!!",
        clean_texts[0],
        f"{clean_texts[1]} there",
        pii_text,
        generate_text(rng, 250_000),
    ]
    rows = [
        (i, text, "en" if i % 5 else None, None, None)
        for i, text in enumerate(clean_texts + edge_cases)
    ]
    source_df = small_frame(
        spark,
        [*rows, rows[2], (99, "日本語のテキスト", None, "web", 8)],
        DOCUMENTS_SCHEMA,
    )
    docs_df = source_df = source_df.selectExpr(
        "*", "'extra' AS row", "map('a', 1) AS class_id", "0.5 AS score"
    )

    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == source_df.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        sorted([*range(20), 2, 23, 24, 25, 26]),
        [*range(20), 25, 26],
        [*range(20), 25, 26],
    ]
    changed_rows = [row for row in docs_df.collect() if row.text != rows[row.doc_id][1]]
    assert [
        (row.doc_id, row.text[-8:], row.n_chars - len(row.text)) for row in changed_rows
    ] == [(25, " <EMAIL>", 0)]
    assert {row.lang for row in docs_df.collect()} == {"en"}

    source_df.write.parquet(str(tmp_path / "documents.parquet"))
    output_dir = str(tmp_path / "output")
    stages = corpus_pipeline.STAGES
    failing_stage = Mock(side_effect=InterruptedError)
    with patch.object(
        corpus_pipeline, "STAGES", [*stages[:2], ("pii", failing_stage)]
    ), pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    with patch.object(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in stages[:2]), *stages[2:]],
    ):
        packed_df = corpus_pipeline.run(spark, str(tmp_path), output_dir)
    with pytest.raises(UnsafeWriteError):
        corpus_pipeline.run(spark, str(tmp_path / "other"), output_dir)
    assert sorted(packed_df.collect()) == sorted(
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)).collect()
    )
    assert packed_df.agg(count_distinct("doc_id"), F.max("length")).first() == (
        22,
        2048,
    )

    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_VOCABULARY))
    sequences = {
        row.sequence_id: row.ids
        for row in corpus_pipeline.read_training_sequences(spark, output_dir).collect()
    }
    pieces = [
        (row.doc_id, sequences[row.sequence_id][row.offset :][: row.length])
        for row in sorted(packed_df.collect())
    ]
    assert sum(len(ids) for _, ids in pieces) == sum(map(len, sequences.values()))
    for doc in docs_df.collect():
        *ids, end_id = (
            token for doc_id, piece in pieces if doc_id == doc.doc_id for token in piece
        )
        # This tokenizer does not preserve case or whitespace.
        decoded = tokenizer.decode(ids).replace("</w>", " ")
        assert end_id == 0 and "".join(decoded.split()) == "".join(
            doc.text.lower().split()
        )


def test_drops_documents_with_ambiguous_language(spark):
    rows = [(1, "same text", "xx", None, 9), (2, "same text", "yy", None, 9)]
    assert (
        corpus_pipeline.keep_known_languages(
            spark, small_frame(spark, rows, DOCUMENTS_SCHEMA), ""
        ).collect()
        == []
    )


@pytest.mark.parametrize("rows", [[], [(None,) * 5]], ids=["empty", "nulls"])
def test_empty_or_all_null_corpus_returns_no_rows(spark, tmp_path, rows):
    small_frame(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
