import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from sitecast.llm.queries import BYTE_VOCABULARY, BYTE_VOCABULARY_END_ID
from sitecast.llm.token_shards import (
    Shard,
    best_fit_decreasing,
    read_token_pieces,
    write_token_shards,
)
from sitecast.llm.tokenization import tokenizer_file
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text


def write(docs_df, output_dir, end_id=BYTE_VOCABULARY_END_ID, **options):
    return write_token_shards(
        docs_df,
        tokenizer_file(BYTE_VOCABULARY),
        str(output_dir),
        end_id,
        128,
        **options,
    )


def test_shards_round_trip_all_texts(spark, tmp_path):
    rng = random.Random(1)
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(rng, rng.randrange(80)) for _ in range(200)]
        + [generate_text(rng, 200_000)]
    )
    index_rows = write(documents(spark, texts), tmp_path, shard_tokens=1000).collect()
    ids_by_doc = defaultdict(list)
    for row in sorted(read_token_pieces(spark, str(tmp_path)).collect()):
        assert row.start == len(ids_by_doc[row.doc_id]) == 128 * row.piece
        ids_by_doc[row.doc_id] += row.ids
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_VOCABULARY))
    decoded = [
        tokenizer.decode(ids_by_doc[doc_id], skip_special_tokens=False)
        for doc_id in range(len(texts))
    ]
    assert decoded == [f"{text or ''}<|endoftext|>" for text in texts]

    matrices = [
        np.load(path, mmap_mode="r") for path in tmp_path.glob("shards/*/input_ids.npy")
    ]
    assert len(matrices) == len({row.shard for row in index_rows}) > 3
    assert {(matrix.dtype.name, matrix.shape[1]) for matrix in matrices} == {
        ("uint16", 128)
    }


def test_shard_write_is_idempotent_and_stores_expected_arrays(tmp_path):
    lengths = np.array([2, 4, 3, 1])
    placements = best_fit_decreasing(lengths, 6)
    shard = Shard.assemble(
        np.arange(1, 11, dtype="<u2"), lengths, *placements, width=6, pad_id=99
    )
    name = shard.write(tmp_path.as_uri(), "0")
    assert (
        shard.write(tmp_path.as_uri(), "0") == name
        and len(list((tmp_path / "shards" / name).iterdir())) == 3
    )
    loaded_shard = Shard.read(tmp_path.as_uri(), name)
    assert loaded_shard.input_ids.tolist() == [
        [3, 4, 5, 6, 1, 2],
        [7, 8, 9, 10, 99, 99],
    ]
    assert loaded_shard.position_ids.tolist() == [
        [0, 1, 2, 3, 0, 1],
        [0, 1, 2, 0, -1, -1],
    ]
    assert loaded_shard.cu_seqlens.tolist() == [0, 4, 6, 9, 10, 12]


def test_handles_duplicate_rows_null_doc_ids_and_token_ids_above_uint16(
    spark, tmp_path
):
    write(
        documents(spark, ["a", "a", "a", None], [1, 1, 1, None]),
        tmp_path,
        end_id=70_000,
    )
    pieces = read_token_pieces(spark, str(tmp_path)).collect()
    assert Counter((row.doc_id, *row.ids) for row in pieces) == {
        (1, 64, 70_000): 3,
        (None, 70_000): 1,
    }
    assert len({(row.shard, row.row, row.offset) for row in pieces}) == 4


def test_accepts_empty_input_and_rejects_overwriting_completed_output(spark, tmp_path):
    assert (
        write(documents(spark, []), tmp_path).collect()
        == read_token_pieces(spark, str(tmp_path)).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="exists"):
        write(documents(spark, ["text"]), tmp_path)


@settings(max_examples=200)
@given(st.lists(st.integers(1, 16), min_size=1))
def test_best_fit_decreasing_matches_linear_search(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max((load for load in loads if load + length <= 16), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    row_indices, _ = best_fit_decreasing(np.array(lengths), 16)
    assert sorted(np.bincount(row_indices, lengths)) == sorted(loads)
