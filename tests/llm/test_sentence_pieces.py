import random
import struct
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from sitecast.errors import SitecastError
from sitecast.llm import sentence_pieces
from sitecast.llm.piece_models import PieceType
from sitecast.llm.queries import PIECE_VOCABULARY
from sitecast.llm.sentence_pieces import (
    PieceVocabulary,
    SentencePieceCodec,
    merge_by_agenda,
)
from sitecast.llm.tokenization import tokenizer_file
from sitecast.session import small_frame
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return Path(tokenizer_file(PIECE_VOCABULARY)).read_bytes()


def build_serialised_model(pieces, model_type=2, adds_space=True, trims_spaces=True):
    """Build a SentencePiece model protobuf field by field, without byte fallback."""

    def encode_length_delimited(field_number, payload):
        return bytes([8 * field_number + 2, len(payload)]) + payload

    all_pieces = [
        ("<unk>", 0, PieceType.UNKNOWN),
        ("<s>", 0, PieceType.CONTROL),
        *pieces,
    ]
    entries = (
        encode_length_delimited(1, text.encode())
        + struct.pack("<BfBB", 21, score, 24, piece_type)
        for text, score, piece_type in all_pieces
    )
    settings = encode_length_delimited(
        2, bytes([24, model_type])
    ) + encode_length_delimited(3, bytes([24, adds_space, 32, trims_spaces]))
    return b"".join(encode_length_delimited(1, entry) for entry in entries) + settings


def assert_matches_sentencepiece(model_proto, texts, id_lists):
    processor = SentencePieceProcessor(model_proto=model_proto)
    vocabulary = PieceVocabulary(model_proto)
    encoded = vocabulary.encode(pa.array(texts)).to_pylist()
    assert encoded == processor.encode(texts)
    for batch in (encoded, id_lists):
        assert vocabulary.decode(
            pa.array(batch, pa.list_(pa.int32()))
        ).to_pylist() == list(map(processor.decode, batch))


def test_merges_highest_priority_pair_first_and_leftmost_on_ties():
    assert merge_by_agenda("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_by_agenda("aaaaa", {"aa": 1}) == ["aa", "aa", "a"]
    assert merge_by_agenda("abcd", {"bc": 3, "abc": 1, "bcd": 2}) == ["abc", "d"]
    assert merge_by_agenda("", {}) == []


def test_edge_case_texts_and_arbitrary_ids_match_sentencepiece(model):
    rng = random.Random(1)
    fragments = [
        *"".join(EDGE_CASE_TEXTS[1:-1]),
        *" " * 60,
        "▁",
        "    ",
        "the",
        "ing",
        "<s>",
        "<unk>",
        "<0x41>",
        "...",
        "�",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(5000)]
    ids = [
        0,
        1,
        2,
        28705,
        259,
        264,
        *range(3, 259, 5),
        229,
        133,
        175,
        243,
        162,
        155,
        131,
    ]
    assert_matches_sentencepiece(
        model,
        texts + EDGE_CASE_TEXTS[1:],
        [rng.choices(ids, k=rng.randrange(7)) for _ in range(5000)],
    )
    assert_matches_sentencepiece(model, [""], [[229, 1, 133, 175]])


@pytest.mark.parametrize("adds_space", [False, True])
@pytest.mark.parametrize("trims_spaces", [False, True])
def test_handles_tied_scores_and_unknown_user_defined_and_cross_word_pieces(
    adds_space, trims_spaces
):
    rng = random.Random(2)
    normal_pieces = (
        "a",
        "b",
        "c",
        "▁",
        "ab",
        "bc",
        "aa",
        "▁a",
        "b▁",
        "b▁a",
        "abc",
        "▁▁",
        "xa",
    )
    pieces = [(text, -rng.randrange(3), PieceType.NORMAL) for text in normal_pieces]
    pieces += [(text, 0, PieceType.USER_DEFINED) for text in ("ca", "cab", "<t>")]
    texts = [
        "".join(rng.choices([*"aabbc  xé", "<t>"], k=rng.randrange(12)))
        for _ in range(3000)
    ]
    id_lists = [
        rng.choices(range(len(pieces) + 2), k=rng.randrange(5)) for _ in range(3000)
    ]
    assert_matches_sentencepiece(
        build_serialised_model(
            pieces, adds_space=adds_space, trims_spaces=trims_spaces
        ),
        texts,
        id_lists,
    )


def test_handles_null_empty_long_and_duplicate_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(3), 200_000),
        "z" * 100_000,
        "twice",
        "twice",
    ]
    processor = SentencePieceProcessor(model_proto=model)
    id_lists = processor.encode([text or "" for text in texts])
    expected = [
        (doc_id, ids, processor.decode(ids)) for doc_id, ids in enumerate(id_lists)
    ]
    codec = SentencePieceCodec(spark, tokenizer_file(PIECE_VOCABULARY))
    encoded_df = documents(spark, texts).withColumn("ids", codec.encode("text"))
    assert (
        collect_sorted_rows(encoded_df.select("doc_id", "ids", codec.decode("ids")))
        == expected
    )
    assert documents(spark, []).select(codec.round_trip("text")).collect() == []

    edge_case_ids_df = small_frame(
        spark,
        [(1, None), (2, []), (3, [None, -1, 264, 32_000, 264])],
        "row int, ids array<bigint>",
    )
    assert collect_sorted_rows(
        edge_case_ids_df.select("row", codec.decode(col("ids")))
    ) == [(1, ""), (2, ""), (3, "a a")]


def test_raises_on_mismatch_with_sentencepiece(model):
    with patch.object(sentence_pieces, "merge_by_agenda", lambda word, _: list(word)):
        with pytest.raises(SitecastError, match="' the' gave"):
            PieceVocabulary(model).encode(pa.array(["", "the"]))


def test_rejects_unsupported_models():
    with pytest.raises(SitecastError, match="not of the merge"):
        PieceVocabulary(build_serialised_model([], model_type=1))
    with pytest.raises(SitecastError, match="unused"):
        PieceVocabulary(build_serialised_model([("ab", 0, PieceType.UNUSED)]))
    with pytest.raises(SitecastError, match="not a SentencePiece model"):
        PieceVocabulary(b"{}")
