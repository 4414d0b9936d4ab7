import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from sitecast.errors import SitecastError
from sitecast.llm import tokenization
from sitecast.llm.bpe import BpeCodec, ByteBpe, PrefixEncoder
from sitecast.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from sitecast.llm.tokenization import FileTokenizer, tokenizer_file
from sitecast.session import small_frame
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text

WHITESPACE_TEXTS = st.lists(
    st.text(st.sampled_from(" \n\t  'sa1.~é") | st.characters(codec="utf-8")),
    min_size=1,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(BYTE_VOCABULARY))


@pytest.fixture(
    scope="module",
    params=[
        (ByteBpe, BYTE_VOCABULARY),
        (FileTokenizer, BYTE_VOCABULARY),
        (FileTokenizer, WORD_VOCABULARY),
    ],
)
def encoder_and_library(request):
    encoder_cls, vocab_name = request.param
    return encoder_cls(tokenizer_file(vocab_name)), Tokenizer.from_file(
        tokenizer_file(vocab_name)
    )


def encode_with_reference(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_column_encoding_matches_reference_and_round_trips(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
        generate_text(random.Random(1), 200_000),
    ]
    codec = BpeCodec(spark, tokenizer_file(BYTE_VOCABULARY))
    encoded = documents(spark, texts).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    result = (
        encoded.withColumn("decoded", codec.decode("ids")).toArrow().sort_by("doc_id")
    )
    assert result["ids"].to_pylist() == encode_with_reference(library, texts)
    assert result["decoded"].to_pylist() == [text or "" for text in texts]
    round_tripped = documents(spark, EDGE_CASE_TEXTS).select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    assert (
        round_tripped.select("doc_id", "trip.*").toArrow().sort_by("doc_id")
        == result[: len(EDGE_CASE_TEXTS)]
    )
    assert (
        documents(spark, []).select(codec.decode(codec.encode("text"))).collect() == []
    )


def test_decoding_arbitrary_ids_matches_reference(spark, library):
    rng = random.Random(2)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(12)]
        for _ in range(300)
    ]
    df = small_frame(
        spark, [(ids,) for ids in (*id_lists, None, [None, -1, 64])], "ids array<int>"
    )
    decoded = [
        row[0]
        for row in df.select(
            BpeCodec(spark, tokenizer_file(BYTE_VOCABULARY)).decode("ids")
        ).collect()
    ]
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]


@settings(max_examples=200)
@given(texts=WHITESPACE_TEXTS)
def test_per_word_encoding_matches_reference(encoder_and_library, texts):
    encoder, reference = encoder_and_library
    assert encoder.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        reference, texts
    )


def test_encoding_matches_reference_when_cache_is_full(
    encoder_and_library, monkeypatch
):
    monkeypatch.setattr(tokenization, "CACHED_WORDS", 5)
    encoder, reference = encoder_and_library
    for _ in range(2):
        assert encoder.encode(
            pa.array(EDGE_CASE_TEXTS[1:])
        ).to_pylist() == encode_with_reference(reference, EDGE_CASE_TEXTS[1:])


def test_context_dependent_tokenizer_encodes_whole_texts(library, tmp_path):
    config = json.loads(library.to_str()) | {
        "normalizer": {"type": "Prepend", "prepend": "_"}
    }
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(config))
    expected = encode_with_reference(
        Tokenizer.from_file(str(path)), EDGE_CASE_TEXTS[1:]
    )
    assert (
        FileTokenizer(path).encode(pa.array(EDGE_CASE_TEXTS[1:])).to_pylist()
        == expected
    )


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_reference_bpe_on_random_vocabularies(seed):
    rng = random.Random(seed)
    vocab, merges = {"a": 0, "b": 1}, []
    while len(merges) < 25:
        left, right = rng.choices(list(vocab)[:12], k=2)
        if left + right not in vocab:
            vocab[left + right] = len(vocab)
            merges.append((left, right))
    encoder = PrefixEncoder(vocab, merges)
    reference = BPE(vocab, merges)
    for _ in range(200):
        piece = "".join(rng.choices(list(vocab), k=rng.randint(1, 6)))
        assert encoder.encode(piece) == [
            token.id for token in reference.tokenize(piece)
        ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(SitecastError, match="byte-level"):
        ByteBpe(tokenizer_file(WORD_VOCABULARY))
