import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sitecast.llm import language
from sitecast.llm.language import (
    ContextTree,
    LanguageIdentifier,
    code_lengths,
    count_contexts,
)
from sitecast.session import small_frame
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text

# Synthetic languages with partially overlapping syllables.
SYLLABLES = {
    "aa": "th er on an re he in ing",
    "bb": "sch er en ung an ge ü ie",
    "cc": "eau on é an re oi ment le",
}


def make_labelled_df(spark, rows):
    return small_frame(spark, rows, "lang string, text string").selectExpr(
        "*", "1 AS gram", "2 AS count"
    )


def sample(seed, texts_per_lang, n_words):
    rng = random.Random(seed)
    return [
        (lang, generate_text(rng, n_words, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(texts_per_lang)
    ]


def reference_ppm_bits(training, text, order=3):
    def extract_ngrams(text):
        data = b"\xff" * order + text.encode()
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    context_counts = defaultdict(Counter)
    for context, byte in (
        ngram for training_text in training for ngram in extract_ngrams(training_text)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0
    for context, byte in extract_ngrams(text):
        excluded = set()
        for start in range(order + 1):
            candidates = {
                symbol: n
                for symbol, n in context_counts[context[start:]].items()
                if symbol not in excluded
            }
            if candidates:
                bits -= math.log2(
                    candidates.get(byte, len(candidates))
                    / (sum(candidates.values()) + len(candidates))
                )
            if byte in candidates:
                break
            excluded.update(candidates)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def predict_languages(spark, identifier, texts):
    df = documents(spark, texts).select(
        "doc_id", identifier.identify("text"), identifier.accepts("text")
    )
    return [
        (*prediction, is_accepted)
        for _, prediction, is_accepted in sorted(df.collect())
    ]


@pytest.fixture(scope="module")
def training():
    rows = sample(1, 30, 60)
    return [*rows, *rows[:3], (None, "zzzz unlabelled"), ("aa", None), ("dd", "")]


@pytest.fixture(scope="module")
def counts(spark, training):
    return count_contexts(make_labelled_df(spark, training))


def test_code_lengths_match_reference_ppm(spark, training, counts):
    texts = [
        text for text in EDGE_CASE_TEXTS if text and any(map(str.isalpha, text))
    ] + [text for _, text in sample(2, 3, 2)]
    for text, (lang, score, bits_per_byte, _) in zip(
        texts, predict_languages(spark, LanguageIdentifier(counts), texts), strict=True
    ):
        bits = {
            name: reference_ppm_bits(
                [t for label, t in training if label == name and t], text
            )
            for name in SYLLABLES
        }
        assert (
            bits_per_byte * len(text.encode())
            == pytest.approx(bits[lang])
            == min(bits.values())
        )
        assert score == pytest.approx(
            1 / sum(2 ** (bits[lang] - other) for other in bits.values())
        )


def test_full_and_sampled_models_identify_held_out_texts(spark, training, counts):
    sampled = count_contexts(make_labelled_df(spark, training), rows_per_language=5)
    assert sampled.count() < counts.count()
    labels, texts = zip(
        *sample(3, 100, 6),
        ("bb", generate_text(random.Random(4), 300_000, SYLLABLES["bb"])),
        strict=True,
    )
    for model in (counts, sampled):
        assert (
            tuple(
                prediction[0]
                for prediction in predict_languages(
                    spark, LanguageIdentifier(model), texts
                )
            )
            == labels
        )


def test_sampling_takes_exact_row_count_independent_of_other_languages(spark):
    majority = [("aa", f"{i:04}") for i in range(3000)]
    minority = [(f"t{i}", "text") for i in range(174)]
    single_lang_counts = count_contexts(
        make_labelled_df(spark, majority), rows_per_language=70
    ).collect()
    assert sum(row["count"] for row in single_lang_counts) == 70 * len("0000") * 4
    multi_lang_counts = count_contexts(
        make_labelled_df(spark, minority + majority[::-1]), rows_per_language=70
    ).collect()
    assert {row for row in multi_lang_counts if row.lang == "aa"} == set(
        single_lang_counts
    )
    assert len({row.lang for row in multi_lang_counts}) == 175


def test_probabilities_sum_to_one_and_code_lengths_are_independent_of_slice_size(
    counts, monkeypatch
):
    table = counts.filter("lang = 'bb'").toArrow().sort_by("gram")
    tree = ContextTree.from_counts(table["gram"].to_numpy(), table["count"].to_numpy())
    for context in (b"sch", b"xer", b"???"):
        assert np.exp2(
            -tree.code_lengths(int.from_bytes(context) * 256 + np.arange(256))
        ).sum() == pytest.approx(1)
    texts = pa.array(EDGE_CASE_TEXTS[1:-1])
    expected = code_lengths(texts, {"bb": tree})
    monkeypatch.setattr(language, "SLICE_BYTES", 7)
    assert code_lengths(texts, {"bb": tree}) == pytest.approx(expected)


def test_rejects_non_alphabetic_text_and_unknown_languages(spark, counts):
    *no_letters, unknown_lang, known_lang = predict_languages(
        spark, LanguageIdentifier(counts), [None, "", "12 ½ !", "日本語", "schung ge"]
    )
    assert no_letters == [("und", 0.0, None, False)] * 3
    assert not unknown_lang[3] and known_lang[3]


def test_handles_ties_and_empty_input(spark):
    tied_model = LanguageIdentifier(
        count_contexts(
            make_labelled_df(spark, [("yy", "same text"), ("xx", "same text")])
        )
    )
    assert predict_languages(spark, tied_model, ["same"])[0][:2] == ("xx", 0.5)
    assert predict_languages(spark, tied_model, []) == []
    untrained_model = LanguageIdentifier(count_contexts(make_labelled_df(spark, [])))
    assert predict_languages(spark, untrained_model, ["text", None]) == [
        ("und", 0.0, None, True),
        ("und", 0.0, None, False),
    ]
