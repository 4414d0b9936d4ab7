import random
import re
from collections import Counter

import pytest

from sitecast.llm.collocations import (
    find_frequent_phrases,
    mine_collocations,
    rank_collocations,
)
from sitecast.session import small_frame
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support.compare import collect_sorted_rows


def count_ngrams(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                phrases = zip(*(words[start:] for start in range(size)), strict=False)
                counts.update(
                    ("und" if lang is None else lang, *phrase) for phrase in phrases
                )
    return counts


def brute_force_collocations(rows, min_count, top_k, absorbed_at_percent):
    counts = count_ngrams(rows, 5)
    word_totals = Counter()
    for (lang, *words), count in counts.items():
        word_totals[lang] += count * (len(words) == 1)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    scored = []
    for (lang, *words), freq in candidates.items():
        phrase, n_words = " ".join(words), word_totals[lang]
        superphrases = (
            key
            for key in candidates
            if key[0] == lang and f" {phrase} " in f" {' '.join(key[1:])} "
        )
        if not any(
            len(key) > len(words) + 1
            and 100 * counts[key] >= absorbed_at_percent * freq
            for key in superphrases
        ):
            split_counts = [
                (counts[lang, *words[:k]], counts[lang, *words[k:]])
                for k in range(1, len(words))
            ]
            score, k = min(
                (1000 * freq * n_words // (left * right), k)
                for k, (left, right) in enumerate(split_counts)
            )
            scored.append((lang, phrase, freq, *split_counts[k], n_words, score))
    ranked = []
    for lang in word_totals:
        lang_rows = sorted(
            (row for row in scored if row[0] == lang),
            key=lambda row: (-row[6], -row[2], row[1].encode()),
        )
        ranked += [
            (lang, rank, *row[1:])
            for rank, row in enumerate(lang_rows[:top_k], start=1)
        ]
    return sorted(ranked)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    fragments = [
        "New York",
        "new york City",
        "a",
        "a",
        "b\t",
        "É",
        "é",
        "😀 ￮",
        "of the",
        "the",
        "1 2 3 4 5 6",
    ]
    fragments += [".", "\x0b"]
    synthetic = [
        (rng.choice(["en", "", None, "und"]), " ".join(rng.choices(fragments, k=40)))
        for _ in range(50)
    ]
    long_row = ("en", "la " * 400_000)
    return [
        *synthetic,
        *synthetic[:5],
        long_row,
        *(("odd", text) for text in EDGE_CASE_TEXTS * 5),
        ("blank", " . "),
    ]


def table(spark, rows):
    docs = small_frame(spark, rows, "lang string, text string").repartition(5)
    return docs.selectExpr(
        "*", "1 AS phrase", "'x' AS count", "0 AS page", "2 AS id", "3 AS rank"
    )


@pytest.mark.parametrize(("top", "percent"), [(2000, 100), (7, 60)])
def test_collocations_match_brute_force(spark, rows, top, percent):
    result = mine_collocations(
        table(spark, rows), min_count=5, top=top, absorbed_at_percent=percent
    )
    assert collect_sorted_rows(result) == brute_force_collocations(
        rows, 5, top, percent
    )


def test_counts_are_independent_of_page_size_and_broadcast_joins(spark, rows):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    result = find_frequent_phrases(
        table(session, rows), min_count=4, max_words=3, page_bytes=1
    )
    expected = [
        (lang, " ".join(words), count)
        for (lang, *words), count in count_ngrams(rows, 3).items()
        if count >= 4
    ]
    assert collect_sorted_rows(result, "lang", "phrase", "count") == sorted(expected)


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    freq = 10**13 + 1
    n_words = 10**15 + 7
    left = 3 * 10**13 + 1
    right = 7 * 10**13 + 3
    schema = (
        "lang string, phrase string, count long, left_counts array<long>, right_counts array<long>, longer_count long, "
        "n_words long"
    )
    phrases = [
        ("en", "x y z", freq, [left, left + 1], [right, right], 0, n_words),
        ("fr", "x y", 10**15 - 1, [10**15], [10**15], 0, 10**15 + 1),
    ]
    assert collect_sorted_rows(
        rank_collocations(small_frame(spark, phrases, schema)), "lang", "l", "score"
    ) == [
        ("en", left, 1000 * freq * n_words // (left * right)),
        ("fr", 10**15, 999),
    ]


@pytest.mark.parametrize(
    "few",
    [[], [(None, None)], [("en", "alone.")] * 100],
    ids=["empty", "nulls", "single words"],
)
def test_input_without_multiword_phrases_returns_no_rows(spark, few):
    assert mine_collocations(table(spark, few)).collect() == []
