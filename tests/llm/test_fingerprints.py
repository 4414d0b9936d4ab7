import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, lit, pmod, transform, xxhash64

from sitecast.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digest,
    split_paragraphs,
)
from sitecast.session import small_frame
from tests.llm.texts import EDGE_CASE_TEXTS


def make_paragraphs(start, stop):
    return "\n".join(f"paragraph {i}" for i in range(start, stop))


def distinct_lines(text):
    return {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}


def build_fingerprint_pairs(spark, pairs):
    versions = small_frame(spark, pairs, "old string, new string").selectExpr(
        "*", "1 AS cell", "2 AS width", "3 AS x"
    )
    return versions.withColumns(
        {"old_print": fingerprint("old"), "new_print": fingerprint("new")}
    )


def test_peeling_recovers_exact_paragraph_diff(spark):
    rng = random.Random(1)
    pairs = [
        (old, new) for old in EDGE_CASE_TEXTS for new in (None, old, f"{old}\nmore")
    ]
    pairs += [
        (
            make_paragraphs(0, rng.randrange(60)),
            make_paragraphs(rng.randrange(30), rng.randrange(80)),
        )
        for _ in range(60)
    ]
    pairs += [
        (make_paragraphs(0, 20_000), make_paragraphs(10_000, 30_000)),
        ("a\nb\na", "b\r\n\n a"),
    ]

    def hash_paragraphs(text_col):
        return transform(split_paragraphs(text_col), paragraph_digest)

    result = build_fingerprint_pairs(spark, pairs).select(
        "old",
        "new",
        hash_paragraphs("old"),
        hash_paragraphs("new"),
        compare_versions("old_print", "new_print", "old", "new"),
    )
    for old, new, old_digests, new_digests, diff in result.collect():
        assert diff.decoded
        assert diff.removed == sorted(set(old_digests) - set(new_digests))
        assert diff.added == sorted(set(new_digests) - set(old_digests))
        intersection = distinct_lines(old) & distinct_lines(new)
        union = distinct_lines(old) | distinct_lines(new)
        assert diff.likeness == pytest.approx(
            len(intersection) / len(union) if union else 1
        )


def test_compact_fingerprints_decode_small_diffs_and_report_failure_on_large_diffs(
    spark,
):
    pairs = [
        (make_paragraphs(0, 30_000), make_paragraphs(2, 30_003)),
        (make_paragraphs(0, 200), make_paragraphs(100, 300)),
        (None, ""),
    ]
    result = build_fingerprint_pairs(spark, pairs).select(
        "old_print", "new_print", compare_fingerprints("old_print", "new_print")
    )
    (
        (long_text_fingerprint, _, small_diff),
        (_, _, large_diff),
        (null_fingerprint, empty_fingerprint, empty_diff),
    ) = result.collect()
    assert len(long_text_fingerprint) < 1500
    assert (
        small_diff.decoded,
        small_diff.width,
        len(small_diff.removed),
        len(small_diff.added),
    ) == (True, 16, 2, 3)
    assert (large_diff.decoded, large_diff.likeness) == (False, None)
    assert null_fingerprint == empty_fingerprint and empty_diff.likeness == 1


def is_peelable(cells_per_item):
    while cells_per_item:
        cell_counts = Counter(cell for cells in cells_per_item for cell in cells)
        remaining = [
            cells
            for cells in cells_per_item
            if all(cell_counts[cell] > 1 for cell in cells)
        ]
        if len(remaining) == len(cells_per_item):
            return False
        cells_per_item = remaining
    return True


def test_decodes_exactly_the_peelable_tables_and_is_deterministic(spark):
    pairs = [
        (make_paragraphs(100 * case, 100 * case + 28 + case % 11), None)
        for case in range(400)
    ] * 2

    def hash_to_cells(paragraph):
        offsets = (
            pmod(xxhash64(paragraph_digest(paragraph), lit(row)), lit(16))
            for row in range(3)
        )
        return array(*(offset + 16 * row for row, offset in enumerate(offsets)))

    diff_col = compare_fingerprints("old_print", "new_print")
    rows = (
        build_fingerprint_pairs(spark, pairs)
        .select(transform(split_paragraphs("old"), hash_to_cells), diff_col)
        .collect()
    )
    decoded = [diff.decoded for _, diff in rows]
    assert decoded == [is_peelable(cells_per_item) for cells_per_item, _ in rows]
    assert set(decoded) == {True, False} and rows[:400] == rows[400:]


def test_handles_incompatible_fingerprints_and_empty_input(spark):
    fingerprints = small_frame(
        spark, [("16", "32"), (None, "16")], "a string, b string"
    )
    assert fingerprints.select(compare_fingerprints("a", "b")).collect() == [
        (None,),
        (None,),
    ]
    assert build_fingerprint_pairs(spark, []).collect() == []
