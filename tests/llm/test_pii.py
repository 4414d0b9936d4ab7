"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re

import pytest

from sitecast.llm.pii import find_pii, redact_pii
from tests.llm.texts import EDGE_CASE_TEXTS, documents


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    digits = extract_digits(match)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    *(
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        " ",
        "-",
        "+",
        "(",
        ")",
        "\n",
        "é",
        "😀",
        "0",
        "7",
        "255",
        "256",
        "0000000000012",
    ),
    *(
        "10.0.0.1",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-0199",
        " order ",
        " example ",
        " card ",
    ),
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_redact(text, spans):
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts.append(f"{text[cursor:start]}<{kind.upper()}>")
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def run_pii_scan(spark, texts):
    rows = (
        documents(spark, texts)
        .select("doc_id", find_pii("text"), redact_pii("text"))
        .collect()
    )
    return [row[1:] for row in sorted(rows)]


def test_spans_and_redaction_match_regex_reference(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(rng.choices(FRAGMENTS, k=rng.choice([3, 12, 12, 600])))
        for _ in range(400)
    ]
    for text, (spans, redacted) in zip(texts, run_pii_scan(spark, texts), strict=True):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_RULES
        ] == find_reference_spans(text)
        assert redacted == reference_redact(text, spans)


def test_detects_other_pii_types_by_checksum_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 or DE89370400440532013000.": "pay <IBAN> or <IBAN>.",
        "pay DE89370400440532013001 now": None,
        "SSN: 123-45-6789": "SSN: <SSN>",
        "SSN: 666-45-6789": None,
        "part 123-45-6789": None,
        "call (555) 010-0199 today": "call <LOCAL_PHONE> today",
        "lot 555-010-0199": None,
        "call about order 555-010-0199": None,
        'api_key = "0a1b2c3d4e5f60718293a4b5"': 'api_key = "<CREDENTIAL>"',
        'commit = "0a1b2c3d4e5f60718293a4b5"': None,
    }
    assert [text for _, text in run_pii_scan(spark, list(expected))] == [
        redacted or original for original, redacted in expected.items()
    ]


def test_context_words_adjust_score(spark):
    results = run_pii_scan(
        spark,
        ["Server at 10.1.2.3", "at 10.1.2.3", "version 10.1.2.3", "observer 10.1.2.3"],
    )
    assert [spans[0].score for spans, _ in results] == pytest.approx(
        [1.0, 0.7, 0.5, 0.7]
    )


def test_scales_to_long_runs_and_many_matches(spark):
    long_runs = [
        "7" * 500_000,
        "1 " * 250_000,
        "a" * 500_000 + " @",
        "+1" + "(" * 500_000,
    ]
    results = run_pii_scan(
        spark, [*long_runs, "x@y" + ".z" * 250_000, "é a@b.cd " * 30_000]
    )
    assert [redacted for _, redacted in results] == [
        *long_runs,
        "<EMAIL>",
        "é <EMAIL> " * 30_000,
    ]


def test_handles_empty_input(spark):
    assert run_pii_scan(spark, []) == []
