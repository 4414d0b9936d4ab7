"""PII detection and redaction using built-in Spark functions.

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums confirm them, and context
words raise or lower their scores. Email addresses, IP addresses, card numbers and international phone numbers score
high enough to pass the default threshold in any context. Low-confidence patterns need a supporting word nearby.

All operations are row-level column expressions: there is no shuffle, duplicate rows give duplicate results, and other
columns are ignored. The patterns are possessive and anchored so that they run in linear time and constant stack space
on text of any length. Offsets are in code points, with exclusive ends. Empty input produces no rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    exists,
    floor,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
)

from sitecast.llm.expressions import let, prefix_scan, running_sum, normalize_text

MIN_SCORE = 0.5

_SUPPORT, _DOUBT = 0.35, 0.2
_CONTEXT_BEFORE, _CONTEXT_AFTER = 32, 16
_NEGATIVE_CONTEXT_WORDS = (
    "build|dummy|example|invoice|isbn|order|sample|serial|sku|tracking|version"
)
_SPANS_TYPE = (
    "array<struct<start: int, priority: int, end: int, kind: string, score: double>>"
)
_CHUNK_SIZE = 1024


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda acc, value: acc + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN without spaces equals 1 modulo 97 after moving its first four characters to the end."""
    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    values = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))
    remainder = aggregate(
        values, lit(0), lambda acc, v: (acc * when(v < 10, 10).otherwise(100) + v) % 97
    )
    return remainder == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(match: Column) -> Column:
    return when(
        length(_extract_digits(match)).between(12, 19),
        passes_luhn(_extract_digits(match)),
    )


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    iban = replace(match, lit(" "))
    return when(length(iban).between(15, 34), passes_mod_97(iban))


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _mixes_letters_and_digits(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. Matches are leftmost and non-overlapping; invalid matches are dropped."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting_words: str
    # Prefilter: every match contains at least one of these characters. Most texts have none and skip the regex.
    telltales: str = "0123456789"


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        0.9,
        "contact|correo|courriel|e-?mail|mailto",
        telltales="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        0.7,
        "address|client|host|ip|ipv4|server",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.8,
        "amex|card|carte|credit|karte|mastercard|tarjeta|visa",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.7,
        "call|fax|mobile?|phone|t[eé]l|tel[eé]fono?",
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?![A-Z]{2})[A-Z0-9]{1,3})?)\b",
        _is_iban,
        0.9,
        "account|bank|compte|cuenta|iban|konto",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_social_security_number,
        0.4,
        "social security|ssn",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+-]|[0-9] )(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        _is_phone,
        0.3,
        "call|cell|fax|mobile|phone|tel|telephone",
    ),
    Recognizer(
        "credential",
        r"(?<![A-Za-z0-9_+/-])(?<=[=:] ?[\"']?|[Bb]earer )[A-Za-z0-9_+/-]{20,}+={0,2}",
        _mixes_letters_and_digits,
        0.3,
        "apikey|bearer|key|passwd|password|secret|token",
    ),
)


def find_pii(
    text: Column | str,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return PII spans scoring at least ``min_score``, as structs of ``kind``, ``start``, ``end`` and ``score``.

    Spans are sorted by start offset, then by recognizer order. Spans of different kinds may overlap. Null or empty
    text returns an empty array.
    """
    return let(
        normalize_text(text),
        lambda normalized: _find_spans(normalized, min_score, recognizers),
    )


def redact_pii(
    text: Column | str,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Replace each PII span with a placeholder such as ``<EMAIL>``. Nulls and text without PII are unchanged.

    Overlapping spans are merged and use the placeholder for the first span's kind.
    """
    original = col(text) if isinstance(text, str) else text

    def redact(normalized: Column) -> Column:
        detected = _find_spans(normalized, min_score, recognizers)
        return let(
            detected,
            lambda spans: when(
                size(spans) > 0, _replace_spans(normalized, spans)
            ).otherwise(original),
        )

    return let(normalize_text(text), redact)


def _find_spans(
    text: Column, min_score: float, recognizers: Sequence[Recognizer]
) -> Column:
    def search_with_prefilter(prefilter_chars: str) -> Column:
        span_arrays = (
            _find_candidate_spans(text, r, priority)
            for priority, r in enumerate(recognizers)
            if r.telltales == prefilter_chars
        )
        passes_prefilter = exists(
            lit(list(prefilter_chars)), lambda char: text.contains(char)
        )
        return when(passes_prefilter, concat(*span_arrays)).otherwise(
            array().cast(_SPANS_TYPE)
        )

    candidates = concat(
        *map(search_with_prefilter, dict.fromkeys(r.telltales for r in recognizers))
    )
    accepted = sort_array(F.filter(candidates, lambda span: span["score"] >= min_score))
    output_fields = ("kind", "start", "end", "score")
    return transform(
        accepted,
        lambda span: struct(*(span[name].alias(name) for name in output_fields)),
    )


def _find_candidate_spans(
    text: Column, recognizer: Recognizer, priority: int
) -> Column:
    """Return a span for every regex match, with a null score if the match fails validation.

    Spark returns matches without their offsets. Splitting on the same pattern gives the gaps between matches, and a
    running sum of gap and match lengths recovers the offsets. Context is taken from the adjacent gaps, so it stops
    at the neighboring match of the same kind.
    """

    def score_match(match: Column, before: Column, after: Column) -> Column:
        def adjust_score(context: Column) -> Column:
            boost = when(
                _contains_any_word(context, recognizer.supporting_words), _SUPPORT
            ).otherwise(0)
            penalty = when(
                _contains_any_word(context, _NEGATIVE_CONTEXT_WORDS), _DOUBT
            ).otherwise(0)
            return F.round(least(boost - penalty + recognizer.score, lit(1.0)), 6)

        context_text = concat_ws(
            " ", right(before, lit(_CONTEXT_BEFORE)), left(after, lit(_CONTEXT_AFTER))
        )
        return when(recognizer.confirm(match), let(context_text, adjust_score))

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            match = get(matches, index)
            return struct(
                (end - length(match)).alias("start"),
                lit(priority).alias("priority"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                score_match(match, get(gaps, index), get(gaps, index + 1)).alias(
                    "score"
                ),
            )

        offset_deltas = transform(
            matches, lambda match, index: length(get(gaps, index)) + length(match)
        )
        return transform(running_sum(offset_deltas), build_span)

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array().cast(_SPANS_TYPE))

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans)


def _contains_any_word(context: Column, words: str) -> Column:
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})")


def _replace_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk, last_chunk = (
                floor(offset / _CHUNK_SIZE).cast("int") for offset in (start, end)
            )
            chunk_text = array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return substr(chunk_text, start % _CHUNK_SIZE + 1, end - start)

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        return concat_ws(
            "",
            transform(spans, build_segment),
            substr(text, element_at(max_ends, -1) + 1),
        )

    # Indexing by code point requires a linear scan, so slice unredacted text from short chunks, not the full string.
    text_chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
    return let(
        text_chunks,
        lambda chunks: let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: build_redacted_text(chunks, max_ends),
        ),
    )
