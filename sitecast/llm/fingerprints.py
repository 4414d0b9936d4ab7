"""Document fingerprints for diffing versions, using invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each distinct paragraph is hashed into one cell in each of three subtables. A cell stores the count of its digests,
their XOR, and the XOR of their checksums. Subtracting two tables cancels every paragraph that the versions share,
however many there are. A pure cell (one with a single digest) yields that digest, and removing it from its other cells
exposes more pure cells. This peeling recovers the whole difference unless it is too large for the table.

All functions build per-row column expressions from built-in Spark functions. There is no shuffle, duplicate rows give
duplicate results, and other columns are ignored. A paragraph is a line with surrounding whitespace trimmed; blank
lines, paragraph order and duplicate paragraphs are ignored. Null text is treated as empty and has no paragraphs. An
empty DataFrame produces no rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    btrim,
    call_function,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    log2,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from sitecast.llm.expressions import let, normalize_text

DEFAULT_WIDTH = 16

_NUM_HASHES = 3
_INITIAL_PEEL_ROUNDS = 4
_CELLS_TYPE = "array<struct<cell: long, count: long, digests: long, checks: long>>"
_DIGESTS_TYPE = "array<long>"
_DIFFERENCE_TYPE = f"struct<decoded: boolean, width: long, removed: {_DIGESTS_TYPE}, added: {_DIGESTS_TYPE}, likeness: double>"


def split_paragraphs(text: Column | str) -> Column:
    """Split a text into trimmed, non-blank lines, preserving their order."""
    lines = transform(
        split(normalize_text(text), "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    return F.filter(lines, lambda line: line != "")


def paragraph_digest(paragraph: Column) -> Column:
    """Return the 63-bit hash that identifies a paragraph in a diff."""
    return shiftrightunsigned(xxhash64(paragraph), 1)


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Serialise a text's IBLT as a string of at most ``3 * width`` cells, regardless of text length.

    A difference of up to ``width`` paragraphs can almost always be decoded, and one twice that size often can.
    """
    return _serialised(
        _sum_by_cell(
            _build_cell_updates(_distinct_paragraph_digests(text), lit(width), lit(1))
        ),
        width,
    )


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Diff two texts using only their fingerprints.

    Returns a struct of ``decoded``, ``width``, the sorted ``removed`` and ``added`` digests, and ``likeness``, the
    Jaccard similarity of the paragraph sets (1 if both are empty). If the table was too small, ``decoded`` is false,
    the lists are incomplete and ``likeness`` is null. Returns null if either fingerprint is null or the widths differ.
    """
    return compare_versions(old, new, lit(""), lit(""), max_retries=0)


def compare_versions(
    old_fingerprint: Column | str,
    new_fingerprint: Column | str,
    old_text: Column | str,
    new_text: Column | str,
    max_retries: int = 40,
) -> Column:
    """Diff like ``compare_fingerprints``, but rebuild both tables from the texts at twice the width if decoding fails.

    The texts are evaluated only on a retry, and ``width`` reports the size that succeeded. The default retries reach a
    width large enough for any text. Only non-empty cells are stored, so table size stays bounded by the text size.
    """

    def decode_with_retries(old_parts: Column, new_parts: Column) -> Column:
        def try_decode(previous: Column, retry: Column) -> Column:
            def decode_at_width(width: Column) -> Column:
                old, new = (
                    when(retry == 0, _parse_cells(parts, sign)).otherwise(
                        _build_cell_updates(
                            _distinct_paragraph_digests(text), width, lit(sign)
                        )
                    )
                    for parts, text, sign in (
                        (old_parts, old_text, 1),
                        (new_parts, new_text, -1),
                    )
                )
                return _decode_difference(old, new, width)

            next_width = coalesce(previous["width"] * 2, old_parts[0].cast("long"))
            return when(previous["decoded"], previous).otherwise(
                let(next_width, decode_at_width)
            )

        result = aggregate(
            sequence(lit(0), lit(max_retries)),
            lit(None).cast(_DIFFERENCE_TYPE),
            try_decode,
        )
        return when(old_parts[0] == new_parts[0], result)

    fingerprint_parts = struct(
        split(old_fingerprint, ";").alias("old"),
        split(new_fingerprint, ";").alias("new"),
    )
    return let(
        fingerprint_parts, lambda parts: decode_with_retries(parts["old"], parts["new"])
    )


def _distinct_paragraph_digests(text: Column | str) -> Column:
    return array_distinct(transform(split_paragraphs(text), paragraph_digest))


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest, lit("check")), 32)


def _cell(
    cell: Column, count: Column, digest_xor: Column, checksum_xor: Column
) -> Column:
    fields = {
        "cell": cell,
        "count": count,
        "digests": digest_xor,
        "checks": checksum_xor,
    }
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _build_cell_updates(digests: Column, width: Column, sign: Column) -> Column:
    """Build the cell updates that insert (sign 1) or delete (sign -1) each digest."""

    def build_digest_updates(digest: Column) -> Column:
        indices = (
            pmod(xxhash64(digest, lit(i)), width) + width * i
            for i in range(_NUM_HASHES)
        )
        return array(
            *(_cell(index, sign, digest, _checksum(digest)) for index in indices)
        )

    return flatten(transform(digests, build_digest_updates))


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell, sorted by cell index, dropping cells that cancel to zero."""

    def merge(acc: Column, entry: Column) -> Column:
        digest_xor, checksum_xor = (
            acc[name].bitwiseXOR(entry[name]) for name in ("digests", "checks")
        )
        return _cell(
            acc["cell"], acc["count"] + entry["count"], digest_xor, checksum_xor
        )

    def aggregate_runs(sorted_entries: Column) -> Column:
        def mark_run_end(entry: Column, index: Column) -> Column:
            return when(
                ~entry["cell"].eqNullSafe(get(sorted_entries, index + 1)["cell"]),
                index + 1,
            )

        def sum_run(ends: Column, end: Column, run_index: Column) -> Column:
            start = coalesce(get(ends, run_index - 1), lit(0))
            return aggregate(
                F.slice(sorted_entries, start + 2, end - start - 1),
                get(sorted_entries, start),
                merge,
            )

        run_ends = array_compact(transform(sorted_entries, mark_run_end))
        return let(
            run_ends,
            lambda ends: transform(
                ends, lambda end, run_index: sum_run(ends, end, run_index)
            ),
        )

    def is_occupied(cell: Column) -> Column:
        return (cell["count"] != 0) | (cell["digests"] != 0) | (cell["checks"] != 0)

    return F.filter(
        let(sort_array(entries.cast(_CELLS_TYPE)), aggregate_runs), is_occupied
    )


def _decode_difference(
    old_cells: Column, negated_new_cells: Column, width: Column
) -> Column:
    def build_result(old: Column, peeled: Column) -> Column:
        old_size = (
            aggregate(old["count"], lit(0).cast("long"), lambda acc, count: acc + count)
            / _NUM_HASHES
        )
        intersection_size = old_size - size(peeled["removed"])
        union_size = old_size + size(peeled["added"])
        is_decoded = size(peeled["cells"]) == 0
        return struct(
            is_decoded.alias("decoded"),
            width.alias("width"),
            sort_array(peeled["removed"]).alias("removed"),
            sort_array(peeled["added"]).alias("added"),
            when(
                is_decoded,
                coalesce(try_divide(intersection_size, union_size), lit(1.0)),
            ).alias("likeness"),
        )

    def subtract_and_peel(old: Column) -> Column:
        return let(
            _peel_cells(_sum_by_cell(concat(old, negated_new_cells)), width),
            lambda peeled: build_result(old, peeled),
        )

    return let(old_cells, subtract_and_peel)


def _peel_cells(cells: Column, width: Column) -> Column:
    """Repeatedly extract digests from pure cells until no pure cell remains."""

    def make_state(
        cells: Column, removed: Column, added: Column, is_done: Column
    ) -> Column:
        return struct(
            cells.alias("cells"),
            removed.alias("removed"),
            added.alias("added"),
            is_done.alias("is_over"),
        )

    def find_pure_digests(cells: Column, count: int) -> Column:
        pure = F.filter(
            cells,
            lambda cell: (cell["count"] == count)
            & (cell["checks"] == _checksum(cell["digests"])),
        )
        return array_distinct(pure["digests"])

    def peel_round(state: Column, _: Column) -> Column:
        def remove_digests(recovered: Column) -> Column:
            removed = recovered["removed"]
            added = recovered["added"]
            entries = concat(
                state["cells"],
                _build_cell_updates(removed, width, lit(-1)),
                _build_cell_updates(added, width, lit(1)),
            )
            has_stalled = size(removed) + size(added) == 0
            return make_state(
                _sum_by_cell(entries),
                concat(state["removed"], removed),
                concat(state["added"], added),
                has_stalled,
            )

        recovered = struct(
            find_pure_digests(state["cells"], 1).alias("removed"),
            find_pure_digests(state["cells"], -1).alias("added"),
        )
        return advance_unless_done(state, let(recovered, remove_digests))

    def advance_unless_done(state: Column, next_state: Column) -> Column:
        return when(state["is_over"] | (size(state["cells"]) == 0), state).otherwise(
            next_state
        )

    def peel_batch(state: Column, exponent: Column) -> Column:
        num_rounds = call_function("shiftleft", lit(_INITIAL_PEEL_ROUNDS), exponent)
        return advance_unless_done(
            state, aggregate(sequence(lit(1), num_rounds), state, peel_round)
        )

    def peel_all(initial_cells: Column) -> Column:
        empty_digests = array().cast(_DIGESTS_TYPE)
        state_type = f"struct<cells: {_CELLS_TYPE}, removed: {_DIGESTS_TYPE}, added: {_DIGESTS_TYPE}, is_over: boolean>"
        # Each productive round permanently empties a cell, so one round per cell is enough. Spark copies the state even
        # in a no-op round, so rounds run in batches of doubling size, and a skipped batch costs only one copy.
        exponents = sequence(
            lit(0), log2(size(initial_cells) / _INITIAL_PEEL_ROUNDS + 1).cast("int")
        )
        return aggregate(
            exponents,
            make_state(initial_cells, empty_digests, empty_digests, lit(False)).cast(
                state_type
            ),
            peel_batch,
        )

    return let(cells, peel_all)


def _serialised(cells: Column, width: int) -> Column:
    """Serialise a table as its width followed by each cell's four fields in base 36."""

    def serialise_cell(cell: Column) -> Column:
        fields = (
            cell[name].cast("string") for name in ("cell", "count", "digests", "checks")
        )
        return concat_ws(",", *(conv(field, 10, 36) for field in fields))

    return concat_ws(";", lit(str(width)), transform(cells, serialise_cell))


def _parse_cells(parts: Column, sign: int) -> Column:
    def parse_cell(fields: Column) -> Column:
        cell, count, digest_xor, checksum_xor = (
            conv(fields[i], 36, 10).cast("long") for i in range(4)
        )
        return _cell(cell, count * sign, digest_xor, checksum_xor)

    return transform(
        transform(F.slice(parts, 2, size(parts) - 1), lambda part: split(part, ",")),
        parse_cell,
    )
