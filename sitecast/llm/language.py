"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with the counts of the bytes that followed them. A byte is encoded in the
longest context where it was observed, with an escape cost for each longer context (escape method C, with exclusion).
Counts are frozen during scoring, so a byte's cost depends only on the few preceding bytes and is computed once per
distinct n-gram in a batch. The predicted language is the one that encodes the text in the fewest bits.

An n-gram is packed into an integer: a leading 1 bit, then its bytes, with the last byte least significant. Shifting out
that byte gives the context, so a language's sorted n-grams form its context tree in level order.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    row_number,
    struct,
    when,
    xxhash64,
)

from sitecast.llm.batches import (
    SLICE_BYTES,
    map_texts,
    prepare_executors,
    get_bytes_and_offsets,
    slice_text_batches,
)
from sitecast.llm.expressions import normalize_text
from sitecast.operators.joins import broadcast_if_small, lookup_join
from sitecast.session import checkpoint

UNDETERMINED = "und"
MAX_ORDER = 6

# Padding for positions before the start of a text; this byte never occurs in UTF-8.
_START_BYTE = 0xFF
_MAX_BUFFERED_COUNTS = 2**21


def count_contexts(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    order: int = 3,
    rows_per_language: int = 20_000,
) -> DataFrame:
    """Count n-grams in labelled texts, returning ``lang``, ``gram`` and ``count`` for all contexts up to ``order``.

    The result can be saved and passed to ``LanguageIdentifier`` later. Because the model is broadcast, each language is
    trained on at most ``rows_per_language`` distinct rows, sampled by row hash. Every byte of the sample is counted, no
    n-gram is pruned, and languages are independent. Rows with a null label or a null or empty text are ignored.
    Duplicate rows are counted each time, and an empty DataFrame produces no rows.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    prepare_executors(docs.sparkSession)
    labelled = docs.filter(
        col(label_column).isNotNull() & (col(text_column) != "")
    ).select(
        col(label_column).cast("string").alias("lang"),
        normalize_text(text_column).alias("text"),
        (xxhash64(struct("*").cast("string")) / 2.0**64 + 0.5).alias("ticket"),
    )
    sample = _sample_bottom_k_per_language(labelled, rows_per_language).select(
        "lang", "text"
    )
    max_order_counts = sample.mapInArrow(
        lambda batches: _count_ngrams(batches, order),
        "lang string, gram long, count long",
    )
    suffixes = array(
        *(col("gram") % 256**size + 256**size for size in range(1, order + 2))
    )
    all_order_counts = max_order_counts.select(
        "lang", explode(suffixes).alias("gram"), "count"
    )
    return checkpoint(
        all_order_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )


def _sample_bottom_k_per_language(labelled: DataFrame, k: int) -> DataFrame:
    """Return each language's rows with the ``k`` lowest values of ``ticket``, a hash uniform between 0 and 1.

    Only about ``2 * k`` hashes are ranked to find the exclusive cutoff, however many rows the language has.
    """
    hashes = checkpoint(labelled.select("lang", "ticket").distinct())
    oversized = hashes.groupBy("lang").count().filter(col("count") > k)
    candidates = lookup_join(hashes, oversized, ["lang"]).filter(
        col("ticket") * col("count") <= 2 * k + 100
    )
    ranked = candidates.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("ticket"))
    )
    cutoffs = checkpoint(
        ranked.filter(col("rank") == k + 1).select(
            "lang", col("ticket").alias("too_high")
        )
    )
    with_cutoffs = labelled.join(broadcast_if_small(cutoffs), "lang", "left")
    return with_cutoffs.filter(
        col("too_high").isNull() | (col("ticket") < col("too_high"))
    )


class LanguageIdentifier:
    """Column functions that classify texts using the frozen counts from ``count_contexts``.

    A prediction depends only on the full text, so duplicate rows get the same result and other columns are ignored.
    """

    def __init__(self, counts: DataFrame) -> None:
        spark = counts.sparkSession
        prepare_executors(spark)
        table = counts.select("lang", "gram", "count").toArrow()
        trees = {}
        for language in sorted(table["lang"].unique().to_pylist()):
            lang_counts = table.filter(pc.equal(table["lang"], language)).sort_by(
                "gram"
            )
            trees[language] = ContextTree.from_counts(
                lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy()
            )
        self.languages = tuple(trees)
        self._trees = spark.sparkContext.broadcast(trees)

    def identify(self, text: Column | str) -> Column:
        """Predict the language, returning a struct of ``lang``, ``score`` and ``bits_per_byte``.

        The score is the posterior probability under a uniform prior. Ties are broken alphabetically. If the text is
        null or has no letters, or the model has no languages, the result is ``und`` with score 0 and null
        ``bits_per_byte``.
        """
        trees = self._trees
        result_type = "struct<lang: string, score: double, bits_per_byte: double>"
        return map_texts(
            text, lambda texts: _identify_languages(texts, trees.value), result_type
        )

    def accepts(
        self,
        text: Column | str,
        min_score: float = 0.65,
        max_bits_per_byte: float = 8.0,
    ) -> Column:
        """Return whether the text is confidently identified as one of the trained languages. Never null.

        By default the best model must also compress the text, which rejects scripts not seen in training.
        If the model has no languages there is nothing to score against, so any text with a letter is accepted.
        """
        return self.clear_language(text, min_score, max_bits_per_byte).isNotNull()

    def clear_language(
        self,
        text: Column | str,
        min_score: float = 0.65,
        max_bits_per_byte: float = 8.0,
    ) -> Column:
        """Return the language if the text passes ``accepts`` (``und`` if the model has no languages), else null."""
        if not self.languages:
            return when(normalize_text(text).rlike(r"\p{L}"), UNDETERMINED)
        prediction = self.identify(text)
        is_confident = (prediction["score"] >= min_score) & (
            prediction["bits_per_byte"] <= max_bits_per_byte
        )
        return when(is_confident, prediction["lang"])

    def keep_accepted(
        self, docs: DataFrame, text_column: str = "text", label_column: str = "lang"
    ) -> DataFrame:
        """Filter to rows that pass ``accepts``, keeping all columns and filling null labels with the prediction."""
        # Use explode because a separate filter and projection would make Spark score each text twice.
        language = explode(array_compact(array(self.clear_language(text_column))))
        accepted = docs.select(struct("*").alias("row"), language.alias("language"))
        label = coalesce(col("row")[label_column], "language")
        return accepted.select(
            col("row").withField(f"`{label_column}`", label).alias("row")
        ).select("row.*")


@dataclass(frozen=True)
class ContextTree:
    """One language's sorted n-grams and contexts, each followed by parallel arrays of per-entry statistics."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    # Total count, in the next shorter context, of the bytes seen in each context. An escape excludes these bytes.
    shadows: np.ndarray

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> "ContextTree":
        contexts, starts, symbols = np.unique(
            grams >> 8, return_index=True, return_counts=True
        )
        suffix_counts = np.zeros_like(counts)
        for size in range(2, MAX_ORDER + 2):
            level_mask = grams >> 8 * size == 1
            suffix_counts[level_mask] = counts[
                np.searchsorted(grams, _ngram_suffix(grams[level_mask], size - 1))
            ]
        return cls(
            grams,
            counts,
            contexts,
            np.add.reduceat(counts, starts),
            symbols,
            np.add.reduceat(suffix_counts, starts),
        )

    @property
    def order(self) -> int:
        return int(self.contexts[-1]).bit_length() // 8

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        probability = np.ones(len(grams))
        pending = np.arange(len(grams))
        excluded_total = excluded_symbols = np.zeros(len(grams), np.int64)
        for size in range(self.order + 1, 0, -1):
            gram = _ngram_suffix(grams[pending], size)
            node, has_context = _search_sorted(self.contexts, gram >> 8)
            leaf, is_seen = _search_sorted(self.grams, gram)
            escapes = self.symbols[node] * has_context - excluded_symbols
            mass = self.totals[node] - excluded_total + escapes
            # There is no escape cost for a context that is unseen or contains only excluded bytes.
            has_symbols = escapes > 0
            probability[pending[has_symbols]] *= (
                np.where(is_seen, self.counts[leaf], escapes)[has_symbols]
                / mass[has_symbols]
            )
            excluded_total = (self.shadows[node] * has_context)[~is_seen]
            excluded_symbols = (self.symbols[node] * has_context)[~is_seen]
            pending = pending[~is_seen]
        probability[pending] /= 256 - excluded_symbols
        return -np.log2(probability)


def code_lengths(texts: pa.Array, trees: Mapping[str, ContextTree]) -> np.ndarray:
    """Return the code length in bits of each text (row) under each language's model (column)."""
    bits = np.zeros((len(texts), len(trees)))
    for grams, text_indices, starts in _iter_ngram_windows(
        texts, max(tree.order for tree in trees.values())
    ):
        encoded = pa.array(grams).dictionary_encode()
        distinct_grams = encoded.dictionary.to_numpy()
        gram_indices = encoded.indices.to_numpy().astype(np.intp)
        sort_order = np.argsort(distinct_grams)
        costs = np.empty(len(distinct_grams))
        for column, tree in enumerate(trees.values()):
            costs[sort_order] = tree.code_lengths(distinct_grams[sort_order])
            bits[text_indices, column] += np.add.reduceat(costs[gram_indices], starts)
    return bits


def _identify_languages(texts: pa.Array, trees: Mapping[str, ContextTree]) -> pa.Array:
    is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & bool(trees)
    bits = code_lengths(texts, trees) if trees else np.zeros((len(texts), 1))
    min_bits = bits.min(axis=1)
    language = pa.array([*trees, UNDETERMINED]).take(
        np.where(is_scorable, bits.argmin(axis=1), len(trees))
    )
    score = is_scorable / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    bits_per_byte = pa.array(
        min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1), mask=~is_scorable
    )
    return pa.StructArray.from_arrays(
        [language, pa.array(score), bits_per_byte], ["lang", "score", "bits_per_byte"]
    )


def _iter_ngram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded windows of the n-grams ending at each byte, with each window's text indices and start offsets."""
    data, offsets = get_bytes_and_offsets(texts)
    for start in range(0, len(data), SLICE_BYTES):
        overlap = min(order, start)
        window = data[start - overlap : start + SLICE_BYTES]
        bounds = offsets - (start - overlap)
        text_starts = bounds[(bounds >= 0) & (bounds < len(window))]
        grams, lagged = window.astype(np.int64), window
        for lag in range(1, order + 1):
            lagged = np.roll(lagged, 1)
            lagged[text_starts] = _START_BYTE
            grams |= np.left_shift(lagged, 8 * lag, dtype=np.int64)
        bounds = np.clip(bounds, overlap, len(window)) - overlap
        text_indices = np.flatnonzero(np.diff(bounds))
        yield grams[overlap:], text_indices, bounds[text_indices]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count the highest-order n-grams per language, pre-aggregating within the task up to the buffer limit."""
    buffered: dict[str, list[pa.Table]] = defaultdict(list)

    def flush() -> Iterator[pa.RecordBatch]:
        while buffered:
            language, parts = buffered.popitem()
            summed = (
                pa.concat_tables(parts)
                .group_by("gram", use_threads=False)
                .aggregate([("count", "sum")])
            )
            columns = {
                "lang": pa.repeat(language, len(summed)),
                "gram": summed["gram"],
                "count": summed["count_sum"],
            }
            yield from pa.table(columns).to_batches()

    num_buffered = 0
    for batch in slice_text_batches(batches):
        for language in batch["lang"].unique():
            for grams, _, _ in _iter_ngram_windows(
                batch["text"].filter(pc.equal(batch["lang"], language)), order
            ):
                distinct_grams, counts = np.unique(grams, return_counts=True)
                buffered[language.as_py()].append(
                    pa.table({"gram": distinct_grams, "count": counts})
                )
                num_buffered += len(distinct_grams)
                if num_buffered > _MAX_BUFFERED_COUNTS:
                    yield from flush()
                    num_buffered = 0
    yield from flush()


def _ngram_suffix(grams: np.ndarray, size: int) -> np.ndarray:
    return grams & (256**size - 1) | 256**size


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for each key, returning its candidate index and whether it was found there."""
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
