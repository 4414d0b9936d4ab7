"""Frequent phrases and collocations by set-oriented mining (SETM; Houtsma and Swami, 1995).

The occurrences of the frequent phrases of each length form a relation, sorted by text segment and position.
Each length is processed in four steps:

1. Merge-join the relation with itself on the same segment and the next position to get the occurrences of candidates
   that are one word longer. Single-word candidates come directly from the text.
2. Group and count the candidates, first within each page of the relation and then across the cluster.
3. Semi-join with the frequent groups to drop all other occurrences.
4. Store the result, still sorted, as the relation for the next length.

A page holds whole texts, so the merge join needs no shuffle. Phrases are pre-aggregated per page, so common words do
not become hot keys, and ``bundles`` lets steps 2 and 3 share a single shuffle of the candidates.
Phrases are identified by unique ids rather than hashes, and all counts are exact.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_prepend,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from sitecast.llm import bundles
from sitecast.llm.batches import prepare_executors, slice_text_batches
from sitecast.llm.bundles import PAIR, WORD
from sitecast.llm.expressions import normalize_text
from sitecast.llm.language import UNDETERMINED
from sitecast.llm.occurrences import Occurrences
from sitecast.operators.joins import broadcast_if_small, lookup_join
from sitecast.session import checkpoint

_PAGE_SCHEMA = "occurrences binary, phrases binary"
# The shard count scales with the corpus word count, which bounds the number of candidates per shard.
_WORDS_PER_SHARD = 2**20
# Buckets per language at each stage of the top-k ranking. Each bucket merges the top rows of 32 earlier buckets.
_FREQUENCY_TIERS = (1024, 32, 1)


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2000,
    absorbed_at_percent: int = 100,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return each language's ``top`` phrases from ``find_frequent_phrases``, ranked by association score.

    A phrase that occurs ``a`` times in ``n`` words is split in two at every word boundary. If the parts occur ``l``
    and ``r`` times, the split scores ``1000 * a * n / (l * r)``, computed exactly and rounded down. The lowest score
    is used, with ties going to the earliest split. A phrase is excluded if a longer frequent phrase contains it and
    has at least ``absorbed_at_percent`` of its count. Rank ties are broken by higher count, then phrase byte order.

    Returns:
        ``lang``, 1-based ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    phrases = find_frequent_phrases(
        docs, min_count, max_words, text_column, language_column
    )
    return rank_collocations(phrases, top, absorbed_at_percent)


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    text_column: str = "text",
    language_column: str = "lang",
    page_bytes: int = 2**23,
) -> DataFrame:
    """Find every phrase of up to ``max_words`` words that occurs at least ``min_count`` times within a language.

    ASCII letters are lowercased. Phrases never cross a segment boundary (``occurrences.PIECE_BREAKS``), and
    overlapping occurrences all count. Text is never truncated. Null text is treated as empty, a null language becomes
    ``und``, and duplicate rows are each counted. Other columns are ignored, and empty input returns no rows. Each task
    buffers about ``page_bytes`` of text at a time; this setting does not affect the result.

    Returns:
        ``lang``, the single-spaced ``phrase``, its ``count``, and the language's ``n_words``. For each split from
        left to right, ``left_counts`` and ``right_counts`` hold the counts of the two parts. ``longer_count`` is the
        highest count of any longer frequent phrase that contains this one, or 0.
    """
    prepare_executors(docs.sparkSession)
    language = coalesce(col(language_column).cast("string"), lit(UNDETERMINED))
    texts = docs.select(
        normalize_text(language).alias("lang"),
        normalize_text(text_column).alias("text"),
    )
    pages = texts.mapInArrow(
        lambda batches: _build_word_pages(batches, page_bytes),
        f"lang string, n_words long, {_PAGE_SCHEMA}",
    )
    pages = checkpoint(pages.withColumn("page", monotonically_increasing_id()))
    language_totals = checkpoint(
        pages.groupBy("lang").agg(F.sum("n_words").alias("n_words"))
    )
    total_words = language_totals.agg(F.sum("n_words")).first()[0] or 0
    num_shards = max(
        -(-total_words // _WORDS_PER_SHARD),
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    levels = []
    for length in range(1, max_words + 1):
        counts = checkpoint(_group_and_count(pages, length, min_count, num_shards))
        levels.append(counts.filter(col("page").isNull()).drop("page", "codes", "ids"))
        if length == max_words or levels[-1].isEmpty():
            break
        id_mappings = counts.filter(col("page").isNotNull()).select(
            "page", "codes", "ids"
        )
        pages = checkpoint(_semi_join(pages, id_mappings, length))
    return _reconstruct_phrases(levels).join(
        broadcast_if_small(language_totals), "lang"
    )


def rank_collocations(
    phrases: DataFrame, top: int = 2000, absorbed_at_percent: int = 100
) -> DataFrame:
    """Score and rank a precomputed ``find_frequent_phrases`` result, as described in ``mine_collocations``."""

    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(19, 0)")

    def score_split(left: Column, index: Column) -> Column:
        right = col("right_counts")[index]
        score = call_function(
            "div",
            to_decimal(col("count")) * to_decimal(col("n_words")) * 1000,
            to_decimal(left) * to_decimal(right),
        )
        return struct(
            score.alias("score"),
            index.alias("place"),
            left.alias("l"),
            right.alias("r"),
        )

    is_absorbed = 100 * to_decimal(
        col("longer_count")
    ) >= absorbed_at_percent * to_decimal(col("count"))
    ranked = (
        phrases.filter((size("left_counts") > 0) & ~is_absorbed)
        .withColumn("weakest", array_min(transform("left_counts", score_split)))
        .selectExpr(
            "lang",
            "phrase",
            "count AS a",
            "weakest.l",
            "weakest.r",
            "n_words AS n",
            "weakest.score",
        )
    )
    for num_buckets in _FREQUENCY_TIERS:
        bucket_window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), lit(num_buckets))
        )
        rank = row_number().over(
            bucket_window.orderBy(desc("score"), desc("a"), "phrase")
        )
        ranked = ranked.withColumn("rank", rank).filter(col("rank") <= top)
    return ranked.select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _build_word_pages(
    batches: Iterator[pa.RecordBatch], page_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer texts by language, flushing the largest buffer as a page whenever the total exceeds ``page_bytes``."""
    buffers = defaultdict(list)
    buffer_sizes = Counter()

    def flush_pages(max_buffered_bytes: int) -> Iterator[pa.RecordBatch]:
        while buffer_sizes.total() > max_buffered_bytes:
            language = max(buffer_sizes, key=buffer_sizes.get)
            del buffer_sizes[language]
            occurrences, words = Occurrences.of_words(
                pa.concat_arrays(buffers.pop(language))
            )
            if len(words):
                yield _serialize_page(
                    occurrences, words, lang=language, n_words=len(occurrences.codes)
                )

    for batch in slice_text_batches(batches):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            buffers[language.as_py()].append(texts)
            buffer_sizes[language.as_py()] += texts.nbytes
        yield from flush_pages(page_bytes)
    yield from flush_pages(0)


def _group_and_count(
    pages: DataFrame, length: int, min_count: int, num_shards: int
) -> DataFrame:
    """Run ``bundles.count_shard`` on the candidates of one length, keyed by word or by the ids of their two parts."""

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            occurrences = Occurrences.from_bytes(page["occurrences"])
            phrases = pa.ipc.open_stream(page["phrases"]).read_next_batch().column(0)
            if length == 1:
                yield bundles.bundle_words(
                    page["page"],
                    page["lang"],
                    phrases,
                    np.bincount(occurrences.codes),
                    num_shards,
                )
            else:
                candidates, *parts = occurrences.extended()
                first_ids, second_ids = (phrases.to_numpy()[part] for part in parts)
                yield bundles.bundle_pairs(
                    page["page"],
                    first_ids,
                    second_ids,
                    np.bincount(candidates.codes),
                    num_shards,
                )

    by_shard = pages.mapInArrow(
        build_bundles,
        bundles.WORD_BUNDLE_SCHEMA if length == 1 else bundles.PAIR_BUNDLE_SCHEMA,
    ).groupBy("shard")
    output_schema = (
        bundles.WORD_COUNTS_SCHEMA if length == 1 else bundles.PAIR_COUNTS_SCHEMA
    )
    return by_shard.applyInArrow(
        lambda shard: bundles.count_shard(shard, min_count, num_shards), output_schema
    )


def _semi_join(pages: DataFrame, id_mappings: DataFrame, length: int) -> DataFrame:
    """Filter pages to occurrences of frequent groups. Repeating the self-join is cheaper than storing all candidates."""

    def filter_page(page: pa.Table, page_mappings: pa.Table) -> pa.Table:
        if not len(page_mappings):
            return page.append_column("phrases", page["occurrences"]).slice(0, 0)
        occurrences = Occurrences.from_bytes(page["occurrences"][0].as_py())
        candidates = occurrences if length == 1 else occurrences.extended()[0]
        codes, ids = bundles.decode_frequent_ids(page_mappings)
        return pa.table(
            _serialize_page(
                candidates.restricted(codes),
                pa.array(ids),
                page=page["page"][0].as_py(),
            )
        )

    cogrouped = (
        pages.select("page", "occurrences")
        .groupBy("page")
        .cogroup(id_mappings.groupBy("page"))
    )
    return cogrouped.applyInArrow(filter_page, f"page long, {_PAGE_SCHEMA}")


def _serialize_page(
    occurrences: Occurrences, phrases: pa.Array, **extra_columns: object
) -> pa.RecordBatch:
    """Serialize the occurrences, and the word or phrase id for each of their codes, into a single row."""
    phrase_batch = pa.record_batch([phrases], ["phrase"])
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, phrase_batch.schema, options=options) as stream:
        stream.write(phrase_batch)
    row = {
        **extra_columns,
        "occurrences": occurrences.to_bytes(),
        "phrases": sink.getvalue().to_pybytes(),
    }
    return pa.RecordBatch.from_pylist([row])


def _reconstruct_phrases(levels: list[DataFrame]) -> DataFrame:
    """Rebuild each frequent phrase's text and the counts of its parts by joining each level to the previous one."""
    empty_counts = array().cast("array<long>")
    reconstructed = [
        levels[0].withColumns(
            {"left_counts": empty_counts, "right_counts": empty_counts}
        )
    ]
    for level in levels[1:]:
        prefixes = reconstructed[-1].select(
            col("id").alias("first_part"),
            *WORD,
            array_append("left_counts", col("count")).alias("left_counts"),
        )
        suffixes = reconstructed[-1].select(
            col("id").alias("second_part"),
            substring_index("phrase", " ", -1).alias("last_word"),
            array_prepend("right_counts", col("count")).alias("right_counts"),
        )
        joined = lookup_join(
            lookup_join(level, prefixes, ["first_part"]), suffixes, ["second_part"]
        )
        phrase = concat_ws(" ", "phrase", "last_word")
        reconstructed.append(
            checkpoint(
                joined.withColumn("phrase", phrase).select(reconstructed[0].columns)
            )
        )

    # A phrase is never more frequent than its subphrases, so only phrases one word longer need to be checked.
    def with_longer_count(
        phrases: DataFrame, next_level: DataFrame | None
    ) -> DataFrame:
        if next_level is None:
            return phrases.withColumn("longer_count", lit(0).cast("long"))
        subphrases = next_level.select(explode(array(*PAIR)).alias("id"), "count")
        max_counts = subphrases.groupBy("id").agg(F.max("count").alias("longer_count"))
        return phrases.join(max_counts, "id", "left").fillna({"longer_count": 0})

    enriched_levels = (
        with_longer_count(*pair) for pair in zip_longest(reconstructed, levels[1:])
    )
    return reduce(DataFrame.unionByName, enriched_levels).drop("id")
