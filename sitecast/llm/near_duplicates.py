"""Group near-duplicate documents into classes by weighted Jaccard similarity, using DartMinHash.

1. Compute a signature for each text and split it into LSH bands. Deduplicate texts with identical shingles.
2. Bucket texts by band. Buckets with the same minimum document id form a star centred on that document.
3. Partition each star into blocks of bounded weight. Each task compares one block and the star's centre by exact
   similarity, and emits only enough links to connect the matching texts.
4. If a multi-block star still contains several classes, compare its blocks with each other. Skip pairs within the
   largest class, and texts that overlap too little with other classes to match any of them.
5. Compute the classes as the connected components of the links.

Any two texts that share a bucket either end up in the same class or are proven dissimilar, without materialising
candidate pairs or capping bucket sizes. Only the signatures are probabilistic: with the defaults, the false negative
rate is 1 in 17,000 for a pair exactly at the threshold, and 1 in four million at similarity 0.85.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sitecast.llm.batches import (
    select_id_and_text,
    sizes_to_offsets,
    prepare_executors,
    slice_text_batches,
)
from sitecast.llm.components import connected_components, assign_component_roots
from sitecast.llm.darts import (
    WEIGHTINGS,
    WeightedSets,
    dart_signatures,
    mix64,
    word_shingles,
)
from sitecast.operators.joins import broadcast_if_small, lookup_join
from sitecast.session import checkpoint

_CONTENT_HASH_COLUMNS = ["content_a", "content_b"]
_LINK_COLUMNS = ["doc_id", "linked_id", "similarity"]
# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_THRESHOLD_TOLERANCE_FACTOR = 1 - 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Threshold, shingling and LSH settings for near-duplicate detection.

    ``weighting`` sets the weight of a shingle that occurs n times in a text: 1 (``binary``), 1 + ln n (``log``), or n
    (``count``).
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weighting: str = "log"
    bands: int = 32
    band_rows: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.weighting not in WEIGHTINGS:
            raise ValueError(
                f"The threshold must be in (0, 1] and the weighting one of {', '.join(WEIGHTINGS)}"
            )

    def shingles(self, texts: pa.Array) -> WeightedSets:
        return word_shingles(texts, self.shingle_words, self.weighting)


DEFAULT_SIMILARITY = SimilarityConfig()


class NearDuplicateResult(NamedTuple):
    """The result of a near-duplicate search.

    Attributes:
        ids: The ``doc_id`` of every row.
        links: Pairs of ``doc_id`` and ``linked_id`` with their exact ``similarity``. A path of links connects a
            document to each of its near duplicates. An exact duplicate links only to the copy with the smallest id.
        components: ``node`` and ``root`` of every document that is not the root of its class.
    """

    ids: DataFrame
    links: DataFrame
    components: DataFrame

    def classes(self) -> DataFrame:
        return assign_component_roots(
            self.ids.distinct(), self.components, "doc_id", "class_id"
        )

    def described(self) -> DataFrame:
        """Return ``classes`` with ``class_size`` and each document's ``n_links`` and maximum link ``similarity``."""
        symmetric_links = self.links.union(
            self.links.select("linked_id", "doc_id", "similarity")
        )
        pairs = symmetric_links.groupBy("doc_id", "linked_id").agg(
            F.max("similarity").alias("similarity")
        )
        link_stats = pairs.groupBy("doc_id").agg(
            count("*").alias("n_links"), F.max("similarity").alias("similarity")
        )
        class_sizes = self.components.groupBy(col("root").alias("class_id")).agg(
            (count("*") + 1).alias("class_size")
        )
        joined = lookup_join(
            self.classes().join(link_stats, "doc_id", "left"),
            class_sizes,
            ["class_id"],
            "left",
        )
        doc_stats = joined.fillna({"class_size": 1, "n_links": 0})
        return doc_stats.select(
            "doc_id", "class_id", "class_size", "n_links", "similarity"
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_weight: int = 2**16,
) -> NearDuplicateResult:
    """Return the classes of ``near_duplicate_classes`` along with the verified links that connect them."""
    return _link_documents(
        select_id_and_text(docs, id_column, text_column), similarity, block_weight
    )


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_weight: int = 2**16,
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the smallest id in its connected component of near duplicates.

    Whole texts are compared. Null, empty and blank texts are duplicates of each other, and a text shorter than a
    shingle matches only the same words. Rows that share an id are one document, linked through any of their texts. Rows
    with a null id are excluded. Other columns are ignored, and empty input returns no rows. Each task compares texts
    totalling about twice ``block_weight`` shingles; this setting does not affect the result.
    """
    return find_near_duplicates(
        docs, similarity, id_column, text_column, block_weight
    ).classes()


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_weight: int = 2**16,
) -> DataFrame:
    """Keep the row with the smallest id in each class of ``near_duplicate_classes``, preserving all columns.

    If several rows share that id, one with the smallest text is kept. All rows with a null id are kept.
    """
    ids, _, components = find_near_duplicates(
        docs, similarity, id_column, text_column, block_weight
    )
    non_root_ids = components.select(col("node").alias("doc_id"))
    repeated_ids = (
        ids.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    repeated_ids = checkpoint(repeated_ids.join(non_root_ids, "doc_id", "left_anti"))

    rows = docs.select(
        col(id_column).cast("long").alias("doc_id"), struct("*").alias("row")
    )
    # Use the text hash as the join key for null ids to avoid skew. These rows never match.
    join_key = coalesce("doc_id", xxhash64(col("row")[text_column]))
    excluded_ids = broadcast_if_small(
        non_root_ids.union(repeated_ids).toDF("barred_id")
    )
    deduplicated = rows.join(
        excluded_ids,
        (join_key == col("barred_id")) & col("doc_id").isNotNull(),
        "left_anti",
    )
    if not repeated_ids.isEmpty():
        sort_key = struct(col("row")[text_column], col("row").cast("string"))
        tied_rows = rows.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("doc_id").agg(min_by("row", sort_key))
        )
    return deduplicated.select("row.*")


def _link_documents(
    texts: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> NearDuplicateResult:
    prepare_executors(texts.sparkSession)
    texts = texts.filter(col("doc_id").isNotNull())
    sketches = checkpoint(
        texts.mapInArrow(
            lambda batches: (
                _sketch_batch(batch, similarity)
                for batch in slice_text_batches(batches)
            ),
            "doc_id long, content_a long, content_b long, weight long, buckets array<long>",
        )
    )
    content_roots = sketches.groupBy(_CONTENT_HASH_COLUMNS).agg(
        F.min("doc_id").alias("root")
    )
    with_roots = checkpoint(
        lookup_join(sketches, content_roots, _CONTENT_HASH_COLUMNS).drop(
            *_CONTENT_HASH_COLUMNS
        )
    )

    members = _build_star_members(
        with_roots.filter(col("doc_id") == col("root")), block_weight
    )
    candidate_ids = broadcast_if_small(checkpoint(members.select("doc_id").distinct()))
    candidates = checkpoint(texts.join(candidate_ids, "doc_id", "left_semi").distinct())

    block_ids = when(
        col("doc_id") == col("star"), _range_array(lit(0), col("blocks"))
    ).otherwise(array(_assign_block(col("blocks"))))
    tile_members = members.select(
        "doc_id",
        col("doc_id").alias("class_id"),
        "star",
        explode(block_ids).alias("tile"),
    )
    exact_duplicate_links = with_roots.filter(col("doc_id") != col("root")).select(
        "doc_id", "root", lit(1.0)
    )
    links = checkpoint(
        _find_verified_links(tile_members, candidates, similarity).union(
            exact_duplicate_links
        )
    )
    components = connected_components(links.drop("similarity").toDF("node", "root"))

    multi_block_members = assign_component_roots(
        members.filter(col("blocks") > 1), components, "doc_id", "class_id"
    )
    unresolved = checkpoint(_filter_multi_class_stars(multi_block_members))
    if not unresolved.isEmpty():
        linkable = checkpoint(
            _filter_multi_class_stars(
                _filter_linkable_members(unresolved, candidates, similarity)
            )
        )
        cross_links = checkpoint(
            _find_verified_links(
                _build_cross_block_tiles(linkable, block_weight), candidates, similarity
            )
        )
        if not cross_links.isEmpty():
            links = links.union(cross_links)
            components = connected_components(
                components.union(cross_links.drop("similarity"))
            )
    return NearDuplicateResult(sketches.select("doc_id"), links, components)


def _sketch_batch(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    sets = similarity.shingles(batch["text"])
    signatures = dart_signatures(sets, similarity.bands * similarity.band_rows)
    # Each dart belongs to one coordinate, so sums differ across bands and the bucket key needs no band index.
    buckets = signatures.reshape(-1, similarity.band_rows).sum(axis=1).view(np.int64)
    element_hashes = mix64(sets.elements + sets.weights.view(np.uint64))
    content_hashes = [
        np.add.reduceat(half, sets.offsets[:-1]).view(np.int64)
        for half in (element_hashes, mix64(element_hashes))
    ]
    bucket_lists = pa.FixedSizeListArray.from_arrays(buckets, similarity.bands).cast(
        pa.list_(pa.int64())
    )
    columns = [batch["doc_id"], *content_hashes, sets.sizes, bucket_lists]
    return pa.record_batch(
        columns, ["doc_id", *_CONTENT_HASH_COLUMNS, "weight", "buckets"]
    )


def _build_star_members(sketches: DataFrame, block_weight: int) -> DataFrame:
    """Return ``star``, ``doc_id``, ``weight`` and the star's number of ``blocks`` per member, including the centre."""
    banded = sketches.select("doc_id", "weight", explode("buckets").alias("bucket"))
    id_ranges = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("star"), F.max("doc_id").alias("last")
    )
    shared_buckets = checkpoint(
        id_ranges.filter(col("star") < col("last")).drop("last")
    )
    members = checkpoint(
        banded.join(broadcast_if_small(shared_buckets), "bucket")
        .drop("bucket")
        .distinct()
    )
    block_counts = members.groupBy("star").agg(
        _block_count(lit(True), block_weight).alias("blocks")
    )
    return checkpoint(lookup_join(members, block_counts, ["star"]))


def _block_count(condition: Column, block_weight: int) -> Column:
    """Compute the block count by weight, capped so that a few long texts are not replicated across many tiles."""
    by_weight = ceil(F.sum(when(condition, col("weight"))) / block_weight)
    return least(by_weight, ceil(count_if(condition) / 4))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks)


def _range_array(start: Column, stop: Column) -> Column:
    return sequence(start.cast("long"), stop - 1)


def _filter_multi_class_stars(members: DataFrame) -> DataFrame:
    star_flags = members.groupBy("star").agg(
        (F.min("class_id") < F.max("class_id")).alias("is_mixed")
    )
    return lookup_join(members, star_flags.filter("is_mixed").select("star"), ["star"])


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingle weight with other classes to reach the threshold.

    Documents that only share a passage create large buckets, and this filter prunes them in linear time.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = similarity.shingles(batch["text"])
            rows = batch.select(["doc_id", "class_id"]).take(sets.owners)
            fractions = pa.array(sets.weights / sets.totals[sets.owners])
            yield rows.append_column(
                "shingle", pa.array(sets.elements.view(np.int64))
            ).append_column("share", fractions)

    texts_with_class = texts.join(
        members.select("doc_id", "class_id").distinct(), "doc_id"
    )
    shingles = texts_with_class.mapInArrow(
        explode_shingles, "doc_id long, class_id long, shingle long, share double"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("class_id") < F.max("class_id")).alias("is_shared")
    )
    shared_shingles = lookup_join(
        shingles, shingle_flags.filter("is_shared"), ["shingle"]
    )
    shared_fractions = shared_shingles.groupBy("doc_id").agg(
        F.sum("share").alias("share")
    )
    linkable = shared_fractions.filter(
        col("share") >= similarity.threshold * _THRESHOLD_TOLERANCE_FACTOR
    )
    return checkpoint(members.join(linkable, "doc_id", "left_semi"))


def _build_cross_block_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles that pair each member outside its star's largest class with every other member of the star."""
    class_sizes = members.groupBy("star", "class_id").count()
    largest_classes = class_sizes.groupBy("star").agg(
        max_by("class_id", struct("count", "class_id")).alias("largest")
    )
    with_largest = checkpoint(lookup_join(members, largest_classes, ["star"]))
    is_outside = col("class_id") != col("largest")
    block_counts = with_largest.groupBy("star").agg(
        _block_count(is_outside, block_weight).alias("outer"),
        _block_count(~is_outside, block_weight).alias("inner"),
    )
    num_outer = col("outer")
    num_inner = col("inner")
    block = when(is_outside, _assign_block(num_outer)).otherwise(
        num_outer + _assign_block(num_inner)
    )
    partner_blocks = _range_array(
        lit(0), when(is_outside, num_outer + num_inner).otherwise(num_outer)
    )
    paired = (
        lookup_join(with_largest, block_counts, ["star"])
        .withColumn("block", block)
        .withColumn("partner", explode(partner_blocks))
    )
    tile_id = greatest("block", "partner") * num_outer + least("block", "partner")
    return paired.select("doc_id", "class_id", "star", tile_id.alias("tile"))


def _find_verified_links(
    tile_members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find links between classes that have near duplicates in the same tile of a star."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        sets = similarity.shingles(tile["text"].combine_chunks())
        ids = tile["doc_id"].to_pylist()
        links = find_spanning_links(
            sets, tile["class_id"].to_numpy(), similarity.threshold
        )
        rows = [
            dict(zip(_LINK_COLUMNS, (ids[left], ids[right], score), strict=True))
            for left, right, score in links
        ]
        return pa.Table.from_pylist(
            rows,
            pa.schema(
                zip(_LINK_COLUMNS, (pa.int64(), pa.int64(), pa.float64()), strict=True)
            ),
        )

    tiles = tile_members.join(texts, "doc_id").groupBy("star", "tile")
    return tiles.applyInArrow(
        find_tile_links, "doc_id long, linked_id long, similarity double"
    )


def find_spanning_links(
    sets: WeightedSets, classes: np.ndarray, threshold: float
) -> Iterator[tuple[int, int, float]]:
    """Yield enough set index pairs, with their similarity, to connect all classes with a match at ``threshold``."""
    totals, classes = sets.totals, classes.copy()
    # Minimum overlap for two sets to match, as a fraction of their combined weight.
    min_overlap_ratio = threshold / (1 + threshold) * _THRESHOLD_TOLERANCE_FACTOR
    _, element_ids, frequencies = np.unique(
        sets.elements, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[element_ids] > 1
    # Elements unique to one set cannot overlap, so a set's shared weight is an upper bound on any of its overlaps.
    max_overlaps = np.add.reduceat(sets.weights * is_shared, sets.offsets[:-1])
    shared = WeightedSets(
        element_ids[is_shared],
        sets.weights[is_shared],
        sizes_to_offsets(is_shared)[sets.offsets],
    )
    candidates = np.flatnonzero(
        max_overlaps >= threshold * _THRESHOLD_TOLERANCE_FACTOR * totals
    )
    # Probe the sets with the least unique weight first: they match the most, which saves later comparisons.
    candidates = candidates[
        np.argsort((totals - max_overlaps)[candidates], kind="stable")
    ]

    probe_weights = np.zeros(len(frequencies))
    for position, probe in enumerate(candidates[:-1].tolist()):
        remaining = candidates[position + 1 :]
        may_match = np.minimum(
            max_overlaps[remaining], max_overlaps[probe]
        ) >= min_overlap_ratio * (totals[remaining] + totals[probe])
        remaining = remaining[may_match & (classes[remaining] != classes[probe])]
        if len(remaining):
            probe_slice = slice(*shared.offsets[probe : probe + 2])
            others = shared.take(remaining)
            probe_weights[shared.elements[probe_slice]] = shared.weights[probe_slice]
            overlaps = np.add.reduceat(
                np.minimum(probe_weights[others.elements], others.weights),
                others.offsets[:-1],
            )
            probe_weights[shared.elements[probe_slice]] = 0
            pair_totals = totals[remaining] + totals[probe]
            is_similar = overlaps >= min_overlap_ratio * pair_totals
            similarities = np.minimum(overlaps / (pair_totals - overlaps), 1)[
                is_similar
            ].tolist()
            yield from (
                (probe, *link)
                for link in zip(
                    remaining[is_similar].tolist(), similarities, strict=True
                )
            )
            linked_classes = np.append(classes[remaining[is_similar]], classes[probe])
            classes[np.isin(classes, linked_classes)] = linked_classes.min()
