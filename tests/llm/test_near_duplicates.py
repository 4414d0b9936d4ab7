import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sitecast.llm.components import connected_components
from sitecast.llm.darts import WeightedSets, dart_signatures, mix64, word_shingles
from sitecast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_links,
    near_duplicate_classes,
)
from sitecast.session import small_frame
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text

WEIGHT_FUNCTIONS = {
    "binary": lambda count: 1,
    "log": lambda count: 1 + math.log(count),
    "count": lambda count: count,
}


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def find_similar_pairs(texts, weighting):
    def get_weighted_shingles(text):
        words = (text or "").lower().split()
        counts = Counter(
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        )
        return Counter(
            {
                shingle: WEIGHT_FUNCTIONS[weighting](count)
                for shingle, count in counts.items()
            }
        )

    sets = list(map(get_weighted_shingles, texts))
    pairs = combinations(range(len(texts)), 2)
    similarities = {
        (a, b): (sets[a] & sets[b]).total() / (sets[a] | sets[b]).total()
        for a, b in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8 - 1e-12
    }


def brute_force_clusters(texts, weighting):
    return label_connected_components(
        range(len(texts)), find_similar_pairs(texts, weighting)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicate_corpus(seed):
    """Build a corpus with an edit chain, a dense cluster with near misses, a shared passage and repeated lines."""
    rng = random.Random(seed)
    chain = [generate_text(rng, 120)]
    while len(chain) < 25:
        chain.append(apply_random_edits(rng, chain[-1], 2))
    base_text = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    line = generate_text(rng, 9)
    variants = [
        apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(60)
    ]
    edited_variants = [apply_random_edits(rng, text, 1) for text in variants[:20]]
    shared_prefix = [
        f"{passage} {generate_text(rng, rng.randint(4, 25))}" for _ in range(50)
    ]
    repetitive = [
        f"{base_text} {' '.join([line] * repeats)}" for repeats in (1, 2, 8, 9, 40)
    ]
    texts = (
        chain
        + variants
        + edited_variants
        + shared_prefix
        + repetitive
        + [generate_text(rng, 40) for _ in range(20)]
    )
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "weighting, block_weight", [("log", 2**16), ("binary", 700), ("count", 300)]
)
def test_clusters_match_brute_force(spark, weighting, block_weight):
    texts = make_near_duplicate_corpus(block_weight) + EDGE_CASE_TEXTS
    config = SimilarityConfig(weighting=weighting)
    result = find_near_duplicates(
        documents(spark, texts), config, block_weight=block_weight
    )
    exact = find_similar_pairs(texts, weighting)
    edges = {tuple(sorted(row[:2])): row[2] for row in result.links.collect()}
    assert edges == pytest.approx({pair: exact[pair] for pair in edges})
    expected = label_connected_components(range(len(texts)), exact)
    assert (
        dict(result.classes().collect())
        == label_connected_components(range(len(texts)), edges)
        == expected
    )


def test_finds_duplicates_across_blocks_of_skewed_bucket(spark):
    rng = random.Random(5)
    passage = generate_text(rng, 400)
    suffixes = [generate_text(rng, 12) for _ in range(30)]
    # Single-row LSH bands put nearly all texts in one bucket, where each matches only the text with the same suffix.
    texts = [
        f"{passage} {suffix}{extra}" for extra in ("", " more") for suffix in suffixes
    ]
    config = SimilarityConfig(threshold=0.99, bands=3, band_rows=1)
    clusters = near_duplicate_classes(
        documents(spark, texts), config, block_weight=2000
    )
    assert dict(clusters.collect()) == {doc_id: doc_id % 30 for doc_id in range(60)}


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    rng = random.Random(6)
    long_text = generate_text(rng, 250_000)
    short_text = generate_text(rng, 30)
    rows = [
        (7, long_text),
        (3, apply_random_edits(rng, long_text, 900)),
        (5, short_text),
        (5, short_text),
        (9, short_text.upper()),
        (-1, None),
        (2, " "),
    ]
    rows += [
        (None, short_text),
        (None, short_text),
        (8, "same id, this text"),
        (8, "same id, another text"),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        rows[i] for i in (1, 2, 5, 7, 8, 10)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_similarity_threshold_is_inclusive():
    texts = pa.array(["a b c d e f g h", "a b c d e f g h i", "a b c d e f g"])
    assert list(
        find_spanning_links(word_shingles(texts, 5, "binary"), np.arange(3), 0.8)
    ) == [(0, 1, 0.8)]


@pytest.mark.parametrize(
    "size, scale", [(1, 1.0), (3, 40.0), (50, 0.05), (50, 1.0), (4000, 6.0)]
)
def test_signature_collision_rate_matches_weighted_jaccard_similarity(size, scale):
    rng = np.random.default_rng(size)
    num_pairs = 60
    num_hashes = 128
    elements = mix64(np.arange(num_pairs * size, dtype=np.uint64) + 1)
    weights = rng.uniform(0.2, 2, (2, num_pairs, size)) * scale
    sets = WeightedSets(
        np.tile(elements, 2), weights.ravel(), np.arange(2 * num_pairs + 1) * size
    )
    signatures = dart_signatures(sets, num_hashes)
    similarity = (
        weights.min(axis=0).sum(axis=1) / weights.max(axis=0).sum(axis=1)
    ).mean()
    assert (signatures[:num_pairs] == signatures[num_pairs:]).mean() == pytest.approx(
        similarity, abs=0.02
    )
    assert (
        dart_signatures(sets.take(np.array([7])), num_hashes) == signatures[7]
    ).all()


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    rng = random.Random(7)
    path = rng.sample(range(1000), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((2000, leaf) for leaf in range(1500, 1600)),
        (-5, -6),
        (-6, -5),
    ]
    components = connected_components(
        small_frame(spark, [*edges, (9000, 9000), (None, 1)], "node long, root long")
    )
    expected = label_connected_components(
        {endpoint for edge in edges for endpoint in edge}, edges
    )
    assert sorted(components.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
