import math

import numpy as np
import pytest

from sitecast.llm import neighbors
from sitecast.llm.neighbors import find_nearest_neighbors
from sitecast.session import small_frame


def brute_force_neighbors(queries, candidates, k):
    def filter_valid_rows(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id is not None
            and vector
            and any(vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        ]

    distances_by_query = {}
    for query_id, query in filter_valid_rows(queries):
        distances = distances_by_query.setdefault(query_id, {})
        for vec_id, vector in filter_valid_rows(candidates):
            if vec_id != query_id and len(vector) == len(query):
                distances[vec_id] = min(
                    math.dist(query, vector), distances.get(vec_id, math.inf)
                )
    return sorted(
        (query_id, rank, vec_id, distances[vec_id])
        for query_id, distances in distances_by_query.items()
        for rank, vec_id in enumerate(
            sorted(distances, key=lambda other_id: (distances[other_id], other_id))[:k],
            1,
        )
    )


def assert_matches_brute_force(spark, queries, candidates, k=10, **options):
    def create_embeddings_df(rows):
        df = small_frame(spark, rows, "vec_id long, embedding array<double>")
        return df.selectExpr(
            "*", "1 AS id", "2 AS vector", "3 AS dims", "4 AS score", "5 AS query_block"
        )

    actual = sorted(
        find_nearest_neighbors(
            create_embeddings_df(queries),
            create_embeddings_df(candidates),
            k,
            **options
        ).collect()
    )
    expected = brute_force_neighbors(queries, candidates, k)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12, abs=0
    )


@pytest.mark.parametrize(
    ("of_candidates", "of_queries"), [(1500, 1500), (1500, 2**23), (2**21, 2**23)]
)
def test_full_recall_across_vector_scales_and_block_sizes(
    spark, of_candidates, of_queries
):
    rng = np.random.default_rng(1)
    rows = list(
        enumerate(
            (
                rng.normal(size=(900, 16)) * 10.0 ** rng.integers(-20, 20, (900, 1))
            ).tolist()
        )
    )
    assert_matches_brute_force(
        spark,
        rows[::20],
        rows,
        block_components=of_candidates,
        query_block_components=of_queries,
    )


def test_handles_integer_products_exceeding_float32_precision(spark):
    rows = list(
        enumerate((1 + np.random.default_rng(5).normal(size=(60, 1500)) / 200).tolist())
    )
    assert_matches_brute_force(spark, rows[::20], rows)


def test_ranks_duplicates_and_differences_below_quantization_step_exactly(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=8)
    vectors = [centre + (rng.normal(size=8) * 1e-5 if i % 3 else 0) for i in range(600)]
    rows = list(enumerate(vector.tolist() for vector in vectors))
    assert_matches_brute_force(spark, rows[::25], rows)


def test_handles_invalid_vectors_duplicate_ids_and_empty_inputs(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (10, [1.0, 0.0]),
        (11, [0.0, 1.0]),
        (12, [0.0, -1.0]),
    ]
    rows += [(13, [2.0, 0.0])] * 5 + [
        (13, [1.0, 0.5]),
        (-14, [1.0, 2.0, 3.0]),
        (15, [3.0, 2.0, 1.0]),
        (16, [4.0]),
    ]
    assert_matches_brute_force(spark, rows, rows, k=2)
    assert_matches_brute_force(spark, [], rows)
    assert_matches_brute_force(spark, rows, [])


def test_bounds_prune_most_pairs_with_full_recall_across_tiles(monkeypatch):
    monkeypatch.setattr(neighbors, "_TILE_CANDIDATES", 500)
    monkeypatch.setattr(neighbors, "_TILE_QUERIES", 7)
    vectors = np.random.default_rng(3).normal(size=(3000, 32))
    queries, candidates = (
        neighbors._Block.of(np.arange(num_rows), vectors[:num_rows])
        for num_rows in (20, 3000)
    )
    remaining_pairs, _ = neighbors._prune_candidate_pairs(
        queries, candidates, np.full(20, np.inf), 10, True
    )
    assert len(remaining_pairs) < 0.02 * 20 * 3000
    actual = neighbors._search_block(queries, candidates, 10, True).to_pylist()
    rows = list(enumerate(vectors.tolist()))
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbors(rows[:20], rows, 10)
    }
    assert {(row["query_id"], row["vec_id"]) for row in actual} == expected
