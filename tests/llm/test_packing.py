import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sitecast.llm.configurations import (
    knapsack_values,
    lower_bound,
    plan_sequences,
    solve_relaxation,
)
from sitecast.llm.mixtures import RestrictedMasterProblem
from sitecast.llm.packing import pack_documents, pack_pieces
from sitecast.llm.queries import WORD_VOCABULARY
from sitecast.llm.token_shards import best_fit_decreasing
from sitecast.llm.tokenization import tokenizer_file
from sitecast.session import small_frame
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_splits_only_oversized_documents_and_packs_tightly(spark):
    rng, capacity = random.Random(1), 64
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(rng, rng.randrange(50)) for _ in range(300)]
        + ["a " * 63, "a " * 64]
        + ["twice"] * 2
    )
    ids = [None, *range(len(texts) - 3), -1, -1]
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_VOCABULARY))
    expected = Counter()
    for doc_id, text in zip(ids, texts, strict=True):
        tokens = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(tokens), capacity)):
            piece_tokens = tokens[start : start + capacity]
            expected[
                doc_id, piece_index, start, len(piece_tokens), zlib.crc32(piece_tokens)
            ] += 1

    rows = pack_documents(
        documents(spark, texts, ids), tokenizer_file(WORD_VOCABULARY), capacity
    ).collect()
    assert Counter(row[:5] for row in rows) == expected
    assert (
        count_gapless_sequences(rows, capacity)
        <= 1.01 * sum(row.length for row in rows) / capacity
    )


def test_packing_skewed_lengths_is_independent_of_input_order(spark):
    rows = [(i, 7 if i % 3 else 1 + i % 20, "old") for i in range(3000)]
    pieces_df = small_frame(spark, rows, "name long, length long, offset string")
    packed_rows = sorted(pack_pieces(pieces_df, 20).collect())
    count_gapless_sequences(packed_rows, 20)
    assert packed_rows == sorted(pack_pieces(pieces_df.repartition(5), 20).collect())


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert (
        pack_documents(documents(spark, []), tokenizer_file(WORD_VOCABULARY)).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            small_frame(spark, [(0,), (None,), (21,), (20,)], "length long"), 20
        )


@pytest.mark.parametrize("seed", range(12))
def test_plan_covers_all_pieces_and_is_near_lower_bound(seed):
    rng, capacity = np.random.default_rng(seed), 100
    min_length = rng.integers(1, 30)
    sampled_lengths = rng.integers(min_length, rng.integers(min_length + 20, 101), 400)
    counts = np.bincount(sampled_lengths, minlength=capacity + 1) * 10 ** (seed % 10)
    plan = plan_sequences(counts)
    planned_counts = np.zeros_like(counts)
    for lengths, num_sequences in plan.items():
        assert sum(lengths) <= capacity
        np.add.at(planned_counts, list(lengths), num_sequences)
    assert (planned_counts == counts).all()
    bound = solve_relaxation(counts).lower_bound
    assert bound <= plan.total() <= 1.001 * bound + 1


def test_linear_program_outperforms_best_fit_decreasing():
    lengths = np.repeat([51, 27, 26, 23], [60, 60, 60, 120])
    assert best_fit_decreasing(lengths, 100)[0].max() + 1 == 110
    assert plan_sequences(np.bincount(lengths, minlength=101)) == {
        (51, 26, 23): 60,
        (27, 27, 23, 23): 30,
    }


def min_sequence_count(lengths, capacity):
    """Return the optimal sequence count via bitmask DP, minimizing (count, last sequence length) per subset."""
    dp = [(1, 0)]
    for mask in range(1, 2 ** len(lengths)):
        transitions = (
            (*dp[mask ^ 1 << bit], length)
            for bit, length in enumerate(lengths)
            if mask >> bit & 1
        )
        dp.append(
            min(
                (n, used + size) if used + size <= capacity else (n + 1, size)
                for n, used, size in transitions
            )
        )
    return dp[-1][0]


@pytest.mark.parametrize("seed", range(40))
def test_small_plans_match_exact_solver(seed):
    lengths = np.random.default_rng(seed).integers(15, 60, 12)
    assert plan_sequences(
        np.bincount(lengths, minlength=101)
    ).total() == min_sequence_count(lengths.tolist(), 100)


@pytest.mark.parametrize("seed", range(14))
def test_plan_is_no_worse_than_best_fit_decreasing_on_clustered_lengths(seed):
    rng = np.random.default_rng(seed)
    num_clusters = rng.integers(5, 14)
    lengths = np.repeat(
        rng.integers(150, 1400, num_clusters), 1000 * rng.integers(1, 8, num_clusters)
    )
    num_sequences = plan_sequences(np.bincount(lengths, minlength=2049)).total()
    assert num_sequences <= best_fit_decreasing(lengths, 2048)[0].max() + 1


def test_plans_histogram_requiring_many_iterations():
    lengths = np.repeat(
        [393, 557, 669, 741, 895, 921, 1053, 1278],
        [2000, 4000, 3000, 7000, 3000, 1000, 5000, 1000],
    )
    assert plan_sequences(np.bincount(lengths, minlength=2049)).total() == 10_200


@pytest.mark.parametrize("capacity", [1, 2, 7, 30, 31, 100])
def test_lower_bound_is_between_total_length_bound_and_optimum(capacity):
    rng = np.random.default_rng(capacity)
    for _ in range(60):
        lengths = rng.integers(rng.integers(1, capacity // 2 + 2), capacity + 1, 8)
        bound = lower_bound(np.bincount(lengths, minlength=capacity + 1))
        assert (
            lengths.sum() / capacity
            <= bound
            <= min_sequence_count(lengths.tolist(), capacity)
        )


@pytest.mark.parametrize(
    ("lengths", "sequences"),
    [([], 0), ([34] * 10, 5), ([70] * 4 + [35] * 4, 6), ([25] * 8, 2)],
)
def test_lower_bound_accounts_for_unusable_capacity(lengths, sequences):
    assert lower_bound(np.bincount(np.array(lengths, int), minlength=101)) == sequences


@pytest.mark.parametrize(("shortest", "longest"), [(1, 2048), (300, 1100)])
def test_plan_is_within_one_of_lower_bound_on_uniformly_distributed_lengths(
    shortest, longest
):
    counts = np.bincount(
        np.random.default_rng(0).integers(shortest, longest + 1, 200_000),
        minlength=2049,
    )
    assert plan_sequences(counts).total() - lower_bound(counts) in (0, 1)


def test_master_problem_covers_histogram_and_dual_prices_prove_optimality():
    rng = np.random.default_rng(2)
    counts = np.zeros(1001, int)
    counts[100:300] = rng.integers(1, 500, 200)
    configurations = [
        tuple(rng.integers(100, 300, rng.integers(2, 4)).tolist()) for _ in range(3000)
    ]
    master_problem = RestrictedMasterProblem(counts)
    covered_counts = np.zeros(len(counts))
    master_problem.improved_by(configurations[:500])
    solution = master_problem.improved_by(configurations[500:])
    for lengths, num_sequences in solution.items():
        np.add.at(covered_counts, list(lengths), num_sequences)
    dual_prices = master_problem.prices
    assert covered_counts == pytest.approx(counts)
    assert (
        max(dual_prices[list(lengths)].sum() for lengths in configurations) < 1 + 1e-6
    )
    assert sum(solution.values()) == pytest.approx(dual_prices @ counts)


def test_knapsack_values():
    assert knapsack_values(np.array([0, 0, 3.0, 5, 0, 0, 0, 0])).tolist() == [
        0,
        0,
        3,
        5,
        6,
        8,
        10,
        11,
    ]
