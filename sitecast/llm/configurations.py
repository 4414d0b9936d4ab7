"""Bin packing from a length histogram by solving and rounding the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP minimises the total amount of configurations
needed to cover the count of every length. Its size depends on the capacity rather than the number of pieces, so it is
solved on a single node regardless of corpus size.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from sitecast.llm.mixtures import Configuration, RestrictedMasterProblem

# Fraction of a length's count that one step may cover.
_STEP_FRACTION = 0.5
# Fully covering a length multiplies its weight by exp(-rate).
_COVER_RATE = 0.002
# Slightly convex initial weights place long pieces first and save the short ones, which fit anywhere.
_CONVEXITY = 1.002
# Recompute the knapsack table after this many steps, or sooner if it overestimates by more than this ratio.
_STEPS_PER_TABLE = 96
_MAX_STALENESS_RATIO = 1.005
# Optimality gaps and improvements below this fraction of the sequence count are ignored.
_TOLERANCE = 1e-5
# Stop after this many consecutive passes without improvement.
_MAX_STALLED_PASSES = 6
_PRICINGS_PER_PASS = 4
_FINEST_PARTS = 16
_EPSILON = 1e-4


@dataclass(frozen=True)
class Relaxation:
    """An LP solution: fractional amounts, a lower bound on the sequence count, and all generated configurations."""

    amounts: dict[Configuration, float]
    lower_bound: int
    known: list[Configuration]


def plan_sequences(counts: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration that packs exactly ``counts[n]`` pieces of each length ``n``.

    The capacity is the last index of ``counts``. LP amounts are rounded down and the LP is solved again for the
    remainder. Once rounding down allocates nothing, the remaining pieces are packed with best-fit decreasing. While
    that misses the LP optimum, the largest fractions are rounded up instead, and the best plan is kept. The first solve
    sets the target for all later ones, so the tolerance is applied only once. Each solve warm-starts the next with its
    configurations.
    """
    plan: Counter[Configuration] = Counter()
    remaining = counts.astype(np.int64)
    target = 0
    known_configurations = []
    candidate_plans = []
    while remaining.any():
        bound = lower_bound(remaining)
        slack = 0 if target else round(_TOLERANCE * bound)
        relaxation = solve_relaxation(
            remaining, slack, target - plan.total(), known_configurations
        )
        amounts, known_configurations = relaxation.amounts, relaxation.known
        lp_total = plan.total() + math.ceil(sum(amounts.values()) - _EPSILON)
        target = target or max(lp_total, bound + slack)
        if _allocate_pieces(
            plan,
            remaining,
            {lengths: int(amount + _EPSILON) for lengths, amount in amounts.items()},
        ):
            continue
        candidate_plans.append(_pack_best_fit(+plan, remaining))
        if min(map(Counter.total, candidate_plans)) <= max(lp_total, target):
            return min(candidate_plans, key=Counter.total)
        largest_first = sorted(amounts, key=amounts.get, reverse=True)
        _allocate_pieces(
            plan, remaining, dict.fromkeys(largest_first[: 1 + len(amounts) // 8], 1)
        )
    return min([+plan, *candidate_plans], key=Counter.total)


def solve_relaxation(
    counts: np.ndarray,
    slack: float = 0.0,
    target: int = 0,
    known_configurations: Iterable[Configuration] = (),
) -> Relaxation:
    """Approximate the LP optimum with multiplicative weights on the lengths, which act as dual prices.

    Each pass covers the whole histogram. Between passes, a length's weight grows according to how far its
    configurations fell short of the highest-value one, so lengths that are hard to place are packed earlier. The
    restricted master problem finds the best combination of the configurations from all passes. Knapsack pricing at its
    dual prices generates further columns.

    Any weights give a lower bound: their total divided by the maximum value of a sequence. Iteration stops once the
    objective is within ``slack`` sequences of that bound, stops improving by more than ``slack``, or reaches
    ``target``. There is no limit on the number of passes.
    """
    capacity = len(counts) - 1
    weights = (np.arange(len(counts)) / capacity) ** _CONVEXITY * (counts > 0)
    bound, master = lower_bound(counts), RestrictedMasterProblem(
        counts, known_configurations
    )
    objectives: list[float] = []

    def stop_threshold() -> float:
        return max(bound + slack, target) + _EPSILON

    while True:
        max_value = knapsack_values(weights)[-1]
        bound = max(bound, _dual_lower_bound(counts, weights, max_value))
        best = amounts = _cover_histogram(counts, weights)
        if sum(best.values()) > stop_threshold():
            best = master.improved_by(amounts, max(bound, target))
        for _ in range(_PRICINGS_PER_PASS):
            if sum(best.values()) <= stop_threshold():
                break
            values = knapsack_values(prices := master.prices)
            bound = max(bound, _dual_lower_bound(counts, prices, values[-1]))
            improving_lengths = np.flatnonzero(
                (prices > 0) & (prices + values[::-1] > 1 + _EPSILON**2)
            )
            new_columns = (
                _backtrack_knapsack(length, prices, values, counts)
                for length in improving_lengths.tolist()
            )
            best = master.improved_by(new_columns, max(bound, target))
        objectives.append(sum(best.values()))
        has_stalled = len(objectives) > _MAX_STALLED_PASSES and objectives[
            -1 - _MAX_STALLED_PASSES
        ] - objectives[-1] <= max(slack, 0.5)
        if has_stalled or objectives[-1] <= stop_threshold():
            return Relaxation(best, bound, list(master.known | amounts))
        growth = np.zeros(len(counts))
        for configuration, amount in amounts.items():
            np.add.at(
                growth,
                list(configuration),
                amount * max_value / weights[list(configuration)].sum(),
            )
        weights = weights * np.sqrt(growth / np.maximum(counts, 1)) / max_value


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the sequence count, using prices that sum to at most one in any sequence.

    A piece is priced by its length, or by the number of whole halves, thirds and so on of a sequence that it occupies.
    In addition, for any threshold, shorter pieces can be priced at zero if pieces that leave room only for them are
    priced as a full sequence (dual feasible functions; Fekete and Schepers, 2001).
    """
    capacity = len(counts) - 1
    counts = counts.astype(np.int64)
    lengths = np.arange(len(counts))
    num_thresholds = len(counts) // 2
    pricing_schemes = [(lengths, capacity)]
    for parts in range(2, _FINEST_PARTS + 1):
        quotient, remainder = np.divmod(lengths * parts, capacity)
        pricing_schemes.append(
            (quotient * np.where(remainder, parts, parts - 1), parts * (parts - 1))
        )
    bound = 0
    for prices, sequence_price in pricing_schemes:
        deltas = ((sequence_price - prices) * counts)[::-1][:num_thresholds] - (
            prices * counts
        )[:num_thresholds]
        bound = max(
            bound,
            -(-int(prices @ counts + deltas.cumsum().max(initial=0)) // sequence_price),
        )
    return bound


def knapsack_values(prices: np.ndarray) -> np.ndarray:
    """Return the unbounded knapsack optimum for each capacity, where a piece of length n is worth ``prices[n]``."""
    values = np.zeros(len(prices))
    for capacity in range(1, len(prices)):
        values[capacity] = (prices[1 : capacity + 1] + values[capacity - 1 :: -1]).max()
    return values


def _allocate_pieces(
    plan: Counter[Configuration],
    remaining: np.ndarray,
    requested: dict[Configuration, int],
) -> bool:
    """Fill as many requested sequences as possible from ``remaining``, in place, and return whether any were added."""
    initial_total = plan.total()
    for lengths, amount in requested.items():
        allocated = min(
            amount,
            *(
                int(remaining[length]) // copies
                for length, copies in Counter(lengths).items()
            ),
        )
        plan[lengths] += allocated
        np.subtract.at(remaining, list(lengths), allocated)
    return plan.total() > initial_total


def _dual_lower_bound(counts: np.ndarray, prices: np.ndarray, max_value: float) -> int:
    return math.ceil(prices @ counts / max_value * (1 - 1e-12))


def _cover_histogram(
    counts: np.ndarray, weights: np.ndarray
) -> dict[Configuration, float]:
    """Cover the histogram greedily, adding a step of the highest-value configuration for each uncovered length in turn.

    Prices only decrease, so a cached knapsack table remains an upper bound and is reused until it becomes too stale.
    """
    prices = weights.copy()
    uncovered = counts.astype(float)
    amounts: dict[Configuration, float] = defaultdict(float)
    for iteration, anchor in enumerate(_iter_uncovered_lengths(prices)):
        if iteration % _STEPS_PER_TABLE == 0:
            values = knapsack_values(prices)
        configuration = _backtrack_knapsack(anchor, prices, values, counts)
        if (
            prices[list(configuration)].sum() * _MAX_STALENESS_RATIO
            < prices[anchor] + values[-1 - anchor]
        ):
            values[:-anchor] = knapsack_values(prices[:-anchor])
            configuration = _backtrack_knapsack(anchor, prices, values, counts)
        copies = Counter(configuration)
        # Steps smaller than one sequence would be lost in rounding.
        step = min(
            min(max(_STEP_FRACTION * counts[n] / k, 1), uncovered[n] / k)
            for n, k in copies.items()
        )
        amounts[configuration] += step
        for length, k in copies.items():
            uncovered[length] -= step * k
            is_uncovered = uncovered[length] > _EPSILON
            prices[length] *= (
                math.exp(-_COVER_RATE * step * k / counts[length])
                if is_uncovered
                else 0
            )
    return amounts


def _iter_uncovered_lengths(prices: np.ndarray) -> Iterator[int]:
    """Cycle through the lengths with a nonzero price, longest first, until none remain.

    A length above half the capacity always needs one sequence per piece, so it is fully covered before the shorter
    pieces that could fill those sequences are used up.
    """
    while prices.any():
        for length in np.flatnonzero(prices)[::-1].tolist():
            while prices[length]:
                yield length
                if 2 * length < len(prices):
                    break


def _backtrack_knapsack(
    anchor: int, prices: np.ndarray, values: np.ndarray, counts: np.ndarray
) -> Configuration:
    """Reconstruct a configuration containing ``anchor`` from the knapsack table, without exceeding ``counts``."""
    available_prices = np.where(prices > 0, prices, -np.inf)
    selected: Counter[int] = Counter()
    length, free_space = anchor, len(prices) - 1
    while length:
        selected[length] += 1
        free_space -= length
        if selected[length] == counts[length]:
            available_prices[length] = -np.inf
        length = int(
            (available_prices[: free_space + 1] + values[free_space::-1]).argmax()
        )
    return tuple(sorted(selected.elements(), reverse=True))


def _pack_best_fit(
    plan: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Add the remaining pieces to ``plan`` with best-fit decreasing, opening a new sequence when none has space."""
    capacity = len(remaining) - 1
    by_free_space = sorted((capacity - sum(lengths), lengths) for lengths in plan)
    for length in np.repeat(np.arange(len(remaining)), remaining)[::-1].tolist():
        index = bisect_left(by_free_space, (length, ()))
        free_space, lengths = (
            by_free_space[index] if index < len(by_free_space) else (capacity, ())
        )
        if lengths:
            plan[lengths] -= 1
            if not plan[lengths]:
                del by_free_space[index]
        extended = tuple(sorted((*lengths, length), reverse=True))
        if not plan[extended]:
            insort(by_free_space, (free_space - length, extended))
        plan[extended] += 1
    return +plan
