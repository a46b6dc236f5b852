"""Plan how many sequences of each configuration to build, using only a length histogram.

A configuration specifies how many pieces of each length share a sequence. The linear program
chooses how often to use each configuration so that the fewest sequences cover all pieces (Gilmore
and Gomory, 1961). Its size depends on the sequence length, not on the corpus.

Throughout, ``demand[length]`` is the number of pieces of that length, and the last index of
``demand`` is the sequence capacity.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import compress

import numpy as np

# (length, piece count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]
Usage = dict[Configuration, float]

_PRICING_STEPS = 40
_UPDATES_PER_PRICING = 50
_CLOSING_UPDATES = 250
_PRICE_LEARNING_RATE = 0.1
# Fractions of a length's demand: the initial usage of new configurations, and the threshold for
# pruning configurations whose usage is not growing.
_INITIAL_USAGE_FRACTION = 0.02
_MIN_USAGE_FRACTION = 0.002
# Thresholds to try for rounding up fractional sequence counts.
_ROUNDING_THRESHOLDS = (1.0, 0.5, 0.1)


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration needed to cover ``demand`` exactly."""
    if not demand.any():
        return Counter()
    usage = solve_relaxation(demand)
    return min(
        (
            _round_solution(usage, demand, threshold)
            for threshold in _ROUNDING_THRESHOLDS
        ),
        key=Counter.total,
    )


def solve_relaxation(demand: np.ndarray) -> Usage:
    """Approximately solve the LP relaxation using multiplicative weights and knapsack pricing.

    Each length has a dual price, initially its fraction of the capacity. The knapsack proposes the
    highest-value configurations at those prices, and multiplicative updates then shift usage
    towards them and reprice the lengths. Best-fit decreasing supplies the initial configurations.
    """
    prices = np.arange(len(demand)) * (demand > 0) / (len(demand) - 1)
    usage = dict(best_fit_decreasing(demand, {}))
    for _ in range(_PRICING_STEPS):
        usage, prices = _update_usage_and_prices(
            usage, prices, demand, _UPDATES_PER_PRICING
        )
        new_configurations = [
            configuration
            for configuration in _find_improving_configurations(prices)
            if configuration not in usage and _max_uses(configuration, demand)
        ]
        usage |= _initialize_usage(new_configurations, demand)
    return _update_usage_and_prices(usage, prices, demand, _CLOSING_UPDATES)[0]


def best_fit_decreasing(
    demand: np.ndarray, initial_plan: Mapping[Configuration, int]
) -> Counter[Configuration]:
    """Pack pieces, longest first, into the tightest fit in ``initial_plan`` or a new sequence."""
    capacity = len(demand) - 1
    bins = sorted(
        (
            capacity - sum(length * copies for length, copies in configuration),
            configuration,
            count,
        )
        for configuration, count in initial_plan.items()
    )
    bins.append((capacity, (), int(demand.sum())))
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            free_space, configuration, count = bins.pop(bisect_left(bins, (length,)))
            copies = min(free_space // length, remaining)
            num_filled = min(count, remaining // copies)
            insort(
                bins,
                (
                    free_space - copies * length,
                    _add_pieces(configuration, length, copies),
                    num_filled,
                ),
            )
            if num_filled < count:
                insort(bins, (free_space, configuration, count - num_filled))
            remaining -= num_filled * copies
    plan = Counter()
    for _, configuration, count in bins:
        plan[configuration] += count
    del plan[()]
    return plan


def _update_usage_and_prices(
    usage: Usage, prices: np.ndarray, demand: np.ndarray, num_updates: int
) -> tuple[Usage, np.ndarray]:
    """Scale each configuration's usage by its value, and each price by its demand/coverage ratio.

    At a fixed point, every configuration in use has a value of one sequence and every length
    with a nonzero price is covered exactly, which is the optimality condition.
    """
    column, length, copies = _build_sparse_matrix(usage)
    uses = initial_uses = np.array(list(usage.values()), float)
    for _ in range(num_updates):
        coverage = np.bincount(length, copies * uses[column], len(demand))
        demand_ratio = np.divide(
            demand, coverage, out=np.ones(len(demand)), where=coverage > 0
        )
        uses = uses * np.bincount(column, copies * (prices * demand_ratio)[length])
        prices = prices * demand_ratio**_PRICE_LEARNING_RATE
    usage_fraction = np.bincount(column, copies * uses[column] / demand[length])
    keep_mask = (usage_fraction > _MIN_USAGE_FRACTION) | (uses > initial_uses)
    return dict(compress(zip(usage, uses.tolist()), keep_mask)), prices


def _find_improving_configurations(prices: np.ndarray) -> list[Configuration]:
    """Find each length's best improving configuration, if any, with one unbounded knapsack."""
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    best_configurations: list[Configuration] = [()]
    for space in range(1, capacity + 1):
        # A length with no demand has a zero price and represents unused space.
        candidate_values = prices[1 : space + 1] + best_values[space - 1 :: -1]
        length = int(candidate_values.argmax()) + 1
        best_values[space], remainder = (
            candidate_values[length - 1],
            best_configurations[space - length],
        )
        best_configurations.append(
            _add_pieces(remainder, length, 1) if prices[length] else remainder
        )
    lengths = np.flatnonzero((prices > 0) & (prices + best_values[::-1] > 1)).tolist()
    return sorted(
        {
            _add_pieces(best_configurations[capacity - length], length, 1)
            for length in lengths
        }
    )


def _initialize_usage(
    configurations: Sequence[Configuration], demand: np.ndarray
) -> Usage:
    _, length, copies = _build_sparse_matrix(configurations)
    demand_per_slot = (
        demand / np.maximum(np.bincount(length, copies, len(demand)), 1)
    ).tolist()
    return {
        configuration: _INITIAL_USAGE_FRACTION
        * min(demand_per_slot[length] for length, _ in configuration)
        for configuration in configurations
    }


def _round_solution(
    usage: Usage, demand: np.ndarray, threshold: float
) -> Counter[Configuration]:
    """Round usage down, or up for fractions of at least ``threshold``, then best-fit the rest."""
    integer_parts = [
        (configuration, int(uses)) for configuration, uses in usage.items()
    ]
    fractions = sorted(
        ((uses % 1, candidate) for candidate, uses in usage.items()), reverse=True
    )
    remaining, plan = demand.tolist(), Counter()
    for configuration, target_uses in integer_parts + [
        (candidate, 1) for fraction, candidate in fractions if fraction >= threshold
    ]:
        if uses := min(target_uses, _max_uses(configuration, remaining)):
            plan[configuration] += uses
            for length, copies in configuration:
                remaining[length] -= copies * uses
    return best_fit_decreasing(np.array(remaining), plan)


def _build_sparse_matrix(configurations: Iterable[Configuration]) -> np.ndarray:
    """Build the LP constraint matrix in COO form: column indices, lengths and piece counts."""
    entries = [
        (column, *pair) for column, pairs in enumerate(configurations) for pair in pairs
    ]
    return np.array(entries, np.int64).reshape(-1, 3).T.copy()


def _add_pieces(
    configuration: Configuration, length: int, copies: int
) -> Configuration:
    pieces = dict(configuration)
    pieces[length] = pieces.get(length, 0) + copies
    return tuple(sorted(pieces.items(), reverse=True))


def _max_uses(configuration: Configuration, demand: Sequence[int]) -> int:
    return min(demand[length] // copies for length, copies in configuration)
