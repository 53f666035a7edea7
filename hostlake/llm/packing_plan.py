"""Bin packing on a histogram of lengths, at a cost that depends on the capacity and not on the number of chunks.

A *configuration* specifies how many chunks of each length share a sequence. The configuration linear program (Gilmore
and Gomory, 1961) determines how often to use each one to cover all chunks with the fewest sequences.
"""

from collections import Counter

import numpy as np

# (chunk length, chunk count) pairs.
Configuration = tuple[tuple[int, int], ...]

_LEARNING_RATES = np.geomspace(0.05, 0.0005, 30)
_UPDATES_PER_RATE = 30
_ROUNDING_PASSES = 2


def plan_sequences(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the sequence count per configuration needed to pack exactly ``histogram[length]`` chunks of each length.

    The capacity is the last index of ``histogram``. The fractional solution is rounded, most used configurations
    first, and the linear program is solved again for the remaining chunks. The last few use best-fit decreasing.
    """
    remaining = histogram.astype(np.int64)
    plan = Counter()
    for _ in range(_ROUNDING_PASSES):
        for configuration, usage in solve_fractional_packing(remaining).most_common():
            if num_sequences := min(
                round(usage),
                *(
                    int(remaining[length]) // num_chunks
                    for length, num_chunks in configuration
                ),
            ):
                plan[configuration] += num_sequences
                for length, num_chunks in configuration:
                    remaining[length] -= num_sequences * num_chunks
    return _best_fit_decreasing(plan, remaining)


def solve_fractional_packing(demand: np.ndarray) -> Counter[Configuration]:
    """Approximately solve the linear program using multiplicative weights.

    Each length has a dual price, and a sequence costs 1. A configuration's usage is exponential in its profit. Each
    update multiplies a price by ``(demand / coverage) ** learning_rate``, so under-covered lengths become more
    profitable to pack. The learning rate decays in steps, and at each step a knapsack solver adds the best
    configurations to a pool initialized from a greedy packing.
    """
    if not demand.any():
        return Counter()
    prices = np.where(demand > 0, np.arange(len(demand)) / (len(demand) - 1), 0)
    pool = list(_best_fit_decreasing(Counter(), demand))
    for learning_rate in _LEARNING_RATES:
        pool = list(dict.fromkeys(pool + _best_configurations(prices)))
        pool_indices = np.repeat(
            np.arange(len(pool)), [len(configuration) for configuration in pool]
        )
        lengths, chunk_counts = np.array(
            [entry for configuration in pool for entry in configuration]
        ).T.copy()
        for _ in range(_UPDATES_PER_RATE):
            profit = np.bincount(pool_indices, chunk_counts * prices[lengths]) - 1
            usage = np.exp(np.clip(profit / learning_rate, -60, 60))
            coverage = np.bincount(
                lengths, chunk_counts * usage[pool_indices], len(demand)
            )
            prices *= (
                np.clip(demand / np.maximum(coverage, 1e-30), 0.05, 20) ** learning_rate
            )
        pool, usage = [pool[index] for index in np.flatnonzero(usage > 1e-4)], usage[
            usage > 1e-4
        ]
    return Counter(dict(zip(pool, usage.tolist(), strict=True)))


def _best_configurations(prices: np.ndarray) -> list[Configuration]:
    """Return the highest-value configuration containing each length, using a single shared knapsack table."""
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    solutions = [{}]
    for size in range(1, capacity + 1):
        candidate_values = prices[size:0:-1] + best_values[:size]
        remainder = int(candidate_values.argmax())
        best_values[size] = candidate_values[remainder]
        solutions.append(
            _add_chunks(solutions[remainder], size - remainder)
            if prices[size - remainder]
            else solutions[remainder]
        )
    return [
        _to_configuration(_add_chunks(solutions[capacity - length], length))
        for length in np.flatnonzero(prices).tolist()
    ]


def _best_fit_decreasing(
    plan: Counter[Configuration], left: np.ndarray
) -> Counter[Configuration]:
    """Return ``plan`` extended with the chunks counted in ``left``, filling sequences in bulk by best-fit decreasing."""
    capacity = len(left) - 1
    bins_by_free_space = [[] for _ in range(capacity + 1)]
    has_bins = np.zeros(capacity + 1, dtype=bool)

    def add_bins(configuration: Configuration, num_sequences: int) -> None:
        free_space = capacity - sum(
            length * num_chunks for length, num_chunks in configuration
        )
        if num_sequences:
            bins_by_free_space[free_space].append((configuration, num_sequences))
        has_bins[free_space] = bool(bins_by_free_space[free_space])

    for configuration, num_sequences in [*plan.items(), ((), int(left.sum()))]:
        add_bins(configuration, num_sequences)
    for length in np.flatnonzero(left)[::-1].tolist():
        remaining = int(left[length])
        while remaining:
            free_space = length + int(has_bins[length:].argmax())
            configuration, num_sequences = bins_by_free_space[free_space].pop()
            num_chunks = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // num_chunks)
            add_bins(configuration, num_sequences - num_filled)
            add_bins(
                _to_configuration(_add_chunks(dict(configuration), length, num_chunks)),
                num_filled,
            )
            remaining -= num_filled * num_chunks

    final_plan = Counter()
    for bins in bins_by_free_space[:capacity]:
        for configuration, num_sequences in bins:
            final_plan[configuration] += num_sequences
    return final_plan


def _add_chunks(
    chunk_counts: dict[int, int], length: int, num_chunks: int = 1
) -> dict[int, int]:
    return chunk_counts | {length: chunk_counts.get(length, 0) + num_chunks}


def _to_configuration(chunk_counts: dict[int, int]) -> Configuration:
    return tuple(sorted(chunk_counts.items(), reverse=True))
