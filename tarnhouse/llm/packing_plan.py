"""Plan the bin packing of pieces into sequences using only a histogram of their lengths.

A configuration is a multiset of lengths that fits in one sequence. The linear program minimizes
the number of sequences needed to cover every length's count, allowing fractional use of each
configuration. Its size depends only on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# (length, multiplicity) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

_PRICE_DECAY = 4.0
_PRICED_LENGTHS = 12


def plan_sequences(counts: np.ndarray, step: float = 0.25) -> dict[Configuration, int]:
    """Return sequence counts per configuration that hold exactly `counts[n]` pieces of length n.

    The capacity is the last index of `counts`.
    """
    return _round_solution(solve_relaxation(counts, step), counts)


def solve_relaxation(counts: np.ndarray, step: float) -> dict[Configuration, float]:
    """Solve the LP relaxation by multiplicative weights, based on Young's covering algorithm (2001).

    A length's price per token decays exponentially with the fraction of its pieces covered. Each
    iteration adds the highest-priced configuration until one of its lengths gains `step` in
    coverage or is fully covered, so there are at most capacity * (1 / step + 1) iterations.
    """
    lengths = np.arange(len(counts))
    uncovered = counts.astype(float)
    weights = (counts > 0).astype(float)
    rng = np.random.default_rng(0)
    solution: Counter[Configuration] = Counter()
    while len(active_lengths := np.flatnonzero(weights)):
        least_covered = active_lengths[
            np.argsort(weights[active_lengths], kind="stable")[-_PRICED_LENGTHS:]
        ]
        candidate_lengths = np.union1d(
            least_covered, rng.choice(active_lengths, _PRICED_LENGTHS)
        )
        configuration = find_max_price_configuration(
            weights * lengths, candidate_lengths, np.ceil(uncovered)
        )
        selected, multiplicities = np.array(configuration).T
        increment = (
            np.minimum(
                np.maximum(step * counts[selected], multiplicities), uncovered[selected]
            )
            / multiplicities
        ).min()
        solution[configuration] += increment
        uncovered[selected] -= increment * multiplicities
        weights[selected] *= np.exp(
            -_PRICE_DECAY * increment * multiplicities / counts[selected]
        )
        weights[selected] *= uncovered[selected] > 1e-9 * counts[selected]
    return solution


def find_max_price_configuration(
    prices: np.ndarray, candidate_lengths: np.ndarray, available_counts: np.ndarray
) -> Configuration:
    """Solve a bounded knapsack over `candidate_lengths` plus at most one piece of another length.

    Restricting the dynamic program to the candidates keeps each iteration cheap, while the extra
    piece makes it possible to fill a sequence exactly.
    """
    capacity = len(prices) - 1
    bundles = []
    for length in candidate_lengths.tolist():
        remaining = int(min(available_counts[length], capacity // length))
        size = 1
        while remaining > 0:
            bundles.append((length, min(size, remaining)))
            remaining, size = remaining - size, 2 * size
    # best_price[i, c] is the maximum total price using the first i bundles within capacity c.
    best_price = np.zeros((len(bundles) + 1, capacity + 1))
    for prev_row, row, (length, multiplicity) in zip(
        best_price, best_price[1:], bundles
    ):
        size = length * multiplicity
        row[:size] = prev_row[:size]
        np.maximum(
            prev_row[size:],
            prev_row[:-size] + prices[length] * multiplicity,
            out=row[size:],
        )
    other_prices = prices.copy()
    other_prices[candidate_lengths] = 0
    extra_length = int(np.argmax(other_prices + best_price[-1, ::-1]))
    selected = Counter([extra_length] if other_prices[extra_length] else [])
    free_space = capacity - extra_length
    for index in reversed(range(len(bundles))):
        if best_price[index + 1, free_space] > best_price[index, free_space]:
            length, multiplicity = bundles[index]
            selected[length] += multiplicity
            free_space -= length * multiplicity
    return _make_configuration(selected)


def _make_configuration(multiplicities: Counter[int]) -> Configuration:
    return tuple(sorted(multiplicities.items(), reverse=True))


def _total_length(configuration: Configuration) -> int:
    return sum(length * multiplicity for length, multiplicity in configuration)


def _round_solution(
    solution: dict[Configuration, float], counts: np.ndarray
) -> dict[Configuration, int]:
    """Round the fractional solution down, then pack the remaining pieces by best-fit decreasing."""
    capacity = len(counts) - 1
    remaining = counts.tolist()
    # Groups of identical sequences as (free space, configuration, count), sorted by free space.
    groups = [(capacity, (), sum(remaining))]
    for configuration, fractional_count in solution.items():
        num_sequences = min(
            int(fractional_count + 1e-9),
            *(remaining[length] // n for length, n in configuration),
        )
        if num_sequences:
            insort(
                groups,
                (capacity - _total_length(configuration), configuration, num_sequences),
            )
            for length, multiplicity in configuration:
                remaining[length] -= num_sequences * multiplicity
    for length in range(capacity, 0, -1):
        while remaining[length]:
            free_space, configuration, num_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            multiplicity = min(free_space // length, remaining[length])
            num_updated = min(num_sequences, remaining[length] // multiplicity)
            remaining[length] -= num_updated * multiplicity
            updated_configuration = _make_configuration(
                Counter(dict(configuration)) + Counter({length: multiplicity})
            )
            insort(
                groups,
                (
                    free_space - length * multiplicity,
                    updated_configuration,
                    num_updated,
                ),
            )
            if num_updated < num_sequences:
                insort(groups, (free_space, configuration, num_sequences - num_updated))
    plan: Counter[Configuration] = Counter()
    for _, configuration, num_sequences in groups:
        if configuration:
            plan[configuration] += num_sequences
    return plan
