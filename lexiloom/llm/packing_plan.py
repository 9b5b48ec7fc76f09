"""Compute a bin-packing plan for training sequences from a histogram of piece lengths.

A *pattern* is the tuple of piece lengths in one sequence. The configuration LP of Gilmore and Gomory (1961) determines
how many times to use each pattern so that every piece is packed. Its size depends only on the sequence capacity, not
on the corpus size.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np

Pattern = tuple[int, ...]

# Pricing rounds per LP solve. The first solve covers all pieces; later ones cover the remainder after rounding.
_PRICING_ROUNDS = (20, 10, 8, 8)
_MAX_UPDATES, _MAX_HALVINGS = 150, 10
_FIRST_SHARPNESS, _LAST_SHARPNESS = 20, 3000
_MOMENTUM = 0.8


def plan_sequences(counts: np.ndarray) -> Counter[Pattern]:
    """Return the number of sequences per pattern, packing exactly ``counts[length]`` pieces of each length.

    The capacity is ``len(counts) - 1``. Each iteration solves the LP relaxation for the remaining pieces, then rounds
    and commits part of the solution. Any pieces left at the end are packed with best-fit decreasing.
    """
    remaining = counts.astype(np.int64)
    plan = Counter()
    for n_rounds in _PRICING_ROUNDS:
        if remaining.any():
            _round_solution(solve_lp_relaxation(remaining, n_rounds), remaining, plan)
    _pack_best_fit(remaining, plan)
    return +plan


def solve_lp_relaxation(
    counts: np.ndarray, n_rounds: int = _PRICING_ROUNDS[0]
) -> dict[Pattern, float]:
    """Return fractional pattern usage that covers ``counts``, computed with the multiplicative weights method.

    Each length has a dual price and a weight that is exponential in that price. A pattern's usage is proportional to
    the product of its lengths' weights. Each update multiplies a length's weight by a power of its demand-to-coverage
    ratio. Each round adds the highest-priced patterns found by a knapsack (column generation) and increases the
    sharpness of the exponential, which shifts usage to patterns whose total price matches the cost of a sequence.
    """
    capacity = len(counts) - 1
    rng = np.random.default_rng(0)
    prices = np.arange(capacity + 1) / capacity
    singletons = patterns = list(zip(np.flatnonzero(counts).tolist()))
    for round_number, sharpness in enumerate(
        np.geomspace(_FIRST_SHARPNESS, _LAST_SHARPNESS, n_rounds), 1
    ):
        patterns = list(
            {*patterns, *singletons, *_generate_candidate_patterns(prices, counts, rng)}
        )
        usage = _update_prices(
            patterns,
            prices,
            counts,
            sharpness,
            0.001 if round_number == n_rounds else 0.01,
        )
        patterns = list(compress(patterns, usage))
    return dict(zip(patterns, usage[usage > 0].tolist()))


def _update_prices(
    patterns: list[Pattern],
    prices: np.ndarray,
    counts: np.ndarray,
    sharpness: float,
    tolerance: float,
) -> np.ndarray:
    """Update ``prices`` in place until demand is met within ``tolerance``.

    Return the usage of each pattern, with negligible values set to zero.
    """
    sizes = np.fromiter(map(len, patterns), int)
    has_demand = counts > 0
    mean_size = _mean_pieces_per_sequence(counts)
    lengths = np.fromiter(chain.from_iterable(patterns), int)
    starts = sizes.cumsum() - sizes
    scale = np.minimum.reduceat(counts[lengths], starts) / sizes**2
    step = np.zeros(len(counts))

    def compute_usage(trial_prices: np.ndarray) -> np.ndarray:
        # Extrapolate linearly for large exponents to avoid overflow.
        exponents = sharpness * (np.add.reduceat(trial_prices[lengths], starts) - 1)
        return scale * np.exp(exponents.clip(-100, 100)) * np.maximum(exponents - 99, 1)

    usage = compute_usage(prices)
    for _ in range(_MAX_UPDATES):
        coverage, size_sums = (
            np.bincount(lengths, x.repeat(sizes), len(counts))[has_demand]
            for x in (usage, usage * sizes)
        )
        log_residual = np.log(counts[has_demand] / coverage)
        if np.average(np.abs(log_residual), weights=counts[has_demand]) < tolerance:
            break
        # All prices in a pattern are updated simultaneously, so divide the step by the mean pattern size.
        momentum = _MOMENTUM * step[has_demand] * (log_residual * step[has_demand] > 0)
        step[has_demand] = (
            log_residual / np.maximum(size_sums / coverage, mean_size) + momentum
        )
        for _ in range(_MAX_HALVINGS):
            if (
                trial_usage := compute_usage(prices + step / sharpness)
            ).sum() - usage.sum() <= counts @ step:
                prices += step / sharpness
                usage = trial_usage
                break
            step /= 2
    return usage * (usage > 1e-3 * scale / mean_size)


def _mean_pieces_per_sequence(counts: np.ndarray) -> float:
    return (len(counts) - 1) / np.average(np.arange(len(counts)), weights=counts)


def _generate_candidate_patterns(
    prices: np.ndarray, counts: np.ndarray, rng: np.random.Generator
) -> Iterator[Pattern]:
    """Yield the highest-priced completions of each length and of random groups of lengths sampled by demand.

    The optimal knapsack fill tends to overuse a few short lengths that are quickly exhausted. Each fill is therefore
    limited to one piece far shorter than the average, and a completion using only the highest-priced single piece
    that fits is also yielded.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    # Break price ties in favour of fills with longer pieces.
    values = np.where(
        counts > 0, prices + 1e-9 * np.arange(capacity + 1) ** 1.5, -np.inf
    )
    filler_values = np.where(
        np.arange(capacity + 1) * 3 * _mean_pieces_per_sequence(counts) >= capacity,
        values,
        -np.inf,
    )
    best_value = np.zeros(capacity + 1)
    best_fill = [()]
    best_single = [()]
    for space in range(1, capacity + 1):
        candidate_values = filler_values[1 : space + 1] + best_value[space - 1 :: -1]
        candidate_values[-1] = values[space]
        length = int(candidate_values.argmax()) + 1
        best_value[space] = max(candidate_values[length - 1], 0)
        best_fill.append(
            (length, *best_fill[space - length]) if best_value[space] else ()
        )
        best_single.append(
            (space,)
            if values[space] > sum(values[piece] for piece in best_single[-1])
            else best_single[-1]
        )

    shape = max(len(lengths), 64), int(1.5 * _mean_pieces_per_sequence(counts)) + 2
    samples = rng.choice(len(counts), shape, p=counts / counts.sum())
    sample_fits = zip(
        samples.tolist(), (samples.cumsum(axis=1) <= capacity).sum(axis=1).tolist()
    )
    for prefix in [
        *zip(lengths.tolist()),
        *(
            sample[:end]
            for sample, n_fit in sample_fits
            for end in (n_fit, n_fit - 1)
            if end > 1
        ),
    ]:
        space = capacity - sum(prefix)
        for pattern in ((*prefix, *best_fill[space]), (*prefix, *best_single[space])):
            if all(pattern.count(length) <= counts[length] for length in set(pattern)):
                yield tuple(sorted(pattern, reverse=True))


def _round_solution(
    usage: dict[Pattern, float], remaining: np.ndarray, plan: Counter[Pattern]
) -> None:
    """Commit the integer part of each usage, then round up the largest fractions until half the remainder is packed."""

    def commit_pattern(pattern: Pattern, repeats: int) -> int:
        length_counts = Counter(pattern)
        repeats = min(
            repeats,
            *(
                int(remaining[length]) // count
                for length, count in length_counts.items()
            ),
        )
        for length, count in length_counts.items():
            remaining[length] -= repeats * count
        plan[pattern] += repeats
        return repeats

    floor_patterns = sorted(
        (pattern for pattern in usage if usage[pattern] >= 1), key=sum, reverse=True
    )
    quota = (
        sum(usage.values())
        - sum(
            commit_pattern(pattern, int(usage[pattern])) for pattern in floor_patterns
        )
    ) / 2
    for pattern in sorted(usage, key=lambda pattern: usage[pattern] % 1, reverse=True):
        if quota <= 0:
            break
        quota -= commit_pattern(pattern, 1)


def _pack_best_fit(remaining: np.ndarray, plan: Counter[Pattern]) -> None:
    capacity = len(remaining) - 1
    by_free_space: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    for pattern in +plan:
        by_free_space[capacity - sum(pattern)].append(pattern)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        while n_pieces := int(remaining[length]):
            space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            base_pattern = by_free_space[space][-1] if by_free_space[space] else ()
            per_sequence = min(space // length, n_pieces)
            repeats = (
                min(n_pieces // per_sequence, plan[base_pattern])
                if base_pattern
                else n_pieces // per_sequence
            )
            if base_pattern:
                plan[base_pattern] -= repeats
                if not plan[base_pattern]:
                    by_free_space[space].pop()
            extended_pattern = tuple(
                sorted(base_pattern + (length,) * per_sequence, reverse=True)
            )
            if not plan[extended_pattern]:
                by_free_space[space - per_sequence * length].append(extended_pattern)
            plan[extended_pattern] += repeats
            remaining[length] -= repeats * per_sequence
