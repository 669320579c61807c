"""Plan which sizes to pack together, and how often, using only the size histogram (Krell et al., 2021).

The problem scales with the number of distinct sizes rather than the number of pieces.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A sequence layout with one piece per entry in ``sizes``, used ``repeats`` times."""

    sizes: tuple[int, ...]
    repeats: int


def plan_packing(histogram: np.ndarray) -> list[PackingPattern]:
    """Return packing patterns that use exactly ``histogram[size]`` pieces of each size from 1 upwards.

    The histogram's last index is the sequence capacity. Non-negative least squares (NNLS) determines how often to
    repeat each exact-fit pattern. The repeat counts are rounded and capped by the available pieces, and the remaining
    pieces are packed greedily.
    """
    candidates = enumerate_exact_patterns(histogram)
    repeats = solve_nnls_repeats(candidates, histogram)
    remaining, patterns = histogram.copy(), []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        sizes = [size for size in candidates[index].tolist() if size]
        if count := int(
            min(
                round(repeats[index]),
                *(remaining[size] // sizes.count(size) for size in sizes),
            )
        ):
            np.subtract.at(remaining, sizes, count)
            patterns.append(PackingPattern(tuple(sizes), count))
    return patterns + _best_fit_decreasing(remaining)


def split_into_phases(
    patterns: list[PackingPattern], num_phases: int
) -> list[PackingPattern]:
    """Distribute each pattern's repeats evenly over consecutive phases, staggering rare patterns across them."""
    phased_patterns = (
        PackingPattern(
            sizes,
            (repeats * (phase + 1) + index) // num_phases
            - (repeats * phase + index) // num_phases,
        )
        for phase in range(num_phases)
        for index, (sizes, repeats) in enumerate(patterns)
    )
    return [pattern for pattern in phased_patterns if pattern.repeats]


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return every combination of up to three observed sizes that fills a sequence exactly.

    Each row lists its sizes in descending order, with 0 for an unused slot.
    """
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    middle, smallest = np.tril_indices(capacity // 2 + 1)
    candidates = np.column_stack([capacity - middle - smallest, middle, smallest])
    return candidates[(candidates[:, 0] >= middle) & is_present[candidates].all(axis=1)]


def residual_weights(capacity: int) -> np.ndarray:
    """Return the weight of each size's squared error. Large leftover pieces are the hardest to pack."""
    return np.arange(capacity + 1) / capacity


def solve_nnls_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Return the non-negative repeat counts that best fit the histogram, using the Lawson-Hanson active set method.

    There are never more active patterns than sizes, so the rounding error is small. The inverse of their Gram matrix
    is updated incrementally as patterns enter and leave the active set.
    """
    weights = residual_weights(len(histogram) - 1)
    target = histogram / max(histogram.max(), 1)
    rhs = (weights * target)[patterns].sum(axis=1)

    def count_pieces_by_size(indices: np.ndarray, coeffs: np.ndarray) -> np.ndarray:
        return np.bincount(patterns[indices].ravel(), coeffs.repeat(3), len(histogram))

    active, coeffs, gram_inv = np.empty(0, np.intp), np.empty(0), np.empty((0, 0))
    best_error = np.inf
    while len(patterns):
        residual = target - count_pieces_by_size(active, coeffs)
        neg_gradient = sum((weights * residual)[sizes] for sizes in patterns.T)
        error = weights @ residual**2
        entering = neg_gradient.argmax(keepdims=True)
        # In exact arithmetic every step lowers the error, so a step that does not has hit floating-point precision.
        if neg_gradient[entering] < 1e-9 or error >= best_error:
            break
        best_error = error

        column = count_pieces_by_size(entering, np.ones(1))
        gram_column = (weights * column)[patterns[active]].sum(axis=1)
        direction = np.append(-gram_inv @ gram_column, 1)
        schur_complement = max(
            weights @ column**2 + gram_column @ direction[:-1], 1e-12
        )
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        active, coeffs = np.append(active, entering), np.append(coeffs, 0)
        while (
            infeasible := np.flatnonzero((unconstrained := gram_inv @ rhs[active]) < 0)
        ).size:
            step_sizes = coeffs[infeasible] / (
                coeffs[infeasible] - unconstrained[infeasible]
            )
            leaving = infeasible[step_sizes.argmin()]
            keep_mask = np.arange(len(active)) != leaving
            active, coeffs = (
                active[keep_mask],
                np.maximum(coeffs + step_sizes.min() * (unconstrained - coeffs), 0)[
                    keep_mask
                ],
            )
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            gram_inv = gram_inv[keep_mask].compress(keep_mask, axis=1)
        coeffs = unconstrained
    return np.bincount(active, coeffs, len(patterns)) * max(histogram.max(), 1)


def _best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack pieces, largest first, into the fullest sequences they fit in, handling equal sizes in batches."""
    capacity = len(histogram) - 1
    by_free_space: list[list[PackingPattern]] = [[] for _ in range(capacity)]
    for size in range(capacity, 0, -1):
        remaining = int(histogram[size])
        while remaining:
            free_space = next(
                (space for space in range(size, capacity) if by_free_space[space]),
                capacity,
            )
            best_fit = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else PackingPattern((), remaining)
            )
            per_sequence = min(free_space // size, remaining)
            num_sequences = min(best_fit.repeats, remaining // per_sequence)
            if best_fit.sizes and num_sequences < best_fit.repeats:
                by_free_space[free_space].append(
                    PackingPattern(best_fit.sizes, best_fit.repeats - num_sequences)
                )
            by_free_space[free_space - per_sequence * size].append(
                PackingPattern(best_fit.sizes + (size,) * per_sequence, num_sequences)
            )
            remaining -= num_sequences * per_sequence
    return [pattern for patterns in by_free_space for pattern in patterns]
