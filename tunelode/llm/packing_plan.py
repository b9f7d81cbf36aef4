"""Builds a sequence packing plan from the histogram of piece lengths alone.

Enumerates the patterns of up to three lengths that fill a sequence, fits their repeat counts with
non-negative least squares (NNLS), rounds the counts, and packs the remaining pieces with best-fit
decreasing. The cost depends on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into this many classes for the fit, which gives about 22,000 patterns.
LENGTH_CLASSES = 512
TOLERANCE = 1e-9


class Layout(NamedTuple):
    """A layout shared by ``repeats`` sequences; ``slots`` holds ``(length, piece count)`` pairs."""

    slots: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Return layouts that place every piece exactly once, given the piece count per length."""
    remaining = Counter(histogram)
    return pack_residuals(fit_layouts(remaining, capacity), remaining, capacity)


def enumerate_patterns(n_classes: int) -> np.ndarray:
    """Return all non-increasing length-class triples that sum to ``n_classes``; 0 means unused."""
    first, second = np.indices((n_classes + 1, n_classes + 1)).reshape(2, -1)
    third = n_classes - first - second
    is_valid = (first >= second) & (second >= third) & (third >= 0)
    return np.column_stack([first, second, third])[is_valid]


def fit_repeats(patterns: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Solve NNLS for the pattern repeat counts whose per-class usage best matches ``demand``.

    Uses the Lawson-Hanson active-set method, whose solutions are sparse and therefore robust to
    rounding. The inverse Gram matrix is updated incrementally as the active set changes.
    """
    target = demand / max(demand.max(), 1)
    active = np.zeros(0, int)
    weights = np.zeros(0)
    gram_inv = np.zeros((0, 0))

    def compute_usage(indices: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        usage = np.bincount(
            patterns[indices].ravel(), np.repeat(repeats, 3), len(demand)
        )
        usage[0] = 0
        return usage

    for _ in range(10 * len(demand)):
        residual = target - compute_usage(active, weights)
        gains = sum(residual[slot_classes] for slot_classes in patterns.T)
        entering = gains.argmax(keepdims=True)
        column = compute_usage(entering, np.ones(1))
        gram_column = column[patterns[active]].sum(axis=1)
        direction = np.append(gram_inv @ gram_column, -1)
        schur_complement = column @ column - gram_column @ direction[:-1]
        if gains.max() <= TOLERANCE or schur_complement <= TOLERANCE:
            break
        gram_inv = np.pad(gram_inv, (0, 1))
        gram_inv += np.outer(direction, direction / schur_complement)
        active = np.append(active, entering)
        weights = np.append(weights, 0)
        while (solution := gram_inv @ target[patterns[active]].sum(axis=1)).min() < 0:
            negative = np.flatnonzero(solution < 0)
            step_sizes = weights[negative] / (weights[negative] - solution[negative])
            leaving = negative[step_sizes.argmin()]
            weights = np.delete(
                weights + step_sizes.min() * (solution - weights), leaving
            ).clip(0)
            active = np.delete(active, leaving)
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            gram_inv = np.delete(np.delete(gram_inv, leaving, 0), leaving, 1)
        weights = solution
    return np.bincount(active, weights * max(demand.max(), 1), len(patterns))


def fit_layouts(remaining: Counter, capacity: int) -> list[Layout]:
    """Build layouts for the fitted patterns that can be filled, decrementing ``remaining``."""
    class_width = -(-capacity // LENGTH_CLASSES)
    n_classes = capacity // class_width
    # Full-length pieces have only one pattern, and their count would dominate the fit.
    n_full = remaining.pop(capacity, 0)
    layouts = [Layout(((capacity, 1),), n_full)] if n_full else []
    lengths_by_class = [[] for _ in range(n_classes + 1)]
    for length in sorted(remaining, reverse=True):
        lengths_by_class[min(-(-length // class_width), n_classes)].append(length)
    demand = np.array(
        [sum(remaining[length] for length in lengths) for lengths in lengths_by_class],
        float,
    )
    patterns = enumerate_patterns(n_classes)
    fitted_repeats = fit_repeats(patterns, demand)
    for index in np.argsort(-fitted_repeats, kind="stable")[
        : np.count_nonzero(fitted_repeats)
    ]:
        repeats_left = round(fitted_repeats[index])
        slot_lengths = [
            lengths_by_class[length_class]
            for length_class in patterns[index]
            if length_class
        ]
        while repeats_left and (slots := _fill_pattern(slot_lengths, remaining)):
            repeats = min(
                repeats_left,
                *(remaining[length] // count for length, count in slots.items()),
            )
            remaining.subtract(
                {length: count * repeats for length, count in slots.items()}
            )
            layouts.append(Layout(tuple(slots.items()), repeats))
            repeats_left -= repeats
    return layouts


def pack_residuals(
    layouts: list[Layout], remaining: Counter, capacity: int
) -> list[Layout]:
    """Pack ``remaining`` with best-fit decreasing, filling all sequences of a layout at once."""

    def free_space(layout: Layout) -> int:
        return capacity - sum(length * count for length, count in layout.slots)

    empty_layout = Layout((), remaining.total())
    layouts = sorted([*layouts, empty_layout], key=free_space)
    for length, n_unpacked in sorted(remaining.items(), reverse=True):
        while n_unpacked:
            best_fit = layouts.pop(bisect.bisect_left(layouts, length, key=free_space))
            per_sequence = min(free_space(best_fit) // length, n_unpacked)
            n_filled = min(best_fit.repeats, n_unpacked // per_sequence)
            n_unpacked -= per_sequence * n_filled
            bisect.insort(
                layouts,
                Layout((*best_fit.slots, (length, per_sequence)), n_filled),
                key=free_space,
            )
            if n_filled < best_fit.repeats:
                bisect.insort(
                    layouts,
                    Layout(best_fit.slots, best_fit.repeats - n_filled),
                    key=free_space,
                )
    return [layout for layout in layouts if layout.slots]


def _fill_pattern(slot_lengths: list[list[int]], remaining: Counter) -> Counter | None:
    """Pick the longest available length for each slot; return None if any slot can't be filled."""
    slots = Counter()
    for lengths in slot_lengths:
        length = next(
            (length for length in lengths if remaining[length] > slots[length]), None
        )
        if length is None:
            return None
        slots[length] += 1
    return slots
