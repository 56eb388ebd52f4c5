"""Prefix filtering with token combinations: any two similar sets share at least one signature.

Shingles are sorted in one global order, rarest first. A rare shingle is a signature by itself.
Frequent shingles are hashed into groups, and a signature is a combination of k shingles from one
group, which is far more selective than any one of them (Wang et al., "Local Similarity Search for
Unstructured Text", 2016).

Two sets with no common signature can share at most k - 1 shingles per group. Each further shingle
in a group, and each rare shingle, therefore implies one shingle missing from the other set and adds
one to the prefix's *coverage*. The prefix is extended until its coverage exceeds the number of
shingles that a similar set may be missing.
"""

from collections.abc import Sequence
from itertools import combinations
from math import comb

import numpy as np

from tillhouse.llm.words import splitmix64_mix, ranges

# Shingles with a document frequency above the first limit are combined in pairs, above the second in triples.
FREQUENCY_CLASS_LIMITS = (64, 8192)


def min_required_overlap(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Return the minimum number of shingles that a set must share with any similar set."""
    return -(-size * percent // 100)


def prefix_signatures(
    shingles: np.ndarray,
    doc_frequencies: np.ndarray,
    size: int,
    percent: int,
    class_limits: Sequence[int] = FREQUENCY_CLASS_LIMITS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures, each with an upper bound on the overlap if no earlier signature is shared.

    `size` is the full size of the set. `shingles` holds only those that also occur in other documents,
    and `doc_frequencies` gives the document frequency of each.
    """
    order = np.lexsort((shingles, np.frexp(doc_frequencies)[1]))
    shingles = shingles[order]
    combination_sizes = 1 + np.searchsorted(class_limits, doc_frequencies[order])
    uncovered_per_group = comb(len(class_limits) + 1, 2)

    # The group count depends on the size of the smaller set in a pair, rounded down to a power of two.
    # It is the largest count that still guarantees the prefix ends within the set.
    results = []
    for bits in range(
        min_required_overlap(size, percent).bit_length(), size.bit_length() + 1
    ):
        max_uncovered = min_required_overlap(2 ** (bits - 1), percent) - 1
        num_groups = max_uncovered // max(uncovered_per_group, 1)
        effective_sizes = (
            combination_sizes if num_groups else np.ones_like(combination_sizes)
        )
        results += _build_signatures(
            shingles,
            effective_sizes,
            max(num_groups, 1),
            min_required_overlap(size, percent),
        )

    signatures, overlap_bounds = (np.concatenate(column) for column in zip(*results))
    by_bound_desc = np.argsort(-overlap_bounds)
    signatures, first_indices = np.unique(signatures[by_bound_desc], return_index=True)
    return signatures, overlap_bounds[by_bound_desc][first_indices]


def _build_signatures(
    shingles: np.ndarray,
    combination_sizes: np.ndarray,
    num_groups: int,
    min_overlap: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the signatures and overlap bounds for each combination size, given a fixed group count."""
    group_ids = combination_sizes * num_groups + (
        shingles % np.uint64(num_groups)
    ).astype(np.int64)
    group_order = np.argsort(group_ids, kind="stable")
    sorted_group_ids = group_ids[group_order]
    sorted_positions = np.argsort(group_order)
    rank_in_group = (
        sorted_positions
        - np.searchsorted(sorted_group_ids, sorted_group_ids)[sorted_positions]
    )

    # Shingles unique to this document sort first and all add coverage, so the bound excludes them from the start.
    adds_coverage = rank_in_group >= combination_sizes - 1
    overlap_bounds = len(shingles) - (np.cumsum(adds_coverage) - adds_coverage)
    in_prefix = adds_coverage & (overlap_bounds >= min_overlap)

    is_singleton = in_prefix & (combination_sizes == 1)
    results = [(shingles[is_singleton], overlap_bounds[is_singleton])]
    for combination_size in np.unique(
        combination_sizes[in_prefix & (combination_sizes > 1)]
    ).tolist():
        last_indices = np.flatnonzero(
            in_prefix & (combination_sizes == combination_size)
        )
        num_preceding = rank_in_group[last_indices]
        # Sort by largest offset so that, for every r, combinations of the nearest r shingles come first.
        lookback_offsets = np.array(
            sorted(
                combinations(range(1, num_preceding.max() + 1), combination_size - 1),
                key=max,
            )
        )
        num_combinations = np.searchsorted(
            lookback_offsets[:, -1], num_preceding, "right"
        )
        last_indices = np.repeat(last_indices, num_combinations)
        other_indices = group_order[
            sorted_positions[last_indices, None]
            - lookback_offsets[
                ranges(np.zeros_like(num_combinations), num_combinations)
            ]
        ]
        results.append(
            (
                splitmix64_mix(
                    shingles[last_indices] + shingles[other_indices].sum(axis=1)
                ),
                overlap_bounds[last_indices],
            )
        )
    return results
