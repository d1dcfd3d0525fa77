"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Two similar sets have a small Hamming distance and are close in size, so they are compared in the
smaller set's size band. Each band partitions the feature domain into groups, and each group into
three parts. A signature is a set's projection onto two of a group's three parts. A band has enough
groups that two similar sets differ in at most one feature in some group, and so share a signature.

Bands have extra groups, so a set's most frequent signatures, such as those of empty parts and
boilerplate, can be pruned without missing any match. See ``Signatures.needed``.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from tillroll.llm import ragged
from tillroll.llm.hashing import hash_pairs, mix_bits

PARTS = 3
SUBSETS = list(combinations(range(PARTS), PARTS - 1))
# The number of groups, as a multiple of the minimum that guarantees a shared signature.
SPARE_GROUPS = 1.5


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets: one row of ``values`` per group, one column per subset.

    A set has one entry for its own size band, and one for the band below if it can have matches
    there. Entry ``i`` belongs to set ``owners[i]``, has ``groups[i]`` rows, and allows a Hamming
    distance of at most ``tolerances[i]`` to a matching set.
    """

    values: np.ndarray
    owners: np.ndarray
    groups: np.ndarray
    tolerances: np.ndarray

    @classmethod
    def of(
        cls, features: np.ndarray, offsets: np.ndarray, threshold: Fraction
    ) -> "Signatures":
        """Compute signatures for sets of distinct 64-bit hashes.

        Set ``i`` is ``features[offsets[i]:offsets[i + 1]]``.
        """
        sizes = np.diff(offsets)
        set_indices, band_limits = _assign_size_bands(sizes, threshold)
        sizes = sizes[set_indices]
        max_match_sizes = np.where(
            sizes > band_limits, band_limits, _max_candidate_size(sizes, threshold)
        )
        band_tolerances = tolerance(
            band_limits + _max_candidate_size(band_limits, threshold), threshold
        )
        group_counts = (SPARE_GROUPS * (band_tolerances // 2)).astype(np.int64) + 1

        entry_features = features[ragged.ranges(offsets[set_indices], sizes)]
        part_offsets = ragged.sizes_to_offsets(PARTS * group_counts)
        high_bits = (entry_features >> np.uint64(32)).view(np.int64)
        part_indices = high_bits * np.repeat(PARTS * group_counts, sizes) >> 32
        part_indices += np.repeat(part_offsets[:-1], sizes)
        # The sum of mixed feature hashes is a set fingerprint that is additive across parts.
        part_hashes = np.zeros(part_offsets[-1], np.uint64)
        np.add.at(part_hashes, part_indices, mix_bits(entry_features))
        subset_hashes = part_hashes.reshape(-1, PARTS)[:, SUBSETS].sum(axis=2)

        group_salts = hash_pairs(
            np.repeat(band_limits, group_counts), ragged.ranges(0, group_counts)
        )
        values = mix_bits(
            subset_hashes
            + group_salts[:, None]
            + np.arange(len(SUBSETS), dtype=np.uint64)
        )
        return cls(
            values,
            set_indices,
            group_counts,
            tolerance(sizes + max_match_sizes, threshold),
        )

    def set_of_each(self) -> np.ndarray:
        """Return the set index of each signature in ``values.ravel()``."""
        return np.repeat(self.owners, len(SUBSETS) * self.groups)

    def needed(self, counts: np.ndarray) -> np.ndarray:
        """Return indices into ``values.ravel()`` of the signatures that pass the prefix filter.

        Signatures are sorted by ascending corpus ``counts``. In either of two sets, the first
        shared signature is preceded only by mismatches. Mismatching any signature of a group
        requires one differing feature, and mismatching all of them requires two. A set's prefix
        therefore ends once the preceding signatures imply a distance above its tolerance.
        """
        num_subsets = len(SUBSETS)
        unique_counts = (counts == 1).reshape(-1, num_subsets).sum(axis=1)
        min_distances = ragged.segment_sums(
            (unique_counts > 0) + unique_counts // num_subsets,
            ragged.sizes_to_offsets(self.groups),
        )
        is_candidate = min_distances <= self.tolerances
        indices = np.flatnonzero(np.repeat(is_candidate, num_subsets * self.groups))
        sizes = num_subsets * self.groups[is_candidate]
        order = np.lexsort(
            (
                self.values.ravel()[indices],
                counts[indices],
                ragged.sizes_to_parent_indices(sizes),
            )
        )

        ranks = np.argsort(order).reshape(-1, num_subsets)
        costs = np.zeros(len(indices), np.int64)
        costs[ranks.min(axis=1)] = costs[ranks.max(axis=1)] = 1
        cumulative_costs = ragged.sizes_to_offsets(costs)
        cost_limits = (
            cumulative_costs[ragged.sizes_to_offsets(sizes)[:-1]]
            + self.tolerances[is_candidate]
        )
        prefix_indices = indices[
            order[cumulative_costs[:-1] <= np.repeat(cost_limits, sizes)]
        ]
        return prefix_indices[counts[prefix_indices] > 1]


def _max_candidate_size(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return sizes * threshold.denominator // threshold.numerator


def tolerance(combined_sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum Hamming distance between two matching sets of a given combined size."""
    ratio = (1 - threshold) / (1 + threshold)
    return combined_sizes * ratio.numerator // ratio.denominator


def _assign_size_bands(
    sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and the band's maximum size for each band of each non-empty set."""
    band_limits = [0]
    while band_limits[-1] < sizes.max(initial=0):
        band_limits.append(
            int((band_limits[-1] + 1) * max(1 / threshold**2, Fraction(9, 8)))
        )
    min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    first_bands, last_bands = np.searchsorted(band_limits, [min_match_sizes, sizes])
    band_counts = np.where(sizes > 0, last_bands - first_bands + 1, 0)
    return (
        ragged.sizes_to_parent_indices(band_counts),
        np.array(band_limits)[ragged.ranges(first_bands, band_counts)],
    )
