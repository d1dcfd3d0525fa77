"""Vectorized 64-bit hashing of byte slices and sliding windows."""

from collections.abc import Callable, Sequence

import numpy as np

from tillroll.llm import ragged

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so every output bit depends on every input bit."""
    values = values.astype(np.uint64)
    values += np.uint64(_GOLDEN_RATIO_64)
    values ^= values >> np.uint64(30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of integers."""
    return mix_bits(mix_bits(first) + second.astype(np.uint64))


def sliding_eight_byte_values(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the 8-byte value at each offset from 0 through ``len(data)``, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), dtype, padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes ``data[start:end]`` for each pair of start and end offsets."""
    chunks = sliding_eight_byte_values(data)
    lengths = ends - starts
    hashes = mix_bits(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_idx] - 1) // 8
    slice_idx = np.repeat(long_idx, tail_counts)
    offset = 8 * ragged.ranges(1, tail_counts)
    tails = (
        chunks[starts[slice_idx] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[slice_idx] - offset, 8)]
    )
    hashes[long_idx] += ragged.segment_sums(
        hash_pairs(tails, offset), ragged.sizes_to_offsets(tail_counts)
    )
    return mix_bits(hashes + lengths.astype(np.uint64))


def hash_prefixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: Sequence[int]
) -> list[np.ndarray]:
    """Hash the prefix of every slice for each prefix length in ``sizes`` (1 to 8 bytes)."""
    prefixes = (
        sliding_eight_byte_values(data)[starts]
        & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
    )
    return [
        mix_bits(prefixes & _LOW_BYTE_MASKS[size]) + np.uint64(size) for size in sizes
    ]


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` symbols."""

    def combine(left: np.ndarray, right: np.ndarray, right_width: int) -> np.ndarray:
        return left * np.uint64(pow(_GOLDEN_RATIO_64, right_width, 2**64)) + right

    return mix_bits(
        _reduce_windows(symbols.astype(np.uint64, copy=False), width, combine)
    )


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _reduce_windows(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def _reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by recursively combining its halves, in ``log(width)`` passes."""
    if len(values) < width:
        return values[:0]
    if width == 1:
        return values
    half = width // 2
    halves = _reduce_windows(values, half, combine)
    reduced = combine(halves[:-half], halves[half:], half)
    return combine(reduced[:-1], values[width - 1 :], 1) if width % 2 else reduced
