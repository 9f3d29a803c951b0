"""BagMinHash signatures (Ertl, 2018) for the shingle multisets of a batch of texts.

Weights are integers, so each shingle has levels 1, 2, 3, ..., each with its own unit-rate Poisson process seeded only
by the shingle. Each point is assigned to a random signature component, which stores the minimum arrival time over all
levels up to each shingle's weight. The probability that two bags agree on a component is therefore exactly their
weighted Jaccard similarity.

Levels are not simulated individually. They are grouped into the ranges (0, 1], (1, 2], (2, 4], ..., and a range is
bisected only while its first point could still update the signature, so the cost is logarithmic in the weight.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardline.llm import ragged
from wardline.llm.words import GOLDEN_RATIO_64, NORMALIZED, WordBatch, mix64

# Times are integer ticks, so results do not depend on how many inter-arrival times are summed in one step.
_TICKS_PER_UNIT = 2.0**36
_INFINITE_TIME = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Bags:
    """Distinct shingles and their counts for each text, ordered by text index."""

    texts: int
    owner: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, shingle_size: int) -> "Bags":
        """Build bags from texts. A text with at least one word but fewer than ``shingle_size`` forms one shingle."""
        words = WordBatch(texts, NORMALIZED)
        shingles = words.shingles(shingle_size)
        is_valid = words.room >= shingle_size
        for width in np.unique(
            words.counts[(words.counts > 0) & (words.counts < shingle_size)]
        ):
            starts = words.offsets[:-1][words.counts == width]
            shingles[starts], is_valid[starts] = words.shingles(width)[starts], True
        shingles = shingles[is_valid]
        text_idx = words.owner[is_valid]
        for bag in np.split(
            shingles, np.searchsorted(text_idx, np.arange(1, len(texts)))
        ):
            bag.sort()
        is_new = np.ones(len(shingles), bool)
        is_new[1:] = (shingles[1:] != shingles[:-1]) | (text_idx[1:] != text_idx[:-1])
        starts = np.flatnonzero(is_new)
        return cls(
            len(texts),
            text_idx[starts],
            shingles[starts],
            np.diff(starts, append=len(shingles)),
        )

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.bincount(self.owner, self.weight, self.texts).astype(np.int64)

    def numbered(self) -> np.ndarray:
        """Return one hash per shingle occurrence, in text order, so that set overlap equals multiset overlap."""
        return (
            np.repeat(self.shingle, self.weight)
            + ragged.concat_ranges(0, self.weight).astype(np.uint64) * GOLDEN_RATIO_64
        )


def compute_signatures(bags: Bags, num_hashes: int) -> np.ndarray:
    """Compute one signature row of ``num_hashes`` components per bag. All empty bags share the same signature."""
    signatures = np.full((bags.texts, num_hashes), _INFINITE_TIME)
    ranges, levels = _init_root_ranges(bags)
    while len(ranges.owner) or len(levels.owner):
        levels = _advance_levels(levels, signatures)
        # Points later than a signature's largest component cannot update it, so their processes can be pruned.
        max_time = signatures.max(axis=1)
        ranges, leaves = _split_ranges(
            ranges.where(ranges.time < max_time[ranges.owner])
        )
        levels = levels.where(levels.time < max_time[levels.owner]).and_also(leaves)
    return signatures


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one hash per LSH band of each signature. Hashes from different bands collide only by chance."""
    hashes = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for components in np.hsplit(
        signatures.view(np.uint64), signatures.shape[1] // num_bands
    ):
        hashes = mix64(hashes * GOLDEN_RATIO_64 + components)
    return hashes.view(np.int64)


@dataclass(frozen=True)
class _Levels:
    """Single-level Poisson processes, each with its next arrival ``time`` and RNG ``state``."""

    owner: np.ndarray
    state: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Levels":
        indices = np.flatnonzero(mask)
        return type(self)(*(values[indices] for values in vars(self).values()))

    def and_also(self, other: "_Levels") -> "_Levels":
        if len(other.owner) == 0:
            return self
        return type(self)(
            *(
                np.append(values, getattr(other, name))
                for name, values in vars(self).items()
            )
        )


@dataclass(frozen=True)
class _LevelRanges(_Levels):
    """Merged processes of ``width`` levels. The shingle's weight covers the lowest ``min(reached, width)`` of them."""

    width: np.ndarray
    reached: np.ndarray


def _init_root_ranges(bags: Bags) -> tuple[_LevelRanges, _Levels]:
    repeated_idx = np.flatnonzero(bags.weight > 1)
    range_counts = np.frexp(bags.weight[repeated_idx] - 1)[1]
    indices = np.repeat(repeated_idx, range_counts)
    width = 1 << ragged.concat_ranges(0, range_counts)
    state = mix64(bags.shingle[indices] + width.astype(np.uint64))
    ranges = _LevelRanges(
        bags.owner[indices],
        state,
        _to_exponential(mix64(state)) // width,
        width,
        bags.weight[indices] - width,
    )
    base_levels = _Levels(
        bags.owner, bags.shingle, _to_exponential(mix64(bags.shingle))
    )
    return ranges.where(width > 1), base_levels.and_also(ranges.where(width == 1))


def _split_ranges(ranges: _LevelRanges) -> tuple[_LevelRanges, _Levels]:
    """Bisect each range. A random half inherits the pending point; the other, being memoryless, restarts from it."""
    width = ranges.width // 2
    selected_state = mix64(ranges.state + np.uint64(1))
    other_state = mix64(ranges.state + np.uint64(2))
    selected_offset = width * (
        mix64(ranges.state + np.uint64(3)) & np.uint64(1)
    ).astype(np.int64)
    other_time = ranges.time + _to_exponential(mix64(other_state)) // width
    halves = _LevelRanges(
        ranges.owner,
        selected_state,
        ranges.time,
        width,
        ranges.reached - selected_offset,
    ).and_also(
        _LevelRanges(
            ranges.owner,
            other_state,
            other_time,
            width,
            ranges.reached - (width - selected_offset),
        )
    )
    halves = halves.where(halves.reached > 0)
    return halves.where(halves.width > 1), halves.where(halves.width == 1)


def _advance_levels(levels: _Levels, signatures: np.ndarray) -> _Levels:
    """Advance each level by 1 to 256 points (more when few levels remain), updating ``signatures`` in place."""
    steps = int(np.clip(2**15 // max(len(levels.owner), 1), 1, 256))
    num_hashes = signatures.shape[1]
    states = (
        levels.state
        + np.arange(1, steps + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
    )
    draws = mix64(states)
    components = (
        (draws & np.uint64(2**32 - 1)) * np.uint64(num_hashes) >> np.uint64(32)
    ).view(np.int64)
    gaps = _to_exponential(draws)
    next_times = levels.time + (gaps.cumsum(axis=0) if steps > 1 else gaps)
    np.minimum.at(
        signatures.reshape(-1),
        (levels.owner * num_hashes + components).ravel(),
        (next_times - gaps).ravel(),
    )
    return _Levels(levels.owner, states[-1], next_times[-1])


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    """Convert the upper 32 bits of random integers to unit-rate exponential waiting times, in ticks."""
    uniform = ((draws >> np.uint64(32)).view(np.int64) + 0.5) * 2.0**-32
    return (np.log(uniform) * -_TICKS_PER_UNIT).astype(np.int64)
