"""Random sampling for training: rows for split candidates, rows per tree and features per node.

The sampling replicates MLlib's, so a seed behaves the same regardless of table size.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import expr

from slotwise.config import Boosting


def build_subsample_mask(tree_indices: range, settings: Boosting) -> Column:
    """Build a bitmask column where bit k is set if the row is sampled for ``tree_indices[k]``."""
    bit_exprs = (
        f"IF(rand({settings.seed + tree_idx + 1}L) < {settings.row_share}D, {1 << bit}, 0)"
        for bit, tree_idx in enumerate(tree_indices)
    )
    return expr(" + ".join(bit_exprs))


def iter_sampled_indices(
    partition_id: int, fraction: float, seed: int
) -> Iterator[int]:
    """Return an infinite iterator of ascending row indices for a partition's Bernoulli sample."""
    seeds = _iter_seeds(_to_int32(next(_states(seed))))
    for _ in range(partition_id):
        next(seeds)
    rng = _iter_uniform(next(seeds))
    if fraction > 0.4:
        return (idx for idx, u in enumerate(rng) if u <= fraction)
    gaps = (int(math.log(max(u, 5e-11)) / math.log1p(-fraction)) for u in rng)
    return accumulate(gaps, lambda idx, gap: idx + gap + 1)


def iter_feature_subsets(
    tree_idx: int, num_features: int, settings: Boosting
) -> Iterator[list[int]]:
    """Yield the candidate split features for each node of a tree, using reservoir sampling."""
    subset_size = math.ceil(settings.feature_share * num_features)
    for seed in _iter_seeds(settings.seed + tree_idx):
        subset = list(range(subset_size))
        rng = _iter_uniform(seed)
        for feature_idx in range(subset_size, num_features):
            if (slot := int(next(rng) * (feature_idx + 1))) < subset_size:
                subset[slot] = feature_idx
        yield subset


def _iter_seeds(seed: int) -> Iterator[int]:
    """Yield 64-bit seeds from the ``drand48`` linear congruential generator."""
    multiplier = 0x5DEECE66D
    state = seed ^ multiplier
    while True:
        high_state = (state * multiplier + 11) % 2**48
        state = (high_state * multiplier + 11) % 2**48
        yield (high_state >> 16 << 32) + _to_int32(state >> 16)


def _iter_uniform(seed: int) -> Iterator[float]:
    states = _states(seed)
    for high in states:
        yield (high % 2**26 * 2**27 + next(states) % 2**27) / 2**53


def _states(seed: int) -> Iterator[int]:
    """Yield the states of Marsaglia's xorshift generator, initialized with a hash of the seed."""
    low = _murmur3(seed, 0x3C074A61)
    state = _murmur3(seed, low) << 32 | low
    while True:
        state ^= (state << 21) % 2**64
        state ^= state >> 35
        state ^= (state << 4) % 2**64
        yield state


def _murmur3(value: int, state: int) -> int:
    for word in struct.unpack("<2I", struct.pack(">Q", value % 2**64)):
        word = word * 0xCC9E2D51 % 2**32
        state ^= (word << 15 | word >> 17) * 0x1B873593 % 2**32
        state = ((state << 13 | state >> 19) * 5 + 0xE6546B64) % 2**32
    state ^= 8
    state = (state ^ state >> 16) * 0x85EBCA6B % 2**32
    state = (state ^ state >> 13) * 0xC2B2AE35 % 2**32
    return state ^ state >> 16


def _to_int32(value: int) -> int:
    """Interpret the lowest 32 bits as a two's complement integer."""
    return (value + 2**31) % 2**32 - 2**31
