"""Vectorized Simple-8b compression of token ids (Anh and Moffat, 2010).

A 64-bit word holds a 4-bit selector and a 60-bit payload of values whose bit width is set by the
selector. Ids are encoded in word-aligned blocks, so any range of blocks decodes independently.

A single 16-bit id would reduce its word from four slots to three, so large ids are *escaped*. Their
slot holds one of the top 1,024 15-bit values, which also encodes their low bits. The remaining high
bits are appended to the end of the block, where they pack tightly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from slotwise.llm.arrays import offsets_of

BLOCK_IDS = 1024

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_PAYLOAD_BITS = np.uint64(60)
_CARRIED_BITS = 10
FIRST_ESCAPED = (1 << 15) - (1 << _CARRIED_BITS)


class Blocks(NamedTuple):
    """The encoded words of consecutive blocks, with word and id counts for each block."""

    words: np.ndarray
    word_counts: np.ndarray
    id_counts: np.ndarray


def encode(ids: np.ndarray) -> Blocks:
    """Encode unsigned 32-bit ids in blocks of ``BLOCK_IDS``; the last block may be shorter."""
    ends = np.minimum(np.arange(0, len(ids), BLOCK_IDS) + BLOCK_IDS, len(ids))
    id_counts = np.diff(ends, prepend=0)
    slots = ids.astype(np.uint32)
    escaped_indices = np.flatnonzero(slots >= FIRST_ESCAPED)
    high_bits = (slots[escaped_indices] - FIRST_ESCAPED) >> _CARRIED_BITS
    slots[escaped_indices] -= high_bits << _CARRIED_BITS
    block_indices = escaped_indices // BLOCK_IDS
    values = np.insert(slots, ends[block_indices], high_bits)
    words, word_counts = _pack(
        values, id_counts + np.bincount(block_indices, minlength=len(ends))
    )
    return Blocks(words, word_counts, id_counts)


def decode(blocks: Blocks) -> np.ndarray:
    """Decode any contiguous range of blocks from :func:`encode` back to token ids."""
    selectors = (blocks.words >> _PAYLOAD_BITS).astype(np.uint8)
    word_starts = offsets_of(COUNTS[selectors])
    values = np.empty(word_starts[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        slots, shifts = _slot_layout(selector)
        values[word_starts[indices] + slots] = (blocks.words[indices] >> shifts) & mask

    escape_counts = (
        np.diff(word_starts[offsets_of(blocks.word_counts)]) - blocks.id_counts
    )
    lengths = np.stack([blocks.id_counts, escape_counts], axis=1).ravel()
    is_slot = np.repeat(np.tile([True, False], len(escape_counts)), lengths)
    ids = values[is_slot]
    ids[ids >= FIRST_ESCAPED] += values[~is_slot] << _CARRIED_BITS
    return ids


def _slot_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot indices and bit offsets for a selector, as column vectors."""
    slots = np.arange(COUNTS[selector])[:, None]
    return slots, (slots * WIDTHS[selector]).astype(np.uint64)


def _pack(values: np.ndarray, block_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack values into words greedily, advancing every block by one word per iteration."""
    bounds = offsets_of(block_sizes)
    best_selectors = _densest_selectors(values, bounds)
    is_word_start = np.zeros(len(values), bool)
    positions, ends = bounds[:-1], bounds[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[best_selectors[positions]]
        positions, ends = positions[positions < ends], ends[positions < ends]

    word_starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[word_starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        slots, shifts = _slot_layout(selector)
        words[indices] |= np.bitwise_or.reduce(
            values[word_starts[indices] + slots] << shifts
        )
    return words, np.diff(np.searchsorted(word_starts, bounds))


def _densest_selectors(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most values from its block."""
    remaining = (
        np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(values))
    ).astype("i2")
    best_selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    window_max, span = values, 1
    for count, width in zip(
        COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist(), strict=True
    ):
        # Each count is at most twice the previous one, so two overlapping windows cover it.
        window_max = np.maximum(window_max[: span - count], window_max[count - span :])
        span = count
        fits = (window_max < 1 << width) & (remaining[: len(window_max)] >= count)
        if not fits.any():
            break
        best_selectors[: len(fits)] -= fits
    return best_selectors
