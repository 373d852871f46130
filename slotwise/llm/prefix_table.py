"""Byte pair encoding (BPE) by dynamic programming, following van Antwerpen and Neubeck (2024).

A sequence of pieces is a text's encoding if and only if every adjacent pair is *compatible*:
running BPE on their concatenation yields the same two pieces. Each prefix of a text therefore has
a unique last piece: the only one that ends there and is compatible with the last piece before it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cache
from itertools import pairwise

import ahocorasick

_MAX_CACHED_PAIRS = 1_500_000
_START = ""


class PrefixTable:
    """Tokenizer equivalent to applying BPE merges lowest rank first, and leftmost first on ties."""

    def __init__(self, ranks: Mapping[str, float]) -> None:
        self._ranks = ranks
        self._history = cache(self._replay_merges)
        # Compatibility cache: right piece -> left piece -> whether the pair is compatible.
        self._verdicts: dict[str, dict[str, bool]] = {piece: {} for piece in ranks}
        self._remembered = 0
        self._automaton = ahocorasick.Automaton()
        for piece, pair_cache in self._verdicts.items():
            self._automaton.add_word(piece, (piece, len(piece), pair_cache))
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Split ``text`` into pieces in linear time. Every character must be in the vocabulary."""
        last_pieces, resolved_end = [_START], -1
        for end, (piece, length, pair_cache) in self._automaton.iter(text):
            if end > resolved_end:
                is_compatible = pair_cache.get(prev_piece := last_pieces[-length])
                if is_compatible is None:
                    is_compatible = self._remember(prev_piece, piece)
                if is_compatible:
                    last_pieces.append(piece)
                    resolved_end = end
        pieces, end = [], len(text)
        while end:
            pieces.append(last_pieces[end])
            end -= len(last_pieces[end])
        return pieces[::-1]

    def are_compatible(self, left: str, right: str) -> bool:
        """Return whether BPE fully forms both pieces before any merge crosses their boundary."""
        left_history = self._history(left)
        right_history = self._history(right)
        if not left_history or not right_history:
            return bool(right_history) and left == _START
        left_step = right_step = 0
        while True:
            left_rank, _, tail = left_history[left_step]
            right_rank, head, _ = right_history[right_step]
            boundary_rank = self._ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_step += 1
            elif left_rank < math.inf:
                left_step += 1
            else:
                return True

    def _remember(self, left: str, right: str) -> bool:
        self._remembered += 1
        if self._remembered % _MAX_CACHED_PAIRS == 0:
            for pair_cache in self._verdicts.values():
                pair_cache.clear()
        self._verdicts[right][left] = is_compatible = self.are_compatible(left, right)
        return is_compatible

    def _replay_merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Return a piece's merge history as (next merge rank, first part, last part) per step.

        The history is empty if BPE cannot produce the piece, in which case it is never used.
        """
        parts, history = list(piece), []
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                return []
            history.append((min_rank, parts[0], parts[-1]))
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*history, (math.inf, piece, piece)] if parts else []
