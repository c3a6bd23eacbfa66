"""Byte-pair encoding of one word in linear time, without replaying the merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: their
concatenated text encodes to those same two tokens (Berglund and van der Merwe, 2023). The encoder greedily takes
the longest token compatible with the previous one and backtracks when there is none. Each prefix has only
one valid encoding, so a position that has failed once is never retried.
"""

from functools import lru_cache
from math import inf

import ahocorasick

COMPATIBILITY_TABLE_ENTRIES = 1 << 17


class BacktrackingEncoder:
    """BPE encoder that represents tokens internally by rank: single symbols first, then merged tokens in merge order."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        ranks = {
            symbol: rank
            for rank, symbol in enumerate(
                token for token in vocabulary if len(token) == 1
            )
        }
        self._halves: list[tuple[int, int] | None] = [None] * len(ranks)
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = ranks.get(left), ranks.get(right)
            if None in pair or left + right in ranks or not self._stay_apart(*pair):
                raise ValueError(
                    f"the merge of {left!r} and {right!r} is not in the order that training gives"
                )
            self._merged[pair] = ranks[left + right] = len(self._halves)
            self._halves.append(pair)

        self._ids = [vocabulary[token] for token in ranks]
        self._lengths = [len(token) for token in ranks]
        self._longest_prefix = [
            next(
                (
                    ranks[token[:end]]
                    for end in range(len(token) - 1, 0, -1)
                    if token[:end] in ranks
                ),
                None,
            )
            for token in ranks
        ]
        # Match on reversed strings so that matches are indexed by the token's start position.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in ranks.items():
            self._automaton.add_word(token[::-1], rank)
        self._automaton.make_automaton()
        # The full compatibility table has billions of entries and a corpus uses few of them, so cache them on demand.
        self._compatible = lru_cache(COMPATIBILITY_TABLE_ENTRIES)(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        """Encode a word as token ids. Every character must be in the vocabulary."""
        # Matches at each position are returned longest first, so reverse them to keep the longest in the dict.
        longest_match = dict(reversed(list(self._automaton.iter(word[::-1]))))
        lengths = self._lengths
        longest_prefix = self._longest_prefix
        is_compatible = self._compatible
        tokens = []
        failed_positions = set()
        remaining = len(word)
        token = longest_match.get(remaining - 1)
        while remaining:
            if remaining - lengths[token] not in failed_positions and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                remaining -= lengths[token]
                token = longest_match.get(remaining - 1)
                continue
            while longest_prefix[token] is None:
                failed_positions.add(remaining)
                token = tokens.pop()
                remaining += lengths[token]
            token = longest_prefix[token]
        return [self._ids[token] for token in tokens]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undo their merges in reverse order and check that no merge across the token boundary would have applied first.
        """
        rank_limit = inf
        while self._merged.get((left, right), inf) >= rank_limit:
            if self._halves[max(left, right)] is None:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # Equal-rank merges apply left to right, so the merge across the boundary takes priority here.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False
