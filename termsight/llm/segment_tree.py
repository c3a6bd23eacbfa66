"""Segment tree that indexes a document's token counts by character position."""

import numpy as np

CHARS, TOKENS = 0, 1


class SegmentTree:
    """Complete binary tree of character and token counts, with one leaf per text segment, in order.

    Node 1 is the root and node ``i`` sums nodes ``2i`` and ``2i + 1``. Unused leaves are zero.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from rows of (character count, token count)."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * capacity, 2), np.int32)
        sums[capacity : capacity + len(leaves)] = leaves
        while capacity > 1:
            sums[capacity // 2 : capacity] = (
                sums[capacity : 2 * capacity : 2]
                + sums[capacity + 1 : 2 * capacity : 2]
            )
            capacity //= 2
        return cls(sums)

    @property
    def n_tokens(self) -> int:
        return self.sums.item(1, TOKENS)

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing character ``position``, clamped to the text bounds."""
        capacity = len(self.sums) // 2
        char_count = self.sums[:, CHARS].item
        position = min(max(position, 0), char_count(1) - 1)
        node, start = 1, 0
        while node < capacity:
            node *= 2
            if position >= start + char_count(node):
                start += char_count(node)
                node += 1
        return node - capacity, start, start + char_count(node)

    def replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Replace leaves ``first`` through ``last`` (inclusive) with ``leaves``. Earlier leaves keep their indices.

        Only the affected ancestors are recomputed, unless the new leaves do not fit and the tree must be rebuilt.
        """
        capacity = len(self.sums) // 2
        low, high = capacity + first, capacity + last + 1
        if len(leaves) > high - low:
            suffix = self.sums[high:]
            self.sums = self.over(
                np.concatenate(
                    [self.sums[capacity:low], leaves, suffix[suffix[:, CHARS] > 0]]
                )
            ).sums
            return
        self.sums[low:high] = 0
        self.sums[low : low + len(leaves)] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self.sums[low:high] = (
                self.sums[2 * low : 2 * high : 2]
                + self.sums[2 * low + 1 : 2 * high : 2]
            )
