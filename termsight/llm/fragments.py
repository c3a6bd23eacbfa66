"""Token alignment over an arbitrary byte range of a text, modelled as a monoid.

Two tokenizations of a text are split into groups at their shared token boundaries. A byte range contains the tokens
that end within it. Tokens up to the first shared boundary form an open prefix, whose group may start in an earlier
range. Tokens after the last one form an open suffix, and the groups in between are closed. Merging adjacent fragments
combines the left suffix with the right prefix. The merge is associative, so the fragments of a long text can be
computed independently and combined with a tree reduction.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

FRAGMENT_TYPE = pa.struct(
    {
        **dict.fromkeys(
            ["a_ids", "b_ids", "prefix", "closed", "suffix"], pa.list_(pa.int32())
        ),
        "faithful": pa.bool_(),
    }
)


def _zeros_field(*shape: int) -> np.ndarray:
    return field(default_factory=lambda: np.zeros(shape, np.int32))


@dataclass(frozen=True, eq=False)
class Fragment:
    """Token ids of both tokenizations, with (A, B) token counts for ``prefix``, each ``closed`` group and ``suffix``.

    If there is no shared boundary, all tokens are in the prefix and the suffix is None. The default, empty fragment is
    the identity. ``faithful`` is False if the tokens do not decode to the original bytes, and any merge with such a
    fragment is also not ``faithful``.
    """

    a_ids: np.ndarray = _zeros_field(0)
    b_ids: np.ndarray = _zeros_field(0)
    prefix: np.ndarray = _zeros_field(2)
    closed: np.ndarray = _zeros_field(0, 2)
    suffix: np.ndarray | None = None
    faithful: bool = True

    @classmethod
    def of_tokens(
        cls,
        a_ids: np.ndarray,
        a_ends: np.ndarray,
        b_ids: np.ndarray,
        b_ends: np.ndarray,
    ) -> "Fragment":
        """Build a fragment from token ids and their end byte offsets, which must be ascending."""
        n_tokens = np.array([len(a_ids), len(b_ids)], np.int32)
        b_counts_by_offset = np.zeros(
            max(a_ends.max(initial=0), b_ends.max(initial=0)) + 1, np.int32
        )
        b_counts_by_offset[b_ends] = np.arange(1, len(b_ids) + 1)
        b_counts_at_a_ends = b_counts_by_offset[a_ends]
        boundary_indices = np.flatnonzero(b_counts_at_a_ends)
        if not len(boundary_indices):
            return cls(a_ids, b_ids, n_tokens)
        boundaries = np.empty((len(boundary_indices), 2), np.int32)
        boundaries[:, 0], boundaries[:, 1] = (
            boundary_indices + 1,
            b_counts_at_a_ends[boundary_indices],
        )
        return cls(
            a_ids,
            b_ids,
            boundaries[0],
            boundaries[1:] - boundaries[:-1],
            n_tokens - boundaries[-1],
        )

    def __add__(self, right: "Fragment") -> "Fragment":
        if not (self.faithful and right.faithful):
            return Fragment(faithful=False)
        ids = np.concatenate([self.a_ids, right.a_ids]), np.concatenate(
            [self.b_ids, right.b_ids]
        )
        if self.suffix is None:
            return Fragment(
                *ids, self.prefix + right.prefix, right.closed, right.suffix
            )
        merged_group = self.suffix + right.prefix
        if right.suffix is None:
            return Fragment(*ids, self.prefix, self.closed, merged_group)
        return Fragment(
            *ids,
            self.prefix,
            np.concatenate([self.closed, [merged_group], right.closed]),
            right.suffix
        )

    def groups(self) -> np.ndarray:
        """Return the (A, B) token counts per group. Assumes a complete text, so the prefix is a closed group."""
        return (
            self.closed
            if self.suffix is None
            else np.concatenate([self.prefix[None], self.closed])
        )


def to_arrow(fragments: list[Fragment]) -> pa.StructArray:
    return pa.array(
        [
            vars(fragment) | {"closed": fragment.closed.reshape(-1)}
            for fragment in fragments
        ],
        FRAGMENT_TYPE,
    )


def from_arrow(stored: pa.StructScalar) -> Fragment:
    *list_fields, faithful = stored.values()
    a_ids, b_ids, prefix, closed, suffix = (
        scalar.values.to_numpy() if scalar.is_valid else None for scalar in list_fields
    )
    return Fragment(
        a_ids, b_ids, prefix, closed.reshape(-1, 2), suffix, faithful.as_py()
    )
