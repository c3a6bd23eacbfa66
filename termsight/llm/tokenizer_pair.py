"""Apply a byte-level BPE tokenizer (A) and a SentencePiece tokenizer (B) to any byte range of a text.

Each range is tokenized inside a *window* that extends it to the nearest boundaries that neither tokenizer merges
across. The tokens therefore match exactly those produced by tokenizing the full text.
"""

import json
from collections.abc import Iterator
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from termsight.llm.bpe import read_byte_level_tokenizer, token_bytes
from termsight.llm.fragments import Fragment
from termsight.llm.pieces import PieceEncoder, cut
from termsight.llm.tasks import lengths_to_offsets

SPACE_SYMBOL = "▁"

# Serialized normalizer_spec { add_dummy_prefix: false }. Appended to a model, as later protobuf fields take precedence.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
_PROBE_PIECES = [" Two", "  words", ",", "\n\n\tthen", " more", "."]


def read_tokenizer_pair(a_path: str, b_path: str) -> tuple[str, bytes]:
    """Validate that both tokenizers can encode pieces independently and return the ``TokenizerPair`` arguments."""
    model = Path(b_path).read_bytes()
    original, no_prefix = (
        SentencePieceProcessor(model_proto=model + override)
        for override in (b"", _NO_DUMMY_PREFIX)
    )
    if original.encode("".join(_PROBE_PIECES)[1:]) != [
        id_ for piece in _PROBE_PIECES for id_ in no_prefix.encode(piece)
    ]:
        raise ValueError(
            f"{b_path} must put a space before a text and keep all other whitespace"
        )
    # Clear the special tokens so that A treats their strings as plain text.
    return (
        json.dumps(
            json.loads(read_byte_level_tokenizer(a_path)) | {"added_tokens": []}
        ),
        model + _NO_DUMMY_PREFIX,
    )


class TokenizerPair:
    """Tokenizers A and B, neither adding a prefix space. ``lengths`` holds each one's token byte lengths by id."""

    def __init__(self, a_source: str, b_model: bytes):
        self._b = SentencePieceProcessor(model_proto=b_model)
        b_bytes = [self._b_bytes(id_) for id_ in range(len(self._b))]
        self._encoders = PieceEncoder.of_library(a_source), PieceEncoder(self._b_ids)
        self._spellings = [
            pa.array(vocab, pa.binary()) for vocab in (token_bytes(a_source), b_bytes)
        ]
        self.lengths = [pc.binary_length(vocab).to_numpy() for vocab in self._spellings]
        self._b_joins = np.zeros((256, 256), bool)
        for left, right in {pair for token in b_bytes for pair in pairwise(token)}:
            self._b_joins[left, right] = True

    def windows(self, text: pa.Array, chunk_bytes: int) -> list[tuple[bytes, int, int]]:
        """Split one text into ranges of ``chunk_bytes``, returned as (window, start, end) with window-relative offsets.

        Ranges that start in the same indivisible piece are merged, so no byte appears in more than two windows.
        """
        pieces = self._pieces(text).values
        offsets = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        data = pieces.buffers()[2]
        starts = np.arange(0, offsets[-1], chunk_bytes)
        first_pieces, unique_indices = np.unique(
            np.searchsorted(offsets, starts, "right") - 1, return_index=True
        )
        starts, ends = starts[unique_indices], np.append(
            starts[unique_indices[1:]], offsets[-1]
        )
        bounds = zip(
            offsets[first_pieces].tolist(),
            offsets[np.searchsorted(offsets, ends)].tolist(),
            starts,
            ends,
        )
        return [
            (data[low:high].to_pybytes(), start - low, end - low)
            for low, high, start, end in bounds
        ]

    def fragments(
        self, windows: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> Iterator[Fragment]:
        """Yield one fragment per window, built from the tokens whose end offset is in (start, end]."""
        pieces = self._pieces(windows)
        encoded = pieces.values.dictionary_encode()
        offsets = pieces.offsets.to_numpy()
        is_mismatch = np.zeros(len(encoded.dictionary), bool)
        token_ids = []
        for encoder, vocab in zip(self._encoders, self._spellings):
            ids = encoder.of_pieces(encoded.dictionary)
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, vocab.take(ids.values)), b""
            )
            is_mismatch |= pc.not_equal(
                decoded, encoded.dictionary.cast(pa.binary())
            ).to_numpy(zero_copy_only=False)
            ids = ids.take(encoded.indices)
            token_ids.append(
                np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[offsets[1:-1]])
            )
        mismatch_counts = np.diff(
            lengths_to_offsets(is_mismatch[encoded.indices.to_numpy()])[offsets]
        )

        for a_ids, b_ids, start, end, n_mismatches in zip(
            *token_ids, starts.to_pylist(), ends.to_pylist(), mismatch_counts
        ):
            if n_mismatches:
                yield Fragment(faithful=False)
            else:
                a, b = (
                    _tokens_ending_in_range(ids, lengths, start, end)
                    for ids, lengths in zip((a_ids, b_ids), self.lengths)
                )
                yield Fragment.of_tokens(*a, *b)

    def _pieces(self, texts: pa.Array) -> pa.LargeListArray:
        """Split texts at A's pre-token boundaries, except where a token of B contains the surrounding byte pair."""
        pieces = cut(texts)
        _, offset_buffer, data_buffer = pieces.values.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)
        data = np.frombuffer(data_buffer, np.uint8)
        is_boundary = np.ones(len(offsets), bool)
        is_boundary[1:-1] = ~self._b_joins[data[offsets[1:-1] - 1], data[offsets[1:-1]]]
        is_boundary[pieces.offsets.to_numpy()] = True
        merged = pa.LargeStringArray.from_buffers(
            int(is_boundary.sum()) - 1, pa.py_buffer(offsets[is_boundary]), data_buffer
        )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(is_boundary)[pieces.offsets.to_numpy()], merged
        )

    def _b_bytes(self, id_: int) -> bytes:
        piece = self._b.id_to_piece(id_)
        return (
            bytes.fromhex(piece[3:5])
            if self._b.is_byte(id_)
            else piece.replace(SPACE_SYMBOL, " ").encode()
        )

    def _b_ids(self, pieces: list[str]) -> pa.ListArray:
        ids = list(
            chain.from_iterable(
                self._b.encode(list(batch), num_threads=1)
                for batch in batched(pieces, 4_096)
            )
        )
        offsets = lengths_to_offsets(list(map(len, ids))).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])
        )


def _tokens_ending_in_range(
    ids: np.ndarray, lengths: np.ndarray, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    ends = lengths.take(ids).cumsum()
    first, stop = ends.searchsorted((start, end), "right")
    return ids[first:stop], ends[first:stop] - start
