"""Piecewise tokenization with caching, so a word is encoded once rather than at every occurrence.

A piece is one or more whole pre-tokens. Texts are split only where the supported pre-tokenizers always split,
regardless of context: before whitespace that follows a word, and before a comma or period that follows an
ASCII letter. A piece boundary therefore depends only on the two adjacent characters.
"""

import json
import os
import re
import string
from array import array
from collections import Counter
from collections.abc import Callable, Iterable
from functools import partial
from itertools import batched, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from termsight.llm.tasks import LfuCache, lengths_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Normalizer and pre-tokenizer patterns that are known never to match across a piece boundary.
_SAFE_PATTERNS = {r"\s+", r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
# Matches a piece that is exactly one pre-token under all of those patterns.
_PLAIN_WORD = re.compile(" [A-Za-zÀ-ÖØ-öø-ÿ]+")

_OTHER, _LETTER, _STOP, _SPACE = range(4)
_BYTE_KINDS = np.full(256, _OTHER, np.uint8)
_BYTE_KINDS[list(string.ascii_letters.encode())] = _LETTER
_BYTE_KINDS[list(b",.")] = _STOP
_BYTE_KINDS[list(string.whitespace.encode())] = _SPACE
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


def read_tokenizer(path: str) -> str:
    """Return a ``tokenizers`` file's JSON, after validating that piecewise and whole-text encoding are equivalent."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    steps = [
        *_flatten_steps(config["normalizer"]),
        *_flatten_steps(config["pre_tokenizer"]),
    ]
    splits_words = any(
        step["type"] == "Split" and step["invert"] or step.get("use_regex")
        for step in steps
    )
    added_tokens = config["added_tokens"]
    added_pieces = cut(
        pa.array([token["content"] for token in added_tokens], pa.string())
    ).values
    added_tokens_are_safe = len(added_pieces) == len(added_tokens) and not any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if not (
        splits_words and all(map(_is_safe, steps)) and added_tokens_are_safe
    ) or config["model"].get("dropout"):
        raise ValueError(
            f"{path}: this tokenizer may join text across word boundaries, which is not supported"
        )
    return tokenizer_json


def cut(texts: pa.Array) -> pa.LargeListArray:
    """Split each text into pieces. The result shares the input's data buffer; only the offsets are new."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, byte_buffer = texts.buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(byte_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]

    kinds = _BYTE_KINDS[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (kinds[1:] == _SPACE) & (kinds[:-1] != _SPACE) | (
        kinds[1:] == _STOP
    ) & (kinds[:-1] == _LETTER)
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[text_offsets] = True

    piece_offsets = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(piece_offsets, text_offsets), pieces
    )


class PieceEncoder:
    """Encodes texts with a function that maps pieces to token ids, calling it only on cache misses."""

    def __init__(self, encode: Callable[[list[str]], pa.ListArray]):
        self._memo = LfuCache(encode)

    @classmethod
    def of_library(cls, tokenizer_json: str) -> "PieceEncoder":
        """Create an encoder backed by the ``tokenizers`` library, without special tokens, truncation or padding."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(partial(_encode_pieces, tokenizer))

    def of_pieces(self, pieces: pa.Array) -> pa.ListArray:
        dict_encoded = pieces.dictionary_encode()
        return self._memo(dict_encoded.dictionary).take(dict_encoded.indices)

    def of_texts(self, texts: pa.Array) -> pa.ListArray:
        pieces = cut(texts)
        token_ids = self.of_pieces(pieces.values)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(pieces.offsets), token_ids.values
        )


def _encode_pieces(tokenizer: Tokenizer, pieces: list[str]) -> pa.ListArray:
    """Encode pieces to token ids. To reduce per-input overhead, plain words are concatenated and split afterwards."""
    token_ids, lengths = array("i"), []

    def encode_individually(inputs: Iterable[str]) -> None:
        for batch in batched(inputs, 32):
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                token_ids.fromlist(encoding.ids)
                lengths.append(len(encoding))

    is_plain = np.fromiter(map(bool, map(_PLAIN_WORD.fullmatch, pieces)), bool)
    for words in batched(compress(pieces, is_plain), 64):
        joined_encoding = tokenizer.encode("".join(words), add_special_tokens=False)
        if len(tokens_per_word := Counter(joined_encoding.word_ids)) == len(words):
            token_ids.fromlist(joined_encoding.ids)
            lengths.extend(tokens_per_word.values())
        else:
            encode_individually(words)
    encode_individually(compress(pieces, ~is_plain))
    plain_first = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), np.array(token_ids, np.int32)
    )
    return plain_first.take(np.argsort(np.argsort(~is_plain, kind="stable")))


def _flatten_steps(step: dict | None) -> list[dict]:
    if step is None:
        return []
    if step["type"] != "Sequence":
        return [step]
    return [
        leaf
        for child in step.get("normalizers") or step.get("pretokenizers") or []
        for leaf in _flatten_steps(child)
    ]


def _is_safe(step: dict) -> bool:
    match step:
        case {"type": "NFC" | "NFD" | "Lowercase"} | {
            "type": "ByteLevel",
            "add_prefix_space": False,
        }:
            return True
        case {"type": "Replace", "content": " "} | {
            "type": "Split",
            "behavior": "Removed",
        }:
            return step["pattern"].get("Regex") in _SAFE_PATTERNS
    return False
