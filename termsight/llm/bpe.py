"""Byte-level BPE encoding by backtracking, and decoding through an offset table.

Token ids and decoded text match the ``tokenizers`` library. Only its pre-tokenizer is used, to keep character
classification consistent; ``BacktrackingEncoder`` resolves the merges. Neither encoding nor decoding shuffles.
"""

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from tokenizers.pre_tokenizers import ByteLevel

from termsight.llm.backtracking import BacktrackingEncoder
from termsight.llm.columns import text_or_empty, with_struct_fields
from termsight.llm.pieces import PieceEncoder, read_tokenizer
from termsight.llm.tasks import (
    CACHE_SLICE_BYTES,
    WorkerLocal,
    map_slices,
    lengths_to_offsets,
    make_struct_array,
)

# In a byte-level vocabulary, printable Latin-1 bytes map to themselves and the rest map to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
_BYTE_OF_SYMBOL = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text. Null or empty text yields an empty array.

    Special tokens are not added, but any that appear literally in the text map to their ids. Rows are encoded
    independently, so duplicates get the same ids and empty input returns no rows. An existing ``ids`` column is replaced.
    """
    encoder = WorkerLocal(
        docs.sparkSession,
        backtracking_encoder,
        read_byte_level_tokenizer(tokenizer_path),
    )
    ids = map_slices(
        text_or_empty(),
        lambda texts: encoder.get().of_texts(texts),
        "array<int>",
        CACHE_SLICE_BYTES,
    )
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids``, including special tokens, into a ``decoded`` column, replacing any existing one.

    Null and unknown ids are skipped, and a null array decodes to an empty string. Invalid UTF-8 becomes U+FFFD.
    """
    decoder = WorkerLocal(
        df.sparkSession, OffsetTable, read_byte_level_tokenizer(tokenizer_path)
    )
    ids = coalesce("ids", array().cast("array<int>"))
    return df.withColumn(
        "decoded",
        map_slices(ids, lambda id_lists: decoder.get().decode(id_lists), "string"),
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and then decode using one Python worker per task. Chaining ``encode`` and ``decode`` would use two."""
    source = read_byte_level_tokenizer(tokenizer_path)
    encoder, decoder = (
        WorkerLocal(docs.sparkSession, factory, source)
        for factory in (backtracking_encoder, OffsetTable)
    )

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = encoder.get().of_texts(texts)
        return make_struct_array(ids=ids, decoded=decoder.get().decode(ids))

    schema = "ids array<int>, decoded string"
    return with_struct_fields(
        docs, map_slices(text_or_empty(), encode_and_decode, schema, CACHE_SLICE_BYTES)
    )


class OffsetTable:
    """Lookup table from token id to bytes, stored as an Arrow binary array (concatenated bytes plus offsets)."""

    def __init__(self, source: str):
        self._table = pa.array([*token_bytes(source), b""], pa.binary())
        self._nothing = len(self._table) - 1

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        indices = np.where((ids >= 0) & (ids < self._nothing), ids, self._nothing)
        _, offsets, data = self._table.take(indices).buffers()
        row_offsets = np.frombuffer(offsets, np.int32)[
            lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ].tolist()
        texts = [
            str(data[start:end], errors="replace")
            for start, end in zip(row_offsets, row_offsets[1:])
        ]
        return pa.array(texts, pa.string())


def token_bytes(source: str) -> list[bytes]:
    """Return the bytes of each token in a byte-level tokenizer, indexed by id. Unused ids map to empty bytes."""
    config = json.loads(source)
    bytes_by_id = {
        id_: bytes(map(_BYTE_OF_SYMBOL.get, token))
        for token, id_ in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 1)]


def read_byte_level_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON and validate that it is plain byte-level BPE."""
    source = read_tokenizer(path)
    config = json.loads(source)
    model = config["model"]
    unsupported_options = [
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    is_plain = (
        model["type"] == "BPE"
        and not config["normalizer"]
        and not any(map(model.get, unsupported_options))
    )
    if not (
        is_plain
        and config["pre_tokenizer"]["type"] == "ByteLevel"
        and {*_BYTE_OF_SYMBOL} <= {*model["vocab"]}
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return source


def backtracking_encoder(source: str) -> PieceEncoder:
    config = json.loads(source)
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    encode_word = BacktrackingEncoder(config["model"]["vocab"], merges).encode
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    split_on_special = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))})"
    ).split

    def encode_piece(piece: str) -> list[int]:
        ids = []
        for part in split_on_special(piece) if special_tokens else [piece]:
            if part in special_tokens:
                ids.append(special_tokens[part])
            else:
                for word, _ in pre_tokenize(part):
                    ids += encode_word(word)
        return ids

    return PieceEncoder(
        lambda pieces: pa.array(
            map(encode_piece, pieces), pa.list_(pa.int32()), size=len(pieces)
        )
    )
