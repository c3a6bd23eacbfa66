"""Maintain exact token counts incrementally, without re-encoding entire documents after an edit.

``index_tokens`` splits each text into segments of whole pre-tokens and stores their counts in a segment tree
column that can be saved with the corpus. ``apply_edits`` uses the tree to find the segments affected by an edit,
re-encodes only those, and updates their ancestors' sums. Its output can be edited again.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from termsight.llm.columns import text_or_empty, unused_column_name, with_struct_fields
from termsight.llm.pieces import PieceEncoder, cut, read_tokenizer
from termsight.llm.segment_tree import SegmentTree
from termsight.llm.tasks import (
    CACHE_SLICE_BYTES,
    WorkerLocal,
    map_slices,
    lengths_to_offsets,
    to_string_list,
    make_struct_array,
)
from termsight.operators.joins import lookup_join

PIECES_PER_SEGMENT = 32

_INDEX_FIELDS = "n_tokens bigint, token_tree array<int>"


def index_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens`` for the full text and the ``token_tree`` index that ``apply_edits`` uses to update it.

    Null or empty text has 0 tokens. Rows are counted independently, so duplicate rows get equal counts and empty
    input produces empty output. Existing columns with either name are overwritten.
    """
    encoder = WorkerLocal(
        docs.sparkSession, PieceEncoder.of_library, read_tokenizer(tokenizer_path)
    )

    def build_index(texts: pa.Array) -> pa.StructArray:
        return make_struct_array(
            **_serialize_trees(
                [SegmentTree.over(leaves) for leaves in _segments(texts, encoder.get())]
            )
        )

    return with_struct_fields(
        docs, map_slices(text_or_empty(), build_index, _INDEX_FIELDS, CACHE_SLICE_BYTES)
    )


def apply_edits(
    indexed_df: DataFrame, edits: DataFrame, tokenizer_path: str
) -> DataFrame:
    """Edit ``text``, update ``n_tokens`` and ``token_tree``, and add or overwrite ``n_edits`` and ``n_chars_encoded``.

    Each row of ``edits`` replaces the code points in [``start``, ``end``) with ``replacement`` in every row with the
    same ``doc_id``. Offsets are zero-based and refer to the input text, so the order of the edits does not matter:

    * Edits are deduplicated. Edits with the same ``start`` are applied in order of ``end``, then ``replacement``.
    * An edit that overlaps an earlier one starts where that one ends. Out-of-range offsets are clamped to the text.
    * A null ``end`` inserts and a null ``replacement`` deletes. Edits with a null ``start`` or no matching document
      are ignored.

    Documents without edits pass through unchanged, except that null text becomes an empty string, and their texts
    and trees are not sent to Python. Rows with a null tree are indexed first. All distinct edits for a document are
    collected into a single row with its text.
    """
    encoder = WorkerLocal(
        indexed_df.sparkSession, PieceEncoder.of_library, read_tokenizer(tokenizer_path)
    )
    patch_col = unused_column_name(indexed_df, "_patch")
    revision_col = unused_column_name(indexed_df, "_revision")
    edit = struct(
        col("start").cast("bigint").alias("start"),
        coalesce("end", "start").cast("bigint").alias("end"),
        text_or_empty("replacement").alias("replacement"),
    )
    patches_df = (
        edits.filter(isnotnull("start"))
        .groupBy("doc_id")
        .agg(sort_array(collect_set(edit)).alias(patch_col))
    )
    text = text_or_empty().alias("text")
    zero = lit(0).cast("bigint")
    is_outdated = isnotnull(patch_col) | isnull("token_tree") | isnull("n_tokens")
    rows = when(is_outdated, struct(text, "token_tree", col(patch_col).alias("edits")))
    schema = f"text string, {_INDEX_FIELDS}, n_edits bigint, n_chars_encoded bigint"
    edited = map_slices(
        rows,
        lambda batch: _edit_nullable_rows(batch, encoder.get()),
        schema,
        CACHE_SLICE_BYTES,
    )
    unchanged = struct(
        text,
        "n_tokens",
        "token_tree",
        zero.alias("n_edits"),
        zero.alias("n_chars_encoded"),
    )
    revised_df = lookup_join(indexed_df, patches_df, ["doc_id"], "left").withColumn(
        revision_col, edited
    )
    return with_struct_fields(revised_df, coalesce(revision_col, unchanged)).drop(
        patch_col, revision_col
    )


@dataclass
class _EditRegion:
    """Leaves ``first`` to ``last``, whose original text from ``start`` to ``end`` is replaced by ``parts``."""

    first: int
    last: int
    start: int
    end: int
    parts: list[str]


def _find_affected_regions(
    text: str, tree: SegmentTree, edits: Iterable[dict]
) -> list[_EditRegion]:
    """Find the segments covering each edit plus one character on either side, so the outer boundaries stay valid."""
    regions, cursor = [], 0
    for edit in edits:
        start = min(max(edit["start"], cursor), len(text))
        end = min(max(edit["end"], start), len(text))
        first, region_start, _ = tree.leaf_at(start - 1)
        if not regions or first > regions[-1].last:
            if regions:
                regions[-1].parts.append(text[cursor : regions[-1].end])
            regions.append(_EditRegion(first, first, region_start, region_start, []))
            cursor = region_start
        regions[-1].last, _, regions[-1].end = tree.leaf_at(end)
        regions[-1].parts += text[cursor:start], edit["replacement"]
        cursor = end
    if regions:
        regions[-1].parts.append(text[cursor : regions[-1].end])
    return regions


def _edit_nullable_rows(rows: pa.StructArray, encoder: PieceEncoder) -> pa.StructArray:
    is_valid = rows.is_valid().to_numpy(zero_copy_only=False)
    return _edit_rows(rows.drop_null(), encoder).take(
        pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
    )


def _edit_rows(rows: pa.StructArray, encoder: PieceEncoder) -> pa.StructArray:
    texts = to_string_list(rows.field("text"))
    unindexed_segments = iter(
        _segments(
            rows.field("text").filter(rows.field("token_tree").is_null()), encoder
        )
    )
    trees = [
        (
            SegmentTree(np.array(tree.values).reshape(-1, 2))
            if tree.is_valid
            else SegmentTree.over(next(unindexed_segments))
        )
        for tree in rows.field("token_tree")
    ]
    patches = [edits or [] for edits in rows.field("edits").to_pylist()]
    affected_regions = list(map(_find_affected_regions, texts, trees, patches))
    new_texts = [
        "".join(region.parts)
        for regions in affected_regions
        for region in reversed(regions)
    ]
    replacements = zip(new_texts, _segments(pa.array(new_texts, pa.string()), encoder))

    n_chars_encoded = np.zeros(len(texts), np.int64)
    for row, regions in enumerate(affected_regions):
        # Apply in reverse order so that growing the tree does not shift leaves that have yet to be replaced.
        parts, prefix_end = [], len(texts[row])
        for region, (new_text, leaves) in zip(reversed(regions), replacements):
            trees[row].replace(region.first, region.last, leaves)
            n_chars_encoded[row] += len(new_text)
            parts += texts[row][region.end : prefix_end], new_text
            prefix_end = region.start
        texts[row] = texts[row][:prefix_end] + "".join(reversed(parts))
    return make_struct_array(
        text=pa.array(texts, pa.string()),
        **_serialize_trees(trees),
        n_edits=np.array([len(edits) for edits in patches], np.int64),
        n_chars_encoded=n_chars_encoded,
    )


def _segments(texts: pa.Array, encoder: PieceEncoder) -> list[np.ndarray]:
    """Return per-segment character and token counts for each text. The last segment includes any remaining pieces."""
    pieces = cut(texts)
    char_offsets = lengths_to_offsets(pc.utf8_length(pieces.values).to_numpy())
    prefix_sums = np.column_stack(
        [char_offsets, encoder.of_pieces(pieces.values).offsets.to_numpy()]
    )
    piece_offsets = pieces.offsets.to_pylist()
    segments = []
    for start, end in zip(piece_offsets, piece_offsets[1:]):
        split_points = range(
            start + PIECES_PER_SEGMENT, end - PIECES_PER_SEGMENT + 1, PIECES_PER_SEGMENT
        )
        boundaries = prefix_sums[[start, *split_points, end]]
        segments.append(boundaries[1:] - boundaries[:-1])
    return segments


def _serialize_trees(trees: list[SegmentTree]) -> dict[str, pa.Array]:
    offsets = lengths_to_offsets([tree.sums.size for tree in trees]).astype(np.int32)
    sums = np.concatenate(
        [np.zeros(0, np.int32), *(tree.sums.ravel() for tree in trees)]
    )
    return {
        "n_tokens": pa.array([tree.n_tokens for tree in trees], pa.int64()),
        "token_tree": pa.ListArray.from_arrays(offsets, sums),
    }
