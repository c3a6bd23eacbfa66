"""Filter rows by key membership without shuffling the non-matching rows.

A plain semi join shuffles the entire large side before Spark knows the size of the key set, so the set is staged and
counted first. A small set is broadcast. A larger set is summarized in a Bloom filter that every task applies during
the scan, which removes most non-matching rows before the exact join.
"""

from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from termsight.keys import has_key
from termsight.runtime import stage
from termsight.session import get_size_setting_bytes

# 16 bits per key gives a false positive rate of about 1 in 200. Past the 64 MB cap, more keys only raise that rate.
BITS_PER_KEY = 16
MAX_FILTER_WORDS = 1 << 23
MAX_RANGES = 32


class KeySet:
    """A set of keys taken from integer ``columns``. Null keys never match, and duplicate keys do not duplicate rows."""

    def __init__(self, rows: DataFrame, *columns: str):
        self.columns = list(columns)
        self._keys = stage(rows.select(*columns).filter(has_key(self.columns)))
        self._n_keys = self._keys.count()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set, with the key columns first."""
        estimated_bytes = self._n_keys * 8 * (len(self.columns) + 1)
        if estimated_bytes <= get_size_setting_bytes(
            rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
        ):
            return rows.join(broadcast(self._keys), self.columns, "left_semi")
        return rows.filter(self.may_hold).join(self._keys, self.columns, "left_semi")

    @cached_property
    def may_hold(self) -> Column:
        """A Bloom filter predicate that is true for every key in the set, with occasional false positives.

        All bits for a key are in one 64-bit word, so a probe is a single lookup and a plain aggregate builds the filter.
        """
        n_words = min(self._n_keys * BITS_PER_KEY // 64 + 1, MAX_FILTER_WORDS)
        n_bits = min(max(round(0.4 * 64 * n_words / max(self._n_keys, 1)), 1), 6)
        key_hash = xxhash64(*(col(name).cast("bigint") for name in self.columns))
        word_index = (shiftrightunsigned(key_hash, 36) % n_words).cast("int")
        bit_positions = [
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(n_bits)
        ]
        bits = [
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        ]
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

        nonzero_words = self._keys.groupBy(word_index).agg(bit_or(mask)).toArrow()
        words = np.zeros(n_words, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        # A scalar subquery sends the array to each executor once and keeps it out of the query plan text.
        filter_df = self._keys.sparkSession.createDataFrame(
            pa.table({"words": [words]})
        )
        return get(filter_df.scalar(), word_index).bitwiseAND(mask) == mask

    @cached_property
    def in_ranges(self) -> Column:
        """A range predicate covering the first key column. Unlike the set, it pushes down to a database or file index."""
        key_col = self.columns[0]
        min_key, max_key = self._keys.agg(F.min(key_col), F.max(key_col)).first()
        if min_key is None:
            return lit(False)
        bucket = expr(f"{key_col} div {(max_key - min_key) // MAX_RANGES**2 + 1}L")
        bounds = sorted(
            row[1:]
            for row in self._keys.groupBy(bucket)
            .agg(F.min(key_col), F.max(key_col))
            .collect()
        )
        indices_by_gap = sorted(
            range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
        )
        starts = sorted([0, *indices_by_gap[: MAX_RANGES - 1]])
        ranges = [
            (bounds[start][0], bounds[stop - 1][1])
            for start, stop in zip(starts, [*starts[1:], len(bounds)])
        ]
        return expr(
            " OR ".join(
                f"({key_col} >= {lower}L AND {key_col} <= {upper}L)"
                for lower, upper in ranges
            )
        )
