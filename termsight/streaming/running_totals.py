"""Streaming sums over groups of any size, maintained with signed deltas.

An ``IncrementalTable`` recomputes every group that a batch affects, which is too expensive when a group is a
campus-wide course or a whole day. Here a state table tracks each fine-grained key, such as an enrollment. For the keys
in a batch, the old contributions are retracted and the new ones are added. The deltas are appended to a changelog
that sums to the totals, so a batch only reads the state of its own keys.

Counts and integer-valued doubles sum exactly. Other doubles can differ from a single-pass sum by floating-point
rounding error.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from termsight.functions.numbers import total
from termsight.operators.joins import union_all
from termsight.operators.key_set import KeySet
from termsight.runtime import parallel_map
from termsight.sources.store import TableStore
from termsight.streaming.running_table import StreamedTable, Transform, append_segment

# Up to this many keys are looked up through the Parquet indexes. Larger batches use a filtered scan.
MAX_FILTER_KEYS = 1_000
ROWS_PER_PAGE = 500

_PARQUET_INDEX_OPTIONS = {
    "parquet.page.row.count.limit": ROWS_PER_PAGE,
    "parquet.bloom.filter.enabled#unit": True,
    "parquet.bloom.filter.adaptive.enabled": True,
}


@dataclass(frozen=True)
class StateTable:
    """Persistent state for each ``key``. Key columns may contain nulls.

    ``fold`` reduces rows to one per key, and must give the same result when reapplied to already reduced rows.
    ``contribution`` maps reduced rows to the grouping columns and the amounts that they add to each group.
    """

    table: str
    key: list[str]
    fold: Transform
    contribution: Transform

    def record(self, store: TableStore, batch: DataFrame, batch_id: int) -> None:
        """Append a batch as the latest state segment, unless it has already been written."""
        append_segment(
            store,
            self.table,
            self._as_state(batch),
            self._as_state,
            batch_id,
            _PARQUET_INDEX_OPTIONS,
        )

    def before_and_arrived(self, store: TableStore) -> tuple[DataFrame, DataFrame]:
        """Return the prior state of the keys in the latest segment, along with that segment's rows.

        Keys are matched by hash. Collisions are harmless: the extra key is unchanged, so its delta is zero.
        """
        *prior_segments, latest_segment = store.parts(self.table)
        batch_state = store.read(self.table, [latest_segment])
        key_hashes = (
            [
                f"{row.unit}L"
                for row in batch_state.select("unit").take(MAX_FILTER_KEYS + 1)
            ]
            if prior_segments
            else []
        )
        if not key_hashes:
            return batch_state.limit(0), batch_state
        state = store.read(self.table, prior_segments)
        if len(key_hashes) <= MAX_FILTER_KEYS:
            return state.filter(f"unit IN ({', '.join(key_hashes)})"), batch_state
        return KeySet(batch_state, "unit").keep(state), batch_state

    def deltas(self, store: TableStore, group_cols: list[str]) -> DataFrame:
        """Return the new contributions and the negated old contributions of the keys in the latest segment."""
        prior_state, batch_state = self.before_and_arrived(store)
        old, new = (
            self.contribution(self.fold(df))
            for df in (prior_state, prior_state.unionByName(batch_state))
        )
        return new.union(
            old.withColumns(
                {name: -col(name) for name in old.drop(*group_cols).columns}
            )
        )

    def _as_state(self, df: DataFrame) -> DataFrame:
        return (
            self.fold(df)
            .withColumn("unit", xxhash64(*self.key))
            .sortWithinPartitions("unit")
        )


@dataclass(frozen=True)
class RunningTotals(StreamedTable):
    """Per-``group`` sums of the contributions from the state tables in ``ledgers``.

    ``finish`` derives non-additive metrics, such as a mean.
    """

    name: str
    ledgers: Sequence[StateTable]
    group: list[str]
    finish: Transform = lambda totals: totals

    @property
    def checkpoint(self) -> str:
        return f"{self.change_table}_checkpoint"

    @property
    def change_table(self) -> str:
        return f"{self.name}_deltas"

    def read(self, store: TableStore) -> DataFrame:
        segments = store.parts(self.change_table)
        deltas = store.read(self.change_table, segments)
        return self.finish(self._summed(deltas) if len(segments) > 1 else deltas)

    def absorb(self, store: TableStore, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch. Deltas depend only on persisted state, so a replay after any failure reproduces them."""
        parallel_map(
            store.spark,
            lambda state_table: state_table.record(store, batch, batch_id),
            self.ledgers,
        )
        deltas = self._summed(
            union_all(
                state_table.deltas(store, self.group) for state_table in self.ledgers
            )
        )
        changes = deltas.filter(
            " OR ".join(f"{name} <> 0" for name in deltas.drop(*self.group).columns)
        )
        append_segment(store, self.change_table, changes, self._summed, batch_id)

    def _summed(self, deltas: DataFrame) -> DataFrame:
        return deltas.groupBy(self.group).agg(
            *(total(name).alias(name) for name in deltas.drop(*self.group).columns)
        )
