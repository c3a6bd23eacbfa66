"""A materialized summary that is updated on every micro-batch, at a cost that scales with the batch size.

A regrade can arrive weeks late and must still count, so no watermark could ever evict a key from a state store.
The state and the summary's changelog are therefore Parquet tables. Each batch appends its reduced rows to the state,
and new summary rows for the affected groups to the changelog. Readers take the latest version of each group.

The state is sorted by a hash of the group key, so a small batch can skip nearly all of it. Compaction is size-tiered:
only segments of similar size are merged, so a row is rewritten a logarithmic number of times.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod, rank

from termsight.operators.joins import lookup_join, union_all
from termsight.runtime import stage
from termsight.sources.store import TableStore

Transform = Callable[[DataFrame], DataFrame]

# Compaction starts when a table has this many segments.
MAX_PIECES = 8
N_BUCKETS = 1 << 30
# Pushing a filter down to the scan is not worthwhile when a batch affects more buckets than this.
MAX_BUCKETS_LISTED = 1_000


def append_segment(
    store: TableStore,
    table: str,
    rows: DataFrame,
    compact: Transform = lambda rows: rows,
    batch_id: int | None = None,
    file_options: Mapping[str, object] | None = None,
) -> None:
    """Append rows as a new segment, compacting first if needed. A ``batch_id`` makes this idempotent on replay."""
    snapshot = store.current(table)
    tag = None if batch_id is None else f"batch-{batch_id}"
    if snapshot and tag and snapshot.tag == tag:
        return
    if snapshot and len(snapshot.parts) >= MAX_PIECES:
        segments = _select_segments_to_compact(store.piece_sizes(table))
        if len(segments) > 1:
            store.append(
                table,
                compact(store.read(table, segments)),
                segments,
                snapshot.tag,
                file_options,
            )
    store.append(table, rows, tag=tag, file_options=file_options)
    store.discard_own_superseded(table, keep=3)


def _select_segments_to_compact(sizes: dict[str, int]) -> list[str]:
    """Select segments newest first, stopping before one that is over twice the combined size of those selected."""
    selected, total_size = [], 0
    for segment, size in reversed(sizes.items()):
        if selected and size > 2 * total_size:
            break
        selected.append(segment)
        total_size += size
    return selected


class StreamedTable(ABC):
    """A materialized summary that is updated from a stream, one micro-batch at a time."""

    @property
    @abstractmethod
    def checkpoint(self) -> str:
        """The name of the checkpoint directory where Spark tracks the stream's progress."""

    @abstractmethod
    def read(self, store: TableStore) -> DataFrame:
        """Return the summary as of the last completed batch."""

    @abstractmethod
    def absorb(self, store: TableStore, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently."""

    @property
    @abstractmethod
    def change_table(self) -> str:
        """The name of the changelog table that each batch appends to."""

    def follow(
        self,
        store: TableStore,
        stream: DataFrame,
        trigger_interval: str | None = None,
        prepare: Callable[[DataFrame, int], DataFrame] = lambda batch, batch_id: batch,
    ) -> DataFrame:
        """Process the data that has arrived since the last run and return the summary.

        With a ``trigger_interval``, such as ``"5 minutes"``, keep polling until the query is stopped.
        ``prepare`` is applied to each batch first, for operations that a streaming plan does not support.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.absorb(store, prepare(batch, batch_id), batch_id)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.option(
            "checkpointLocation", f"{store.root}/{self.checkpoint}"
        )
        query = writer.foreachBatch(process_batch).trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if store.current(self.change_table) is None:
            # No files have arrived yet. Process an empty batch so that readers get the table's schema.
            process_batch(store.spark.createDataFrame([], stream.schema), batch_id=-1)
        return self.read(store)


@dataclass(frozen=True)
class IncrementalTable(StreamedTable):
    """A summary maintained by recomputing the groups that each micro-batch affects.

    ``fold`` reduces input rows to state rows with the same schema. Reducing partial results must equal
    reducing all rows at once, which makes the result independent of batch boundaries.
    ``summarize`` turns state rows into summary rows, independently for each ``group``.
    """

    name: str
    fold: Transform
    summarize: Transform
    group: list[str]

    @property
    def checkpoint(self) -> str:
        return f"{self.name}_checkpoint"

    @property
    def state_table(self) -> str:
        return f"{self.name}_state"

    @property
    def change_table(self) -> str:
        return f"{self.name}_changes"

    def read(self, store: TableStore) -> DataFrame:
        segments = store.parts(self.change_table)
        changes = store.read(self.change_table, segments)
        # A single segment has only one version of each group, so it needs no deduplication.
        current = self._latest(changes) if len(segments) > 1 else changes
        return current.filter("NOT withdrawn").drop("version", "withdrawn")

    def absorb(self, store: TableStore, batch: DataFrame, batch_id: int) -> None:
        append_segment(
            store, self.state_table, self._as_state(batch), self._as_state, batch_id
        )
        state = store.read(self.state_table)
        if store.current(self.change_table) is None:
            self._log(store, self.summarize(state.drop("bucket")))
            return

        batch_state = store.read(self.state_table, store.parts(self.state_table)[-1:])
        buckets = [
            str(row.bucket)
            for row in batch_state.select("bucket")
            .distinct()
            .take(MAX_BUCKETS_LISTED + 1)
        ]
        if not buckets:
            return
        if len(buckets) <= MAX_BUCKETS_LISTED:
            state = state.filter(f"bucket IN ({', '.join(buckets)})")
        groups = batch_state.select(self.group).distinct()
        affected_state = lookup_join(
            state.drop("bucket"), groups, self.group, "left_semi"
        )
        self._log(store, stage(self.summarize(self.fold(affected_state))), groups)

    def reconcile(self, store: TableStore) -> None:
        """Recompute the summary from state and update stale groups, for example after a lookup table changes."""
        if store.current(self.change_table) is None:
            return
        stored = self.read(store)
        expected = stage(
            self.summarize(self.fold(store.read(self.state_table).drop("bucket")))
        )
        groups = stage(
            stored.exceptAll(expected)
            .union(expected.exceptAll(stored))
            .select(self.group)
            .distinct()
        )
        if not groups.isEmpty():
            self._log(
                store,
                lookup_join(expected, groups, self.group, "left_semi").select(
                    expected.columns
                ),
                groups,
            )

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.group), lit(N_BUCKETS))

    def _as_state(self, rows: DataFrame) -> DataFrame:
        return (
            self.fold(rows.drop("bucket"))
            .withColumn("bucket", self._bucket())
            .sortWithinPartitions("bucket")
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(self.group).orderBy(desc("version"))
        )
        return changes.withColumn("age", version_rank).filter("age = 1").drop("age")

    def _log(
        self, store: TableStore, rows: DataFrame, groups: DataFrame | None = None
    ) -> None:
        """Append ``rows`` to the changelog as a new version, with tombstones for any ``groups`` that have no rows."""
        previous = store.current(self.change_table)
        changes = rows.withColumn("withdrawn", lit(False))
        if groups is not None:
            deleted_groups = groups.join(
                rows.select(self.group), self.group, "left_anti"
            )
            changes = union_all(
                [changes, deleted_groups.withColumn("withdrawn", lit(True))]
            )
        version = lit(previous.number + 1 if previous else 1)
        append_segment(
            store,
            self.change_table,
            changes.withColumn("version", version),
            self._latest,
        )
