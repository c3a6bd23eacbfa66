"""Incrementally sync a stored copy of a table by rewriting only the key ranges that have changed.

The copy is range-partitioned on one key, using quantiles from the initial load as boundaries. Source and target are
compared by a checksum per range: the row count and the sum of row hashes. The sum is order-independent and sensitive
to duplicates, so each side needs one scan and no row-level shuffle. The probability of missing a change is 2 ** -64.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, xxhash64
from pyspark.sql.types import StructType

from termsight.operators.ordering import range_index
from termsight.sources.schemas import quoted
from termsight.sources.store import TableStore, VerificationError

RANGE_COLUMN = "key_range"
ROWS_PER_RANGE = 5_000_000
MIN_RANGES, MAX_RANGES = 8, 4_096
# Growth beyond this factor since the range boundaries were computed triggers repartitioning and a full rewrite.
MAX_GROWTH = 4


class TableMirror:
    """A synced copy of one table in a store. ``key`` is an integer column that may contain duplicates and nulls."""

    def __init__(
        self, store: TableStore, table: str, key: str, sort_by: Sequence[str] = ()
    ):
        self._store = store
        self._table = table
        self._key = key
        self._sort_by = sort_by

    def exists(self) -> bool:
        return self._store.current(self._table) is not None

    def read(self) -> DataFrame:
        return self._store.read(self._table).drop(RANGE_COLUMN)

    def sync(self, source_df: DataFrame, expected_rows: int | None = None) -> list[int]:
        """Sync the copy to match ``source_df``, which is scanned several times, and return the changed range ids.

        Written data is read back and verified by checksum, then all ranges are committed atomically. An interruption
        or checksum mismatch leaves the previous version intact, and a rerun starts from that version.
        """
        n_rows = source_df.count()
        if expected_rows not in (None, n_rows):
            raise VerificationError(
                f"{self._table}: read {n_rows} rows, expected {expected_rows}"
            )
        reusable_layout = self._usable_layout(source_df, n_rows)
        layout = reusable_layout or {
            "key": self._key,
            "n_rows": n_rows,
            "bounds": self._quantiles(source_df, n_rows),
        }
        ranged_df = source_df.withColumn(
            RANGE_COLUMN, range_index(col(self._key), layout["bounds"])
        )
        source_checksums = compute_range_checksums(ranged_df)
        target_checksums = (
            compute_range_checksums(self._store.read(self._table))
            if reusable_layout
            else {}
        )
        changed_ranges = sorted(
            range_id
            for range_id in source_checksums | target_checksums
            if source_checksums.get(range_id) != target_checksums.get(range_id)
        )
        is_changed = expr(
            f"{RANGE_COLUMN} IN ({', '.join(map(str, changed_ranges or [-1]))})"
        )

        def verify_checksums(written_df: DataFrame) -> None:
            written_checksums = compute_range_checksums(written_df.filter(is_changed))
            if mismatched := [
                range_id
                for range_id in changed_ranges
                if written_checksums.get(range_id) != source_checksums.get(range_id)
            ]:
                raise VerificationError(
                    f"{self._table}: the written key ranges {mismatched} differ from the source"
                )

        changed_df = (
            ranged_df.filter(is_changed)
            .hint("rebalance", RANGE_COLUMN)
            .sortWithinPartitions(RANGE_COLUMN, *self._sort_by, self._key)
        )
        if not reusable_layout:
            self._store.publish(
                self._table,
                changed_df,
                [RANGE_COLUMN],
                layout=layout,
                verify=verify_checksums,
            )
        elif changed_ranges:
            self._store.replace_partitions(
                self._table,
                changed_df,
                RANGE_COLUMN,
                also=changed_ranges,
                verify=verify_checksums,
            )
        return changed_ranges

    def _usable_layout(self, source_df: DataFrame, n_rows: int) -> dict | None:
        layout = self._store.current(self._table).layout if self.exists() else {}
        is_compatible = (
            layout.get("key") == self._key and n_rows <= MAX_GROWTH * layout["n_rows"]
        )
        return (
            layout if is_compatible and self.read().dtypes == source_df.dtypes else None
        )

    def _quantiles(self, source_df: DataFrame, n_rows: int) -> list[int]:
        n_ranges = min(max(n_rows // ROWS_PER_RANGE, MIN_RANGES), MAX_RANGES)
        fractions = ", ".join(f"{i / n_ranges}D" for i in range(1, n_ranges))
        bounds = source_df.selectExpr(
            f"percentile_approx({self._key}, array({fractions}), {20 * n_ranges})"
        ).first()[0]
        return sorted(set(bounds or []))


def compute_range_checksums(ranged_df: DataFrame) -> dict[int, tuple]:
    """Return the row count and the sum of row hashes for each ``RANGE_COLUMN`` value."""
    row_hash = xxhash64(*_hash_inputs(ranged_df.drop(RANGE_COLUMN).schema))
    checksums_df = ranged_df.groupBy(RANGE_COLUMN).agg(
        count("*"), F.sum(row_hash.cast("decimal(28)"))
    )
    return {range_id: tuple(checksum) for range_id, *checksum in checksums_df.collect()}


def _hash_inputs(schema: StructType, prefix: str = "") -> Iterator[Column]:
    """Yield each field's null flag and value. The hash skips nulls, so it would miss a value shifted by a column."""
    for field in schema:
        name = prefix + quoted(field.name)
        yield isnull(name)
        if isinstance(field.dataType, StructType):
            yield from _hash_inputs(field.dataType, f"{name}.")
        else:
            yield col(name)
