"""Read student records from the source database, or from a data folder containing its tables."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from termsight.operators.source_tables import combine_term_records
from termsight.runtime import parallel_map, stage
from termsight.sources.database import Database
from termsight.sources.schemas import DATABASE_SCHEMAS, RECORD_TYPES
from termsight.sources.tables import read_table


class RecordsSource:
    """Reader for a JDBC URL or data folder. ``table_mapping`` maps logical table names to database tables or views."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        table_mapping: Mapping[str, str] | None = None,
        jdbc_options: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        self._spark = spark
        self._source = source
        self._own_names = table_mapping or {}
        is_database = str(source).startswith("jdbc:")
        self._database = (
            Database(source, jdbc_options or {}, max_connections)
            if is_database
            else None
        )

    def open(self, *tables: str) -> dict[str, DataFrame]:
        """Open the tables, validating all schemas before fetching any rows. Filters are pushed down to the source."""
        return dict(zip(tables, self.for_each(self._open, tables)))

    def for_each[Item, Result](
        self, action: Callable[[Item], Result], items: Iterable[Item]
    ) -> list[Result]:
        """Apply a read action to each item in parallel, or sequentially to respect a database's connection limit."""
        return (
            list(map(action, items))
            if self._database
            else parallel_map(self._spark, action, items)
        )

    def snapshot(self, df: DataFrame) -> DataFrame:
        """Return a DataFrame that is safe to read repeatedly. Database rows are fetched once and staged."""
        return stage(df) if self._database else df

    def own_count(self, table: str) -> int:
        """Return a table's row count as reported by the source."""
        if self._database is None:
            return self._open(table).count()
        source_tables = RECORD_TYPES if table == "term_records" else [table]
        return sum(
            self._database.count(self._spark, self._own_names.get(name, name))
            for name in source_tables
        )

    def _open(self, table: str) -> DataFrame:
        if self._database is None:
            return read_table(self._spark, self._source, table)
        if table == "term_records":
            combined_df = combine_term_records(
                {record_type: self._open(record_type) for record_type in RECORD_TYPES}
            )
            return combined_df.coalesce(self._database.max_connections)
        return self._database.read(
            self._spark, self._own_names.get(table, table), DATABASE_SCHEMAS[table]
        )
