"""Build one typed table per feed, inferring the schema from its files. Only the keys are known in advance."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    replace,
    transform,
    trim,
    when,
)

from termsight.functions.csv_lines import header_index
from termsight.functions.inferred_types import (
    as_inferred,
    inferred_type,
    null_if_missing,
)
from termsight.keys import ENROLLMENT_KEY
from termsight.operators.feed_files import LINEAGE_COLUMNS, rejected_lines, split_lines
from termsight.operators.joins import broadcast_if_small
from termsight.runtime import run_concurrently, stage, stage_as_parquet
from termsight.sources.schemas import resolve_case_collisions


@dataclass(frozen=True)
class InferredColumn:
    """An inferred column. Its ``stored`` name differs from the header ``name`` only on a case-insensitive collision."""

    name: str
    stored: str
    data_type: str
    n_files: int


class InferredFeeds:
    """Feed files parsed once into fields, with schemas inferred from their loaded lines.

    A feed's columns are the non-empty names in its file headers, ordered by earliest position. If a header has
    duplicate names, the first is used. Only one row per column is collected to the driver.
    """

    def __init__(self, feed_files: DataFrame):
        header = col("header")
        valid_names = transform(
            header,
            lambda name, i: when(
                (name != "") & (header_index(header, name) == i), name
            ),
        )
        lines = split_lines(feed_files, names=valid_names).select(
            *LINEAGE_COLUMNS, "names", "fields", "reason", "text"
        )
        self._lines = stage_as_parquet(lines, "feed")
        self._loaded = self._lines.filter("reason IS NULL")

        cells = self._loaded.select("feed", inline(arrays_zip("names", "fields")))
        types = cells.groupBy("feed", "names").agg(
            inferred_type(_clean_field(col("fields")))
        )
        headers = self._loaded.select("feed", "file_path", "names").distinct()
        self._headers, types = run_concurrently(
            feed_files.sparkSession, lambda: stage(headers), types.collect
        )
        self._types = {(feed, name): data_type for feed, name, data_type in types}

    def rejected(self) -> DataFrame:
        return rejected_lines(self._lines)

    def columns(self, feed: str) -> list[InferredColumn]:
        positions = self._headers.filter(col("feed") == feed).select(
            posexplode("names").alias("position", "name")
        )
        stats = (
            positions.dropna()
            .groupBy("name")
            .agg(F.min("position").alias("first"), count("*").alias("n_files"))
        )
        n_files = {
            row.name: row.n_files
            for row in sorted(stats.collect(), key=lambda row: (row.first, row.name))
        }
        stored_names = resolve_case_collisions(n_files)
        return [
            InferredColumn(name, stored_names[name], self._types[feed, name], n)
            for name, n in n_files.items()
        ]

    def table(self, feed: str, columns: list[InferredColumn]) -> DataFrame:
        """Project a feed's loaded lines onto ``columns``, with null where a file lacks a column.

        A feed with no loaded lines has only the key columns.
        """
        lines, headers = (
            df.filter(col("feed") == feed) for df in (self._loaded, self._headers)
        )
        if not columns:
            return lines.select(
                *(lit(None).cast("bigint").alias(name) for name in ENROLLMENT_KEY)
            )
        positions = transform(
            lit([column.name for column in columns]),
            lambda name: header_index("names", name),
        )
        file_layouts = headers.select("file_path", positions.alias("positions"))
        n_cells = max(column.n_files for column in columns) * len(columns)
        typed_columns = [
            as_inferred(
                _clean_field(get("fields", col("positions")[i])), column.data_type
            ).alias(column.stored)
            for i, column in enumerate(columns)
        ]
        return lines.join(
            broadcast_if_small(file_layouts, n_cells), "file_path"
        ).select(typed_columns)


def _clean_field(field: Column) -> Column:
    return null_if_missing(trim(replace(field, lit('""'), lit('"'))))
