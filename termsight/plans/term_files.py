"""Read a new term's files from the object store or the ``feed_files`` table."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from termsight.operators import feed_files
from termsight.runtime import stage_as_parquet
from termsight.sources.object_store import list_files, filter_matching_files
from termsight.sources.tables import read_table


class TermFiles:
    """Feed files read from ``landing_dir`` if set, or from the ``feed_files`` table in ``data_dir`` otherwise."""

    def __init__(
        self, spark: SparkSession, data_dir: str, landing_dir: str | None = None
    ):
        if landing_dir:
            files = filter_matching_files(
                list_files(spark, landing_dir), feed_files.NEW_TERM_PATH_PATTERN
            )
        else:
            raw_files = read_table(spark, data_dir, "feed_files")
            files = raw_files.selectExpr(
                "*", "bigint(octet_length(file_text)) AS n_bytes"
            )
        self.found = feed_files.find_feed_files(files)

    def manifest(self) -> DataFrame:
        return self.found.select("file_path", "feed", "modified_at", "n_bytes")

    def lines(self) -> DataFrame:
        return feed_files.read_lines(self.found)

    @cached_property
    def staged_lines(self) -> DataFrame:
        """Lines parsed once and staged as Parquet, partitioned by feed and rejection reason for partition pruning."""
        return stage_as_parquet(self.lines(), "feed", "reason")
