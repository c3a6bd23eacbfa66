"""Export a table for modelling as CSV files, along with lists of its categorical and numeric columns."""

from itertools import repeat

from pyspark.sql import DataFrame

from termsight.functions.numbers import INFINITY
from termsight.runtime import create_small_dataframe, stage
from termsight.sources.csv_files import read_back_csv, write_csv
from termsight.sources.store import TableStore, VerificationError

# Order-independent aggregates that detect missing, duplicated or modified rows.
_CHECKSUM_EXPRS = ["count(*)", "sum(cast(xxhash64(*) AS decimal(28, 0)))"]


def variable_types(df: DataFrame) -> dict[str, str]:
    """Classify string columns as categorical and all others, including ids and the label, as numeric."""
    return {
        name: "categorical" if data_type == "string" else "numeric"
        for name, data_type in df.dtypes
    }


def export_csv(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Write ``data/``, ``categorical.txt`` and ``numeric.txt``, and return per-column counts for the exported data.

    The new export replaces the previous one only after it has been read back and verified against ``df``.
    """
    df = stage(df)
    var_types = variable_types(df)
    with store.new_folder(name) as folder:
        write_csv(df, f"{folder}/data")
        for var_type in ("categorical", "numeric"):
            listing = "".join(
                f"{column}\n" for column in var_types if var_types[column] == var_type
            )
            store.files.create_text(f"{folder}/{var_type}.txt", listing)
        written_df = read_back_csv(store.spark, f"{folder}/data", df.schema)
        n_rows, checksum, null_counts, infinite_counts = written_df.selectExpr(
            *_CHECKSUM_EXPRS, *_null_and_infinite_counts(df)
        ).first()
        if (n_rows, checksum) != df.selectExpr(*_CHECKSUM_EXPRS).first():
            raise VerificationError(f"the export in {folder} differs from its source")
    report = list(
        zip(var_types, var_types.values(), repeat(n_rows), null_counts, infinite_counts)
    )
    schema = "column_name string, var_type string, n_rows bigint, n_null bigint, n_infinite bigint"
    return create_small_dataframe(store.spark, report, schema)


def _null_and_infinite_counts(df: DataFrame) -> list[str]:
    """Build two SQL array expressions: the null count and the infinite value count of each column."""
    null_exprs = [f"count(*) - count({name})" for name in df.columns]
    infinite_exprs = [
        (
            f"count(*) FILTER (WHERE abs({name}) = {INFINITY})"
            if data_type == "double"
            else "0L"
        )
        for name, data_type in df.dtypes
    ]
    return [f"array({', '.join(exprs)})" for exprs in (null_exprs, infinite_exprs)]
