"""Column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, regexp_count

# Word delimiters: space and the control characters from tab to carriage return.
WHITESPACE = r"\x20\x09-\x0D"


def text_or_empty(name: str = "text") -> Column:
    """Return the column as valid UTF-8 text, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(f"[^{WHITESPACE}]+")).cast("bigint")


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, computing the struct once."""
    temp_col = unused_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: struct_df[temp_col][name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
