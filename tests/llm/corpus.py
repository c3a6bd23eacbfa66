"""Small test corpora. All texts, including the edge cases, are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from termsight.llm import sql
from termsight.runtime import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "it's we'll I'M don't 'tis 3.14, 2,000.5 a.b,c ...",
    "naïve café ΟΔΟΣ, İstanbul ß 漢字かな。 😀👍🏽 ́lone\x00nul",
    "wide    spaces　\n\u0085  \tend\x1c \x1f ",
    "a <|endoftext|> b<|endoftext|><|endoftext|>  <|startoftext|>. <|endof",
    "lines\n\n\nand\r\nbreaks \n lines\nlines\n",
    "a" * 3_000 + " " * 300 + "-" * 1_001,
]

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3])))
        for _ in range(n_words)
    ]
    return " ".join(
        f"{' '.join(words[start : start + 9]).capitalize()}."
        for start in range(0, n_words, 9)
    )


LONG_TEXT = generate_text(900_000, seed=0)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples. The source defaults to ``web``."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    return create_small_dataframe(
        spark, rows_with_source, "doc_id bigint, text string, source string"
    ).repartition(partitions)


def add_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names and with the names that operators use internally."""
    return docs.withColumns(
        {name: lit("mine") for name in (*names, *INTERNAL_COLUMN_NAMES)}
    )


INTERNAL_COLUMN_NAMES = [
    "_key",
    "_range",
    "_fields",
    "_patch",
    "_plan",
    "_cell",
    "_drawn",
    "_listed",
    "key",
    "count",
    "a.b",
]


def preserves_input_columns(df: DataFrame) -> bool:
    return all(
        set(column.to_pylist()) == {"mine"}
        for column in df.toArrow().select(INTERNAL_COLUMN_NAMES).columns
    )


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql.load_sql(name)).to_arrow_table()


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
