"""Small test corpora. All text is synthetic."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import frame

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row key group draw stays copies whole size score fingerprint bounds visit a.b".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate a sequence of random words that is unique to the seed."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def with_substitutions(text: str, *positions: int) -> str:
    words = text.split()
    for position in positions:
        words[position] = f"other{position}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (100, None, "a"),
    (101, "", None),
    (102, " \t\r\n\x0b\x0c", "b"),
    (103, "One", "b"),
    (104, "ONE É \U0001f600 \x00", "é"),
    (105, random_text(105, 80), "a"),
    (105, random_text(105, 80), "a"),
    (105, random_text(106, 80), None),
    (None, random_text(105, 80), "b"),
    (None, random_text(107, 60), "b"),
    (None, None, None),
    (-5, random_text(108, 40_000), "a"),
]


def documents(
    spark: SparkSession, rows: list[tuple], add_conflicts: bool = True
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text[, source])`` rows, with conflicting columns by default."""
    docs_df = frame(
        spark, DOCUMENT_SCHEMA, [(*row, "a")[:3] for row in rows]
    ).repartition(3)
    return with_conflicting_columns(docs_df) if add_conflicts else docs_df


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def tables(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def query_duckdb(scale: str, table_name: str, statement: str) -> list[tuple]:
    """Run a SQL statement against ``table_name`` in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(Path(tables(scale), f"{table_name}.parquet"))
        )
        return connection.sql(statement).fetchall()


def read_table_rows(scale: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(tables(scale), f"{table_name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns)))
