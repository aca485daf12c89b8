"""Helpers to build small test corpora and query them with DuckDB. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulbook.llm.tables import CORPUS_SCHEMAS
from haulbook.sources.tables import table_path

# Output and intermediate column names used by the operators, plus some that need quoting.
CLASHING_NAMES = """
    count hash bytes size row key node shingle line lines kept rate copy_no draw grade selected
    n_tokens fingerprint block first payload content _key _size _lines _hash _salt _uses a.b x`y
""".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random words, with little overlap between different seeds."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(50_000)}" for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    " one ",
    "one two",
    "one\ttwo",
    "one \n two",
    "one\N{NO-BREAK SPACE}two\x1cthree\x85",
    "ÉTÉ İ ß",
    "été İ ß",
    "😀𠀀 \x00 日本語",
    "again " * 40,
    "x" * 70_000,
    random_text(0, 30_000),
]


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame with three partitions from tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema).repartition(3)


def make_text_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs."""
    return make_df(spark, "doc_id bigint, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in `CLASHING_NAMES`, with that name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def stored(data_dir: str, name: str) -> list[dict]:
    """Read a table from a data directory as a list of dicts."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the corpus tables in a data directory."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in CORPUS_SCHEMAS:
            conn.register(name, pq.read_table(table_path(data_dir, name)))
        return pa.table(conn.sql(sql))
