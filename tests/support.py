"""Helpers for building small inputs and comparing results."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from haulbook.catalog import with_shared_sql
from haulbook.schema import TABLE_SCHEMAS
from haulbook.sources.tables import table_path


def line(**overrides: object) -> dict:
    """Build a valid routine delivery line of five pieces, with optional field overrides."""
    fields = {
        "country": "GT",
        "process_date": "20250114",
        "transport_id": 1,
        "route_id": 10,
        "delivery_type": "ZPRE",
        "material_id": "AA000001",
        "unit_price": "2.50",
        "quantity": 5,
        "unit": "ST",
    } | overrides
    price = fields["unit_price"]
    return fields | {"unit_price": None if price is None else Decimal(str(price))}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "deliveries"
) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def make_archive_rows(files: dict[str, Sequence[str]]) -> list[dict]:
    """Convert file contents to line archive rows, one per line of text."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        repr(round(value, 6) if isinstance(value, float) else value)
        for value in floats_last
    ]


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting a subset of columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns or table.column_names)
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, in no guaranteed order."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def data_files(directory: Path | str) -> set[str]:
    """List Parquet files recursively by relative path. A rewritten file gets a new name."""
    return {
        str(file.relative_to(directory)) for file in Path(directory).rglob("*.parquet")
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the sorted rows of a DuckDB query that may reference the library's shared SQL."""
    return collect_sorted_rows(run_sql(data_dir, with_shared_sql(query)))


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jsc.sc().env()
    block_manager = spark_env.blockManager()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        block_manager.removeRdd(rdd_id)
