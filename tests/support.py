"""Helpers for building input tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from viewledger.sources.inputs import SCHEMAS, input_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def make_arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an input table from dictionaries, filling missing columns with null."""
    columns = (column.split() for column in SCHEMAS[table].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    )


def write_inputs(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            input_path(str(data_dir), table),
        )
    return str(data_dir)


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as dictionaries."""
    return pq.read_table(input_path(data_dir, table)).to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(input_path(data_dir, table)).create_view(table)
    return connection


def query_records(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query over the input tables and return its rows as dictionaries."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return [row.asDict() for row in df.collect()]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual, expected = (
        sorted(map(_normalise_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_same_records(df: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert that a DataFrame matches the expected records, ignoring any extra keys in them."""
    columns = df.columns
    assert_same_rows(
        df.collect(), ([row[name] for name in columns] for row in expected)
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that a DataFrame's schema and rows match a DuckDB query; return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        for (name, dtype), sql_type in zip(df.dtypes, expected.types):
            assert dtype.startswith("array") or _SQL_TYPES[dtype] == str(sql_type), name
        rows = expected.fetchall()
    assert_same_rows(df.collect(), rows)
    return len(rows)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the shared Spark session's configuration."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def shuffle_rows_written(spark: SparkSession) -> int:
    """Return the cumulative number of shuffle rows written by a local session's single executor."""
    return _get_executor_counter(spark, "shuffleRecordsWritten")


def shuffle_bytes_written(spark: SparkSession) -> int:
    """Like ``shuffle_rows_written``, but measured in bytes."""
    return _get_executor_counter(spark, "shuffleBytesWritten")


def rows_read(spark: SparkSession) -> int:
    """Return the cumulative number of input rows read by a local session's single executor."""
    return _get_executor_counter(spark, "recordsRead")


def _get_executor_counter(spark: SparkSession, name: str) -> int:
    executor_source = (
        spark.sparkContext._jsc.env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return executor_source.metricRegistry().counter(name).getCount()


def _normalise_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    doubles = [value for value in row if isinstance(value, float)]
    return [repr(value) for value in row if not isinstance(value, float)], doubles


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
