"""Helpers for building small tables and comparing results."""

import importlib
import importlib.util
import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt import cars
from forecourt.frames import to_ddl
from forecourt.plans.index import get_all_jobs
from forecourt.sources.catalog import TABLE_TYPES

JOBS = get_all_jobs()
NAN, INF = math.nan, math.inf

Row = Mapping[str, Any]


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(**offset: float) -> datetime:
    """Return a timestamp relative to the jobs' reference time, e.g. ``at(hours=-2)``."""
    return cars.NOW + timedelta(**offset)


def add_rows(input_dir: Path, table: str, rows: Iterable[Row] | pa.Table) -> str:
    """Append rows to an input table as a new Parquet file; omitted columns are null."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_TYPES[table])))
        rows = pa.Table.from_pylist(list(rows), schema)
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )
    return str(input_dir)


def read_stored_table(scale: str, table: str) -> pa.Table:
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet")


def copy_tables(target_dir: Path, scale: str, *tables: str) -> str:
    for table in tables:
        add_rows(target_dir, table, read_stored_table(scale, table))
    return str(target_dir)


def run_sql(input_dir: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL against the input tables present in ``input_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table in TABLE_TYPES:
            path = Path(input_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's reference SQL from its companion ``_sql`` module, if any."""
    module = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job_name.upper(), None)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_operator_input_rows(df: DataFrame, operator: str) -> list[int]:
    """Run a query and count the input rows of each ``operator`` node. AQE must be disabled."""

    def count_output_rows(node) -> int:
        if node.metrics().contains("numOutputRows"):
            return node.metrics().apply("numOutputRows").value()
        return sum(map(count_output_rows, get_children(node)))

    def get_children(node) -> list:
        return [node.children().apply(n) for n in range(node.children().size())]

    def collect_input_counts(node) -> list[int]:
        node_counts = (
            [sum(map(count_output_rows, get_children(node)))]
            if node.nodeName() == operator
            else []
        )
        return node_counts + [
            count
            for child in get_children(node)
            for count in collect_input_counts(child)
        ]

    df.collect()
    return collect_input_counts(df._jdf.queryExecution().executedPlan())


def collect_rows(result: DataFrame | pa.Table | list[Row]) -> list[dict[str, Any]]:
    """Collect a result as a list of dictionaries, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else result


def index_by_key(
    result: DataFrame | pa.Table, key_col: str, value_col: str | None = None
) -> dict:
    """Map each key to its row, or to its ``value_col`` value if given. Keys must be unique."""
    rows = collect_rows(result)
    indexed = {row[key_col]: row[value_col] if value_col else row for row in rows}
    assert len(indexed) == len(rows), f"{key_col} is not unique"
    return indexed


def _values_equal(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and all(_values_equal(a[name], b[name]) for name in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    return a == b


def _sort_rows(rows: list[Row], float_cols: set[str]) -> list[Row]:
    """Sort rows by non-float columns first, so that floating-point error can't reorder them."""

    def value_sort_key(value: Any) -> tuple:
        if value is None or isinstance(value, list | dict):
            return (0,)
        return (1,) if value != value else (2, value)

    def row_sort_key(row: Row) -> list[tuple]:
        return [
            value_sort_key(row[name])
            for name in sorted(row, key=float_cols.__contains__)
        ]

    return sorted(rows, key=row_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order, with a float tolerance of 1e-9."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    float_cols = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    for actual_row, expected_row in zip(
        _sort_rows(actual, float_cols), _sort_rows(expected, float_cols), strict=True
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
