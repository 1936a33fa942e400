"""Helpers for building test tables and comparing results with expected rows or reference SQL."""

import csv
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searchlens.sources.schemas import SCHEMAS


def at(month_day_time: str) -> datetime:
    """Return a datetime in 2024, e.g. ``at("03-01 10:00")``."""
    return datetime.fromisoformat(f"2024-{month_day_time}")


def _to_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a table name in ``SCHEMAS`` or a DDL string."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_parquet_file(path: Path, table_name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, table_name), path)


def write_tables(data_dir, **tables) -> str:
    for name, rows in tables.items():
        write_parquet_file(Path(data_dir) / f"{name}.parquet", name, rows)
    return str(data_dir)


def run_duckdb_query(data_dir, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}', hive_partitioning = false)"
            )
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()


def read_table_rows(data_dir, table_name: str) -> list[tuple]:
    return run_duckdb_query(data_dir, f"FROM {table_name}")[1]


def collect_rows(result) -> list[tuple]:
    return [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, within a floating-point tolerance."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir, sql: str) -> None:
    columns, expected = run_duckdb_query(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df, expected)


def read_report_rows(report_dir, report_name: str) -> list[dict[str, str]]:
    """Read a CSV report in part-file order without Spark, as an external consumer would."""
    rows = []
    for part_path in sorted((Path(report_dir) / f"{report_name}.csv").glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file))
    return rows


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def setting(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(
    monkeypatch,
    owner,
    method: str,
    when=lambda *args, **kwargs: True,
    after: bool = False,
):
    """Patch a method to raise ``Stop`` on calls matching ``when``, running it first if ``after`` is set."""
    original = getattr(owner, method)

    def inject_crash(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop("stopped on purpose")

    with monkeypatch.context() as patch:
        patch.setattr(owner, method, inject_crash)
        yield
