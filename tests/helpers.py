"""Shared test helpers: locating the data, running DuckDB and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from marketmood.functions.dates import to_local_timestamp

TOLERANCE = 1e-9


def get_data_folder(scale_factor: str) -> str:
    """Return the test data directory for a scale factor, or skip the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that two collections of rows are equal, ignoring order, within a floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a reference DuckDB query."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    assert_same_rows(
        df.withColumns(
            {name: to_local_timestamp(df[name], "UTC") for name in timestamp_columns}
        ),
        rows,
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = get_physical_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, plan


def rank_correlation(predictions: pd.DataFrame) -> float:
    """Return the Spearman correlation between the ``actual`` and ``predicted`` columns."""
    return predictions["actual"].rank().corr(predictions["predicted"].rank())


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def inject_crash_once(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str, after: bool = False
) -> None:
    """Patch a function to raise ``SimulatedCrash`` on its next call. If ``after`` is set, the original runs first."""
    original = getattr(target, name)

    def crash(*args: object) -> None:
        monkeypatch.setattr(target, name, original)
        if after:
            original(*args)
        raise SimulatedCrash

    monkeypatch.setattr(target, name, crash)
