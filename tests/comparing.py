"""Helpers for comparing Spark results with DuckDB and inspecting query plans."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.tables import SCHEMAS

# Reports process at most a few years of daily rows in one task. The sample fact tables are several times larger.
MAX_ROWS_IN_ONE_WINDOW = 2500


def run_duckdb_query(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(
    columns: list[str], rows: Sequence[tuple], query: str, data_dir: str
) -> None:
    """Assert that columns and rows match the DuckDB result, ignoring row order and floating-point error."""
    expected_columns, expected_rows = run_duckdb_query(query, data_dir)
    assert columns == expected_columns, f"{columns} instead of {expected_columns}"
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows instead of {len(expected_rows)} in {data_dir}"
    for actual, expected in zip(
        sorted(rows, key=_row_sort_key),
        sorted(expected_rows, key=_row_sort_key),
        strict=True,
    ):
        assert all(
            map(_values_match, actual, expected)
        ), f"{actual} instead of {expected} in {data_dir}"


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_plan_scales(rows: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop join, Python UDF or large unpartitioned window."""
    plan = get_physical_plan(rows)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan, plan
    if "Window" in plan and "SinglePartition" in plan:
        session_state = rows.sparkSession._jsparkSession.sessionState()
        for window in _find_plan_nodes(rows._jdf.queryExecution().analyzed(), "Window"):
            if window.partitionSpec().isEmpty():
                row_count = (
                    session_state.executePlan(
                        window.child(), rows._jdf.queryExecution().mode()
                    )
                    .toRdd()
                    .count()
                )
                assert (
                    row_count <= MAX_ROWS_IN_ONE_WINDOW
                ), f"{row_count} rows in one window\n{plan}"


def assert_samples_only_scans(rows: DataFrame) -> None:
    """Assert that no join, aggregation, deduplication or window is computed only to be sampled."""
    for sample in _find_plan_nodes(rows._jdf.queryExecution().analyzed(), "Sample"):
        assert not list(
            _find_plan_nodes(sample, "Join", "Aggregate", "Deduplicate", "Window")
        ), sample.toString()


@contextmanager
def watching_writes(look_at: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``look_at`` on every intermediate result and table before any thread writes it to Parquet."""
    original_write = DataFrameWriter.parquet

    def patched_write(writer, *args, **kwargs):
        look_at(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", patched_write)
        yield


def _find_plan_nodes(node, *node_names: str) -> Iterator:
    if node.nodeName() in node_names:
        yield node
    children = node.children()
    for i in range(children.size()):
        yield from _find_plan_nodes(children.apply(i), *node_names)


def _row_sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted and type(found) is type(wanted)
