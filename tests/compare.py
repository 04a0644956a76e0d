"""Helpers for collecting results and comparing them with expected rows or DuckDB output."""

import io
import math
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa

from skyledger.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so DuckDB must not rely on them to rule it out.
            source = f"read_parquet('{files}', can_have_nan = true)"
            conn.execute(f"CREATE VIEW {name} AS FROM {source}")
        return conn.sql(sql).to_arrow_table()


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding error cannot reorder rows."""
    exact_values = [(v is None, v) for v in row if not isinstance(v, float)]
    float_values = [
        math.inf if math.isnan(v) else round(v, 6) for v in row if isinstance(v, float)
    ]
    return [v is None for v in row], exact_values, float_values, [v != v for v in row]


def _sorted_rows(result: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in result.columns)), key=_row_sort_key
    )


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples with timezone-aware timestamps."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal, ignoring order and floating-point rounding error."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(values_match, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""

    def get_column_types(result: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in result.schema
        ]

    def normalize_rows(result: pa.Table) -> list[tuple]:
        is_timestamp = pa.types.is_timestamp
        columns = (
            c.cast(pa.int64()) if is_timestamp(c.type) else c for c in result.columns
        )
        return list(zip(*(column.to_pylist() for column in columns)))

    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} != {get_column_types(expected)}"
    assert_rows_equal(normalize_rows(actual), normalize_rows(expected))


def list_data_files(directory) -> dict[str, int]:
    """Map each non-hidden Parquet file under ``directory`` to its modification time."""
    paths = (path.relative_to(directory) for path in Path(directory).rglob("*.parquet"))
    visible_paths = (
        path for path in paths if not any(part[0] in "._" for part in path.parts)
    )
    return {str(path): (directory / path).stat().st_mtime_ns for path in visible_paths}


def get_physical_plan(df) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_operator_row_counts(df) -> list[tuple[str, int]]:
    """Execute a DataFrame and return output row counts per operator, from leftmost leaf to root."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    row_counts = []
    while node is not None:
        if node.metrics().contains("numOutputRows"):
            row_counts.append(
                (node.nodeName(), node.metrics().apply("numOutputRows").value())
            )
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        else:
            node = node.children().head() if node.children().nonEmpty() else None
    return row_counts[::-1]


def get_shuffle_partition_counts(df, *keys: str) -> list[int]:
    """Return the partition count of each shuffle in the plan that hashes on exactly ``keys``."""
    key_pattern = ", ".join(rf"{key}#\d+L?" for key in keys)
    return [
        int(n)
        for n in re.findall(
            rf"hashpartitioning\({key_pattern}, (\d+)\)", get_physical_plan(df)
        )
    ]
