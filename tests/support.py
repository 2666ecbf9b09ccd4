"""Helpers for building small test inputs and comparing results. All people, places and IDs are fictional."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from podiumlake.sources.schemas import INPUT_SCHEMAS, SOURCE_COLUMNS
from podiumlake.sources.table import Table
from podiumlake.statements import build_statement

# Input rows are mappings or sequences in column order; results are DataFrames or iterables of rows.
Records = Iterable[Mapping[str, Any] | Sequence[Any]]
Result = DataFrame | Iterable[Sequence[Any]]

FIRST_DAY = date(2024, 7, 26)


def source_row(
    athlete: int = 1,
    event: int = 1,
    medal: str | None = "gold",
    country: int = 1,
    **values: Any,
) -> dict:
    """Build a source row that passes all quality checks by default; ``values`` overrides individual columns."""
    return dict.fromkeys(SOURCE_COLUMNS, "NA") | {
        "medalist_wikidata_id": f"Q1{athlete}",
        "medalist_name": f"Athlete {athlete}",
        "medal": medal,
        "date_of_birth": "2000-01-01",
        "sex_or_gender": "female",
        "delegation_wikidata_id": f"Q2{country}",
        "delegation_name": f"Team {country}",
        "country_medal_wikidata_id": f"Q3{country}",
        "country_medal": f"Country {country}",
        "event_wikidata_id": f"Q4{event}",
        "event_name": f"Event {event}",
        "event_part_of_wikidata_id": "Q51",
        "event_part_of": "sprint",
        "sport_wikidata_id": "Q61",
        "sport": "running",
        **values,
    }


def make_change(
    change_id: int, row: Mapping[str, Any], day: int = 0, minute: int = 0, **values: Any
) -> dict:
    """Build an upsert of ``row`` in the single file for ``day``, timestamped ``minute`` minutes into the season."""
    return {
        "change_id": change_id,
        "file_id": day,
        "load_date": FIRST_DAY + timedelta(days=day),
        "changed_at": datetime(2024, 7, 26) + timedelta(minutes=minute),
        "change_type": "upsert",
        **row,
        **values,
    }


def notice(day: int, **values: Any) -> dict:
    """Build an on-time arrival notice for the single file delivered for ``day``."""
    return {
        "file_id": day,
        "file_name": f"day-{day}",
        "dataset": "results",
        "load_date": FIRST_DAY + timedelta(days=day),
        "arrived_at": datetime(2024, 7, 27, 1) + timedelta(days=day),
        "size_bytes": 1,
        **values,
    }


def make_arrow_table(rows: Records, schema: str) -> pa.Table:
    """Build an Arrow table from rows (mappings or sequences in column order) and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark: SparkSession, rows: Records, schema: str) -> DataFrame:
    """Build a small DataFrame; ``schema`` is a DDL string or an input table name."""
    schema = INPUT_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_inputs(data_dir: Path, **rows_by_table: Records) -> str:
    """Append one Parquet file to each given input table, and create any other missing input tables as empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in rows_by_table or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            # Write to a temporary name and rename, so a running stream never reads a partial file.
            pq.write_table(
                make_arrow_table(rows_by_table.get(name, ()), schema),
                table_dir / "_draft",
            )
            (table_dir / "_draft").rename(
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
            )
    return str(data_dir)


def run_reference_sql(job_name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a job's reference SQL in DuckDB and return the column names and rows."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = conn.sql(build_statement(job_name))
        return result.columns, result.fetchall()


def _sort_rows(rows: Result) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        # Compare floats last, so rounding errors cannot reorder rows that differ in other columns.
        non_float_key = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return non_float_key, [
            value if isinstance(value, float) else -math.inf for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_same_rows(actual: Result, expected: Result) -> None:
    """Assert that both results have the same rows, including duplicates, ignoring order and float rounding."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        approx_row = (
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
        assert row == expected_row or row == tuple(
            approx_row
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_reference_sql(
    actual_df: DataFrame, job_name: str, data_dir: str
) -> None:
    """Assert that the DataFrame has the same columns and rows as the job's reference SQL result."""
    expected_columns, expected_rows = run_reference_sql(job_name, data_dir)
    assert (
        actual_df.columns == expected_columns
    ), f"found {actual_df.columns}, expected {expected_columns}"
    assert_same_rows(actual_df, expected_rows)


@contextmanager
def stopped_before(table: Table, writes_allowed: int = 0) -> Iterator[None]:
    """Inject a failure after the data files of ``table`` are written but before they are committed.

    The first ``writes_allowed`` commits succeed. The enclosed code is expected to raise the injected error.
    """
    original_commit = Table._commit
    max_allowed_version = table.version().number + writes_allowed

    def failing_commit(self: Table, version: Any) -> Any:
        if self.path == table.path and version.number > max_allowed_version:
            raise OSError("simulated stop")
        return original_commit(self, version)

    with patch.object(Table, "_commit", failing_commit), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL configuration values."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def reference_connected_components(edges: Iterable[Sequence[Any]]) -> set[frozenset]:
    """Return the connected components with at least two nodes, using naive set merging."""
    component_by_node: dict[Any, set] = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        frozenset(component)
        for component in component_by_node.values()
        if len(component) > 1
    }
