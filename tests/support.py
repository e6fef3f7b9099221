"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cataloom.plain_sql import prepend_ctes
from cataloom.tables import CELLS_TYPE, EXPORTED_TABLES, RECORDS, SCANS, Table

START = datetime(2026, 1, 5)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    CELLS_TYPE: pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
}


def write_rows(path: Path, table: Table, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema({field.name: _ARROW_TYPES[field.type] for field in table.fields})
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write both input tables and the catalog. Omitted tables are empty; IDs default to the 1-based row number."""
    for table in (SCANS, RECORDS, *EXPORTED_TABLES):
        rows_with_ids = [
            {table.id_column: row_id} | row
            for row_id, row in enumerate(rows_by_table.get(table.name, []), 1)
        ]
        write_rows(folder / f"{table.name}.parquet", table, rows_with_ids)
    return str(folder)


def make_scan(scan_id: int, path: str, **overrides) -> dict:
    """Build a successful scan row whose start time increases with `scan_id`."""
    started_at = START + timedelta(minutes=scan_id)
    timestamps = {
        "started_at": started_at,
        "finished_at": started_at + timedelta(seconds=1),
    }
    return (
        {"scan_id": scan_id, "file_path": path, "content": b"bytes %d" % scan_id}
        | timestamps
        | overrides
    )


def make_record(
    scan_id: int,
    extract_name: str,
    ordinal: int,
    *cells: tuple,
    **named_cells: str | None,
) -> dict:
    key_fields = {
        "scan_id": scan_id,
        "file_path": "",
        "extract_name": extract_name,
        "ordinal": ordinal,
    }
    return key_fields | {
        "emitted_at": START + timedelta(seconds=ordinal),
        "cells": [*cells, *named_cells.items()],
    }


def make_stored_file(file_id: int, path: str, **overrides) -> dict:
    key_fields = {
        "file_id": file_id,
        "file_path": path,
        "file_name": path.rpartition("/")[2],
    }
    return (
        key_fields
        | {"scan_started_at": datetime(2025, 9, 1), "status": "Success"}
        | overrides
    )


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(rows: DataFrame | list) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_sql(query: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Query the tables in `folder` with DuckDB and return (column names, rows). `$name` refers to a named SQL statement."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(prepend_ctes(query))
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, statement_name: str, folder: str) -> None:
    columns, expected = run_sql(f"FROM ${statement_name}", folder)
    assert df.columns == columns
    assert to_multiset(df) == to_multiset(expected)


def capture_physical_plans(spark, action) -> list[str]:
    """Run `action` and return the physical plan of every query it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    last_execution_id = (
        status_store.executionsList().last().executionId()
        if status_store.executionsCount()
        else -1
    )
    action()
    listener_bus.waitUntilEmpty()
    executions = status_store.executionsList().reverseIterator()
    plans = []
    while (
        executions.hasNext()
        and (execution := executions.next()).executionId() > last_execution_id
    ):
        plans.append(execution.physicalPlanDescription())
    return plans


def measure_shuffle_writes(df: DataFrame, unit: str) -> list[int]:
    """Execute `df` and return the write metric of each shuffle in its plan. `unit` is "Bytes" or "Records"."""

    def collect_metrics(plan) -> list[int]:
        if plan.nodeName().endswith("QueryStage"):
            return collect_metrics(plan.plan())
        node_metrics = (
            [plan.metrics().apply(f"shuffle{unit}Written").value()]
            if plan.nodeName() == "Exchange"
            else []
        )
        return sum(
            (
                collect_metrics(plan.children().apply(i))
                for i in range(plan.children().size())
            ),
            node_metrics,
        )

    df.collect()
    return collect_metrics(df._jdf.queryExecution().executedPlan().executedPlan())
