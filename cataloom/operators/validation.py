"""Find values that violate the catalog's constraints before anything is written.

Parquet enforces no constraints and a failed cast would abort the whole job, so violations are
reported as rows instead. Each violation then fails only its own scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.functions.cells import present, to_integer, to_timestamp
from cataloom.functions.text import exceeds_utf16_length
from cataloom.operators.groups import lookup_join, union_all
from cataloom.operators.loaders import (
    cell_for,
    explode_field_cells,
    listed_settings,
    listed_tables,
)
from cataloom.tables import (
    FEEDS,
    METADATA,
    ROW_COUNT,
    STATISTICS,
    TABLES,
    Feed,
    Field,
    Table,
)

MISSING = "missing"
TOO_LONG = "too_long"
BAD_VALUE = "bad_value"


def find_violations(
    scans: DataFrame, records: DataFrame, inspected: DataFrame | None = None
) -> DataFrame:
    """Return one row per value that violates a rule: scan_id, target, ordinal, field and rule.

    Record cells are read once and never shuffled. Both inputs may contain duplicates; the small set of
    violations is deduplicated instead of the input. If `inspected` is given (the output of
    `inspect_records` with aggregates by frame), the records aren't read again.
    """
    invalid_cells = (
        inspect_records(records) if inspected is None else inspected.filter("is_bad")
    )
    frames = records if inspected is None else inspected
    return union_all(
        [
            _find_record_violations(scans, invalid_cells),
            _find_name_violations(listed_tables(scans), TABLES, "table_name"),
            _find_name_violations(
                listed_settings(scans, frames), METADATA, "metadata_key"
            ),
        ]
    ).distinct()


def _find_name_violations(df: DataFrame, table: Table, column: str) -> DataFrame:
    return df.filter(
        F.isnull(column) | exceeds_utf16_length(column, table.field(column).limit)
    ).selectExpr(
        "scan_id",
        f"'{table.name}' AS target",
        "ordinal",
        f"'{column}' AS field",
        f"if({column} IS NULL, '{MISSING}', '{TOO_LONG}') AS rule",
    )


def inspect_records(
    records: DataFrame, by: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Return the records' invalid cells. A table's row count is validated only in its first record.

    The same pass computes any `aggregates`, which are SQL aggregates over the records grouped by scan and `by`.
    They are returned in separate rows; in rows flagged `is_bad`, they cover no records.
    """
    is_row_count = F.col("field") == ROW_COUNT.name
    is_record = F.isnull("target")
    return (
        validate_fields(records, FEEDS, with_records=bool(aggregates))
        .filter(
            is_record
            | F.when(is_row_count, F.col("counted_table"))
            .otherwise(F.col("rule"))
            .isNotNull()
        )
        .withColumn("is_bad", F.isnotnull("rule"))
        .groupBy(
            *("scan_id", "target", "field", "counted_table"),
            F.when(~is_row_count, F.col("ordinal")).alias("own_ordinal"),
            F.when(is_row_count, BAD_VALUE).otherwise(F.col("rule")).alias("rule"),
            *(F.when(is_record, F.col(name)).alias(name) for name in by),
        )
        .agg(
            F.min_by("is_bad", "ordinal").alias("is_bad"),
            *(
                F.expr(f"{agg_sql} FILTER (WHERE target IS NULL) AS {name}")
                for name, agg_sql in aggregates.items()
            ),
        )
        .filter(is_record | F.col("is_bad"))
    )


def _find_record_violations(scans: DataFrame, invalid_cells: DataFrame) -> DataFrame:
    """Return the invalid cells that would be loaded into the catalog.

    A row count is loaded only from the first statistics record of a listed table, and is reported
    at that table's ordinal in the list. Any other cell is reported at its own record's ordinal.
    """
    tables = (
        listed_tables(scans)
        .filter("table_name IS NOT NULL")
        .withColumnRenamed("table_name", "counted_table")
    )
    return (
        lookup_join(invalid_cells, tables.distinct(), ["scan_id", "counted_table"])
        .selectExpr(
            "scan_id",
            "target",
            "coalesce(own_ordinal, ordinal) AS ordinal",
            "field",
            "rule",
        )
        .filter("ordinal IS NOT NULL")
    )


def validate_fields(
    records: DataFrame, feeds: Sequence[Feed], with_records: bool = False
) -> DataFrame:
    """Return one row per record and constrained field, with the violated `rule` or null.

    All record columns except `cells` are retained. `with_records` adds one row per record with a null `target`.
    """
    feeds = [feed for feed in feeds if _needs_validation(feed.field)]
    table_cell = F.when(
        F.col("spec.field") == ROW_COUNT.name, cell_for(STATISTICS.field("table_name"))
    )
    cells = explode_field_cells(records, feeds, with_records).withColumn(
        "table_cell", table_cell
    )
    raw_value = F.col("cell.value")
    data_type = F.col("spec.type")
    # A setting without a key gets a placeholder at load time, so its cell may be missing.
    is_required = F.col("spec.required") & (F.col("spec.target") != METADATA.name)
    violated_rule = (
        F.when(present(raw_value).isNull(), F.when(is_required, MISSING))
        .when(data_type == "bigint", F.when(to_integer(raw_value).isNull(), BAD_VALUE))
        .when(
            data_type == "timestamp_ntz",
            F.when(to_timestamp(raw_value).isNull(), BAD_VALUE),
        )
        .when(exceeds_utf16_length(raw_value, F.col("spec.max_units")), TOO_LONG)
    )
    validation_result = F.struct(
        violated_rule.alias("rule"),
        present(F.col("table_cell.value")).alias("counted_table"),
    )
    passthrough_columns = [name for name in records.columns if name != "cells"]
    # A filter on a plain column would be pushed down below the projections and repeat the cell lookup
    # in every branch. Wrapping the result in a generator ensures it is evaluated only once.
    return cells.select(
        *passthrough_columns,
        "spec.target",
        "spec.field",
        F.inline(F.array(validation_result)),
    )


def _needs_validation(field: Field) -> bool:
    return (
        field.required
        or field.limit is not None
        or field.type in ("bigint", "timestamp_ntz")
    )
