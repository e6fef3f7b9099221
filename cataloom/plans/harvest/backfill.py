"""Backfill a catalog from its raw dumps after schema drift in cell names, without reparsing source files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.functions.cells import CONVERSIONS, present
from cataloom.operators.children import child_rows, dump_ordinal
from cataloom.operators.groups import lookup_join
from cataloom.operators.ids import nth_id
from cataloom.operators.loaders import explode_field_cells, read_dumps
from cataloom.operators.validation import validate_fields
from cataloom.session import checkpoint, run_in_parallel, scratch_folder
from cataloom.sources.parquet import write_result, write_table
from cataloom.sources.store import TableChange, open_catalog
from cataloom.tables import (
    DUMPED_FRAMES,
    FILES,
    FRAME_TABLES,
    RAW_EXTRACTS,
    Feed,
    Table,
)

_DUMPED_TABLES = {
    table.name: table for table in FRAME_TABLES if table.frame in DUMPED_FRAMES
}


def backfill_catalog(
    spark: SparkSession,
    catalog_dir: str,
    spellings: Sequence[str],
    output_dir: str | None = None,
) -> DataFrame:
    """Reload the typed tables from the stored dumps, appending `spellings` to the existing field aliases.

    Each alias has the form `catalog_measures.expression=Formula`. A file's rows are replaced atomically
    across all seven tables. If any new row fails validation, that file's rows are left unchanged.
    Returns each value supplied by a new alias, with `is_applied` indicating whether its file was updated.
    """
    catalog = open_catalog(spark, catalog_dir)
    tables = _build_tables_with_aliases(spellings)
    feeds = [
        Feed(table.frame, table, field)
        for table in tables
        for field in table.value_fields
    ]
    # A dump's ID is in the range reserved for its file's rows, so the derived row IDs are deterministic.
    dumps = catalog.read(RAW_EXTRACTS).withColumn(
        "first_row_id", nth_id(RAW_EXTRACTS.id_column, -dump_ordinal())
    )
    records = (
        read_dumps(dumps)
        .filter("position IS NOT NULL")
        .selectExpr(
            *("file_id", "first_row_id", "extract_name"),
            "file_id AS scan_id",
            "position AS ordinal",
            "transform(map_entries(members), member -> struct(member.key AS name, member.value AS value)) AS cells",
        )
    )
    with scratch_folder(spark, "backfill") as staging_dir:
        records = write_table(records, staging_dir, "extract_name")
        rejected_files = checkpoint(
            validate_fields(records, feeds)
            .filter("rule IS NOT NULL")
            .selectExpr("scan_id AS file_id")
            .distinct()
        )
        valid_files = (
            dumps.select("file_id").distinct().join(rejected_files, "file_id", "anti")
        )
        valid_records = lookup_join(records, rejected_files, ["file_id"], "anti")
        values = _extract_backfill_values(records, feeds).join(
            catalog.read(FILES).select("file_id", "file_path"), "file_id"
        )
        report = lookup_join(
            values, rejected_files.withColumn("is_refused", F.lit(True)), ["file_id"]
        ).selectExpr(
            "file_path",
            "target",
            "position",
            "field",
            "new_value",
            "is_refused IS NULL AS is_applied",
        )
        changes = {
            _DUMPED_TABLES[table.name]: TableChange(
                child_rows(table, None, valid_records), keys=valid_files
            )
            for table in tables
        }
        return run_in_parallel(
            spark,
            lambda: write_result(report, "backfilled_values", output_dir),
            lambda: catalog.commit(changes),
        )[0]


def _build_tables_with_aliases(alias_specs: Sequence[str]) -> list[Table]:
    tables = dict(_DUMPED_TABLES)
    for alias_spec in alias_specs:
        column, _, cell_name = alias_spec.partition("=")
        table_name, _, field_name = column.partition(".")
        table = tables.get(table_name)
        if not (
            cell_name
            and table
            and field_name in (field.name for field in table.value_fields)
        ):
            raise ValueError(
                f"{alias_spec} doesn't name a column of a dumped frame and a cell, as table.column=CellName"
            )
        existing_field = table.field(field_name)
        updated_field = replace(
            existing_field, spellings=(*existing_field.spellings, cell_name)
        )
        tables[table_name] = replace(
            table,
            fields=tuple(
                updated_field if field is existing_field else field
                for field in table.fields
            ),
        )
    return list(tables.values())


def _extract_backfill_values(records: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return values matched only by a new alias, converted to the field's type and cast back to string."""
    original_fields = {
        feed: _DUMPED_TABLES[feed.table.name].field(feed.field.name) for feed in feeds
    }
    updated_feeds = [
        feed for feed in feeds if feed.field != original_fields[feed]
    ] or feeds
    original_aliases = [
        f"{feed.table.name}.{feed.field.name}={name.lower()}"
        for feed in updated_feeds
        for name in original_fields[feed].spellings
    ]
    raw_value = present(F.col("cell.value"))
    is_new_alias = ~F.expr(
        "spec.target || '.' || spec.field || '=' || lower(cell.name)"
    ).isin(original_aliases)
    converted_values = (
        F.when(F.col("spec.type") == field_type, convert(raw_value).cast("string"))
        for field_type, convert in CONVERSIONS.items()
    )
    return (
        explode_field_cells(records, updated_feeds)
        .filter(is_new_alias & raw_value.isNotNull())
        .select(
            "file_id",
            "spec.target",
            F.col("ordinal").alias("position"),
            "spec.field",
            F.coalesce(*converted_values).alias("new_value"),
        )
    )
