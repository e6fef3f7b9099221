"""Transform parser records into rows of the catalog's child tables.

The loaders keep every row, valid or not. Each row starts with its `metadata_columns`: the scan id, plus any
other columns determined by the scan, such as the file id.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cataloom.functions.cells import (
    CASE_INSENSITIVE_ARRAY_TYPE,
    CONVERSIONS,
    cell_index,
    pick_cell,
    present,
    to_integer,
    deduplicate_cells,
)
from cataloom.functions.sql import sql_text
from cataloom.operators.groups import lookup_join
from cataloom.tables import (
    CALC_TABLES,
    DUMPED_FRAMES,
    METADATA,
    ROW_COUNT,
    STATISTICS,
    Feed,
    Field,
    Table,
)

RECORD_KEY = ("scan_id", "extract_name", "ordinal")
SCAN_METADATA_COLUMNS = ("scan_id",)

# Placeholders for settings: UNKNOWN_KEY if there is no key cell, NONE_TEXT for a missing key or list entry value.
UNKNOWN_KEY = "unknown"
NONE_TEXT = "None"


def filter_frame_records(records: DataFrame, table: Table) -> DataFrame:
    """Return the records from the source frame of `table`."""
    return records.filter(F.col("extract_name") == table.frame)


def with_cell_index(records: DataFrame) -> DataFrame:
    """Add the `cell_index` that `cell_for` uses for lookups."""
    return records.select("*", cell_index())


def cell_for(field: Field) -> Column:
    """Return the source cell for `field` in an indexed record, or null if there is none."""
    return pick_cell(map(sql_text, field.spellings))


def explode_field_cells(
    records: DataFrame, feeds: Sequence[Feed], include_records: bool = False
) -> DataFrame:
    """Explode each record into one indexed row per field mapped from its frame, with the field's `spec` and `cell`.

    Field specs are embedded as a literal, so one small expression handles all frames in a
    single pass. `include_records` adds a row with a null spec for every record, regardless of frame.
    """
    specs_by_frame = defaultdict(lambda: ["NULL"] if include_records else [])
    for feed in feeds:
        specs_by_frame[feed.frame].append(_field_spec_sql(feed))
    map_entries_sql = ", ".join(
        f"'{frame}', array({', '.join(specs)})"
        for frame, specs in specs_by_frame.items()
    )
    frame_specs_sql = f"map({map_entries_sql})[extract_name]"
    if include_records:
        frame_specs_sql = f"coalesce({frame_specs_sql}, array(NULL))"
    max_aliases = max(len(feed.field.spellings) for feed in feeds)
    return (
        with_cell_index(records)
        .selectExpr("*", f"explode({frame_specs_sql}) AS spec")
        .withColumn(
            "cell",
            pick_cell(f"get(spec.spellings, {index})" for index in range(max_aliases)),
        )
    )


def _field_spec_sql(feed: Feed) -> str:
    field = feed.field
    aliases_sql = ", ".join(map(sql_text, field.spellings))
    return f"""struct(
        '{feed.table.name}' AS target, '{field.name}' AS field, '{field.type}' AS type,
        int({field.limit or "NULL"}) AS max_units, {field.required} AS required,
        CAST(array({aliases_sql}) AS {CASE_INSENSITIVE_ARRAY_TYPE}) AS spellings
    )"""


def frame_rows(
    records: DataFrame,
    table: Table,
    metadata_columns: Sequence[str] = SCAN_METADATA_COLUMNS,
) -> DataFrame:
    """Return one typed row of `table` per record in its source frame."""
    fields = table.value_fields
    return (
        with_cell_index(filter_frame_records(records, table))
        .select(
            *metadata_columns,
            "ordinal",
            *(cell_for(field).alias(field.name) for field in fields),
        )
        .select(
            *metadata_columns,
            "ordinal",
            *(_typed_value(field).alias(field.name) for field in fields),
        )
    )


def _typed_value(field: Field) -> Column:
    cell = F.col(field.name)
    value = CONVERSIONS[field.type](present(cell["value"]))
    if field.name == "metadata_key":
        return F.when(cell.isNull(), UNKNOWN_KEY).otherwise(
            F.coalesce(value, F.lit(NONE_TEXT))
        )
    return value


def listed_tables(
    scans: DataFrame, metadata_columns: Sequence[str] = SCAN_METADATA_COLUMNS
) -> DataFrame:
    """Explode each scan's table list into one row per entry."""
    return scans.select(
        *metadata_columns, F.posexplode("table_names").alias("ordinal", "table_name")
    )


def _table_facts(records: DataFrame) -> DataFrame:
    """Derive the calculated-table flag and row count for each table in each scan.

    The count comes from the table's first statistics record, even if it is null there.
    If the parser reports no row count, the cardinality of that first column is used instead.
    """
    is_statistic = F.col("extract_name") == STATISTICS.frame
    name_cell = F.when(
        is_statistic, cell_for(STATISTICS.field("table_name"))
    ).otherwise(cell_for(CALC_TABLES.field("table_name")))
    table_records = with_cell_index(
        records.filter(F.col("extract_name").isin(STATISTICS.frame, CALC_TABLES.frame))
    ).select(
        "scan_id",
        F.when(is_statistic, F.col("ordinal")).alias("statistic_ordinal"),
        name_cell["value"].alias("name_text"),
        cell_for(ROW_COUNT)["value"].alias("count_text"),
    )
    return table_records.groupBy(
        "scan_id", present(F.col("name_text")).alias("table_name")
    ).agg(
        F.bool_or(F.isnull("statistic_ordinal")).alias("is_calculated_table"),
        F.min_by(to_integer(F.col("count_text")), "statistic_ordinal").alias(
            "table_row_count"
        ),
    )


def table_rows(
    scans: DataFrame,
    records: DataFrame,
    metadata_columns: Sequence[str] = SCAN_METADATA_COLUMNS,
) -> DataFrame:
    """Return each listed table with its calculated-table flag and row count. `scans` must be deduplicated."""
    return lookup_join(
        listed_tables(scans, metadata_columns),
        _table_facts(records),
        ["scan_id", "table_name"],
    ).selectExpr(
        *metadata_columns,
        "ordinal",
        "table_name",
        "table_name IS NOT NULL AND is_calculated_table IS TRUE AS is_calculated_table",
        "if(table_name IS NULL, NULL, table_row_count) AS table_row_count",
    )


def listed_settings(
    scans: DataFrame,
    records: DataFrame,
    metadata_columns: Sequence[str] = SCAN_METADATA_COLUMNS,
) -> DataFrame:
    """Return settings from the `metadata` list of scans that have no metadata frame."""
    settings = scans.select(
        *metadata_columns, F.posexplode("metadata").alias("ordinal", "entry")
    ).select(
        *metadata_columns,
        "ordinal",
        F.coalesce("entry.name", F.lit(NONE_TEXT)).alias("metadata_key"),
        F.coalesce("entry.value", F.lit(NONE_TEXT)).alias("metadata_value"),
    )
    scans_with_frame = (
        filter_frame_records(records, METADATA).select("scan_id").distinct()
    )
    return lookup_join(settings, scans_with_frame, ["scan_id"], "anti")


def setting_rows(
    scans: DataFrame,
    records: DataFrame,
    metadata_columns: Sequence[str] = SCAN_METADATA_COLUMNS,
) -> DataFrame:
    """Return each scan's settings from its metadata frame, falling back to its `metadata` list."""
    return frame_rows(records, METADATA, metadata_columns).unionByName(
        listed_settings(scans, records, metadata_columns)
    )


def dump_objects(
    records: DataFrame, metadata_columns: Sequence[str] = SCAN_METADATA_COLUMNS
) -> DataFrame:
    """Serialize each record of a dumped frame to an `object` struct: ordinal, `json`, and member and null counts."""
    return (
        records.filter(F.col("extract_name").isin(*DUMPED_FRAMES))
        .withColumn("cells", deduplicate_cells(F.col("cells")))
        .withColumn("texts", F.transform("cells.value", present))
        .selectExpr(
            *metadata_columns,
            "extract_name",
            """struct(
                ordinal,
                to_json(map_from_arrays(cells.name, texts)) AS json,
                size(texts) AS members,
                size(texts) - size(array_compact(texts)) AS nulls
            ) AS object""",
        )
    )


def build_raw_dumps(
    records: DataFrame, metadata_columns: Sequence[str] = SCAN_METADATA_COLUMNS
) -> DataFrame:
    """Build one JSON array per scan and dumped frame, with record, member and null counts.

    Records are serialized map-side, so only the resulting text is shuffled. A dump is a single
    value, so the most a task must hold in memory is one frame of one file.
    """
    return (
        dump_objects(records, metadata_columns)
        .groupBy(*metadata_columns, "extract_name")
        .agg(F.sort_array(F.collect_set("object")).alias("objects"))
        .selectExpr(
            *metadata_columns,
            "extract_name",
            "concat('[', array_join(objects.json, ','), ']') AS extract_json",
            "bigint(size(objects)) AS records",
            "aggregate(objects.members, 0L, (total, count) -> total + count) AS members",
            "aggregate(objects.nulls, 0L, (total, count) -> total + count) AS null_members",
        )
    )


def read_dumps(dumps: DataFrame) -> DataFrame:
    """Explode `extract_json` into one row per object, with a 0-based `position` and a `members` map."""
    passthrough_columns = [name for name in dumps.columns if name != "extract_json"]
    # With the default options, very long or malformed JSON would silently produce no rows.
    json_options = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}
    objects = F.from_json("extract_json", "array<map<string,string>>", json_options)
    return dumps.select(
        *passthrough_columns, F.posexplode_outer(objects).alias("position", "members")
    )
