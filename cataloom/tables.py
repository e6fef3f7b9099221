"""Schemas for the harvest inputs and the eleven catalog tables.

One declaration drives reading, loading, validation and the database DDL, so adding a parser
field alias or a catalog column is a one-line change here.
"""

from __future__ import annotations

from dataclasses import dataclass

PENDING = "Pending"
SUCCESS = "Success"
LIVE_CONNECTION = "LiveConnection"
NO_MODEL = "NoModel"
ERROR = "Error"
# A scan that cannot be registered because the file was unreadable or its path is too long.
UNREGISTERED = "Unregistered"

# The two error_kind values that indicate a valid file without an embedded model.
LIVE_CONNECTION_KIND = "live_connection"
NO_MODEL_KIND = "no_model"

REPORT_PATTERN = "*.pbix"
PACKAGE_PATTERN = "*.zip"

CELLS_TYPE = "array<struct<name:string,value:string>>"


@dataclass(frozen=True)
class Field:
    """A column. `limit` is its maximum length in UTF-16 code units; `spellings` lists source cell names by priority."""

    name: str
    type: str = "string"
    limit: int | None = None
    required: bool = False
    spellings: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """A table with a fixed schema. `key` is the optional upsert key; `frame` is the source parser frame."""

    name: str
    fields: tuple[Field, ...]
    key: str | None = "file_id"
    frame: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def value_fields(self) -> tuple[Field, ...]:
        """All fields except the row ID and `file_id`."""
        return tuple(field for field in self.fields[1:] if field.name != "file_id")

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


@dataclass(frozen=True)
class Feed:
    """A mapping from a source parser frame to a field of a catalog table."""

    frame: str
    table: Table
    field: Field


def plain_table(name: str, key: str | None, /, **column_types: str) -> Table:
    """Define a table without constraints from its column names and types."""
    return Table(
        name,
        tuple(Field(column, data_type) for column, data_type in column_types.items()),
        key,
    )


def _child_table(name: str, id_column: str, frame: str | None, *fields: Field) -> Table:
    id_fields = Field(id_column, "bigint", required=True), Field(
        "file_id", "bigint", required=True
    )
    return Table(name, id_fields + fields, frame=frame)


# One row per file scan. `content` is null if the file was unreadable, `finished_at` if the parser never
# returned, and `error_kind` if parsing succeeded. Rows with the same scan_id are duplicates.
SCANS = plain_table(
    "file_scans",
    "scan_id",
    scan_id="bigint",
    file_path="string",
    started_at="timestamp_ntz",
    finished_at="timestamp_ntz",
    content="binary",
    parser_version="string",
    error_kind="string",
    error_text="string",
    connection_type="string",
    database_name="string",
    table_names="array<string>",
    metadata=CELLS_TYPE,
)

# One row per record, at position `ordinal` in the frame `extract_name`, with values serialized as strings.
# Rows with the same scan_id, extract_name and ordinal are duplicates.
RECORDS = plain_table(
    "extract_records",
    "scan_id",
    scan_id="bigint",
    file_path="string",
    extract_name="string",
    ordinal="int",
    emitted_at="timestamp_ntz",
    cells=CELLS_TYPE,
)

# Length limits come from the warehouse schema; `spellings` lists the cell names used across parser versions.
FILES = Table(
    "catalog_files",
    (
        Field("file_id", "bigint", required=True),
        Field("file_name", limit=255, required=True),
        Field("file_path", limit=1024, required=True),
        Field("file_size_bytes", "bigint"),
        Field("file_hash"),
        Field("scan_started_at", "timestamp_ntz", required=True),
        Field("scan_finished_at", "timestamp_ntz"),
        Field("status", limit=50, required=True),
        Field("error_message"),
    ),
    key="file_path",
)

TABLES = _child_table(
    "catalog_tables",
    "table_id",
    None,
    Field("table_name", limit=255, required=True),
    Field("is_calculated_table", "boolean", required=True),
    Field("table_row_count", "bigint", spellings=("RowCount", "Cardinality", "Rows")),
)

COLUMNS = _child_table(
    "catalog_columns",
    "column_id",
    "schema",
    Field("table_name", limit=255, required=True, spellings=("TableName", "Table")),
    Field("column_name", limit=255, required=True, spellings=("ColumnName", "Column")),
    Field("data_type", limit=100, spellings=("PandasDataType", "DataType", "Type")),
    Field("is_hidden", "boolean", spellings=("IsHidden", "Hidden")),
    Field("is_key", "boolean", spellings=("IsKey", "Key")),
    Field("sort_by_column", limit=255, spellings=("SortByColumn", "SortBy")),
)

MEASURES = _child_table(
    "catalog_measures",
    "measure_id",
    "dax_measures",
    Field("table_name", limit=255, spellings=("TableName", "Table")),
    Field("measure_name", limit=255, required=True, spellings=("MeasureName", "Name")),
    Field("expression", spellings=("Expression", "DAXExpression")),
    Field("format_string", limit=255, spellings=("FormatString", "Format")),
    Field("is_hidden", "boolean", spellings=("IsHidden", "Hidden")),
    Field("description", spellings=("Description",)),
)

CALC_TABLES = _child_table(
    "catalog_calc_tables",
    "calc_table_id",
    "dax_tables",
    Field("table_name", limit=255, required=True, spellings=("TableName", "Name")),
    Field("expression", spellings=("Expression",)),
)

QUERIES = _child_table(
    "catalog_queries",
    "query_id",
    "power_query",
    Field("table_name", limit=255, required=True, spellings=("TableName", "Name")),
    Field("expression", spellings=("Expression",)),
)

PARAMETERS = _child_table(
    "catalog_parameters",
    "parameter_id",
    "m_parameters",
    Field(
        "parameter_name", limit=255, required=True, spellings=("ParameterName", "Name")
    ),
    Field("description", spellings=("Description",)),
    Field("expression", spellings=("Expression",)),
    Field("modified_time", "timestamp_ntz", spellings=("ModifiedTime", "ModifiedDate")),
)

RELATIONSHIPS = _child_table(
    "catalog_relationships",
    "relationship_id",
    "relationships",
    Field("from_table", limit=255, spellings=("FromTableName", "FromTable")),
    Field("from_column", limit=255, spellings=("FromColumnName", "FromColumn")),
    Field("to_table", limit=255, spellings=("ToTableName", "ToTable")),
    Field("to_column", limit=255, spellings=("ToColumnName", "ToColumn")),
    Field("cardinality", limit=50, spellings=("Cardinality",)),
    Field(
        "cross_filter_direction",
        limit=50,
        spellings=("CrossFilterDirection", "FilterDirection"),
    ),
    Field("is_active", "boolean", spellings=("IsActive", "Active")),
)

STATISTICS = _child_table(
    "catalog_statistics",
    "statistic_id",
    "statistics",
    Field("table_name", limit=255, spellings=("TableName", "Table")),
    Field("column_name", limit=255, spellings=("ColumnName", "Column")),
    Field("cardinality", "bigint", spellings=("Cardinality",)),
    Field("total_size_bytes", "bigint", spellings=("TotalSize", "TotalSizeBytes")),
    Field("data_size_bytes", "bigint", spellings=("DataSize", "DataSizeBytes")),
    Field(
        "dictionary_size_bytes",
        "bigint",
        spellings=("DictionarySize", "DictionarySizeBytes"),
    ),
    Field("encoding", limit=100, spellings=("Encoding",)),
)

METADATA = _child_table(
    "catalog_metadata",
    "metadata_id",
    "metadata",
    Field(
        "metadata_key",
        limit=255,
        required=True,
        spellings=("Key", "Name", "MetadataKey"),
    ),
    Field("metadata_value", spellings=("Value", "MetadataValue")),
)

RAW_EXTRACTS = _child_table(
    "catalog_raw_extracts",
    "raw_extract_id",
    None,
    Field("extract_name", limit=100, required=True),
    Field("extract_json"),
)

# Paths that a folder harvest of `root` could not register or list, with reasons. Stored alongside the catalog tables.
LEFT_OUT = plain_table(
    "left_out", "root", root="string", file_path="string", reason="string"
)

FRAME_TABLES = (
    COLUMNS,
    MEASURES,
    CALC_TABLES,
    QUERIES,
    PARAMETERS,
    RELATIONSHIPS,
    STATISTICS,
    METADATA,
)
TYPED_TABLES = (TABLES, *FRAME_TABLES)
CHILD_TABLES = (*TYPED_TABLES, RAW_EXTRACTS)
CATALOG_TABLES = (FILES, *CHILD_TABLES)

# Exports to other systems exclude the large raw extracts.
EXPORTED_TABLES = (FILES, *TYPED_TABLES)

# Metadata is already stored as key-value rows, so only the other frames are also stored as raw JSON.
DUMPED_FRAMES = tuple(table.frame for table in FRAME_TABLES if table is not METADATA)

# A table's row count has no dedicated frame; it is read from the table's column statistics.
ROW_COUNT = TABLES.field("table_row_count")

FEEDS = (
    *(
        Feed(table.frame, table, field)
        for table in FRAME_TABLES
        for field in table.value_fields
    ),
    Feed(STATISTICS.frame, TABLES, ROW_COUNT),
)
