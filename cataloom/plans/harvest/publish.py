"""Publish the catalog to a relational database that enforces its constraints."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.functions.text import exceeds_utf16_length, path_hash
from cataloom.operators.counts import row_counts
from cataloom.operators.groups import (
    broadcast_if_small,
    lookup_join,
    union_all,
    with_group_totals,
)
from cataloom.operators.tasks import map_partitions, to_tuples
from cataloom.session import checkpoint, new_scratch_path
from cataloom.sources.database import (
    PATH_HASH,
    Database,
    PartStaging,
    Staging,
    resolve_database,
    insert_rows,
    move_files,
)
from cataloom.sources.filesystem import FileSystem
from cataloom.sources.parquet import literal_rows, table_path
from cataloom.sources.store import open_catalog
from cataloom.tables import EXPORTED_TABLES, FILES, Table

FILES_PER_TRANSACTION = 500

# The address may contain a password. Spark redacts config keys containing "secret" from its logs.
ADDRESS_SETTING = "spark.cataloom.database.secret"


def publish_catalog(
    spark: SparkSession,
    catalog_dir: str,
    database: Database | str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert every file into a database, keyed by path, and replace its child rows.

    The database address, an ODBC connection string or `sqlite:<path>`, comes from `database` or the session config
    `spark.cataloom.database.secret`. If neither is set, the SQLite file `catalog.db` is created in `output_dir`.

    Publishing is idempotent and atomic per file. Rejected files are appended to the `refused_files` table
    with the reason. Returns, for each table, the source row count and the database's row count for the
    files published by this run.
    """
    output_dir = output_dir or new_scratch_path(spark, "published")
    database = (
        database
        or spark.conf.get(ADDRESS_SETTING, None)
        or _file_address(spark, output_dir)
    )
    if isinstance(database, str):
        database = resolve_database(database)
    catalog = open_catalog(spark, catalog_dir)
    table_dfs = {table: catalog.read(table) for table in EXPORTED_TABLES}
    checked_files = checkpoint(
        table_dfs[FILES]
        .select("file_id")
        .join(_find_invalid_files(table_dfs), "file_id", "left")
    )
    valid_files = checked_files.filter("reason IS NULL AND file_id IS NOT NULL").select(
        "file_id"
    )
    invalid_files = checked_files.filter("reason IS NOT NULL")
    # Orphan rows are safe to stage because they are never published. Filtering them out would shuffle every row.
    staging_rows = lookup_join(
        _build_staging_rows(table_dfs),
        broadcast_if_small(invalid_files.select("file_id")),
        ["file_id"],
        "anti",
    )

    database.create_tables()
    with database.staging() as staging:
        _stage(staging_rows.filter("file_id IS NOT NULL"), database, staging)
        rejected_files = _publish_staged_files(valid_files, database, staging)
        _log_rejected_files(rejected_files.unionByName(invalid_files), output_dir)
        published_counts = staging.published_counts()

    table_names = [table.name for table in EXPORTED_TABLES]
    return (
        row_counts(table_dfs.get, EXPORTED_TABLES, "source_rows")
        .join(
            literal_rows(
                spark, table_name=table_names, published_rows=published_counts
            ),
            "table_name",
        )
        .withColumn("refused_rows", F.expr("source_rows - published_rows"))
    )


def _file_address(spark: SparkSession, folder: str) -> str:
    """Return a SQLite address in `folder`. Tasks write to it directly, so it must be mounted on every executor."""
    scheme, _, local_path = FileSystem(spark, folder).qualified(folder).partition(":")
    if scheme != "file":
        raise ValueError(
            f"Name a database, or set {ADDRESS_SETTING}: {folder} can't hold a database file"
        )
    Path(local_path).mkdir(parents=True, exist_ok=True)
    return f"sqlite:{local_path}/catalog.db"


def _find_invalid_files(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Find files with a value over its length limit, or with a duplicate path that would overwrite another file."""

    def length_violation(table: Table) -> Column:
        limited_fields = (field for field in table.fields if field.limit)
        return F.coalesce(
            *(
                F.when(
                    exceeds_utf16_length(f.name, f.limit),
                    f"{table.name}.{f.name} is too long",
                )
                for f in limited_fields
            )
        )

    length_checks = (
        df.select("file_id", length_violation(table).alias("reason"))
        for table, df in table_dfs.items()
    )
    duplicate_check = with_group_totals(
        table_dfs[FILES], ["file_path"], F.min("file_id").alias("first_id")
    ).selectExpr(
        "file_id",
        "if(file_id > first_id, 'has the path of file ' || first_id, NULL) AS reason",
    )
    violations = union_all([*length_checks, duplicate_check]).filter(
        "reason IS NOT NULL"
    )
    return violations.groupBy("file_id").agg(F.min("reason").alias("reason"))


def _log_rejected_files(rejected_files: DataFrame, output_dir: str) -> None:
    """Log rejected files. Uses append mode so that a rerun with the same output folder doesn't fail."""
    rejected_files.write.mode("append").parquet(table_path(output_dir, "refused_files"))


def _staging_slot_exprs(table: Table) -> dict[str, str]:
    """Map shared staging column names to the SQL expressions for a table's staged fields, in field order."""
    slots, type_counts = {}, Counter()
    for field in Staging.fields(table):
        slot_type = "string" if field.type == "timestamp_ntz" else field.type
        if field.name in ("file_id", table.id_column):
            slots["file_id" if field.name == "file_id" else "row_id"] = field.name
        else:
            type_counts[slot_type] += 1
            slots[f"{slot_type}_{type_counts[slot_type]}"] = (
                f"{slot_type}({field.name})"
            )
    return slots


def _build_staging_rows(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Union all tables into one DataFrame, tagging each row with its `table_number`.

    The tables share a few columns of each type, because even a null column adds overhead to every row.
    """

    def to_staging_schema(table: Table, rows: DataFrame) -> DataFrame:
        if table is FILES:
            rows = rows.withColumn(PATH_HASH.name, path_hash("file_path"))
        slot_exprs = (
            f"{expr} AS {slot}" for slot, expr in _staging_slot_exprs(table).items()
        )
        return rows.selectExpr(
            f"{EXPORTED_TABLES.index(table)} AS table_number", *slot_exprs
        )

    return union_all(to_staging_schema(table, df) for table, df in table_dfs.items())


def _stage(rows: DataFrame, database: Database, staging: Staging) -> None:
    """Load all staging tables in a single job to limit the number of open connections."""
    inserts = [
        (staging.insert_statement(table), list(_staging_slot_exprs(table)))
        for table in EXPORTED_TABLES
    ]
    connect = database.connect

    def insert_batch(connection, batch: pa.RecordBatch) -> None:
        for table_number, (statement, slots) in enumerate(inserts):
            table_batch = batch.select(slots).filter(
                pc.equal(batch["table_number"], table_number)
            )
            if values := list(to_tuples([table_batch])):
                insert_rows(connection, statement, values)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(connect()) as connection:
            for batch in batches:
                insert_batch(connection, batch)
                yield pa.record_batch({"sent": [len(batch)]})

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, connection = staging.new_part()
        with closing(connection):
            for batch in batches:
                insert_batch(connection, batch)
        yield pa.record_batch({"part": [part]})

    if isinstance(staging, PartStaging):
        # Sort by the staging key so that inserts append and later reads are sequential.
        sorted_rows = rows.repartition("file_id").sortWithinPartitions(
            "file_id", "row_id"
        )
        staging.parts = [
            part
            for (part,) in sorted_rows.mapInArrow(write_part, "part string").collect()
        ]
    else:
        # Coalescing would run every partition of the upstream join in these few tasks and exhaust their memory.
        rows.repartition(database.max_connections, "row_id").mapInArrow(
            write_batches, "sent bigint"
        ).agg(F.sum("sent")).first()


def _publish_staged_files(
    files: DataFrame, database: Database, staging: Staging
) -> DataFrame:
    """Move staged files into the target tables and return the rejected files. Runs when the result is evaluated."""
    statements = staging.move_statements()
    connect = database.connect
    rejection_schema = "file_id bigint, reason string"

    def move_in_batches(connection, file_ids: Iterable[int]) -> Iterator[tuple]:
        for batch in batched(file_ids, FILES_PER_TRANSACTION):
            yield from move_files(connection, statements, batch)

    def move_file_range(rows: Iterator[tuple]) -> Iterator[tuple]:
        with closing(connect()) as connection:
            yield from move_in_batches(connection, (file_id for (file_id,) in rows))

    def move_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (part,) in rows:
            with closing(staging.connect_with(part)) as connection:
                yield from move_in_batches(connection, staging.file_ids(connection))

    if isinstance(staging, PartStaging):
        parts = files.sparkSession.range(1).select(
            F.explode(F.lit(list(staging.parts)).cast("array<string>"))
        )
        return map_partitions(
            parts.repartition(database.max_connections), move_parts, rejection_schema
        )
    file_ranges = files.repartitionByRange(
        database.max_connections, "file_id"
    ).sortWithinPartitions("file_id")
    return map_partitions(file_ranges, move_file_range, rejection_schema)
