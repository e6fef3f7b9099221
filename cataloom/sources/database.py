"""DDL and upsert statements for replicating the catalog to a relational database.

Tasks first load rows into staging tables without validation constraints, concurrently and in any order.
Files are then merged into the target tables in batches, with one database transaction per batch.
Both steps are idempotent, so failed tasks and interrupted runs are safe to retry.

SQLite allows only one writer at a time, so each task stages its rows in a separate part file,
and only the merge waits for the database's write lock.
"""

from __future__ import annotations

import shutil
import sqlite3
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from functools import partial
from pathlib import Path
from typing import NamedTuple

from cataloom.tables import EXPORTED_TABLES, FILES, TYPED_TABLES, Field, Table

# Paths are too long to index, so the unique constraint is on the path hash.
PATH_HASH = Field("file_path_hash", limit=64, required=True)

# Standard DB-API exceptions that indicate bad data rather than a connection failure.
_DATA_ERROR_NAMES = ("IntegrityError", "DataError")


class Dialect(NamedTuple):
    """Database-specific type mappings and SQL fragments."""

    types: Mapping[str, str]
    limited_text: str
    generated_key: str
    ignore_repeats: str
    table_exists: str


SQLITE = Dialect(
    types={
        "string": "TEXT",
        "bigint": "INTEGER",
        "boolean": "INTEGER",
        "timestamp_ntz": "TEXT",
    },
    limited_text="TEXT CHECK (length({name}) <= {limit})",
    generated_key="INTEGER PRIMARY KEY",
    ignore_repeats="ON CONFLICT IGNORE",
    table_exists="SELECT 1 FROM sqlite_master WHERE name = ?",
)

TRANSACT_SQL = Dialect(
    types={
        "string": "NVARCHAR(MAX)",
        "bigint": "BIGINT",
        "boolean": "BIT",
        "timestamp_ntz": "DATETIME2",
    },
    limited_text="NVARCHAR({limit})",
    generated_key="BIGINT IDENTITY PRIMARY KEY",
    ignore_repeats="WITH (IGNORE_DUP_KEY = ON)",
    table_exists="SELECT 1 WHERE OBJECT_ID(?) IS NOT NULL",
)


class Database(NamedTuple):
    """Database connection settings. `connect` opens a DB-API connection that takes `?` placeholders.

    `path` is the database file, for SQLite only.
    """

    connect: Callable
    dialect: Dialect
    max_connections: int = 8
    path: str | None = None

    def execute(self, statements: Iterable[str]) -> None:
        with closing(self.connect()) as connection:
            for statement in statements:
                connection.cursor().execute(statement)
            connection.commit()

    def first_row(self, query: str, *parameters: object) -> Sequence | None:
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(query, parameters)
            return cursor.fetchone()

    def create_tables(self) -> None:
        """Create any missing tables, with their constraints."""
        missing = [
            table
            for table in EXPORTED_TABLES
            if not self.first_row(self.dialect.table_exists, table.name)
        ]
        self.execute(
            statement
            for table in missing
            for statement in table_ddl(table, self.dialect)
        )

    def staging(self) -> Staging:
        return PartStaging(self) if self.path else Staging(self)


def resolve_database(connection_string: str) -> Database:
    """Return the Database for `sqlite:<path>`; treat anything else as an ODBC connection string."""
    scheme, _, path = connection_string.partition(":")
    return (
        sqlite_database(path)
        if scheme == "sqlite"
        else odbc_database(connection_string)
    )


def odbc_database(connection_string: str, max_connections: int = 8) -> Database:
    """Configure a Transact-SQL database. The optional `pyodbc` package must be installed on every executor."""

    def connect():
        import pyodbc

        return pyodbc.connect(connection_string)

    return Database(connect, TRANSACT_SQL, max_connections)


def sqlite_database(path: str) -> Database:
    """Configure a SQLite database. Every executor must be able to open and lock the file.

    Rows are staged in a folder next to it.
    """
    return Database(
        partial(_connect_sqlite, path), SQLITE, max_connections=4, path=path
    )


def _connect_sqlite(path: str) -> sqlite3.Connection:
    connection = sqlite3.connect(path, timeout=3600, isolation_level="IMMEDIATE")
    connection.execute("PRAGMA foreign_keys = ON")
    # 64 MB. A transaction that exceeds the page cache syncs its journal repeatedly before it commits.
    connection.execute("PRAGMA cache_size = -65536")
    return connection


def published_fields(table: Table) -> tuple[Field, ...]:
    """Return the fields to copy, excluding ids, which the database generates."""
    return (*table.value_fields, PATH_HASH) if table is FILES else table.value_fields


def table_ddl(table: Table, dialect: Dialect) -> list[str]:
    """Build the DDL statements for a table, including its constraints and index."""

    def column_ddl(field: Field) -> str:
        bounded_type = field.limit and dialect.limited_text.format(
            name=field.name, limit=field.limit
        )
        return f"{field.name} {bounded_type or dialect.types[field.type]}{' NOT NULL' * field.required}"

    columns = [
        f"{table.id_column} {dialect.generated_key}",
        *map(column_ddl, published_fields(table)),
    ]
    if table is FILES:
        return [
            f"CREATE TABLE {table.name} ({', '.join(columns)}, UNIQUE ({PATH_HASH.name}))"
        ]
    foreign_key = f"file_id {dialect.types['bigint']} NOT NULL REFERENCES {FILES.name} (file_id) ON DELETE CASCADE"
    columns.insert(1, foreign_key)
    return [
        f"CREATE TABLE {table.name} ({', '.join(columns)})",
        f"CREATE INDEX {table.name}_by_file ON {table.name} (file_id)",
    ]


class Staging:
    """Context manager that creates a run's staging tables and drops them on exit."""

    def __init__(self, database: Database):
        self._database = database
        self._prefix = f"staged_{uuid.uuid4().hex[:12]}_"
        self._moved = f"{self._prefix}moved"
        self._in_database: Sequence[Table] = EXPORTED_TABLES

    def __enter__(self) -> Staging:
        dialect = self._database.dialect
        moved_schema = f"file_id {dialect.types['bigint']}, PRIMARY KEY (file_id) {dialect.ignore_repeats}"
        self._database.execute(
            [
                *map(self._ddl, self._in_database),
                f"CREATE TABLE {self._moved} ({moved_schema})",
            ]
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        table_names = [
            *(self._prefix + table.name for table in self._in_database),
            self._moved,
        ]
        self._database.execute(f"DROP TABLE {name}" for name in table_names)

    def published_counts(self) -> Sequence[int]:
        """Return each target table's row count for the files merged in this run."""
        moved_filter = f"file_id IN (SELECT file_id FROM {self._moved})"
        count_queries = (
            f"(SELECT count(*) FROM {table.name} WHERE {moved_filter})"
            for table in EXPORTED_TABLES
        )
        return self._database.first_row(f"SELECT {', '.join(count_queries)}")

    @staticmethod
    def fields(table: Table) -> tuple[Field, ...]:
        return (*table.fields, PATH_HASH) if table is FILES else table.fields

    def _ddl(self, table: Table) -> str:
        dialect = self._database.dialect
        columns = ", ".join(
            f"{field.name} {dialect.types[field.type]}" for field in self.fields(table)
        )
        # A retried task inserts its rows again; the primary key deduplicates them.
        key = "file_id" if table is FILES else f"file_id, {table.id_column}"
        return f"CREATE TABLE {self._prefix}{table.name} ({columns}, PRIMARY KEY ({key}) {dialect.ignore_repeats})"

    def insert_statement(self, table: Table) -> str:
        return f"INSERT INTO {self._prefix}{table.name} VALUES ({', '.join('?' * len(self.fields(table)))})"

    def move_statements(self) -> list[str]:
        """Build the SQL that upserts an id range of staged files by path and replaces all their child rows."""
        source = f"{self._prefix}{FILES.name} s"
        join_cond = f"{FILES.name}.{PATH_HASH.name} = s.{PATH_HASH.name}"
        id_filter = "s.file_id BETWEEN ? AND ?"

        def format_cols(table: Table, template: str = "{0}") -> str:
            return ", ".join(
                template.format(field.name) for field in published_fields(table)
            )

        statements = [
            f"UPDATE {FILES.name} SET {format_cols(FILES, '{0} = s.{0}')} FROM {source} WHERE {join_cond} AND {id_filter}",
            f"""INSERT INTO {FILES.name} ({format_cols(FILES)}) SELECT {format_cols(FILES)} FROM {source}
                WHERE {id_filter} AND NOT EXISTS (SELECT 1 FROM {FILES.name} WHERE {join_cond})""",
            f"""INSERT INTO {self._moved}
                SELECT {FILES.name}.file_id FROM {source} JOIN {FILES.name} ON {join_cond} WHERE {id_filter}""",
        ]
        for table in TYPED_TABLES:
            statements += [
                f"""DELETE FROM {table.name} WHERE file_id IN
                    (SELECT {FILES.name}.file_id FROM {source} JOIN {FILES.name} ON {join_cond} WHERE {id_filter})""",
                f"""INSERT INTO {table.name} (file_id, {format_cols(table)})
                    SELECT {FILES.name}.file_id, {format_cols(table, 'c.{0}')}
                    FROM {source} JOIN {FILES.name} ON {join_cond}
                    JOIN {self._prefix}{table.name} c ON c.file_id = s.file_id
                    WHERE {id_filter} ORDER BY s.file_id, c.{table.id_column}""",
            ]
        return statements


class PartStaging(Staging):
    """Staging tables split across SQLite part files in a new folder next to the database.

    All rows for a given source file are in the same part.
    """

    def __init__(self, database: Database):
        super().__init__(database)
        self._in_database = ()
        self._folder = Path(database.path).absolute().with_name(f"{self._prefix}parts")
        self.parts: Sequence[str] = ()

    def __enter__(self) -> PartStaging:
        super().__enter__()
        self._folder.mkdir()
        return self

    def __exit__(self, *exc_info: object) -> None:
        # A failed job's tasks may still be writing; don't let cleanup errors mask the original failure.
        shutil.rmtree(self._folder, ignore_errors=True)
        super().__exit__(*exc_info)

    def new_part(self) -> tuple[str, sqlite3.Connection]:
        """Create an empty part file and return its name and a connection. Each task attempt gets its own."""
        part_name = f"{uuid.uuid4().hex}.db"
        connection = sqlite3.connect(self._folder / part_name)
        # A part is only read after its task has finished, so it never needs a rollback.
        connection.executescript("PRAGMA journal_mode = OFF; PRAGMA synchronous = OFF")
        connection.executescript(";".join(map(self._ddl, EXPORTED_TABLES)))
        return part_name, connection

    def connect_with(self, part_name: str) -> sqlite3.Connection:
        """Connect to the target database and attach one part's staging tables."""
        connection = self._database.connect()
        connection.execute("ATTACH ? AS part", [str(self._folder / part_name)])
        # Avoid a multi-file commit on every transaction, since the part is only read.
        connection.execute("PRAGMA part.synchronous = OFF")
        return connection

    def file_ids(self, connection: sqlite3.Connection) -> list[int]:
        """Return the sorted file ids in the connection's part."""
        cursor = connection.execute(
            f"SELECT file_id FROM {self._prefix}{FILES.name} ORDER BY file_id"
        )
        return [file_id for (file_id,) in cursor]


def insert_rows(connection, statement: str, rows: Sequence[tuple]) -> None:
    """Insert rows in one transaction, enabling ODBC array binding to avoid a round trip per row."""
    cursor = connection.cursor()
    if hasattr(cursor, "fast_executemany"):
        cursor.fast_executemany = True
    cursor.executemany(statement, rows)
    connection.commit()


def move_files(
    connection, statements: Sequence[str], file_ids: Sequence[int]
) -> Iterator[tuple[int, str]]:
    """Merge a batch of consecutive staged files in one transaction; yield (file_id, error) for rejected files.

    On a data error, the batch is rolled back and recursively bisected to isolate the invalid files.
    """
    try:
        for statement in statements:
            connection.cursor().execute(statement, (file_ids[0], file_ids[-1]))
        connection.commit()
    except Exception as error:
        connection.rollback()
        if not any(
            exc_type.__name__ in _DATA_ERROR_NAMES for exc_type in type(error).__mro__
        ):
            raise
        if midpoint := len(file_ids) // 2:
            yield from move_files(connection, statements, file_ids[:midpoint])
            yield from move_files(connection, statements, file_ids[midpoint:])
        else:
            yield file_ids[0], str(error)
