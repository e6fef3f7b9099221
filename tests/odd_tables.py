"""Generate small fuzz tables of edge-case rows. All names, formulas and malformed code are synthetic."""

import hashlib
import random
from datetime import datetime, timedelta
from pathlib import Path

from cataloom.tables import FRAME_TABLES, ROW_COUNT, STATISTICS, Field, Table
from tests.support import make_record, make_scan, make_stored_file, write_tables

TABLE_NAMES = [
    "Date",
    "date",
    "Sales",
    "O'Neil",
    "在庫",
    " Pad",
    "T_1",
    "Größe",
    "LocalDateTable_1",
    "",
]
NAMES = [
    "Net Amount",
    "net_amount",
    "a]b",
    "Margin",
    "MARGIN",
    "Ü 📈",
    "id",
    " id",
    "x--y",
    "￮",
    "",
]
QUERY_NAMES = ["Sales", "sales", "Stage 1", 'say "hi"', "Server", "a.b", "Root"]
PATHS = [
    *(
        f"/reports/{subdir}/r{number}.pbix"
        for subdir in ("fin/a", "Fin/a", "共有 100%/#b")
        for number in range(3)
    ),
    "bare.pbix",
    "/top.pbix",
    "//twice//x.pbix",
    "/reports/fin/upper.PBIX",
    "/reports/fin/old.pbix.bak",
    "/reports/" + "📈" * 125 + ".pbix",
    "/reports/" + "📈" * 126 + ".pbix",
    "/deep" * 205 + "/x.pbix",
]

VALID_VALUES = {
    "string": [*TABLE_NAMES[:4], "nan", " ", "two\nlines", 'q"uote\\'],
    "boolean": ["True", "FALSE", "1", "0", "0.0", "-1", "", "no", "0.00"],
    "bigint": [
        "12",
        "12.0",
        "-12.7",
        "-0.5",
        "007",
        "9223372036854775807.9",
        "-9223372036854775808",
    ],
    "timestamp_ntz": [
        "2024-02-29 08:00:00",
        "2026-03-29T02:30:00.25",
        "1999-12-31 23:59:59.999999",
    ],
}
INVALID_VALUES = {
    "string": ["x" * 51, "📈" * 50, "📈" * 51, "x" * 255, "📈" * 128, None, "NaN"],
    "boolean": ["?"],
    "bigint": [
        "n/a",
        "",
        " 1",
        "1\n",
        "+1",
        "1e3",
        "1.",
        ".5",
        "١٢",
        "9223372036854775808",
    ],
    "timestamp_ntz": [
        "2023-02-29 08:00:00",
        "2024-01-01",
        "2024-01-01 24:00:00",
        "2024-01-01 08:00:00Z",
    ],
}

FORMULA_FRAGMENTS = [
    *(
        "SUM(",
        "sum \n(",
        "P.INC(",
        "1x(",
        "_f(",
        "IF/**/(",
        ")",
        ", ",
        " ",
        "\t",
        "\n",
        "-",
        "/",
        "*",
        "a.",
        "é",
    ),
    *(
        '"Text [id] ""x"""',
        "// [id]\n",
        "-- SUM([id])\n",
        "/* [id] */",
        "/*/",
        '"',
        "'",
        "[",
        "]",
        "]]",
        "''",
    ),
]
QUERY_FRAGMENTS = [
    *(
        "let ",
        " in ",
        " ",
        "\n",
        ",",
        ")",
        "(",
        " & ",
        "#",
        "x",
        ".",
        '"',
        "/*",
        "// Sales\n",
        '"Sales"',
    ),
    *(
        'Sql.Database("Main", "db")',
        'Sql.Database /* x */ ( // y\n "A""b" )',
        "Sql.Database(Server,",
    ),
    *(
        'Web.Contents(#"Stage 1")',
        'File.Contents(Root & "/x")',
        'Web.Contents(File.Contents("/Y"))',
    ),
    *(
        'My.Sql.Database("no")',
        'sql.database("no")',
        'Folder.Files("")',
        "OData.Feed(a.b)",
        "Odbc.DataSource(",
    ),
]


def write_fuzz_tables(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    scans = _random_scans(rng)
    return write_tables(
        folder,
        file_scans=scans,
        extract_records=_random_records(rng),
        **_random_catalog(rng),
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 6)
    return rng.sample(rows, len(rows))


def _random_scans(rng: random.Random) -> list[dict]:
    choice = rng.choice
    scans = []
    for scan_id in range(90):
        # Many scans share a start time, and some start in the hour skipped by daylight saving time.
        started_at = datetime(
            2026,
            choice([1, 3]),
            choice([18, 19, 29]),
            choice([0, 2, 3]),
            choice([0, 30]),
        )
        overrides = {
            "started_at": started_at,
            "finished_at": choice(
                [None, *(started_at + timedelta(microseconds=n) for n in range(-2, 9))]
            ),
            "content": choice([None, b"", *[b"a", b"b", b"c"] * 3]),
            "parser_version": choice([None, "1.6", "2.0"]),
            "error_kind": choice(
                [*[None] * 9, "live_connection", "no_model", "timeout", ""]
            ),
            "error_text": choice(
                [
                    None,
                    "",
                    "gave up after 12 s\n at line 3",
                    "gave up after 7 s",
                    "\nonly a trace",
                ]
            ),
            "connection_type": choice([None, "Gateway"]),
            "database_name": choice([None, "a, database=b"]),
            "table_names": choice(
                [None, [], [None, "x" * 256], *[rng.choices(TABLE_NAMES[:5], k=4)] * 12]
            ),
            "metadata": choice(
                [
                    None,
                    [],
                    [("k" * 256, "v")],
                    *[[(None, None), ("k", "NaN"), ("k", "")]] * 8,
                ]
            ),
        }
        scans.append(
            make_scan(
                scan_id, PATHS[0] if scan_id % 3 == 0 else choice(PATHS), **overrides
            )
        )
    return _with_duplicates(rng, scans)


def _random_records(rng: random.Random) -> list[dict]:
    records = []
    for scan_id in range(5, 95):
        valid_only = rng.random() < 0.75
        for table in rng.sample(FRAME_TABLES, 6):
            ordinals = rng.choice([[0], [0, 1, 2], [1, 2], [0, 63, 64, 70_000]])
            records += [
                make_record(
                    scan_id, table.frame, n, *_random_cells(rng, table, valid_only)
                )
                for n in ordinals
            ]
        records += [
            make_record(scan_id, "Schema", 0),
            make_record(scan_id, "row_filters", 0, Name="x", Rule=None),
        ]
    return _with_duplicates(rng, records)


def _random_cells(rng: random.Random, table: Table, valid_only: bool) -> list[tuple]:
    def random_value(field: Field) -> str | None:
        null_values = (
            []
            if field.required and field.name != "metadata_key"
            else [None, "NaN", "NaT"]
        )
        if field.name == "expression":
            return rng.choice(["1", "1", "1", None])
        return rng.choice(
            VALID_VALUES[field.type]
            + null_values
            + ([] if valid_only else INVALID_VALUES[field.type])
        )

    cells = rng.sample(
        [("Extra", "1"), ("Extra", None), ("extra", " é\t"), (None, "x"), ("", "NaT")],
        2,
    )
    for field in (*table.value_fields, *[ROW_COUNT] * (table is STATISTICS)):
        for _ in range(
            rng.choice([1, 1, 2, 1 if field.required and valid_only else 0])
        ):
            convert_case = rng.choice([str, str.lower, str.upper])
            cells.append(
                (convert_case(rng.choice(field.spellings)), random_value(field))
            )
    return rng.sample(cells, len(cells))


def _random_formula(rng: random.Random) -> str | None:
    def random_reference() -> str:
        table = rng.choice(TABLE_NAMES[:5])
        qualifier = rng.choice(["", "", table, "'" + table.replace("'", "''") + "'"])
        return f" {qualifier}[{rng.choice(NAMES).replace(']', ']]')}]"

    fragments = [
        rng.choice([random_reference(), rng.choice(FORMULA_FRAGMENTS)])
        for _ in range(rng.randrange(7))
    ]
    return rng.choice([None, *["".join(fragments)] * 12])


def _random_query(rng: random.Random) -> str | None:
    names = [*(f" {name} " for name in QUERY_NAMES), '#"Stage 1"', '#"say ""hi"""']
    return rng.choice(
        [
            None,
            *["".join(rng.choices(QUERY_FRAGMENTS + names, k=rng.randrange(9)))] * 12,
        ]
    )


def _random_model(rng: random.Random) -> dict[str, list[dict]]:
    choice, flags = rng.choice, [True, False, None]
    tables = rng.sample(TABLE_NAMES, 7)

    def random_rows(count: int, **choices: list) -> list[dict]:
        return [
            {name: choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]

    sizes = [None, 0, 5, 5, 900]
    formulas = [_random_formula(rng) for _ in range(20)]
    queries = [_random_query(rng) for _ in range(20)]
    return {
        "catalog_tables": random_rows(
            9,
            table_name=tables,
            is_calculated_table=[True, False, False],
            table_row_count=sizes,
        ),
        "catalog_columns": random_rows(
            14,
            table_name=TABLE_NAMES[:5],
            column_name=NAMES,
            data_type=[None, "", "Int64", "int64"],
            is_hidden=flags,
            is_key=flags,
            sort_by_column=[*[None] * 20, *NAMES],
        ),
        "catalog_measures": random_rows(
            8,
            table_name=[None, *TABLE_NAMES[:5]],
            measure_name=NAMES[2:9],
            expression=formulas,
            format_string=[None, "", "0"],
            is_hidden=flags,
            description=[None, " \t\r\n", " ", "text"],
        ),
        "catalog_calc_tables": random_rows(2, table_name=tables, expression=formulas),
        "catalog_queries": random_rows(7, table_name=QUERY_NAMES, expression=queries),
        "catalog_parameters": random_rows(
            4,
            parameter_name=QUERY_NAMES,
            expression=[None, '"Srv" meta []', ' /* c */ "a""b"', '"open', '#"n"', "7"],
        ),
        "catalog_relationships": random_rows(
            rng.randrange(14),
            from_table=[None, *tables * 3],
            from_column=[None, *NAMES[3:7]],
            to_table=[None, *tables * 3],
            to_column=[None, *NAMES[3:7]],
            cardinality=[None, "M:1", "m:M"],
            cross_filter_direction=[None, "Single", "Single", "BOTH"],
            is_active=[True, True, *flags],
        ),
        "catalog_statistics": random_rows(
            rng.choice([0, 1, 15, 15]),
            table_name=[None, "LocalDateTable_1", *TABLE_NAMES[:3]],
            column_name=[None, *NAMES[:5]],
            cardinality=[-1, *sizes],
            total_size_bytes=sizes,
            data_size_bytes=sizes,
            dictionary_size_bytes=sizes,
        ),
        "catalog_metadata": random_rows(
            3,
            metadata_key=["AuthoringVersion", "Culture", "culture"],
            metadata_value=[None, "None", "NONE", "en-US"],
        ),
    }


def _random_catalog(rng: random.Random) -> dict[str, list[dict]]:
    messages = [
        None,
        "connection_type=None, database=x, database=\ny",
        "connection_type=GW, database=None",
        "?",
    ]
    paths = (
        PATHS[:12:2]
        + PATHS[9:12:2]
        + [f"/reports/hr/kept{number}.pbix" for number in range(16)]
    )
    files = [
        make_stored_file(
            file_id,
            path,
            file_size_bytes=rng.choice([None, 1]),
            file_hash=rng.choice(
                [
                    None,
                    *(hashlib.sha256(content).hexdigest() for content in (b"a", b"b")),
                ]
            ),
            scan_started_at=datetime(2025, rng.choice([6, 7]), 1),
            status=rng.choice(
                [
                    *["Success"] * 4,
                    "LiveConnection",
                    "LiveConnection",
                    "Pending",
                    "success",
                ]
            ),
            error_message=rng.choice(messages),
        )
        for file_id, path in enumerate(paths)
    ]
    # The lowest file IDs have no child rows and the highest have no parent row. Many duplicate an earlier model.
    models, child_tables = [_random_model(rng)], {}
    for file_id in range(2, 30):
        model = dict(rng.choice([_random_model(rng), rng.choice(models)]))
        model["catalog_columns"] = model["catalog_columns"][rng.choice([0, 0, 1, 2]) :]
        models.append(model)
        for name, rows in model.items():
            child_tables.setdefault(name, []).extend(
                row | {"file_id": file_id} for row in rows
            )
    return {"catalog_files": files} | {
        name: _with_duplicates(rng, rows) for name, rows in child_tables.items()
    }
