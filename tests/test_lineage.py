"""Tests for column lineage against manually derived expected results."""

import pytest

from cataloom import jobs
from cataloom.operators import traversal
from tests.plain_lineage import trace_model
from tests.support import to_multiset, run_sql, write_tables

SOURCE = 'OData.Feed("s")'
OTHER_SOURCE = 'OData.Feed("u")'
MERGE = f'Table.NestedJoin(S, {{"k"}}, {OTHER_SOURCE}, {{"k"}}, "J")'
UNKNOWN = ("unknown", None)
UNTRACED = ("untraced", None)
FROM_NOTHING = ("computed", None)

# Maps each Power Query step on source S to the expected (derivation, `target.column`) pairs for selected columns.
STEPS = {
    'Table.AddIndexColumn(S, "Index", 1)': {
        "Index": [FROM_NOTHING],
        "a": [("copied", "s.a")],
    },
    'Table.Group(S, {"k"}, {{"Total", each List.Sum([amt]), type number}, {"n", each Table.RowCount(_)}})': {
        "Total": [("computed", "s.amt")],
        "n": [FROM_NOTHING],
        "k": [("copied", "s.k")],
        "amt": [UNTRACED],
    },
    'Table.SplitColumn(S, "Name", Splitter.SplitTextByDelimiter(", ("), {"First", "Last"})': {
        "First": [("computed", "s.Name")],
        "Name": [UNTRACED],
    },
    'Table.CombineColumns(S, {"a", "b"}, f, "Full")': {
        "Full": [("computed", "s.a"), ("computed", "s.b")],
        "a": [UNTRACED],
    },
    'Table.UnpivotOtherColumns(S, {"k"}, "Attribute", "Value")': {
        "Value": [FROM_NOTHING],
        "k": [("copied", "s.k")],
        "x": [UNTRACED],
    },
    'Table.ExpandRecordColumn(S, "r", {"x"}, {"r.x"})': {
        "r.x": [("computed", "s.r")],
        "r": [UNTRACED],
    },
    f'Table.ExpandTableColumn({MERGE.replace("Nested", "FuzzyNested")}, "J", {{"x", "y"}}, {{"x", "J.y"}})': {
        "x": [("copied", "u.x")],
        "J.y": [("renamed", "u.y")],
        "k": [("copied", "s.k")],
    },
    MERGE: {"J": [UNKNOWN]},
    f'Table.ExpandTableColumn(Table.Combine({{Table.RenameColumns({MERGE}, {{{{"J", "K"}}}}), S}}), "K", {{"x"}})': {
        "x": [("copied", "u.x"), ("computed", "s.K")]
    },
    f"""Table.ExpandTableColumn(
        Table.ExpandTableColumn(Table.NestedJoin(S, "k", {MERGE}, "k", "Outer"), "Outer", {{"J"}}), "J", "x")""": {
        "x": [("copied", "u.x")]
    },
    'Table.TransformColumns(S, {{"a", Text.Upper, type text}})': {
        "a": [("computed", "s.a")],
        "b": [("copied", "s.b")],
    },
    'Table.ReplaceValue(S, null, each [ #"b c" ], Replacer.ReplaceValue, {"a"})': {
        "a": [("computed", "s.a"), ("computed", "s.b c")]
    },
    'Table.AddColumn(S, "X", each Rates{0}[rate] * [ a ] + [x = 1][y])': {
        "X": [("computed", "s.a"), UNKNOWN]
    },
    f'Table.AddColumn(S, "X", each {"f(1, " * 200}[a]{")" * 200} + [b])': {
        "X": [("computed", "s.a"), ("computed", "s.b")]
    },
    f"{'Table.Buffer(' * 200}S{')' * 200}": {"a": [("copied", "s.a")]},
    'Table.Combine({S, Table.AddColumn(S, "a", each [b])})': {
        "a": [("copied", "s.a"), ("computed", "s.b")]
    },
    'Table.Sort/* , ) */(S, "a") // ), (\n': {"a": [("copied", "s.a")]},
    'Table.Pivot(S, {"x"}, "k", "v")': {"x": [UNKNOWN]},
    'Table.AddIndexColumn(Table.Transpose(S), "Index")': {
        "Index": [FROM_NOTHING],
        "a": [UNKNOWN],
    },
    "Table.SelectColumns(S, Wanted)": {"a": [UNKNOWN]},
    'Table.RenameColumns(S, {{"a", "b" & "c"}})': {"a": [UNKNOWN]},
    "Table.SelectColumns(S, {})": {"a": [UNTRACED]},
    "Table.Buffer(S) & S": {"a": [UNKNOWN]},
    "Table.Buffer(S]": {"a": [UNKNOWN]},
    "if true then S else S": {"a": [UNKNOWN]},
    "s": {"a": [UNKNOWN]},
    f"Later, Later = {OTHER_SOURCE}": {"a": [UNKNOWN]},
    f"S, S = {OTHER_SOURCE}, R = S": {"a": [("copied", "u.a")]},
}


def test_steps_are_traced_or_marked_unknown(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        catalog_queries=[
            {
                "file_id": file_id,
                "table_name": "T",
                "expression": f"let S = {SOURCE}, R = {step} in R",
            }
            for file_id, step in enumerate(STEPS)
        ],
        catalog_columns=[
            {"file_id": file_id, "table_name": "T", "column_name": name}
            for file_id, columns in enumerate(STEPS.values())
            for name in columns
        ],
    )
    actual = {step: {name: [] for name in columns} for step, columns in STEPS.items()}
    for row in jobs.column_source_lineage(spark, input_dir).collect():
        origin = row.derivation, row.target and f"{row.target}.{row.source_column}"
        actual[list(STEPS)[row.file_id]][row.column_name].append(origin)
    for step, columns in STEPS.items():
        assert {
            name: to_multiset(origins) for name, origins in actual[step].items()
        } == {name: to_multiset(origins) for name, origins in columns.items()}, step


QUERIES = [
    (
        "Raw",
        """let
            // Source = Sql.Database("retired", "db"),
            Source = Sql.Database(Server, "db"),
            Picked = Source{[Schema="dbo",Item="Orders"]}[Data],
            #"Re, named" = Table.RenameColumns(Picked, {{"qty", "Units"}, {"a", "b"}, {"b", "a"}})
        in #"Re, named" """,
    ),
    (
        "Shops",
        'Table.RenameColumns(Csv.Document(File.Contents("/shops.csv")), {{"town", "City"}})',
    ),
    (
        "Orders",
        """let
            Raw = Raw,
            Merged = Table.NestedJoin(Raw, {"shop"}, Shops, {"id"}, "Shop", JoinKind.LeftOuter),
            Opened = Table.ExpandTableColumn(Merged, "Shop", {"City"}, {"Shop City"}),
            Priced = Table.AddColumn(Opened, "Total", each let x = [Units], y = [Price in EUR] in x * y, type number),
            Stamped = Table.AddColumn(Priced, "Loaded", each DateTime.LocalNow()),
            Copied = Table.DuplicateColumn(Stamped, "Units", "Units 2"),
            Unused = Table.RenameColumns(Copied, {{"zzz", "Units"}}),
            Trimmed = Table.RemoveColumns(Copied, {"secret"})
        in Trimmed""",
    ),
    ("Typed", 'let Source = Table.FromRows({{1}}, {"n"}) in Source'),
    (
        "Both",
        'let Few = Table.SelectColumns(Shops, {"City"}), All = Table.Combine({Few, Raw}) in All',
    ),
    ("Parts", "Raw"),
    ("Parts", "Raw"),
    ("Parts", "Shops"),
    (
        "Filtered",
        'Table.SelectRows(Folder.Files("/drop"), each [Size] > Number.From(Web.Contents("/limit")))',
    ),
    ("Loop", "let Source = Loop in Source"),
    ("Cut", 'let Source = Table.RenameColumns(Raw, {{"x'),
    ("Null", None),
    ("Empty", ""),
]

ORDERS_SOURCE = ("Raw", "Sql.Database", "main", "Orders")
SHOPS_SOURCE = ("Shops", "File.Contents", "/shops.csv", None)
NO_SOURCE = (None,) * 5

EXPECTED_LINEAGE = [
    ("Orders", "shop", "copied", *ORDERS_SOURCE, "shop"),
    ("Orders", "Units", "renamed", *ORDERS_SOURCE, "qty"),
    ("Orders", "Units 2", "renamed", *ORDERS_SOURCE, "qty"),
    ("orders", "a", "renamed", *ORDERS_SOURCE, "b"),
    ("Orders", "Shop City", "renamed", *SHOPS_SOURCE, "town"),
    ("Orders", "Total", "computed", *ORDERS_SOURCE, "qty"),
    ("Orders", "Total", "computed", *ORDERS_SOURCE, "Price in EUR"),
    ("Orders", "Loaded", "computed", *NO_SOURCE),
    ("Orders", "secret", "untraced", *NO_SOURCE),
    ("Orders", "qty", "untraced", *NO_SOURCE),
    ("Typed", "n", "entered", "Typed", None, None, None, "n"),
    ("Both", "City", "renamed", *SHOPS_SOURCE, "town"),
    ("Both", "City", "copied", *ORDERS_SOURCE, "City"),
    ("Both", "Units", "renamed", *ORDERS_SOURCE, "qty"),
    ("Parts", "City", "renamed", *SHOPS_SOURCE, "town"),
    ("Parts", "City", "copied", *ORDERS_SOURCE, "City"),
    ("Filtered", "Size", "copied", "Filtered", "Folder.Files", "/drop", None, "Size"),
    ("Loop", "x", "untraced", *NO_SOURCE),
    ("Cut", "x", "unknown", *NO_SOURCE),
    ("Null", "x", "unknown", *NO_SOURCE),
    ("Empty", "x", "unknown", *NO_SOURCE),
    ("Calendar", "Date", "no_query", *NO_SOURCE),
]


@pytest.mark.parametrize("by_joins", [False, True])
def test_columns_are_traced_through_renames_merges_and_query_references(
    spark, tmp_path, monkeypatch, by_joins
):
    if by_joins:
        monkeypatch.setattr(traversal, "SHARE_SIZE", 1)
        monkeypatch.setattr(traversal, "MAX_SIZE_IN_TASK", 1)
    input_dir = write_tables(
        tmp_path,
        catalog_queries=[
            {"file_id": 1, "table_name": name, "expression": code}
            for name, code in QUERIES
        ],
        catalog_parameters=[
            {"file_id": 1, "parameter_name": "Server", "expression": '"Main" meta []'}
        ],
        catalog_columns=[
            {"file_id": 1, "table_name": t, "column_name": c}
            for t, c in {row[:2] for row in EXPECTED_LINEAGE}
        ],
    )
    assert to_multiset(
        jobs.column_source_lineage(spark, input_dir).drop("column_id", "file_id")
    ) == to_multiset(EXPECTED_LINEAGE)


def test_column_lineage_covers_all_columns_and_uses_subset_of_query_sources(
    spark, data_dir
):
    lineage_rows = jobs.column_source_lineage(spark, data_dir).collect()
    assert (
        len({row.column_id for row in lineage_rows})
        == spark.read.parquet(f"{data_dir}/catalog_columns.parquet").count()
    )

    def get_sources(rows):
        return {
            (row.file_id, row.table_name.lower(), row.connector, row.target)
            for row in rows
            if row.connector
        }

    assert get_sources(lineage_rows) <= get_sources(
        jobs.query_source_lineage(spark, data_dir).collect()
    )


def test_shaped_column_lineage_matches_recursive_reference(spark, sample_dir):
    models_query = """
        SELECT (SELECT list((table_name, expression)) FROM shaped_queries q WHERE q.file_id = c.file_id),
               list((column_id, table_name, column_name))
        FROM shaped_columns c GROUP BY file_id
    """
    expected = [
        row
        for queries, columns in run_sql(models_query, sample_dir)[1]
        for row in trace_model(queries or [], columns)
    ]
    lineage_df = jobs.shaped_column_lineage(spark, sample_dir).drop(
        "file_id", "table_name", "column_name", "target"
    )
    assert to_multiset(lineage_df.distinct()) == to_multiset(expected)
