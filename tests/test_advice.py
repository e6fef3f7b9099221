"""Test the model recommendation reports against hand-computed results."""

from cataloom import jobs
from tests.support import assert_matches_sql, to_multiset, write_tables


def test_suggests_common_relationship_for_models_missing_it(spark, tmp_path):
    def make_relationship(file_id, source, target):
        endpoints = zip(
            ("from_table", "from_column", "to_table", "to_column"),
            (*source.split(), *target.split()),
        )
        return {"file_id": file_id, **dict(endpoints)}

    columns = [
        {"file_id": file_id, "table_name": table, "column_name": column}
        for file_id in range(1, 8)
        for table, column in (
            ("Sales", "Day"),
            ("SALES", "day"),
            ("Date", "Key"),
            ("Sales", "Shop"),
            ("Shop", "Id"),
        )
        if (file_id, table) != (7, "Date")
    ]
    relationships = [
        *(
            make_relationship(file_id, "sales day", "DATE key")
            for file_id in (1, 2, 3, 3)
        ),
        *(make_relationship(file_id, "Sales Shop", "Shop Id") for file_id in (1, 2, 3)),
        make_relationship(4, "Date Other", "Sales"),
        make_relationship(5, "Sales Day", "Shop Id"),
    ]
    folder = write_tables(
        tmp_path, catalog_columns=columns, catalog_relationships=relationships
    )
    suggestions_df = jobs.suggest_relationships(spark, folder)
    assert to_multiset(suggestions_df) == to_multiset(
        [(file_id, "sales", "day", "date", "key", 3, 6) for file_id in (5, 6)]
    )
    assert_matches_sql(suggestions_df, "suggest_relationships", folder)


def test_queries_referenced_only_by_each_other_are_unused(spark, tmp_path):
    queries = {
        "sales": "Stage // Old",
        "Stage": "Root",
        "Root": "1",
        "Old": "Older & Root",
        "Older": "Old",
        "Blank": None,
    }
    folder = write_tables(
        tmp_path,
        catalog_tables=[
            {"file_id": 1, "table_name": "Sales", "is_calculated_table": False}
        ],
        catalog_queries=[
            {"file_id": file_id, "table_name": name, "expression": expression}
            for file_id in (1, 2)
            for name, expression in queries.items()
        ],
    )
    assert to_multiset(
        jobs.unused_queries(spark, folder).drop("query_id")
    ) == to_multiset([(1, "Old"), (1, "Older"), (1, "Blank")])


def test_same_formula_with_different_name_is_duplicate_measure(spark, tmp_path):
    measures = [
        (1, "Total", "SUM(T[x])"),
        (1, "TOTAL", "SUM(T[x])"),
        (1, "Copy", "sum( t[X] ) // again"),
        (2, "Elsewhere", "SUM(T[x])"),
        *(
            (1, name, expression)
            for name, expression in (
                ("a", '"A"'),
                ("b", '"a"'),
                ("c", ""),
                ("d", " "),
                ("e", None),
            )
        ),
    ]
    rows = [
        dict(zip(("file_id", "measure_name", "expression"), values))
        for values in measures
    ]
    duplicates_df = jobs.duplicate_measures(
        spark, write_tables(tmp_path, catalog_measures=rows)
    )
    assert to_multiset(duplicates_df) == to_multiset([(3, 1, "Copy", 1, "Total")])
