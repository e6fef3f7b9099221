import pytest

from cataloom import jobs
from cataloom.sources.store import TableStore
from cataloom.tables import (
    CATALOG_TABLES,
    FILES,
    MEASURES,
    METADATA,
    RAW_EXTRACTS,
    STATISTICS,
    TABLES,
)
from tests.support import (
    to_multiset,
    make_record,
    make_scan,
    make_stored_file,
    write_tables,
)

FIELD_ALIASES = [
    "catalog_measures.expression=Formula",
    "catalog_statistics.cardinality=It's\\Distinct",
]


def test_backfills_from_new_aliases_and_skips_files_with_invalid_values(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path,
        catalog_files=[make_stored_file(1, "/undumped.pbix")],
        catalog_measures=[{"file_id": 1, "measure_name": "stored"}],
        file_scans=[
            make_scan(1, "/good.pbix", table_names=["T"]),
            make_scan(2, "/bad.pbix"),
        ],
        extract_records=[
            make_record(1, "dax_measures", -2, Name="drifted", FORMULA="1 + 1"),
            make_record(
                1,
                "dax_measures",
                5,
                Name="known wins",
                Expression=None,
                Formula="unused",
            ),
            make_record(1, "dax_measures", 9, Name="missing", Formula="NaN"),
            make_record(1, "statistics", 0, ("it's\\distinct", "12.7"), Table="T"),
            make_record(1, "metadata", 0, Key="k", Value="v"),
            make_record(2, "dax_measures", 0, Name="kept", Formula="2"),
            make_record(2, "statistics", 0, ("It's\\Distinct", "n/a")),
        ],
    )

    def snapshot_catalog():
        return {
            table: to_multiset(TableStore(spark, folder).read(table))
            for table in CATALOG_TABLES
        }

    jobs.harvest_catalog(spark, folder, folder)
    before = snapshot_catalog()
    assert to_multiset(
        jobs.backfill_catalog(spark, folder, FIELD_ALIASES)
    ) == to_multiset(
        [
            ("/good.pbix", "catalog_measures", 0, "expression", "1 + 1", True),
            ("/good.pbix", "catalog_statistics", 0, "cardinality", "12", True),
            ("/bad.pbix", "catalog_measures", 0, "expression", "2", False),
            ("/bad.pbix", "catalog_statistics", 0, "cardinality", None, False),
        ]
    )
    after = snapshot_catalog()
    assert to_multiset([row[3:5] for row in after[MEASURES]]) == to_multiset(
        [
            ("stored", None),
            ("drifted", "1 + 1"),
            ("known wins", None),
            ("missing", None),
            ("kept", None),
        ]
    )
    assert len({row[0] for row in after[MEASURES]}) == 5
    assert {row[4] for row in after[STATISTICS]} == {12, None}
    assert all(
        after[table] == before[table]
        for table in (FILES, TABLES, METADATA, RAW_EXTRACTS)
    )
    jobs.backfill_catalog(spark, folder, FIELD_ALIASES)
    assert snapshot_catalog() == after


@pytest.mark.parametrize(
    "spelling",
    [
        "catalog_measures.expression",
        "catalog_measures.file_id=x",
        "catalog_tables.table_name=x",
    ],
)
def test_alias_must_target_raw_extract_column(spark, empty_dir, spelling):
    with pytest.raises(ValueError, match="table.column=CellName"):
        jobs.backfill_catalog(spark, empty_dir, [spelling])
