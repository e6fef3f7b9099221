import gzip
import random

import pytest

from cataloom.llm.warc import read_archives, write_archives
from cataloom.operators import groups
from tests.llm.corpora import with_colliding_columns
from tests.support import to_multiset


def record(block: bytes, length: int | None = None) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nNote: folded\r\n\tline\r\ncontent-length: %d\r\n\r\n"
    return header % (len(block) if length is None else length) + block + b"\r\n\r\n"


def make_pages(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    ).repartition(2)


@pytest.mark.parametrize("gzipped", [True, False])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, monkeypatch, gzipped
):
    monkeypatch.setattr(groups, "BROADCAST_ROWS", 100 * gzipped)
    duplicate_html = "é" * 50
    nested_warc = (record(b"inner") * 3).decode()
    large_html = random.Random(1).randbytes(300_000).hex()
    rows = [
        (5, "e", duplicate_html),
        (3, "c", duplicate_html),
        (3, "c", duplicate_html),
        (None, "n", duplicate_html),
        (6, None, None),
        (7, "g", ""),
    ]
    rows += [
        (8, "h\r\nWARC-Type: x", "y" * 99),
        (9, "i", "y" * 99),
        (10, "j", nested_warc),
        (11, "k", large_html),
    ]
    write_archives(make_pages(spark, rows), str(tmp_path / "out"), gzipped)
    records_df = read_archives(spark, str(tmp_path / "out"), split_bytes=50_000)
    columns = [
        "headers['page-id']",
        "url",
        "record_type",
        "headers['refers-to-page-id']",
        "string(payload)",
    ]
    assert to_multiset(records_df.selectExpr(*columns)) == to_multiset(
        [("5", "e", "revisit", "3", ""), (None, "n", "revisit", "3", "")]
        + [("3", "c", "response", None, duplicate_html)] * 2
        + [("6", "about:blank", "response", None, ""), ("7", "g", "response", None, "")]
        + [
            ("8", "h%0D%0AWARC-Type: x", "response", None, "y" * 99),
            ("9", "i", "response", None, "y" * 99),
        ]
        + [
            ("10", "j", "response", None, nested_warc),
            ("11", "k", "response", None, large_html),
        ]
    )
    with pytest.raises(FileExistsError):
        write_archives(make_pages(spark, rows), str(tmp_path / "out"))


@pytest.mark.parametrize("split_bytes", [97, 1000, 1 << 20])
def test_ignores_records_nested_in_payloads_for_any_split_size(
    spark, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    # Synthetic payloads that resemble WARC records. The last one ends at the same offset as its enclosing record.
    fake_records = [
        b"",
        b"WARC/1.0\r\n",
        record(b"a") * 9,
        gzip.compress(record(b"b")) * 5,
        record(b"", 10**11),
        record(b"c")[:-4],
    ]
    blocks = [
        rng.randbytes(rng.randrange(60)) + rng.choice(fake_records) for _ in range(40)
    ]
    expected = []
    for name, serialize in (
        ("a.warc", record),
        ("b.warc.gz", lambda block: gzip.compress(record(block), 0)),
    ):
        with (tmp_path / name).open("wb") as file:
            for block in blocks:
                expected.append(
                    (str(tmp_path / name), file.tell(), "folded line", block, None)
                )
                file.write(serialize(block))
    records_df = read_archives(spark, str(tmp_path), split_bytes)
    assert to_multiset(
        records_df.select("file_path", "offset", "headers.note", "payload", "problem")
    ) == to_multiset(expected)


def test_reports_corrupt_records_without_affecting_other_files(spark, tmp_path):
    # These archives are intentionally corrupted.
    valid_record = record(b"good")
    gzip_member = gzip.compress(record(b"good"))
    contents = {
        "cut.warc": valid_record + valid_record[:-6],
        "length.warc": valid_record + record(b"longer", 2) + valid_record,
        "junk.warc": b"junk" + valid_record,
        "empty.warc": b"",
        "cut.warc.gz": gzip_member + gzip_member[:-9],
        "checksum.warc.gz": gzip_member[:-8] + bytes(8),
        "solid.warc.gz": gzip.compress(valid_record * 2),
        "notes.txt": valid_record,
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_archives(spark, str(tmp_path), split_bytes=40)
    assert to_multiset(
        records_df.selectExpr(
            "substring_index(file_path, '/', -1)", "offset", "problem IS NULL"
        )
    ) == to_multiset(
        [
            ("cut.warc", 0, True),
            ("cut.warc", len(valid_record), False),
            ("length.warc", 0, True),
            ("length.warc", len(valid_record), False),
        ]
        + [
            ("junk.warc", 0, False),
            ("cut.warc.gz", 0, True),
            ("cut.warc.gz", len(gzip_member), False),
        ]
        + [("checksum.warc.gz", 0, False), ("solid.warc.gz", 0, False)]
    )


def test_empty_input_round_trips(spark, tmp_path):
    write_archives(make_pages(spark, []), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).count() == 0
