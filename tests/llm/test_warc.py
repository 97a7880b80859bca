"""Tests for lossless WARC round trips and boundary detection when payloads look like records.

All pages, embedded records and corrupt records are synthetic.
"""

import gzip
from collections import Counter
from pathlib import Path

import pytest

from proxylake.llm import warc_records
from proxylake.llm.tables import SCHEMAS, materialize
from proxylake.llm.warc_reader import (
    CorruptArchiveError,
    read_warc,
    warc_round_trip,
    resolve_revisits,
)
from proxylake.llm.warc_writer import write_warc
from tests.llm.corpora import (
    assert_query_matches_sql,
    generate_text,
    table,
    with_colliding_columns,
)


def encode_resource_record(record_id, block, compressed=False):
    return warc_records.encode(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, compressed
    )


def test_sample_pages_match_sql(spark, sample_dir):
    assert_query_matches_sql(spark, warc_round_trip, sample_dir)


@pytest.mark.parametrize("compressed", [True, False])
def test_round_trip_preserves_pages_and_deduplicates_large_payloads(
    spark, tmp_path, compressed
):
    large_payload = "é" * 500
    small_payload = "x" * 999
    warc_like_payload = (encode_resource_record("imitated", b"inner") * 40).decode()
    pages = [
        (page_id, f"x://a.test/{page_id}", large_payload) for page_id in range(1200)
    ]
    pages += [
        (2000, None, small_payload),
        (2001, "", small_payload),
        (2002, "x://a.test/\r\nWARC-Type: x", None),
        (2003, "x://é", ""),
    ]
    pages += [
        (None, "x://b.test", large_payload),
        (2004, "x://c.test", generate_text(0, 40_000)),
    ]
    pages += [(2005, "x://d.test", warc_like_payload)] * 2
    output_dir = str(tmp_path / "a folder")
    pages_df = with_colliding_columns(table(spark, SCHEMAS["pages"], pages))
    assert write_warc(pages_df, output_dir, compressed) == len(pages)

    records = resolve_revisits(
        materialize(read_warc(spark, output_dir, range_bytes=200_000)),
        "page_id",
        "payload",
    ).collect()
    assert Counter(
        (row.page_id, (row.original or row).payload.decode()) for row in records
    ) == Counter((page_id, html or "") for page_id, _, html in pages)
    revisits = [row for row in records if row.record_type == "revisit"]
    assert {row.page_id for row in revisits} == {None, *range(1199)}
    assert {(row.original.page_id, len(row.payload)) for row in revisits} == {(1199, 0)}
    assert {row.url for row in records} >= {
        "about:blank",
        "x://%C3%A9",
        "x://a.test/%0D%0AWARC-Type:%20x",
    }
    if compressed:
        assert all(
            gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
            for file in Path(output_dir).glob("*.gz")
        )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir)


def test_ignores_records_embedded_in_payloads(spark, tmp_path):
    expected = []
    for filename, compressed in (("nested.warc", False), ("nested.warc.gz", True)):
        embedded_records = b"".join(
            encode_resource_record("inner", b"x" * length, compressed)
            for length in range(6)
        )
        # The last embedded record shares the outer record's terminator, so its record chain merges into the real one.
        blocks = [
            embedded_records,
            b"",
            b"text " + embedded_records + encode_resource_record("inner", b"y")[:-4],
            b"last",
        ]
        records = [
            encode_resource_record(f"outer{index}", block)
            for index, block in enumerate(blocks)
        ]
        members = [
            gzip.compress(record, compresslevel=0) if compressed else record
            for record in records
        ]
        (tmp_path / filename).write_bytes(b"".join(members))
        expected += [
            (filename, f"outer{index}", block) for index, block in enumerate(blocks)
        ]
    records = read_warc(spark, str(tmp_path), range_bytes=131).collect()
    assert (
        sorted(
            (row.file.rsplit("/")[-1], row.record_id, row.payload) for row in records
        )
        == expected
    )


def test_corruption_raises_in_strict_mode_and_truncates_read_otherwise(spark, tmp_path):
    first_record = encode_resource_record("first", b"whole")
    (tmp_path / "cut.warc").write_bytes(
        first_record
        + encode_resource_record("second", b"cut short")[:-9]
        + encode_resource_record("third", b"behind")
    )
    with pytest.raises(
        CorruptArchiveError, match=f"cut.warc has no record at byte {len(first_record)}"
    ):
        read_warc(spark, str(tmp_path))
    (tmp_path / "junk.warc.gz").write_bytes(b"\x1f\x8b\x08 not gzip at all")
    assert [
        row.record_id for row in read_warc(spark, str(tmp_path), strict=False).collect()
    ] == ["first"]


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(table(spark, SCHEMAS["pages"], []), str(tmp_path)) == 0
    assert read_warc(spark, str(tmp_path)).isEmpty()
