"""Test WARC archive writes, full scans, record lookups and file format conformance."""

import struct
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PySparkException

from laketrail.llm import queries, sql, warc
from tests.comparing import assert_same_rows, records, tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_rows, write_table

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
SMALL_LAYOUT = warc.ArchiveLayout(frame_bytes=4000, bundle_bytes=5000)
CAPTURE_TIME = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)


def make_page_rows(htmls) -> list[dict]:
    return [
        {"page_id": page_id, "url": f"https://example.org/{page_id}", "html": html}
        for page_id, html in enumerate(htmls)
    ]


@pytest.fixture
def archive(stored, tmp_path) -> Path:
    """Write a 40-page archive spanning several multi-frame bundles and return its path."""
    pages_df = stored(
        make_page_rows(generate_text(seed, 200) for seed in range(40)), PAGES_SCHEMA
    )
    warc.write_archive(
        pages_df, f"{tmp_path}/an archive 100%", CAPTURE_TIME, layout=SMALL_LAYOUT
    )
    return tmp_path / "an archive 100%"


def test_archived_pages_query_matches_reference_sql(
    spark, sample, tmp_path, without_broadcasts
):
    htmls = [row["html"] for row in read_rows(sample, "pages")]
    large_htmls = [html for html in htmls if len(html) >= 1000]
    htmls += [
        *large_htmls[:20],
        *[large_htmls[0]] * 100,
        *2 * [*EDGE_CASE_TEXTS, "é" * 500, "é" * 499 + "e"],
    ]
    pages_dir = write_table(
        tmp_path / "pages.parquet", make_page_rows(htmls), PAGES_SCHEMA
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS SELECT * FROM '{pages_dir}/*.parquet'"
        )
        expected = connection.sql(sql.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert Counter(expected["record_type"].to_pylist())["revisit"] == 122
    assert_same_rows(queries.query_archived_pages(spark, str(tmp_path)), expected)


def test_payloads_round_trip_byte_for_byte(spark, stored, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        generate_text(1, 600_000),
    ]
    warc.write_archive(
        stored(make_page_rows(htmls), PAGES_SCHEMA), f"{tmp_path}/archive"
    )
    actual_df = warc.read_archive(spark, f"{tmp_path}/archive").select(
        "page_id", "url", "payload"
    )
    assert tuples(actual_df) == {
        (row["page_id"], row["url"], (row["html"] or "").encode()): 1
        for row in make_page_rows(htmls)
    }


def test_bundle_is_standard_zstd_stream_with_seek_table_footer(spark, archive):
    index = records(warc.read_index(spark, str(archive)))
    files = list((archive / "bundles").iterdir())
    assert {file.name for file in files} == {entry["bundle"] for entry in index}
    assert len(files) > 2 and max(entry["frame"] for entry in index) > 1
    for file in files:
        data = file.read_bytes()
        n_frames, flags, magic = struct.unpack("<IBI", data[-9:])
        assert (flags, magic) == (0x80, 0x8F92EAB1)
        seek_table = data[-17 - 12 * n_frames : -9]
        assert struct.unpack("<II", seek_table[:8]) == (0x184D2A5E, 12 * n_frames + 9)
        compressed_sizes, raw_sizes, _ = zip(
            *struct.iter_unpack("<III", seek_table[8:])
        )
        assert sum(compressed_sizes) + len(seek_table) + 9 == len(data)
        stream = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        for entry in (entry for entry in index if entry["bundle"] == file.name):
            record = stream[sum(raw_sizes[: entry["frame"]]) + entry["offset"] :][
                : entry["length"]
            ]
            assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
            assert (
                f"<{entry['record_id']}>\r\nWARC-Date: 2024-05-06T07:08:09Z".encode()
                in record
            )
            assert record.endswith(
                generate_text(entry["page_id"], 200).encode() + b"\r\n\r\n"
            )


def test_record_lookup_reads_only_the_target_frame(spark, archive):
    index_df = warc.read_index(spark, str(archive))
    targets_df = index_df.filter("frame > 0 AND offset > 0")
    expected = {
        (row["page_id"], generate_text(row["page_id"], 200).encode()): 1
        for row in records(targets_df)
    }
    # Corrupt the first frame of every bundle so that reading it fails.
    for file in (archive / "bundles").iterdir():
        data = file.read_bytes()
        file.write_bytes(data[:50] + bytes(50) + data[100:])
    page_ids_df = (
        targets_df.select("page_id")
        .union(targets_df.select("page_id"))
        .union(spark.range(99, 100))
    )
    for keys_df in (page_ids_df, targets_df.select("record_id")):
        actual_df = warc.fetch_records(str(archive), keys_df)
        assert tuples(actual_df.select("page_id", "payload")) == expected != {}
    with pytest.raises(PySparkException, match="frame 0 is damaged"):
        warc.read_archive(spark, str(archive)).collect()


def test_read_ignores_orphan_files_from_failed_tasks(spark, archive):
    data = next((archive / "bundles").iterdir()).read_bytes()
    (archive / "bundles/lost.warc.zst").write_bytes(data)
    (archive / "bundles/_draft-1").write_bytes(data[:100])
    assert warc.read_archive(spark, str(archive)).count() == 40


def test_handles_ties_nulls_and_duplicate_rows(spark, stored, tmp_path):
    html = generate_text(1, 300)
    rows = [
        (5, None, html),
        (5, "", html),
        (None, "a b\r\nc", html),
        (-1, "é", html),
        (-1, "é", None),
    ]
    pages_df = stored(
        [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
    )
    warc.write_archive(pages_df, f"{tmp_path}/archive")
    actual_df = warc.read_archive(spark, f"{tmp_path}/archive")
    assert tuples(
        actual_df.select("page_id", "url", "record_type", "refers_to", "payload_bytes")
    ) == {
        (5, None, "response", None, len(html)): 2,
        (None, "a%20b%0D%0Ac", "revisit", 5, len(html)): 1,
        (-1, "é", "revisit", 5, len(html)): 1,
        (-1, "é", "response", None, 0): 1,
    }


def test_empty_archive_is_readable_and_not_overwritten(spark, stored, tmp_path):
    assert (
        warc.write_archive(stored([], PAGES_SCHEMA), f"{tmp_path}/archive").count() == 0
    )
    assert warc.read_archive(spark, f"{tmp_path}/archive").count() == 0
    with pytest.raises(PySparkException, match="already exists"):
        warc.write_archive(stored([], PAGES_SCHEMA), f"{tmp_path}/archive")
