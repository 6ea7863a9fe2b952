"""Test the WARC archive layout and write/read round trips."""

from __future__ import annotations

import hashlib
import struct
from datetime import datetime

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from crossfoot.llm.warc import read_archives, write_archives
from tests.llm.corpus import collect_sorted, generate_text

CAPTURE_TIME = datetime(2024, 5, 6, 7, 8, 9)
PAGE_TEMPLATE = (
    "<!DOCTYPE html><html><head><title>Page</title></head><body><p>{}</p></body></html>"
)


def archive(spark, tmp_path, rows: list[tuple], **options) -> list[dict]:
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(1)
    colliding_columns = dict.fromkeys(["payload", "digest", "original"], lit(1))
    write_archives(
        pages_df.withColumns(colliding_columns),
        str(tmp_path / "warc"),
        CAPTURE_TIME,
        **options,
    )
    return collect_sorted(read_archives(spark, str(tmp_path / "warc")), "page_id")


def test_archive_starts_with_zstd_dictionary_and_has_one_frame_per_record(
    spark, tmp_path
):
    rows = [
        (
            page_id,
            f"https://example.com/{page_id}",
            PAGE_TEMPLATE.format(generate_text(page_id, 40)),
        )
        for page_id in range(300)
    ]
    actual = archive(spark, tmp_path, rows, archive_bytes=20_000, dictionary_bytes=4096)
    assert [
        (row["page_id"], row["url"], row["payload"].decode()) for row in actual
    ] == rows

    files = sorted((tmp_path / "warc").glob("*.warc.zst"))
    records = []
    for content in (file.read_bytes() for file in files):
        magic, length = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + length])
        )
        assert magic == 0x184D2A5D and dictionary.dict_id()
        remaining = content[8 + length :]
        while remaining.startswith(zstandard.FRAME_HEADER):
            assert (
                zstandard.get_frame_parameters(remaining).dict_id
                == dictionary.dict_id()
            )
            decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
            records.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
        assert remaining == struct.pack("<II", 0x184D2A50, 1) + b"\n"
    assert len(files) > 1 and len(records) == len(rows)
    assert all(
        record.startswith(b"WARC/1.1\r\n")
        and b"Date: 2024-05-06T07:08:09Z\r\n" in record
        for record in records
    )
    assert sum(file.stat().st_size for file in files) < 0.75 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits_of_lowest_id(
    spark, tmp_path
):
    large_payload, small_payload = "é" * 50, "x" * 99
    rows = [
        (1, "a", large_payload),
        (1, "a", large_payload),
        (2, "b", small_payload),
        (3, "c", small_payload),
        (4, "d", large_payload),
        (None, "e", large_payload),
    ]
    actual = archive(spark, tmp_path, rows[::-1])
    assert [(row["record_type"], row["refers_to"]) for row in actual] == [
        ("response", None)
    ] * 4 + [("revisit", 1)] * 2
    digest = hashlib.sha256(large_payload.encode()).hexdigest()
    assert (
        actual[4]["payload"],
        actual[4]["payload_bytes"],
        actual[4]["payload_digest"],
    ) == (None, 100, digest)


def test_edge_case_pages_round_trip(spark, tmp_path):
    # The last URL and payload are crafted to look like the end of one record and the start of another.
    forged_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "https://example.com/ä b", generate_text(1, 700_000)),
        (4, "x\r\nA: b", forged_payload),
    ]
    actual = archive(spark, tmp_path, rows)
    assert [row["payload"].decode() for row in actual] == [
        html or "" for *_, html in rows
    ]
    assert [row["url"] for row in actual] == [
        *["about:blank"] * 2,
        "https://example.com/%C3%A4%20b",
        "x%0D%0AA:%20b",
    ]


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_archives_empty_and_all_null_tables(spark, tmp_path, rows):
    assert len(archive(spark, tmp_path, rows)) == len(rows)


@pytest.mark.parametrize("lost_bytes", [20, 500])
def test_truncated_archive_raises_error(spark, tmp_path, lost_bytes):
    archive(
        spark,
        tmp_path,
        [(page_id, "a", generate_text(page_id, 5_000)) for page_id in range(3)],
        dictionary_bytes=1024,
    )
    (file,) = (tmp_path / "warc").glob("*.warc.zst")
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / file.name).write_bytes(file.read_bytes()[:-lost_bytes])
    with pytest.raises(PythonException, match="cut short"):
        read_archives(spark, str(tmp_path / "cut")).collect()
