"""Read and write WARC 1.1 web archives compressed with Zstandard and a trained dictionary.

Each archive starts with a skippable frame containing its dictionary. Every record is a separate frame, so it can
be decompressed independently, while the dictionary keeps the overhead of shared headers and markup low.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, when
from pyspark.sql.pandas.types import from_arrow_schema

from crossfoot.functions.columns import alias_columns
from crossfoot.llm.documents import sanitized_text
from crossfoot.llm.tasks import BATCH_BYTES, configure_workers
from crossfoot.primitives.joins import skew_safe_join
from crossfoot.sources.files import Location
from crossfoot.sources.scratch import materialize

ARCHIVE_SUFFIX = ".warc.zst"

# A skippable frame header holds a magic number and a length. The format reserves one magic number for the dictionary.
_SKIPPABLE_FRAME_HEADER = struct.Struct("<II")
_DICTIONARY_MAGIC = 0x184D2A5D
_PADDING_MAGIC = 0x184D2A50

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"

# Dictionary training samples are prefixes of the task's first records, up to `_TRAINING_FACTOR` times the dictionary size.
_TRAINING_FACTOR = 30
_SAMPLE_BYTES = 16 << 10
_LEAST_SAMPLES = 8

_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 64 << 20,
    dictionary_bytes: int = 64 << 10,
    level: int = 3,
) -> None:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to archives in a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID is written as a
    response, and the rest as revisit records that reference it and have no payload. Rows tied for the lowest ID
    are all responses, as are duplicates whose IDs are all null. A null `html` becomes an empty payload and a null
    `url` becomes `about:blank`; whitespace and other invalid URL characters are percent-encoded. Extra columns are
    ignored, and empty input produces no archives. A naive `captured_at` is treated as UTC.

    Each task trains a dictionary on its first records and rolls over to a new archive at `archive_bytes`. Files
    are written through Spark's writer, so any file system is supported and task retries leave no duplicates.
    """
    configure_workers(pages.sparkSession)
    captured_at_utc = (
        captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at
    )
    date = f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for archive in _compress_archives(
            records, archive_bytes, dictionary_bytes, level
        ):
            yield pa.record_batch({"archive": [archive]})

    archives_df = _with_revisit_originals(pages, min_revisit_bytes).mapInArrow(
        build_archives, "archive binary"
    )
    writer = archives_df.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep="\n")
    _rename_archives(Location(pages.sparkSession, output_dir))


def _with_revisit_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's payload `digest` and, for duplicate payloads, the page with the lowest ID as `original`."""
    pages = pages.select(
        col("page_id").cast("long"),
        *alias_columns(url=sanitized_text("url"), payload=sanitized_text("html")),
    )
    pages = pages.withColumns(
        {"payload": col("payload").cast("binary"), "digest": sha2("payload", 256)}
    )
    digests = materialize(
        pages.select("page_id", "url", "digest", F.length("payload").alias("size"))
    )
    first_page = F.min(when(col("page_id").isNotNull(), F.struct("page_id", "url")))
    duplicates = digests.where(col("size") >= min_revisit_bytes).groupBy("digest")
    duplicates = (
        duplicates.agg(*alias_columns(original=first_page, copies=count("*")))
        .where("copies > 1")
        .drop("copies")
    )
    return skew_safe_join(pages, materialize(duplicates), "digest", keys_like=digests)


def _to_target_uri(url: str) -> str:
    return quote(url, _URL_SAFE_CHARS) or "about:blank"


def _make_record_id(date: str, digest: str, page_id: int | None, url: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {digest}').urn}>"


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    is_revisit = original is not None and original["page_id"] != page_id
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _to_target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(date, digest, **original)
        fields["WARC-Refers-To-Target-URI"] = _to_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
        fields["Refers-To-Page-ID"] = original["page_id"]
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _take_until_size(chunks: Iterator[bytes], size: int) -> list[bytes]:
    """Consume and return chunks up to and including the one that brings the total to at least `size` bytes."""
    taken = []
    for chunk in chunks:
        taken.append(chunk)
        if (size := size - len(chunk)) <= 0:
            break
    return taken


def _compress_archives(
    records: Iterator[bytes], archive_bytes: int, dictionary_bytes: int, level: int
) -> Iterator[bytes]:
    training_records = _take_until_size(records, dictionary_bytes * _TRAINING_FACTOR)
    if not training_records:
        return
    # Dictionary training fails with too few samples, so repeat them if necessary.
    samples = [record[:_SAMPLE_BYTES] for record in training_records] * (
        _LEAST_SAMPLES // len(training_records) + 1
    )
    dictionary = zstandard.train_dictionary(
        dictionary_bytes, samples, k=512, d=8, level=level
    )
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    frames = map(
        zstandard.ZstdCompressor(level, dictionary, write_checksum=True).compress,
        chain(training_records, records),
    )
    while body := _take_until_size(frames, archive_bytes):
        # Spark's text writer appends a newline to each row, which becomes the content of a trailing skippable frame.
        trailer = _SKIPPABLE_FRAME_HEADER.pack(_PADDING_MAGIC, 1)
        yield b"".join(
            [
                _SKIPPABLE_FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(compressed_dict)),
                compressed_dict,
                *body,
                trailer,
            ]
        )


def _rename_archives(directory: Location) -> None:
    def rename(name: str) -> None:
        if name.endswith(".txt") and (directory / name).size():
            (directory / name).rename(
                directory / (name.removesuffix(".txt") + ARCHIVE_SUFFIX)
            )

    with ThreadPoolExecutor() as pool:
        list(pool.map(rename, directory.names()))


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records from a directory of archives. Corrupt or truncated records raise an error.

    The columns are `archive`, `record_id`, `record_type`, `page_id`, `url`, `payload` (null for revisits),
    `payload_bytes` and `payload_digest` (of the full payload, as declared by the record), and `refers_to`, the ID
    of a revisit's original page. Each task holds one compressed archive and one record batch in memory at a time.
    """
    configure_workers(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(input_dir)
    )
    return files.select("path", "content").mapInArrow(
        _read_files, from_arrow_schema(_RECORDS_SCHEMA)
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        for fields, block in chain.from_iterable(
            map(_parse_records, _decompress_frames(file["content"]))
        ):
            if fields["warc-type"] in ("response", "revisit"):
                rows.append(_record_to_row(file["path"], fields, block))
                size += len(block)
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _decompress_frames(archive: bytes) -> Iterator[bytes]:
    """Yield the content of each non-skippable frame, decompressed with the archive's embedded dictionary."""
    decompressor = zstandard.ZstdDecompressor()
    remaining = memoryview(archive)
    while remaining:
        if remaining[:4] == zstandard.FRAME_HEADER:
            content, remaining = _read_next_frame(decompressor, remaining)
            yield content
            continue
        magic, length = _SKIPPABLE_FRAME_HEADER.unpack_from(remaining)
        if (
            magic >> 4 != _PADDING_MAGIC >> 4
            or len(remaining) < _SKIPPABLE_FRAME_HEADER.size + length
        ):
            raise ValueError("The archive is damaged or cut short.")
        frame_data = bytes(remaining[_SKIPPABLE_FRAME_HEADER.size :][:length])
        remaining = remaining[_SKIPPABLE_FRAME_HEADER.size + length :]
        if magic == _DICTIONARY_MAGIC:
            dict_data = (
                zstandard.decompress(frame_data)
                if frame_data.startswith(zstandard.FRAME_HEADER)
                else frame_data
            )
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dict_data)
            )


def _read_next_frame(
    decompressor: zstandard.ZstdDecompressor, data: memoryview
) -> tuple[bytes, memoryview]:
    frame = decompressor.decompressobj()
    output_chunks = []
    offset = 0
    while not frame.eof:
        if not (chunk := data[offset : offset + io.DEFAULT_BUFFER_SIZE]):
            raise ValueError("The archive is cut short.")
        output_chunks.append(frame.decompress(chunk))
        offset += len(chunk)
    return b"".join(output_chunks), data[offset - len(frame.unused_data) :]


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_records(records: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    stream = io.BytesIO(records)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, found {version[:40]!r}."
            )
        fields = _parse_headers(iter(lambda: stream.readline().strip(), b""))
        block = stream.read(int(fields["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(
                f"The WARC record {fields.get('warc-record-id')} is cut short."
            )
        yield fields, block


def _record_to_row(archive_path: str, fields: dict[str, str], block: bytes) -> dict:
    def parse_int(text: str | None) -> int | None:
        return int(text) if text else None

    http_headers, _, payload = block.partition(b"\r\n\r\n")
    is_revisit = fields["warc-type"] == "revisit"
    return {
        "archive": archive_path,
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": parse_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            parse_int(_parse_headers(http_headers.splitlines()).get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:")
        or None,
        "refers_to": parse_int(fields.get("refers-to-page-id")),
    }
