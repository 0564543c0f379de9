"""WARC archives compressed record by record with a shared dictionary.

Single web records compress badly alone. A Zstandard dictionary built from a
sample of the records makes up for that and keeps every record readable on its
own. Each archive begins with the dictionary in a skippable frame, as readers
of .warc.zst files expect it.
"""

from __future__ import annotations

import hashlib
import io
import re
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchflow.llm.words import slices

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 112 << 10
#: Records the dictionary is built from, about so many, and the part of each.
SAMPLE_RECORDS, SAMPLE_BYTES = 2000, 16 << 10
#: Spark's text writer ends every record with this empty skippable frame.
_BETWEEN = "P*M\x18\0\0\0\0"
#: Records of an archive, at most. Web pages take about 20 KB each, compressed.
ARCHIVE_RECORDS = 20000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def write_archives(pages: DataFrame, path: str, date: str, least_bytes: int = 0, archive_records: int = ARCHIVE_RECORDS) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) below ``path``,
    in archives of up to ``archive_records`` records, by Spark's own writer and so to
    any store. A very long page takes a few times its size in memory.

    The payload is the html in UTF-8; null gives an empty one. Of records with
    equal payloads of at least ``least_bytes`` bytes the one with the smallest
    page_id is a response and the others revisit it, without the payload. Rows
    that repeat the smallest page_id are responses too. Rows without a page_id
    revisit others, but are not revisited. ``date`` is the records' WARC-Date.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    records = records.withColumn("digest", F.sha1("payload"))
    sized = records.where(F.octet_length("payload") >= least_bytes)
    copied = sized.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    revisits = (F.octet_length("payload") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    records = records.join(copied.drop("n"), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(revisits, F.col("first")).alias("refers_to")
    )
    dictionary = build_dictionary(pages, date)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        head = DICTIONARY_FRAME.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary
        count = 0
        for batch in batches:
            for part in slices(batch, "payload"):
                rows = []
                for row in part.to_pylist():
                    # The writer begins a new file with this row.
                    rows += [head] if count % archive_records == 0 else []
                    rows.append(compressor.compress(record(row, date)))
                    count += 1
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["frame"])

    written = records.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string").alias("value"))
    written = written.write.option("maxRecordsPerFile", archive_records + 1)
    written.option("lineSep", _BETWEEN).option("compression", "none").text(path)


def record(row: dict, date: str) -> bytes:
    """One WARC record, uncompressed."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + row["payload"]
    name = _record_id(row["page_id"])
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {name}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda c: quote(c[0]), row['url'] or '') or name[1:-1]}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(row['digest'])).decode()}",
        *([f"WARC-Refers-To: {_record_id(row['refers_to'])}", f"WARC-Profile: {_PROFILE}"] if revisit else []),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _record_id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def build_dictionary(pages: DataFrame, date: str) -> bytes:
    """A dictionary from a sample of the records, of bounded size. When there
    are too few to train on, the sample's end serves as it is."""
    share = F.least(F.lit(1.0), F.lit(float(SAMPLE_RECORDS)) / F.lit(max(1, pages.count())))
    drawn = pages.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 20)) < share * (1 << 20))
    drawn = drawn.select("page_id", "url", F.substring(F.coalesce("html", F.lit("")), 1, SAMPLE_BYTES).alias("html")).limit(2 * SAMPLE_RECORDS)
    samples = [
        record({"page_id": r.page_id, "url": r.url, "payload": r.html.encode(), "digest": "00" * 20, "refers_to": None}, date)
        for r in sorted(drawn.collect(), key=lambda r: (r.page_id is None, r.page_id, r.url or ""))
    ]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        plain = record({"page_id": None, "url": None, "payload": b"", "digest": "00" * 20, "refers_to": None}, date)
        return b"".join([*samples, plain])[-DICTIONARY_BYTES:]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every
    record in the archives below ``path``. A response whose payload doesn't
    match its digest fails the job."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                rows = [_entry(head, block) for head, block in read_records(archive.as_buffer())]
                columns = list(zip(*rows)) or [()] * 5
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                names = [field.split()[0] for field in INDEX.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(index, INDEX)


def read_records(archive) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record of one archive (bytes-like)."""
    view = memoryview(archive)
    if len(view) < 8 or int.from_bytes(view[:4], "little") != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(bytes(view[8 : 8 + int.from_bytes(view[4:8], "little")]))
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(view, read_across_frames=True)
    stream = io.BufferedReader(reader, 1 << 16)
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError("a record doesn't begin where the last one ends")
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            head[name] = value.strip()
        block = stream.read(int(head["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a record is cut short")
        yield head, block


def _entry(head: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    if head["WARC-Type"] == "response" and (len(payload), b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
        raise ValueError(f"{head['WARC-Record-ID']}: the payload doesn't match its digest")
    page, first = (int(n) if (n := head.get(h, "").rpartition(":")[2].rstrip(">")) else None for h in ("WARC-Record-ID", "WARC-Refers-To"))
    return page, size, digest, head["WARC-Type"], first
