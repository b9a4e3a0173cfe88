"""Web pages in WARC files that are compressed with a shared Zstandard dictionary.

Pages of one site repeat each other's markup, which a compressor that sees one
record at a time can't use. A dictionary built from the records themselves
brings that markup along. Each file starts with a skippable frame that holds
the dictionary, so a file is readable on its own, and each record is a frame of
its own, so one record can be read without those before it.

A payload that several pages share is stored once; the other pages refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import small_batches
from marketlens.session import run_folder, written_once

#: First bytes of the skippable frame that holds the dictionary of a compressed WARC file.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 112_640
#: Records that the dictionary is built from, and the longest payload among them.
SAMPLE_RECORDS = 1000
SAMPLE_PAYLOAD_BYTES = 1 << 16
#: Fewest samples that a dictionary can be built from.
LEAST_SAMPLES = 7
LEVEL = 3
#: Compressed size at which a task starts its next file.
FILE_BYTES = 1 << 30
READ_BYTES = 1 << 18
#: Shorter payloads are stored again rather than referred to.
SHORTEST_SHARED = 1000
BREAK = b"\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
#: Characters other than letters, digits and ``_.-~`` that stand as they are in a URI.
URI_SIGNS = "%/:?#[]@!$&'()*+,;="

MANIFEST = "path string, records long, bytes long"
RECORDS = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
)


def record_id(page_id: int | None, digest: bytes) -> str:
    """The id of a page's record: the same for the same page and payload, random without a page id."""
    name = uuid.uuid4().hex if page_id is None else f"{page_id}/{digest.hex()}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def uri(url: str | None) -> str:
    """A url with the characters that no URI may hold percent-encoded."""
    return UNKNOWN_URL if url is None else quote(url, safe=URI_SIGNS)


def page_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One page as a WARC record: a response, or a revisit without its payload if it refers to another page."""
    payload = (html or "").encode()
    digest = hashlib.sha1(payload).digest()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + BREAK
    block = head + payload if refers_to is None else head
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id, digest)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri(url)}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page_id is not None:
        fields.append(f"Page-ID: {page_id}")
    if refers_to is not None:
        fields += [f"WARC-Profile: {IDENTICAL}", f"WARC-Refers-To: {record_id(refers_to, digest)}", f"Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join(fields).encode() + BREAK + block + BREAK


def parse_record(record: bytes) -> dict:
    """A page record's columns of ``RECORDS``; raises ValueError if the record doesn't hold what its fields say."""
    head, _, rest = record.partition(BREAK)
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = rest[: int(fields["Content-Length"])]
    if not version.startswith("WARC/") or rest[len(block) :] != BREAK:
        raise ValueError("not a whole WARC record")
    http, _, payload = block.partition(BREAK)
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    stored = fields["WARC-Type"] == "response"
    if stored and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} differs from its digest")
    number = lambda name: int(fields[name]) if name in fields else None
    url = fields["WARC-Target-URI"]
    return {
        "page_id": number("Page-ID"),
        "url": None if url == UNKNOWN_URL else url,
        "payload_bytes": size,
        "payload_digest": digest.hex(),
        "record_type": fields["WARC-Type"],
        "refers_to": number("Refers-To-Page-ID"),
        "html": payload.decode() if stored else None,
    }


def build_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary of what the records have in common; empty if there is too little to learn from."""
    if not records:
        return b""
    samples = records * -(-LEAST_SAMPLES // len(records))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


class ArchiveWriter:
    """Writes one file, a record a frame, behind the frame of the dictionary."""

    def __init__(self, stream, dictionary: bytes, date: str) -> None:
        self.stream, self.records, self.bytes = stream, 0, 0
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_checksum=True)
        if dictionary:
            self._write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
        about = b"format: WARC File Format 1.1\r\n"
        fields = f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{uuid.uuid4()}>\r\nWARC-Date: {date}\r\n"
        fields += f"Content-Type: application/warc-fields\r\nContent-Length: {len(about)}"
        self._write(self.compressor.compress(fields.encode() + BREAK + about + BREAK))

    def _write(self, data: bytes) -> None:
        self.stream.write(data)
        self.bytes += len(data)

    def add(self, record: bytes) -> None:
        self._write(self.compressor.compress(record))
        self.records += 1


def read_records(stream) -> Iterator[bytes]:
    """The records of one file, one at a time."""
    data, shared = stream.read(8), None
    if len(data) == 8 and struct.unpack("<II", data)[0] == DICTIONARY_FRAME:
        shared = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<II", data)[1]))
        data = b""
    decompressor = zstandard.ZstdDecompressor(dict_data=shared)
    frame, parts = None, []
    while data := data or stream.read(READ_BYTES):
        frame = frame or decompressor.decompressobj()
        parts.append(frame.decompress(data))
        data = b""
        if frame.eof:
            yield b"".join(parts)
            data, frame, parts = frame.unused_data, None, []
    if frame is not None:
        raise ValueError("the file ends inside a record")


def shared_payloads(pages: DataFrame) -> DataFrame:
    """Pages that needn't store their payload: ``page_id, payload_sha1, refers_to``.

    Of pages with equal payloads of ``SHORTEST_SHARED`` bytes or more, all but
    the one with the largest id refer to that one. Only ids and digests are
    shuffled, and a payload that many pages share is counted in part before it is.
    """
    payloads = pages.where(F.octet_length("html") >= SHORTEST_SHARED).select("page_id", _digest().alias("payload_sha1"))
    groups = payloads.groupBy("payload_sha1").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("_least"))
    return payloads.join(groups.where("_least < refers_to"), "payload_sha1").where("page_id < refers_to").drop("_least").distinct()


def _digest():
    return F.unhex(F.sha1(F.col("html").cast("binary")))


def write_archives(pages: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a WARC record and return the files: ``path, records, bytes``.

    Every row becomes one record. A null ``html`` is an empty payload, a null
    ``url`` becomes ``about:blank``, and characters that no URI may hold are
    percent-encoded. A row without an id is always a response. Rows that repeat
    the id and the payload of a response are responses too. The dictionary is
    built from about ``SAMPLE_RECORDS`` records with payloads of up to
    ``SAMPLE_PAYLOAD_BYTES``; a table with next to nothing to learn from gets
    files without one. Files lie under the shared checkpoint folder, which
    pyarrow must be able to open. Each attempt of a task writes files of its own
    name, and the result names those of the attempts that succeeded.
    """
    spark = pages.sparkSession
    small_batches(spark)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    share = min(1.0, SAMPLE_RECORDS / max(pages.count(), 1))
    place = F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 30))
    fitting = F.coalesce(F.octet_length("html"), F.lit(0)) <= SAMPLE_PAYLOAD_BYTES
    sampled = pages.where((place < int(share * (1 << 30))) & fitting).collect()
    dictionary = build_dictionary([page_record(*row, None, date) for row in sorted(sampled, key=str)])
    shared = spark.sparkContext.broadcast(dictionary)
    folder = run_folder(spark, "llm/web-archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        files, writer, stream, path = [], None, None, ""

        def finish() -> None:
            if writer is not None:
                stream.close()
                files.append({"path": path, "records": writer.records, "bytes": writer.bytes})

        for batch in batches:
            for row in batch.to_pylist():
                if writer is None or writer.bytes >= file_bytes:
                    finish()
                    path = f"{base}/{uuid.uuid4().hex}.warc.zst"
                    stream = store.open_output_stream(path)
                    writer = ArchiveWriter(stream, shared.value, date)
                writer.add(page_record(row["page_id"], row["url"], row["html"], row["refers_to"], date))
        finish()
        if files:
            yield pa.RecordBatch.from_pylist(files)

    digest = F.when(F.octet_length("html") >= SHORTEST_SHARED, _digest())
    decided = pages.withColumn("payload_sha1", digest).join(shared_payloads(pages), ["page_id", "payload_sha1"], "left")
    return written_once(decided.select("page_id", "url", "html", "refers_to").mapInArrow(write, MANIFEST), "web-archive-files")


def read_archives(files: DataFrame, with_html: bool = True) -> DataFrame:
    """The page records of written files, with the columns of ``RECORDS``.

    Length and digest are those of the full payload, also for a revisit;
    ``html`` is null there, and everywhere if ``with_html`` is false. The
    payloads of responses are checked against their digests.
    """
    folder = run_folder(files.sparkSession, "llm/web-archives")
    columns = RECORDS if with_html else RECORDS.removesuffix(", html string")
    names = [column.split()[0] for column in columns.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([(n, pa.int64() if n in ("page_id", "payload_bytes", "refers_to") else pa.string()) for n in names])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(path) as stream:
                    for record in read_records(stream):
                        if b"WARC-Type: warcinfo" in record[:200]:
                            continue
                        rows.append({name: value for name, value in parse_record(record).items() if name in names})
                        size += len(record) if with_html else 100
                        if size >= 1 << 22:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    # A task a file: without a number, Spark joins partitions by the size of the manifest, not of its files.
    return files.repartitionByRange(max(files.count(), 1), "path").mapInArrow(read, columns)
