"""Token ids in files of fixed-width bit fields.

A file holds ids packed into as many bits as the vocabulary needs, in blocks of
``BLOCK_IDS`` ids, and then a footer: where each block starts, and the id and
first token of each document. Since every id has the same width, numpy unpacks
a whole block at once, and any range of tokens is read without what lies
before it.

Layout: blocks; footer arrays (document ids, null flags, document starts, block
offsets); footer header ``<QQIIQ`` (documents, tokens, bits, ids a block, start
of the footer); magic.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import small_batches
from marketlens.llm.tokens import word_encoder
from marketlens.session import run_folder, written_once

MAGIC = b"TOKBITS1"
HEADER = struct.Struct("<QQIIQ")
BLOCK_IDS = 1 << 16
#: Text that goes into one file, in characters.
FILE_CHARACTERS = 32_000_000
MAX_FILES = 100_000
READ_IDS = 1 << 20


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive ``bits``-bit fields, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    planes = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(planes[:, :bits], bitorder="little").tobytes()


def unpack_ids(data: bytes, count: int, bits: int) -> np.ndarray:
    """The first ``count`` ids of ``pack_ids`` output, as little-endian 32-bit integers."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, dtype=f"<u{bits // 8}", count=count).astype("<u4")
    planes = np.zeros((count, 32), dtype=np.uint8)
    planes[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(planes, axis=1, bitorder="little").view("<u4").ravel()


class TokenFileWriter:
    """Writes one file, a document at a time; memory holds one block and the footer."""

    def __init__(self, stream, bits: int) -> None:
        self.stream, self.bits = stream, bits
        self.doc_ids: list[int | None] = []
        self.starts: list[int] = []
        self.offsets: list[int] = []
        self.tokens = self.position = self.waiting_ids = 0
        self.waiting: list[np.ndarray] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.starts.append(self.tokens)
        self.tokens += len(ids)
        self.waiting.append(ids)
        self.waiting_ids += len(ids)
        if self.waiting_ids >= BLOCK_IDS:
            self._flush(BLOCK_IDS)

    def _flush(self, at_least: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, dtype="<u4")
        done = 0
        while len(ids) - done >= at_least and done < len(ids):
            data = pack_ids(ids[done : done + BLOCK_IDS], self.bits)
            self.offsets.append(self.position)
            self.stream.write(data)
            self.position += len(data)
            done += BLOCK_IDS
        self.waiting, self.waiting_ids = [ids[done:]], max(len(ids) - done, 0)

    def close(self) -> None:
        self._flush(1)
        for values, kind in (
            ([d or 0 for d in self.doc_ids], "<i8"),
            ([d is None for d in self.doc_ids], "u1"),
            (self.starts, "<u8"),
            (self.offsets, "<u8"),
        ):
            self.stream.write(np.array(values, dtype=kind).tobytes())
        self.stream.write(HEADER.pack(len(self.doc_ids), self.tokens, self.bits, BLOCK_IDS, self.position) + MAGIC)


class TokenFile:
    """Random access to a written file."""

    def __init__(self, file) -> None:
        self.file, size = file, file.size()
        tail = HEADER.size + len(MAGIC)
        end = file.read_at(tail, size - tail)
        if end[HEADER.size :] != MAGIC:
            raise ValueError("not a token file")
        documents, self.tokens, self.bits, self.block_ids, self.footer = HEADER.unpack(end[: HEADER.size])
        footer = file.read_at(size - tail - self.footer, self.footer)
        self.doc_ids = np.frombuffer(footer, "<i8", documents)
        self.null_ids = np.frombuffer(footer, "u1", documents, documents * 8).astype(bool)
        self.starts = np.append(np.frombuffer(footer, "<u8", documents, documents * 9), self.tokens).astype(np.int64)
        self.offsets = np.append(np.frombuffer(footer, "<u8", -1, documents * 17), self.footer).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` (exclusive) of the file."""
        if stop <= start:
            return np.zeros(0, dtype="<u4")
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        data = self.file.read_at(int(self.offsets[last + 1] - self.offsets[first]), int(self.offsets[first]))
        base = first * self.block_ids
        count = min((last + 1) * self.block_ids, self.tokens) - base
        return unpack_ids(data, count, self.bits)[start - base : stop - base]


def _id_cuts(docs: DataFrame, file_characters: int) -> np.ndarray:
    """Ids that cut the documents, in id order, into files of about equal numbers of documents."""
    characters, rows = docs.agg(F.sum(F.length("text")), F.count("doc_id")).first()
    files = min(-(-(characters or 0) // file_characters), MAX_FILES, rows)
    if files < 2:
        return np.zeros(0, dtype=np.int64)
    shares = [i / files for i in range(1, files)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * files))).first()[0]
    return np.unique(np.array(cuts, dtype=np.int64))


def write_token_files(docs: DataFrame, definition: str, end_id: int = 1, file_characters: int = FILE_CHARACTERS) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text) and write the ids in ascending ``doc_id`` order.

    Returns the manifest: ``file_no, path, documents, tokens``, and ``first``,
    the number of ids in the files before. Null ids come first; rows with equal
    ids are ordered by their tokens. A null text is empty; every document ends
    in ``end_id``. Files lie under the shared checkpoint folder, which must be
    one that pyarrow can open. Each attempt of a task writes files of its own
    name, and the manifest names those of the attempts that succeeded.
    """
    spark = docs.sparkSession
    small_batches(spark)
    docs = docs.select("doc_id", "text")
    cuts = _id_cuts(docs, file_characters)
    shared = spark.sparkContext.broadcast((definition, cuts))
    folder = run_folder(spark, "llm/token-files")
    encoder = word_encoder(definition)
    dtype, bits = encoder.dtype, max((encoder.vocabulary - 1).bit_length(), end_id.bit_length(), 1)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text_of, cuts = shared.value
        worker_encoder = word_encoder(text_of)
        for batch in batches:
            doc_ids = batch["doc_id"].astype("Int64")
            file_no = np.searchsorted(cuts, doc_ids.fillna(np.iinfo(np.int64).min).to_numpy(np.int64), side="left")
            ids = [worker_encoder.encode(text, end_id) for text in batch["text"]]
            yield pd.DataFrame({"file_no": file_no, "doc_id": doc_ids, "ids": ids})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        written_files, current, stream, writer, path = [], None, None, None, ""

        def finish() -> None:
            if writer is not None:
                writer.close()
                stream.close()
                written_files.append((current, path, len(writer.doc_ids), writer.tokens))

        for batch in batches:
            for file_no, doc_id, data in zip(batch["file_no"], batch["doc_id"].astype("Int64"), batch["ids"]):
                if file_no != current:
                    finish()
                    current, path = file_no, f"{base}/{file_no:06d}-{uuid.uuid4().hex}.tokens"
                    stream = store.open_output_stream(path)
                    writer = TokenFileWriter(stream, bits)
                writer.add(None if doc_id is pd.NA else int(doc_id), np.frombuffer(data, dtype=dtype).astype("<u4"))
        finish()
        yield pd.DataFrame(written_files, columns=["file_no", "path", "documents", "tokens"])

    encoded = docs.mapInPandas(encode, "file_no int, doc_id long, ids binary")
    in_order = encoded.repartition(len(cuts) + 1, "file_no").sortWithinPartitions("file_no", "doc_id", "ids")
    manifest = written_once(in_order.mapInPandas(write, "file_no int, path string, documents long, tokens long"), "token-manifest")
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("first", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Documents of written files: ``doc_id, start`` (over all files), ``n_tokens, ids_crc32``."""
    folder = run_folder(manifest.sparkSession, "llm/token-files")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, first in zip(batch["path"], batch["first"]):
                with store.open_input_file(path) as file:
                    tokens = TokenFile(file)
                    starts, at = tokens.starts, 0
                    while at < len(tokens.doc_ids):
                        # As many documents as fit in one read, and one at least.
                        end = max(at + 1, int(np.searchsorted(starts, starts[at] + READ_IDS, side="right")) - 1)
                        ids = tokens.ids(int(starts[at]), int(starts[end]))
                        inside = starts[at : end + 1] - starts[at]
                        yield pd.DataFrame(
                            {
                                "doc_id": pd.array(tokens.doc_ids[at:end], dtype="Int64").copy(),
                                "start": first + starts[at:end],
                                "n_tokens": np.diff(inside),
                                "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(inside, inside[1:])],
                            }
                        ).assign(doc_id=lambda d: d["doc_id"].mask(tokens.null_ids[at:end]))
                        at = end

    # A task a file: without a number, Spark joins partitions by the size of the manifest, not of its files.
    files = manifest.select("file_no", "path", "first").repartitionByRange(max(manifest.count(), 1), "file_no")
    return files.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
