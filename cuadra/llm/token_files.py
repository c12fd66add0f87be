"""Token ids in seekable Zstandard files.

A file is a row of independent frames, one per document in ascending doc_id
order, then an index frame and a seek table, both skippable. The seek table is
that of the public seekable format: per frame the compressed size, the size and
the low half of the XXH64 of its content. Readers take the table from the end of
the file and decompress only the documents they want.

Files are written through ``pyarrow.fs``, which reaches local paths and object
stores alike. Every attempt of a task writes files of its own; the written
catalogue names only those of the attempts that counted.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadra.llm.common import open_folder, shuffle_partitions, stored

SKIPPABLE = 0x184D2A50
SEEK_TABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
CHECKSUMS = 0x80  # descriptor bit: entries hold checksums
READ_BYTES = 8 << 20

_FRAMES = "file int, doc_id long, content long, checksum long, frame binary"
_CATALOG = "file int, path string, n_docs long, n_tokens long"


def _compress(bounds: list[int], end_id: int):
    """A frame per document, and the file it belongs to."""
    ending = np.array([end_id], "<u4").tobytes()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            sizes, checksums, packed = [], [], []
            for ids in batch.column("ids"):  # one document at a time, so that a batch's ids are not copied together
                text = (ids.as_py() or b"") + ending
                sizes.append(len(text))
                checksums.append(xxhash.xxh64_intdigest(text) & 0xFFFFFFFF)
                # The compressor's result keeps a buffer as large as its input; a copy does not.
                packed.append(bytes(memoryview(packer.compress(text))))
            files = np.searchsorted(bounds, [bounds[0] if k is None else k for k in keys]) if bounds else [0] * len(keys)
            yield pa.RecordBatch.from_arrays([
                pa.array([0 if k is None else f for k, f in zip(keys, files)], pa.int32()),
                batch.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array(checksums, pa.int64()), pa.array(packed, pa.binary())],
                names=["file", "doc_id", "content", "checksum", "frame"])
    return compress


class _File:
    """A file being written."""

    def __init__(self, number: int, folder: str):
        self.number, self.path = number, f"{folder}/part-{number:05d}-{uuid.uuid4().hex}.zst"
        system, inner = open_folder(folder)
        system.create_dir(inner, recursive=True)
        self.out = system.open_output_stream(inner + self.path[len(folder):], compression=None)
        self.keys: list[int | None] = []
        self.entries: list[tuple[int, int, int]] = []

    def add(self, key: int | None, content: int, checksum: int, frame: bytes) -> None:
        self.out.write(frame)
        self.keys.append(key)
        self.entries.append((len(frame), content, checksum))

    def close(self) -> tuple:
        n_tokens = sum(e[1] for e in self.entries) // 4
        sink = pa.BufferOutputStream()
        keys = pa.record_batch({"doc_id": pa.array(self.keys, pa.int64())})
        with pa.ipc.new_stream(sink, keys.schema) as index:
            index.write_batch(keys)
        index = sink.getvalue().to_pybytes()
        self.out.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
        self.entries.append((len(index) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = np.array(self.entries, "<u4").tobytes()
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table) + 9) + table
                       + struct.pack("<IBI", len(self.entries), CHECKSUMS, SEEKABLE))
        self.out.close()
        return self.number, self.path, len(self.keys), n_tokens


def _write(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, file = [], None
        for batch in batches:
            for number, *frame in zip(*(c.to_pylist() for c in batch.columns)):
                if file is None or file.number != number:
                    if file:
                        done.append(file.close())
                    file = _File(number, folder)
                file.add(*frame)
        if file:
            done.append(file.close())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*done), (pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                names=["file", "path", "n_docs", "n_tokens"])
    return write


def write_token_files(encoded: DataFrame, keys: DataFrame, folder: str, end_id: int) -> DataFrame:
    """Write ``encoded`` (doc_id, ids) to files in ``folder``, ordered by doc_id
    within and across files, and return the catalogue of the files: file, path,
    n_docs, n_tokens and start (ids in all files before it).

    ``keys`` (doc_id) are the same documents' ids, from which the files' bounds
    are drawn. Every document ends with ``end_id``, so an empty one has that id
    alone. Null doc_ids come first; rows repeated under one doc_id stay.
    """
    files = shuffle_partitions(encoded.sparkSession)
    shares = [i / files for i in range(1, files)]
    bounds = sorted(set(map(int, keys.approxQuantile("doc_id", shares, 0.1 / files))))
    frames = (encoded.select("doc_id", "ids").mapInArrow(_compress(bounds, end_id), _FRAMES)
              .repartitionById(len(bounds) + 1, F.col("file"))
              .sortWithinPartitions("file", "doc_id", "checksum", "content"))
    catalog = stored(frames.mapInArrow(_write(folder), _CATALOG), "token_files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return catalog.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read_file(path: str, start: int, wanted: set[int] | None) -> Iterator[tuple]:
    """doc_id, start and ids of the wanted documents of a file, or of all."""
    folder, _, name = path.rpartition("/")
    system, inner = open_folder(folder)
    with system.open_input_file(f"{inner}/{name}") as file:
        count, flags, magic = struct.unpack("<IBI", file.read_at(9, file.size() - 9))
        if magic != SEEKABLE or not flags & CHECKSUMS:
            raise ValueError(f"{path} has no seek table with checksums")
        sizes = np.frombuffer(file.read_at(count * 12, file.size() - 9 - count * 12), "<u4")
        sizes = sizes.reshape(-1, 3).astype(np.int64)
        places = np.cumsum(sizes[:, 0]) - sizes[:, 0]
        starts = start + (np.cumsum(sizes[:, 1]) - sizes[:, 1]) // 4
        index = file.read_at(int(sizes[-1, 0]) - 8, int(places[-1]) + 8)
        keys = pa.ipc.open_stream(index).read_all()["doc_id"].to_pylist()
        unpacker = zstandard.ZstdDecompressor()
        buffer, begin = b"", 0
        for i, key in enumerate(keys):
            if wanted is not None and key not in wanted:
                continue
            size, content, checksum = map(int, sizes[i])
            place = int(places[i])
            if not begin <= place <= place + size <= begin + len(buffer):
                ahead = size if wanted is not None else max(size, READ_BYTES)
                buffer, begin = file.read_at(ahead, place), place
            ids = unpacker.decompress(buffer[place - begin:place - begin + size])
            if len(ids) != content or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
                raise ValueError(f"frame {i} of {path} is damaged")
            yield key, int(starts[i]), ids


def read_token_files(catalog: DataFrame, wanted: list[int] | None = None) -> DataFrame:
    """The documents of the files in ``catalog``: doc_id, start (ids of all
    documents before it) and ids. With ``wanted``, a short list of doc_ids, only
    those are read and decompressed. Sizes and checksums are verified."""
    chosen = None if wanted is None else set(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0

        def ready() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "start", "ids"])

        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                for row in _read_file(path, start, chosen):
                    rows.append(row)
                    held += len(row[2])
                    if held > READ_BYTES:
                        yield ready()
                        rows, held = [], 0
        if rows:
            yield ready()

    parts = max(1, catalog.agg(F.max("file")).first()[0] or 0) + 1
    return (catalog.repartitionById(parts, F.col("file")).select("path", "start")
            .mapInArrow(read, "doc_id long, start long, ids binary"))
