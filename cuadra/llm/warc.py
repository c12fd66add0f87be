"""Web archives: WARC records in Zstandard files with a dictionary.

A file begins with a skippable frame that holds a compression dictionary; every
record after it is a frame of its own. A page whose payload is already archived
becomes a revisit record, which has the headers of its response but no payload.

The reader streams a file, takes the dictionary from the first frame, decodes one
record per frame and checks its headers, lengths and digest.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.common import open_folder, shuffle_partitions, stored

DICTIONARY = 0x184D2A5D     # magic number of the skippable frame with the dictionary
DICTIONARY_BYTES = 32 << 10
SAMPLES = 200               # records of a file from which its dictionary is made
FILE_BYTES = 512 << 20      # a larger file is followed by another
READ_BYTES = 64 << 10
REVISIT_BYTES = 1000        # smaller payloads are always stored
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary")


def record_bytes(record_id: str, url: str | None, payload: bytes, digest: str, date: str,
                 refers_to: str | None) -> bytes:
    """A response record, or a revisit of the record ``refers_to``."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    headers = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{sha1}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if url:
        headers["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%~")
    if refers_to:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{refers_to}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _headers(data: bytes, where: str) -> tuple[str, dict[str, str], int]:
    """The first line, the headers and where the rest begins."""
    end = data.find(b"\r\n\r\n")
    if end < 0:
        raise ValueError(f"{where}: headers don't end")
    first, *lines = data[:end].decode().split("\r\n")
    pairs = [line.partition(":") for line in lines]
    if not all(p[1] for p in pairs):
        raise ValueError(f"{where}: malformed header")
    return first, {k.strip().lower(): v.strip() for k, _, v in pairs}, end + 4


def parse_record(data: bytes, where: str) -> tuple:
    """The columns of ``RECORDS`` from a record's bytes, or an error that says what is wrong."""
    version, headers, start = _headers(data, where)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if not version.startswith("WARC/") or missing:
        raise ValueError(f"{where}: no WARC record, or it lacks {sorted(missing)}")
    block = data[start:-4]
    if data[-4:] != b"\r\n\r\n" or not headers["content-length"].isdigit() or int(headers["content-length"]) != len(block):
        raise ValueError(f"{where}: the block has {len(block)} bytes, not {headers['content-length']}")
    _, http, start = _headers(block, where)
    n_bytes, revisit = int(http["content-length"]), headers["warc-type"] == "revisit"
    payload = None if revisit else block[start:]
    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
    if payload is not None and (len(payload) != n_bytes or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"{where}: the payload doesn't match its length or digest")
    name = lambda key: headers[key].strip("<>") if key in headers else None
    return (name("warc-record-id"), headers["warc-type"], headers.get("warc-target-uri"), name("warc-refers-to"),
            digest, n_bytes, payload)


class _Archive:
    """An archive being written. The first records wait until the dictionary is made from them."""

    def __init__(self, folder: str):
        system, inner = open_folder(folder)
        system.create_dir(inner, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        self.path, self.size, self.records = f"{folder}/{name}", 0, 0
        self.out = system.open_output_stream(f"{inner}/{name}", compression=None)
        self.waiting: list[bytes] | None = []

    def add(self, record: bytes) -> None:
        self.records += 1
        if self.waiting is None:
            self._write(self.packer.compress(record))
        else:
            self.waiting.append(record)
            if len(self.waiting) >= SAMPLES:
                self._begin()

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def _begin(self) -> None:
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, self.waiting)
        except zstandard.ZstdError:  # too few or too small samples: any bytes serve as a dictionary
            trained = zstandard.ZstdCompressionDict(b"".join(self.waiting)[:DICTIONARY_BYTES])
        content = trained.as_bytes()
        self._write(struct.pack("<II", DICTIONARY, len(content)) + content)
        self.packer = zstandard.ZstdCompressor(level=3, dict_data=trained)
        waiting, self.waiting = self.waiting, None
        for record in waiting:
            self._write(self.packer.compress(record))

    def close(self) -> tuple[str, int]:
        if self.waiting is not None:
            self._begin()
        self.out.close()
        return self.path, self.records


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, archive, before, repeats = [], None, None, 0
        for batch in batches:
            for key, url, html, digest, first in zip(*(batch.column(c) for c in range(5))):
                key, digest, first = key.as_py(), digest.as_py(), first.as_py()
                # Rows come by key and digest: a repeated row revisits the first one.
                repeats = repeats + 1 if (key, digest) == before else 0
                before = (key, digest)
                original = f"urn:page:{first}"
                own = f"urn:page:{key}" + (f":{digest[:12]}:{repeats}" if repeats else "")
                payload = (html.as_py() or "").encode()
                known = len(payload) >= REVISIT_BYTES and (key != first or repeats > 0)
                archive = archive or _Archive(folder)
                archive.add(record_bytes(own, url.as_py(), payload, digest, date, original if known else None))
                if archive.size >= FILE_BYTES:
                    done.append(archive.close())
                    archive = None
        if archive:
            done.append(archive.close())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["path", "n_records"])
    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` (page_id, url, html; other columns are ignored) in
    ``folder`` and return the files written: path, n_records.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the
    largest page_id is stored and the others revisit it; of rows repeated under
    one page_id one counts as the page. Null html is an empty payload, a null url
    is left out, and pages without an id are named ``None``.
    """
    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    keys = stored(pages.select("page_id", "digest"), "page_digests")
    first = keys.groupBy("digest").agg(F.max("page_id").alias("first"))
    place = F.concat_ws(":", "page_id", "digest").alias("place")
    known = keys.distinct().join(first, "digest").select(place, "first")
    # Joined by page, so that a payload shared by many pages doesn't gather them. The
    # join keeps the partitions, which hold repeated rows together: pages travel once.
    parts = shuffle_partitions(pages.sparkSession)
    rows = (pages.select("*", place).repartition(parts, "place").join(known, "place")
            .select("page_id", "url", "html", "digest", "first"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(rows.sortWithinPartitions("page_id", "digest")
                  .mapInArrow(_write(folder, date), "path string, n_records long"), "archives")


def _frames(file: pa.NativeFile, where: str) -> Iterator[bytes]:
    """The records of an open archive."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY:
        raise ValueError(f"{where} doesn't begin with a dictionary")
    content = file.read(size)
    if content[:4] == zstandard.FRAME_HEADER:  # dictionaries may be compressed themselves
        content = zstandard.decompress(content)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
    data = file.read(READ_BYTES)
    while data:
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError(f"{where} ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else file.read(READ_BYTES)
        yield b"".join(parts)
        data = data or file.read(READ_BYTES)


def read_archives(files: DataFrame) -> DataFrame:
    """The records of archives (path), with the columns of ``RECORDS``. A revisit
    has the length and digest of its payload, but no payload."""
    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            folder, _, name = path.rpartition("/")
            system, inner = open_folder(folder)
            rows, held = [], 0
            with system.open_input_stream(f"{inner}/{name}", compression=None) as file:
                for i, data in enumerate(_frames(file, path)):
                    rows.append(parse_record(data, f"record {i} of {path}"))
                    held += len(data)
                    if held > 100 * READ_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return (files.select("path").repartition(shuffle_partitions(files.sparkSession), "path")
            .mapInArrow(read, RECORDS))
