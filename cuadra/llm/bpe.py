"""Encode and decode whole corpora with a byte-pair tokenizer.

A corpus holds far fewer distinct words than words, and splitting one is the
dear part. So the texts are split into blocks of documents whose words are
numbered, the distinct words of all blocks meet in buckets where each is encoded
once, and the ids go back to the blocks and take the place of the numbers.
Decoding looks every id up in the table of pieces.

Only distinct words and their ids travel; a word that fills a third of a corpus
travels once per block. A block's numbers wait in a file of the shared storage.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cuadra.llm.common import open_folder, shuffle_partitions, stored
from cuadra.session import new_run_dir

BUCKET_WORDS = 500_000   # distinct words of all blocks that one bucket holds, about
SLICE_WORDS = 1_000_000  # words of a block that are replaced by ids at a time


@lru_cache(maxsize=1)
def load_tokenizer(spec: str) -> Tokenizer:
    """The tokenizer of a ``tokenizer.json`` text, without truncation and padding.
    It must treat words parted by white space independently."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if ids(" a \n b") != ids("a") + ids("b"):
        raise ValueError("this tokenizer encodes white space; words can't be encoded one by one")
    return tokenizer


def pack_ints(values: np.ndarray) -> bytes:
    """Non-negative integers below 2**32, compressed byte plane by byte plane."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return zstandard.ZstdCompressor(level=1).compress(planes)


def unpack_ints(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def take_lists(offsets: np.ndarray, values: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists ``picks`` of a list array: their lengths and their values in a row."""
    lengths = offsets[picks + 1] - offsets[picks]
    before = np.cumsum(lengths) - lengths
    return lengths, values[np.repeat(offsets[picks] - before, lengths) + np.arange(lengths.sum())]


def list_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


_NUMBERED = pa.schema([("doc_ids", pa.list_(pa.int64())), ("sizes", pa.binary()), ("numbers", pa.binary())])


def _number_words(folder: str):
    """Make a block of each batch. A file takes its documents as numbers of its
    distinct words, the most frequent being 0; the words themselves are returned."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = open_folder(folder)
        system.create_dir(inner, recursive=True)
        for batch in batches:
            if not batch.num_rows:
                continue
            split = pc.ascii_split_whitespace(pc.fill_null(batch.column("text"), ""))
            coded = split.flatten().dictionary_encode()
            numbers = coded.indices.to_numpy()
            order = np.argsort(-np.bincount(numbers, minlength=len(coded.dictionary)), kind="stable")
            rank = np.empty(len(order), "<u4")
            rank[order] = np.arange(len(order))
            block = pa.RecordBatch.from_arrays([
                pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([pack_ints(pc.list_value_length(split).to_numpy())], pa.binary()),
                pa.array([pack_ints(rank[numbers])], pa.binary())], schema=_NUMBERED)
            name = uuid.uuid4().hex
            with system.open_output_stream(f"{inner}/{name}") as out, pa.ipc.new_stream(out, _NUMBERED) as file:
                file.write_batch(block)
            words = "\n".join(coded.dictionary.take(pa.array(order)).to_pylist()).encode()
            yield pa.RecordBatch.from_pydict({
                "block": [name], "n_words": pa.array([len(order)], pa.int64()),
                "words": pa.array([zstandard.compress(words, 3)], pa.binary())})
    return number


def _deal_words(buckets: int):
    """Deal a block's distinct words to buckets, with their places in the block."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("words").to_pylist()):
                words = zstandard.decompress(data).split(b"\n")
                bucket = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets
                order = np.argsort(bucket, kind="stable")
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
                full = [b for b in range(buckets) if ends[b] < ends[b + 1]]
                places = [order[ends[b]:ends[b + 1]] for b in full]
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(full, pa.int64()), "block": [block] * len(full),
                    "places": pa.array([pack_ints(np.diff(p, prepend=0)) for p in places], pa.binary()),
                    "words": pa.array([zstandard.compress(b"\n".join([words[j] for j in p]), 3)
                                       for p in places], pa.binary())})
    return deal


def _encode_bucket(spec: str):
    """Encode each distinct word of a bucket once and answer every block."""
    def encode(rows: pa.Table) -> pa.Table:
        tokenizer = load_tokenizer(spec)
        asked = [zstandard.decompress(w).decode().split("\n") for w in rows["words"].to_pylist()]
        coded = pa.array([w for words in asked for w in words], pa.string()).dictionary_encode()
        distinct, lengths, ids = coded.dictionary, [], []
        for i in range(0, len(distinct), 10_000):
            found = [e.ids for e in tokenizer.encode_batch_fast(distinct[i:i + 10_000].to_pylist(),
                                                                add_special_tokens=False)]
            lengths += map(len, found)
            ids.append(np.fromiter((x for one in found for x in one), np.uint32))
        offsets, ids = list_offsets(np.array(lengths)), np.concatenate(ids)
        picks, ends = coded.indices.to_numpy(), list_offsets(np.array([len(w) for w in asked]))
        answers = [take_lists(offsets, ids, picks[a:b]) for a, b in zip(ends, ends[1:])]
        return pa.table({"block": rows["block"], "places": rows["places"],
                         "lengths": pa.array([pack_ints(n) for n, _ in answers], pa.binary()),
                         "ids": pa.array([pack_ints(x) for _, x in answers], pa.binary())})
    return encode


def _fill_block(folder: str):
    """Put ids in the place of a block's numbers."""
    def fill(answers: pa.Table) -> pa.Table:
        system, inner = open_folder(folder)
        with system.open_input_stream(f"{inner}/{answers['block'][0]}") as file:
            doc_ids, sizes, numbers = (c[0].as_py() for c in pa.ipc.open_stream(file).read_all().columns)
        places = np.concatenate([np.cumsum(unpack_ints(p), dtype=np.int64) for p in answers["places"].to_pylist()])
        lengths = np.concatenate([unpack_ints(n) for n in answers["lengths"].to_pylist()]).astype(np.int64)
        ids = np.concatenate([unpack_ints(x) for x in answers["ids"].to_pylist()])
        lengths, ids = take_lists(list_offsets(lengths), ids, np.argsort(places))
        offsets, numbers, ends = list_offsets(lengths), unpack_ints(numbers), list_offsets(unpack_ints(sizes))
        texts, first = [], 0
        while first < len(doc_ids):  # some documents at a time
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_WORDS, "right")) - 1)
            each, found = take_lists(offsets, ids, numbers[ends[first]:ends[last]])
            cut = list_offsets(each)[ends[first:last + 1] - ends[first]] * 4
            texts.append(pa.Array.from_buffers(pa.binary(), last - first, [
                None, pa.py_buffer(cut.astype("<i4")), pa.py_buffer(found.astype("<u4"))]))
            first = last
        return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.chunked_array(texts)})
    return fill


def encode(docs: DataFrame, spec: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text; other columns are ignored) with the
    tokenizer whose ``tokenizer.json`` text is ``spec``.

    Returns a row per input row: doc_id and ids, little-endian unsigned 32-bit
    integers. Null and empty texts have none. Repeated rows stay.
    """
    load_tokenizer(spec)
    folder = new_run_dir(docs.sparkSession, "numbered_words")
    blocks = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                F.col("text").cast("string").alias("text"))
                    .mapInArrow(_number_words(folder), "block string, n_words long, words binary"), "block_words")
    total = blocks.agg(F.sum("n_words")).first()[0] or 0
    buckets = max(shuffle_partitions(docs.sparkSession), -(-total // BUCKET_WORDS))
    return (blocks.select("block", "words")
            .mapInArrow(_deal_words(buckets), "bucket long, block string, places binary, words binary")
            .groupBy("bucket").applyInArrow(
                _encode_bucket(spec), "block string, places binary, lengths binary, ids binary")
            .groupBy("block").applyInArrow(_fill_block(folder), "doc_id long, ids binary"))


def decode(encoded: DataFrame, spec: str) -> DataFrame:
    """Add ``text`` to ``encoded`` (doc_id, ids): the pieces of all ids, special
    ones too, with a space between, as a tokenizer without a decoder puts them."""
    tokenizer = load_tokenizer(spec)
    if tokenizer.decoder is not None:
        raise ValueError("only tokenizers that join their pieces by spaces are decoded here")
    size = max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1
    pieces = [tokenizer.id_to_token(i) for i in range(size)]

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(pieces, pa.string())
        for batch in batches:
            data = batch.column("ids")
            ends = list_offsets(pc.binary_length(data).to_numpy() // 4)
            first = 0
            while first < batch.num_rows:  # some documents at a time
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_WORDS, "right")) - 1)
                ids = np.frombuffer(b"".join(data[first:last].to_pylist()), "<u4")
                lists = pa.ListArray.from_arrays(
                    pa.array(ends[first:last + 1] - ends[first], pa.int32()), known.take(pa.array(ids)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last], data[first:last], pc.binary_join(lists, " ")],
                    names=["doc_id", "ids", "text"])
                first = last

    return encoded.select("doc_id", "ids").mapInArrow(join_pieces, "doc_id long, ids binary, text string")
