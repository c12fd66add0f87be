"""Align the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes, so their tokens can be compared by where they
end. Offsets where both end cut a text into the smallest groups of tokens that
stand for each other, and link the two tokens that end there.

All documents of a batch are merged in lockstep: one state vector holds a pointer
into each document's tokens of either kind, and every step moves all pointers whose
token ends first, or both where they end together, which is a cut. Finished documents
leave the vector. Long ones are merged in several stretches at once.

How often a pair of ids is linked in the whole corpus is summed from one row per
distinct pair and block of documents. The sums return to the blocks in the same way,
so that links themselves never travel one by one.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cuadra.llm.bpe import list_offsets, pack_ints, unpack_ints
from cuadra.llm.common import stored, text_parts

STRETCH = 512  # tokens of the first kind that a pointer passes

_ALIGNED = pa.schema([
    ("block", pa.string()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("groups_sha256", pa.string()), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])


@lru_cache(maxsize=1)
def byte_tokenizer(spec: str) -> tuple[Tokenizer, pa.Array]:
    """The byte-level tokenizer of a ``tokenizer.json`` text and its tokens' bytes.
    Strings of special tokens in a text are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Visible Latin-1 characters stand for their own byte, the characters from 256 on for the others in order.
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {**{chr(b): b for b in visible}, **{chr(256 + i): b for i, b in enumerate(hidden)}}
    pieces = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return tokenizer, pa.array([bytes(byte_of[c] for c in p) if all(c in byte_of for c in p) else p.encode()
                                for p in pieces], pa.binary())


@lru_cache(maxsize=1)
def piece_tokenizer(model: bytes) -> tuple[SentencePieceProcessor, pa.Array]:
    """The tokenizer of a ``.model`` file's content and its tokens' bytes."""
    pieces = SentencePieceProcessor(model_proto=model)
    content = lambda i: (bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                         else pieces.id_to_piece(i).replace("▁", " ").encode())
    return pieces, pa.array(map(content, range(pieces.get_piece_size())), pa.binary())


@lru_cache(maxsize=1)
def _written_ids(size: int) -> pa.Array:
    """All ids below ``size`` as text, followed by a comma, a bar, a semicolon and nothing."""
    return pa.array([f"{i}{after}" for after in (",", "|", ";", "") for i in range(size)], pa.large_string())


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, a_docs: np.ndarray, b_docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens of both kinds end together: their positions, in order.

    ``a_ends`` and ``b_ends`` are the tokens' ends in the joined bytes of all
    documents; ``a_docs`` and ``b_docs`` say where each document's tokens start, and
    where the last one's end.
    """
    # One pointer for each stretch of each document.
    stretches = -(-np.diff(a_docs) // STRETCH)
    within = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    a = np.repeat(a_docs[:-1], stretches) + within * STRETCH
    last = np.minimum(a + STRETCH, np.repeat(a_docs[1:], stretches))
    b = np.where(within == 0, np.repeat(b_docs[:-1], stretches), np.searchsorted(b_ends, a_ends[a - 1], side="right"))
    found_a, found_b = [a[:0]], [b[:0]]
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        together = a_end == b_end
        found_a.append(a[together])
        found_b.append(b[together])
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        open_ = a < last
        if not open_.all():
            a, b, last = a[open_], b[open_], last[open_]
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, lengths.sum()), lengths


def _spelled(ids: np.ndarray, lengths: np.ndarray, pieces: pa.Array, wanted: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of each token, and which documents' tokens spell the ``wanted`` bytes."""
    sizes = pc.binary_length(pieces).to_numpy()[ids]
    data = (pieces.take(pa.array(ids)).buffers()[2] or pa.py_buffer(b"")).to_pybytes()  # no object for each token
    ends = list_offsets(sizes)[list_offsets(lengths)]
    return sizes, np.fromiter((data[i:j] == w for i, j, w in zip(ends, ends[1:], wanted)), bool, len(wanted))


def align_texts(texts: list[str], spec: str, model: bytes) -> dict:
    """Align ``texts``: per text the number of tokens of either kind, of groups, and the
    groups' digest; and for all links in order the first and second id."""
    (first, first_pieces), (second, second_pieces) = byte_tokenizer(spec), piece_tokenizer(model)
    wanted = [f" {t}".encode() if t else b"" for t in texts]
    a, n_a = _flat([e.ids if t else [] for t, e in zip(texts, first.encode_batch_fast(
        [f" {t}" for t in texts], add_special_tokens=False))])
    b, n_b = _flat([ids if t else [] for t, ids in zip(texts, second.encode(texts, num_threads=1))])
    (a_sizes, a_same), (b_sizes, b_same) = _spelled(a, n_a, first_pieces, wanted), _spelled(b, n_b, second_pieces, wanted)
    same = a_same & b_same
    a_kept, b_kept = np.repeat(same, n_a), np.repeat(same, n_b)
    a, b, n_a, n_b = a[a_kept], b[b_kept], n_a * same, n_b * same
    a_docs, b_docs = list_offsets(n_a), list_offsets(n_b)
    a_cuts, b_cuts = common_ends(np.cumsum(a_sizes[a_kept]), np.cumsum(b_sizes[b_kept]), a_docs, b_docs)

    # Write the groups: in each one the first kind's ids, then the second's.
    size = max(len(first_pieces), len(second_pieces))
    a_written, b_written = a.copy(), b.copy()    # an id's place says what follows it
    a_written[a_cuts] += size
    b_written[b_cuts] += 2 * size
    b_written[b_docs[1:][n_b > 0] - 1] += size   # nothing follows a document's last one
    a_group, b_group = list_offsets(np.diff(a_cuts, prepend=-1)), list_offsets(np.diff(b_cuts, prepend=-1))
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + np.repeat(b_group[:-1], np.diff(a_group))] = a_written
    written[np.arange(len(b)) + np.repeat(a_group[1:], np.diff(b_group))] = b_written
    text = _written_ids(size).take(pa.array(written))
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[:len(text) + 1] if len(text) else np.zeros(1, np.int64)
    ends, data = offsets[a_docs + b_docs], memoryview(data or b"")
    return {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(np.searchsorted(a_cuts, a_docs)),
            "groups_sha256": [hashlib.sha256(data[i:j]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])],
            "first": a[a_cuts], "second": b[b_cuts]}


def _align(spec: str, model: bytes):
    """Align blocks of documents. Links are numbers of the block's distinct pairs of
    ids, which its first row lists with how often each is linked."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_parts(whole)):
            found = align_texts(pc.fill_null(batch.column("text"), "").to_pylist(), spec, model)
            pairs, numbers, counts = np.unique(found["first"] << 32 | found["second"], return_inverse=True, return_counts=True)
            ends, rest = list_offsets(found["n_groups"]), [None] * (batch.num_rows - 1)
            yield pa.RecordBatch.from_arrays([
                pa.array([uuid.uuid4().hex] * batch.num_rows), batch.column("doc_id"),
                *(pa.array(found[n], pa.int64()) for n in ("n_a", "n_b", "n_groups")), pa.array(found["groups_sha256"], pa.string()),
                pa.array([pack_ints(numbers[i:j]) for i, j in zip(ends, ends[1:])], pa.binary()),
                pa.array([pairs, *rest], pa.list_(pa.int64())), pa.array([counts, *rest], pa.list_(pa.int64()))],
                schema=_ALIGNED)
    return align


def _sum_links(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum over each document's links what the corpus knows of their pairs."""
    order = np.argsort(pairs["place"].to_numpy())
    count, best = pairs["count"].to_numpy()[order], pairs["best"].to_numpy()[order]
    links = [unpack_ints(x) for x in docs["links"].to_pylist()]
    return docs.drop_columns(["block", "links"]).append_column(
        "n_best", pa.array([int(best[x].sum()) for x in links], pa.int64())).append_column(
        "count_sum", pa.array([int(count[x].sum()) for x in links], pa.int64()))


def align_tokens(docs: DataFrame, spec: str, model: bytes) -> DataFrame:
    """Align the tokens of ``docs`` (doc_id, text; other columns are ignored) by the
    byte-level tokenizer ``spec`` (a ``tokenizer.json`` text, which gets a space before
    the text) and the piece tokenizer ``model`` (a ``.model`` file's content).

    Returns a row per input row: doc_id, n_a and n_b (tokens of either kind), n_groups,
    n_links, n_best (links whose pair is the one most often linked with its second id
    in the corpus, ties included), count_sum (how often the links' pairs are linked in
    the corpus) and groups_sha256, the digest of the groups written as ``a1,a2|b1;a3|b2``.
    Null and empty texts, and texts that either tokenizer changes, have no tokens:
    zeros and an empty digest. Repeated rows stay, and each counts.
    """
    aligned = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                     .mapInArrow(_align(spec, model), "block string, doc_id long, n_a long, n_b long, n_groups long, "
                                 "groups_sha256 string, links binary, pairs array<long>, counts array<long>"), "aligned_tokens")
    listed = (aligned.filter("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "p"))
              .select("block", "place", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("n")))
    totals = stored(listed.groupBy("pair").agg(F.sum("n").alias("count")).withColumn(
        "second", F.col("pair").bitwiseAND(0xFFFFFFFF)), "linked_pairs")
    highest = totals.groupBy("second").agg(F.max("count").alias("highest"))
    known = totals.join(highest, "second").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = listed.join(known, "pair").select(F.col("block").alias("asked_by"), "place", "count", "best")
    return (aligned.drop("pairs", "counts").groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(
        _sum_links, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long")
        .select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"))
