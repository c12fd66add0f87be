"""Exact duplicates of texts, found by merging sorted digest runs in a tree.

Each block of rows is reduced to a run: its digests in order, each with its
best row and number of copies. Runs then meet in rounds. In a round, groups of
``FAN`` nodes exchange slices of the digest space and each node merges the runs
it gets, so that a digest held by a third of all rows reaches a node at most
``FAN`` times per round, and every node ends with its own share of the digests.
No node ever holds a whole level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.common import shuffle_partitions, stored, text_parts

FAN = 4  # nodes that exchange runs in one round
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_TAGS = "row_id long, doc_id long, n_chars long, n_bytes long, digest binary"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in text_parts(whole)):
        texts = pc.fill_null(batch.column("text"), "")
        normal = [t.translate(None, WHITE_SPACE)
                  for t in texts.cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_pydict({
            "row_id": batch.column("row_id"),
            "doc_id": batch.column("doc_id"),
            "n_chars": pc.utf8_length(texts).cast(pa.int64()),
            "n_bytes": pa.array([len(t) for t in normal], pa.int64()),
            "digest": pa.array([hashlib.sha256(t).digest() for t in normal], pa.binary())})


def text_digests(docs: DataFrame) -> DataFrame:
    """``docs`` (row_id, doc_id, text) as row_id, doc_id, code points of the text,
    and bytes and SHA-256 of the text without white space. Null texts are empty."""
    return docs.select("row_id", F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(_digests, _TAGS)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted run per block: a digest's rows become its best row and a count."""
    schema = pa.schema([("leaf", pa.int64()), ("digest", pa.binary()), ("n_bytes", pa.int64()),
                        ("n_chars", pa.int64()), ("doc_id", pa.int64()), ("row_id", pa.int64()),
                        ("copies", pa.int64())])
    for batch in batches:
        rows = pa.Table.from_batches([batch]).sort_by(
            [("digest", "ascending"), ("n_chars", "descending"),
             ("doc_id", "ascending"), ("row_id", "ascending")])
        if not rows.num_rows:
            continue
        digests = rows["digest"].combine_chunks()
        new = pc.fill_null(pc.not_equal(digests[1:], digests[:-1]), True)
        starts = pa.array([0, *(i + 1 for i, n in enumerate(new.to_pylist()) if n)])
        best = rows.take(starts)
        ends = [*starts.to_pylist()[1:], rows.num_rows]
        yield from pa.table({
            "leaf": pa.array([batch.column("row_id")[0].as_py()] * len(starts), pa.int64()), "digest": best["digest"], "n_bytes": best["n_bytes"],
            "n_chars": best["n_chars"], "doc_id": best["doc_id"], "row_id": best["row_id"],
            "copies": pa.array([e - s for s, e in zip(starts.to_pylist(), ends)], pa.int64()),
        }, schema=schema).to_batches()


def _merge(runs: DataFrame, nodes: int) -> DataFrame:
    """Merge the runs that meet at a node: rows arrive sorted by digest and
    leave as one row per digest. Rows under one digest must agree on the length
    of their text, which guards the digest."""
    best = F.min(F.struct((-F.col("n_chars")).alias("fewer"), F.col("doc_id").isNull().alias("no_id"),
                          "doc_id", "row_id"))
    merged = (runs.repartition(nodes, "node").sortWithinPartitions("node", "digest")
              .groupBy("node", "digest")
              .agg(best.alias("best"), F.sum("copies").alias("copies"),
                   F.min("n_bytes").alias("n_bytes"), F.max("n_bytes").alias("most")))
    checked = F.when(F.col("n_bytes") == F.col("most"), F.col("n_bytes")).otherwise(
        F.raise_error(F.lit("texts of different length share a digest")).cast("long"))
    return merged.select("node", "digest", checked.alias("n_bytes"),
                         (-F.col("best.fewer")).alias("n_chars"), "best.doc_id", "best.row_id", "copies")


def merge_runs(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: the row that stays (doc_id, row_id) and the
    number of copies. The longest original stays, then the smallest doc_id (null
    ids last), then the first stored row."""
    rounds = 1
    while FAN ** rounds < shuffle_partitions(digests.sparkSession):
        rounds += 1
    nodes = FAN ** rounds
    runs = digests.mapInArrow(_runs, "leaf long, digest binary, n_bytes long, n_chars long, "
                                     "doc_id long, row_id long, copies long")
    share = F.pmod(F.crc32("digest"), F.lit(nodes))  # the node where a digest ends
    runs = runs.withColumn("node", F.pmod(F.xxhash64("leaf"), F.lit(nodes))).drop("leaf")
    for level in range(rounds):
        digit = FAN ** level
        place = lambda c, d=digit: F.pmod(F.floor(c / d), F.lit(FAN)) * d
        runs = _merge(runs.withColumn(
            "node", (F.col("node") - place(F.col("node")) + place(share)).cast("long")), nodes)
    return runs


def find_copies(docs: DataFrame) -> DataFrame:
    """Mark exact copies among ``docs`` (doc_id, text; other columns are ignored).

    Texts are equal when they are identical without ASCII white space. Returns
    one row per input row: doc_id, keep_id, group_size, kept, text_sha256.
    Null texts are empty and equal each other. Of rows repeated under one
    doc_id exactly one is kept. An empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text").withColumn("row_id", F.monotonically_increasing_id())
    digests = stored(text_digests(rows), "exact_copies")
    winners = merge_runs(digests).select("digest", F.col("doc_id").alias("keep_id"),
                                         F.col("row_id").alias("keep_row"), "copies")
    return (digests.join(winners, "digest")
            .select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                    (F.col("row_id") == F.col("keep_row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts and all its columns."""
    names = docs.columns
    mark = "_row_" + "_".join(names)  # no column of the input can have this name
    marked = stored(docs.withColumn(mark, F.monotonically_increasing_id()), "exact_copies_rows")
    digests = stored(text_digests(marked.select(F.col(mark).alias("row_id"), "doc_id", "text")), "exact_copies")
    # The rows that go are fewer than those that stay; written, they tell Spark their
    # size, so that texts only travel where these ids are too many to broadcast.
    dropped = stored(digests.join(merge_runs(digests), "row_id", "left_anti").select(F.col("row_id").alias(mark)),
                     "exact_copies_dropped")
    return marked.join(dropped, mark, "left_anti").select(*names)
