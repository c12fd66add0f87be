"""Importance resampling: draw the documents of a corpus that are most like a target.

Words are hashed into buckets. A bucket's gain says how much more frequent it is in
the target texts than in the corpus, and a document's weight is the mean gain of its
words, looked up in one array. Gumbel noise, fixed by seed and document, turns the
highest scores into a draw without replacement that favours high weights.

Exact ranks come from a parallel sort by regular sampling. Every task leaves a sorted
run. Rows at regular distances in the runs give splitters, which cut the order into
segments of about one size. Counting the segments tells where each one's ranks start
and which ones the draw reaches; only those are exchanged and put in order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.llm.common import shuffle_partitions, stored, text_parts

BUCKETS = 10_000
SEED = 2024
PERCENT = 10            # of the eligible documents that are drawn
MIN_WORDS = 20          # of an eligible document
SAMPLES = 32            # rows that tell where a segment ends, for each segment

# A-Z in lower case; digits, a-z and everything beyond ASCII stay; the rest parts words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words of ``texts`` in a row, and each text's number of words."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(_WORD_BYTES))
    split = pc.ascii_split_whitespace(pa.Array.from_buffers(
        pa.large_string(), len(texts), [None, offsets, plain], offset=texts.offset))
    coded = split.flatten().dictionary_encode()
    words = coded.dictionary.to_pylist()
    buckets = np.fromiter((zlib.crc32(w.encode()) % BUCKETS if w else -1 for w in words), np.int64, len(words))
    found = buckets[coded.indices.to_numpy()]  # -1 where a text starts or ends with a gap
    before = np.concatenate([[0], np.cumsum(found >= 0)])
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
    return found[found >= 0], np.diff(before[ends])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's words by bucket, and under bucket -1 its eligible documents."""
    counts, eligible = np.zeros(BUCKETS, np.int64), 0
    for batch in (part for whole in batches for part in text_parts(whole)):
        buckets, lengths = word_buckets(batch.column("text"))
        counts += np.bincount(buckets, minlength=BUCKETS)
        eligible += int((lengths >= MIN_WORDS).sum())
    full = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(full, -1)), pa.array(np.append(counts[full], eligible))],
                                     names=["bucket", "n"])


def count_buckets(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Words by bucket in all ``texts`` (text), and how many texts are eligible."""
    rows = (texts.select(F.col("text").cast("string").alias("text")).mapInArrow(_count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())  # at most one row per bucket
    found = {r.bucket: r.n for r in rows}
    return np.array([found.get(b, 0) for b in range(BUCKETS)]), found.get(-1, 0)


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain, in thousandths of the logarithm of how much likelier it is in the target."""
    whole, wanted = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log(float(t + 1) * whole / (float(s + 1) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_parts(whole)):
            buckets, lengths = word_buckets(batch.column("text"))
            sums = np.diff(np.concatenate([[0], np.cumsum(gains[buckets])])[np.concatenate([[0], np.cumsum(lengths)])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths), pa.array(sums // np.maximum(lengths, 1))],
                names=["doc_id", "n_features", "weight"])
    return weigh


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, the same for a document in every run."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0))).cast("long")


def _places(batch: pa.RecordBatch) -> np.ndarray:
    """Strings that sort as rows do: highest score first, then smallest doc_id, null last."""
    scores = -batch.column("score").to_numpy()
    ids = pc.fill_null(batch.column("doc_id"), np.iinfo(np.int64).max).to_numpy()
    signed = np.stack([scores, ids], axis=1).astype(np.int64) ^ np.iinfo(np.int64).min
    return signed.astype(">i8").view("S16").ravel()


def _regular_rows(distance: int):
    """Every row at that ``distance`` in a sorted run, from its middle on."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = None
        for batch in batches:
            if batch.num_rows and following is None:  # runs start at different places
                following = zlib.crc32(_places(batch)[0]) % distance
            if batch.num_rows:
                yield batch.take(pa.array(range(following, batch.num_rows, distance), pa.int64()))
                following = (following - batch.num_rows) % distance if following < batch.num_rows else following - batch.num_rows
    return pick


def _segments(splitters: np.ndarray):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.searchsorted(splitters, _places(batch), side="right"), pa.int64())],
                names=[*batch.schema.names, "segment"])
    return place


def rank_highest(scored: DataFrame, eligible: Column, number: int, highest: int) -> DataFrame:
    """Add ``rank`` to ``scored`` (doc_id, score and others): 1 for the highest score
    of the ``number`` rows that are ``eligible``, ties by smallest doc_id, and null for
    rows beyond the first ``highest`` and those not eligible."""
    parts = shuffle_partitions(scored.sparkSession)
    runs = stored(scored.sortWithinPartitions(F.desc("score"), F.asc_nulls_last("doc_id")), "sorted_runs")
    racing, none = runs.filter(eligible), F.lit(None).cast("long")
    picked = (racing.select("doc_id", "score").mapInArrow(
        _regular_rows(max(1, number // (SAMPLES * parts))), "doc_id long, score long").toArrow().combine_chunks())
    sample = np.sort(np.concatenate([np.zeros(0, "S16"), *map(_places, picked.to_batches())]))
    splitters = sample[SAMPLES::SAMPLES]
    placed = racing.mapInArrow(_segments(splitters), runs.select("*", none.alias("segment")).schema)
    sizes = {r.segment: r["count"] for r in placed.groupBy("segment").count().collect()}  # one row per segment
    starts = np.concatenate([[0], np.cumsum([sizes.get(i, 0) for i in range(len(splitters) + 1)])])
    reached = int(np.searchsorted(starts[:-1], highest))  # segments that start before the last rank
    start = F.get(F.array(*map(F.lit, starts[:max(1, reached)].tolist())), F.col("segment").cast("int"))
    order = Window.partitionBy("segment").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    rank = start + F.row_number().over(order)
    ranked = placed.filter(F.col("segment") < reached).withColumn("rank", rank)
    return (ranked.withColumn("rank", F.when(F.col("rank") <= highest, F.col("rank"))).drop("segment")
            .unionByName(placed.filter(F.col("segment") >= reached).withColumn("rank", none).drop("segment"))
            .unionByName(runs.filter(~eligible).withColumn("rank", none)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` hundredths of ``docs`` (doc_id, text) by likeness to ``target``
    (text); other columns are ignored.

    Returns a row per input row: doc_id, n_features (words), weight, score and rank in
    the draw, null for documents that aren't drawn. Texts with fewer than ``MIN_WORDS``
    words are scored, but never drawn. Null and empty texts have no words and weight 0.
    Equal scores are drawn by smallest doc_id, rows without one last; repeated rows
    each have a rank of their own. Without target texts, frequent words count against
    a document.
    """
    corpus, number = count_buckets(docs)
    gains = bucket_gains(corpus, count_buckets(target)[0])
    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _weigh(gains), "doc_id long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + _noise(seed))
    return rank_highest(scored, F.col("n_features") >= MIN_WORDS, number, percent * number // 100)
