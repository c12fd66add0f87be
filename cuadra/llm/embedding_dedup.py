"""Near duplicates among embeddings, found through learned binary codes.

Iterative quantisation learns rotations after which a vector's signs say most about
it and halve the vectors evenly. The signs are cut into substrings, each the key of
a hash table over all vectors. Vectors that share a key are candidates, and their
angle is then measured on the original vectors. The number of tables is measured
too: as many as it takes to find ``RECALL`` of all pairs just similar enough.

A group of near copies is never expanded into pairs. Under each key, all vectors
meet one leader only, and those similar to it form its cell. Two vectors of a cell
whose angles to the leader add up to no more than the greatest one are similar for
certain, so they are counted by their angles and not compared. Cells meet once,
however many keys they share, and are compared in blocks where their leaders are
near enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.llm.common import stored
from cuadra.llm.components import connected_components

COSINE = 0.95        # least cosine of a link
RECALL = 0.95        # share of the pairs at exactly that cosine that the tables must find
SAMPLE = 10_000      # vectors that the rotations are learned from, the most that reach the driver
ROUNDS = 25          # of learning a rotation
MAX_ROTATIONS = 64   # before keys are made shorter
BANDS = 64           # parts of the greatest angle by which a large cell's vectors are counted
BLOCK = 1024         # vectors compared at a time with as many others


@dataclass(frozen=True)
class Codes:
    """Hyperplanes whose sides are a vector's bits, cut into keys of ``key_bits``."""
    planes: np.ndarray    # dimensions x bits
    offsets: np.ndarray   # bits
    key_bits: int

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.planes > self.offsets

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One key per table for each vector."""
        bits = self.bits(vectors).reshape(len(vectors), -1, self.key_bits)
        return bits @ (1 << np.arange(self.key_bits, dtype=np.int64))


def learn_rotation(centred: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """A rotation that brings ``centred`` vectors near the corners of a cube, by
    turns choosing the nearest corners and the best rotation towards them."""
    size = centred.shape[1]
    rotation = np.linalg.qr(random.standard_normal((size, size)))[0]
    for _ in range(ROUNDS):
        corners = np.where(centred @ rotation > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(centred.T @ corners)
        rotation = left @ right
    return rotation


def learn_codes(sample: np.ndarray, key_bits: int, cosine: float = COSINE, recall: float = RECALL) -> Codes:
    """Codes with enough tables of ``key_bits`` to find pairs at ``cosine``. A
    partner at that cosine is made up for each vector of the sample to measure it.
    Where not even ``MAX_ROTATIONS`` give enough tables, keys are made shorter."""
    random = np.random.default_rng(0)
    middle = sample.mean(axis=0)
    aside = random.standard_normal(sample.shape)
    aside -= np.sum(aside * sample, axis=1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    partners = cosine * sample + math.sqrt(1 - cosine ** 2) * aside
    planes = np.zeros((sample.shape[1], 0))
    while True:
        tables = planes.shape[1] // key_bits
        if tables:
            used = planes[:, :tables * key_bits]
            codes = Codes(used, middle @ used, key_bits)
            found = np.logical_or.accumulate(codes.keys(sample) == codes.keys(partners), axis=1).mean(axis=0)
            if found[-1] >= recall:
                enough = (int(np.argmax(found >= recall)) + 1) * key_bits
                return Codes(used[:, :enough], codes.offsets[:enough], key_bits)
        if planes.shape[1] >= MAX_ROTATIONS * max(key_bits, sample.shape[1]):
            key_bits = max(1, key_bits // 2)
            planes = planes[:, :0]
        planes = np.hstack([planes, learn_rotation(sample - middle, random)])


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors, stored as the bytes of their doubles, as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _unit_vectors(size: int):
    """Each row's direction. Null for vectors that have none or another size."""
    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for values in batch.column("embedding"):
                whole = values.is_valid and len(values) == size and values.values.null_count == 0
                vector = values.values.to_numpy() if whole else np.zeros(1)
                largest = np.abs(vector).max()  # divided by first, so that no square overflows
                if not (0 < largest < np.inf):
                    found.append(None)
                    continue
                vector = vector / largest
                found.append((vector / np.linalg.norm(vector)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("vec_id"), pa.array(found, pa.binary())],
                names=["node", "vec_id", "vector"])
    return unit


def _add_keys(codes: Codes):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = codes.keys(_matrix(batch.column("vector")))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(keys) + 1) * keys.shape[1], pa.int32()), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("node"), lists], names=["node", "keys"])
    return add


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            cosines = np.einsum("ij,ij->i", _matrix(batch.column("v")), _matrix(batch.column("w")))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(cosines)],
                                             names=["a", "b", "cosine"])


def _cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``pairs`` (a, b) of nodes with their cosine."""
    side = lambda node, name: vectors.select(F.col("node").alias(node), F.col("vector").alias(name))
    return (pairs.join(side("a", "v"), "a").join(side("b", "w"), "b").select("a", "b", "v", "w")
            .mapInArrow(_measure, "a long, b long, cosine double"))


def _angle(cosine: str) -> Column:
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(cosine))))


def _compare_blocks(cosine: float):
    """Similar vectors between two blocks: how many each one has, and whether there
    are any. A block that meets itself counts no vector as its own partner."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, other = ([m["node"] for m in row[side]] for side in ("members", "others"))
                v, w = (np.frombuffer(b"".join(m["vector"] for m in row[side])).reshape(len(row[side]), -1)
                        for side in ("members", "others"))
                similar = v @ w.T >= cosine
                if row["same"]:
                    np.fill_diagonal(similar, False)
                    nodes, counts = own, similar.sum(axis=1)
                else:
                    nodes, counts = own + other, np.concatenate([similar.sum(axis=1), similar.sum(axis=0)])
                met = [i for i, n in enumerate(counts) if n]
                yield pa.RecordBatch.from_pydict({
                    "a": pa.array([row["a"]] * len(met), pa.int64()), "b": pa.array([row["b"]] * len(met), pa.int64()),
                    "node": pa.array([nodes[i] for i in met], pa.int64()),
                    "n": pa.array([int(counts[i]) for i in met], pa.int64())})
    return compare


def _choose_cells(buckets: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """Each node with its cell (the node that leads it) and its angle to that one."""
    order = F.struct(F.xxhash64("node").alias("order"), "node")
    leaders = (buckets.groupBy("table", "key").agg(F.min(order).alias("leader"), F.count("*").alias("n"))
               .filter("n > 1").select("table", "key", F.col("leader.node").alias("b")))
    met = (buckets.join(leaders, ["table", "key"]).filter("node <> b")
           .select(F.col("node").alias("a"), "b").distinct())
    led = _cosines(met, vectors).filter(F.col("cosine") >= cosine)
    # A node that leads all its keys, or is like none of its leaders, leads itself.
    first = F.struct(F.xxhash64("b").alias("order"), F.col("b").alias("cell"), _angle("cosine").alias("angle"))
    cells = led.groupBy("a").agg(F.min(first).alias("first"))
    return vectors.select("node").join(cells, vectors["node"] == cells["a"], "left").select(
        "node", F.coalesce("first.cell", "node").alias("cell"), F.coalesce("first.angle", F.lit(0.0)).alias("angle"))


def _near_cells(buckets: DataFrame, cells: DataFrame, sizes: DataFrame, vectors: DataFrame, widest: float) -> DataFrame:
    """Pairs of cells (a, b) that share a key and may hold similar vectors, with
    their leaders' angle and whether both are single vectors."""
    met = buckets.join(cells.select("node", "cell"), "node").select("table", "key", "cell").distinct()
    pairs = (met.withColumnRenamed("cell", "a").join(met.withColumnRenamed("cell", "b"), ["table", "key"])
             .filter("a < b").select("a", "b").distinct())
    radius = lambda side: sizes.select(F.col("cell").alias(side), F.col("radius").alias(f"radius_{side}"))
    return (_cosines(pairs, vectors).withColumn("angle", _angle("cosine"))
            .join(radius("a"), "a", "left").join(radius("b"), "b", "left")
            .withColumn("single", F.col("radius_a").isNull() & F.col("radius_b").isNull())
            .filter(F.col("angle") <= 1e-9 + widest + F.coalesce("radius_a", F.lit(0.0)) + F.coalesce("radius_b", F.lit(0.0)))
            .select("a", "b", "cosine", "single"))


def similar_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link ``embeddings`` (vec_id, embedding; other columns are ignored) whose
    cosine is at least ``cosine``.

    Returns a row per input row: vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id that links lead to) and kept, whether that is
    its own. Links that are returned are exact; some just above the limit can be
    missed. Vectors that are null, zero, of another size than most, or that hold null
    or non-finite components link with nothing. Repeated rows link with each other.
    A row without a vec_id never names a component that has one.
    """
    rows = embeddings.select(F.monotonically_increasing_id().alias("node"), F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    common = (embeddings.groupBy(F.size("embedding").alias("size")).count().filter("size > 0")
              .orderBy(F.desc("count"), "size").first())
    everything = stored(rows.mapInArrow(_unit_vectors(common["size"] if common else 0),
                                        "node long, vec_id long, vector binary"), "unit_vectors")
    vectors = everything.filter("vector is not null").select("node", "vector")
    sample = [r.vector for r in vectors.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(SAMPLE).collect()]
    if not sample:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                                 F.lit(True).alias("kept"))
    key_bits = min(62, 2 + max(1, vectors.count()).bit_length())  # most keys hold one vector
    codes = learn_codes(np.frombuffer(b"".join(sample)).reshape(len(sample), -1), key_bits, cosine)

    buckets = stored(vectors.mapInArrow(_add_keys(codes), "node long, keys array<long>")
                     .select("node", F.posexplode("keys").alias("table", "key")), "vector_keys")
    widest = math.acos(cosine)
    cells = stored(_choose_cells(buckets, vectors, cosine), "vector_cells")
    sizes = stored(cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("angle").alias("radius"))
                   .filter("n > 1 or radius > 0"), "cell_sizes")
    near = stored(_near_cells(buckets, cells, sizes, vectors, widest), "near_cells")
    direct = near.filter(F.col("single") & (F.col("cosine") >= cosine)).select("a", "b")

    # Large cells are counted by bands of their vectors' angle to the leader. A small
    # one is a single band with no such bound.
    band = F.least(F.lit(BANDS - 1), F.floor((F.col("angle") + 1e-9) * BANDS / widest)).cast("int")
    members = cells.join(sizes.select("cell", "n"), "cell").select(
        "cell", "node", F.when(F.col("n") <= BLOCK, BANDS).otherwise(band).alias("band"))
    bands = stored(members.groupBy("cell", "band").agg(F.count("*").alias("n")), "cell_bands")
    other = bands.select("cell", F.col("band").alias("other"), F.col("n").alias("others"))
    # All of two bands are similar if even their outer edges are near enough.
    certain = F.col("band") + F.col("other") + 2 <= BANDS
    met = bands.join(other, "cell")
    counted = (met.filter(certain).groupBy("cell", "band").agg(
        (F.sum("others") - F.max(F.when(F.col("band") == F.col("other"), 1).otherwise(0))).alias("n")))
    within = members.join(counted, ["cell", "band"]).select("node", "n")

    # The others are compared in blocks.
    parts = bands.select("cell", "band", F.ceil(F.col("n") / BLOCK).alias("parts"))
    touched = near.filter("not single")
    lone = (touched.select(F.col("a").alias("cell")).unionByName(touched.select(F.col("b").alias("cell"))).distinct()
            .join(sizes, "cell", "left_anti").join(cells.select("node", "cell"), "cell")
            .select("cell", "node", F.lit(0).alias("band"), F.lit(0).cast("long").alias("part")))
    placed = (members.join(parts, ["cell", "band"])
              .select("cell", "node", "band", F.pmod(F.xxhash64("node"), "parts").alias("part")).unionByName(lone))
    blocks = stored(placed.join(vectors, "node").groupBy("cell", "band", "part").agg(
        F.collect_list(F.struct("node", "vector")).alias("members")), "vector_blocks")
    side = lambda cell, tag, name: blocks.select(
        F.col("cell").alias(cell), F.struct("band", "part").alias(tag), F.col("members").alias(name))
    own = side("a", "p", "members").join(side("a", "q", "others"), "a").filter(
        (F.col("p") <= F.col("q")) & (F.col("p.band") + F.col("q.band") + 2 > BANDS))
    across = touched.select("a", "b").join(side("a", "p", "members"), "a").join(side("b", "q", "others"), "b")
    columns = ["a", "b", "same", "members", "others"]
    compared = stored(
        own.withColumns({"b": F.col("a"), "same": F.col("p") == F.col("q")}).select(*columns)
        .unionByName(across.withColumn("same", F.lit(False)).select(*columns))
        .mapInArrow(_compare_blocks(cosine), "a long, b long, node long, n long"), "compared_vectors")

    one = F.lit(1).cast("long").alias("n")
    counts = (within.unionByName(compared.select("node", "n")).unionByName(direct.select(F.col("a").alias("node"), one))
              .unionByName(direct.select(F.col("b").alias("node"), one)).groupBy("node").agg(F.sum("n").alias("n_links")))
    # A cell is linked through its leader, even one that belongs to another cell itself.
    roots = connected_components(direct.unionByName(compared.select("a", "b").filter("a <> b").distinct()))
    found = (everything.select("node", "vec_id").join(cells.select("node", "cell"), "node", "left")
              .join(roots.withColumnRenamed("node", "cell"), "cell", "left")
              .join(counts, "node", "left")
              .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      F.coalesce("root", "cell", "node").alias("root")))
    names = found.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    named = F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull())
    return found.join(names, "root").select("vec_id", "n_links", "component_id", named.alias("kept"))
