"""Near duplicates: an exact Jaccard join of documents' word n-gram sets.

Sets hold hashes of n-grams in one global order: rare ones first, the corpus's
most frequent last. Two sets similar enough must share several of the first
n-grams of each, so only documents that share such n-grams are ever compared,
and passages that many documents quote do not bring them together.

Sets are compared by walking a prefix tree. The sets that a document is compared
with are laid out in order, each with the length it shares with the one before:
a flattened tree. What the document lacks of a shared beginning is counted once,
and a branch is left as soon as too few n-grams remain for the threshold.

A group of near copies is never expanded into pairs. First each document meets
only the most central one under each shared n-gram, the one with the fewest
n-grams of its own; as an original does for its copies, it joins nearly all.
Then just those pairs are compared that no chain of links has joined yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.functions.joins import broadcast_if_small
from cuadra.llm.common import stored, text_parts
from cuadra.llm.components import connected_components

SIZE = 4               # words of an n-gram
PERCENT = 85           # least intersection, in hundredths of the union
SHARED_PERCENT = 10    # n-grams that two similar sets must share at their beginnings, of a set's size
FREQUENT = 4           # documents of a block that make an n-gram frequent there
LAST = 200_000         # frequent n-grams that go last in the global order; this moves work, not results
BLOCK = 256            # sets in one prefix tree
LOOK_BACK = 8          # n-grams before a shared one where a pair may have met; this moves work, not results

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _stir(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def ngram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct n-gram hashes of each text, ascending. Words are runs without
    ASCII white space, with A-Z in lower case. A text with fewer than ``size``
    words has its whole word sequence as one n-gram, one without words nothing."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    words = coded.dictionary.to_pylist()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))
    numbers = coded.indices.to_numpy()
    real = np.fromiter(map(bool, words), bool, len(words))[numbers]
    lengths = pc.list_value_length(split).to_numpy()
    before = np.concatenate([[0], np.cumsum(real)])[np.concatenate([[0], np.cumsum(lengths)])]
    each = hashes[numbers[real]]
    grams = np.zeros(max(0, len(each) - size + 1), np.uint64)
    for i in range(size):
        grams = _stir(grams + each[i:i + len(grams)]) * _MULTIPLIERS[i % 4]
    sets = []
    for a, b in zip(before, before[1:]):
        if b - a >= size:
            sets.append(np.unique(grams[a:b - size + 1]))
        elif b > a:
            sets.append(np.array([xxhash.xxh3_64_intdigest(each[a:b].tobytes(), seed=int(b - a))], np.uint64))
        else:
            sets.append(each[:0])
    return sets


def _node(ngrams: np.ndarray) -> int | None:
    """A number for a set; equal sets are one node."""
    return xxhash.xxh3_64_intdigest(ngrams.tobytes()) - (1 << 63) if len(ngrams) else None


def _describe(size: int):
    """Per document its set's node and size; per block its frequent n-grams."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sets = [s for part in text_parts(batch) for s in ngram_sets(part.column("text"), size)]
            found, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= FREQUENT
            listed = [list(zip(found[often].view(np.int64).tolist(), counts[often].tolist()))]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(map(_node, sets), pa.int64()),
                pa.array(listed + [None] * (len(sets) - 1), pa.map_(pa.int64(), pa.int64()))],
                names=["doc_id", "n", "node", "frequent"])
    return describe


def _in_order(ngrams: np.ndarray, last: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """``ngrams`` in the global order: by hash, then the frequent ones by rank."""
    if not len(last):
        return ngrams
    at = np.minimum(np.searchsorted(last, ngrams), len(last) - 1)
    frequent = last[at] == ngrams
    return np.concatenate([ngrams[~frequent], ngrams[frequent][np.argsort(ranks[at[frequent]])]])


def _places(ngrams: np.ndarray, last: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Numbers that ascend in the global order."""
    places = (ngrams >> np.uint64(1)).view(np.int64) + np.iinfo(np.int64).min
    if not len(last):
        return places
    at = np.minimum(np.searchsorted(last, ngrams), len(last) - 1)
    return np.where(last[at] == ngrams, ranks[at], places)


def _distinct_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[dict[int, np.ndarray], pa.Array]]:
    """The distinct sets of some texts at a time, and a text of each."""
    for batch in (part for whole in batches for part in text_parts(whole)):
        sets = ngram_sets(batch.column("text"), size)
        rows = {_node(s): i for i, s in enumerate(sets) if len(s)}
        yield {k: sets[i] for k, i in rows.items()}, batch.column("text").take(pa.array(rows.values(), pa.int64()))


def _beginning(n: int, percent: int) -> tuple[int, int]:
    """Of the first n-grams of a set of ``n``, how many hold one, and how many
    hold ``SHARED_PERCENT`` more, of those that it shares with any similar set."""
    one = n - -(-percent * n // 100) + 1
    return one, one + n * SHARED_PERCENT // 100


def _beginnings(size: int, percent: int, last: np.ndarray, ranks: np.ndarray):
    """The first n-grams of each set, with their positions: as many as it may lack,
    and those to share. A task lists equal sets once."""
    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for sets, _ in _distinct_sets(batches, size):
            first = {k: _in_order(s, last, ranks)[:_beginning(len(s), percent)[1]] for k, s in sets.items() if k not in seen}
            seen.update(first)
            lengths = [len(f) for f in first.values()]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([*first.values(), last[:0]]).view(np.int64)),
                pa.array(np.repeat(np.array(list(first), np.int64), lengths)),
                pa.array(np.concatenate([np.zeros(0, np.int64), *map(np.arange, lengths)]).astype(np.int32))],
                names=["ngram", "node", "at"])
    return begin


def _set_texts(size: int, percent: int, last: np.ndarray, ranks: np.ndarray):
    """A text of each set, with the place where the set's beginning ends. Compressed, a
    text is a third of its n-grams' hashes, which do not compress."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for sets, texts in _distinct_sets(batches, size):
            ends = np.array([_in_order(s, last, ranks)[_beginning(len(s), percent)[1] - 1] for s in sets.values()], np.uint64)
            yield pa.RecordBatch.from_arrays([
                pa.array(sets, pa.int64()), pa.array(map(packer.compress, texts.cast(pa.binary()).to_pylist()), pa.binary()),
                pa.array(_places(ends, last, ranks), pa.int64())], names=["node", "packed", "end"])
    return whole


def walk_tree(probe: np.ndarray, sets: list[np.ndarray], percent: int) -> list[int]:
    """Indices of the ``sets`` similar to ``probe``, all in the global order."""
    known = np.sort(probe)
    found, path, lacks = [], probe[:0], np.zeros(1, np.int64)
    for i in sorted(range(len(sets)), key=lambda i: sets[i].tobytes()):
        ngrams = sets[i]
        # The intersection must reach this; so many n-grams may be lacking.
        least = -(-percent * (len(probe) + len(ngrams)) // (100 + percent))
        allowed = len(ngrams) - least
        both = min(len(path), len(ngrams))
        other = np.flatnonzero(path[:both] != ngrams[:both])
        depth = int(other[0]) if len(other) else both
        path, lacks = path[:depth], lacks[:depth + 1]
        while depth < len(ngrams) and lacks[-1] <= allowed:  # go down the branch
            part = ngrams[depth:depth + 256]
            at = np.minimum(np.searchsorted(known, part), len(known) - 1)
            lacks = np.concatenate([lacks, lacks[-1] + np.cumsum(known[at] != part)])
            depth += len(part)
            path = ngrams[:depth]
        if depth == len(ngrams) and lacks[-1] <= allowed:
            found.append(i)
    return found


def _match(size: int, percent: int):
    def match(rows: pa.Table) -> pa.Table:
        probe, nodes = rows["probe"][0].as_py(), rows["node"].to_pylist()
        unpacker = zstandard.ZstdDecompressor()
        texts = pa.array(map(unpacker.decompress, rows["packed"].to_pylist()), pa.binary()).cast(pa.string())
        texts = pa.RecordBatch.from_arrays([texts], names=["text"])
        sets = [s for part in text_parts(texts) for s in ngram_sets(part.column("text"), size)]
        found = [nodes[i] for i in walk_tree(sets[nodes.index(probe)], sets, percent) if nodes[i] != probe]
        return pa.table({"a": pa.array([probe] * len(found), pa.int64()), "b": pa.array(found, pa.int64())})
    return match


def _links(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the stored ``pairs`` (probe, node) whose sets are similar, as a, b. A probe
    with many partners gets several trees."""
    trees = pairs.groupBy("probe").agg(F.ceil(F.count("*") / BLOCK).alias("trees"))
    dealt = pairs.join(trees, "probe").select(
        "probe", F.pmod(F.xxhash64("node"), "trees").alias("tree"), "node")
    probes = trees.select("probe", F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)).alias("tree"),
                          F.col("probe").alias("node"))
    return stored(dealt.unionByName(probes).join(texts, "node").groupBy("probe", "tree")
                  .applyInArrow(_match(size, percent), "a long, b long"), "similar_sets")


def _may_link(n: str, m: str, common: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` n-grams with at most so many in ``common`` can be similar."""
    return common * (100 + percent) >= (F.col(n) + F.col(m)) * percent


def _unjoined_pairs(members: DataFrame, ends: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be similar and lie in different components. Under an n-gram,
    only nodes outside its largest component look for partners, so a large group
    of linked copies does not meet itself. A pair that met shortly before, under an
    earlier n-gram, is not listed again; its first one always lists it.

    Under its first common n-gram, a pair has no more in common than either set has
    from there on. Of the set whose beginning ends first, only those count there that
    are in another beginning too; the other set may share n-grams beyond that end."""
    placed = members.filter("early").join(ends, "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = placed.groupBy("ngram", "root").agg(F.count("*").alias("size"))
    largest = groups.groupBy("ngram").agg(F.max_by("root", F.struct("size", "root")).alias("largest"),
                                          F.count("*").alias("groups")).filter("groups > 1")
    before = Window.partitionBy("node").orderBy("at").rowsBetween(-LOOK_BACK, -1)
    placed = stored(placed.join(largest, "ngram").select(
        "ngram", "node", "n", "rest", "at", "end", "root", "largest", F.collect_list("ngram").over(before).alias("before")), "unjoined")
    few = placed.filter("root <> largest").select(
        F.col("ngram").alias("key"), F.col("node").alias("probe"), F.col("n").alias("m"),
        F.col("rest").alias("other_rest"), F.col("at").alias("other_at"), F.col("end").alias("other_end"),
        F.col("root").alias("own"), F.col("before").alias("met"))
    apart = (F.col("own") != F.col("root")) & (
        (F.col("root") == F.col("largest")) | (F.col("probe") < F.col("node")))
    new = ~F.arrays_overlap("before", "met")
    common = (F.when(F.col("end") <= F.col("other_end"), F.least("rest", F.col("m") - F.col("other_at")))
              .otherwise(F.least("other_rest", F.col("n") - F.col("at"))))
    return (few.join(placed, (F.col("key") == F.col("ngram")) & apart & _may_link("n", "m", common, percent) & new)
            .select(F.least("probe", "node").alias("probe"), F.greatest("probe", "node").alias("node")).distinct())


def near_duplicates(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """Join ``docs`` (doc_id, text; other columns are ignored) by similar texts.

    Two documents link when their n-gram sets' intersection is at least
    ``percent`` hundredths of the union. Returns a row per input row: doc_id,
    n_shingles and component_id, the smallest doc_id that links lead to. Null
    texts and texts without words have no n-grams and no links. Rows without a
    doc_id can link others, but never name a component that has a doc_id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(texts.mapInArrow(
        _describe(size), "doc_id long, n long, node long, frequent map<long,long>"), "ngram_sets")
    frequent = (described.select(F.explode("frequent").alias("ngram", "count")).groupBy("ngram")
                .agg(F.sum("count").alias("count")).orderBy(F.desc("count"), "ngram").limit(LAST).collect())
    last = np.array([r.ngram for r in frequent], np.int64).view(np.uint64)
    order = np.argsort(last)
    last, ranks = last[order], len(last) - order  # the most frequent n-gram goes last

    # Beginnings move once. An n-gram is shared if its first and last node differ.
    of_ngram = Window.partitionBy("ngram")
    begun = (texts.select("text").mapInArrow(_beginnings(size, percent, last, ranks), "ngram long, node long, at int")
             .withColumns({"first": F.min("node").over(of_ngram), "last": F.max("node").over(of_ngram)})
             .filter("first < last").select("ngram", "node", "at").distinct())
    n, of_node = F.col("n"), Window.partitionBy("node")
    one_begun = n - F.ceil(n * percent / 100) + 1
    most = F.least(n, n - one_begun - F.floor(n * SHARED_PERCENT / 100) + F.col("shared"))
    members = stored(
        begun.withColumns({"shared": F.count("*").over(of_node), "earlier": F.row_number().over(of_node.orderBy("at")) - 1})
        .join(described.select("node", "n").distinct(), "node")
        .filter(F.col("shared") > F.floor(F.floor(n * percent / 100) * SHARED_PERCENT / 100))
        .select("ngram", "node", "n", "at", (F.col("at") < one_begun).alias("early"), most.alias("most"),
                (most - F.col("earlier")).alias("rest")), "shared_ngrams")
    alike = stored(members.select("node").distinct(), "similar_nodes")
    sets = stored(texts.select("text").mapInArrow(_set_texts(size, percent, last, ranks), "node long, packed binary, end long")
                  .join(broadcast_if_small(alike), "node", "left_semi")
                  .groupBy("node").agg(F.first("packed").alias("packed"), F.first("end").alias("end")), "similar_sets")

    middle = members.groupBy("ngram").agg(F.max(F.struct((F.col("most") / F.col("n")).alias("central"), "n", "node", "most")).alias("middle"))
    pairs = stored(members.join(middle, "ngram")
             .filter((F.col("middle.node") != F.col("node"))
                     & _may_link("n", "middle.n", F.greatest("most", "middle.most"), percent))
             .select(F.col("middle.node").alias("probe"), "node").distinct(), "candidate_pairs")
    ends, sets = sets.select("node", "end"), sets.select("node", "packed")
    links = _links(pairs, sets, size, percent)
    rest = _unjoined_pairs(members, ends, connected_components(links), percent)
    rest = stored(rest.join(pairs, ["probe", "node"], "left_anti"), "candidate_pairs")
    links = links.unionByName(_links(rest, sets, size, percent))
    roots = connected_components(links)

    placed = described.drop("frequent").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = placed.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(names, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``docs`` with one document of each component, the one that names it. Rows
    that share a doc_id stay if one of them names a component; rows without a
    doc_id stay."""
    found = near_duplicates(docs, size, percent).select("doc_id", (F.col("doc_id") == F.col("component_id")).alias("names"))
    dropped = stored(found.groupBy("doc_id").agg(F.bool_or("names").alias("names")).filter(~F.col("names"))
                     .select("doc_id"), "near_copies")
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*docs.columns)
