"""Token alignment, similar vectors and resampling against brute force.

All texts and vectors here are made up for the tests.
"""

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cuadra.llm import alignment, embedding_dedup, resampling

TEXTS = [
    (1, "The claim was paid in full, twice."), (2, "The claim was refused."), (2, "The claim was refused."),
    (3, None), (4, ""), (5, " "), (6, "a▁b"), (7, "<|endoftext|> and </s> are plain text"),
    (8, "日本語 ünï \u0000 x\n\n  y\t\r\n"), (9, "long " * 3000 + "unbrokenword" * 500), (None, "no name 12345"),
    *((100 + i, f"Report {i} of branch {i % 7}: silver, copper and {'very ' * (i % 9)}old paper") for i in range(60))]


@pytest.fixture(scope="module")
def docs(spark):
    # An extra column whose name an operator might use itself.
    return spark.createDataFrame([(*r, "z") for r in TEXTS], "doc_id long, text string, block string").repartition(3)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def aligned(text: str | None, first: Tokenizer, second: SentencePieceProcessor, symbols: dict) -> tuple:
    """Ids of both tokenizers and the linked pairs, one token at a time."""
    if not text:
        return [], [], [], ""
    a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
    spelled_a = [bytes(symbols[c] for c in first.id_to_token(i)) for i in a]
    spelled_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                 else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(spelled_a) == b"".join(spelled_b) == f" {text}".encode():
        return [], [], [], ""
    links, groups, i, j, behind = [], [], 0, 0, 0
    while i < len(a):
        x, y = [a[i]], [b[j]]
        ends = [len(spelled_a[i]), len(spelled_b[j])]
        while ends[0] != ends[1]:
            if ends[0] < ends[1]:
                i += 1
                x.append(a[i])
                ends[0] += len(spelled_a[i])
            else:
                j += 1
                y.append(b[j])
                ends[1] += len(spelled_b[j])
        i, j = i + 1, j + 1
        links.append((x[-1], y[-1]))
        groups.append(",".join(map(str, x)) + "|" + ",".join(map(str, y)))
    return a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest()


def test_alignment_equals_one_token_at_a_time(docs):
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    first, second = Tokenizer.from_str(spec), SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    symbols = {**{chr(b): b for b in visible}, **{chr(256 + i): b for i, b in enumerate(hidden)}}
    found = [(i, *aligned(t, first, second, symbols)) for i, t in TEXTS]
    counts = collections.Counter(link for *_, links, _ in found for link in links)
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))
    want = [(i, len(a), len(b), len(ls), len(ls), sum(counts[x] == highest[x[1]] for x in ls), sum(counts[x] for x in ls), h)
            for i, a, b, ls, h in found]
    assert rows(alignment.align_tokens(docs, spec, model)) == sorted(want, key=str)
    assert alignment.align_tokens(docs.limit(0), spec, model).count() == 0


def vectors() -> list[tuple]:
    draw = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x)
    found = [draw.standard_normal(32) for _ in range(300)]
    found += [unit(found[0]) + 0.02 * draw.standard_normal(32) for _ in range(1500)]  # more than one block
    found += [unit(found[i % 40]) * (1 + i) + (1 + i) * 0.03 * draw.standard_normal(32) for i in range(200)]
    found += [found[7], 3 * found[7], 1e200 * found[7]]
    odd = [None, [], [0.0] * 32, [1.0] * 31, [1.0] * 31 + [None], [1.0] * 31 + [math.nan], [math.inf] + [1.0] * 31]
    named = [(i, v.tolist()) for i, v in enumerate(found)] + [(5000 + i, v) for i, v in enumerate(odd)]
    return named + [(8, found[8].tolist()), (None, found[9].tolist()), (None, draw.standard_normal(32).tolist())]


def test_similar_vectors_equal_all_pairs(spark):
    data = vectors()
    df = spark.createDataFrame([(*r, "z") for r in data], "vec_id long, embedding array<double>, node string").repartition(4)
    valid = [i for i, (_, v) in enumerate(data) if v and len(v) == 32 and None not in v and np.isfinite(v).all() and any(v)]
    matrix = np.array([data[i][1] for i in valid])
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    similar = matrix @ matrix.T >= 0.95
    component, n_links = list(range(len(data))), [0] * len(data)
    for i, row in zip(valid, similar):
        n_links[i] = int(row.sum()) - 1
    for start in range(len(valid)):  # walk each component once
        if component[valid[start]] == valid[start]:
            waiting, seen = [start], {start}
            while waiting:
                for k in np.flatnonzero(similar[waiting.pop()]):
                    if k not in seen:
                        seen.add(k)
                        waiting.append(k)
            for k in seen:
                component[valid[k]] = valid[min(seen)]
    names = collections.defaultdict(list)
    for i, (name, _) in enumerate(data):
        names[component[i]] += [] if name is None else [name]
    want = [(data[i][0], n_links[i], c := min(names[component[i]], default=None), data[i][0] == c) for i in range(len(data))]
    found = rows(embedding_dedup.similar_vectors(df))
    both = sum((collections.Counter(found) & collections.Counter(want)).values())
    assert len(found) == len(want) and both >= 0.98 * len(want)  # links just above the limit can be missed
    assert sum(r[1] for r in found) <= sum(n_links)
    assert embedding_dedup.similar_vectors(df.limit(0)).count() == 0
    assert rows(embedding_dedup.similar_vectors(df.filter("vec_id >= 5000"))) == [(5000 + i, 0, 5000 + i, True) for i in range(7)]


def test_tables_find_pairs_at_the_limit():
    draw = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    sample, other = unit(draw.standard_normal((3000, 48))), unit(draw.standard_normal((3000, 48)))
    codes = embedding_dedup.learn_codes(sample, 14)
    aside = unit(draw.standard_normal(other.shape))
    aside = unit(aside - np.sum(aside * other, axis=1, keepdims=True) * other)
    partners = 0.95 * other + math.sqrt(1 - 0.95 ** 2) * aside
    assert (codes.keys(other) == codes.keys(partners)).any(axis=1).mean() >= 0.9
    assert embedding_dedup.learn_codes(unit(draw.standard_normal((50, 2))), 20).key_bits >= 1  # few dimensions


def test_resampling_equals_brute_force(spark, docs):
    wanted = ["Old paper, old silver and COPPER", None, "branch 3"]
    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    buckets = lambda t: [zlib.crc32(w.encode()) % 10_000 for w in
                         re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))]
    more = [(1000 + i, " ".join(f"w{i * k % 50}" for k in range(15 + i % 10)), "z") for i in range(300)]
    data = [(i, buckets(t)) for i, t in TEXTS] + [(i, buckets(t)) for i, t, _ in more]
    corpus, likes = collections.Counter(b for _, bs in data for b in bs), collections.Counter(b for t in wanted for b in buckets(t))
    s, t = sum(corpus.values()) + 10_000, sum(likes.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((likes[b] + 1) * s / ((corpus[b] + 1) * t)))
    want = []
    for name, found in data:
        weight = sum(map(gain, found)) // len(found) if found else 0
        number = int(hashlib.sha256(f"2024:{'' if name is None else name}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((number + 0.5) / 2 ** 32)))
        want.append([name, len(found), weight, weight + noise, None])
    racing = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(racing[:30 * len(racing) // 100]):
        row[4] = rank + 1
    both = docs.unionByName(spark.createDataFrame(more, docs.schema))
    assert rows(resampling.resample(both, target, percent=30)) == sorted(map(tuple, want), key=str)
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0)).count() == len(TEXTS)


def test_ranks_of_equal_scores(spark):
    # One score for a third of all rows, and rows that aren't eligible.
    data = [(i, 7 if i % 3 == 0 else i * 37 % 1000, i % 10 > 0) for i in range(5000)] + [(None, 7, True)]
    df = spark.createDataFrame(data, "doc_id long, score long, fit boolean").repartition(6)
    racing = sorted((r for r in data if r[2]), key=lambda r: (-r[1], r[0] is None, r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(racing)}
    for highest in (0, 1, 2000, len(racing)):
        found = resampling.rank_highest(df, F.col("fit"), len(racing), highest).collect()
        assert len(found) == len(data)
        assert all(r.rank == (ranks[r.doc_id] if r.fit and ranks[r.doc_id] <= highest else None) for r in found)
