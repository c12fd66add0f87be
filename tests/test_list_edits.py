"""Positional edits: many blocks of edits give the same lists and refusals as one
edit at a time."""

import random

import pytest
from pyspark.sql import functions as F

from cuadra.operators.list_edits import edit_lists, in_blocks


def _one_by_one(items, edits):
    items, refused = list(items), []
    for edit_id, index, item in edits:
        if index is None:
            items.append(item)
        elif index < len(items):
            del items[index]
        else:
            refused.append(edit_id)
    return items, refused


@pytest.mark.parametrize("size", [1, 7, 256])
def test_equals_one_edit_at_a_time(spark, size):
    rng = random.Random(5)
    # Made-up lists; the first has most of the edits.
    lists = {f"l{i}": [f"{i}.{k}" for k in range(rng.choice([0, 1, 5, 40]))] for i in range(12)}
    edits = {}
    for edit_id in range(1500):
        name = "l0" if rng.random() < 0.5 else f"l{rng.randrange(12)}"
        index = None if rng.random() < 0.45 else rng.choice([0, 1, 3, rng.randrange(60)])
        edits.setdefault(name, []).append((edit_id, index, f"e{edit_id}" if index is None else None))
    rows = [(name, *e) for name, es in edits.items() for e in es] + [("absent", 9999, None, "x")]
    given = spark.createDataFrame(list(lists.items()), "name string, items array<string>")
    feed = spark.createDataFrame(rows, "name string, edit_id long, index int, item string")
    edited, refused = edit_lists(given, in_blocks(feed, ["name", "edit_id"], size), ["name"])
    want = {name: _one_by_one(lists[name], es) for name, es in edits.items()}
    assert {r["name"]: r["items"] for r in edited.collect()} == {name: w[0] for name, w in want.items()}
    assert sorted(r["edit_id"] for r in refused.collect()) == sorted(i for w in want.values() for i in w[1])


def test_blocks_split_a_long_history(spark):
    feed = spark.range(5000).select(F.lit("a").alias("name"), F.col("id").alias("edit_id"))
    sizes = in_blocks(feed, ["name", "edit_id"], 100).groupBy("block").count().collect()
    assert len(sizes) == 50 and all(r["count"] == 100 for r in sizes)
