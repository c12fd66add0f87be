"""Lists edited by position, with long histories of edits spread over many tasks.

An edit appends an element or removes the element at a 0-based index; an index
past the end is refused. That depends on every earlier edit of the list, yet the
edits of one list never meet in one task. They are cut into blocks of neighbours:

1. Each block by itself works out how it changes the length of any list. A length
   ``n`` becomes ``n + added - (how many of its drops are below n)``.
2. Per list, these few numbers are chained, so each block learns its first length.
3. With it, each block finds which edits are refused, which of the elements that it
   was given go, and which new ones stay.
4. Per list, the blocks' changes are applied to the elements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.ranking import global_position
from cuadra.sources.sinks import written

BLOCK_EDITS = 256   # most edits of one list that a group folds


def in_blocks(edits: DataFrame, order: list[str], size: int = BLOCK_EDITS) -> DataFrame:
    """``edits`` with a ``block`` number: ``size`` neighbours in ``order`` share one."""
    placed = global_position(edits, [F.col(c).asc() for c in order], "_at")
    return placed.withColumn("block", F.floor((F.col("_at") - 1) / size).cast("long")).drop("_at")


def _nth_kept(dropped: Column, n: Column) -> Column:
    """The ``n``-th (from 0) integer that is not in the ascending array ``dropped``."""
    return F.aggregate(dropped, n, lambda at, d: at + F.when(d <= at, 1).otherwise(0))


def _insert(dropped: Column, n: Column) -> Column:
    return F.sort_array(F.concat(dropped, F.array(n)))


def _length_change(edits: Column) -> Column:
    """What a block does to the length of a list, as ``added`` and ascending ``drops``."""
    def step(seen: Column, edit: Column) -> Column:
        removes = edit["index"].isNotNull()
        # The removal shortens all lists that would now be longer than its index.
        last_kept = _nth_kept(seen["drops"], edit["index"] - seen["added"])
        return F.struct((seen["added"] + F.when(removes, 0).otherwise(1)).alias("added"),
                        F.when(removes, _insert(seen["drops"], last_kept)).otherwise(seen["drops"]).alias("drops"))

    return F.aggregate(edits, F.struct(F.lit(0).alias("added"), F.array().cast("array<int>").alias("drops")), step)


def _first_lengths(blocks: Column, length: Column) -> Column:
    """The length that the list has before each of its blocks."""
    def step(seen: Column, b: Column) -> Column:
        now = seen["length"]
        after = now + b["change"]["added"] - F.size(F.filter(b["change"]["drops"], lambda d: d < now))
        first = F.struct(b["block"].alias("block"), now.alias("length"))
        return F.struct(after.alias("length"), F.concat(seen["firsts"], F.array(first)).alias("firsts"))

    start = F.struct(length.alias("length"), F.array().cast("array<struct<block:bigint,length:int>>").alias("firsts"))
    return F.aggregate(blocks, start, step)["firsts"]


def _effect(edits: Column, length: Column, items_type) -> Column:
    """A block's effect on a list of ``length`` elements: positions ``gone`` from it,
    elements ``new`` at its end, and ids of ``refused`` edits."""
    def step(seen: Column, edit: Column) -> Column:
        index, gone, new = edit["index"], seen["gone"], seen["new"]
        old = length - F.size(gone)
        refused = index >= old + F.size(new)
        return F.struct(
            F.when(index < old, _insert(gone, _nth_kept(gone, index))).otherwise(gone).alias("gone"),
            F.when(index.isNull(), F.concat(new, F.array(edit["item"])))
            .when(~refused & (index >= old), F.filter(new, lambda _, i: i != index - old)).otherwise(new).alias("new"),
            F.when(refused, F.concat(seen["refused"], F.array(edit["edit_id"]))).otherwise(seen["refused"]).alias("refused"))

    return F.aggregate(edits, F.struct(F.array().cast("array<int>").alias("gone"), F.array().cast(items_type).alias("new"),
                                       F.array().cast("array<bigint>").alias("refused")), step)


def _without(items: Column, gone: Column) -> Column:
    """``items`` without the positions ``gone`` (ascending), copied in runs."""
    ends = F.concat(gone, F.array(F.size(items)))
    starts = F.concat(F.array(F.lit(0)), F.transform(gone, lambda g: g + 1))
    return F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(items, a + 1, b - a)))


def edit_lists(lists: DataFrame, edits: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Apply ``edits`` to ``lists`` in order of ``edit_id``.

    ``lists`` has ``keys`` (unique) and ``items``, an array. ``edits`` has ``keys``,
    ``block`` (see ``in_blocks``; it may not fall as ``edit_id`` rises), ``edit_id``,
    ``index`` (int from 0; null appends) and ``item``. Edits without a list are left out.
    Returns the edited lists (``keys``, ``items``; only those with edits) and the refused
    edits (``keys``, ``edit_id``)."""
    items_type = lists.schema["items"].dataType
    blocks = (edits.groupBy(*keys, "block")
              .agg(F.sort_array(F.collect_list(F.struct("edit_id", "index", "item"))).alias("edits")))
    changes = blocks.select(*keys, F.struct("block", _length_change(F.col("edits")).alias("change")).alias("b"))
    chained = changes.groupBy(*keys).agg(F.sort_array(F.collect_list("b")).alias("blocks"))
    firsts = (chained.join(lists.select(*keys, F.size("items").alias("length")), keys)
              .select(*keys, F.explode(_first_lengths(F.col("blocks"), F.col("length"))).alias("f"))
              .select(*keys, "f.block", "f.length"))
    effects = blocks.join(firsts, [*keys, "block"]).select(
        *keys, "block", _effect(F.col("edits"), F.col("length"), items_type).alias("effect"))
    effects = written(effects, "list_edits")
    refused = effects.select(*keys, F.explode("effect.refused").alias("edit_id"))
    per_list = effects.groupBy(*keys).agg(F.sort_array(F.collect_list(
        F.struct("block", "effect.gone", "effect.new"))).alias("effects"))
    edited = per_list.join(lists, keys).select(*keys, F.aggregate(
        "effects", F.col("items"), lambda items, e: F.concat(_without(items, e["gone"]), e["new"])).alias("items"))
    return edited, refused
