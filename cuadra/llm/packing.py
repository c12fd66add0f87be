"""Pack tokenized documents into training sequences of one length.

Documents fill whole windows as long as they can. What remains of them is cut
into pieces small enough to fill windows evenly (uncut, they leave twice as much
padding) and shared out by multiway differencing: every piece starts as a partition of its own into
as many windows as needed, and the two partitions with the largest differences
are merged, the fullest windows of one with the emptiest of the other, until one
is left. Its windows are near equal. If one exceeds the capacity, the pieces are
shared out again over one window more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

POOL_WINDOWS = 128  # windows that are shared out together
PIECES = 3          # a remainder is cut into pieces of at most this part of a window


def share_out(lengths: list[int], windows: int) -> list[list[int]]:
    """Indices of ``lengths`` in ``windows`` groups of near-equal sums."""
    # A partition: its difference, a tie-breaker, and (sum, members) from the fullest window on.
    # Windows beyond the listed ones are empty.
    heap = [(-n, i, [(n, [i])]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    if windows == 1 or not heap:
        return [list(range(len(lengths)))] + [[] for _ in range(windows - 1)]
    while len(heap) > 1:
        _, tie, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        if len(a) + len(b) <= windows:
            merged = a + b
        else:
            lone = windows - len(b)  # windows of a that meet an empty one
            merged = a[:lone] + [(x + y, m + n) for (x, m), (y, n) in zip(a[lone:], reversed(b))]
            merged += b[:windows - len(a)]
        merged.sort(key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], tie, merged))
    groups = [members for _, members in heap[0][2]]
    return groups + [[] for _ in range(windows - len(groups))]


def fill_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Groups whose sums stay within ``capacity``, each length being within it."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        groups = share_out(lengths, windows)
        if all(sum(lengths[i] for i in g) <= capacity for g in groups):
            return [g for g in groups if g]
        windows += 1


_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _pack(capacity: int, end_id: int):
    ending = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 36
        pool, held, out = [], 0, []  # pieces: doc_id, start, ids, doc_tokens

        def flush() -> None:
            nonlocal next_id, pool, held
            for group in fill_windows([len(p[2]) // 4 for p in pool], capacity):
                offset = 0
                for i in sorted(group):
                    out.append((*pool[i], next_id, offset))
                    offset += len(pool[i][2]) // 4
                next_id += 1
            pool, held = [], 0

        def ready() -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*out), _PIECES)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, schema=_PIECES)

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                ids = (ids.as_py() or b"") + ending
                total = len(ids) // 4
                whole = total // capacity * capacity
                for start in range(0, whole, capacity):
                    out.append((doc_id, start, ids[start * 4:(start + capacity) * 4], total, next_id, 0))
                    next_id += 1
                parts = -(-(total - whole) * PIECES // capacity)
                cuts = [whole + (total - whole) * i // parts for i in range(parts + 1)] if parts else []
                pool += [(doc_id, a, ids[a * 4:b * 4], total) for a, b in zip(cuts, cuts[1:])]
                held += total - whole
                if held >= POOL_WINDOWS * capacity:
                    flush()
                if len(out) >= 2000:
                    yield ready()
        if pool:
            flush()
        if out:
            yield ready()

    return pack


def pack_documents(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Pack ``encoded`` (doc_id, ids as little-endian unsigned 32-bit integers)
    into sequences of at most ``capacity`` ids, each document followed by ``end_id``.

    Returns a row per piece: doc_id, start (ids of its document before it), ids,
    doc_tokens (with the end id), sequence_id and offset within the sequence.
    Every id lies in one piece. A document without ids is its end id alone; rows
    repeated under one doc_id are documents of their own. Sequences never span
    partitions, so packing moves no data.
    """
    return encoded.select("doc_id", "ids").mapInArrow(
        _pack(capacity, end_id),
        "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
