"""Packing tokenized documents into as few fixed-length sequences as possible.

Bin packing by linear grouping. Only lengths matter for it, and there are no
more of them than a sequence has tokens. So the plan is made from a table of
counts by length, in the same time for any number of documents:

1. Large lengths are sorted and split into groups of equal cardinality, each
   rounded up to its largest length.
2. For these few sizes, a linear program over configurations (how many of each
   size fill one sequence) is solved by generating configurations as needed.
3. The actual lengths take the places of the rounded ones.
4. Everything else goes, longest first, where it fits best.

The plan names runs of equal sequences. Spark then numbers the pieces of each
length and looks up the place of each number.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm.token_ids import load_tokenizer
from quorum.sources.storage import shared_root

SEQUENCE_TOKENS = 4096
END_ID = 1
# Lengths over this share of a sequence are packed by configurations.
LARGE_SHARE = 1 / 8
GROUPS = 16
# Pieces of one length numbered by one task.
NUMBERED_ROWS = 100_000

Run = tuple[int, list[tuple[int, int]]]  # equal sequences: how many, and (length, times) in each


def best_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """``(times, how many of each size)`` of a near-optimal packing of
    ``demand`` items of ``sizes``, rounded down to whole sequences."""
    k = len(sizes)
    columns = np.diag(capacity // sizes).astype(float)
    used = demand / np.diag(columns)
    for _ in range(50 * k):
        prices = np.linalg.solve(columns.T, np.ones(k))
        value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            fits = np.flatnonzero(sizes <= room)
            gain = value[room - sizes[fits]] + prices[fits]
            best = int(np.argmax(gain))
            if gain[best] > value[room - 1]:
                value[room], choice[room] = gain[best], fits[best]
            else:
                value[room] = value[room - 1]
        if value[capacity] <= 1 + 1e-7:
            break
        new, room = np.zeros(k), capacity
        while room > 0:
            if choice[room] < 0 or value[room] == value[room - 1]:
                room -= 1
            else:
                new[choice[room]] += 1
                room -= sizes[choice[room]]
        share = np.linalg.solve(columns, new)
        ratio = np.divide(used, share, out=np.full(k, np.inf), where=share > 1e-9)
        out = int(np.argmin(ratio))
        used = used - ratio[out] * share
        used[out] = ratio[out]
        columns[:, out] = new
    return [(int(n + 1e-9), columns[:, i].astype(int)) for i, n in enumerate(used) if n >= 1]


def _take(queue: list[list[int]], n: int) -> list[tuple[int, int]]:
    """Up to ``n`` items off a queue of ``[length, count]``."""
    out = []
    while n and queue:
        length, count = queue[0]
        got = min(n, count)
        out.append((length, got))
        n -= got
        queue[0][1] -= got
        if not queue[0][1]:
            queue.pop(0)
    return out


def _pack_large(counts: dict[int, int], capacity: int, groups: int) -> tuple[list[Run], dict[int, int]]:
    """Sequences filled by configurations, and the lengths left over."""
    total = sum(counts.values())
    if not total:
        return [], {}
    size, queues = -(-total // groups), [[]]
    room = size
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            if not room:
                queues.append([])
                room = size
            got = min(n, room)
            queues[-1].append([length, got])
            n, room = n - got, room - got
    tops = np.array([q[0][0] for q in queues])
    sizes, group_of = np.unique(tops, return_inverse=True)
    merged: list[list[list[int]]] = [[] for _ in sizes]
    for q, g in zip(queues, group_of, strict=True):
        merged[g] += q
    demand = np.array([sum(n for _, n in q) for q in merged], float)
    runs: list[Run] = []
    for times, configuration in best_configurations(sizes, demand, capacity):
        slots = [_take(merged[g], times) for g, n in enumerate(configuration) for _ in range(n)]
        # Cut all slots where any of them changes length.
        ends = sorted({int(e) for slot in slots for e in np.cumsum([n for _, n in slot])})
        at = [np.cumsum([n for _, n in slot]) for slot in slots]
        start = 0
        for end in ends:
            filled: dict[int, int] = defaultdict(int)
            for slot, upto in zip(slots, at, strict=True):
                i = int(np.searchsorted(upto, start, side="right"))
                if i < len(slot):
                    filled[slot[i][0]] += 1
            runs.append((end - start, sorted(filled.items())))
            start = end
    rest: dict[int, int] = defaultdict(int)
    for q in merged:
        for length, n in q:
            rest[length] += n
    return runs, rest


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> list[Run]:
    """Runs of equal sequences that hold ``counts[length]`` pieces of each
    length from 1 to ``capacity``."""
    large = {n: c for n, c in counts.items() if LARGE_SHARE * capacity < n < capacity}
    runs, rest = _pack_large(large, capacity, groups)
    for length, n in counts.items():
        if length not in large:
            rest[length] = rest.get(length, 0) + n
    by_room: dict[int, list[Run]] = defaultdict(list)
    for n, filled in runs:
        by_room[capacity - sum(length * times for length, times in filled)].append((n, filled))
    rooms = sorted(by_room)
    for length in sorted(rest, reverse=True):
        left = rest[length]
        while left:
            i = bisect_left(rooms, length)
            if i == len(rooms):  # new sequences, as many as this length fills
                room, n, filled = capacity, -(-left // (capacity // length)), []
            else:
                room = rooms[i]
                n, filled = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room], rooms[i]
            times = min(room // length, left)
            full = min(n, left // times)
            left -= full * times
            for m, more in ((full, times), (n - full, 0)):
                if m:
                    now = room - more * length
                    if now not in by_room:
                        insort(rooms, now)
                    by_room[now].append((m, [*filled, (length, more)] if more else filled))
    return [run for same in by_room.values() for run in same if run[1]]


def _places(runs: list[Run]) -> pd.DataFrame:
    """Where the pieces of each length go, from number ``first`` on."""
    numbered: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for n, filled in runs:
        offset = 0
        for length, times in filled:
            rows.append((length, numbered[length], sequence, times, offset))
            numbered[length] += n * times
            offset += length * times
        sequence += n
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "times", "offset"]).sort_values(["length", "first"])


def tokenized_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Per piece of a document: ``doc_id``, ``piece``, ``start``, ``length``
    and ``ids_crc32``. Every document ends with ``end_id``; those longer than
    ``capacity`` tokens are cut, and only those."""
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer).encode
        for batch in batches:
            rows, out = [], []
            for row, text in enumerate(batch.column("text")):
                ids = memoryview(encode(text.as_py()) + end)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append(row)
                    out.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            values = np.array(out, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(values[:, 0].astype(np.int32)),
                 *(pa.array(values[:, i]) for i in (1, 2, 3))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of all ``documents`` with the ``sequence_id`` each goes to
    and its ``offset`` there; sequences have no gaps between pieces.

    A null or empty text is the end id alone. Repeated rows are packed as often
    as they are there; an empty table gives an empty result.
    """
    shared_root(documents.sparkSession)
    pieces = tokenized_pieces(documents, tokenizer, capacity, end_id).checkpoint(eager=True)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = _places(plan_sequences(counts, capacity))
    # Number the pieces of each length: by bucket, so that a common length is spread.
    buckets = sum(counts.values()) // NUMBERED_ROWS + 1
    pieces = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = F.expr("sum(count) over (partition by length order by _bucket) - count").alias("_before")
    starts = pieces.groupBy("length", "_bucket").count().select("length", "_bucket", before)
    order = "partition by length, _bucket order by doc_id, piece, start, ids_crc32"
    numbered = (
        pieces.withColumn("_number", F.expr(f"row_number() over ({order}) - 1"))
        .join(starts, ["length", "_bucket"])
        .withColumn("_number", F.col("_number") + F.col("_before"))
        .drop("_bucket", "_before")
    )
    keys = plan["length"].to_numpy(np.int64) << 44 | plan["first"].to_numpy(np.int64)
    first, sequence, times, offset = (plan[c].to_numpy(np.int64) for c in ("first", "sequence", "times", "offset"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in batches:
            length, number = df["length"].to_numpy(), df.pop("_number").to_numpy()
            at = np.searchsorted(keys, length << 44 | number, side="right") - 1
            turn, slot = np.divmod(number - first[at], times[at])
            yield df.assign(sequence_id=sequence[at] + turn, offset=offset[at] + slot * length)

    columns = [c for c in numbered.columns if c != "_number"]
    schema = ", ".join(f"{c} {numbered.schema[c].dataType.simpleString()}" for c in columns)
    placed = numbered.select(*columns, "_number").mapInPandas(place, f"{schema}, sequence_id long, offset long")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
