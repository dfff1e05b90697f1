"""Exact join of near-duplicate documents by the Jaccard similarity of their
word shingles.

A T-occurrence search finds, for a document, all others that share at least T
of its shingles: of the lists of documents per shingle, the short ones are
merged, and the few candidates that come up often enough are looked up in the
long ones by binary search (DivideSkip). That needs an index of the documents
at hand, so the corpus is first split into blocks that no link crosses:

1. A document's shingles are dealt by hash into more parts than two linked
   documents of its size can have differences, and each part's hash is a key.
   Linked documents agree in all parts but those, so a document that has fewer
   keys in common with others than that leaves cannot be linked to anything.
   Most documents go here, those that merely share a passage too.
2. The others that are joined by common keys, directly or through others, are a block.
   Small blocks share a task. A block too large for one task is searched in
   chunks; see ``_search_large``.

Exact copies are one node throughout, named by a 64-bit hash of the set.
Links between nodes are reduced to connected components on the way, so that a
group of any size costs as many rows as it has documents, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.llm.components import connected_components
from quorum.llm.shingles import mix, shingle_sets
from quorum.llm.text import split_by_hashes
from quorum.sources.storage import shared_root

# A block of more shingles is split into chunks; smaller ones share tasks of half as many.
TASK_SHINGLES = 2_000_000
# Cost of a step of a binary search against reading one entry in a merge. It
# decides how many of the longest lists are left out of the merge.
_PROBE_WEIGHT = 1


@lru_cache(maxsize=4096)
def _size_class(size: int) -> tuple[int, int]:
    """The range ``[low, high)`` of set sizes that ``size`` belongs to."""
    low, high = 1, 2
    while size >= high:
        low, high = high, max(high + 1, high * 7 // 5)
    return low, high


def _classes(size: int, percent: int) -> list[int]:
    """Upper limits of the size classes of a set of ``size`` shingles and of
    all larger sets that it can link to."""
    tops = [_size_class(size)[1]]
    while 100 * size >= percent * tops[-1]:
        tops.append(_size_class(tops[-1])[1])
    return tops


def part_keys(shingles: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """Per size class the keys of a sorted set, and how many of them any set
    has in common with it that it links to in that class."""
    n = len(shingles)
    for top in _classes(n, percent):
        differences = 2 * (top - 1) * (100 - percent) // (100 + percent)
        parts = np.uint64(differences * 5 // 4 + 1)
        part = ((shingles >> np.uint64(32)) * parts) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        keys = mix(np.add.reduceat(mix(shingles), starts) + mix(part[starts] + np.uint64(top << 20)))
        if len(starts) <= differences:
            # Too few parts are filled to promise a common one among such sets;
            # their first shingles in hash order do.
            prefix = shingles[: n - -(-percent * n // 100) + 1]
            keys = np.concatenate([keys, mix(prefix + np.uint64(top))])
        yield keys, max(1, len(starts) - differences)


def _node(shingles: np.ndarray) -> np.ndarray:
    """The name of a set, the same for all its copies."""
    return mix(np.add.reduce(mix(shingles + np.uint64(1)), keepdims=True))


def _members(node: np.ndarray, size: int, percent: int) -> np.ndarray:
    """A name for the set in each of its size classes."""
    return mix(node ^ np.array(_classes(size, percent), np.uint64)).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, nodes, members = [], [np.zeros(0, np.uint64)], []
        for s in shingle_sets(batch.column("text"), size):
            counts.append(len(s))
            nodes.append(_node(s) if len(s) else np.zeros(1, np.uint64))
            members.append(_members(nodes[-1], len(s), percent) if len(s) else [])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_hash"),
                pa.array(counts, pa.int64()),
                pa.array(np.concatenate(nodes).view(np.int64)),
                pa.array(members, pa.list_(pa.int64())),
            ],
            ["doc_id", "text_hash", "n_shingles", "node", "members"],
        )


def _shared_keys(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """``(key, member, owed)`` rows with each key at most once a batch.

    A key that several members of the batch have counts for them here, and
    stands for all of them as member 0. What each member still lacks is ``owed``.
    Keys are cut to 40 bits, which makes the shuffle smaller. Those that become
    equal by that can only let a member through that has too few.
    """
    for batch in batches:
        seen, members, keys, owed = set(), [], [], []
        for s in shingle_sets(batch.column("text"), size):
            if len(s) and (node := _node(s)).item() not in seen:
                seen.add(node.item())
                members.append(_members(node, len(s), percent))
                for own, needed in part_keys(s, percent):
                    keys.append((own >> np.uint64(24)).view(np.int64))
                    owed.append(needed)
        if not keys:
            continue
        names, owner = np.concatenate(members), np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        keys = np.concatenate(keys)
        _, first, at, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        several = times[at] > 1
        left = np.array(owed) - np.bincount(owner[several], minlength=len(owed))
        # Rows of one member stay together, which the shuffle compresses.
        once, common = ~several, first[times > 1]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([keys[once], keys[common], names])),
                pa.array(np.concatenate([names[owner[once]], np.zeros(len(common), np.int64), names])),
                pa.concat_arrays([pa.nulls(int(once.sum()) + len(common), pa.int32()), pa.array(left, pa.int32())]),
            ],
            ["key", "member", "owed"],
        )


def _linkable(texts: DataFrame, signatures: DataFrame, size: int, percent: int) -> DataFrame:
    """The nodes that have as many keys in common with others as a link takes."""
    rows = texts.select("text").mapInArrow(
        lambda batches: _shared_keys(batches, size, percent), "key long, member long, owed int"
    )
    # Copies in other batches count and owe the same again, which keeps the balance.
    enough = (
        rows.selectExpr("member", "owed", "min(member) over (partition by key) != max(member) over (partition by key) as shared")
        .filter("owed is not null or shared")
        .groupBy("member")
        .agg(F.sum(F.coalesce(-F.col("owed"), F.lit(1))).alias("left"))
        .filter("left >= 0")
        .select("member")
    )
    return signatures.select("node", F.explode("members").alias("member")).join(enough, "member").select("node").distinct()


def _combine_keys(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """``(key, node)`` rows with each key at most once a batch: the other nodes
    of a key are tied to its first by a key of their own."""
    for batch in batches:
        if not len(batch):
            continue
        lists = [np.concatenate([k for k, _ in part_keys(s, percent)]) for s in shingle_sets(batch.column("text"), size)]
        keys = np.concatenate(lists).view(np.int64)
        owner = np.repeat(np.asarray(batch.column("node")), [len(k) for k in lists])
        order = np.lexsort((owner, keys))
        keys, owner = keys[order], owner[order]
        first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        leader = owner[first][np.cumsum(first) - 1]
        ties = np.unique(np.stack([leader, owner], 1)[leader != owner], axis=0).reshape(-1, 2)
        tie_keys = mix(ties[:, 0].view(np.uint64) ^ np.uint64(0x5851F42D4C957F2D)).view(np.int64) if len(ties) else keys[:0]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([keys[first], tie_keys, tie_keys])),
                pa.array(np.concatenate([owner[first], ties[:, 0], ties[:, 1]])),
            ],
            ["key", "node"],
        )


def _unite(root: np.ndarray, members: dict[int, list[int]], a: int, b: int) -> None:
    """Make two components one by renaming the smaller."""
    if a != b:
        a, b = sorted((a, b), key=lambda x: -len(members.get(x, (x,))))
        moved = members.pop(b, [b])
        root[moved] = a
        members.setdefault(a, [a]).extend(moved)


def t_occurrence_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of ``sets`` (sorted, distinct, not empty) the index of the
    first set of its component under ``100 * shared >= percent * union``."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    values = np.concatenate([sets[i] for i in order])
    rank = np.repeat(np.arange(len(order)), sizes)
    _, shingle = np.unique(values, return_inverse=True)
    posting = np.argsort(shingle, kind="stable")  # by shingle, then by rank
    lists, entry = rank[posting], np.empty(len(posting), np.int64)
    entry[posting] = np.arange(len(posting))
    begin = np.searchsorted(shingle[posting], np.arange(shingle.max() + 1))
    keys = shingle[posting] * len(order) + lists  # sorted, to look up any document in any list
    root, members = np.arange(len(order)), {}
    ends = np.cumsum(sizes)
    for r in range(1, len(order)):
        # Lists of the sets before this one that hold each of its shingles.
        own = slice(ends[r] - sizes[r], ends[r])
        low, high = begin[shingle[own]], entry[own]
        needed = -(-percent * int(sizes[r]) // 100)
        used = high > low
        ids, low, high = shingle[own][used], low[used], high[used]
        if len(low) < needed:
            continue
        by_length = np.argsort(high - low, kind="stable")
        ids, low, high = ids[by_length], low[by_length], high[by_length]
        aside = min(needed - 1, int(needed / (_PROBE_WEIGHT * np.log2(high[-1] - low[-1] + 1) + 1)))
        short = len(low) - aside
        merged = np.concatenate([lists[i:j] for i, j in zip(low[:short].tolist(), high[:short].tolist(), strict=True)])
        if len(merged) > r // 8:
            count = np.bincount(merged)
            found = np.flatnonzero(count >= needed - aside)
            count = count[found]
        else:
            found, count = np.unique(merged, return_counts=True)
            found, count = found[count >= needed - aside], count[count >= needed - aside]
        fit = 100 * sizes[found] >= percent * sizes[r]
        found, count = found[fit], count[fit]
        found = found[np.argsort(-count, kind="stable")]
        count = -np.sort(-count, kind="stable")
        probed = 1
        while len(found):
            # The likeliest candidates first; a link settles a whole component.
            wanted = ids[short:, None] * len(order) + found[:probed]
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            shared = count[:probed] + (keys[at] == wanted).sum(axis=0)
            linked = 100 * shared >= percent * (sizes[r] + sizes[found[:probed]] - shared)
            for y in found[:probed][linked].tolist():
                _unite(root, members, int(root[r]), int(root[y]))
            rest = np.flatnonzero(root[found[probed:]] != root[r]) + probed
            found, count = found[rest], count[rest]
            probed = min(4 * probed, 256)
    out = np.empty(len(order), np.int64)
    out[order] = order[root]
    return out


def _search(group: pd.DataFrame, size: int, percent: int) -> pd.DataFrame:
    group = group.drop_duplicates("node")
    nodes = group["node"].to_numpy()
    roots = t_occurrence_links(list(shingle_sets(pa.array(group["text"], pa.string()), size)), percent)
    linked = np.bincount(roots, minlength=len(roots))[roots] > 1
    return pd.DataFrame({"a": nodes[linked], "b": nodes[roots[linked]]})


def near_duplicates(documents: DataFrame, size: int = 3, percent: int = 90, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``text_hash``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` it reaches through links.

    Two documents link when their sets of ``size``-word shingles have at least
    ``percent`` percent of their union in common. Texts that are null or
    without words have no shingles and stand alone. Repeated rows come back as
    often as they are there.
    """
    shared_root(documents.sparkSession)
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    signatures = texts.mapInArrow(
        lambda batches: _signatures(batches, size, percent),
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, text_hash long, n_shingles long, node long, members array<long>",
    ).checkpoint(eager=True)
    filled = signatures.filter("n_shingles > 0")
    # One document stands for each node, picked before copies meet in a join.
    chosen = (
        filled.join(_linkable(texts, filled, size, percent), "node")
        .groupBy("node", "n_shingles")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("chosen"))
        .select("node", "n_shingles", F.col("chosen.doc_id").alias("_id"), F.col("chosen.text_hash").alias("_hash"))
        .checkpoint(eager=True)
    )
    # Most texts are not among them and stay where they are.
    candidates, _ = split_by_hashes(texts, F.xxhash64("doc_id", "text_hash"), chosen.select(F.xxhash64("_id", "_hash")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    # Rows that repeat both id and text are one.
    linkable = candidates.join(chosen, same).select("node", "n_shingles", "text").checkpoint(eager=True)
    keyed = linkable.select("node", "text").mapInArrow(
        lambda batches: _combine_keys(batches, size, percent), "key long, node long"
    )
    first = F.expr("min(node) over (partition by key)")
    blocks = connected_components(
        keyed.select(F.col("node").alias("a"), first.alias("b")).filter("a != b").distinct()
    ).checkpoint(eager=True)
    sizes = linkable.select("node", "n_shingles").distinct()
    weights = blocks.join(sizes, "node").groupBy("component").agg(F.sum("n_shingles").alias("weight")).checkpoint(eager=True)
    members = linkable.join(blocks.join(weights, "component"), "node").select("component", "node", "weight", "text")
    total = weights.filter(F.col("weight") <= task_shingles).agg(F.sum("weight")).first()[0] or 0

    def search(rows: DataFrame, *bucket: str) -> DataFrame:
        return rows.groupBy(*bucket).applyInPandas(
            lambda group: _search(group[["node", "text"]], size, percent), "a long, b long"
        )

    tasks = 2 * total // task_shingles + 1
    small = members.filter(F.col("weight") <= task_shingles)
    links = search(small.withColumn("bucket", F.pmod(F.xxhash64("component"), F.lit(tasks))), "bucket")
    if not weights.filter(F.col("weight") > task_shingles).isEmpty():
        large = members.filter(F.col("weight") > task_shingles).checkpoint(eager=True)
        links = links.union(_search_large(large, search, task_shingles))
    groups = connected_components(links)
    named = signatures.join(groups, "node", "left").withColumn("_group", F.coalesce("component", "node"))
    # Written apart from the join, so that Spark can split a group of very many documents.
    least = (
        named.filter("n_shingles > 0")
        .groupBy("_group")
        .agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("_n"))
        .filter("_n > 1")
        .select("_group", "least", F.lit(True).alias("_several"))
        .checkpoint(eager=True)
    )
    grouped = F.col("_several") & (F.col("n_shingles") > 0)
    return named.join(least, "_group", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(grouped, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _search_large(members: DataFrame, search, task_shingles: int) -> DataFrame:
    """Links within blocks that are too large for one task.

    Each chunk of a block is searched on its own, then one member of every
    group found meets those of the other chunks. In a family of near copies
    that joins nearly all members. Only pairs that are not both in the block's
    largest group remain, so the members outside it are compared with every
    chunk. No pair goes unseen.
    """
    chunk = F.pmod(F.xxhash64("node"), F.ceil(2 * F.col("weight") / task_shingles).cast("long"))
    members = members.withColumn("chunk", chunk)

    def grouped(links: DataFrame) -> DataFrame:
        groups = connected_components(links).withColumnRenamed("component", "root")
        return members.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))

    links = search(members, "component", "chunk").checkpoint(eager=True)
    heads = grouped(links).filter("node = root")
    heads = heads.withColumn("chunk", F.expr("chunk div 16"))
    links = links.union(search(heads, "component", "chunk")).checkpoint(eager=True)
    now = grouped(links)
    sizes = now.groupBy("component", "root").count()
    largest = sizes.groupBy("component").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
    outside = now.join(largest, "component").filter("root != largest")
    chunks = members.select("component", "chunk").distinct()
    against = outside.select("component", "node", "text", F.col("chunk").alias("other")).join(chunks, "component")
    others = outside.select("component", F.col("chunk").alias("other")).distinct()
    pairs = members.join(others, "component").select("component", "node", "text", "other", "chunk")
    return links.union(search(pairs.unionByName(against), "component", "chunk", "other"))


def drop_near_duplicates(documents: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, the one
    with the smallest ``doc_id``; documents without words all stay. Of rows
    that repeat both id and text one stays. ``size`` and ``percent`` are those
    of ``near_duplicates``."""
    found = near_duplicates(documents, size, percent).checkpoint(eager=True)
    chosen = (
        found.withColumn("_group", F.when(F.col("n_shingles") > 0, F.col("component_id")))
        .withColumn("_alone", F.when(F.col("n_shingles") == 0, F.struct("doc_id", "text_hash")))
        .groupBy("_group", "_alone", F.when(F.col("component_id").isNull(), F.col("text_hash")))
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("_row"))
        .select(F.col("_row.doc_id").alias("_id"), F.col("_row.text_hash").alias("_hash"))
    )

    def same(rows: DataFrame, text_hash: Column) -> Column:
        return rows["doc_id"].eqNullSafe(chosen["_id"]) & (text_hash == chosen["_hash"])

    dropped = found.join(chosen, same(found, found["text_hash"]), "left_anti")
    dropped = dropped.select(F.xxhash64("doc_id", "text_hash")).checkpoint(eager=True)
    # Only texts that may be dropped are shuffled to find out.
    unsure, sure = split_by_hashes(documents, F.xxhash64(documents["doc_id"], F.xxhash64(documents["text"])), dropped)
    kept = sure.union(unsure.join(chosen, same(unsure, F.xxhash64(unsure["text"])), "left_semi"))
    repeated = documents.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("_id"))
    if repeated.isEmpty():
        return kept
    again = kept["doc_id"].eqNullSafe(repeated["_id"])
    return kept.join(repeated, again, "left_anti").union(
        kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"])
    )
