"""Near-duplicate join against all pairs compared in plain Python."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quorum.llm import ngram_join
from quorum.llm.components import connected_components
from quorum.llm.shingles import shingle_sets


def shingles(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(documents, size=3, percent=90):
    sets = {}
    for doc_id, text in documents:
        sets.setdefault(frozenset(shingles(text, size)), []).append(doc_id)
    nodes = list(sets)
    root = {s: min(ids) for s, ids in sets.items()}
    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[a], root[b]))
                root = {s: low if r == high else r for s, r in root.items()}
    return {d: (len(s), root[s] if s else d) for s, ids in sets.items() for d in ids}


def corpus(seed):
    """Made-up texts: families of copies with a few words changed, cut or
    added, sizes around the threshold, short texts and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "é", "x y"]
    texts = [None, "", " \n", "a", "A", "a b", "b a", "a b c", "A B\tc", "a b c d", "one", "long " * 5000]
    for n in [3, 5, 9, 10, 11, 12, 13, 20, 21, 22, 30, 40, 60, 100, 200, 400]:
        base = [rng.choice(vocabulary) for _ in range(n)]
        texts.append(" ".join(base))
        for edits in range(1, 12):
            words = list(base)
            for _ in range(1 + edits * n // 250):
                at = rng.randrange(len(words))
                words[at : at + rng.randrange(2)] = rng.choice([[], [rng.choice(vocabulary)]])
                words = words or ["w"]
            texts.append(" ".join(words).upper() if edits % 3 else "  ".join(words) + "\n")
        texts.append(" ".join(base[: max(1, int(n * 0.91))]))
    rng.shuffle(texts)
    return list(enumerate(texts + texts[:20]))


@pytest.mark.parametrize("seed, task_shingles", [(1, 2_000_000), (2, 300), (3, 40)])
def test_same_components_as_all_pairs(spark, seed, task_shingles):
    documents = corpus(seed)
    df = spark.createDataFrame([(*d, "") for d in documents], "doc_id long, text string, node string").repartition(3)
    got = ngram_join.near_duplicates(df, task_shingles=task_shingles).collect()
    assert len(got) == len(documents)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(documents)


@pytest.mark.parametrize("seed, task_shingles", [(5, 2_000_000), (6, 300)])
def test_other_sizes_and_shares(spark, seed, task_shingles):
    documents = corpus(seed)
    df = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    got = ngram_join.near_duplicates(df, 5, 80, task_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(documents, 5, 80)


@pytest.mark.parametrize("percent", [50, 80, 90, 95])
def test_linked_sets_have_enough_common_keys(percent):
    rng = np.random.default_rng(percent)
    for n in [*range(1, 40), 100, 333, 1000]:
        for _ in range(30):
            a = np.unique(rng.integers(0, 2**64, n, np.uint64))
            gone, new = rng.integers(0, n // 4 + 2, 2)
            b = np.union1d(a[rng.permutation(len(a))[gone:]], rng.integers(0, 2**64, new, np.uint64))
            shared = len(np.intersect1d(a, b))
            if len(b) and 100 * shared >= percent * (len(a) + len(b) - shared):
                keys_a, keys_b = (list(ngram_join.part_keys(s, percent)) for s in (a, b))
                common = [(len(np.intersect1d(x, y)), max(i, j)) for x, i in keys_a for y, j in keys_b]
                assert any(found >= needed for found, needed in common)


def test_texts_with_one_common_passage_are_no_block(spark):
    rng = random.Random(7)
    passages = [[f"p{i}_{j}" for j in range(30)] for i in range(20)]
    rows = []
    for i in range(200):  # each shares a tenth of itself with others
        words = [f"d{i}_{j}" for j in range(600)]
        for at in (100, 400):
            words[at : at + 30] = rng.choice(passages)
        rows.append((i, " ".join(words)))
    rows += [(200 + i, rows[i][1] + " end") for i in range(3)] + rows[:5]
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    signed = texts.withColumn("text_hash", texts.doc_id).mapInArrow(
        lambda b: ngram_join._signatures(b, 5, 80),
        "doc_id long, text_hash long, n_shingles long, node long, members array<long>",
    )
    assert ngram_join._linkable(texts, signed, 5, 80).count() == 6


def test_shingle_counts():
    texts = [t for _, t in corpus(4)]
    got = [len(s) for s in shingle_sets(pa.array(["skipped", *texts]).slice(1))]
    assert got == [len(shingles(t)) for t in texts]


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(7, "a b c d"), (7, "a b c d"), (5, "A b C d"), (None, "a b c d"), (9, None)]
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in got) == [("5", 5), ("7", 5), ("7", 5), ("9", 9), ("None", 5)]
    assert ngram_join.near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 90), (90, 95), (7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(61)} | {100: 90, 95: 90, 90: 90}


def test_texts_that_are_kept_stay_in_place(spark):
    """Made-up texts, too many to broadcast: only those that may go are shuffled."""
    texts = [" ".join(f"w{i}-{j}" for j in range(30)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate([*texts, *texts[:20]])), "doc_id long, text string").repartition(4, "doc_id")
    docs = docs.withColumn("home", F.spark_partition_id()).localCheckpoint()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = ngram_join.drop_near_duplicates(docs).select("doc_id", "home", F.spark_partition_id().alias("now")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(r.doc_id for r in rows) == list(range(400))
    assert sum(r.home == r.now for r in rows) > 300
