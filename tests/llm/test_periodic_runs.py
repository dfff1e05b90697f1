"""Periodic runs against a search that tries every period at every word."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quorum.llm import periodic_runs, queries


def every_run(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(rng, n):
    """Made-up word numbers, most with a stretch that repeats."""
    words = [rng.randrange(1, rng.choice([2, 3, 4, 60]) + 1) for _ in range(n)]
    for _ in range(rng.randrange(3)):
        start = rng.randrange(n)
        period, end = rng.randrange(1, (n - start) // 3 + 2), rng.randrange(start, n) + 1
        words[start:end] = [words[start + i % period] for i in range(end - start)]
    return words


@pytest.mark.parametrize("max_block", [2, 8, 1 << 22])
def test_same_runs_as_every_period(max_block):
    rng = random.Random(max_block)
    for _ in range(400):
        words = repetitive(rng, rng.randrange(1, 200))
        assert periodic_runs.find_runs(np.array(words), len(words), max_block) == every_run(words)


def test_transform_multiplies_polynomials():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, periodic_runs.PRIME, (2, 3, 16)).astype(np.uint64)
    a[:, 8:] = b[:, 8:] = 0
    p = np.uint64(periodic_runs.PRIME)
    product = periodic_runs.transform(periodic_runs.transform(a) * periodic_runs.transform(b) % p, inverse=True)
    for x, y, z in zip(a.tolist(), b.tolist(), product.tolist()):
        plain = [sum(x[i] * y[k - i] for i in range(k + 1) if k - i < 16) % periodic_runs.PRIME for k in range(16)]
        assert [v * pow(16, -1, periodic_runs.PRIME) % periodic_runs.PRIME for v in z] == plain


def report(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = every_run(words)
    repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
    top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
    lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    kept = " ".join(w for i, w in enumerate(words) if i not in repeats)
    digests = [hashlib.sha256(s.encode()).hexdigest() for s in (lines, kept)]
    return (doc_id, len(runs), *top, 1000 * top[1] // top[2] if runs else None, *digests)


def test_texts_of_every_kind(spark):
    rng = random.Random(3)
    texts = [" ".join(f"é{w}" for w in repetitive(rng, rng.randrange(1, 120))) for _ in range(60)]
    texts += [None, "", " \n\t", "one", "a " * 5, "a " * 6, "a b " * 9, "A a " * 7, "x\ny\x0bz " * 40, "no no " * 4000]
    texts += texts[:5]
    rows = [(i if i else None, t, "", 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string, period int").repartition(3)
    got = queries.repetition_report(df).collect()
    assert sorted(map(tuple, got), key=str) == sorted((report(i, t) for i, t, *_ in rows), key=str)
    assert queries.repetition_report(df.limit(0)).count() == 0


def test_texts_are_searched_in_pieces():
    texts = pa.array(["a b " * 10, None, "c " * periodic_runs.BATCH_WORDS, "", "d"])
    pieces = list(periodic_runs._batches(texts))
    assert [len(p) for p in pieces] == [2, 1, 2] and sum((p.to_pylist() for p in pieces), []) == texts.to_pylist()
