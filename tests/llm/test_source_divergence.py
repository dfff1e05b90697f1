"""Divergence of sources against whole-number arithmetic in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quorum.llm import source_divergence as sd


def expected(rows):
    def terms(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        counts[lang or "", source or ""].update(terms(text))
        holders[lang or ""].update(set(terms(text)))
    out = []
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= 30]
        own = {s: c for (l, s), c in counts.items() if l == lang}
        own[None] = sum(own.values(), Counter())

        def share(source, term):
            total = sum(own[source][t] for t in kept)
            return 1 + 10**9 * (own[source][term] + 5) // (total + 5 * len(kept))

        shares = {s: {t: share(s, t) for t in kept} for s in own}
        for source in own.keys() - {None}:
            pairs = [(-sum(abs(shares[source][t] - shares[o][t]) for t in kept), o) for o in own if o not in (None, source)]
            top = [(shares[None][t] - shares[source][t], t) for t in kept if own[source][t]]
            for part, items in (("pair", pairs), ("term", [x for x in top if x[0] < 0])):
                ranked = sorted(items, key=lambda x: (x[0], x[1].encode()))
                out += [(lang, source, part, i, -v, r) for r, (v, i) in enumerate(ranked, 1) if part == "pair" or r <= 50]
    return sorted(out)


@pytest.mark.parametrize("block_terms", [8192, 7])
def test_same_as_plain_python(spark, block_terms):
    rng = random.Random(block_terms)
    words = [f"{a}{b}" for a in "abcdéß" for b in "xyzÉ日"] + ["Ab", "aB", "x1y", "one-two", "\U0001f600"]
    rows = [(None, "en", "empty"), ("", None, None), ("1 2", "xx", "a"), ("only here", "xx", "b"), (None, None, "a")]
    for lang, sources, n in (("en", ["s1", "s2", "S3", "日", None], 400), ("de", ["s1", "s2"], 90), (None, ["s1"], 70)):
        for _ in range(n):
            source = rng.choice(sources)
            some = words[: 12 + 6 * len(source or "")] if rng.random() < 0.7 else words
            rows.append((" ".join(rng.choice(some) for _ in range(rng.randrange(25))), lang, source))
    rows.append(("ax " * 30000, "en", "s1"))
    rows += rows[:30]
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, terms int").repartition(4)
    got = sd.source_divergence(df, block_terms).collect()
    assert sorted(map(tuple, got)) == expected(rows)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "text string, lang string, source string")
    assert sd.source_divergence(empty).count() == 0


def test_shares_of_very_large_counts():
    counts, total = [0, 7, 10**13, 10**15], 10**15 + 12345
    assert sd.shares(np.array(counts), total).tolist() == [1 + 10**9 * (c + 5) // total for c in counts]
