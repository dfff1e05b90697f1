"""Benchmark decontamination against a plain-Python version."""

import re

from quorum.llm import decontamination as dec

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, benchmark):
    out = {}
    for doc_id, text in documents:
        w, hit, items = words(text), set(), set()
        for item_id, item in benchmark:
            v = words(item)
            n = min(13, len(v))
            for i in range(len(v) - n + 1) if n else []:
                for j in range(len(w) - n + 1):
                    if w[j : j + n] == v[i : i + n]:
                        hit |= set(range(j, j + n))
                        items.add(item_id)
        out[doc_id] = (len(w), len(hit), sorted(map(str, items - {None})), bool(hit) and 20 * len(hit) >= len(w))
    return out


PASSAGE = " ".join(f"w{i}" for i in range(30))
# Made-up rows: nulls, blanks, overlapping and repeated passages, short items, non-ASCII case.
BENCHMARK = [
    (1, PASSAGE), (1, PASSAGE), (2, "Kurz Wort"), (10, "x " + " ".join(f"w{i}" for i in range(5, 20))),
    (3, None), (4, " ,. "), (5, "École normale"), (None, "sans nom"), (6, "the the the"),
]
DOCUMENTS = [
    (1, PASSAGE.upper()), (2, "lead " * 300 + PASSAGE + ". " + PASSAGE.replace(" ", "-")), (3, None), (4, ""),
    (5, "...!"), (6, "ein kurz, WORT hier"), (7, "école normale"), (8, "École NORMALE"), (9, "sans nom"),
    (10, "the " * 7), (11, " ".join(f"w{i}" for i in range(12))), (12, "word " * 30000 + "kurz wort"),
    (13, " " + PASSAGE[10:-9] + "\n"),
]


def test_matches_brute_force(spark):
    docs = spark.createDataFrame(DOCUMENTS + DOCUMENTS[:1], "doc_id long, text string")
    bench = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    rows = dec.find_contamination(docs, bench).collect()
    assert len(rows) == len(DOCUMENTS)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows}
    assert got == expected(DOCUMENTS, BENCHMARK)


def test_ngrams_in_blocks_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame(DOCUMENTS, "doc_id long, text string")
    bench = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    monkeypatch.setattr(dec, "BROADCAST_ROWS", 20)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in dec.find_contamination(docs, bench).collect()}
    assert got == expected(DOCUMENTS, BENCHMARK)


def test_removal(spark):
    docs = spark.createDataFrame([(*r, "en", r[0]) for r in DOCUMENTS + DOCUMENTS[:1]], "doc_id long, text string, ngram string, items long")
    bench = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    bad = {d for d, r in expected(DOCUMENTS, BENCHMARK).items() if r[3]}
    kept = dec.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [d for d, _ in DOCUMENTS if d not in bad]
    cut = {r.doc_id: r.text for r in dec.remove_spans(docs, bench).collect()}
    assert cut[6] == "ein hier" and cut[1] == "" and cut[3] is None and cut[5] == "...!"
    assert cut[2] == "lead " * 300 and cut[7] == "école normale"


def test_empty_tables(spark):
    docs, bench = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert dec.find_contamination(docs, bench).count() == 0
    some = spark.createDataFrame(DOCUMENTS, "doc_id long, text string")
    assert {r.n_hit for r in dec.find_contamination(some, bench).collect()} == {0}
