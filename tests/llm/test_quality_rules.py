"""Quality rules against plain-Python counts, and the line limit."""

import re
from collections import Counter

from quorum.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def metrics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


# Made-up texts: blanks, odd white space, symbols, repeated lines and windows, long texts.
TEXTS = [
    None, "", " \n\t", "a", "é ü # * <b>", "x\x0by\x0cz\r\n\x00 \x1c q", "one two three\none two three\n\none two three ",
    " ".join(f"w{i}" for i in range(25)), " ".join(f"w{i % 9}" for i in range(30)), "same " * 500,
    " ".join([*(f"a{i}" for i in range(60)), *(f"a{i}" for i in range(10, 19)), *(f"b{i}" for i in range(40))]),
    " ".join(f"w{i % 9973}" for i in range(30_000)), "a b c d e f g h " * 2, "a b c d e f g h",
]


def test_metrics(spark):
    df = spark.createDataFrame([(i, t, "s", "old") for i, t in enumerate(TEXTS)] * 2, "doc_id long, text string, source string, kept string")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = rules.judge(df).select("doc_id", *columns, "kept").collect()
    assert len(got) == 2 * len(TEXTS)
    assert {r.doc_id: tuple(r)[1:-1] for r in got} == {i: metrics(t) for i, t in enumerate(TEXTS)}
    assert all(r.kept != r.base_failed for r in got)
    # A filter gives the same rows when the optimizer moves it to the scan.
    assert {r.doc_id for r in rules.judge(df).filter("kept").select("doc_id").collect()} == {r.doc_id for r in got if r.kept}


def test_line_frequency(spark):
    def own(i, n):
        return " ".join(f"own{i}x{k}" for k in range(n))

    common = "This line is on every page of the site and says nothing new at all about it."
    # Made-up hosts: boilerplate on one, the same line rarely on another, and many copies of one text.
    rows = [(i, f"{common}\n{own(i, 60)}", "a") for i in range(40)]
    rows += [(100 + i, f"{own(i, 8)}\n {common.upper()} ", "a") for i in range(3)]
    rows += [(200 + i, f"{common}\n{own(i, 8)}", "b") for i in range(3)]
    rows += [(300 + i, f"{own(0, 30)}\n{own(1, 30)}\n{own(2, 30)}", "a") for i in range(60)]
    rows += [(400, f"{common}\n{own(9, 40)}", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in rules.judge(df).collect()}
    assert {i for i, r in got.items() if not r.kept} == {100, 101, 102}
    assert got[0].clean_text == own(0, 60) and got[200].clean_text == got[200].text
    assert rules.judge(df.limit(0)).count() == 0


def test_many_shared_lines(spark):
    # Made-up pages of a site with a menu of 20 lines and two lines of their own.
    menu = [f"Menu entry {k} leads to part {k * k} of this site" for k in range(20)]
    rows = [(i, "\n".join([*menu, f"title{i} by author{i}", f"own{i} text{i} of{i} page{i}"]), "a") for i in range(100)]
    # Few pages with one line in common, and very many copies of one text.
    line = "This line is on every page of the host and longer than all the rest of it"
    rows += [(200 + i, f"{line}\na{i} b{i} c{i} d{i} e{i} f{i} g{i}", "b") for i in range(15)]
    rows += [(1000 + i, " ".join(f"copy{k}" for k in range(30)), "b") for i in range(2000)]
    got = rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in got if r.kept} == {*range(1000, 3000)}
    assert all(r.clean_text == "\n".join(r.text.split("\n")[20:]) for r in got if r.doc_id < 100)


def test_near_copies_keep_their_lines(spark):
    # Made-up articles: one with a word changed anywhere, one with changes in its last paragraph only.
    article = [[f"w{k}x{j}" for j in range(12)] for k in range(12)]
    rows = []
    for i in range(200):
        lines = [list(line) for line in article]
        lines[i % 12][i * 5 % 12] = f"edit{i}"
        rows.append((i, "\n".join(map(" ".join, lines)), "a"))
        last = [f"z{j}" for j in range(100)]
        last[i * 7 % 100] = last[i * 11 % 100] = f"edit{i}"
        rows.append((1000 + i, "\n".join([*(" ".join(line) for line in article), " ".join(last)]), "b"))
    got = rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r.kept and r.clean_text == r.text for r in got)
