"""How the vocabulary of each source of a language differs from the others'.

Each pair of sources of one language is a task of its own. It gets the two
sources' sorted ``(term id, count)`` arrays and merges them: the terms of the
shorter array are searched in the longer one, and every term is priced by the
difference of its two shares, whether both sources have it, one, or neither.
The terms of a language are dealt into blocks, so that an array stays small
however many terms there are; the sums over blocks add up to the sum over terms.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.sources.storage import shared_root

# A term counts if this many documents of its language have it.
MIN_DOCUMENTS = 30
# Shares are whole numbers of this fraction of a source's terms, plus one. Every
# term counts as if a source had it so many times more.
SHARE_UNITS = 1_000_000_000
SMOOTHING = 5
TOP_TERMS = 50
BLOCK_TERMS = 8192
# Entries a task counts before it hands them on.
_HELD_TERMS = 400_000
# Letters A-Z lower-cased, all other ASCII characters as separators.
_LETTERS = bytes(ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)) + bytes(range(128, 256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, source, term, n, documents)`` for the rows seen since the last batch of counts."""
    counts: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)

    def flush() -> pa.RecordBatch:
        groups = [(*group, len(terms)) for group, terms in counts.items()]
        sizes = np.array([size for *_, size in groups], np.int64)
        owner = pa.array(np.repeat(np.arange(len(groups)), sizes))
        columns = [pa.array([group[i] for group in groups], pa.string()).take(owner) for i in range(2)]
        columns.append(pa.array([term for terms in counts.values() for term in terms], pa.binary()).cast(pa.string()))
        columns.append(pa.array([n for terms in counts.values() for n in terms.values()], pa.int64()))
        # Both counters of a group saw their terms for the first time in different orders.
        columns.append(pa.array([documents[g][term] for g, terms in counts.items() for term in terms], pa.int64()))
        counts.clear()
        documents.clear()
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])

    held = 0
    for batch in batches:
        texts = pc.cast(batch.column("text"), pa.large_binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            terms = (text.as_py() or b"").translate(_LETTERS).split()
            known = counts[lang, source]
            held -= len(known)
            known.update(terms)
            held += len(known)
            documents[lang, source].update(set(terms))
            if held > _HELD_TERMS:
                yield flush()
                held = 0
    if held:
        yield flush()


def _share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """The exact share of a term with ``count`` occurrences among ``total`` of ``terms`` different ones."""
    count, total, terms = (F.col(c) if isinstance(c, str) else c for c in (count, total, terms))
    units = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SHARE_UNITS).cast("decimal(10,0)")
    return 1 + F.call_function("div", units, F.greatest(total + SMOOTHING * terms, F.lit(1)).cast("decimal(20,0)"))


def shares(counts: np.ndarray, smoothed_total: int) -> np.ndarray:
    """The same shares for an array, by long division in steps of a thousand
    so that no product overflows."""
    whole, rest = np.divmod(counts + SMOOTHING, smoothed_total)
    for _ in range(3):  # 1000 ** 3 is SHARE_UNITS
        digit, rest = np.divmod(rest * 1000, smoothed_total)
        whole = whole * 1000 + digit
    return 1 + whole


def merge_price(
    ids: tuple[np.ndarray, np.ndarray], counts: tuple[np.ndarray, np.ndarray], totals: tuple[int, int]
) -> tuple[int, int]:
    """Of two sorted sparse arrays: how many terms at least one has, and the
    sum of the differences of their two shares."""
    short, long = (0, 1) if len(ids[0]) <= len(ids[1]) else (1, 0)
    # Keys in order let each search start where the one before it ended.
    at = np.searchsorted(ids[long], ids[short])
    found = np.zeros(len(at), bool)
    inside = at < len(ids[long])
    found[inside] = ids[long][at[inside]] == ids[short][inside]
    share = [shares(counts[i], totals[i]) for i in (0, 1)]
    absent = [int(shares(np.zeros(1, np.int64), totals[i])[0]) for i in (0, 1)]
    alone = np.ones(len(ids[long]), bool)
    alone[at[found]] = False
    price = (
        np.abs(share[short][found] - share[long][at[found]]).sum()
        + np.abs(share[short][~found] - absent[long]).sum()
        + np.abs(share[long][alone] - absent[short]).sum()
    )
    return len(ids[0]) + len(ids[1]) - int(found.sum()), int(price)


def _merge_pair(key: tuple, first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
    sides, empty = (first, second), np.zeros(0, np.int64)
    some = first if len(first) else second
    ids, counts = (tuple(np.asarray(s[c].iloc[0]) if len(s) else empty for s in sides) for c in ("ids", "counts"))
    terms, price = merge_price(ids, counts, (int(some["first_total"].iloc[0]), int(some["second_total"].iloc[0])))
    return pd.DataFrame({"lang": [key[0]], "first": [key[1]], "second": [key[2]], "terms": [terms], "price": [price]})


def kept_terms(documents: DataFrame) -> DataFrame:
    """``(lang, term, source, n, lang_n)`` for every source that has a term
    which enough documents of its language have; ``n`` and ``lang_n`` count its
    occurrences."""
    counted = documents.mapInArrow(
        _count_terms, "lang string, source string, term string, n long, documents long"
    ).repartition("lang", "term")  # one shuffle for both sums below
    per_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    total = "sum({}) over (partition by lang, term)"
    return (
        per_source.withColumns({"lang_n": F.expr(total.format("n")), "holders": F.expr(total.format("documents"))})
        .filter(F.col("holders") >= MIN_DOCUMENTS)
        .select("lang", "term", "source", "n", "lang_n")
    )


def source_divergence(documents: DataFrame, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every ``lang`` and
    ``source`` that occur together in ``documents``.

    In part ``pair`` the items are the other sources of the language, valued
    by the sum over all kept terms of how far the two shares are apart. In part
    ``term`` they are the terms that the source uses more than its language
    does, the first ``TOP_TERMS`` by the difference of the shares. Larger
    values rank first, equal ones by item.

    Terms are runs of letters A-Z, lower-cased, and non-ASCII characters. A
    null text, lang or source counts as empty. Repeated rows count as often as
    they are there. A source without kept terms is paired too; an empty table
    gives an empty result. Other columns are not read.
    """
    shared_root(documents.sparkSession)
    rows = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = kept_terms(rows).checkpoint(eager=True)
    vocabulary = kept.select("lang", "term", "lang_n").distinct()
    languages = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = (
        rows.select("lang", "source").distinct()
        .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .checkpoint(eager=True)
    )
    pairs = _pair_values(kept, vocabulary, groups, block_terms)
    both = pairs.select("lang", F.col("first").alias("source"), F.col("second").alias("item"), "value").union(
        pairs.select("lang", "second", "first", "value")
    )
    own, usual = _share("n", "total", "terms"), _share("lang_n", "lang_total", "terms")
    order = "row_number() over (partition by lang, source order by value desc, item)"
    typical = (
        kept.join(groups, ["lang", "source"])
        .select("lang", "source", F.col("term").alias("item"), (own - usual).alias("value"))
        .filter("value > 0")
        .withColumn("rank", F.expr(order))
        .filter(F.col("rank") <= TOP_TERMS)
    )
    return both.withColumn("rank", F.expr(order)).withColumn("part", F.lit("pair")).unionByName(
        typical.withColumn("part", F.lit("term"))
    ).select("lang", "source", "part", "item", "value", "rank")


def _pair_values(kept: DataFrame, vocabulary: DataFrame, groups: DataFrame, block_terms: int) -> DataFrame:
    """``(lang, first, second, value)`` for every two sources of a language."""
    largest = groups.agg(F.max("terms")).first()[0] or 0
    block = F.pmod(F.xxhash64("term"), F.lit(max(1, math.ceil(largest / block_terms))))
    numbered = vocabulary.select("lang", "term", block.alias("block")).withColumn(
        "id", F.expr("row_number() over (partition by lang, block order by term)").cast("long")
    )
    entries = F.sort_array(F.collect_list(F.struct("id", "n")))
    arrays = (
        kept.join(numbered, ["lang", "term"])
        .groupBy("lang", "source", "block")
        .agg(entries.alias("entries"))
        .select("lang", "source", "block", F.col("entries.id").alias("ids"), F.col("entries.n").alias("counts"))
        .checkpoint(eager=True)
    )
    smoothed = F.col("total") + SMOOTHING * F.col("terms")
    side = groups.select("lang", "source", "terms", smoothed.alias("total"))
    pairs = side.withColumnsRenamed({"source": "first", "total": "first_total"}).join(
        side.drop("terms").withColumnsRenamed({"source": "second", "total": "second_total"}), "lang"
    ).filter("first < second").checkpoint(eager=True)

    def side_rows(role: str):
        rows = pairs.withColumn("source", F.col(role)).join(arrays, ["lang", "source"]).drop("source", "terms")
        return rows.toDF(*rows.columns).groupBy("lang", "first", "second", "block")  # columns of its own on each side

    merged = side_rows("first").cogroup(side_rows("second")).applyInPandas(
        _merge_pair, "lang string, first string, second string, terms long, price long"
    )
    summed = merged.groupBy("lang", "first", "second").agg(F.sum("terms").alias("used"), F.sum("price").alias("price"))
    # What is left are the terms that neither source has.
    absent = [_share(F.lit(0).cast("long"), F.col(f"{r}_total"), F.lit(0).cast("long")) for r in ("first", "second")]
    rest = (F.col("terms") - F.coalesce("used", F.lit(0))) * F.abs(absent[0] - absent[1])
    return pairs.join(summed, ["lang", "first", "second"], "left").select(
        "lang", "first", "second", (F.coalesce("price", F.lit(0)) + rest).alias("value")
    )
