"""Finding and removing benchmark passages in training documents.

The n-grams of the benchmark items form a hash table that is broadcast to the
scan of the documents. Each n-gram is filed under its rarest word, so the scan
looks up one word at a time; where a filed word turns up, the training window
around it is compared with the n-gram word by word. All windows of an item that
hold the same rare word share that entry, which keeps the table small and
lookups of ordinary words rare.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm.text import NOT_ALPHANUMERIC, OtherColumns, ascii_lower, split_words

NGRAM_WORDS = 13
# A document is contaminated when at least one word in this many is a hit.
HIT_RATIO = 20
# N-grams broadcast at once; the documents are scanned again for each further block.
BROADCAST_ROWS = 500_000


def _words(text: str = "text"):
    return split_words(ascii_lower(F.col(text)), NOT_ALPHANUMERIC)


def benchmark_ngrams(benchmark: DataFrame, size: int = NGRAM_WORDS) -> DataFrame:
    """Distinct n-grams of ``benchmark(item_id, text)``: ``word_hash`` of the
    rarest word, its ``shift`` in the n-gram, ``span`` in words, the ``ngram``
    as words joined by spaces, and the ``items`` that hold it.

    An item of fewer than ``size`` words is one n-gram; one without words has
    none.
    """
    items = benchmark.select(F.col("item_id").cast("string"), _words().alias("words")).filter("size(words) > 0")
    frequency = items.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ngrams = (
        items.withColumn("span", F.least(F.size("words"), F.lit(size)))
        .withColumn("start", F.explode(F.expr("sequence(1, size(words) - span + 1)")))
        .groupBy(F.slice("words", F.col("start"), F.col("span")).alias("words"))
        .agg(F.collect_set("item_id").alias("items"))
    )
    rarest = F.min(F.struct("n", "word", "shift")).alias("rarest")
    return (
        ngrams.select(F.array_join("words", " ").alias("ngram"), "items", F.size("words").alias("span"),
                      F.posexplode("words").alias("shift", "word"))
        .join(frequency, "word")
        .groupBy("ngram", "span")
        .agg(rarest, F.any_value("items").alias("items"))
        .select(F.xxhash64("rarest.word").alias("word_hash"), "rarest.shift", "span", "ngram", "items")
    )


def find_contamination(documents: DataFrame, benchmark: DataFrame, size: int = NGRAM_WORDS) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    benchmark n-gram), ``hits`` (their ``(start, span)`` in words), the sorted
    ``items`` found, and ``contaminated``.

    Words are runs of digits, lower-cased letters and non-ASCII characters. A
    null or wordless text has no hits. Rows that repeat both id and text are
    one document and come back once; an empty table gives an empty result. Hits
    on items without an id count, but such items are not listed.
    """
    ngrams = benchmark_ngrams(benchmark, size)
    blocks = max(1, math.ceil(ngrams.count() / BROADCAST_ROWS))
    scanned = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _words().alias("words")
    ).select("*", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("pos", "word"))
    start = F.col("pos") - F.col("shift")
    window = F.array_join(F.slice("words", F.greatest(start + 1, F.lit(1)), F.col("span")), " ")
    same = (F.col("scanned_hash") == F.col("word_hash")) & (start >= 0) & (window == F.col("ngram"))
    scans = [
        scanned.withColumn("scanned_hash", F.xxhash64("word"))
        .join(F.broadcast(ngrams.filter(F.pmod(F.xxhash64("ngram"), F.lit(blocks)) == block)), same, "left")
        # The first word of each document stays, to carry documents without hits.
        .filter("ngram is not null or pos is null or pos = 0")
        for block in range(blocks)
    ]
    found = (
        reduce(DataFrame.union, scans)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.array_sort(
                F.collect_set(F.when(F.col("ngram").isNotNull(), F.struct(start.alias("start"), F.col("span"))))
            ).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    covered = F.expr(
        """aggregate(hits, struct(0 as end, 0L as total),
            (a, h) -> struct(greatest(a.end, h.start + h.span) as end,
                             a.total + greatest(h.start + h.span - greatest(h.start, a.end), 0) as total),
            a -> a.total)"""
    )
    return found.withColumn("n_hit", covered).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (HIT_RATIO * F.col("n_hit") >= F.col("n_words"))
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the contaminated ones; all columns and all other
    rows stay, repeated rows included."""
    bad = (
        find_contamination(documents, benchmark)
        .filter("contaminated")
        .select(F.col("doc_id").alias("_bad_id"), "text_hash")
    )
    same = documents["doc_id"].eqNullSafe(bad["_bad_id"]) & (F.xxhash64(documents["text"]) == bad["text_hash"])
    return documents.join(bad, same, "left_anti")


def remove_spans(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with every hit word, and the separators after it, cut out
    of ``text``; documents without hits stay as they are."""
    others = OtherColumns(documents, "doc_id", "text")
    hits = (
        find_contamination(documents, benchmark)
        .filter("n_hit > 0")
        .select(F.col("doc_id").alias("_hit_id"), "text_hash", "hits")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_hit_id")) & (F.xxhash64("text") == F.col("text_hash"))
    # Pieces of a word and the separators after it; the first piece holds what comes before any word.
    pieces = F.split("text", r"(?<![^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])(?=[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])")
    first = F.expr(r"if(text rlike '^[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]', 0, 1)")
    cut = F.expr(
        """array_join(filter(_pieces, (piece, i) ->
            not exists(hits, h -> i - _first >= h.start and i - _first < h.start + h.span)), '')"""
    )
    return (
        others.packed.join(hits, same, "left")
        .withColumn("_pieces", F.when(F.col("hits").isNotNull(), pieces))
        .withColumn("_first", first)
        .withColumn("text", F.when(F.col("hits").isNotNull(), cut).otherwise(F.col("text")))
        .select(*others.restored())
    )
