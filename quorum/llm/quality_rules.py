"""Quality rules for documents: text metrics and cross-document line frequency.

A line that many different documents of one host carry is boilerplate. Lines
are normalised and hashed, the distinct documents that hold a line are counted
per host, lines above the limit are removed, and a document that loses most of
its text that way is rejected, as is one that fails the base rules on length
and repetition.

Copies of one text must not turn its own lines into boilerplate. Exact copies
count once, in a line's documents and in the host's. For near copies, the lines
above the limit are counted again, by what else their documents say: lines that
are an edited form of a line above the limit say nothing new, and documents
whose remaining lines are nearly the same count once. Copies that each add a new
line of their own still look like pages with a menu. So that no text vanishes
with all its copies, the longest document that carries it is marked as spared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.llm.text import WHITESPACE, OtherColumns, bind, broadcast_if_small, split_words
from quorum.sources.storage import shared_root

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A line is boilerplate in a host when more distinct documents than this hold it.
MIN_LINE_DOCUMENTS = 10
MAX_LINE_PERCENT = 1
# A document is depleted when boilerplate makes up more than this share of it.
MAX_REMOVED_PERCENT = 50
BROADCAST_ROWS = 1_000_000
# Least hashes of a document's own text under different orders, and the triples
# of them of which near copies have at least one in common.
_MASKS = [0, 0x3C6EF372FE94F82B, 0x5BE0CD19137E2179, -0x61C8864680B583EB, -0x4498517A7B3558C5, -0x2152411035014542]
_TRIPLES = [(0, 1, 2), (0, 3, 4), (1, 3, 5), (2, 4, 5)]

_DOC = ["doc_id", "_text_hash"]
_LINE_HASH = "xxhash64(lower(btrim(line)))"


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many of ``words`` lie in runs of ``window`` words (a power of two)
    that the text holds twice or more."""

    def doubled(hashes: Column, span: int) -> Column:
        return bind(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + span))))

    hashes, span = F.transform(words, lambda w: F.xxhash64(w)), 1
    while span < window:  # hashes of 2, 4 and then 8 words from each position on
        hashes, span = doubled(hashes, span), 2 * span

    def covered(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda s, k: s["hash"].eqNullSafe(F.get(ordered, k - 1)["hash"])
            | s["hash"].eqNullSafe(F.get(ordered, k + 1)["hash"]),
        )
        return F.aggregate(
            F.array_sort(F.transform(twice, lambda s: s["start"])),
            F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total")),
            lambda a, start: F.struct(
                (start + window).alias("end"), (a["total"] + start + window - F.greatest(start, a["end"])).alias("total")
            ),
            lambda a: a["total"],
        )

    def count(runs: Column) -> Column:
        placed = F.transform(runs, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
        # Only texts with a repeated run pay for the sort that finds where.
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), bind(F.array_sort(placed), covered)).otherwise(0)

    return bind(bind(hashes, lambda h: F.slice(h, F.lit(1), F.greatest(F.size(h) - window + 1, F.lit(0)))), count)


def text_metrics(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` and ``base_failed`` for ``text``.

    Words are runs of non-whitespace. A null or blank text has no words, so
    all its counts are 0 and it fails. Columns of ``documents`` with these
    names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != "")
    df = (
        documents.withColumn("_words", split_words(F.col("text"), WHITESPACE))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", bind(lines, lambda n: F.size(n) - F.size(F.array_distinct(n))).cast("long"))
        .withColumn("n_repeat_words", repeated_words(F.col("_words")).cast("long"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return df.withColumn("base_failed", failed).drop("_words")


def _with_lines(documents: DataFrame) -> DataFrame:
    """One row per document with its host, identity and non-blank lines as
    ``(hash, chars)``."""
    lines = F.expr("filter(split(text, '\\n'), line -> btrim(line) != '')")
    return documents.select(
        "doc_id",
        F.xxhash64("text").alias("_text_hash"),
        F.coalesce("source", F.lit("")).alias("host"),
        lines.alias("_lines"),
    ).withColumn("_lines", F.expr(f"transform(_lines, line -> struct({_LINE_HASH} as hash, length(line) as chars))"))


def _hashed_lines(documents: DataFrame) -> DataFrame:
    """``(host, _text_hash, hash, words)`` per line; ``words`` are the hashes
    of its words."""
    words = F.expr("transform(split(lower(btrim(line)), '\\\\s+'), word -> xxhash64(word))")
    return (
        documents.select(
            F.coalesce("source", F.lit("")).alias("host"),
            F.xxhash64("text").alias("_text_hash"),
            F.explode(F.split("text", "\n")).alias("line"),
        )
        .filter("btrim(line) != ''")
        .select("host", "_text_hash", F.expr(_LINE_HASH).alias("hash"), words.alias("words"))
    )


def _ends(words: Column) -> Column:
    """Hashes of how a line starts and ends. One edit leaves one of them as it was."""
    n = F.size(words)
    reach = F.when(n < 4, n).otherwise(F.least(F.lit(4), F.floor(n / 2).cast("int")))
    return F.array(
        F.xxhash64(F.lit(0), F.slice(words, F.lit(1), reach)), F.xxhash64(F.lit(1), F.slice(words, n - reach + 1, reach))
    )


def frequent_lines(documents: DataFrame) -> DataFrame:
    """``(host, hash)`` of every line above its host's limit.

    A null ``source`` counts as a host of its own.
    """
    shared_root(documents.sparkSession)
    texts = documents.select(F.coalesce("source", F.lit("")).alias("host"), F.xxhash64("text").alias("_text_hash")).distinct()
    limits = texts.groupBy("host").agg((F.count(F.lit(1)) * MAX_LINE_PERCENT / 100).alias("limit"))

    def above_limit(rows: DataFrame) -> DataFrame:
        counts = rows.distinct().groupBy("host", "hash").agg(F.count(F.lit(1)).alias("documents"))
        counts = counts.filter(F.col("documents") > MIN_LINE_DOCUMENTS)
        return counts.join(limits, "host").filter("documents > limit").select("host", "hash")

    lines = _hashed_lines(documents)
    candidates = above_limit(lines.select("host", "hash", "_text_hash")).checkpoint(eager=True)
    return above_limit(_by_own_text(lines, candidates))


def _by_own_text(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """``(host, hash, variant)`` per candidate line and document that holds it.
    Near copies share a variant, as do all documents without text of their own."""
    candidates = broadcast_if_small(candidates, BROADCAST_ROWS)
    ends = (
        lines.join(candidates, ["host", "hash"], "left_semi")
        .select("host", F.explode(_ends(F.col("words"))).alias("end"))
        .distinct()
        .checkpoint(eager=True)
    )
    ends = broadcast_if_small(ends, BROADCAST_ROWS)
    marked = (
        lines.join(candidates.withColumn("frequent", F.lit(True)), ["host", "hash"], "left")
        .withColumn("_ends", _ends(F.col("words")))
        .withColumns({"_start": F.col("_ends")[0], "_end": F.col("_ends")[1]})
    )
    for side in ("_start", "_end"):
        known = ends.select("host", F.col("end").alias(side), F.lit(True).alias(f"{side}_known"))
        marked = marked.join(known, ["host", side], "left")
    own = F.col("frequent").isNull() & F.col("_start_known").isNull() & F.col("_end_known").isNull()
    runs = F.expr("transform(words, (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2)))")
    least = bind(runs, lambda r: F.array(*[F.array_min(F.transform(r, lambda h, m=m: h.bitwiseXOR(F.lit(m)))) for m in _MASKS]))
    holders = (
        marked.select("host", "_text_hash", "hash", "frequent", F.when(own, least).alias("_least"))
        .groupBy("host", "_text_hash")
        .agg(
            F.collect_set(F.when(F.col("frequent"), F.col("hash"))).alias("_held"),
            *[F.min(F.col("_least")[i]).alias(f"_{i}") for i in range(len(_MASKS))],
        )
        .filter(F.size("_held") > 0)
        .withColumn("_keys", F.array(*[F.xxhash64(F.lit(k), *[f"_{i}" for i in t]) for k, t in enumerate(_TRIPLES)]))
        .select("host", "_text_hash", "_held", F.when(F.col("_0").isNotNull(), F.col("_keys")).alias("_keys"))
        .checkpoint(eager=True)
    )
    # A document goes by the key that most others have too.
    keys = holders.select("host", "_text_hash", F.explode("_keys").alias("key"))
    common = keys.groupBy("host", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").checkpoint(eager=True)
    chosen = (
        keys.join(broadcast_if_small(common, BROADCAST_ROWS), ["host", "key"])
        .groupBy("host", "_text_hash")
        .agg(F.max(F.struct("n", "key"))["key"].alias("_shared"))
    )
    variant = F.when(F.col("_keys").isNull(), F.lit(0)).otherwise(F.coalesce("_shared", "_text_hash"))
    return holders.join(chosen, ["host", "_text_hash"], "left").select(
        "host", F.explode("_held").alias("hash"), variant.alias("variant")
    )


def boilerplate(documents: DataFrame) -> DataFrame:
    """Per document with boilerplate: ``doc_id``, the hash of its text, the
    hashes of its lines to remove (``removed_lines``) and whether that leaves
    it ``depleted``. Of the depleted documents of a host that have the same least
    line hash, the longest is ``spared``.

    Rows that repeat a document are summed together, which leaves shares as
    they are.
    """
    frequent = broadcast_if_small(frequent_lines(documents).checkpoint(eager=True).withColumn("frequent", F.lit(True)), BROADCAST_ROWS)
    lines = _with_lines(documents).select(*_DOC, "host", F.inline("_lines"))
    held = F.when(F.col("frequent"), F.col("hash"))
    found = (
        lines.join(frequent, ["host", "hash"], "left")
        .groupBy(*_DOC)
        .agg(
            F.sum("chars").alias("_chars"),
            F.sum(F.when(F.col("frequent"), F.col("chars"))).alias("_removed"),
            F.collect_set(held).alias("removed_lines"),
            F.min(F.when(F.col("frequent"), F.struct("hash", "host"))).alias("_least"),
        )
        .filter("_removed > 0")
        .withColumn("depleted", 100 * F.col("_removed") > MAX_REMOVED_PERCENT * F.col("_chars"))
        .checkpoint(eager=True)
    )
    longest = F.max_by(F.struct(*_DOC), F.struct("_chars", F.col("_text_hash"), -F.col("doc_id"))).alias("_kept")
    spared = found.filter("depleted").groupBy("_least").agg(longest).select("_kept.*").toDF("_id", "_hash")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    return found.join(spared, same, "left").select(
        *_DOC, "removed_lines", "depleted", F.col("_hash").isNotNull().alias("spared")
    )


def judge(documents: DataFrame) -> DataFrame:
    """``documents`` with the columns of ``text_metrics``, ``clean_text`` (the
    text without boilerplate lines), ``kept``, false if the base rules fail or
    boilerplate depletes the document, and ``spared``, true for one document of
    those that are depleted by the same lines.

    Every row comes back once; repeated rows get equal verdicts and an empty
    table gives an empty result. Other columns may have any name; those with the
    name of a result are replaced.
    """
    others = OtherColumns(documents, "doc_id", "text", "source")
    found = boilerplate(others.packed).withColumnsRenamed({"doc_id": "_found_id", "_text_hash": "_found_hash"})
    judged = text_metrics(others.packed).withColumn("_text_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_found_id")) & (F.col("_text_hash") == F.col("_found_hash"))
    clean = F.expr(
        f"""if(removed_lines is null, text, array_join(filter(
            split(text, '\\n'), line -> not array_contains(removed_lines, {_LINE_HASH})), '\n'))"""
    )
    metrics = [c for c in judged.columns if c not in (*others.packed.columns, "_text_hash")]
    return judged.join(found, same, "left").select(
        *others.restored(*metrics, "clean_text", "kept", "spared"),
        *metrics,
        clean.alias("clean_text"),
        (~F.col("base_failed") & ~F.coalesce("depleted", F.lit(False))).alias("kept"),
        (~F.col("base_failed") & F.coalesce("spared", F.lit(False))).alias("spared"),
    )
