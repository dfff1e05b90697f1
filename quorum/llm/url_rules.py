"""Allow and block rules for URLs, matched by one sorted sweep.

A rule covers a host with all its subdomains, and the paths that start with
its own. The key of a URL is its path's beginning followed by its host labels
in reverse, so everything a rule covers lies in one interval of keys. Rules on
paths of one length are nested or apart. So a sweep over the sorted keys needs
only the stack of rules that are open, and the topmost is the one that applies.

The rules alone are swept first. That turns them into borders, each with the
rule that applies from there on. URLs and borders are then sorted together in
range partitions, where each URL takes the last border before it; the first
URLs of a partition take it from the partitions before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm.text import OtherColumns
from quorum.operators.ordering import range_partition_checkpoint

DEFAULT_VERDICT = "allow"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` and ``path`` of ``url``, both empty if it is
    null or has no ``://``."""
    rest = F.expr("if(instr(url, '://') > 0, substr(url, instr(url, '://') + 3), '')")
    host = F.regexp_extract("_rest", r"^[^/?#]*", 0)
    return (
        pages.withColumn("_rest", F.coalesce(rest, F.lit("")))
        .withColumn("host", F.translate(host, _UPPER, _LOWER))
        .withColumn("path", F.regexp_extract(F.expr("substr(_rest, length(host) + 1)"), r"^[^?#]*", 0))
        .drop("_rest")
    )


def _key(path, host):
    """``path``, then the labels of ``host`` from the last on, each ended by a
    character below all that occur in names."""
    labels = F.array_join(F.reverse(F.split(host, r"\.")), "\x01")
    return F.concat(path, F.lit("\x00"), labels, F.lit("\x01"))


def rule_borders(rules: DataFrame) -> DataFrame:
    """``(size, key, rule, verdict)`` for each place in the order of keys where
    another rule, or none, begins to apply; ``size`` is the rule path's length.

    Of rules with the same host and path one counts, block before allow.
    """
    distinct = (
        rules.groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(F.length("path").alias("size"), _key(F.col("path"), F.col("host")).alias("key"),
                F.concat("host", "path").alias("rule"), "verdict")
    )
    # A rule opens at its key and closes after the last key that starts with it.
    events = distinct.select("*", F.lit(1).alias("step")).union(
        distinct.select("size", F.concat("key", F.lit("\U0010ffff")), F.lit(None), F.lit(None), F.lit(-1))
    )
    events = events.withColumn("depth", F.expr("sum(step) over (partition by size order by key rows unbounded preceding)"))
    # Once the stack is back at a depth, its top is the last rule pushed to that depth.
    top = "last({}, true) over (partition by size, depth order by key rows unbounded preceding)"
    return events.select(
        "size",
        "key",
        F.expr(f"if(depth > 0, {top.format('rule')}, null)").alias("rule"),
        F.expr(f"if(depth > 0, {top.format('verdict')}, null)").alias("verdict"),
    )


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that applies (host and
    path, null if none does) and its ``verdict``, else ``allow``.

    ``rules`` has ``host``, ``path`` and ``verdict``. Of several rules that fit
    the longest wins; of equally long ones the one with the longer path. Every
    row comes back once, repeated rows included; an empty table gives an empty
    result. Columns of ``pages`` with the names of the results are replaced.
    """
    borders = rule_borders(rules)
    sizes = [r["size"] for r in rules.select(F.length("path").alias("size")).distinct().collect()]
    others = OtherColumns(pages, "url")
    urls = split_url(pages.select("url")).select("host", "path").distinct()
    starts = F.array(*[F.lit(n) for n in sizes]).cast("array<int>")
    keyed = urls.withColumn("size", F.explode(starts)).filter("length(path) >= size")
    points = keyed.select(
        "size", _key(F.expr("substr(path, 1, size)"), F.col("host")).alias("key"), "host", "path",
        F.lit(None).cast("struct<rule:string,verdict:string>").alias("border"),
    ).union(borders.select("size", "key", F.lit(None), F.lit(None), F.struct("rule", "verdict")))
    # At equal keys the border comes first, as the rule covers its own key.
    order = [F.col("size"), F.col("key"), F.col("border").isNull(), F.col("host"), F.col("path")]
    ranged = range_partition_checkpoint(points, order)
    last = "last(border, true) over (partition by _range_part order by size, key, border is null rows unbounded preceding)"
    carried = (
        ranged.filter("border is not null")
        .groupBy("_range_part")
        .agg(F.max_by("border", F.struct("size", "key")).alias("last"))
    )
    # One row per range partition.
    parts = ranged.select("_range_part").distinct().join(F.broadcast(carried), "_range_part", "left")
    before = "last(last, true) over (order by _range_part rows between unbounded preceding and 1 preceding)"
    found = (
        ranged.withColumn("found", F.expr(last))
        .filter("border is null")
        .join(F.broadcast(parts.select("_range_part", F.expr(before).alias("before"))), "_range_part")
        .withColumn("found", F.coalesce("found", "before"))
        .groupBy("host", "path")
        .agg(F.max_by("found", F.expr("if(found.rule is null, null, struct(length(found.rule), size))")).alias("found"))
        .withColumnsRenamed({"host": "_host", "path": "_path"})
    )
    judged = split_url(others.packed)
    return judged.join(found, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left").select(
        *others.restored("host", "path", "rule", "verdict"), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
    )
