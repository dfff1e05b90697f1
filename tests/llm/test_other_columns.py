"""Columns that operators pass on may have the names they use inside."""

import pytest
from pyspark.sql import functions as F

from quorum.llm import decontamination, ngram_join, quality_rules, url_rules

INSIDE = [
    "depleted", "removed_lines", "frequent", "hash", "host", "_words", "_text_hash", "_found_id", "text_hash", "hits",
    "items", "n_hit", "_bad_id", "_hit_id", "_pieces", "_first", "found", "_host", "_path", "_rest", "_id", "_hash",
    "_group", "_alone", "component_id", "node", "a.b",
]
PASSAGE = " ".join(f"exam{i}" for i in range(13))


def benchmark(spark):
    return spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")


@pytest.mark.parametrize(
    "operator",
    [
        quality_rules.judge,
        ngram_join.drop_near_duplicates,
        lambda df: decontamination.drop_contaminated(df, benchmark(df.sparkSession)),
        lambda df: decontamination.remove_spans(df, benchmark(df.sparkSession)),
        lambda df: url_rules.judge_urls(
            df, df.sparkSession.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")
        ),
    ],
    ids=["judge", "drop_near_duplicates", "drop_contaminated", "remove_spans", "judge_urls"],
)
def test_names_do_not_clash(spark, operator):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(30)), "s", f"http://a{i}.com/x") for i in range(3)]
    rows.append((9, PASSAGE, "s", None))
    plain = spark.createDataFrame(rows, "doc_id long, text string, source string, url string")
    more = plain.withColumns({name: F.lit(name) for name in INSIDE})
    before, after = operator(plain), operator(more)
    results = [f"`{c}`" for c in before.columns]
    assert sorted(before.collect()) == sorted(after.select(*results).collect())
    passed_on = [c for c in INSIDE if c not in before.columns]
    assert {tuple(r) for r in after.select(*[f"`{c}`" for c in passed_on]).collect()} == {tuple(passed_on)}
