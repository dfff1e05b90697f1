"""Comparing two versions of a table."""

from quorum.operators.comparison import differing_records


def test_differing_records(spark):
    schema = "a string, id bigint, b array<int>"
    left = spark.createDataFrame([("x", 1, [1]), (None, 2, None), ("é", 3, []), ("x ", 4, [1]), (None, 5, None)], schema)
    right = spark.createDataFrame([("x", 1, [1]), (None, 2, None), ("e", 3, None), ("x", 4, [1]), (None, 6, None)], schema)

    def found(table, export):
        return {r.id: (r.status, r.changed_columns) for r in differing_records(table, export, "id").collect()}

    assert found(left, right) == {3: ("changed", ["a", "b"]), 4: ("changed", ["a"]), 5: ("missing", []), 6: ("extra", [])}
    assert found(right, left) == {3: ("changed", ["a", "b"]), 4: ("changed", ["a"]), 5: ("extra", []), 6: ("missing", [])}
    assert found(left, left) == {}


def test_as_many_tasks_compare_as_the_table_was_dealt_over(spark):
    table = spark.range(1000).selectExpr("id", "id % 7 as a")
    got = differing_records(table.repartition(20, "id").dropDuplicates(["id"]), table.filter("id % 2 = 0"), "id")
    assert got.count() == 500
    assert got.rdd.getNumPartitions() == 20
