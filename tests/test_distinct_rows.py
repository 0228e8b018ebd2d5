"""One row per key, in tasks whose number follows the table."""

from __future__ import annotations

from prosaic.plans import common


def test_tasks_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 10)
    table = spark.range(300).selectExpr("id % 150 as id", "concat('text ', id % 150) as text")
    found = common.one_per_key(table, "id")
    assert sorted(map(tuple, found.collect())) == [(i, f"text {i}") for i in range(150)]
    assert found.rdd.getNumPartitions() == 30
    # rows are sorted after they are dealt out, never before
    plan = common.one_per_key(table, "id")._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Sort ") < plan.index("Exchange")
    assert common.one_per_key(table.limit(20), "id").count() == 20
