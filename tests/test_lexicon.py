"""Dictionary categories counted per document."""

from __future__ import annotations

from pyspark.sql import functions as F

from prosaic.operators import lexicon as lx


def test_categories_are_counted_without_joins(spark):
    docs = spark.createDataFrame([(1, "Losses and a loss, losing gains", "x"), (2, None, "y"), (3, "123", None)], "id int, text string, kind string")
    words = spark.createDataFrame([("loss*", "bad"), ("losses", "bad"), ("los*", "any"), ("gains", "good"), ("gain", "good")],
                                  "term string, category string")
    table = lx.category_table(docs, "id", F.col("text"), words, keep=("kind",))
    assert sorted(map(tuple, table.filter("id = 1").collect())) == [
        (1, "any", 3, 6, 0.5, "x"), (1, "bad", 2, 6, 2 / 6, "x"), (1, "good", 1, 6, 1 / 6, "x")]
    assert {(r.id, r.n, r.words, r.share) for r in table.filter("id > 1").collect()} == {(2, 0, 0, None), (3, 0, 0, None)}
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_polarity_is_counted_within_its_text(spark):
    docs = spark.createDataFrame([(1, "Good, good and bad food", 5.0), (2, None, 4.0), (3, "123", None)], "id int, text string, stars double")
    words = spark.createDataFrame([("pm", " Good", "p", 1.0), ("pm", "bad", "n", -0.5), ("pm", "foo*", "p", 1.0), ("pm", "and", "x", 0.0), ("pm", "food", "x", None)],
                                  "lexicon string, term string, category string, weight double")
    table = lx.polarity_net(docs, "id", F.col("text"), words, "pm", keep=("stars",))
    assert sorted(map(tuple, table.collect())) == [(1, 2, 1, 5, 0.2, 5.0), (2, 0, 0, 0, None, 4.0), (3, 0, 0, 0, None, None)]
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
