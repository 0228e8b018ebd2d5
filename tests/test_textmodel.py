"""Sparse design rows of texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from prosaic.operators import textmodel


def test_sparse_rows_are_counted_within_their_row(spark):
    docs = spark.createDataFrame([(1, "b a b x", 2.0), (2, None, 3.0), (3, "x", None)], "id long, text string, y double")
    vocab = spark.createDataFrame([("b", 2), ("a", 1)], "term string, idx int")
    found = textmodel.sparse_rows(docs, "id", F.split("text", " "), vocab, keep=("y",))
    assert {tuple(r) for r in found.select("id", "y", F.to_json(F.struct("idx", "val"))).collect()} == {
        (1, 2.0, '{"idx":[0,1],"val":[1.0,2.0]}'), (2, 3.0, '{"idx":[],"val":[]}'), (3, None, '{"idx":[],"val":[]}')}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Join" not in plan
    empty = textmodel.sparse_rows(docs, "id", F.split("text", " "), vocab.limit(0)).collect()
    assert [(r.idx, r.val) for r in empty] == [([], [])] * 3


def test_fits_on_sets_of_columns_are_those_of_their_own_designs(spark):
    rng = random.Random(5)
    rows = [(i, i % 3, float(x[0] - x[3] + rng.random()), x) for i in range(120) for x in [[rng.random() for _ in range(4)]]]
    design = spark.createDataFrame(rows, "id long, fold int, y double, val array<double>").withColumn("idx", F.sequence(F.lit(0), F.lit(3)))
    fits, lo, hi = textmodel.fit_column_sets(design, 4, {"first": range(2), "last": range(2, 4), "all": range(4)})
    for name, start, n in (("first", 1, 2), ("last", 3, 2), ("all", 1, 4)):
        own = design.withColumn("val", F.slice("val", start, n)).withColumn("idx", F.sequence(F.lit(0), F.lit(n - 1)))
        want, *ends = textmodel.fit_lasso_design(own, n)
        assert ends == [lo, hi]
        for rule in ("min", "1se"):
            assert np.allclose(np.append(*fits[name].coef(rule)), np.append(*want.coef(rule)))
