"""Vocabulary numbering and per-term joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from prosaic.operators import dfm


def test_row_index_matches_a_global_order_across_partitions(spark):
    rng = np.random.default_rng(5)
    rows = [(f"t{i:04d}", int(d)) for i, d in enumerate(rng.integers(1, 30, 900))]
    df = spark.createDataFrame(rows, "term string, df long")
    got = dfm.row_index(df, [F.col("df").desc(), F.col("term")], "idx", partitions=7).toPandas()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted(got["idx"]) == list(range(1, 901))
    by_idx = got.sort_values("idx")
    assert list(zip(by_idx["term"], by_idx["df"])) == want


def test_vocabulary_trims_by_share_and_numbers_by_frequency(spark):
    counts = spark.createDataFrame([(1, "a", 2), (2, "a", 1), (3, "a", 1), (1, "b", 1), (2, "b", 4), (3, "c", 1)],
                                   "doc long, term string, n long")
    vocab = dfm.vocabulary(counts, "doc", F.lit(4), min_share=0.5).orderBy("idx").collect()
    assert [(r["term"], r["df"], r["total"], r["idx"]) for r in vocab] == [("a", 3, 4, 1), ("b", 2, 5, 2)]


def test_map_terms_keeps_only_mapped_terms(spark):
    counts = spark.createDataFrame([(1, "runs", 2), (1, "ran", 1), (2, "xyz", 1)], "doc long, term string, n long")
    stems = spark.createDataFrame([("runs", "run"), ("ran", "ran")], "term string, stem string")
    got = sorted((r["doc"], r["stem"], r["n"]) for r in dfm.map_terms(counts, stems).collect())
    assert got == [(1, "ran", 1), (1, "run", 2)]


def test_unique_documents_are_counted_without_grouping(spark):
    docs = spark.createDataFrame([(1, ["b", "a", "b"]), (2, []), (3, None), (4, ["é", "a", "é", "é"])], "id int, words array<string>")
    counts = dfm.term_counts(docs, "id", F.col("words"), unique_ids=True)
    assert sorted(map(tuple, counts.collect())) == [(1, "a", 1), (1, "b", 2), (4, "a", 1), (4, "é", 3)]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan


def test_documents_in_several_rows_are_added_up(spark):
    docs = spark.createDataFrame([(1, ["a", "b"]), (1, ["a"])], "id int, words array<string>")
    assert sorted(map(tuple, dfm.term_counts(docs, "id", F.col("words")).collect())) == [(1, "a", 2), (1, "b", 1)]
