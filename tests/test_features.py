"""The feature pipeline, stems and distinctive words on hand-worked rows."""

from __future__ import annotations

import pytest

from prosaic.functions.stem import stem
from prosaic.operators import dfm


@pytest.mark.parametrize("word,want", [
    ("running", "run"), ("ponies", "poni"), ("happily", "happili"), ("relational", "relat"), ("generously", "generous"),
    ("hopping", "hop"), ("hoping", "hope"), ("dying", "die"), ("sky", "sky"), ("agreed", "agre"), ("national", "nation")])
def test_stems(word, want):
    assert stem(word) == want


def counted(df):
    return {(r.id, r.term): r.n for r in df.collect()}


def test_feature_pipeline(spark):
    docs = spark.createDataFrame([(1, "We’re not hoping! Tests can't fail; tests failed."), (2, None), (3, "")], "id int, text string")
    got = counted(dfm.feature_counts(docs, "id", ns=(1, 2), stop_words=["we", "are", "not"], contractions=True))
    assert got == {(1, "hope"): 1, (1, "test"): 2, (1, "can"): 1, (1, "fail"): 2, (1, "hope_test"): 1, (1, "test_can"): 1,
                   (1, "can_fail"): 1, (1, "fail_test"): 1, (1, "test_fail"): 1}
    kept = counted(dfm.feature_counts(docs, "id", stems=False, lower=False, punctuation=True, keep_words=["Tests", "!", "tests"]))
    assert kept == {(1, "Tests"): 1, (1, "!"): 1, (1, "tests"): 1}
