"""Properties of the model jobs' outputs on the small tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from prosaic.plans import common as c
from prosaic.plans import text_model_jobs as tmj


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_lasso_path_starts_empty_and_marks_both_rules(spark, sf):
    path = tmj.lasso_cv_path(spark, sf).toPandas().sort_values("lambda", ascending=False)
    assert path["nonzero"].iloc[0] == 0
    assert set(path["chosen"].dropna()) <= {"min", "1se"}
    assert "min" in set(path["chosen"].dropna()) or (path["chosen"] == "1se").sum() == 1
    chosen = path.dropna(subset=["chosen"])
    best = path["cv_mean"].min()
    assert chosen["cv_mean"].min() == pytest.approx(best)


def test_scoring_after_cutoff_covers_every_later_review(spark, sf):
    scored = tmj.score_new_reviews(spark, sf)
    later = c.reviews_with_text(spark, sf).filter(F.col("loaded_at") >= F.to_timestamp(F.lit("2020-01-01 00:00:00")))
    assert scored.count() == later.count()
    assert scored.filter(F.col("pred").isNull()).count() == 0
