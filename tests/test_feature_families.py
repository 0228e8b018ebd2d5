"""Models of named feature families, sentiment with other lexicons, stems against lemmas. Texts and counts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from prosaic.operators import feature_families as ff
from prosaic.operators import lexicon as lx
from prosaic.plans import dictionary_jobs, politeness_models, text_model_jobs
from prosaic.sources.tables import read_table


@pytest.fixture(scope="module")
def rated(spark):
    """Labels that follow 2 x (word, thank) - 3 x (marker, thank): the same term in two families."""
    rng = np.random.default_rng(4)
    words, markers, noise = rng.poisson(1, 400), rng.poisson(1, 400), rng.poisson(1, 400)
    docs = spark.createDataFrame([(i, float(10 + 2 * w - 3 * m)) for i, (w, m) in enumerate(zip(words.tolist(), markers.tolist()))],
                                 "id long, y double")
    table = lambda term, n: [(i, term, int(x)) for i, x in enumerate(n) if x]
    frame = lambda rows: spark.createDataFrame(rows, "id long, term string, n long")
    counts = ff.family_counts({"word": frame(table("thank", words) + table("other", noise) + [(3, "rare", 1)]),
                               "marker": frame(table("thank", markers))}, "id")
    return docs, counts


def test_families_keep_equal_terms_apart(rated):
    docs, counts = rated
    features = ff.frequent_features(counts, 400, {"word": 0.01})
    assert {tuple(r) for r in features.collect()} == {("word", "thank"), ("word", "other"), ("marker", "thank")}
    model = ff.fit_families(docs, "id", "y", counts, features, "min")
    found = {(r.family, r.term): r.coef for r in model.coefs.collect()}
    left = np.sqrt(0.001 * docs.agg(F.var_pop("y")).first()[0])  # the path ends when 99.9 % of the variance is explained
    assert model.n_features == 3 and abs(found["word", "thank"] - 2) < left and abs(found["marker", "thank"] + 3) < left
    errors = ff.predict_families(model, docs, "id", counts).join(docs, "id").select((F.col("pred") - F.col("y")).alias("e"))
    assert errors.count() == 400 and errors.agg(F.avg(F.col("e") * F.col("e"))).first()[0] < (1.5 * left) ** 2
    means = {(r.family, r.term): r["mean"] for r in ff.with_mean_counts(model.coefs, counts, 400).collect()}
    total = counts.filter("family = 'marker'").agg(F.sum("n")).first()[0]
    assert means["marker", "thank"] == total / 400


def test_coefficients_of_other_counts_stop_the_job(spark, rated):
    coefs = spark.createDataFrame([("word", "thank", 1.0), ("word", "unseen", 1.0)], "family string, term string, coef double")
    with pytest.raises(ValueError, match="1 have no mean count"):
        ff.with_mean_counts(coefs, rated[1], 400)


def test_model_without_features_predicts_the_mean(rated):
    docs, counts = rated
    model = ff.fit_families(docs, "id", "y", counts, counts.filter("family = 'none'"))
    assert model.n_features == 0 and abs(model.intercept - docs.agg(F.avg("y")).first()[0]) < 1e-9 and model.coefs.count() == 0


def test_politeness_model_of_ratings(spark, sf001, tmp_path):
    out = str(tmp_path / "coefficients")
    got = {r.feature_set: r for r in politeness_models.politeness_rating_model(spark, sf001, out=out).collect()}
    older, newer = text_model_jobs.ratings_by_time(spark, sf001)
    assert set(got) == {"ngrams", "politeness", "both"}
    assert {(r.n_train, r.n_test) for r in got.values()} == {(older.count(), newer.count())}
    assert got["both"].n_features == got["ngrams"].n_features + got["politeness"].n_features > got["politeness"].n_features > 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["family", "term", "coef", "mean"] and stored.filter("mean is null or coef = 0").count() == 0


def test_lexicon_benchmark_agrees_with_single_scores(spark, sf0001):
    got = {(r.lexicon, r.method): tuple(r)[2:] for r in dictionary_jobs.sentiment_lexicon_benchmark(spark, sf0001).collect()}
    assert len(got) == 4 and len({r[0] for r in got.values()}) == 1
    assert got["polarity_pm", "words"] == tuple(dictionary_jobs.kendall_accuracy(spark, sf0001).first())
    assert lx.entries(read_table(spark, sf0001, "lexicon_terms"), "tone_fin").count() > 0 and got["tone_fin", "grammar"][1] is not None
