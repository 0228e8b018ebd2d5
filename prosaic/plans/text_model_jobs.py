"""Jobs that fit lasso models on review, complaint and course-rating text."""

from __future__ import annotations

import os
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prosaic.functions import text as tx
from prosaic.operators import dfm, embed, kendall
from prosaic.operators import lasso as ls
from prosaic.operators import textmodel as tm
from prosaic.operators.checked_join import checked_join
from prosaic.operators.sentiment import valence_sentiment
from prosaic.plans import common as c
from prosaic.session import cut_lineage, new_folder
from prosaic.sources.files import course_ratings_features
from prosaic.sources.tables import read_table

SEED = 42


def _terms(spark, root, text: str = "text", stop_words: bool = False):
    """1- and 2-grams of letter tokens (case-insensitive), without stop words unless ``stop_words``."""
    return dfm.ngram_terms(F.col(text), (1, 2), [] if stop_words else c.stop_words(spark, root), letters_only=True)


def _acc_row(pred: DataFrame, labels: DataFrame, id_col: str, label: str) -> DataFrame:
    return tm.accuracy(pred, labels, id_col, label)


def stars_run(spark: SparkSession, root: str, seed: int = SEED):
    """Shared stars model: split distinct reviews with text, fit on the training half."""
    docs = c.reviews_with_text(spark, root).select("review_id", "stars", "text")
    train, test = tm.split_docs(docs, "review_id", seed)
    run = tm.train_text_lasso(train, "review_id", _terms(spark, root), "stars")
    return docs, train, test, run


def review_stars_text_model(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Non-zero word coefficients of the stars model, their training frequency and held-out accuracy."""
    docs, train, test, run = stars_run(spark, root, seed)
    pred = tm.predict_text(run, test, "review_id", _terms(spark, root))
    acc = _acc_row(pred, test, "review_id", "stars").select("acc").first()["acc"]
    freq = run.vocab.select("term", (F.col("total") / F.lit(run.n_train)).alias("freq"))
    return run.coefs.join(freq, "term").select("term", "coef", "freq", F.lit(acc).cast("double").alias("acc"))


def coefficient_table(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Non-zero coefficients of the stars model rounded half-even to 3 decimals, with mean frequency."""
    docs, train, test, run = stars_run(spark, root, seed)
    freq = run.vocab.select("term", (F.col("total") / F.lit(run.n_train)).alias("freq"))
    out = checked_join(run.coefs, freq, "term", "mean count").select("term", F.bround("coef", 3).alias("coef"), "freq")
    return out.filter(F.col("coef") != 0)


def lasso_cv_path(spark: SparkSession, root: str, nfolds: int = 10) -> DataFrame:
    """Cross-validated lasso path for stars on all reviews' n-grams, one row per lambda."""
    docs = c.reviews_with_text(spark, root).select("review_id", "stars", "text")
    run = tm.train_text_lasso(docs, "review_id", _terms(spark, root), "stars", nfolds=nfolds, clip=False)
    f = run.fit
    rows = []
    for i, lam in enumerate(f.lambdas):
        chosen = "min" if i == f.i_min else ("1se" if i == f.i_1se else None)
        rows.append((float(lam), float(f.cv_mean[i]), float(f.cv_se[i]), int(f.nonzero[i]), chosen))
    return spark.createDataFrame(rows, "lambda double, cv_mean double, cv_se double, nonzero bigint, chosen string")


def _priced_reviews(spark, root):
    r = c.reviews_with_text(spark, root).select("review_id", "business_id", "stars", "text")
    b = c.businesses(spark, root).select("business_id", c.price_of("restaurants_price_range2").alias("price"))
    return r.join(b, "business_id").filter(F.col("price").isNotNull())


def review_price_text_model(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Price level from review text: sizes, features and held-out rank accuracy."""
    docs = _priced_reviews(spark, root)
    train, test = tm.split_docs(docs, "review_id", seed)
    run = tm.train_text_lasso(train, "review_id", _terms(spark, root), "price")
    pred = tm.predict_text(run, test, "review_id", _terms(spark, root))
    acc = _acc_row(pred, test, "review_id", "price")
    return acc.select(F.lit(run.n_train).cast("long").alias("n_train"), F.col("n").alias("n_test"),
                      F.lit(run.p).cast("long").alias("n_features"), "acc", "lower", "upper")


def _context_runs(spark, root, seed):
    docs = _priced_reviews(spark, root).withColumn(
        "context", F.when(F.col("price") == 1, "low").when(F.col("price") > 2, "high"))
    out = {}
    for ctx in ("low", "high"):
        part = docs.filter(F.col("context") == ctx).select("review_id", "stars", "text")
        train, test = tm.split_docs(part, "review_id", seed)
        out[ctx] = (train, test, tm.train_text_lasso(train, "review_id", _terms(spark, root), "stars"))
    return out


def price_transfer_matrix(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Stars models trained on cheap and on expensive businesses, scored on both test halves."""
    runs = _context_runs(spark, root, seed)
    rows = None
    for tr in ("low", "high"):
        for te in ("low", "high"):
            test = runs[te][1]
            pred = tm.predict_text(runs[tr][2], test, "review_id", _terms(spark, root))
            acc = _acc_row(pred, test, "review_id", "stars").select(
                F.lit(tr).alias("train_context"), F.lit(te).alias("test_context"), F.col("n").alias("n_test"), "acc")
            rows = acc if rows is None else rows.unionByName(acc)
    return rows


def coefficient_comparison(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Word coefficients of the cheap- and expensive-context stars models side by side."""
    runs = _context_runs(spark, root, seed)
    low = runs["low"][2].coefs.select("term", F.col("coef").alias("coef_low"))
    high = runs["high"][2].coefs.select("term", F.col("coef").alias("coef_high"))
    j = low.join(high, "term", "full")
    return j.select("term", F.coalesce("coef_low", F.lit(0.0)).alias("coef_low"),
                    F.coalesce("coef_high", F.lit(0.0)).alias("coef_high"))


def ratings_by_time(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Usable course ratings before 2012, and those of 2012 and later."""
    r = read_table(spark, root, "course_ratings").filter(
        F.col("comments").isNotNull() & F.col("student_star").isNotNull() & F.col("post_date").isNotNull())
    r = course_ratings_features(r)
    return r.filter(F.col("year") < "2012"), r.filter(F.col("year") >= "2012")


def course_phrase_features(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Stemmed 1- and 2-grams of course comments in the vocabulary of the older ratings.

    The vocabulary, terms in at least ``min_share`` of the ratings before
    2012, is stored; later ratings are expressed in it and never change it.
    """
    older, newer = ratings_by_time(spark, root)
    rows = older.withColumn("part", F.lit("train")).unionByName(newer.withColumn("part", F.lit("test")))
    counts = dfm.feature_counts(rows.withColumn("_key", F.struct("rating_id", "part")), "_key", "comments", (1, 2),
                                stop_words=c.stop_words(spark, root), contractions=True)
    counts = cut_lineage(counts.select("_key.rating_id", "_key.part", "term", "n"))
    vocab = dfm.vocabulary(counts.filter("part = 'train'"), "rating_id", F.lit(older.count()), min_share)
    path = new_folder(spark, "phrase_vocabulary")
    vocab.write.parquet(path)
    return dfm.map_terms(counts, spark.read.parquet(path).select("term")).select("rating_id", "term", "part", "n")


def course_rating_time_transfer(spark: SparkSession, root: str) -> DataFrame:
    """Course-rating stars from comment n-grams: train before 2012, test 2012 and later."""
    train, test = ratings_by_time(spark, root)
    terms = _terms(spark, root, "comments", stop_words=True)
    run = tm.train_text_lasso(train, "rating_id", terms, "student_star")
    pred = tm.predict_text(run, test, "rating_id", terms)
    acc = _acc_row(pred, test, "rating_id", "student_star")
    return acc.select(F.lit(run.n_train).cast("long").alias("n_train"), F.col("n").alias("n_test"),
                      "acc", "lower", "upper")


def score_new_reviews(spark: SparkSession, root: str, cutoff: str = "2020-01-01 00:00:00",
                      out: str | None = None, seed: int = SEED) -> DataFrame:
    """Train the stars model on reviews loaded before the cut-off, save it, score later reviews.

    The saved objects are the coefficient table (term, coef) and a one-row
    intercept table; scoring reads only those.
    """
    docs = c.reviews_with_text(spark, root)
    before = docs.filter(F.col("loaded_at") < F.to_timestamp(F.lit(cutoff))).select("review_id", "stars", "text")
    after = docs.filter(F.col("loaded_at") >= F.to_timestamp(F.lit(cutoff))).select("review_id", "text")
    run = tm.train_text_lasso(before, "review_id", _terms(spark, root), "stars")
    out = out or new_folder(spark, "stars_model")
    run.vocab.select("term", "idx", "df").write.parquet(os.path.join(out, "vocabulary"))
    run.coefs.select("term", "coef").write.parquet(os.path.join(out, "coefficients"))
    spark.createDataFrame([(run.intercept,)], "intercept double").write.parquet(os.path.join(out, "intercept"))
    return score_with_saved_model(spark, out, after, "review_id", _terms(spark, root))


def score_with_saved_model(spark: SparkSession, model_dir: str, docs: DataFrame, id_col: str, terms) -> DataFrame:
    """Predictions from a saved coefficient table and intercept; unknown terms are ignored."""
    coefs = spark.read.parquet(os.path.join(model_dir, "coefficients"))
    b0 = spark.read.parquet(os.path.join(model_dir, "intercept")).first()["intercept"]
    counts = dfm.term_counts(docs, id_col, terms)
    s = counts.join(F.broadcast(coefs), "term").groupBy(id_col).agg(F.sum(F.col("n") * F.col("coef")).alias("s"))
    return docs.select(id_col).join(s, id_col, "left").select(
        id_col, (F.lit(b0) + F.coalesce("s", F.lit(0.0))).alias("pred"))


# --- embeddings as features -------------------------------------------------

def _vector_design(spark, root, docs: DataFrame, id_col: str, text: str, k: int = 1) -> tuple[DataFrame, int]:
    """(id, idx, val) dense rows of PCA-trimmed weighted word vectors."""
    v = read_table(spark, root, "word_vectors")
    d = embed.dimension(v)
    vecs = embed.mean_vectors(docs, id_col, tx.letter_runs(text), v, read_table(spark, root, "word_freqs"), d).cache()
    trimmed = embed.pca_trim(vecs, id_col, d, k)
    return trimmed.select(id_col, F.sequence(F.lit(0), F.lit(d - 1)).alias("idx"), F.col("vec").alias("val")), d


def _fit_predict_design(train_design: DataFrame, test_design: DataFrame, id_col: str, p: int,
                        labels: DataFrame, label: str, rule: str = "1se") -> tuple[DataFrame, ls.LassoFit]:
    """Lasso on prepared (id, idx, val) rows, at the lambda that ``rule`` picks; returns (id, pred) of the test rows."""
    d = tm.folds(train_design.join(labels.select(id_col, F.col(label).alias("y")), id_col), id_col)
    fit, lo, hi = tm.fit_lasso_design(d, p)
    b0, b = fit.coef(rule)
    return test_design.select(id_col, _prediction(b0, b, lo, hi).alias("pred")), fit


def _prediction(b0: float, b: np.ndarray, lo: float, hi: float, first: int = 0) -> F.Column:
    """Prediction of an (idx, val) row within the label range; the coefficients ``b`` are those of the columns from ``first``."""
    coef = F.array(*[F.lit(float(x)) for x in b]).cast("array<double>")
    parts = F.zip_with("idx", "val", lambda i, v: F.when(i.between(first, first + len(b) - 1), F.get(coef, i - first) * v).otherwise(0.0))
    raw = F.lit(b0) + F.aggregate(parts, F.lit(0.0), lambda s, x: s + x)
    return F.least(F.greatest(raw, F.lit(lo)), F.lit(hi))


def _ngram_design(spark, root, train, test, id_col, text, min_share=0.01, stop_words=False, keep=()):
    terms = _terms(spark, root, text, stop_words)
    vocab = dfm.vocabulary(dfm.term_counts(train, id_col, terms, unique_ids=True), id_col, F.lit(train.count()), min_share).cache()
    p = vocab.count()
    return tm.sparse_rows(train, id_col, terms, vocab, keep), tm.sparse_rows(test, id_col, terms, vocab, keep), p


def _concat_designs(a: DataFrame, b: DataFrame, id_col: str, offset: int) -> DataFrame:
    b2 = b.select(id_col, F.transform("idx", lambda i: i + offset).alias("idx2"), F.col("val").alias("val2"))
    kept = [name for name in a.columns if name not in (id_col, "idx", "val")]
    return a.join(b2, id_col).select(id_col, *kept, F.concat("idx", "idx2").alias("idx"), F.concat("val", "val2").alias("val"))


def _text_and_vector_models(spark, root, train: DataFrame, test: DataFrame, id_col: str, label: str, rule: str = "1se",
                            stop_words: bool = False) -> tuple[DataFrame, dict[str, int]]:
    """Lasso models on the n-grams of ``text``, on its word vector, and on both, which share one design.

    Returns the test rows' label and prediction of each model, and each model's number of features.
    """
    ng_tr, ng_te, p = _ngram_design(spark, root, train, test, id_col, "text", stop_words=stop_words, keep=(label,))
    vec, d = _vector_design(spark, root, train.unionByName(test), id_col, "text")
    sets = {"ngrams": range(p), "vectors": range(p, p + d), "both": range(p + d)}
    design = _concat_designs(ng_tr, vec, id_col, p).withColumnRenamed(label, "y")
    fits, lo, hi = tm.fit_column_sets(tm.folds(design, id_col), p + d, sets)
    predictions = [_prediction(*fits[name].coef(rule), lo, hi, columns.start).alias(name) for name, columns in sets.items()]
    return _concat_designs(ng_te, vec, id_col, p).select(label, *predictions).cache(), {name: len(columns) for name, columns in sets.items()}


def review_embedding_model(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Stars from PCA-trimmed weighted word vectors: held-out rank accuracy."""
    docs = c.reviews_with_text(spark, root).select("review_id", "stars", "text")
    design, d = _vector_design(spark, root, docs, "review_id", "text")
    train, test = tm.split_docs(docs.select("review_id", "stars"), "review_id", seed)
    pred, _ = _fit_predict_design(design.join(train, "review_id", "left_semi"),
                                  design.join(test, "review_id", "left_semi"), "review_id", d, docs, "stars")
    acc = _acc_row(pred, docs, "review_id", "stars")
    return acc.select(F.col("n").alias("n_test"), "acc", "lower", "upper")


def review_combined_model(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Stars from n-grams, from word vectors, and from both: features and held-out accuracy."""
    docs = c.reviews_with_text(spark, root).select("review_id", "stars", "text")
    train, test = tm.split_docs(docs, "review_id", seed)
    pred, widths = _text_and_vector_models(spark, root, train, test, "review_id", "stars")
    rows = [kendall.kendall_accuracy(pred, name, "stars").select(
        F.lit(name).alias("feature_set"), F.lit(width).cast("long").alias("n_features"), "acc") for name, width in widths.items()]
    return reduce(DataFrame.unionByName, rows)


def complaint_feature_benchmark(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Disputed credit-reporting complaints: rank accuracy of five feature sets.

    N-grams, word vectors and both go through a lasso at the lambda of the
    lowest cross-validation error. Word count and sentiment predict as they are.
    """
    comp = c.complaints(spark, root).filter(
        (F.lower(F.trim("product")) == "credit reporting") & F.col("narrative").isNotNull() &
        F.col("disputed").isNotNull()).select("complaint_id", "disputed", F.col("narrative").alias("text"))
    train, test = tm.split_docs(comp, "complaint_id", seed)
    fitted, _ = _text_and_vector_models(spark, root, train, test, "complaint_id", "disputed", "min", stop_words=True)
    accuracies = {name: kendall.kendall_accuracy(fitted, column, "disputed")
                  for name, column in {"ngrams": "ngrams", "vectors": "vectors", "ngrams_vectors": "both"}.items()}
    predictions = {}
    predictions["word_count"] = test.select("complaint_id", tx.count_letter_runs(F.col("text")).alias("pred"))
    _, sentiment = valence_sentiment(test, "complaint_id", F.col("text"), c.lexicons(spark, root))
    predictions["sentiment"] = sentiment.select("complaint_id", F.col("sentiment").alias("pred"))
    accuracies |= {name: _acc_row(pred, comp, "complaint_id", "disputed") for name, pred in predictions.items()}
    rows = [acc.select(F.lit(name).alias("feature_set"), "acc", "lower", "upper") for name, acc in accuracies.items()]
    return reduce(DataFrame.unionByName, rows)


def double_selection_effect(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Effect of the gender flag on stars controlling for words: post-double-selection lasso, then OLS."""
    from prosaic.operators import stats
    docs = c.reviews_with_text(spark, root).filter(F.col("male").isNotNull()).select("review_id", "stars", "male", "text")
    terms = dfm.ngram_terms(F.col("text"), (1,), [], letters_only=True)
    counts = dfm.term_counts(docs, "review_id", terms, unique_ids=True)
    n = docs.count()
    vocab = dfm.vocabulary(counts, "review_id", F.lit(n), min_share).cache()
    p = vocab.count()
    design = tm.folds(tm.sparse_rows(docs, "review_id", terms, vocab, keep=("stars", "male")), "review_id")
    grams = ls.fold_grams(design, p, ["stars", "male"])
    fit_y = ls.cv_lasso({f: ls.moments_from_gram(a, p, 0) for f, a in grams.items()})
    fit_d = ls.cv_lasso({f: ls.moments_from_gram(a, p, 1) for f, a in grams.items()})
    sel = sorted(set(np.nonzero(fit_y.coef("1se")[1])[0]) | set(np.nonzero(fit_d.coef("1se")[1])[0]))
    total = sum(grams.values())
    # regressors: male (column p+1) then the selected words; target stars (column p)
    cols = [p + 1] + list(sel)
    m = ls.Moments(total[np.ix_(cols, cols)], total[cols, p], total[cols, -1], float(total[p, p]),
                   float(total[p, -1]), float(total[-1, -1]))
    res = ls.ols(m)
    est, se, dof = float(res["coef"][1]), float(res["se"][1]), res["dof"]
    pval = stats.t_two_sided_p(est / se, dof) if se > 0 else None
    return spark.createDataFrame([(int(m.n), len(sel), est, se, pval)],
                                 "n bigint, n_controls bigint, estimate double, std_error double, p_value double")
