"""Text regression and classification on sparse n-gram counts.

A run: seeded exact split of documents, training vocabulary (n-grams in at
least a share of training documents), sparse design rows (doc, idx[], val[])
assembled per document, cross-validated lasso from per-fold Gram matrices,
then held-out predictions as a join of test counts with the (vocabulary
sized) coefficient table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prosaic.operators import dfm, kendall, linalg
from prosaic.operators import lasso as ls
from prosaic.operators.split import exact_split


def sparse_rows(docs: DataFrame, id_col: str, terms: Column, vocab: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, *keep, idx[] 0-based, val[]) per document; documents without vocabulary terms get empty arrays.

    Ids must be unique: each document is counted within its own row.
    """
    known = [r["term"] for r in vocab.orderBy("idx").select("term").limit(linalg.MAX_FEATURES + 1).collect()]
    if len(known) > linalg.MAX_FEATURES:
        raise ValueError(f"more than {linalg.MAX_FEATURES} features")
    if not known:
        return docs.select(id_col, *keep, F.array().cast("array<int>").alias("idx"), F.array().cast("array<double>").alias("val"))
    rows = docs.select(id_col, *keep, F.coalesce(terms, F.array().cast("array<string>")).alias("_terms"))
    counted = CountVectorizerModel.from_vocabulary(known, inputCol="_terms", outputCol="_counts").transform(rows)
    return counted.withColumn("_counts", F.unwrap_udt("_counts")).select(
        id_col, *keep, F.col("_counts.indices").alias("idx"), F.col("_counts.values").alias("val"))


def folds(df: DataFrame, id_col: str, k: int = 10, seed: int = 7) -> DataFrame:
    return df.withColumn("fold", F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(k)).cast("int"))


@dataclass
class TextRun:
    vocab: DataFrame          # term, df, total, idx
    p: int
    fit: ls.LassoFit
    intercept: float
    coefs: DataFrame          # term, idx, coef (non-zero)
    n_train: int
    lo: float                 # training label range: predictions are clipped to it
    hi: float


def fit_lasso_design(design: DataFrame, p: int, target: str = "y", nfolds: int = 10,
                     nlambda: int = 100, clip: bool = True) -> tuple[ls.LassoFit, float, float]:
    """CV lasso on (fold, idx, val, target) rows; returns the fit and the label range.

    With ``clip`` (the default) held-out predictions are clipped to the
    training label range before their squared errors are taken, so a few
    extremely long documents, whose raw counts give extreme predictions,
    cannot make the empty model win the cross-validation; that costs one
    more pass over the rows.  Without it the errors come straight from the
    per-fold moments.
    """
    design = design.cache()
    lo, hi = design.agg(F.min(target), F.max(target)).first()
    grams = ls.fold_grams(design, p, [target])
    moments = {f: ls.moments_from_gram(a, p, 0) for f, a in grams.items()}
    held_out = ls.clipped_sse(design, lo, hi, target=target) if clip else None
    fit = ls.cv_lasso(moments, nlambda=nlambda, held_out_sse=held_out, spark=design.sparkSession)
    design.unpersist()
    return fit, float(lo), float(hi)


def fit_column_sets(design: DataFrame, p: int, sets: dict[str, range], target: str = "y") -> tuple[dict[str, ls.LassoFit], float, float]:
    """CV lasso of ``target`` on each named range of the ``p`` columns; returns the fits and the label range.

    The fits share the design and its moments, and are those of
    ``fit_lasso_design`` on a design of these columns alone.
    """
    design = design.cache()
    lo, hi = design.agg(F.min(target), F.max(target)).first()
    moments = {f: ls.moments_from_gram(a, p, 0) for f, a in ls.fold_grams(design, p, [target]).items()}
    errors = ls.clipped_sse(design, lo, hi, target=target)

    def held_out(columns: range):
        around = ((columns.start, p - columns.stop), (0, 0))
        return lambda paths: errors({f: (b0, np.pad(b, around)) for f, (b0, b) in paths.items()})

    fits = {name: ls.cv_lasso({f: m.subset(columns) for f, m in moments.items()}, held_out_sse=held_out(columns),
                              spark=design.sparkSession) for name, columns in sets.items()}
    design.unpersist()
    return fits, float(lo), float(hi)


def train_text_lasso(train: DataFrame, id_col: str, terms: Column, label: str, min_share: float = 0.01,
                     nfolds: int = 10, seed: int = 7, rule: str = "1se", clip: bool = True) -> TextRun:
    """Fit a cross-validated lasso of ``label`` on n-gram counts of the training documents.

    ``clip`` as in ``fit_lasso_design``; without it the errors are plain squared errors.
    """
    spark = train.sparkSession
    counts = dfm.term_counts(train, id_col, terms, unique_ids=True)
    n_train = train.count()
    vocab = dfm.vocabulary(counts, id_col, F.lit(n_train), min_share).cache()
    p = vocab.count()
    design = sparse_rows(train.withColumn("y", F.col(label)), id_col, terms, vocab, keep=("y",))
    design = folds(design, id_col, nfolds, seed)
    fit, lo, hi = fit_lasso_design(design, p, "y", nfolds, clip=clip)
    b0, b = fit.coef(rule)
    nz = [(int(i + 1), float(b[i])) for i in np.nonzero(b)[0]]
    coef_df = spark.createDataFrame(nz, "idx int, coef double") if nz else \
        spark.createDataFrame([], "idx int, coef double")
    coefs = vocab.select("term", "idx").join(F.broadcast(coef_df), "idx")
    return TextRun(vocab, p, fit, b0, coefs, n_train, lo, hi)


def predict_text(run: TextRun, docs: DataFrame, id_col: str, terms: Column, clip: bool = True) -> DataFrame:
    """(id, pred) for every document: intercept + sum of count * coefficient.

    With ``clip`` (the default, as in cross-validation) predictions are
    limited to the training label range.
    """
    counts = dfm.term_counts(docs, id_col, terms, unique_ids=True)
    score = counts.join(F.broadcast(run.coefs.select("term", "coef")), "term") \
        .groupBy(id_col).agg(F.sum(F.col("n") * F.col("coef")).alias("s"))
    raw = F.lit(run.intercept) + F.coalesce("s", F.lit(0.0))
    if clip:
        raw = F.least(F.greatest(raw, F.lit(run.lo)), F.lit(run.hi))
    return docs.select(id_col).join(score, id_col, "left").select(id_col, raw.alias("pred"))


def split_docs(docs: DataFrame, id_col: str, seed: int = 42, fraction: float = 0.5) -> tuple[DataFrame, DataFrame]:
    parts = exact_split(docs, id_col, seed, fraction).cache()
    return parts.filter(F.col("part") == "train").drop("part"), parts.filter(F.col("part") == "test").drop("part")


def accuracy(pred: DataFrame, y: DataFrame, id_col: str, label: str) -> DataFrame:
    """Kendall rank accuracy of predictions against the label: n, acc, lower, upper."""
    j = pred.join(y.select(id_col, F.col(label).alias("_y")), id_col)
    return kendall.kendall_accuracy(j, "pred", "_y")
