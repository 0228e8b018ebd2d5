"""Linear models whose features come in named families, such as words beside politeness markers.

Counts are rows ``(id, family, term, n)``. Terms of different families never
mix, even if they are spelt alike, and each coefficient keeps its family.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prosaic.operators import dfm
from prosaic.operators import textmodel as tm
from prosaic.operators.checked_join import checked_join
from prosaic.session import cut_lineage


@dataclass
class FamilyModel:
    n_features: int
    intercept: float
    coefs: DataFrame          # family, term, coef (non-zero)
    low: float                # training label range: predictions are clipped to it
    high: float


def family_counts(counts: dict[str, DataFrame], id_col: str) -> DataFrame:
    """One table ``(id, family, term, n)`` of the count tables ``(id, term, n)`` by family name."""
    return reduce(DataFrame.unionByName, [
        df.select(id_col, F.lit(name).alias("family"), "term", F.col("n").cast("double").alias("n")) for name, df in counts.items()])


def frequent_features(counts: DataFrame, rows: int, least_share: dict[str, float]) -> DataFrame:
    """``(family, term)`` of the features found in at least the family's share of ``rows`` documents.

    Families without a share keep every feature that occurs.
    """
    found = counts.filter("n <> 0").groupBy("family", "term").agg(F.count("*").alias("df"))
    least = reduce(lambda rest, item: F.when(F.col("family") == item[0], item[1] * rows).otherwise(rest), least_share.items(), F.lit(0.0))
    return found.filter(F.col("df") >= least).select("family", "term")


def fit_families(docs: DataFrame, id_col: str, label: str, counts: DataFrame, features: DataFrame, rule: str = "1se") -> FamilyModel:
    """Cross-validated lasso of ``label`` on the given features; documents without any count as zeros.

    ``counts`` may hold other documents and features too; they are ignored.
    Without features the model predicts the mean label.
    """
    order = [F.col("family"), F.col("term")]
    numbered = cut_lineage(dfm.row_index(features.select("family", "term"), order).withColumn("at", F.col("idx") - 1))
    width = numbered.count()
    rows = counts.join(numbered, ["family", "term"]).groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col("at").alias("i"), F.col("n").alias("v")))).alias("items"))
    design = docs.select(id_col, F.col(label).alias("y")).join(rows, id_col, "left").select(
        id_col, "y", F.coalesce("items.i", F.array().cast("array<int>")).alias("idx"),
        F.coalesce("items.v", F.array().cast("array<double>")).alias("val"))
    fit, low, high = tm.fit_lasso_design(tm.folds(design, id_col), width)
    intercept, b = fit.coef(rule)
    used = docs.sparkSession.createDataFrame([(int(i), float(b[i])) for i in np.flatnonzero(b)], "at int, coef double")
    return FamilyModel(width, intercept, numbered.join(F.broadcast(used), "at").select("family", "term", "coef"), low, high)


def predict_families(model: FamilyModel, docs: DataFrame, id_col: str, counts: DataFrame) -> DataFrame:
    """``(id, pred)`` of every document, within the training label range; unknown features are ignored."""
    sums = counts.join(F.broadcast(model.coefs), ["family", "term"]).groupBy(id_col).agg(F.sum(F.col("n") * F.col("coef")).alias("s"))
    raw = F.lit(model.intercept) + F.coalesce("s", F.lit(0.0))
    return docs.select(id_col).join(sums, id_col, "left").select(
        id_col, F.least(F.greatest(raw, F.lit(model.low)), F.lit(model.high)).alias("pred"))


def with_mean_counts(coefs: DataFrame, counts: DataFrame, rows: int) -> DataFrame:
    """``(family, term, coef, mean)``: coefficients with the feature's mean count over ``rows`` documents.

    A coefficient whose feature ``counts`` lacks comes from other documents or
    other features; it stops the job with a ``ValueError``.
    """
    feature = F.struct("family", "term").alias("feature")
    means = counts.groupBy("family", "term").agg((F.sum("n") / rows).alias("mean")).select(feature, "mean")
    return checked_join(coefs.select(feature, "coef"), means, "feature", "mean count").select("feature.*", "coef", "mean")
