"""What politeness says about course ratings, beside the words of the comments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prosaic.operators import dfm, feature_families as ff
from prosaic.operators import textmodel as tm
from prosaic.plans import common as c
from prosaic.plans.annotation_jobs import politeness_counts
from prosaic.plans.text_model_jobs import ratings_by_time
from prosaic.session import cut_lineage, new_folder

FEATURE_SETS = {"ngrams": ["word"], "politeness": ["politeness"], "both": ["word", "politeness"]}


def comment_features(spark: SparkSession, root: str, ratings: DataFrame) -> DataFrame:
    """``(rating_id, family, term, n)``: stemmed words without stop words, and politeness markers, of each comment."""
    words = dfm.feature_counts(ratings, "rating_id", "comments", stop_words=c.stop_words(spark, root))
    markers = politeness_counts(ratings, "rating_id", "comments").withColumnRenamed("feature", "term")
    return cut_lineage(ff.family_counts({"word": words, "politeness": markers}, "rating_id"))


def politeness_rating_model(spark: SparkSession, root: str, min_share: float = 0.01, out: str | None = None) -> DataFrame:
    """Stars of newer course ratings predicted from words, politeness markers and both, learned from older ones.

    The non-zero coefficients of the model of both are written to ``out``, by
    default a new folder, with their family and mean count per older comment.
    """
    older, newer = [cut_lineage(part) for part in ratings_by_time(spark, root)]
    known, asked = comment_features(spark, root, older), comment_features(spark, root, newer)
    n_train = older.count()
    features = cut_lineage(ff.frequent_features(known, n_train, {"word": min_share}))
    rows = []
    for name, families in FEATURE_SETS.items():
        model = ff.fit_families(older, "rating_id", "student_star", known, features.filter(F.col("family").isin(families)))
        if name == "both":
            ff.with_mean_counts(model.coefs, known, n_train).write.parquet(out or new_folder(spark, "politeness_coefficients"))
        found = tm.accuracy(ff.predict_families(model, newer, "rating_id", asked), newer, "rating_id", "student_star")
        rows.append(found.select(F.lit(name).alias("feature_set"), F.lit(n_train).cast("long").alias("n_train"), F.col("n").alias("n_test"),
                                 F.lit(model.n_features).cast("long").alias("n_features"), "acc", "lower", "upper"))
    return reduce(DataFrame.unionByName, rows)
