"""Dictionary and sentiment jobs over reviews, and their rank accuracy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prosaic.functions import text as tx
from prosaic.operators import kendall, stats
from prosaic.operators import lexicon as lx
from prosaic.operators import sentiment as sm
from prosaic.plans import common as c
from prosaic.plans.common import DISTINCT_REVIEWS
from prosaic.plans.complaint_jobs import category_counts_sql


def lexicon_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per lexicon and category: distinct entries and prefix patterns among them."""
    e = c.lexicons(spark, root).select("lexicon", F.lower(F.trim("term")).alias("term"), "category").distinct()
    return e.groupBy("lexicon", "category").agg(
        F.count(F.lit(1)).alias("n_terms"), F.count(F.when(F.col("term").endswith("*"), 1)).alias("n_patterns"))


LEXICON_INVENTORY_SQL = """
SELECT lexicon, category, count(*)::BIGINT AS n_terms, count(*) FILTER (WHERE suffix(term, '*'))::BIGINT AS n_patterns
FROM (SELECT DISTINCT lexicon, lower(trim(term)) AS term, category FROM lexicon_terms) GROUP BY lexicon, category
"""


def polarity_net_score(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per review: positive and negative polarity words, words and net share; the review columns ``keep`` follow."""
    return lx.polarity_net(c.reviews(spark, root), "review_id", F.col("text"), c.lexicons(spark, root), keep=keep)


POLARITY_NET_SQL = f"""
WITH r AS (SELECT review_id, regexp_extract_all(lower(text), '\\p{{L}}+') AS toks FROM {DISTINCT_REVIEWS}),
p AS (SELECT lower(trim(term)) AS term, max(CASE WHEN weight > 0 THEN 1 ELSE 0 END) AS is_pos,
             max(CASE WHEN weight < 0 THEN 1 ELSE 0 END) AS is_neg
      FROM lexicon_terms WHERE lexicon = 'polarity_pm' GROUP BY 1),
o AS (SELECT review_id, unnest(toks) AS term FROM r),
h AS (SELECT review_id, sum(is_pos) AS pos, sum(is_neg) AS neg FROM o JOIN p USING (term) GROUP BY review_id)
SELECT review_id, coalesce(pos, 0)::BIGINT AS pos, coalesce(neg, 0)::BIGINT AS neg, coalesce(len(toks), 0)::BIGINT AS words,
       CASE WHEN coalesce(len(toks), 0) > 0 THEN (coalesce(pos, 0) - coalesce(neg, 0)) / len(toks) END AS net
FROM r LEFT JOIN h USING (review_id)
"""


def net_with_stars(spark: SparkSession, root: str) -> DataFrame:
    return polarity_net_score(spark, root, keep=("stars",))


def kendall_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Rank accuracy of the net dictionary score against stars (percent, 95 % interval)."""
    return kendall.kendall_accuracy(net_with_stars(spark, root), "net", "stars")


KENDALL_ACCURACY_SQL = kendall.kendall_accuracy_sql(
    f"(SELECT n.net, r.stars FROM ({POLARITY_NET_SQL}) n JOIN {DISTINCT_REVIEWS} r USING (review_id))", "net", "stars")


def ols_one_regressor(spark: SparkSession, root: str) -> DataFrame:
    """OLS of stars on net score: estimates, classical standard errors, t and p-values.

    Computed from one pass of stable moment aggregates (no design matrix).
    """
    d = net_with_stars(spark, root).filter(F.col("net").isNotNull())
    m = d.agg(F.count(F.lit(1)).alias("n"), F.avg("net").alias("mx"), F.avg("stars").alias("my"),
              F.var_samp("net").alias("vx"), F.var_samp("stars").alias("vy"),
              F.covar_samp("net", "stars").alias("cxy"))
    n, sxx = F.col("n"), F.col("vx") * (F.col("n") - 1)
    ok = (n >= 3) & (sxx > 0)
    b = F.try_divide(F.col("cxy"), F.col("vx"))
    a = F.col("my") - b * F.col("mx")
    rss = (F.col("vy") - b * F.col("cxy")) * (n - 1)
    sigma2 = F.greatest(rss, F.lit(0.0)) / (n - 2)
    se_b = F.when(ok, F.sqrt(sigma2 / sxx))
    se_a = F.when(ok, F.sqrt(sigma2 * (F.lit(1.0) / n + F.col("mx") * F.col("mx") / sxx)))
    rows = m.select(F.explode(F.array(
        F.struct(F.lit("intercept").alias("term"), a.alias("estimate"), se_a.alias("std_error"), (n - 2).alias("dof")),
        F.struct(F.lit("net").alias("term"), b.alias("estimate"), se_b.alias("std_error"), (n - 2).alias("dof")))).alias("r"))
    rows = rows.select("r.*").withColumn("t", F.try_divide(F.col("estimate"), F.col("std_error")))
    return rows.select("term", "estimate", "std_error", "t", stats.t_pvalue_udf(F.col("t"), F.col("dof").cast("double")).alias("p_value"))


def feature_half_difference(spark: SparkSession, root: str) -> DataFrame:
    """Per emotion category: mean share in low- vs high-star reviews, se and Welch t."""
    r = c.reviews(spark, root).filter(F.col("text").isNotNull())
    shares = lx.category_table(r, "review_id", F.col("text"), lx.entries(c.lexicons(spark, root), "emotion_basic"),
                               keep=("stars",))
    with_stars = shares.filter(F.col("words") > 0)
    median = stats.exact_median(with_stars.select("review_id", "stars").distinct(), "stars")
    halves = with_stars.withColumn("half", F.when(F.col("stars") <= F.lit(median), "low").otherwise("high"))
    g = stats.mean_se(halves, ["category", "half"], "share")
    lo = g.filter("half = 'low'").select("category", F.col("mean").alias("ml"), F.col("se").alias("sl"))
    hi = g.filter("half = 'high'").select("category", F.col("mean").alias("mh"), F.col("se").alias("sh"))
    t = lo.join(hi, "category", "full").select("category", stats.welch_t(F.col("mh"), F.col("sh"), F.col("ml"), F.col("sl")).alias("t"))
    return g.join(t, "category", "left").select("category", "half", "n", "mean", "se", "t")


FEATURE_HALF_DIFFERENCE_SQL = f"""
WITH s AS ({category_counts_sql(f"(SELECT * FROM {DISTINCT_REVIEWS} WHERE text IS NOT NULL)", "review_id", "text", "emotion_basic")}),
j AS (SELECT s.*, r.stars FROM s JOIN {DISTINCT_REVIEWS} r USING (review_id) WHERE s.words > 0),
m AS (SELECT median(stars) AS m FROM (SELECT DISTINCT review_id, stars FROM j)),
h AS (SELECT category, CASE WHEN stars <= m THEN 'low' ELSE 'high' END AS half, share FROM j, m),
g AS (SELECT category, half, count(*)::BIGINT AS n, avg(share) AS mean,
             CASE WHEN count(*) >= 2 THEN stddev_samp(share) / sqrt(count(*)) END AS se FROM h GROUP BY ALL),
t AS (SELECT l.category, CASE WHEN l.se IS NOT NULL AND hh.se IS NOT NULL AND sqrt(l.se^2 + hh.se^2) > 0
             THEN (hh.mean - l.mean) / sqrt(l.se^2 + hh.se^2) END AS t
      FROM g l JOIN g hh ON l.category = hh.category AND l.half = 'low' AND hh.half = 'high')
SELECT g.category, half, n, mean, se, t.t FROM g LEFT JOIN t USING (category)
"""


def valence_shifted_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per review with text: number of sentences and valence-shifted sentiment."""
    r = c.reviews(spark, root).filter(F.col("text").isNotNull())
    _, docs = sm.valence_sentiment(r, "review_id", F.col("text"), c.lexicons(spark, root))
    return r.select("review_id").join(docs, "review_id", "left").select(
        "review_id", F.coalesce("sentences", F.lit(0)).cast("long").alias("sentences"), "sentiment")


def negation_dictionary_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Reviews where plain dictionary tone and negation-aware sentiment disagree in sign."""
    net = polarity_net_score(spark, root).select("review_id", "net")
    sent = valence_shifted_sentiment(spark, root).select("review_id", "sentiment")
    j = net.join(sent, "review_id").filter(F.col("net").isNotNull() & F.col("sentiment").isNotNull())
    return j.filter(F.signum("net") != F.signum("sentiment")).select("review_id", "net", "sentiment")


def social_media_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per review with text: rule-based compound sentiment in [-1, 1]."""
    r = c.reviews(spark, root).filter(F.col("text").isNotNull())
    return sm.social_sentiment(r, "review_id", F.col("text"), c.lexicons(spark, root))


def review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Long table (review_id, stars, score, value) of one-number text scores of every distinct review.

    net: polarity net share; words: letter runs; axis: semantic-axis cosine;
    joy: share of words in the emotion_basic 'joy' category.
    """
    from prosaic.plans import vector_jobs as vj
    reviews = c.reviews(spark, root)
    net = polarity_net_score(spark, root, keep=("stars",)).select(
        "review_id", "stars", F.struct(F.lit("net").alias("score"), F.col("net").alias("value")).alias("a"),
        F.struct(F.lit("words").alias("score"), F.col("words").cast("double").alias("value")).alias("b"))
    net = net.select("review_id", "stars", F.explode(F.array("a", "b")).alias("s")).select("review_id", "stars", "s.*")
    axis = vj.semantic_axis_scores(spark, root, keep=("stars",)).select("review_id", "stars", F.lit("axis").alias("score"),
                                                                        F.col("score").alias("value"))
    emotions = lx.entries(c.lexicons(spark, root), "emotion_basic")
    joy = lx.category_table(reviews, "review_id", F.col("text"), emotions, keep=("stars",)).filter(F.col("category") == "joy") \
        .select("review_id", "stars", F.lit("joy").alias("score"), F.col("share").alias("value"))
    return net.unionByName(axis).unionByName(joy)


def univariate_score_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Kendall accuracy against stars of each one-number score, over reviews where it is defined."""
    scores = review_scores(spark, root).filter(F.col("value").isNotNull()).select("score", "value", "stars").cache()
    out = None
    for name in ("net", "words", "axis", "joy"):
        acc = kendall.kendall_accuracy(scores.filter(F.col("score") == name), "value", "stars") \
            .select(F.lit(name).alias("score"), "n", "acc", "lower", "upper")
        out = acc if out is None else out.unionByName(acc)
    return out


def sentiment_lexicon_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """How well two polarity lexicons rank reviews by stars, by counted words and by sentiment that heeds grammar.

    Scores are rounded to 9 decimals, so that equal ones tie whatever the order of their sums.
    """
    reviews, lexicons, text = c.reviews_with_text(spark, root), c.lexicons(spark, root), F.col("text")
    tone = lx.entries(lexicons, "tone_fin").filter(F.col("category").isin("positive", "negative"))
    signed = F.when(F.col("category") == "positive", F.col("n")).otherwise(-F.col("n"))
    tone_words = lx.category_table(reviews, "review_id", text, tone, keep=("stars",)).groupBy("review_id").agg(
        (F.sum(signed) / F.first("words")).alias("score"), F.first("stars").alias("stars"))
    tone_weights = sm.pattern_weights(reviews, text, tone, {"positive": 1.0, "negative": -1.0})
    scores = {
        ("polarity_pm", "words"): lx.polarity_net(reviews, "review_id", text, lexicons, keep=("stars",)).withColumnRenamed("net", "score"),
        ("polarity_pm", "grammar"): sm.valence_sentiment(
            reviews, "review_id", text, lexicons, keep=("stars",))[1].withColumnRenamed("sentiment", "score"),
        ("tone_fin", "words"): tone_words,
        ("tone_fin", "grammar"): sm.valence_sentiment(
            reviews, "review_id", text, lexicons, weights=tone_weights, keep=("stars",))[1].withColumnRenamed("sentiment", "score"),
    }
    rows = []
    for (lexicon, method), found in scores.items():
        rated = found.select(F.round("score", 9).alias("score"), "stars")
        rows.append(kendall.kendall_accuracy(rated, "score", "stars").select(
            F.lit(lexicon).alias("lexicon"), F.lit(method).alias("method"), "n", "acc", "lower", "upper"))
    return reduce(DataFrame.unionByName, rows)


def _univariate_sql() -> str:
    from prosaic.plans.vector_jobs import SEMANTIC_AXIS_SQL
    joy = category_counts_sql(DISTINCT_REVIEWS, "review_id", "text", "emotion_basic")
    sources = {
        "net": f"(SELECT n.net AS v, r.stars FROM ({POLARITY_NET_SQL}) n JOIN {DISTINCT_REVIEWS} r USING (review_id))",
        "words": f"(SELECT n.words::DOUBLE AS v, r.stars FROM ({POLARITY_NET_SQL}) n "
                 f"JOIN {DISTINCT_REVIEWS} r USING (review_id))",
        "axis": f"(SELECT a.score AS v, r.stars FROM ({SEMANTIC_AXIS_SQL}) a JOIN {DISTINCT_REVIEWS} r USING (review_id))",
        "joy": f"(SELECT j.share AS v, r.stars FROM ({joy}) j JOIN {DISTINCT_REVIEWS} r USING (review_id) "
               f"WHERE j.category = 'joy')",
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS score, * FROM ({kendall.kendall_accuracy_sql(src, 'v', 'stars')})"
        for name, src in sources.items())


UNIVARIATE_SCORE_ACCURACY_SQL = _univariate_sql()
