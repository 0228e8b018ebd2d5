"""Complaint jobs: ingest, dispute rates, tone by product, dictionary counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prosaic.functions import text as tx
from prosaic.operators import lexicon as lx
from prosaic.operators import stats
from prosaic.plans import common as c
from prosaic.plans.common import DISTINCT_COMPLAINTS
from prosaic.session import cut_lineage, new_folder
from prosaic.sources.tables import read_table


def normalise_product(complaints: DataFrame) -> DataFrame:
    """Replace product by the trimmed spelling most rows of its case-folded value use.

    The spelling table has one row per (folded value, spelling): bounded by
    the number of product spellings, so it is small and joins back cheaply.
    """
    trimmed = complaints.withColumn("_form", F.trim("product")).withColumn("_key", F.lower("_form"))
    forms = trimmed.groupBy("_key", "_form").agg(F.count(F.lit(1)).alias("_n"))
    best = forms.withColumn("_r", F.row_number().over(
        Window.partitionBy("_key").orderBy(F.col("_n").desc(), F.col("_form")))).filter("_r = 1") \
        .select("_key", F.col("_form").alias("_best"))
    return trimmed.join(best, "_key", "left").withColumn("product", F.col("_best")) \
        .drop("_form", "_key", "_best")


def clean_complaints(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one row per complaint; no readable narrative -> quarantine."""
    distinct = normalise_product(raw.dropDuplicates(["complaint_id"]))
    good = tx.has_letter(F.col("narrative"))
    clean = distinct.filter(good).select("complaint_id", "date_received", "product", "sub_issue", "company",
                                         "state", "narrative", "disputed")
    quarantine = distinct.filter(~good).select("complaint_id", F.lit("no_narrative").alias("reason"))
    return clean, quarantine


def complaint_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean complaint table written as Parquet (plus quarantine), then re-read."""
    clean, quarantine = clean_complaints(read_table(spark, root, "complaints"))
    out = out or new_folder(spark, "complaint_ingest")
    clean.write.mode("overwrite").parquet(os.path.join(out, "clean"))
    quarantine.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "clean"))


COMPLAINT_INGEST_SQL = f"""
WITH d AS (SELECT * FROM {DISTINCT_COMPLAINTS}),
f AS (SELECT lower(trim(product)) AS k, trim(product) AS form, count(*) AS n FROM d GROUP BY ALL),
b AS (SELECT k, form FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, form COLLATE "C") AS r FROM f) WHERE r = 1)
SELECT complaint_id, date_received, b.form AS product, sub_issue, company, state, narrative, disputed
FROM d JOIN b ON lower(trim(d.product)) = b.k WHERE regexp_matches(narrative, '\\p{{L}}')
"""


def dispute_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Share disputed and its standard error per (trimmed, lower-cased) product."""
    d = c.complaints(spark, root).filter(F.col("disputed").isNotNull()) \
        .withColumn("product", F.lower(F.trim("product")))
    return stats.mean_se(d, ["product"], "disputed", "rate")


DISPUTE_RATE_SQL = f"""
SELECT lower(trim(product)) AS product, count(*)::BIGINT AS n, avg(disputed) AS rate,
       CASE WHEN count(*) >= 2 THEN stddev_samp(disputed) / sqrt(count(*)) END AS se
FROM {DISTINCT_COMPLAINTS} WHERE disputed IS NOT NULL GROUP BY 1
"""


def tone_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return lx.entries(c.lexicons(spark, root), "tone_fin")


def dictionary_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per complaint and tone category: matching words, words and share (zeros kept)."""
    d = c.complaints(spark, root)
    return lx.category_table(d, "complaint_id", F.col("narrative"), tone_dictionary(spark, root))


def category_counts_sql(source: str, id_col: str, text: str, lexicon: str) -> str:
    """DuckDB reference for dictionary category counts with prefix patterns."""
    return f"""
WITH d AS (SELECT {id_col} AS id, regexp_extract_all(lower({text}), '\\p{{L}}+') AS toks FROM {source}),
lex AS (SELECT DISTINCT lower(trim(term)) AS term, category FROM lexicon_terms WHERE lexicon = '{lexicon}'),
cats AS (SELECT DISTINCT category FROM lex),
occ AS (SELECT id, unnest(toks) AS token FROM d),
voc AS (SELECT DISTINCT token FROM occ),
m AS (SELECT DISTINCT token, category FROM voc JOIN lex ON
        (NOT suffix(term, '*') AND token = term) OR
        (suffix(term, '*') AND starts_with(token, left(term, length(term) - 1)))),
n AS (SELECT id, category, count(*) AS n FROM occ JOIN m USING (token) GROUP BY ALL)
SELECT d.id AS {id_col}, cats.category, coalesce(n.n, 0)::BIGINT AS n, coalesce(len(d.toks), 0)::BIGINT AS words,
       CASE WHEN coalesce(len(d.toks), 0) > 0 THEN coalesce(n.n, 0) / len(d.toks) END AS share
FROM d CROSS JOIN cats LEFT JOIN n ON n.id = d.id AND n.category = cats.category
"""


DICTIONARY_CATEGORY_COUNTS_SQL = category_counts_sql(DISTINCT_COMPLAINTS, "complaint_id", "narrative", "tone_fin")


def negative_tone_share(spark: SparkSession, root: str) -> DataFrame:
    """(complaint_id, product, disputed, share) of 'negative' tone words, words > 0."""
    counts = lx.category_table(c.complaints(spark, root), "complaint_id", F.col("narrative"), tone_dictionary(spark, root),
                               keep=("product", "disputed"))
    return counts.filter((F.col("category") == "negative") & (F.col("words") > 0)) \
        .select("complaint_id", "product", "disputed", "share")


def tone_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Mean and standard error of negative-tone share per product, ranked by mean."""
    s = negative_tone_share(spark, root).withColumn("product", F.lower(F.trim("product")))
    per = stats.mean_se(s, ["product"], "share")
    return per.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("mean").desc(), "product")).cast("int"))


TONE_BY_PRODUCT_SQL = f"""
WITH s AS ({DICTIONARY_CATEGORY_COUNTS_SQL}),
j AS (SELECT lower(trim(p.product)) AS product, s.share FROM s JOIN {DISTINCT_COMPLAINTS} p USING (complaint_id)
      WHERE s.category = 'negative' AND s.words > 0),
g AS (SELECT product, count(*)::BIGINT AS n, avg(share) AS mean,
             CASE WHEN count(*) >= 2 THEN stddev_samp(share) / sqrt(count(*)) END AS se FROM j GROUP BY product)
SELECT product, n, mean, se, (row_number() OVER (ORDER BY mean DESC, product))::INT AS rank FROM g
"""


def median_split_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Negative-tone share cut at its exact median against 'disputed': counts and raw accuracy."""
    # two numbers a complaint, stored because the search for the median reads them several times
    s = cut_lineage(negative_tone_share(spark, root).filter(F.col("disputed").isNotNull()).select("disputed", "share"))
    m = stats.exact_median(s, "share")
    pred = s.withColumn("pred", (F.col("share") > F.lit(m)).cast("int"))
    cells = pred.groupBy("disputed", "pred").agg(F.count(F.lit(1)).alias("n"))
    right = cells.select(F.sum(F.when(F.col("disputed") == F.col("pred"), F.col("n")).otherwise(0)) /
                         F.sum("n")).scalar()
    return cells.withColumn("acc", right.cast("double"))


MEDIAN_SPLIT_SQL = f"""
WITH s AS ({DICTIONARY_CATEGORY_COUNTS_SQL}),
j AS (SELECT s.share, p.disputed FROM s JOIN {DISTINCT_COMPLAINTS} p USING (complaint_id)
      WHERE s.category = 'negative' AND s.words > 0 AND p.disputed IS NOT NULL),
m AS (SELECT median(share) AS m FROM j),
c AS (SELECT disputed, (share > m)::INT AS pred, count(*)::BIGINT AS n FROM j, m GROUP BY ALL)
SELECT disputed, pred, n, (SELECT sum(n) FILTER (WHERE disputed = pred) / sum(n) FROM c) AS acc FROM c
"""
