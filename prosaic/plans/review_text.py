"""Review text jobs: token and n-gram counts, tf-idf, vocabularies, frequency
tables, sentences and text normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prosaic.functions import text as tx
from prosaic.functions.stem import stem_tokens_udf
from prosaic.operators import dfm
from prosaic.plans import common as c
from prosaic.plans.common import DISTINCT_REVIEWS, STOP_WORDS_SQL, letter_runs_sql, word_tokens_sql
from prosaic.session import cut_lineage


def review_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per review and lower-cased word token: number of occurrences."""
    return dfm.term_counts(c.reviews(spark, root), "review_id", tx.word_tokens(F.col("text")), unique_ids=True)


TOKEN_COUNTS_SQL = f"""
SELECT review_id, term, count(*)::BIGINT AS n
FROM (SELECT review_id, unnest({word_tokens_sql('text')}) AS term FROM {DISTINCT_REVIEWS})
GROUP BY review_id, term
"""


def review_ngram_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per review: 1- and 2-gram counts after stop-word removal (grams bridge stop words)."""
    terms = dfm.ngram_terms(F.col("text"), (1, 2), c.stop_words(spark, root))
    return dfm.term_counts(c.reviews(spark, root), "review_id", terms, unique_ids=True)


def ngram_sql(source: str, id_col: str, tokens_sql: str, ns=(1, 2)) -> str:
    """DuckDB counts of n-grams over ``tokens_sql`` after stop-word removal."""
    grams = []
    if 1 in ns:
        grams.append("toks")
    if 2 in ns:
        grams.append("list_transform(range(1, len(toks)), lambda i: toks[i] || '_' || toks[i + 1])")
    return f"""
WITH r AS (SELECT {id_col} AS id, {tokens_sql} AS toks FROM {source}),
u AS (SELECT id, unnest(toks) AS tok, unnest(range(1, len(toks) + 1)) AS pos FROM r),
k AS (SELECT id, list(tok ORDER BY pos) AS toks FROM u
      WHERE tok NOT IN (SELECT term FROM {STOP_WORDS_SQL}) GROUP BY id),
g AS (SELECT id, unnest({' || '.join(grams)}) AS term FROM k)
SELECT id AS {id_col}, term, count(*)::BIGINT AS n FROM g GROUP BY id, term
"""


NGRAM_COUNTS_SQL = ngram_sql(DISTINCT_REVIEWS, "review_id", word_tokens_sql("text"))


def review_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Per review and term: n, document frequency and n * log10(N / df)."""
    r = c.reviews(spark, root)
    counts = dfm.term_counts(r, "review_id", tx.word_tokens(F.col("text")), unique_ids=True)
    return dfm.tfidf(counts, "review_id", dfm.n_docs(r.select("review_id")))


TFIDF_SQL = f"""
WITH t AS ({TOKEN_COUNTS_SQL}),
d AS (SELECT term, count(*) AS df FROM t GROUP BY term),
n AS (SELECT count(*) AS n FROM {DISTINCT_REVIEWS})
SELECT review_id, term, t.n, df::BIGINT AS df, t.n * log10(n.n / df) AS tfidf FROM t JOIN d USING (term), n
"""


def vocabulary_docfreq_trim(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Review vocabulary: terms in at least ``min_share`` of reviews, with df, total and idx."""
    r = c.reviews(spark, root)
    counts = dfm.term_counts(r, "review_id", tx.word_tokens(F.col("text")), unique_ids=True)
    return dfm.vocabulary(counts, "review_id", dfm.n_docs(r.select("review_id")), min_share) \
        .select("term", "df", "total", F.col("idx").cast("int"))


VOCABULARY_TRIM_SQL = f"""
WITH t AS ({TOKEN_COUNTS_SQL}),
n AS (SELECT count(*) AS n FROM {DISTINCT_REVIEWS}),
v AS (SELECT term, count(*)::BIGINT AS df, sum(t.n)::BIGINT AS total FROM t GROUP BY term)
SELECT term, df, total, (row_number() OVER (ORDER BY df DESC, term))::INT AS idx
FROM v, n WHERE df >= 0.01 * n.n
"""


def review_feature_matrix(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Stemmed 1-gram counts without stop words, trimmed at ``min_share`` of reviews."""
    r = c.reviews(spark, root)
    toks = dfm.remove_terms(tx.word_tokens(F.col("text")), c.stop_words(spark, root))
    # a review's stems are counted within its row
    stemmed = dfm.term_counts(r.select("review_id", stem_tokens_udf(toks).alias("stems")), "review_id", F.col("stems"), unique_ids=True)
    vocab = dfm.vocabulary(stemmed, "review_id", dfm.n_docs(r.select("review_id")), min_share)
    return dfm.map_terms(stemmed, vocab.select("term")).select("review_id", "term", "n")


def match_test_vocabulary(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Held-out reviews (odd ids) in the vocabulary of the training reviews (even ids)."""
    r = c.reviews(spark, root)
    train, test = r.filter(F.col("review_id") % 2 == 0), r.filter(F.col("review_id") % 2 != 0)
    train_counts = dfm.term_counts(train, "review_id", tx.word_tokens(F.col("text")), unique_ids=True)
    vocab = dfm.vocabulary(train_counts, "review_id", dfm.n_docs(train.select("review_id")), min_share)
    test_counts = dfm.term_counts(test, "review_id", tx.word_tokens(F.col("text")), unique_ids=True)
    return dfm.match_vocabulary(test_counts, vocab).select(
        "review_id", "term", F.col("idx").cast("int"), "n")


MATCH_TEST_VOCABULARY_SQL = f"""
WITH t AS ({TOKEN_COUNTS_SQL}),
tr AS (SELECT * FROM t WHERE review_id % 2 = 0),
n AS (SELECT count(*) AS n FROM {DISTINCT_REVIEWS} WHERE review_id % 2 = 0),
v AS (SELECT term, count(*) AS df FROM tr GROUP BY term),
vi AS (SELECT term, (row_number() OVER (ORDER BY df DESC, term))::INT AS idx FROM v, n WHERE df >= 0.01 * n.n)
SELECT review_id, term, idx, t.n FROM t JOIN vi USING (term) WHERE review_id % 2 = 1
"""


def top_mean_features(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most and k least frequent words by mean count per review."""
    r = c.reviews(spark, root)
    counts = dfm.term_counts(r, "review_id", tx.word_tokens(F.col("text")), unique_ids=True)
    # one row per term, stored because both ends and the term count are taken from it
    stats = cut_lineage(dfm.mean_frequency(counts, dfm.n_docs(r.select("review_id"))).select("term", "mean"))
    n_terms = stats.select(F.count(F.lit(1))).scalar()
    top = dfm.top_terms(stats, "mean", k, True).withColumn("end", F.lit("top"))
    bottom = dfm.top_terms(stats, "mean", k, False).withColumn("end", F.lit("bottom"))
    # a vocabulary of fewer than 2k terms is listed once, all as 'top'
    small = stats.filter(n_terms < 2 * k).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("mean").desc(), "term"))).withColumn("end", F.lit("top"))
    full = top.unionByName(bottom).filter(n_terms >= 2 * k)
    return full.unionByName(small).select("end", F.col("rank").cast("int"), "term", "mean")


TOP_MEAN_FEATURES_SQL = f"""
WITH t AS ({TOKEN_COUNTS_SQL}),
n AS (SELECT count(*) AS n FROM {DISTINCT_REVIEWS}),
m AS (SELECT term, sum(t.n) / any_value(n.n) AS mean FROM t, n GROUP BY term)
SELECT * FROM (
  SELECT 'top' AS "end", (row_number() OVER (ORDER BY mean DESC, term))::INT AS rank, term, mean FROM m)
WHERE rank <= 20
UNION ALL
SELECT * FROM (
  SELECT 'bottom' AS "end", (row_number() OVER (ORDER BY mean ASC, term))::INT AS rank, term, mean FROM m)
WHERE rank <= 20
"""


def top_multiword_features(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """The k most frequent 2-grams by mean count per review."""
    r = c.reviews(spark, root)
    terms = dfm.ngram_terms(F.col("text"), (2,), c.stop_words(spark, root))
    counts = dfm.term_counts(r, "review_id", terms, unique_ids=True)
    stats = dfm.mean_frequency(counts, dfm.n_docs(r.select("review_id")))
    return dfm.top_terms(stats, "mean", k).select(F.col("rank").cast("int"), "term", "mean")


TOP_MULTIWORD_SQL = f"""
WITH t AS ({NGRAM_COUNTS_SQL}),
n AS (SELECT count(*) AS n FROM {DISTINCT_REVIEWS}),
m AS (SELECT term, sum(t.n) / any_value(n.n) AS mean FROM t, n WHERE contains(term, '_') GROUP BY term)
SELECT * FROM (SELECT (row_number() OVER (ORDER BY mean DESC, term))::INT AS rank, term, mean FROM m) WHERE rank <= 30
"""


def term_stars_correlation(spark: SparkSession, root: str, k: int = 20,
                           min_share: float = 0.01) -> DataFrame:
    """Pearson r of each frequent word's count per review with stars; k strongest each way.

    One sparse pass: per term the sums over reviews containing it; reviews
    without the term contribute zeros through the global sums.
    """
    r = c.reviews(spark, root).select("review_id", "stars", "text")
    n, sy, syy = (float(x or 0) for x in r.agg(F.count("stars"), F.sum("stars"), F.sum(F.col("stars") * F.col("stars"))).first())
    counts = r.select("review_id", "stars", F.explode(tx.word_tokens(F.col("text"))).alias("term")).groupBy(
        "review_id", "stars", "term").agg(F.count(F.lit(1)).cast("double").alias("n"))
    per_term = counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("n").alias("sn"), F.sum(F.col("n") * F.col("n")).alias("snn"),
        F.sum(F.col("n") * F.col("stars")).alias("sny")).filter(F.col("df") >= min_share * n)
    mean = F.col("sn") / F.lit(max(n, 1.0))
    den = F.sqrt((F.col("snn") - F.col("sn") * mean) * F.lit(syy - sy * sy / max(n, 1.0)))
    # one row per frequent term, stored because both ends are taken from it
    stats = cut_lineage(per_term.select("term", F.try_divide(F.col("sny") - mean * sy, den).alias("r")).filter("r is not null"))
    pos = dfm.top_terms(stats, "r", k, True).withColumn("side", F.lit("pos"))
    neg = dfm.top_terms(stats, "r", k, False).withColumn("side", F.lit("neg"))
    return pos.unionByName(neg).select("side", F.col("rank").cast("int"), "term", "r")


TERM_STARS_CORRELATION_SQL = f"""
WITH r AS (SELECT review_id, stars FROM {DISTINCT_REVIEWS}),
t AS ({TOKEN_COUNTS_SQL}),
g AS (SELECT count(*)::DOUBLE AS n, sum(stars) AS sy, sum(stars * stars) AS syy FROM r),
v AS (SELECT term FROM t, g GROUP BY term HAVING count(*) >= 0.01 * any_value(g.n)),
s AS (SELECT term, sum(t.n)::DOUBLE AS sn, sum(t.n * t.n)::DOUBLE AS snn, sum(t.n * r.stars) AS sny
      FROM t JOIN v USING (term) JOIN r USING (review_id) GROUP BY term),
c AS (SELECT term, (g.n * sny - sn * g.sy) / nullif(sqrt((g.n * snn - sn * sn) * (g.n * g.syy - g.sy * g.sy)), 0) AS r
      FROM s, g)
SELECT * FROM (SELECT 'pos' AS side, (row_number() OVER (ORDER BY r DESC, term))::INT AS rank, term, r
               FROM c WHERE r IS NOT NULL) WHERE rank <= 20
UNION ALL
SELECT * FROM (SELECT 'neg' AS side, (row_number() OVER (ORDER BY r ASC, term))::INT AS rank, term, r
               FROM c WHERE r IS NOT NULL) WHERE rank <= 20
"""


def corpus_dimensions(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Documents, tokens, distinct terms before and after trimming, and empty reviews."""
    r = c.reviews(spark, root)
    per_doc = r.select("review_id", F.size(tx.word_tokens(F.col("text"))).alias("k"))
    counts = dfm.term_counts(r, "review_id", tx.word_tokens(F.col("text")), unique_ids=True)
    n = dfm.n_docs(r.select("review_id"))
    dfreq = dfm.document_frequency(counts, "review_id")
    terms = dfreq.agg(F.count(F.lit(1)).alias("n_terms"),
                      F.count(F.when(F.col("df") >= F.lit(min_share) * n, 1)).alias("n_terms_trimmed"))
    docs = per_doc.agg(F.count(F.lit(1)).alias("n_docs"),
                       F.coalesce(F.sum(F.greatest(F.coalesce("k", F.lit(0)), F.lit(0))), F.lit(0)).cast("long").alias("n_tokens"),
                       F.count(F.when(F.coalesce(F.col("k"), F.lit(0)) <= 0, 1)).alias("n_empty"))
    return docs.select("n_docs", "n_tokens", terms.select("n_terms").scalar().alias("n_terms"),
                       terms.select("n_terms_trimmed").scalar().alias("n_terms_trimmed"), "n_empty")


CORPUS_DIMENSIONS_SQL = f"""
WITH r AS (SELECT review_id, len({word_tokens_sql('text')}) AS k FROM {DISTINCT_REVIEWS}),
t AS ({TOKEN_COUNTS_SQL}),
d AS (SELECT term, count(*) AS df FROM t GROUP BY term),
n AS (SELECT count(*) AS n_docs, coalesce(sum(k), 0)::BIGINT AS n_tokens,
             count(*) FILTER (WHERE coalesce(k, 0) = 0) AS n_empty FROM r)
SELECT n_docs::BIGINT AS n_docs, n_tokens, (SELECT count(*) FROM d)::BIGINT AS n_terms,
       (SELECT count(*) FROM d WHERE df >= 0.01 * n.n_docs)::BIGINT AS n_terms_trimmed, n_empty::BIGINT AS n_empty
FROM n
"""


def business_distinctive_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per business the ``k`` words that set its reviews apart: n * log10(businesses / businesses with the word)."""
    words = c.reviews(spark, root).select("business_id", F.explode(tx.word_tokens(F.col("text"))).alias("term"))
    # summed up before the shuffle, so a business with very many reviews is no larger than its vocabulary
    counts = cut_lineage(words.groupBy("business_id", "term").agg(F.count(F.lit(1)).alias("n")))
    businesses = counts.select(F.countDistinct("business_id")).scalar()
    weighted = dfm.tfidf(counts, "business_id", businesses).withColumn("weight", F.round("tfidf", 6)).filter("weight > 0")
    order = Window.partitionBy("business_id").orderBy(F.col("weight").desc(), "term")
    return weighted.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "business_id", "rank", "term", "n", "weight")


BUSINESS_DISTINCTIVE_WORDS_SQL = f"""
WITH w AS (SELECT business_id, unnest({word_tokens_sql('text')}) AS term FROM {DISTINCT_REVIEWS}),
t AS (SELECT business_id, term, count(*)::BIGINT AS n FROM w GROUP BY ALL),
d AS (SELECT term, count(*) AS df FROM t GROUP BY term),
s AS (SELECT business_id, term, n, round(n * log10((SELECT count(DISTINCT business_id) FROM t) / df), 6) AS weight
      FROM t JOIN d USING (term))
SELECT business_id, (row_number() OVER (PARTITION BY business_id ORDER BY weight DESC, term))::INT AS rank, term, n, weight
FROM s WHERE weight > 0 QUALIFY rank <= 10
"""


def corpus_word_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per word (letter run of lower-cased text): occurrences and occurrences per million."""
    r = c.reviews(spark, root)
    words = r.select(F.explode(tx.letter_runs(F.col("text"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.select("word", "n", (F.lit(1e6) * F.col("n") / total).alias("freq"))


CORPUS_WORD_FREQUENCY_SQL = f"""
WITH w AS (SELECT unnest({letter_runs_sql('text')}) AS word FROM {DISTINCT_REVIEWS}),
c AS (SELECT word, count(*)::BIGINT AS n FROM w GROUP BY word)
SELECT word, n, 1e6 * n / (SELECT sum(n) FROM c) AS freq FROM c
"""


def word_count_histogram(spark: SparkSession, root: str, width: int = 25) -> DataFrame:
    """Reviews per bin of ``width`` words (letter runs; null text has 0 words)."""
    r = c.reviews(spark, root)
    lower = (F.floor(tx.count_letter_runs(F.col("text")) / width) * width).cast("long")
    return r.groupBy(lower.alias("lower")).agg(F.count(F.lit(1)).alias("n"))


WORD_COUNT_HISTOGRAM_SQL = f"""
SELECT (floor(coalesce(len(regexp_extract_all(text, '\\p{{L}}+')), 0) / 25) * 25)::BIGINT AS lower, count(*)::BIGINT AS n
FROM {DISTINCT_REVIEWS} GROUP BY 1
"""


def all_caps_normalise(spark: SparkSession, root: str, threshold: float = 0.4) -> DataFrame:
    """Lower-case review texts that are mostly A-Z capitals."""
    r = c.reviews(spark, root).filter(F.char_length("text") > 0)
    share = tx.upper_share(F.col("text"))
    return r.select("review_id", (share > threshold).alias("changed"),
                    tx.normalise_all_caps(F.col("text"), threshold).alias("text_out"))


ALL_CAPS_SQL = f"""
SELECT review_id, s > 0.4 AS changed, CASE WHEN s > 0.4 THEN lower(text) ELSE text END AS text_out
FROM (SELECT review_id, text, length(regexp_replace(text, '[^A-Z]', '', 'g')) / length(text) AS s
      FROM {DISTINCT_REVIEWS} WHERE length(text) > 0)
"""


def punctuation_padding(spark: SparkSession, root: str) -> DataFrame:
    """Review text with blanks around punctuation marks and dot runs."""
    r = c.reviews(spark, root).filter(F.col("text").isNotNull())
    return r.select("review_id", tx.pad_punctuation(F.col("text")).alias("text_out"))


def contraction_expansion(spark: SparkSession, root: str) -> DataFrame:
    """Review text with English contractions expanded, and its word tokens."""
    r = c.reviews(spark, root).filter(F.col("text").isNotNull())
    expanded = tx.expand_contractions(F.col("text"))
    return r.select("review_id", expanded.alias("text_out")).withColumn(
        "tokens", tx.word_tokens(F.col("text_out")))


def review_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Numbered sentences: a sentence ends after . ! ? runs followed by a blank or the end."""
    r = c.reviews(spark, root).filter(F.col("text").isNotNull())
    pieces = F.split(F.col("text"), tx.SENTENCE_BREAK)
    exploded = r.select("review_id", F.posexplode(pieces).alias("pos", "piece"))
    kept = exploded.select("review_id", "pos", F.regexp_replace("piece", r"^\s+|\s+$", "").alias("sentence")) \
        .filter(F.col("sentence") != "")
    w = Window.partitionBy("review_id").orderBy("pos")
    return kept.select("review_id", F.row_number().over(w).cast("int").alias("sentence_id"), "sentence")


SENTENCES_SQL = f"""
WITH p AS (SELECT review_id, string_split(regexp_replace(text, '([.!?])\\s+', '\\1' || chr(31), 'g'), chr(31)) AS parts
           FROM {DISTINCT_REVIEWS} WHERE text IS NOT NULL),
u AS (SELECT review_id, unnest(parts) AS piece, unnest(range(1, len(parts) + 1)) AS pos FROM p),
k AS (SELECT review_id, pos, regexp_replace(piece, '^\\s+|\\s+$', '', 'g') AS sentence FROM u)
SELECT review_id, (row_number() OVER (PARTITION BY review_id ORDER BY pos))::INT AS sentence_id, sentence
FROM k WHERE sentence <> ''
"""
