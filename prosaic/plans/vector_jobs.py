"""Word-vector jobs: document embeddings, trimming, similarities and axes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prosaic.functions import text as tx
from prosaic.operators import dfm, embed, stats
from prosaic.operators import lexicon as lx
from prosaic.plans import common as c
from prosaic.plans.common import DISTINCT_COMPLAINTS, DISTINCT_REVIEWS
from prosaic.session import cut_lineage
from prosaic.sources.tables import read_table

DEFAULT_TARGET = "the food was delicious and the staff friendly"


def _vectors(spark, root):
    v = read_table(spark, root, "word_vectors")
    return v, embed.dimension(v)


def doc_embedding_sum(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per review: matching word occurrences and the sum of their vectors; the review columns ``keep`` follow."""
    r = c.reviews(spark, root)
    v, d = _vectors(spark, root)
    return embed.sum_vectors(r, "review_id", tx.letter_runs("text"), v, d, keep)


def review_mean_vectors(spark: SparkSession, root: str) -> DataFrame:
    r = c.reviews(spark, root)
    v, d = _vectors(spark, root)
    return embed.mean_vectors(r, "review_id", tx.letter_runs("text"), v,
                              read_table(spark, root, "word_freqs"), d)


def doc_embedding_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Per review: frequency-weighted mean word vector (zeros when no word matches)."""
    return review_mean_vectors(spark, root)


def embedding_pca_trim(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """Per review: weighted mean vector minus its top-k shared principal directions."""
    vecs = review_mean_vectors(spark, root).cache()
    d = embed.dimension(vecs)
    return embed.pca_trim(vecs, "review_id", d, k)


def similarity_to_target(spark: SparkSession, root: str, target: str = DEFAULT_TARGET, trim: int = 0) -> DataFrame:
    """Cosine of every review's weighted mean vector to that of a target text.

    With ``trim``, that many principal directions which reviews and target
    share are removed from both first.
    """
    v, d = _vectors(spark, root)
    freqs = read_table(spark, root, "word_freqs")
    t = spark.createDataFrame([(0, target)], "tid long, text string")
    tvec = embed.mean_vectors(t, "tid", tx.letter_runs("text"), v, freqs, d)
    vecs = review_mean_vectors(spark, root)
    if trim:
        vecs = cut_lineage(vecs)
        sims = embed.joint_similarity(vecs, "review_id", tvec, d, trim)
        return vecs.select("review_id").join(sims, "review_id", "left")
    return vecs.select("review_id", embed.cosine(F.col("vec"), embed.vector_literal(tvec)).alias("sim"))


def vector_sql(source: str, id_col: str, text: str, weighted: bool) -> str:
    """DuckDB reference: summed or weighted-mean word vectors per document."""
    w = "1e-3 / (1e-3 + f.freq_avg / 1e6)" if weighted else "1.0"
    fj = "JOIN word_freqs f ON f.word = o.word" if weighted else ""
    return f"""
WITH docs AS (SELECT {id_col} AS id FROM {source}),
o AS (SELECT {id_col} AS id, unnest(regexp_extract_all(lower({text}), '\\p{{L}}+')) AS word FROM {source}),
m AS (SELECT o.id, {w} AS w, v.vec FROM o JOIN word_vectors v ON v.word = o.word {fj}),
e AS (SELECT id, w, unnest(vec)::DOUBLE AS x, unnest(range(len(vec))) AS i FROM m),
s AS (SELECT id, i, sum(w * x) AS sx FROM e GROUP BY id, i),
a AS (SELECT id, list(sx ORDER BY i) AS sums FROM s GROUP BY id),
c AS (SELECT id, count(*) AS n_matched, sum(w) AS wsum FROM m GROUP BY id),
dim AS (SELECT len(vec) AS d FROM word_vectors LIMIT 1)
SELECT docs.id AS {id_col}, coalesce(c.n_matched, 0)::BIGINT AS n_matched,
       CASE WHEN c.wsum > 0 THEN {'list_transform(a.sums, lambda x: x / c.wsum)' if weighted else 'a.sums'}
            ELSE list_transform(range((SELECT d FROM dim)), lambda x: 0.0::DOUBLE) END AS vec
FROM docs LEFT JOIN a ON a.id = docs.id LEFT JOIN c ON c.id = docs.id
"""


DOC_EMBEDDING_SUM_SQL = vector_sql(DISTINCT_REVIEWS, "review_id", "text", False)
DOC_EMBEDDING_WEIGHTED_SQL = ("SELECT review_id, vec FROM (" +
                              vector_sql(DISTINCT_REVIEWS, "review_id", "text", True) + ")")


def cosine_sql(a: str, b: str) -> str:
    return (f"CASE WHEN sqrt(list_dot_product({a}, {a})) * sqrt(list_dot_product({b}, {b})) > 0 THEN "
            f"list_dot_product({a}, {b}) / (sqrt(list_dot_product({a}, {a})) * sqrt(list_dot_product({b}, {b}))) END")


SIMILARITY_TO_TARGET_SQL = f"""
WITH r AS ({vector_sql(DISTINCT_REVIEWS, "review_id", "text", True)}),
t AS ({vector_sql("(SELECT 0 AS tid, '" + DEFAULT_TARGET + "' AS text)", "tid", "text", True)})
SELECT r.review_id, {cosine_sql("r.vec", "t.vec")} AS sim FROM r, t
"""


def bow_cosine_to_target(spark: SparkSession, root: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Cosine of each review's word counts to the target text's word counts."""
    r = c.reviews(spark, root)
    counts = dfm.term_counts(r, "review_id", tx.word_tokens(F.col("text")), unique_ids=True)
    t = spark.createDataFrame([(0, target)], "tid long, text string")
    tcounts = dfm.term_counts(t, "tid", tx.word_tokens(F.col("text"))).select("term", F.col("n").alias("m"))
    tnorm = tcounts.select(F.sqrt(F.sum(F.col("m") * F.col("m")))).scalar()
    per = counts.join(F.broadcast(tcounts), "term", "left").groupBy("review_id").agg(
        F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.coalesce(F.col("n") * F.col("m"), F.lit(0))).alias("nm"))
    sim = F.when(F.col("nn") > 0, F.col("nm") / (F.sqrt("nn") * tnorm))
    return r.select("review_id").join(per, "review_id", "left").select("review_id", sim.alias("sim"))


BOW_COSINE_SQL = f"""
WITH t AS (SELECT review_id, term, count(*) AS n FROM (
             SELECT review_id, unnest({c.word_tokens_sql('text')}) AS term FROM {DISTINCT_REVIEWS}) GROUP BY ALL),
g AS (SELECT term, count(*) AS m FROM (SELECT unnest({c.word_tokens_sql("'" + DEFAULT_TARGET + "'")}) AS term) GROUP BY term),
gn AS (SELECT sqrt(sum(m * m)) AS gn FROM g),
p AS (SELECT review_id, sum(n * n) AS nn, sum(coalesce(n * m, 0)) AS nm FROM t LEFT JOIN g USING (term) GROUP BY review_id)
SELECT r.review_id, CASE WHEN nn > 0 THEN nm / (sqrt(nn) * gn.gn) END AS sim
FROM {DISTINCT_REVIEWS} r LEFT JOIN p USING (review_id), gn
"""


def _axis(spark, root, axis_name: str = "sentiment"):
    v, d = _vectors(spark, root)
    pairs = read_table(spark, root, "antonym_pairs").filter(F.col("axis") == axis_name)
    return embed.vector_literal(embed.axis_vector(pairs, v, d), "axis")


def semantic_axis_scores(spark: SparkSession, root: str, axis_name: str = "sentiment", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per review: cosine of its summed word vector with the antonym-pair axis; the review columns ``keep`` follow."""
    axis = _axis(spark, root, axis_name)
    sums = doc_embedding_sum(spark, root, keep)
    return sums.select("review_id", embed.cosine(F.col("vec"), axis).alias("score"), *keep)


SEMANTIC_AXIS_SQL = f"""
WITH v AS (SELECT word, list_transform(vec, lambda x: x::DOUBLE) AS vec FROM word_vectors
           WHERE list_dot_product(vec::DOUBLE[], vec::DOUBLE[]) > 0),
u AS (SELECT word, list_transform(vec, lambda x: x / sqrt(list_dot_product(vec, vec))) AS vec FROM v),
p AS (SELECT list_transform(list_zip(h.vec, l.vec), lambda z: z[1] - z[2]) AS dv
      FROM antonym_pairs a JOIN u h ON h.word = a.high JOIN u l ON l.word = a.low WHERE a.axis = 'sentiment'),
pu AS (SELECT list_transform(dv, lambda x: x / sqrt(list_dot_product(dv, dv))) AS dv FROM p),
e AS (SELECT unnest(dv) AS x, unnest(range(len(dv))) AS i FROM pu),
m AS (SELECT list(mx ORDER BY i) AS m FROM (SELECT i, avg(x) AS mx FROM e GROUP BY i)),
ax AS (SELECT list_transform(m, lambda x: x / sqrt(list_dot_product(m, m))) AS axis FROM m),
r AS ({vector_sql(DISTINCT_REVIEWS, "review_id", "text", False)})
SELECT r.review_id, {cosine_sql("r.vec", "ax.axis")} AS score FROM r, ax
"""


def axis_score_by_stars(spark: SparkSession, root: str) -> DataFrame:
    """Mean and standard error of the semantic-axis score per star level."""
    s = semantic_axis_scores(spark, root, keep=("stars",)).filter(F.col("score").isNotNull())
    return stats.mean_se(s, ["stars"], "score")


AXIS_BY_STARS_SQL = f"""
WITH s AS ({SEMANTIC_AXIS_SQL})
SELECT stars, count(*)::BIGINT AS n, avg(score) AS mean, CASE WHEN count(*) >= 2 THEN stddev_samp(score) / sqrt(count(*)) END AS se
FROM s JOIN {DISTINCT_REVIEWS} USING (review_id) WHERE score IS NOT NULL GROUP BY stars
"""


def dictionary_vector_similarity(spark: SparkSession, root: str, category: str = "negative") -> DataFrame:
    """Cosine of each complaint's weighted vector to the tone category as one document."""
    v, d = _vectors(spark, root)
    freqs = read_table(spark, root, "word_freqs")
    terms = lx.entries(c.lexicons(spark, root), "tone_fin").filter(
        (F.col("category") == category) & ~F.col("term").endswith("*")).select("term").distinct()
    doc = terms.agg(F.array_join(F.sort_array(F.collect_list("term")), " ").alias("text")) \
        .withColumn("tid", F.lit(0))
    cvec = embed.vector_literal(embed.mean_vectors(doc, "tid", tx.letter_runs("text"), v, freqs, d))
    comp = c.complaints(spark, root)
    vecs = embed.mean_vectors(comp, "complaint_id", tx.letter_runs("narrative"), v, freqs, d)
    return vecs.select("complaint_id", embed.cosine(F.col("vec"), cvec).alias("sim"))


DICTIONARY_VECTOR_SQL = f"""
WITH r AS ({vector_sql(DISTINCT_COMPLAINTS, "complaint_id", "narrative", True)}),
td AS (SELECT 0 AS tid, string_agg(term, ' ' ORDER BY term) AS text FROM (
        SELECT DISTINCT lower(trim(term)) AS term FROM lexicon_terms
        WHERE lexicon = 'tone_fin' AND category = 'negative' AND NOT suffix(lower(trim(term)), '*'))),
t AS ({vector_sql("td", "tid", "text", True)})
SELECT r.complaint_id, {cosine_sql("r.vec", "t.vec")} AS sim FROM r, t
"""


def reference_group_similarity(spark: SparkSession, root: str, stars: float = 5.0) -> DataFrame:
    """Similarity of each review to the pooled five-star reviews, summarised per star level."""
    r = c.reviews(spark, root)
    v, d = _vectors(spark, root)
    freqs = read_table(spark, root, "word_freqs")
    group = dfm.term_counts(r.filter(F.col("stars") == stars), "review_id", tx.letter_runs("text"), unique_ids=True)
    ref = embed.vector_literal(embed.pooled_mean_vector(group, v, freqs, d))
    vecs = embed.mean_vectors(r, "review_id", tx.letter_runs("text"), v, freqs, d, keep=("stars",))
    sims = vecs.select("stars", embed.cosine(F.col("vec"), ref).alias("sim")).filter(F.col("sim").isNotNull())
    return stats.mean_se(sims, ["stars"], "sim")


def most_similar_to_funniest(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k reviews most similar (weighted word vectors) to the review with most funny votes."""
    r = c.reviews(spark, root).filter(F.col("text").isNotNull())
    funny = r.select("review_id", tx.parse_whole_number(F.col("funny")).alias("f")).filter(F.col("f").isNotNull())
    target = funny.orderBy(F.col("f").desc(), "review_id").limit(1).select("review_id")
    target_id = target.scalar()
    v, d = _vectors(spark, root)
    one = r.filter(F.col("review_id") == target_id).select("review_id", "text")
    tvec = embed.vector_literal(embed.mean_vectors(
        one, "review_id", tx.letter_runs("text"), v, read_table(spark, root, "word_freqs"), d))
    vecs = review_mean_vectors(spark, root)
    sims = vecs.filter(F.col("review_id") != target_id).select(
        "review_id", embed.cosine(F.col("vec"), tvec).alias("sim")).filter(F.col("sim").isNotNull())
    top = sims.orderBy(F.col("sim").desc(), "review_id").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("sim").desc(), "review_id")).cast("int").alias("rank"),
                      "review_id", "sim", target_id.alias("target_id"))
