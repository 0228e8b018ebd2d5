"""Jobs on what parsed reviews say about the people in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prosaic.operators import annotate, motifs
from prosaic.plans import common as c
from prosaic.plans.common import DISTINCT_REVIEWS
from prosaic.sources.tables import read_table

STAFF = ["server", "waiter", "waitress", "he", "she"]
MALE, FEMALE = ["he", "waiter"], ["she", "waitress"]


def role_motifs(spark: SparkSession, root: str, entities: list[str] = STAFF) -> DataFrame:
    """What the entities do, undergo, are like and own in the parsed reviews, each with its sentence."""
    return motifs.role_motifs(annotate.distinct_tokens(read_table(spark, root, "review_parses")), entities)


_NAMES = ", ".join(f"'{x}'" for x in STAFF)
ROLE_MOTIFS_SQL = f"""
WITH t AS (SELECT DISTINCT * REPLACE (lower(lemma) AS lemma) FROM review_parses),
s AS (SELECT doc_id, sentence_id, string_agg(token, ' ' ORDER BY token_id) AS sentence FROM t GROUP BY ALL),
e AS (SELECT * FROM t WHERE lemma IN ({_NAMES})),
h AS (SELECT e.doc_id, e.sentence_id, e.token_id AS entity_token_id, e.lemma AS entity, e.dep_rel AS link, h.token_id, h.lemma, h.pos
      FROM e JOIN t h ON h.doc_id = e.doc_id AND h.sentence_id = e.sentence_id AND h.token_id = e.head_token_id AND h.token_id <> e.token_id),
o AS (SELECT h.* EXCLUDE (token_id, lemma), h.lemma AS head, o.token_id, o.lemma, o.dep_rel
      FROM h JOIN t o ON o.doc_id = h.doc_id AND o.sentence_id = h.sentence_id AND o.head_token_id = h.token_id AND o.token_id <> h.token_id),
m AS (SELECT doc_id, sentence_id, 'action' AS kind, entity_token_id, token_id, entity, lemma FROM h WHERE link = 'nsubj' AND pos = 'VERB'
      UNION SELECT doc_id, sentence_id, 'treatment', entity_token_id, token_id, entity, lemma FROM h WHERE link = 'dobj' AND pos = 'VERB'
      UNION SELECT doc_id, sentence_id, 'possession', entity_token_id, token_id, entity, lemma FROM h WHERE link = 'poss'
      UNION SELECT doc_id, sentence_id, 'patient', entity_token_id, token_id, entity, lemma FROM o
            WHERE link = 'nsubj' AND pos = 'VERB' AND dep_rel = 'dobj'
      UNION SELECT doc_id, sentence_id, 'characterization', entity_token_id, token_id, entity, lemma FROM o
            WHERE link = 'nsubj' AND head = 'be' AND dep_rel = 'acomp'
      UNION SELECT e.doc_id, e.sentence_id, 'characterization', e.token_id, a.token_id, e.lemma, a.lemma FROM e JOIN t a
            ON a.doc_id = e.doc_id AND a.sentence_id = e.sentence_id AND a.head_token_id = e.token_id AND a.token_id <> e.token_id AND a.dep_rel = 'amod')
SELECT doc_id, sentence_id, kind, entity_token_id, token_id AS word_token_id, entity, lemma AS word, sentence FROM m JOIN s USING (doc_id, sentence_id)
"""


def motif_gender_ratings(spark: SparkSession, root: str, least: int = 10) -> DataFrame:
    """Actions and characterizations of men and women, and the stars of the reviews with and without each.

    Characterizations need more than ``least`` motifs. Every review counts
    once in a mean, however often it uses the word.
    """
    found = role_motifs(spark, root, MALE + FEMALE).filter("kind in ('action', 'characterization')").withColumn("man", F.col("entity").isin(MALE))
    parsed = read_table(spark, root, "review_parses").select("doc_id").distinct()
    stars = parsed.join(c.reviews(spark, root).select(F.col("review_id").alias("doc_id"), "stars"), "doc_id")
    whole = F.broadcast(stars.agg(F.count("stars").alias("all_n"), F.sum("stars").alias("all_sum")))
    by_doc = found.groupBy("kind", "word", "doc_id").agg(F.count_if("man").alias("male"), F.count_if(~F.col("man")).alias("female"))
    per = by_doc.join(stars, "doc_id", "left").groupBy("kind", "word").agg(
        F.sum("male").alias("male"), F.sum("female").alias("female"), F.count("*").alias("n_reviews"),
        F.count("stars").alias("n"), F.sum("stars").alias("sum")).withColumn("total", F.col("male") + F.col("female"))
    mean = lambda total, n: F.try_divide(total, n)
    return per.filter((F.col("kind") == "action") | (F.col("total") > least)).crossJoin(whole).select(
        "kind", "word", "male", "female", "total", (F.col("male") / F.col("total")).alias("tilt"), "n_reviews",
        mean(F.col("sum"), F.col("n")).alias("mean_stars"),
        mean(F.coalesce("all_sum", F.lit(0.0)) - F.coalesce("sum", F.lit(0.0)), F.col("all_n") - F.col("n")).alias("other_stars"))


MOTIF_GENDER_RATINGS_SQL = f"""
WITH m AS (SELECT *, entity IN ('he', 'waiter') AS man FROM ({ROLE_MOTIFS_SQL}) WHERE entity <> 'server' AND kind IN ('action', 'characterization')),
s AS (SELECT doc_id, stars FROM (SELECT DISTINCT doc_id FROM review_parses) JOIN {DISTINCT_REVIEWS} r ON r.review_id = doc_id),
g AS (SELECT kind, word, count(*) FILTER (WHERE man) AS male, count(*) FILTER (WHERE NOT man) AS female, count(*) AS total,
             count(DISTINCT doc_id) AS n_reviews FROM m GROUP BY kind, word)
SELECT kind, word, male, female, total, male / total AS tilt, n_reviews,
       (SELECT avg(stars) FROM s WHERE doc_id IN (SELECT doc_id FROM m WHERE m.kind = g.kind AND m.word = g.word)) AS mean_stars,
       (SELECT avg(stars) FROM s WHERE doc_id NOT IN (SELECT doc_id FROM m WHERE m.kind = g.kind AND m.word = g.word)) AS other_stars
FROM g WHERE kind = 'action' OR total > 10
"""
