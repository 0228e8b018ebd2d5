"""Jobs that search complaints: by meaning, by likeness to one issue, and by keyword."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prosaic.functions import text as tx
from prosaic.operators import concordance, dfm, embed, nearest, stats
from prosaic.operators import lexicon as lx
from prosaic.plans import common as c
from prosaic.plans.common import DISTINCT_COMPLAINTS
from prosaic.plans.vector_jobs import cosine_sql, vector_sql
from prosaic.sources.store import input_version, persist_once
from prosaic.sources.tables import read_tables


def _mean_vectors(docs: DataFrame, id_col: str, text: str, vectors: DataFrame, freqs: DataFrame) -> DataFrame:
    """Frequency-weighted mean word vectors of the texts that have one."""
    found = embed.mean_vectors(docs, id_col, tx.letter_runs(text), vectors, freqs, embed.dimension(vectors))
    return found.filter(F.exists("vec", lambda x: x != 0))


def complaint_vectors(spark: SparkSession, root: str) -> DataFrame:
    """``(complaint_id, vec)`` of all complaints with usable words, stored once for as long as the tables stay the same."""
    inputs = read_tables(spark, root, "complaints", "word_vectors", "word_freqs")
    made = _mean_vectors(c.complaints(spark, root), "complaint_id", "narrative", *inputs[1:])
    return persist_once(made, "complaint_vectors-" + "-".join(map(input_version, inputs)))


def complaint_search(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every sub-issue title the ``k`` complaints whose stored vectors are closest to the title's."""
    vectors, freqs = read_tables(spark, root, "word_vectors", "word_freqs")
    titles = c.complaints(spark, root).select("sub_issue").filter("sub_issue is not null").distinct()
    return nearest.nearest_vectors(_mean_vectors(titles, "sub_issue", "sub_issue", vectors, freqs), "sub_issue",
                                   complaint_vectors(spark, root), "complaint_id", k)


_TITLES = f"(SELECT DISTINCT sub_issue AS title FROM {DISTINCT_COMPLAINTS} WHERE sub_issue IS NOT NULL)"
COMPLAINT_SEARCH_SQL = f"""
WITH d AS ({vector_sql(DISTINCT_COMPLAINTS, "complaint_id", "narrative", True)}),
t AS ({vector_sql(_TITLES, "title", "title", True)}),
s AS (SELECT title AS sub_issue, complaint_id, round({cosine_sql("t.vec", "d.vec")}, 6) AS sim FROM t, d),
r AS (SELECT sub_issue, (row_number() OVER (PARTITION BY sub_issue ORDER BY sim DESC, complaint_id))::INT AS rank, complaint_id, sim
      FROM s WHERE sim IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""


def issue_similarity_profile(spark: SparkSession, root: str, issue: str = "Debt is not yours") -> DataFrame:
    """Mean likeness of each sub-issue's complaints to the pooled complaints of one, without what all texts share."""
    vectors, freqs = read_tables(spark, root, "word_vectors", "word_freqs")
    d = embed.dimension(vectors)
    complaints = c.complaints(spark, root)
    chosen = complaints.filter(F.col("sub_issue") == issue)
    target = embed.pooled_mean_vector(dfm.term_counts(chosen, "complaint_id", tx.letter_runs(F.col("narrative")), True), vectors, freqs, d)
    sims = embed.joint_similarity(complaint_vectors(spark, root), "complaint_id", target, d, trim=1)
    return stats.mean_se(sims.filter("sim is not null").join(complaints.select("complaint_id", "sub_issue"), "complaint_id"), ["sub_issue"], "sim")


def keyword_contexts(spark: SparkSession, root: str, lexicon: str = "tone_fin", category: str = "negative", width: int = 5) -> DataFrame:
    """Every word of a dictionary category in the complaints, as written, with the ``width`` tokens on each side."""
    words = lx.category_patterns(c.lexicons(spark, root), lexicon, category)
    return concordance.keyword_windows(c.complaints(spark, root), "complaint_id", "narrative", words, width)


KEYWORD_CONTEXTS_SQL = rf"""
WITH d AS (SELECT complaint_id, regexp_extract_all(narrative, '[\p{{L}}\p{{N}}]+(?:[''’.\-][\p{{L}}\p{{N}}]+)*|[^\p{{L}}\p{{N}}\s]') AS t
           FROM {DISTINCT_COMPLAINTS}),
o AS (SELECT complaint_id, t, unnest(range(1, len(t) + 1)) AS p FROM d),
k AS (SELECT DISTINCT lower(trim(term)) AS term FROM lexicon_terms WHERE lexicon = 'tone_fin' AND category = 'negative')
SELECT complaint_id, p::INT AS position, t[p] AS keyword, array_to_string(t[greatest(p - 5, 1):p - 1], ' ') AS before,
       array_to_string(t[p + 1:p + 5], ' ') AS after
FROM o WHERE EXISTS (SELECT 1 FROM k WHERE lower(t[p]) = term OR (suffix(term, '*') AND starts_with(lower(t[p]), left(term, length(term) - 1))))
"""
