"""Stored vector search, word patterns, keyword windows, motifs and checked joins. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from prosaic.functions import patterns, text as tx
from prosaic.operators import checked_join, concordance, dfm, motifs, nearest
from prosaic.plans import complaint_search, vector_jobs

VECTORS = "id long, vec array<double>, sim string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=5).round(1).tolist(), "x") for i in range(300)]
    rows += [(300 + i, rows[7 * i][1], "x") for i in range(20)] + [(400, [0.0] * 5, "x"), (401, None, "x")]
    return rows, spark.createDataFrame(rows, VECTORS).repartition(5)


@pytest.mark.parametrize("cells", [8_000_000, 12])
def test_ten_searches_match_brute_force(spark, vectors, monkeypatch, cells):
    rows, stored = vectors
    monkeypatch.setattr(nearest, "SEARCH_CELLS", cells)
    monkeypatch.setattr(nearest, "SCORE_CELLS", 1000)
    asked = [(f"s{i}", rows[i][1]) for i in range(10)] + [("none", [0.0] * 5), ("null", None)]
    got = nearest.nearest_vectors(spark.createDataFrame(asked, "search string, vec array<double>"), "search", stored, "id", 4)
    want = []
    for name, vec in asked[:10]:
        sims = [(-round(float(np.dot(vec, v) / np.linalg.norm(vec) / np.linalg.norm(v)), 6), i) for i, v, _ in rows if v and any(v)]
        want += [(name, r + 1, i, -s) for r, (s, i) in enumerate(sorted(sims)[:4])]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_search_of_nothing(spark, vectors):
    empty = spark.createDataFrame([], "search string, vec array<double>")
    assert nearest.nearest_vectors(empty, "search", vectors[1], "id").count() == 0
    one = spark.createDataFrame([("a", [1.0] * 5)], "search string, vec array<double>")
    assert nearest.nearest_vectors(one, "search", vectors[1].limit(0), "id").count() == 0


def test_trimmed_target_similarity_keeps_every_review(spark, sf0001):
    plain, trimmed = (vector_jobs.similarity_to_target(spark, sf0001, trim=t) for t in (0, 1))
    both = plain.join(trimmed.withColumnRenamed("sim", "trimmed"), "review_id")
    assert both.count() == plain.count()
    assert both.filter("(sim is null) <> (trimmed is null)").count() == 0 and both.filter("abs(sim - trimmed) > 0.01").count() > 0


def test_issue_profile(spark, sf0001):
    profile = complaint_search.issue_similarity_profile(spark, sf0001).collect()
    own = [r.mean for r in profile if r.sub_issue == "Debt is not yours"]
    assert len(own) == 1 and own[0] > np.mean([r.mean for r in profile])
    assert complaint_search.issue_similarity_profile(spark, sf0001, "no such issue").count() == 0


def matching(spark, words, wanted):
    df = spark.createDataFrame([(words,)], "w array<string>")
    return df.select(patterns.select_words(F.col("w"), wanted)).first()[0]


def test_word_patterns(spark):
    words = ["abandon", "abandoned", "aband", "loss", "losses", "re-do", "a*b", "a.b", "axb", "color", "colour"]
    assert matching(spark, words, ["abandon*", "loss"]) == ["abandon", "abandoned", "loss"]
    assert matching(spark, words, ["col*r", "re-*"]) == ["re-do", "color", "colour"]
    assert matching(spark, words, [r"a\*b", "a.b"]) == ["a*b", "a.b"]
    assert matching(spark, words, []) == []
    df = spark.createDataFrame([(words,)], "w array<string>")
    assert df.select(patterns.select_words(F.col("w"), ["a*", "l*", "c*"], keep=False)).first()[0] == ["re-do"]


def test_invalid_patterns_are_refused_before_a_job(spark):
    for wrong in ("*", "", "**"):
        with pytest.raises(ValueError, match="names no word"):
            patterns.matches_any(F.lit("x"), [wrong])
    with pytest.raises(ValueError, match=r"invalid pattern '\*a'"):
        patterns.checked_expression("*a")
    assert patterns.checked_expression(r"\*a") == r"\*a"


def test_features_by_pattern(spark):
    df = spark.createDataFrame([(1, "Waiters wait; the waiter waited, not I")], "id long, text string")
    counts = dfm.feature_counts(df, "id", stems=False, keep_words=["wait*", "not"])
    assert {r.term: r.n for r in counts.collect()} == {"waiters": 1, "wait": 1, "waiter": 1, "waited": 1, "not": 1}


def test_keywords_keep_place_case_and_marks(spark):
    rows = [(1, "No! The LOSS, they said, was Losing-streak's fault. Loss", 9), (2, None, 9), (3, "", 9), (4, "lossy", 9)]
    df = spark.createDataFrame(rows, "id long, text string, position int")
    got = [tuple(r) for r in concordance.keyword_windows(df, "id", "text", ["loss", "losing*"], 3).orderBy("id", "position").collect()]
    assert got == [(1, 4, "LOSS", "No ! The", ", they said"), (1, 10, "Losing-streak's", "said , was", "fault . Loss"),
                   (1, 13, "Loss", "Losing-streak's fault .", "")]
    assert df.select(tx.marked_tokens("text", lower=False)).first()[0][:2] == ["No", "!"]


SENTENCE = [  # "The old waiter brought her menus and was kind ."
    (1, 3, "The", "the", "DET", "det"), (2, 3, "old", "old", "ADJ", "amod"), (3, 4, "waiter", "Waiter", "NOUN", "nsubj"),
    (4, 4, "brought", "bring", "VERB", "ROOT"), (5, 6, "her", "she", "PRON", "poss"), (6, 4, "menus", "menu", "NOUN", "dobj"),
    (7, 4, "and", "and", "CCONJ", "cc"), (8, 4, "greeted", "greet", "VERB", "conj"), (9, 8, "server", "server", "NOUN", "dobj"),
    (10, 11, "he", "he", "PRON", "nsubj"), (11, 4, "was", "be", "AUX", "conj"), (12, 11, "kind", "kind", "ADJ", "acomp")]


def test_all_motif_kinds_come_from_patterns(spark):
    rows = [(1, 1, *t) for t in SENTENCE] + [(1, 2, 1, 1, "Waiter", "waiter", "NOUN", "ROOT")]
    tokens = spark.createDataFrame(rows, "doc_id long, sentence_id int, token_id int, head_token_id int, token string, lemma string, pos string, dep_rel string")
    got = motifs.role_motifs(tokens, ["waiter", "she", "server", "he"]).collect()
    assert {(r.kind, r.entity, r.word) for r in got} == {
        ("action", "waiter", "bring"), ("patient", "waiter", "menu"), ("characterization", "waiter", "old"), ("possession", "she", "menu"),
        ("treatment", "server", "greet"), ("characterization", "he", "kind")}
    assert {r.sentence for r in got} == {"The old waiter brought her menus and greeted server he was kind"} and len(got) == 6
    own = [motifs.Pattern("verb of object", "dobj", ("lemma", "greet"))]
    assert [r.kind for r in motifs.role_motifs(tokens, ["server"], own).collect()] == ["verb of object"]


def test_checked_join_stops_with_counts(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "term string, coef int")
    right = spark.createDataFrame([("a", 0.1), ("b", 0.2), ("z", 0.3), ("z", 0.4)], "term string, freq double")
    got = checked_join.checked_join(left, right, "term", "mean count")
    assert sorted(map(tuple, got.collect())) == [("a", 1, 0.1), ("b", 2, 0.2), ("b", 3, 0.2)]
    with pytest.raises(ValueError, match="of 3 rows, 2 have no mean count and 0 have several .*'b'"):
        checked_join.checked_join(left, right.filter("term <> 'b'"), "term", "mean count")
    with pytest.raises(ValueError, match="0 have no mean count and 1 have several"):
        checked_join.checked_join(left, right.unionAll(right.filter("term = 'a'")), "term", "mean count")
