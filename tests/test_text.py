"""Tokens and n-grams on small hand-written texts, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from prosaic.functions import text as tx
from prosaic.operators import dfm


def one(spark, col, text):
    return spark.createDataFrame([(text,)], "text string").select(col.alias("v")).first()["v"]


def test_word_tokens_keep_inner_marks_and_drop_numbers(spark):
    got = one(spark, tx.word_tokens(F.col("text")), "Don't pay 12.50 for a well-known café, OK?")
    assert got == ["don't", "pay", "for", "a", "well-known", "café", "ok"]


def test_ngrams_join_with_underscore_and_guard_short_arrays(spark):
    toks = F.array(*[F.lit(w) for w in ["a", "b", "c"]])
    assert one(spark, tx.ngrams(toks, 2), "x") == ["a_b", "b_c"]
    assert one(spark, tx.ngrams(toks, 4), "x") == []
    assert one(spark, tx.ngram_range(toks, (1, 2)), "x") == ["a", "b", "c", "a_b", "b_c"]


def test_ngrams_bridge_removed_stop_words(spark):
    terms = dfm.ngram_terms(F.col("text"), (2,), ["the"])
    assert one(spark, terms, "Loved the pasta") == ["loved_pasta"]


def test_null_and_empty_text(spark):
    assert one(spark, tx.count_letter_runs(F.col("text")), None) == 0
    assert one(spark, tx.ngram_range(tx.letter_runs(F.col("text")), (1, 2)), "") == []


def test_term_counts_and_tfidf_on_a_toy_corpus(spark):
    docs = spark.createDataFrame([(1, "this is a sentence"), (2, "this is a rare word"), (3, "this is"),
                                  (4, "is it"), (5, "word")], "doc_id long, text string")
    counts = dfm.term_counts(docs, "doc_id", tx.letter_runs(F.col("text")))
    rows = {(r["doc_id"], r["term"]): r["tfidf"] for r in dfm.tfidf(counts, "doc_id", F.lit(5)).collect()}
    assert abs(rows[(1, "is")] - 0.09691) < 1e-5
    assert abs(rows[(2, "rare")] - 0.69897) < 1e-5


def test_first_match_replace_and_negative_substring(spark):
    assert one(spark, tx.replace_first(F.col("text"), "o", "0"), "foo boo") == "f0o boo"
    assert one(spark, tx.substring_range(F.col("text"), -4, -1), "01/02/2011") == "2011"
