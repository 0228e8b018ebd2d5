"""Motifs: what the parser's head links say about chosen entities.

A pattern describes a way from the entity's token to the motif token inside a
sentence. Each sentence is gathered once, and all patterns are followed in it,
so the tokens are shuffled once whatever the number of patterns.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Pattern(NamedTuple):
    """One way to a motif.

    ``link`` is the entity's relation to its head; without it the entity
    itself is the head. ``head`` asks for a value of one of the head's columns.
    ``other`` is the relation of the motif token to that head; without it the
    head is the motif token.
    """

    kind: str
    link: str | None = None
    head: tuple[str, str] | None = None
    other: str | None = None


PATTERNS = [
    Pattern("action", "nsubj", ("pos", "VERB")),
    Pattern("patient", "nsubj", ("pos", "VERB"), "dobj"),
    Pattern("treatment", "dobj", ("pos", "VERB")),
    Pattern("characterization", other="amod"),
    Pattern("characterization", "nsubj", ("lemma", "be"), "acomp"),
    Pattern("possession", "poss"),
]


def _follow(pattern: Pattern, entity: Column, tokens: Column) -> Column:
    """The motif tokens that one pattern leads to from an entity, as an array."""
    if pattern.link is None:
        heads = F.array(entity)
    else:
        heads = F.filter(tokens, lambda t: (entity["dep_rel"] == pattern.link) & (t["token_id"] == entity["head_token_id"])
                         & (t["token_id"] != entity["token_id"]))
    if pattern.head:
        heads = F.filter(heads, lambda h: h[pattern.head[0]] == pattern.head[1])
    if pattern.other:
        heads = F.flatten(F.transform(heads, lambda h: F.filter(tokens, lambda t: (t["head_token_id"] == h["token_id"]) & (
            t["token_id"] != h["token_id"]) & (t["dep_rel"] == pattern.other))))
    return F.transform(heads, lambda t: F.struct(F.lit(pattern.kind).alias("kind"), t["token_id"].alias("word_token_id"), t["lemma"].alias("word")))


def role_motifs(tokens: DataFrame, entities: list[str], patterns: list[Pattern] = PATTERNS) -> DataFrame:
    """One row for each entity token, kind and motif token, with the sentence as written.

    ``tokens`` has one row per token, with the columns of the annotation
    table. An entity is a token whose lemma, in lower case, is in
    ``entities``. Returns ``doc_id, sentence_id, kind, entity_token_id,
    word_token_id, entity, word, sentence``; both words are lower-case lemmas.
    A root, which is its own head, has no other head.
    """
    fields = F.struct("token_id", "head_token_id", "token", F.lower("lemma").alias("lemma"), "pos", "dep_rel")
    sentences = tokens.groupBy("doc_id", "sentence_id").agg(F.array_sort(F.collect_list(fields)).alias("t"))
    named = sentences.withColumn("entity", F.explode(F.filter("t", lambda t: t["lemma"].isin(entities))))
    found = F.array_distinct(F.concat(*[_follow(p, F.col("entity"), F.col("t")) for p in patterns]))
    text = F.array_join(F.transform("t", lambda t: t["token"]), " ")
    motifs = named.select("doc_id", "sentence_id", "entity", text.alias("sentence"), F.explode(found).alias("m"))
    return motifs.select("doc_id", "sentence_id", "m.kind", F.col("entity.token_id").alias("entity_token_id"), "m.word_token_id",
                         F.col("entity.lemma").alias("entity"), "m.word", "sentence")
