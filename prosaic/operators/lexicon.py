"""Dictionaries: lexicon entries, exact and prefix-pattern lookup, tone scores.

Lexicons are small, fixed-size tables, so they are broadcast.  Prefix
patterns (``term*``) are resolved against the *distinct vocabulary* of the
corpus with an equi-join on (prefix length, prefix), never a theta join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lexicon is a fixed reference table; above this size it is not collected.
MAX_LEXICON_ROWS = 1_000_000


def entries(lexicons: DataFrame, name: str) -> DataFrame:
    """Distinct ``(term, category, weight)`` of one lexicon, terms trimmed and lower-cased."""
    return (lexicons.filter(F.col("lexicon") == name)
            .select(F.lower(F.trim("term")).alias("term"), "category", "weight")
            .distinct())


def term_list(lexicons: DataFrame, name: str) -> list[str]:
    """Terms of a small lexicon (stop words) as a Python list, size-checked."""
    rows = entries(lexicons, name).select("term").distinct().limit(MAX_LEXICON_ROWS + 1).collect()
    if len(rows) > MAX_LEXICON_ROWS:
        raise ValueError(f"lexicon {name} has more than {MAX_LEXICON_ROWS} terms")
    return [r.term for r in rows]


def category_patterns(lexicons: DataFrame, name: str, category: str) -> list[str]:
    """Words and prefix patterns of one category, as a size-checked Python list."""
    return sorted(term_list(lexicons.filter(F.col("category") == category), name))


def resolve_patterns(vocab: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Match distinct tokens to dictionary entries.

    ``vocab`` has a ``token`` column (distinct); ``dictionary`` has ``term``
    and ``category``.  Terms ending in ``*`` match tokens starting with the
    part before it, other terms match equal tokens.  Returns distinct
    ``(token, category)``: a token counts once per category.
    """
    d = F.broadcast(dictionary.select("term", "category"))
    exact = d.filter(~F.col("term").endswith("*"))
    globs = (d.filter(F.col("term").endswith("*"))
             .select(F.expr("substring(term, 1, char_length(term) - 1)").alias("prefix"), "category")
             .withColumn("plen", F.char_length("prefix")))
    hits_exact = vocab.join(exact, vocab.token == exact.term).select("token", "category")
    lengths = sorted(r.plen for r in globs.select("plen").distinct().collect())
    if not lengths:
        return hits_exact.distinct()
    # each token is paired with its own prefixes of the lengths patterns use
    prefixed = (vocab.withColumn("plen", F.explode(F.array(*[F.lit(n) for n in lengths])))
                .filter(F.char_length("token") >= F.col("plen"))
                .withColumn("prefix", F.expr("substring(token, 1, plen)")))
    hits_glob = prefixed.join(globs, ["plen", "prefix"]).select("token", "category")
    return hits_exact.unionByName(hits_glob).distinct()


def count_matches(tokens: Column, terms: list[str]) -> Column:
    """Number of elements of ``tokens`` that match any of ``terms``; ``*`` at the end of a term stands for any characters.

    Prefixes are looked up by length, so the time per token does not depend on how many terms there are.
    """
    words = sorted(t for t in terms if not t.endswith("*"))
    prefixes: dict[int, list[str]] = {}
    for t in sorted(set(terms) - set(words)):
        prefixes.setdefault(len(t) - 1, []).append(t[:-1])

    def matches(token):
        found = token.isin(words)
        for length, same in prefixes.items():
            found = found | F.substring(token, 1, length).isin(same)
        return found

    return F.size(F.filter(tokens, matches))


def category_table(docs: DataFrame, id_col: str, text: Column, dictionary: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every (document, category) with n matching letter runs, words and share.

    Rows exist for every document and every category of the dictionary, zero
    counts included; share = n / words, null when the text has no words. The
    columns ``keep`` of ``docs`` follow. Each document is counted within its
    own row: nothing is joined, so nothing that grows with the documents is
    sent to the driver.
    """
    from prosaic.functions import text as tx
    rows = dictionary.select("category", "term").distinct().limit(MAX_LEXICON_ROWS + 1).collect()
    if len(rows) > MAX_LEXICON_ROWS:
        raise ValueError(f"dictionary has more than {MAX_LEXICON_ROWS} terms")
    terms: dict[str, list[str]] = {}
    for r in rows:
        terms.setdefault(r.category, []).append(r.term)
    counted = tx.let(F.coalesce(tx.letter_runs(text), F.array().cast("array<string>")), lambda toks: F.array(*[
        F.struct(F.lit(k).alias("category"), count_matches(toks, terms[k]).cast("long").alias("n"),
                 F.size(toks).cast("long").alias("words")) for k in sorted(terms)]))
    if not terms:
        counted = F.array().cast("array<struct<category:string,n:bigint,words:bigint>>")
    return docs.select(id_col, *keep, F.inline(counted)).select(
        id_col, "category", "n", "words", F.try_divide(F.col("n").cast("double"), F.col("words")).alias("share"), *keep)


def polarity_net(docs: DataFrame, id_col: str, text: Column, lexicons: DataFrame,
                 lexicon: str = "polarity_pm", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per document: pos, neg polarity-word counts, words, net = (pos - neg) / words. The columns ``keep`` of ``docs`` follow.

    Each document is counted within its own row, so nothing is shuffled.
    """
    from prosaic.functions import text as tx
    whole_words = entries(lexicons, lexicon).filter((F.col("weight") != 0) & ~F.col("term").endswith("*"))
    rows = whole_words.limit(MAX_LEXICON_ROWS + 1).collect()
    if len(rows) > MAX_LEXICON_ROWS:
        raise ValueError(f"lexicon {lexicon} has more than {MAX_LEXICON_ROWS} terms")
    signs = {"pos": sorted({r.term for r in rows if r.weight > 0}),
             "neg": sorted({r.term for r in rows if r.weight < 0})}
    counted = tx.let(F.coalesce(tx.letter_runs(text), F.array().cast("array<string>")), lambda toks: F.struct(
        *[count_matches(toks, terms).cast("long").alias(name) for name, terms in signs.items()],
        F.size(toks).cast("long").alias("words")))
    return docs.select(id_col, *keep, F.inline(F.array(counted))).select(
        id_col, "pos", "neg", "words", F.try_divide((F.col("pos") - F.col("neg")).cast("double"), F.col("words")).alias("net"), *keep)
