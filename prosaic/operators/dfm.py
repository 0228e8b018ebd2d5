"""Document-feature matrix in long form: ``(doc id, term, n)``.

The matrix is never widened: a document's counts are rows, vocabularies are
small ``(term, df, total, idx)`` tables, and model inputs are sparse vectors
assembled from the rows.  Documents with one row each are counted within
their row, without a shuffle or a table of counts in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prosaic.functions import text as tx
from prosaic.functions.patterns import select_words
from prosaic.functions.stem import stem_tokens_udf


def term_counts(docs: DataFrame, id_col: str, terms: Column, unique_ids: bool = False) -> DataFrame:
    """Rows ``(id, term, n)``: occurrences of each element of ``terms``.

    With ``unique_ids`` the caller promises that every id has one row. Each
    row is then counted by itself, in memory that does not grow with the
    documents; otherwise the counts of rows with the same id are added up.
    """
    if unique_ids:
        return docs.select(F.col(id_col), F.inline(tx.item_counts(terms)))
    return (docs.select(F.col(id_col), F.explode(terms).alias("term"))
            .groupBy(id_col, "term")
            .agg(F.count(F.lit(1)).alias("n")))


# A per-term table (stems, lemmas, indexes) is broadcast only up to this many rows.
BROADCAST_MAX_TERMS = 2_000_000


def map_terms(counts: DataFrame, mapping: DataFrame, key: str = "term") -> DataFrame:
    """Join count rows to a per-term table; broadcast it when its row count is within the bound.

    A term-keyed shuffle of the count rows is skewed toward common words;
    the per-term table grows with the vocabulary, not with the documents, so
    it is normally the broadcast side.  Above the bound the join shuffles
    and adaptive execution splits the hot partitions.
    """
    mapping = mapping.cache()
    small = mapping.limit(BROADCAST_MAX_TERMS + 1).count() <= BROADCAST_MAX_TERMS
    return counts.join(F.broadcast(mapping) if small else mapping, key)


def remove_terms(tokens: Column, stop_words: list[str]) -> Column:
    """Drop array elements that are in ``stop_words`` (a bounded list)."""
    if not stop_words:
        return tokens
    stop = sorted(set(stop_words))
    # a literal IN list becomes a hash-set lookup (InSet), not a scan per token
    return F.filter(tokens, lambda t: ~t.isin(stop))


def ngram_terms(text, ns=(1, 2), stop_words: list[str] | None = None,
                letters_only: bool = False) -> Column:
    """Lower-cased tokens minus stop words, then n-grams for each n in ``ns``.

    Stop words are removed before n-grams are formed, so grams bridge them.
    ``letters_only`` uses maximal letter runs instead of word tokens.
    """
    toks = tx.letter_runs(text) if letters_only else tx.word_tokens(text)
    toks = remove_terms(toks, stop_words or [])
    return tx.ngram_range(toks, ns)


def feature_counts(docs: DataFrame, id_col: str, text: str = "text", ns: tuple[int, ...] = (1,), stems: bool = True,
                   stop_words: list[str] | None = None, keep_words: list[str] | None = None, lower: bool = True,
                   punctuation: bool = False, contractions: bool = False) -> DataFrame:
    """Rows ``(id, term, n)`` of a text column, by the steps of the standard feature pipeline.

    In this order: contractions are split into words; tokens are taken, with
    each punctuation mark as a token of its own if ``punctuation``; they are
    lower-cased and stemmed; tokens in ``stop_words``, or not in
    ``keep_words``, go; the n-grams of each length in ``ns`` are counted.
    Both lists are compared with the tokens as they then are, so with stems if
    ``stems``; words to keep may hold ``*`` for any further characters. Null and empty texts have no rows. Trim the result with
    ``vocabulary`` and ``match_vocabulary``.
    """
    source = tx.split_contractions(F.col(text)) if contractions else F.col(text)
    tokens = tx.marked_tokens(source, lower) if punctuation else tx.word_tokens(source, lower)
    if stems:
        tokens = stem_tokens_udf(tokens)
    tokens = remove_terms(tokens, stop_words or [])
    if keep_words is not None:
        tokens = select_words(tokens, sorted(set(keep_words)))
    return term_counts(docs.select(id_col, tokens.alias("_tokens")), id_col, tx.ngram_range(F.col("_tokens"), ns))


def n_docs(docs: DataFrame) -> Column:
    """Number of rows of ``docs`` as a scalar subquery column."""
    return docs.select(F.count(F.lit(1))).scalar()


def document_frequency(counts: DataFrame, id_col: str) -> DataFrame:
    """Per term: ``df`` = documents containing it, ``total`` = occurrences."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"),
                                      F.sum("n").alias("total"))


def vocabulary(counts: DataFrame, id_col: str, total_docs: Column,
               min_share: float = 0.0, min_df: int = 1) -> DataFrame:
    """Terms with df >= min_share * N and df >= min_df, indexed 1.. by df desc, term asc.

    ``total_docs`` counts every document, including those without tokens.
    The index is computed by ``row_index`` (range partitions plus
    per-partition offsets), so even an untrimmed vocabulary is never
    numbered in a single task.
    """
    vocab = document_frequency(counts, id_col)
    vocab = vocab.filter((F.col("df") >= F.lit(min_share) * total_docs) & (F.col("df") >= min_df))
    return row_index(vocab, [F.col("df").desc(), F.col("term")], "idx")


def row_index(df: DataFrame, order: list, name: str = "idx", partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1-based position of each row in a total ``order``, without a one-task window.

    Rows are range-partitioned on the order, numbered inside each
    partition, and shifted by the row counts of the partitions before
    them (a table with one row per partition).  The order must be total,
    so positions do not depend on where the range boundaries fall.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))).cache()
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return local.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_off") + F.col("_local")).cast("int")) \
        .drop("_pid", "_local", "_off")


def tfidf(counts: DataFrame, id_col: str, total_docs: Column) -> DataFrame:
    """Adds ``df`` and ``tfidf = n * log10(N / df)`` to each count row."""
    dfreq = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return (map_terms(counts, dfreq)
            .withColumn("tfidf", F.col("n") * F.log10(total_docs / F.col("df")))
            .select(id_col, "term", "n", "df", "tfidf"))


def match_vocabulary(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Express counts in a given vocabulary: unknown terms dropped, idx attached."""
    return counts.join(vocab.select("term", "idx"), "term")


def mean_frequency(counts: DataFrame, total_docs: Column) -> DataFrame:
    """Per term: mean count per document, ``total / N``."""
    return (counts.groupBy("term").agg(F.sum("n").alias("total"))
            .withColumn("mean", F.col("total") / total_docs))


def top_terms(stats: DataFrame, value: str, k: int, descending: bool = True) -> DataFrame:
    """The k terms with the highest (or lowest) ``value``, ties by term; rank 1..k."""
    v = F.col(value).desc() if descending else F.col(value).asc()
    ranked = stats.orderBy(v, F.col("term")).limit(k)
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(v, F.col("term"))))
