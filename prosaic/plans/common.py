"""Shared inputs of the jobs: de-duplicated tables and lexicon lists."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prosaic.functions import text as tx
from prosaic.operators import lexicon as lx
from prosaic.sources.tables import read_table


#: Rows among which one task looks for repeated keys. It sorts them, texts included, in memory.
ROWS_PER_TASK = 50_000


def one_per_key(table: DataFrame, key: str) -> DataFrame:
    """One row of each value of ``key``.

    Rows are sorted only after they are dealt out, and the number of tasks
    grows with the table, so that the memory of a task does not.
    """
    tasks = ceil(table.count() / ROWS_PER_TASK)
    few = tasks <= int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (table.repartition(key) if few else table.repartition(tasks, key)).dropDuplicates([key])


def reviews(spark: SparkSession, root: str) -> DataFrame:
    """One row per review_id (repeated deliveries are identical copies)."""
    return one_per_key(read_table(spark, root, "reviews"), "review_id")


def reviews_with_text(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reviews whose text holds at least one letter."""
    return reviews(spark, root).filter(tx.has_letter(F.col("text")))


def complaints(spark: SparkSession, root: str) -> DataFrame:
    return one_per_key(read_table(spark, root, "complaints"), "complaint_id")


def businesses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "businesses")


def lexicons(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lexicon_terms")


def stop_words(spark: SparkSession, root: str) -> list[str]:
    return lx.term_list(lexicons(spark, root), "stop_en")


def price_of(col) -> F.Column:
    """Business price level read as a number; null for 'None' or non-numeric."""
    return tx.parse_number(F.col(col) if isinstance(col, str) else col)


# DuckDB fragments shared by reference SQL: one row per key, token arrays.
DISTINCT_REVIEWS = "(SELECT DISTINCT * FROM reviews)"
DISTINCT_COMPLAINTS = "(SELECT DISTINCT * FROM complaints)"
WORD_TOKENS_SQL = (r"list_transform(list_filter(regexp_extract_all({t}, '[\p{{L}}\p{{N}}]+(?:[''’.\-][\p{{L}}\p{{N}}]+)*'),"
                   r" lambda x: NOT regexp_full_match(x, '[\p{{N}}.,]+')), lambda x: lower(x))")
LETTER_RUNS_SQL = r"regexp_extract_all(lower({t}), '\p{{L}}+')"
STOP_WORDS_SQL = "(SELECT DISTINCT lower(trim(term)) AS term FROM lexicon_terms WHERE lexicon = 'stop_en')"


def word_tokens_sql(t: str) -> str:
    return WORD_TOKENS_SQL.format(t=t)


def letter_runs_sql(t: str) -> str:
    return LETTER_RUNS_SQL.format(t=t)
