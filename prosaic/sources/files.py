"""File loaders: headed CSV course ratings and whitespace word-vector text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prosaic.functions import text as tx
from prosaic.sources.tables import SCHEMAS


def read_course_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV export of course ratings: explicit schema, quoted multi-line fields."""
    return (spark.read.schema(SCHEMAS["course_ratings"]).option("header", True)
            .option("multiLine", True).option("quote", '"').option("escape", '"').csv(path))


def course_ratings_features(ratings: DataFrame, min_words: int = 10, max_words: int = 100) -> DataFrame:
    """Ratings with year (last four characters of post_date) and word count, usable comments only."""
    wc = tx.count_letter_runs(F.col("comments"))
    year = F.when(F.col("post_date").isNotNull(), tx.substring_range(F.col("post_date"), -4, -1))
    out = ratings.select("rating_id", "course", year.alias("year"), "student_star", wc.alias("wordcount"), "comments")
    return out.filter((F.col("wordcount") > min_words) & (F.col("wordcount") < max_words))


COURSE_RATINGS_INGEST_SQL = """
SELECT rating_id, course, CASE WHEN post_date IS NOT NULL THEN right(post_date, 4) END AS year, student_star,
       coalesce(len(regexp_extract_all(comments, '\\p{L}+')), 0)::BIGINT AS wordcount, comments
FROM course_ratings
WHERE coalesce(len(regexp_extract_all(comments, '\\p{L}+')), 0) > 10 AND coalesce(len(regexp_extract_all(comments, '\\p{L}+')), 0) < 100
"""


def read_word_vector_text(spark: SparkSession, path) -> DataFrame:
    """Whitespace-delimited word vectors: a word then its numbers on each line.

    An optional 'count dimension' header line (two whole numbers) is
    skipped wherever it appears; blank lines are ignored.
    """
    lines = spark.read.text(path)
    parts = F.split(F.trim(F.col("value")), r"\s+")
    rows = lines.select(parts.alias("p")).filter(F.col("p")[0] != "")
    header = (F.size("p") == 2) & F.col("p")[0].rlike(r"^[0-9]+$") & F.col("p")[1].rlike(r"^[0-9]+$")
    rows = rows.filter(~header)
    return rows.select(F.col("p")[0].alias("word"),
                       F.transform(F.slice("p", 2, F.size("p") - 1), lambda x: x.cast("float")).alias("vec"))
