"""Explicit schemas of the input tables and a reader that applies them.

Reading with a fixed schema (never inference) keeps column types stable across
files and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from prosaic.session import ship_package

_S, _D, _L, _I, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "reviews": _schema(("review_id", _L), ("business_id", _S), ("user_id", _S), ("stars", _D),
                       ("male", _I), ("funny", _S), ("review_date", _TS), ("loaded_at", _TS),
                       ("text", _S)),
    "businesses": _schema(("business_id", _S), ("name", _S), ("city", _S), ("stars", _D),
                          ("restaurants_price_range2", _S), ("categories", _S),
                          ("noise_level", _S), ("restaurants_attire", _S),
                          ("restaurants_take_out", _S), ("has_tv", _S), ("outdoor_seating", _S),
                          ("caters", _S), ("restaurants_reservations", _S),
                          ("restaurants_delivery", _S), ("good_for_kids", _S)),
    "complaints": _schema(("complaint_id", _L), ("date_received", _TS), ("product", _S),
                          ("sub_issue", _S), ("company", _S), ("state", _S), ("narrative", _S),
                          ("disputed", _I)),
    "course_ratings": _schema(("rating_id", _L), ("course", _S), ("post_date", _S),
                              ("student_star", _D), ("comments", _S)),
    "token_annotations": _schema(("doc_id", _L), ("sentence_id", _I), ("token_id", _I),
                                 ("token", _S), ("lemma", _S), ("pos", _S), ("tag", _S),
                                 ("head_token_id", _I), ("dep_rel", _S), ("entity", _S),
                                 ("nounphrase", _S)),
    "review_parses": _schema(("doc_id", _L), ("sentence_id", _I), ("token_id", _I),
                             ("token", _S), ("lemma", _S), ("pos", _S), ("tag", _S),
                             ("head_token_id", _I), ("dep_rel", _S), ("entity", _S),
                             ("nounphrase", _S)),
    "lexicon_terms": _schema(("lexicon", _S), ("term", _S), ("category", _S), ("weight", _D)),
    "word_vectors": _schema(("word", _S), ("vec", T.ArrayType(T.FloatType()))),
    "word_freqs": _schema(("word", _S), ("freq_avg", _D)),
    "antonym_pairs": _schema(("pair_id", _I), ("axis", _S), ("high", _S), ("low", _S)),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder, with its explicit schema when one is known."""
    ship_package(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
