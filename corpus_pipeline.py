"""Training corpus from raw documents: quality, near copies, secrets, source mix, packing.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
stored and read again as the next stage's documents. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prosaic.llm.near_duplicates import near_duplicate_groups
from prosaic.llm.quality_rules import judge_quality
from prosaic.llm.secret_scan import find_secrets
from prosaic.llm.sequence_packing import pack_documents
from prosaic.llm.source_mixing import mix_sources
from prosaic.session import new_folder
from prosaic.sources.tables import read_table


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each row whole, as ``row``, with a unique ``row_id``, stored so that it stays the same.

    A ``doc_id`` may be null or repeated, and other columns may have any name.
    """
    path = new_folder(spark, "rows")
    docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct(*docs.columns).alias("row")).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail the base test or a learned quality rule."""
    rows = _numbered(spark, docs)
    kept = judge_quality(rows.select("row_id", "row.doc_id", "row.text"), read_table(spark, folder, "labels"), ("row_id", "doc_id")).filter("kept")
    return rows.join(kept.select("row_id"), "row_id", "left_semi").select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id; null ids come last."""
    rows = _numbered(spark, docs)
    groups = near_duplicate_groups(rows.select(F.col("row_id").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("row_id"), "component_id")
    first = groups.join(rows.select("row_id", "row.doc_id"), "row_id").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("first"))
    return rows.join(first.select("first.row_id"), "row_id", "left_semi").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each secret by ``[secret]``; all documents stay, and ``n_chars`` follows the text."""
    found = find_secrets(docs.select(F.struct(*docs.columns).alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "found")
    text, state = F.col("row.text"), F.struct(F.lit(1).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate("found", state, lambda s, x: F.struct(
        F.greatest(s["at"], x["end"] + 1).alias("at"),
        F.concat(s["text"], F.when(x["start"] + 1 >= s["at"], F.concat(F.substring(text, s["at"], x["start"] + 1 - s["at"]), F.lit("[secret]"))
                                   ).otherwise("")).alias("text")),
        lambda s: F.concat(s["text"], F.substring(text, s["at"], F.length(text))))
    new = found.select("row", F.when(F.size("found") > 0, masked).otherwise(text).alias("new_text"))
    changed = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast(docs.schema["n_chars"].dataType)}
    return new.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the source mix does: not at all, once or twice."""
    rows = _numbered(spark, docs)
    mix = mix_sources(rows.select(F.col("row_id").alias("doc_id"), F.col("row.doc_id").alias("name"), "row.text", "row.source"), shuffle_by=("name", "text"))
    copies = mix.filter("copies > 0").select(F.col("doc_id").alias("row_id"), "copies")
    return rows.join(copies, "row_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokenised documents into sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality rules", keep_quality), ("near duplicates", keep_one_copy), ("secrets", mask_secrets),
          ("source mix", mix_to_weights), ("packing", pack_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of ``folder``; results are stored in the session's shared folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = new_folder(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
