"""Hand-worked rows of jobs whose meaning is easily missed. All texts are made up for the tests."""

from __future__ import annotations

import datetime
import os

from prosaic.functions import text as tx
from prosaic.session import new_folder
from prosaic.sources.store import input_version, persist_once
from prosaic.sources.tables import SCHEMAS

LEXICON = [("polarity_pm", "good", "positive", 1.0), ("polarity_pm", "bad", "negative", -1.0),
           ("shifters", "not", "negator", 1.0)]


def lexicons(spark):
    return spark.createDataFrame(LEXICON, SCHEMAS["lexicon_terms"])


def test_marks_get_single_blanks(spark):
    df = spark.createDataFrame([("food, really",), ("well... yes!! ok",)], "t string")
    got = [r[0].strip() for r in df.select(tx.pad_punctuation("t")).collect()]
    assert got == ["food , really", "well ... yes ! ! ok"]


def test_stored_table_follows_its_input(spark):
    source, root = new_folder(spark, "input"), new_folder(spark, "store")
    stored = lambda: persist_once(spark.read.parquet(source), "t-" + input_version(spark.read.parquet(source)), root)
    spark.range(5).write.parquet(source)
    first = stored()
    assert first.count() == 5 and stored().inputFiles() == first.inputFiles()
    spark.range(5, 8).write.mode("append").parquet(source)
    assert stored().count() == 8
