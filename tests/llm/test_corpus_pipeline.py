"""The corpus stages on rows whose ids are null or repeated, with clashing column names, and on no rows. All texts and keys are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_operators import prose

#: The columns of documents and others whose names the stages use themselves.
DOCS = "doc_id long, text string, source string, n_chars long, found int, copies int, copy int, row_id int, row string, new_text string"
OTHERS = (1, 2, 3, 4, "five", "six")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    texts = [prose(rng, 60) + f" token: ab12cd34{i}" for i in range(6)]
    return [(key, t, "x", len(t), *OTHERS) for key, t in zip([None, None, 7, 7, 7, 8], [*texts[:3], texts[2], *texts[3:5]])]


def test_every_row_counts_whatever_its_id(spark, rows, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame(rows, DOCS)
    kept = corpus_pipeline.keep_quality(spark, docs, str(tmp_path))
    assert Counter(map(tuple, kept.collect())) == Counter(rows)
    single = corpus_pipeline.keep_one_copy(spark, docs, str(tmp_path))
    assert Counter(map(tuple, single.collect())) == Counter(set(rows))
    masked = corpus_pipeline.mask_secrets(spark, docs, str(tmp_path)).collect()
    want = [(r[0], r[1].split(" token:")[0] + " [secret]") for r in rows]
    assert Counter((r.doc_id, r.text) for r in masked) == Counter(want) and all(r.n_chars == len(r.text) for r in masked)
    mixed = Counter(map(tuple, corpus_pipeline.mix_to_weights(spark, docs, str(tmp_path)).collect()))
    assert set(mixed) <= set(rows) and all(n <= 2 * rows.count(r) for r, n in mixed.items())


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([], DOCS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
