import os

import numpy as np
import pyarrow as pa
import pytest
from ordermill.llm import quality
from ordermill.sources.tables import read_table
from pyspark.sql import functions as F
from tests.llm.texts import frame, words


def test_agrees_with_labels_it_never_saw(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = read_table(spark, folder, "documents")
    scored = quality.score_quality(docs, quality.fit(docs)).select("doc_id", (F.col("quality") >= 0.5).alias("good"))
    right = scored.join(read_table(spark, folder, "labels"), "doc_id").agg(F.avg((F.col("good") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_texts(spark):
    prose = [words(i, 60).capitalize() + "." for i in range(40)]
    junk = [" ".join(f"{w}$$$" for w in words(i, 50).split()) for i in range(8)]
    docs = frame(spark, [None, "", " \n ", *prose, *junk, prose[0], "é" * 200_000]).withColumn("quality", F.lit("clash"))
    got = {r.doc_id: r for r in quality.score_quality(docs, quality.fit(docs)).collect()}
    assert len(got) == 53 and got[0].n_lines == "extra"
    assert [got[i].quality for i in range(3)] == [0, 0, 0]
    assert all(got[i].quality > 0.5 for i in range(3, 43)) and all(got[i].quality < 0.5 for i in range(43, 51))
    assert got[51].quality == pytest.approx(got[3].quality)
    assert quality.score_quality(docs.limit(0), quality.fit(docs.limit(0))).count() == 0


def test_training_rows_leave_out_zeros():
    texts = pa.array([words(1, 60), words(2, 5)])
    (batch,) = quality._training_rows(iter([pa.record_batch([texts], ["text"])]))
    want = quality.features(texts, quality.measures(texts)[0]).astype(np.float32)
    assert batch.nbytes < want.nbytes / 4
    for row, slots, values in zip(want, batch["slots"].to_pylist(), batch["features"].to_pylist(), strict=True):
        got = np.zeros_like(row)
        got[np.frombuffer(slots, np.uint16)] = np.frombuffer(values, np.float32)
        assert (got == row).all()
