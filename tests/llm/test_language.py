import os

from ordermill.llm import language
from ordermill.sources.tables import read_table
from pyspark.sql import functions as F
from tests.llm.texts import frame


def test_held_out_accuracy(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.01"), "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    got = language.identify(docs.filter(held_out), language.fit(docs.filter(~held_out)))
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_odd_texts(spark):
    texts = ["the cat and the dog " * 5] * 3 + ["der hund und die katze " * 5] * 3 + [None, "", "123 ... !", "日本", "und der hund " * 20_000]
    docs = frame(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 3, "en").when(F.col("doc_id") < 6, "de"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, language.fit(docs)).collect()}
    assert [got[i][0] for i in range(6)] == ["en"] * 3 + ["de"] * 3
    assert [got[i] for i in (6, 7, 8)] == [("und", 0.0)] * 3
    assert got[9][0] in ("de", "en") and got[10][0] == "de"
    assert all(0 <= score <= 1 for _, score in got.values())
    signs = language.identify(frame(spark, ["½ ² ① 12", "½ a"]), language.fit(docs)).orderBy("lang_pred").collect()
    assert [r.lang_pred for r in signs].count("und") == 1
    nothing = language.fit(docs.filter("doc_id > 5"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.identify(docs.limit(0), nothing).count() == 0
