"""The stages of the corpus pipeline on documents made up for the tests, with repeated and null ids."""

import random

import corpus_pipeline
import pytest
from ordermill.llm import pieces
from tests.llm.texts import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
MENU = "Home | Products | About us | Contact"
ITEM = words(900, 40)


def rows(texts, ids):
    return [(i, t, "en", "made", len(t or "")) for i, t in zip(ids, texts, strict=True)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_near_duplicates_leave_one_of_each_group(spark, folder):
    a, b, c = words(1, 80), words(2, 80), words(3, 80)
    texts = [a, a, b, c, c, c + " more", None, ""]
    docs = spark.createDataFrame(rows(texts, [1, 2, 2, None, None, 7, None, 2]), SCHEMA)
    kept = stage("near-duplicate join")(spark, docs, folder)
    assert kept.columns == docs.columns
    left = [r.text for r in kept.collect()]
    assert len(left) == 5
    assert {a, b, None, ""} < set(left)
    assert len({c, c + " more"} & set(left)) == 1


def test_lines_and_leaks_go_by_text(spark, folder):
    texts = [f"{words(i, 60)}\n{MENU}" for i in range(4)] + [f"{words(9, 50)} {ITEM}", None]
    docs = spark.createDataFrame(rows(texts, [1, 1, 2, 3, None, None]), SCHEMA)
    cleaned = stage("line dedup")(spark, docs, folder)
    assert cleaned.columns == docs.columns
    assert sorted(r.text.count(MENU) for r in cleaned.collect()) == [0, 0, 0, 0, 0, 1]
    kept = [r.text for r in stage("benchmark decontamination")(spark, docs, folder).collect()]
    assert sorted(map(str, kept)) == sorted(map(str, texts[:4] + [None]))


@pytest.mark.parametrize("name", [n for n, _ in corpus_pipeline.STAGES])
def test_empty_tables_and_columns(spark, folder, name):
    docs = spark.createDataFrame([], SCHEMA)
    got = stage(name)(spark, docs, folder)
    assert got.count() == 0
    assert name == corpus_pipeline.STAGES[-1][0] or got.columns == docs.columns


def test_run_applies_all_stages(spark, folder):
    r = random.Random(3)
    prose = lambda: ". ".join(" ".join(r.choice("the of and to in is was for that with house river walks green".split()) for _ in range(12)).capitalize() for _ in range(12)) + "."
    texts = [prose() for _ in range(60)]
    texts += [texts[0], f"{prose()} {ITEM}", "### $$$ %%% " * 40]
    spark.createDataFrame(rows(texts, range(len(texts))), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    encoded = corpus_pipeline.run(spark, folder).collect()
    ids = [e.doc_id for e in encoded]
    assert len(ids) == len(set(ids))
    assert not {0, 60} <= set(ids)
    assert 61 not in ids
    assert len(ids) > 40
    assert all(pieces.encoder(pieces.default_model()).processor.decode(e.ids) == e.decoded for e in encoded)
