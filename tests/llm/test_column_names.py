"""Extra columns may have names that need quotes in SQL."""

import pytest
from ordermill.llm import language, line_dedup, quality
from tests.llm.texts import frame, words


@pytest.mark.parametrize(
    ("work", "added"),
    [
        (lambda docs: quality.score_quality(docs, quality.fit(docs)), {"quality"}),
        (lambda docs: language.identify(docs, language.fit(docs)), {"lang_pred", "score"}),
        (line_dedup.drop_repeated_lines, {"n_lines", "n_dropped"}),
    ],
)
def test_names_with_a_dot_or_a_space_are_kept(spark, work, added):
    docs = frame(spark, [words(i, 40) for i in range(4)]).withColumnsRenamed({"source": "source.name", "n_chars": "number of chars"})
    rows = work(docs).collect()
    assert set(rows[0].asDict()) == set(docs.columns) | added
    assert {(r["source.name"], r["number of chars"] > 0) for r in rows} == {("made", True)}


def test_a_text_on_most_rows_does_not_crowd_out_others_in_training(spark):
    texts = ["the cat sat on the mat"] * 3000 + [f"the dog number {i} ran home" for i in range(40)]
    docs = frame(spark, texts)
    model = language.fit(docs, per_language=3040, landmarks=64)
    assert len(model.landmarks) == 41
