"""Documents made up for the tests, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines string"


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 9))) for _ in range(n))


def frame(spark, texts: list, first_id: int = 0):
    """One document for each text; ``n_lines`` is an extra column whose name operators also use."""
    rows = [(first_id + i, t, "en", "made", len(t or ""), "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
