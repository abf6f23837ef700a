import pytest


@pytest.fixture
def texts():
    """Made-up documents with copies, near copies and odd rows."""
    words = [f"w{i * 7919 % 997}" for i in range(400)]
    long = " ".join(words)
    near = " ".join([*words[:395], "one", "two"])
    return [(1, long), (2, long), (3, near), (4, " ".join(words[200:])), (5, None), (6, ""), (7, "!!"),
            (8, "one"), (9, "One"), (None, long), (11, "a b c ☃ é\n\tend  ")]


@pytest.fixture
def documents(spark, texts):
    rows = [(i, t, "x", 1.5) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, score double")
