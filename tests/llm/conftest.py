import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with null, empty, blank, very long and repeated rows, and columns with clashing names."""
    long = " ".join(f"word{i}" for i in range(30_000))
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "one", "b"), (5, long, "b"), (6, long, None), (4, "one", "b")]
    return spark.createDataFrame([(*r, "x", 1, 2.0) for r in rows], "doc_id long, text string, source string, node string, rows int, score double")
