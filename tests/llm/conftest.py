import pytest

from tests.conftest import spark


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents: copies, near copies, a repeated row, nulls, and names that operators add."""
    base = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near the mill"
    rows = [(n, f"{base} {'again ' * n}", "a", 1) for n in range(3)]
    rows += [(10, base, "a", 1), (11, base, "b", 1), (11, base, "b", 1), (12, None, None, 1), (13, "", "b", None)]
    rows += [(None, "no id here", None, 1), (15, "word " * 30_000, "a", 1), (16, "Ünï  cödé,. x\n\n1", "c", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int").withColumnRenamed("size", "n_words")
