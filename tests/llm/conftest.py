import os

import pytest

from cartlens.session import local_session

#: A letter soup with blanks, breaks and characters outside ASCII.
ODD_TEXTS = [None, "", " \t\n", "one", "Ünï côdé   x y", "中文 字", "a\n" * 50, "word " * 3000, "x" * 5000, "\x01mark\x01"]


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4, memory="4g")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables(request):
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{folder}/{request.param}"


@pytest.fixture
def odd_docs(spark):
    """Rows with nulls, empty and long texts, repeated rows, and columns whose
    names clash with those that operators add."""
    rows = [(i, text, "en", None if i % 2 else "a", "old", 1.5, 7) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[3], rows[3], (None, "no id here", None, "a", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string, fingerprint double, size int")
