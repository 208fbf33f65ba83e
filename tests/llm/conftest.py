import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, fingerprint string"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (id, text) pairs, with extra columns named like results."""
    return lambda rows: spark.createDataFrame([(i, text, "en", None, len(text or ""), 7.0, "x") for i, text in rows], DOCS)
