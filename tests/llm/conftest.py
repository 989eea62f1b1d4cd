import pytest

SCHEMA = "doc_id long, text string, lang string, score double, doc string"


@pytest.fixture(scope="session")
def docs(spark):
    """Make a documents table, with extra columns named like columns that operators add."""
    def make(texts: dict | list, lang: str | None = None):
        rows = texts.items() if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, t, lang, None, "x") for i, t in rows], SCHEMA)
    return make
