import pytest

SCHEMA = "doc_id long, text string, lang string, source string, language string, score double, size long"


@pytest.fixture(scope="session")
def table(spark):
    """Documents from (doc_id, text) rows, with extra columns whose names operators use themselves."""

    def make(rows, lang=None, source=None):
        return spark.createDataFrame([(i, t, lang, source, "x", 0.5, 1) for i, t in rows], SCHEMA)

    return make
