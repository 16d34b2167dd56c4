import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, COPY int"


@pytest.fixture
def docs(spark):
    """Documents with two extra columns, whose names operators also use."""

    def make(texts, sources=None):
        rows = [(k, text, "en", (sources or {}).get(k, "web"), None, "x", 1) for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make
