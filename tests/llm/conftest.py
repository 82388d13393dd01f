import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, id string"


@pytest.fixture
def docs(spark):
    """Build documents from (doc_id, text) or (doc_id, text, source); extra columns clash with names used inside."""

    def build(rows):
        return spark.createDataFrame([(r[0], r[1], "en", (*r, "s")[2], 0, "x", "y") for r in rows], COLUMNS)

    return build
