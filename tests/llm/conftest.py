import pytest


@pytest.fixture
def texts(spark):
    """Makes documents from a list of texts, with ids from 0."""

    def make(values, extra=""):
        return spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")

    return make
