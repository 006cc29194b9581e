import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from texts; keys count from 0."""

    def make(texts, schema="doc_id bigint, text string"):
        return spark.createDataFrame(list(enumerate(texts)), schema)

    return make
