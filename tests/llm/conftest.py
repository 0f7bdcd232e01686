import pytest


@pytest.fixture
def rows(spark):
    """Makes a table of (id, text), with an extra column that clashes with internal names."""
    def make(pairs, schema="doc_id bigint, text string, maybe string"):
        return spark.createDataFrame([(i, t, "x") for i, t in pairs], schema)
    return make
