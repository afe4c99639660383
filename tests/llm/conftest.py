import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                       T.StructField("n_chars", T.LongType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from texts, or from (text, source) pairs; ids count from 1."""

    def build(texts, first=1, lang="en"):
        rows = [t if isinstance(t, tuple) else (t, "web") for t in texts]
        return spark.createDataFrame([(first + i, t, lang, s, None) for i, (t, s) in enumerate(rows)], SCHEMA)

    return build
