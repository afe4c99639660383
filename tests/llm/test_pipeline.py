"""The corpus pipeline stage by stage, over tables with nulls, repeated rows and repeated keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ferry.llm.text import read_documents
from tests.conftest import tables

FOLDER = tables("odd")


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    """What each stage but the last leaves, by its name."""
    docs, found, root = read_documents(spark, FOLDER), {}, tmp_path_factory.mktemp("stages")
    found["documents"] = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, FOLDER).write.parquet(f"{root}/{name}")
        docs = found[name] = spark.read.parquet(f"{root}/{name}")
    return found


def normal(df):
    """The texts with A-Z in lower case, null as empty."""
    return Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in r.text or "") for r in df.select("text").collect())


def test_stages_keep_the_columns_and_add_no_text(kept):
    frames = list(kept.values())
    for before, after in zip(frames, frames[1:]):
        assert after.columns == frames[0].columns
        assert set(normal(after)) <= set(normal(before)) and after.count() > 0


def test_toxic_texts_go_and_others_stay(spark, kept):
    toxic = spark.read.parquet(f"{FOLDER}/labels.parquet").where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = {}
    for name in ("documents", "toxicity"):
        rows = kept[name].join(toxic, "doc_id").groupBy("toxic").count().collect()
        share[name] = {r.toxic: r["count"] for r in rows}
    assert share["toxicity"].get(1, 0) < 0.3 * share["documents"][1]
    assert share["toxicity"][0] > 0.99 * share["documents"][0]


def test_one_of_each_text_stays(kept):
    assert normal(kept["exact dedup"]) == Counter(set(normal(kept["toxicity"])))


def test_packing_takes_every_document(spark, kept):
    pieces = corpus_pipeline.STAGES[-1][1](spark, kept["mixing"], FOLDER)
    placed = pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert placed.where("length <> end or length > 4096").isEmpty()
    assert pieces.where("piece = 0").count() == kept["mixing"].count()
