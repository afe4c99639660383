"""Every job of the library runs over the smallest tables, entirely in the JVM."""

import inspect

import pytest
from pyspark.sql import functions as F

from ferry.functions.crypto import decrypt_text
from ferry.plans import registry_jobs, report_jobs, table_jobs
from ferry.streaming import jobs as stream_jobs
from tests.conftest import tables

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonMapInArrow", "AggregateInPandas", "FlatMapCoGroupsInPandas")


def _jobs():
    for module in (registry_jobs, report_jobs, table_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "folder"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


JOBS = dict(_jobs())


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_without_python_udfs(spark, name):
    df = JOBS[name](spark, tables("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan]


def test_gcm_mode_round_trip(spark):
    key = "gcm-key-made-up-for-this-test-01"
    df = spark.createDataFrame([("secret text",)], "p string")
    cipher = df.select(F.base64(F.aes_encrypt(F.col("p").cast("binary"), F.lit(key), F.lit("GCM"))).alias("c"))
    assert cipher.select(decrypt_text(F.col("c"), key, mode="GCM", padding="DEFAULT").alias("p")).first().p == \
        "secret text"
