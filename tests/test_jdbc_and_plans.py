"""JDBC reads through an in-process Derby database, and the shape of plans."""

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ferry.operators.extract import incremental_extract
from ferry.plans import report_jobs as PJ
from ferry.plans import table_ingest as TI
from ferry.plans.inputs import registry
from ferry.sources.jdbc import JdbcTableReader, TableSpec
from ferry.sources.topics import ParquetTopicSink
from ferry.session import fresh_dir
from tests.conftest import TABLES_KEY, tables

DERBY = "jdbc:derby:memory:ferrytest;create=true"


def _derby_orders(spark):
    t = spark.read.parquet(f"{tables('sf0.01')}/staff_records.parquet").where(
        F.col("id").isNotNull() & F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
        & F.col("email").isNotNull() & F.col("gender").isNotNull())
    (t.write.format("jdbc").mode("overwrite").option("url", DERBY).option("dbtable", "STAFF")
     .option("createTableColumnTypes",
             "first_name VARCHAR(200), last_name VARCHAR(200), email VARCHAR(300), gender VARCHAR(50)")
     .save())
    return t


def _spec(**kw):
    base = dict(source_id="derby_source", dataset_id="fleet_telemetry_000", db_type="postgresql", url=None,
                driver=None, username="app", password="secret", database_name="x", table_name="STAFF",
                batch_size=100, timestamp_column="time", has_extraction_config=True, is_batch_event=False,
                entry_topic="local.ingest")
    base.update(kw)
    return TableSpec(**base)


def test_jdbc_read_pushes_the_cursor_down(spark):
    table = _derby_orders(spark)
    reader = JdbcTableReader(spark, url_for=lambda spec: DERBY, num_partitions=4)
    cursor = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    since = int((cursor - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * 1_000_000
    rows = incremental_extract(reader.read(_spec(), since_micros=since), "time", cursor)
    sizes = rows.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(sizes) == 4, "selected rows spread over every range partition"
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "time" in plan.split("PushedFilters")[1][:200]
    got = Counter(tuple(r) for r in rows.select("id", "time").collect())
    want = Counter(tuple(r) for r in table.where(F.col("time") >= F.lit(cursor)).select("id", "time").collect())
    assert got == want
    assert "secret" not in plan


def test_jdbc_load_then_resume(spark):
    _derby_orders(spark)
    reader = JdbcTableReader(spark, url_for=lambda spec: DERBY)
    sink = ParquetTopicSink(fresh_dir(spark, "derby-topics"))
    first = TI.publish_source(_spec(), reader, sink, cap=250)
    assert first.published_rows == 300 and first.pages_published == 3
    hw = first.high_water_micros
    again = TI.publish_source(_spec(last_fetch_timestamp=hw), reader, sink)
    n_after = reader.read(_spec()).where(F.unix_micros("time") >= hw).count()
    assert again.published_rows == n_after and again.high_water_micros >= hw


def test_unreadable_sources_are_reported_not_raised(spark):
    reader = JdbcTableReader(spark, url_for=lambda spec: DERBY)
    sink = ParquetTopicSink(fresh_dir(spark, "derby-topics"))
    bad_type = TI.publish_source(_spec(db_type="oracle"), reader, sink)
    no_creds = TI.publish_source(_spec(password=None), reader, sink)
    no_table = TI.publish_source(_spec(table_name="MISSING"), reader, sink)
    assert [o.failed_attempts for o in (bad_type, no_creds, no_table)] == [1, 1, 1]
    assert no_creds.error_class.startswith("javax.crypto")
    assert TI.publish_source(_spec(batch_size=0), reader, sink).job_error == "batch size missing or below 1"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_uncapped_load_plan_is_one_stage_without_python(spark):
    folder = tables("sf0.01")
    sc, ds = registry(spark, folder)
    spec = TI.load_specs(sc, ds, TABLES_KEY, source_ids=["depot_inventory_003.1_jdbc"])[0]
    from ferry.plans.inputs import table_reader
    from ferry.operators.envelope import table_message
    sel = TI.selected_rows(table_reader(spark, folder), spec)
    msgs = sel.select(table_message(sel, dataset_id=spec.dataset_id, source_id=spec.source_id,
                                    table_name=spec.table_name, has_extraction_config=True,
                                    is_batch_event=spec.is_batch_event).alias("value"))
    plan = _plan(msgs)
    # The only exchange allowed spreads a single-file input across cores.
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan and "Sort" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in plan


def test_no_python_udfs_in_topic_routing(spark):
    from ferry.streaming.jobs import payload_classify, json_to_rows
    for job in (payload_classify, json_to_rows):
        plan = _plan(job(spark, tables("sf0.01")))
        assert "Python" not in plan


def test_late_rows_match_file_order_scan(spark):
    folder = tables("odd")
    rows = pq.read_table(os.path.join(folder, "staff_records.parquet")).to_pylist()
    want, best = Counter(), None
    for r in rows:
        if r["time"] is not None:
            if best is not None and best > r["time"]:
                lag = (best - r["time"]) // dt.timedelta(seconds=1)
                want[(r["id"], r["time"].replace(tzinfo=None), best.replace(tzinfo=None), lag)] += 1
            best = r["time"] if best is None else max(best, r["time"])
    got = Counter(tuple(r) for r in PJ.late_row_report(spark, folder).collect())
    assert got == want


def test_late_rows_span_blocks(spark):
    from ferry.operators.reports import late_rows
    folder = tables("odd")
    t = spark.read.parquet(f"{folder}/staff_records.parquet")
    small = Counter(tuple(r) for r in late_rows(t, "time", "id", block=7).collect())
    large = Counter(tuple(r) for r in late_rows(t, "time", "id").collect())
    assert small == large


class _RefusingSink:
    def write(self, messages):
        raise OSError("disk full (made up for this test)")


def test_failed_write_is_reported_and_keeps_stats(spark):
    from ferry.plans.table_ingest import commit_stats, outcomes_frame, registry_view
    folder = tables("sf0.01")
    sc, ds = registry(spark, folder)
    spec = TI.load_specs(sc, ds, TABLES_KEY, source_ids=["depot_inventory_003.1_jdbc"])[0]
    from ferry.plans.inputs import table_reader
    out = TI.publish_source(spec, table_reader(spark, folder), _RefusingSink())
    assert out.job_error.startswith("disk full") and out.published_rows == 0
    view = registry_view(sc, ds)
    before = view.sources.where(F.col("source_id") == spec.source_id).first()
    after = commit_stats(view.sources, outcomes_frame(spark, [out])).where(
        F.col("source_id") == spec.source_id).first()
    assert (after.records, after.last_fetch_timestamp, after.disconnections) == (
        before.records, before.last_fetch_timestamp, before.disconnections)


def test_stable_ids_survive_a_replay(spark):
    from ferry.plans.inputs import table_reader
    folder = tables("odd")
    sc, ds = registry(spark, folder)
    spec = TI.load_specs(sc, ds, TABLES_KEY, source_ids=["staff_directory_002.1_jdbc"])[0]
    ids = []
    for _ in range(2):
        sink = ParquetTopicSink(fresh_dir(spark, "stable"))
        TI.publish_source(spec, table_reader(spark, folder), sink, stable_ids=True)
        ids.append(Counter(json_id(r.value) for r in sink.read(spark).collect()))
    assert ids[0] == ids[1]


def json_id(value):
    import json
    return json.loads(value)["id"]


def test_table_names_are_validated(spark):
    from ferry.sources.jdbc import TableNotFound, check_table_name
    assert check_table_name("public.staff_records") == "public.staff_records"
    for bad in ["staff; drop table x", "a b", "", None, "x)--"]:
        with pytest.raises(TableNotFound):
            check_table_name(bad)
    reader = JdbcTableReader(spark, url_for=lambda spec: DERBY)
    out = TI.publish_source(_spec(table_name="STAFF WHERE 1=1"), reader, ParquetTopicSink(fresh_dir(spark, "t")))
    assert out.failed_attempts == 1


def test_syncts_in_milliseconds(spark):
    import json
    from ferry.operators.envelope import table_message
    df = spark.createDataFrame([(1,)], "a int")
    now = dt.datetime(2024, 7, 1, 0, 0, 0, 123000, tzinfo=dt.timezone.utc)
    value = df.select(table_message(df, dataset_id="d", source_id="s", table_name="t", has_extraction_config=True,
                                    is_batch_event=False, now=now, syncts_unit="millis").alias("v")).first().v
    assert json.loads(value)["syncts"] == 1719792000123
