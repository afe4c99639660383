"""Table-connector runs: what is published, committed and reported."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ferry.operators import paging as P
from ferry.plans import registry_jobs as RJ
from ferry.plans import table_ingest as TI
from ferry.plans import table_jobs as TJ
from ferry.plans.inputs import SOURCE_TABLES, registry, table_reader
from ferry.session import fresh_dir
from ferry.sources.topics import ParquetTopicSink
from tests.conftest import TABLES_KEY, tables
from tests.oracle import duck

NOW = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def expected_loads(spark, folder):
    """Source id -> (table, column, cursor, batch size, dataset) for sources a run should load."""
    active = {r.source_id for r in RJ.active_source_select(spark, folder).collect()}
    usable = {r.source_id: r for r in RJ.jdbc_connection_spec(spark, folder).collect()
              if r.error is None and r.table_name in SOURCE_TABLES}
    keys = {r.dataset_id: r for r in RJ.envelope_key_clash_check(spark, folder).collect()}
    routes = {r.source_id: r for r in RJ.dataset_route(spark, folder).collect()}
    parsed = {r.source_id: r for r in RJ.source_config_parse(spark, folder).collect()}
    out = {}
    for sid in active & set(usable):
        route = routes[sid]
        check = keys[route.dataset_id]
        if check.reason == "missing extraction config":
            continue
        if route.is_batch_event and not check.ok:
            continue
        p = parsed[sid]
        out[sid] = (p.table_name, p.timestamp_column, p.last_fetch_timestamp, p.batch_size, route.dataset_id)
    return out


def selected_count(con, table, column, cursor):
    if cursor is None:
        return con.sql(f"SELECT count(*) FROM {table}").fetchall()[0][0]
    return con.execute(f'SELECT count(*) FROM {table} WHERE "{column}" >= ?::TIMESTAMPTZ',
                       [cursor.replace(tzinfo=dt.timezone.utc)]).fetchall()[0][0]


@pytest.fixture(scope="module")
def run(spark):
    folder = tables("sf0.01")
    sc, ds = registry(spark, folder)
    sink = ParquetTopicSink(fresh_dir(spark, "test-topics"))
    report = TI.run_table_connector(spark, sc, ds, table_reader(spark, folder), sink, key=TABLES_KEY, now=NOW)
    return folder, sink.read(spark).cache(), report


def test_each_loaded_source_publishes_its_selection(spark, run):
    folder, messages, report = run
    con = duck(folder)
    want = {sid: selected_count(con, t, c, cur) for sid, (t, c, cur, _, _) in expected_loads(spark, folder).items()}
    got = {r.source_id: r["count"] for r in messages.groupBy("source_id").count().collect()}
    assert {k: v for k, v in want.items() if v} == got
    outcomes = {o.source_id: o for o in report.details}
    for sid, n in want.items():
        assert outcomes[sid].published_rows == n and outcomes[sid].loaded


def test_single_shape_payloads_equal_selected_rows(spark, run):
    folder, messages, _ = run
    loads = expected_loads(spark, folder)
    routes = {r.source_id: r for r in RJ.dataset_route(spark, folder).collect()}
    sid = next(s for s, v in sorted(loads.items()) if not routes[s].is_batch_event and v[0] == "dealer_bookings")
    table, column, cursor, _, dataset = loads[sid]
    t = spark.read.parquet(f"{folder}/{table}.parquet")
    events = messages.where(F.col("source_id") == sid).select(
        F.from_json("value", f"event struct<{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in t.schema)}>, "
                    "id string, dataset string, syncts bigint").alias("m"))
    assert events.where(F.col("m.dataset") != dataset).count() == 0
    got = Counter(tuple(r) for r in events.select("m.event.*").collect())
    sel = t if cursor is None else t.where(F.col(column) >= F.lit(cursor))
    assert got == Counter(tuple(r) for r in sel.collect())


def test_stats_commit(spark, run):
    folder, messages, report = run
    old = {r.source_id: r for r in RJ.source_config_parse(spark, folder).collect()}
    raw = {r.id: r.connector_stats for r in spark.read.parquet(f"{folder}/source_configs.parquet").collect()}
    outcomes = {o.source_id: o for o in report.details}
    for r in report.stats.collect():
        o, before = outcomes.get(r.source_id), old[r.source_id]
        published = o.published_rows if o else 0
        failed = o.failed_attempts if o else 0
        assert r.records == (before.records or 0) + published
        assert r.disconnections == (before.disconnections or 0) + failed
        if o and o.high_water_micros is not None:
            hw = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=o.high_water_micros)
            assert r.last_fetch_timestamp == max(x for x in (before.last_fetch_timestamp, hw) if x is not None)
        else:
            assert r.last_fetch_timestamp == before.last_fetch_timestamp
        stats = json.loads(r.connector_stats)
        assert stats["records"] == r.records and stats["disconnections"] == r.disconnections
        assert "last_fetch_timestamp" in stats
        assert ("avg_batch_read_time" in stats) == ("avg_batch_read_time" in json.loads(raw[r.source_id] or "{}"))


def test_metric_events(spark, run):
    folder, _, report = run
    metrics = report.metrics.collect()
    per_source = Counter()
    for m in metrics:
        event = json.loads(m.value)
        assert event["eid"] == "METRIC" and event["ets"] == 1719792000000 and m.topic == "spark.stats"
        labels = [x["key"] for x in event["edata"]["labels"]]
        assert labels == ["job", "databaseType", "databaseName", "tableName", "batchSize", "metricsVersion",
                          "connectorVersion", "datasetId"]
        per_source[(event["object"]["id"], m.kind)] += 1
    for o in report.details:
        if o.loaded:
            assert per_source[(o.dataset_id, "fetch")] == o.pages_published + 1
            assert per_source[(o.dataset_id, "processing")] == o.pages_published
        elif o.job_error:
            assert per_source[(o.dataset_id, "job_error")] == 1
        else:
            assert per_source[(o.dataset_id, "attempt_error")] == o.failed_attempts == 1


def test_metric_counts_match_plan(spark):
    folder = tables("sf0.01")
    plan = {r.source_id: r for r in TJ.publish_page_plan(spark, folder, cap=-1).collect()}
    fetch = Counter(r.source_id for r in TJ.fetch_metrics(spark, folder).collect())
    proc = Counter(r.source_id for r in TJ.processing_metrics(spark, folder).collect())
    for sid, p in plan.items():
        assert fetch[sid] == p.pages_published + 1 and proc[sid] == p.pages_published
    for r in TJ.running_event_count(spark, folder).collect():
        assert r.published_after - r.published_before == r.n


@pytest.mark.parametrize("cap", [-1, 0, 1, 499, 500, 999, 1000, 2500])
def test_publish_plan_formula(spark, cap):
    folder = tables("sf0.01")
    con = duck(folder)
    loads = expected_loads(spark, folder)
    for r in TJ.publish_page_plan(spark, folder, cap=cap).collect():
        table, column, cursor, b, _ = loads[r.source_id]
        n = selected_count(con, table, column, cursor)
        total = -(-n // b)
        pages = total if cap == -1 else min(total, cap // b + 1)
        assert (r.selected_rows, r.pages_total, r.pages_published, r.rows_published) == (n, total, pages,
                                                                                          min(n, pages * b))
    assert set(loads) == {r.source_id for r in TJ.publish_page_plan(spark, folder, cap=cap).collect()}


def test_caps_below_minus_one_are_rejected(spark):
    with pytest.raises(ValueError):
        TJ.event_cap(spark, tables("sf0.01"), cap=-2)


@pytest.mark.parametrize("cap", [-1, 0, 999, 1000, 3000])
def test_event_cap_is_a_prefix_of_whole_pages(spark, cap):
    folder = tables("odd")
    ranked = sorted((r.position, r.page) for r in TJ.page_assign(spark, folder).collect())
    n = len(ranked)
    keep = n if cap == -1 else min(n, (cap // 1000 + 1) * 1000)
    capped = TJ.event_cap(spark, folder, cap=cap)
    assert capped.count() == keep
    assert Counter(r.page for r in capped.collect()) == Counter(p for _, p in ranked[:keep])


@pytest.mark.parametrize("beyond", [False, True])
def test_first_rows_are_those_of_one_sort(spark, beyond):
    t = spark.read.parquet(f"{tables('odd')}/staff_records.parquet")
    # One more than the rows with a time reaches the nulls, which come last.
    k = t.where("time is not null").count() + 1 if beyond else 150
    first = P.first_rows(t, "time", k)
    assert "TakeOrderedAndProject" not in first._jdf.queryExecution().toString()
    rows = sorted((tuple(r) for r in first.collect()), key=lambda r: r[-1])
    assert [r[-1] for r in rows] == list(range(1, k + 1))
    assert [r[:-1] for r in rows] == [tuple(r) for r in t.orderBy(*P.cursor_order(t, "time")).limit(k).collect()]


def test_loading_an_unknown_source_raises(spark):
    with pytest.raises(LookupError, match="no-such-source"):
        TJ.table_ingest(spark, tables("sf0.001"), source_id="no-such-source")


def test_resume_after_capped_run(spark):
    folder = tables("sf0.01")
    out = TJ.table_ingest_resume(spark, folder)
    rows = out.collect()
    first = [json.loads(r.value)["event"] for r in rows if r.run == 1]
    second = [json.loads(r.value)["event"] for r in rows if r.run == 2]
    cursor = max(e["updated_at"] for e in first if e.get("updated_at"))
    assert all(e["updated_at"] >= cursor for e in second)
    con = duck(folder)
    stats = {r.source_id: r for r in RJ.source_config_parse(spark, folder).collect()}["depot_inventory_003.1_jdbc"]
    n = selected_count(con, "dealer_bookings", "updated_at", stats.last_fetch_timestamp)
    assert len(first) == min(n, 20000)
    seen = Counter(json.dumps(e, sort_keys=True) for e in first + second)
    table = spark.read.parquet(f"{folder}/dealer_bookings.parquet").where(
        F.col("updated_at") >= F.lit(stats.last_fetch_timestamp))
    assert len({json.dumps(json.loads(v), sort_keys=True) for v in
                table.select(F.to_json(F.struct("*"), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}))
                .toDF("v").rdd.map(lambda r: r.v).collect()} - set(seen)) == 0


def test_snapshot_publishes_every_row(spark):
    folder = tables("odd")
    out = TJ.table_snapshot_ingest(spark, folder)
    assert out.count() == spark.read.parquet(f"{folder}/dealer_bookings.parquet").count()
    assert {r.topic for r in out.select("topic").distinct().collect()} == {"local.ingest"}


def test_strict_cursor_resumes_without_repeats(spark):
    folder = tables("odd")
    t = spark.read.parquet(f"{folder}/staff_records.parquet")
    first = TJ.strict_cursor_extract(spark, folder).where(F.col("time").isNotNull() & F.col("id").isNotNull())
    last = first.orderBy(F.col("time").desc(), F.col("id").desc()).first()
    again = TJ.strict_cursor_extract(spark, folder, cursor=last.time.replace(tzinfo=dt.timezone.utc), key=last.id)
    assert again.where((F.col("time") == F.lit(last.time)) & (F.col("id") == last.id)).count() == 0
    assert again.count() <= t.count()


def test_registry_write_back(spark, run):
    folder, _, report = run
    sc = spark.read.parquet(f"{folder}/source_configs.parquet")
    updated = TI.registry_with_stats(sc, report.stats)
    assert updated.columns == sc.columns and updated.count() == sc.count()
    stats = {r.source_id: r.connector_stats for r in report.stats.collect()}
    for r in updated.collect():
        assert r.connector_stats == stats[r.id]


def test_copies_of_one_row_spread_over_range_partitions(spark):
    # A third of the rows are exact copies of one row.
    base = [(i, f"n{i}") for i in range(600)] + [(7, "same")] * 300
    df = spark.createDataFrame(base, "id int, name string").withColumn("time", F.lit(None).cast("timestamp"))
    ranked = P.assign_positions(df, P.cursor_order(df, "time"), partitions=8)
    assert sorted(r.position for r in ranked.collect()) == list(range(1, 901))
    copies = ranked.where(F.col("name") == "same").select("position").collect()
    positions = sorted(r.position for r in copies)
    assert positions == list(range(positions[0], positions[0] + 300))
    checkpointed = ranked.where(F.col("name") == "same").groupBy(F.spark_partition_id()).count().collect()
    assert len(checkpointed) > 1, "the copies are not all in one partition"
