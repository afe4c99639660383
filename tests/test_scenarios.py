"""Whole connector runs over small registries and tables built here.

All visitors, hosts, credentials and parcels below are made up for the tests.
"""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ferry.plans import table_ingest as TI
from ferry.plans.inputs import table_reader
from ferry.session import fresh_dir
from ferry.sources.topics import TOPIC_SCHEMA, ParquetTopicSink, kafka_source_options
from ferry.streaming import jobs as SJ
from ferry.streaming.runner import run_distinct
from ferry.streaming.topic_connector import open_topic_stream, start_topic_ingest

KEY = "made-up-key-of-thirty-two-bytes!"
NOW = dt.datetime(2025, 3, 9, tzinfo=dt.timezone.utc)
# Museum visits in the order they were entered; the last two were entered late.
VISITS = [(70 + i, f"guest {i}", gate, dt.datetime(2025, 2, day, hour, 15, tzinfo=dt.timezone.utc))
          for i, (gate, day, hour) in enumerate([("north", 3, 9), ("north", 3, 11), ("south", 5, 10), ("east", 8, 16),
                                                 ("south", 12, 9), ("east", 1, 13), ("north", 2, 12)])]


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def registry(spark, folder, shapes, sources):
    """``shapes``: whether each dataset takes batches; ``sources``: (id, dataset, type, config, stats)."""
    datasets = []
    for name, batch in shapes.items():
        extraction = {"is_batch_event": batch, "extraction_key": "visits", "batch_id": "ref",
                      "dedup_config": {"drop_duplicates": True, "dedup_key": "ref", "dedup_period": 60}}
        datasets.append((name, name, "dataset", name, json.dumps(extraction), json.dumps({"entry_topic": "museum.in"}),
                         2, "Live", []))
    save(spark, folder, "datasets", datasets, "id string, dataset_id string, type string, name string, "
         "extraction_config string, dataset_config string, data_version int, status string, tags array<string>")
    save(spark, folder, "source_configs", [(i, d, kind, json.dumps(config), "Live", stats) for i, d, kind, config, stats in sources],
         "id string, dataset_id string, connector_type string, connector_config string, status string, "
         "connector_stats string")


def table_source(spark, name, dataset, page, stats=None, **changes):
    login = json.dumps({"username": "curator", "password": "invented"})
    secret = spark.range(1).select(F.base64(F.aes_encrypt(F.lit(login).cast("binary"), F.lit(KEY), F.lit("ECB"),
                                                          F.lit("PKCS")))).first()[0]
    config = {"type": "mysql", "connection": {"host": "museum.invalid", "port": "3306"}, "databaseName": "halls",
              "tableName": "gate_visits", "batchSize": page, "timestampColumn": "seen_at",
              "authenticationMechanism": {"encrypted": True, "encryptedValues": secret}}
    return name, dataset, "jdbc", {**config, **changes}, stats


def run(spark, folder, **kwargs):
    save(spark, folder, "gate_visits", VISITS, "visit bigint, guest string, gate string, seen_at timestamp")
    tables = [spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("source_configs", "datasets")]
    sink = ParquetTopicSink(fresh_dir(spark, "museum"))
    report = TI.run_table_connector(spark, *tables, table_reader(spark, folder, ["gate_visits"]), sink, key=KEY,
                                    now=NOW, **kwargs)
    kinds = defaultdict(Counter)
    for event in report.metrics.collect():
        kinds[event.dataset_id][event.kind] += 1
    return [(r.source_id, json.loads(r.value)) for r in sink.read(spark).collect()], kinds, {
        r.source_id: r for r in report.stats.collect()}


def test_pages_envelopes_and_cursor(spark, tmp_path):
    folder = str(tmp_path)
    since = json.dumps({"records": 40, "last_fetch_timestamp": "2025-02-03T09:15:00.000000", "disconnections": 2})
    registry(spark, folder, {"grouped": True, "plain": False},
             [table_source(spark, "a", "grouped", 3), table_source(spark, "b", "plain", 2, since)])
    messages, kinds, stats = run(spark, folder)
    # Seven rows in pages of three, and the five from the cursor on in pages of two.
    assert kinds == {"grouped": {"fetch": 4, "processing": 3}, "plain": {"fetch": 4, "processing": 3}}
    assert sorted(m["visits"][0]["visit"] for s, m in messages if s == "a") == [70, 71, 72, 73, 74, 75, 76]
    assert all("ref" in m for s, m in messages if s == "a")
    assert sorted(m["event"]["visit"] for s, m in messages if s == "b") == [70, 71, 72, 73, 74]
    assert (stats["a"].records, stats["b"].records, stats["b"].disconnections) == (7, 45, 2)
    assert stats["a"].last_fetch_timestamp == stats["b"].last_fetch_timestamp == dt.datetime(2025, 2, 12, 9, 15)


def test_one_unreadable_source_does_not_stop_the_others(spark, tmp_path):
    for cap in (-1, 1):
        folder = str(tmp_path / str(cap))
        registry(spark, folder, {n: False for n in ("good", "gone", "odd", "unpaged")}, [
            table_source(spark, "good", "good", 4), table_source(spark, "gone", "gone", 4, tableName="attic"),
            table_source(spark, "odd", "odd", 0, type="punchcards"), table_source(spark, "unpaged", "unpaged", 0)])
        messages, kinds, stats = run(spark, folder, cap=cap)
        assert Counter(s for s, _ in messages) == {"good": 7 if cap == -1 else 4}
        # "odd" has no page size either, but it can't be read in the first place.
        assert {d: set(k) for d, k in kinds.items()} == {
            "good": {"fetch", "processing"}, "gone": {"attempt_error"}, "odd": {"attempt_error"}, "unpaged": {"job_error"}}
        assert {n: s.disconnections for n, s in stats.items()} == {"good": 0, "gone": 1, "odd": 1, "unpaged": 0}


def test_failure_during_the_scan_is_a_read_failure(spark, tmp_path):
    folder = str(tmp_path)
    registry(spark, folder, {"good": False}, [table_source(spark, "good", "good", 4)])

    class Broken:
        def write(self, messages):
            raise RuntimeError("[FAILED_READ_FILE.NO_HINT] made-up failure\nwith a second line")

    save(spark, folder, "gate_visits", VISITS, "visit bigint, guest string, gate string, seen_at timestamp")
    tables = [spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("source_configs", "datasets")]
    report = TI.run_table_connector(spark, *tables, table_reader(spark, folder, ["gate_visits"]), Broken(), key=KEY, now=NOW)
    (outcome,) = report.outcomes.collect()
    assert outcome.failed_attempts == 1 and outcome.job_error is None and "second line" in outcome.error_message


def test_next_run_goes_on_from_saved_progress_after_a_crash(spark, tmp_path):
    folder, progress = str(tmp_path), str(tmp_path / "progress")
    registry(spark, folder, {"first": False, "second": False},
             [table_source(spark, "a", "first", 3), table_source(spark, "b", "second", 3)])
    save(spark, folder, "gate_visits", VISITS, "visit bigint, guest string, gate string, seen_at timestamp")
    tables = [spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("source_configs", "datasets")]
    reader = table_reader(spark, folder, ["gate_visits"])

    class StopsAfterOne(ParquetTopicSink):
        writes = 0

        def write(self, messages):
            if self.writes:
                raise KeyboardInterrupt
            self.writes += 1
            super().write(messages)

    with pytest.raises(KeyboardInterrupt):
        TI.run_table_connector(spark, *tables, reader, StopsAfterOne(fresh_dir(spark, "museum")), key=KEY, now=NOW,
                               parallelism=1, progress=progress)
    published = []
    for _ in range(2):
        report = TI.run_table_connector(spark, *tables, reader, ParquetTopicSink(fresh_dir(spark, "museum")), key=KEY,
                                        now=NOW, progress=progress)
        published.append(sorted(o.published_rows for o in report.details))
    # A load starts at the last time seen, so the newest row comes again.
    assert published == [[1, 7], [1, 1]]
    assert {s.records for s in report.stats.collect()} == {8, 9}


def test_copy_delivered_days_later_is_dropped(spark, tmp_path):
    columns = ["topic", "partition", "offset"]
    where, out = str(tmp_path / "log"), str(tmp_path / "out")

    def deliver(*offsets):
        rows = [(None, f"parcel {n}", "lane.1", 0, n, NOW, 0) for n in offsets]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(where)
        run_distinct(open_topic_stream(spark, where), columns, f"{out}/sink", f"{out}/checkpoint")
        return sorted(r.offset for r in spark.read.parquet(f"{out}/sink").collect())

    assert deliver(1, 2, 2, 5) == [1, 2, 5]
    assert deliver(2, 3, 3, 5) == [1, 2, 3, 5]
    assert deliver(1, 9) == [1, 2, 3, 5, 9]


def test_large_payloads_go_to_the_failed_topic(spark, tmp_path):
    where, out = str(tmp_path / "log"), str(tmp_path / "out")
    spark.createDataFrame([(None, text, "lane.1", 0, n, NOW, 0) for n, text in enumerate(["{}", '"' + "x" * 40 + '"'])],
                          TOPIC_SCHEMA).write.parquet(where)
    routes = spark.createDataFrame([("lane.1", "p1", "in", "museum.in", "post.invalid:9092", '{"dataset":"in"')],
                                   "source_topic string, source_id string, dataset_id string, entry_topic string, "
                                   "brokers string, head string")
    start_topic_ingest(open_topic_stream(spark, where), routes, f"{out}/sink", f"{out}/checkpoint", max_bytes=40)
    found = {r.topic: r.value for r in spark.read.parquet(f"{out}/sink").collect()}
    assert set(found) == {"museum.in", "local.failed"} and "xxx" in found["local.failed"]


def test_kafka_streams_start_at_the_oldest_message():
    options = kafka_source_options("post.invalid:9092", ["lane.1", "lane.2"], "sorters")
    assert options["startingOffsets"] == "earliest" and options["subscribe"] == "lane.1,lane.2"
    assert options["kafka.group.id"] == "sorters" and int(options["maxOffsetsPerTrigger"]) > 0


def test_numeric_topic_names_stay_text(spark):
    sink = ParquetTopicSink(fresh_dir(spark, "numbers"))
    sink.write(spark.createDataFrame([("007", "{}"), ("12", "[]")], "topic string, value string"))
    assert {(r.topic, r.value) for r in sink.read(spark).collect()} == {("007", "{}"), ("12", "[]")}


def test_parcels_reach_their_dataset_by_shape(spark, tmp_path):
    folder = str(tmp_path)
    parcel = {"label": "PX-11", "weights": [2.5, 0.75], "to": {"city": "Nowhere", "door": None}}
    texts = {"lane.1": json.dumps(parcel), "lane.2": json.dumps([parcel, parcel]), "lane.3": json.dumps(parcel) + "}"}
    registry(spark, folder, {f"post{i}": False for i in (1, 2, 3)},
             [(f"p{i}", f"post{i}", "kafka", {"kafkaBrokers": "post.invalid:9092", "topic": f"lane.{i}"}, None)
              for i in (1, 2, 3)] + [("files", "post1", "sftp", {}, None)])
    save(spark, folder, "topic_messages", [("k", text, topic, 4, 90, NOW, 1) for topic, text in texts.items()],
         "key string, value string, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    found = {r.source_id: r for r in SJ.topic_stream_ingest(spark, folder).collect()}
    assert set(found) == {"p1", "p2", "p3"} and {r.topic for r in found.values()} == {"museum.in"}
    assert json.loads(found["p1"].value)["event"] == parcel
    assert json.loads(found["p2"].value)["events"] == [parcel, parcel]
    assert found["p3"].value.endswith(f',"event":{texts["lane.3"]}}}')
