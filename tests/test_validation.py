"""Source configuration checks against a brute-force Python reading of the registry."""

import json
import os

import pyarrow.parquet as pq
import pytest

from ferry.plans import registry_jobs as RJ
from tests.conftest import tables

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(tables(s))]


def _obj(text):
    try:
        v = json.loads(text) if text is not None else None
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _str(obj, *path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj if isinstance(obj, str) else None


def _int(obj, key):
    v = obj.get(key) if isinstance(obj, dict) else None
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def expected_problems(row, dataset_ids, plaintext):
    problems = set()
    kind = (row["connector_type"] or "").lower()
    cfg = _obj(row["connector_config"])
    if row["dataset_id"] not in dataset_ids:
        problems.add("orphan dataset")
    if kind not in ("jdbc", "kafka"):
        problems.add("unknown connector type")
    if kind == "jdbc":
        if _str(cfg, "type") not in ("postgresql", "mysql"):
            problems.add("unsupported database type")
        table = _str(cfg, "tableName")
        if not table:
            problems.add("missing table name")
        elif table not in ("staff_records", "dealer_bookings"):
            problems.add("table not found")
        if not _str(cfg, "timestampColumn"):
            problems.add("missing timestamp column")
        if (_int(cfg, "batchSize") or 0) < 1:
            problems.add("batch size missing or below 1")
        creds = _obj(plaintext.get(row["id"]))
        if _str(creds, "username") is None or _str(creds, "password") is None:
            problems.add("credentials do not decrypt")
    if kind == "kafka":
        if not _str(cfg, "topic"):
            problems.add("missing topic")
        if not _str(cfg, "kafkaBrokers"):
            problems.add("missing brokers")
    return sorted(problems)


@pytest.mark.parametrize("scale", SCALES)
def test_validation_matches_python(spark, scale):
    folder = tables(scale)
    sources = pq.read_table(os.path.join(folder, "source_configs.parquet")).to_pylist()
    dataset_ids = set(pq.read_table(os.path.join(folder, "datasets.parquet")).column("id").to_pylist())
    plaintext = {r.source_id: r.plaintext for r in RJ.column_decrypt(spark, folder).collect()}
    want = {r["id"]: expected_problems(r, dataset_ids, plaintext) for r in sources}
    got = {r.source_id: (r.valid, list(r.problems)) for r in RJ.registry_config_validation(spark, folder).collect()}
    assert got == {k: (not v, v) for k, v in want.items()}
