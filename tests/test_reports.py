"""Reports without reference SQL: rank bounds of approximate percentiles."""

import os

import pyarrow.parquet as pq

from ferry.plans import report_jobs as PJ
from tests.conftest import tables


def _rank_ok(values, p, q, slack):
    below = sum(v < p for v in values) / len(values)
    at_or_below = sum(v <= p for v in values) / len(values)
    return p in values and below <= q + slack and at_or_below >= q - slack


def test_page_timing_percentiles(spark):
    folder = tables("sf0.01")
    rows = pq.read_table(os.path.join(folder, "page_timings.parquet")).to_pylist()
    seen, by_source = set(), {}
    for r in rows:
        key = (r["run_id"], r["source_id"], r["page"])
        if key not in seen:
            seen.add(key)
            by_source.setdefault(r["source_id"], []).append(r)
    got = {r.source_id: r for r in PJ.page_timing_percentiles(spark, folder).collect()}
    assert set(got) == set(by_source)
    for sid, group in by_source.items():
        r = got[sid]
        assert r.timed_pages == len(group)
        fetch = [g["fetch_ms"] for g in group]
        assert _rank_ok(fetch, r.fetch_ms_p50, 0.5, 0.01) and _rank_ok(fetch, r.fetch_ms_p95, 0.95, 0.01)
        proc = [g["process_ms"] for g in group if g["process_ms"] is not None]
        if proc:
            assert _rank_ok(proc, r.process_ms_p50, 0.5, 0.01)
        else:
            assert r.process_ms_p50 is None
