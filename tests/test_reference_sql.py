"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

import os

import pytest

from ferry.plans import registry_jobs as RJ
from ferry.plans import report_jobs as PJ
from ferry.plans import table_jobs as TJ
from ferry.streaming import jobs as SJ
from tests.conftest import tables
from tests.oracle import assert_matches, duck

CASES = [
    (RJ.active_source_select, RJ.ACTIVE_TABLE_SOURCES_SQL),
    (RJ.dataset_catalog_union, RJ.TABLE_DATASETS_SQL),
    (RJ.orphan_source_report, RJ.ORPHAN_SOURCES_SQL),
    (RJ.registry_config_parse, RJ.DATASET_CONFIG_SQL),
    (RJ.dataset_route, RJ.DATASET_ROUTES_SQL),
    (RJ.envelope_key_clash_check, RJ.ENVELOPE_KEY_CHECK_SQL),
    (RJ.source_config_parse, RJ.SOURCE_CONFIG_SQL),
    (RJ.stream_source_select, RJ.TOPIC_SOURCES_SQL),
    (RJ.stream_route_plan, RJ.TOPIC_ROUTE_PLAN_SQL),
    (PJ.error_classify, PJ.ERROR_CLASSES_SQL),
    (PJ.connector_failure_report, PJ.FAILURE_REPORT_SQL),
    (PJ.disconnection_counts, PJ.DISCONNECTIONS_SQL),
    (PJ.ingest_run_summary, PJ.RUN_SUMMARY_SQL),
    (PJ.source_freshness, PJ.SOURCE_FRESHNESS_SQL),
    (PJ.cursor_resend_counts, PJ.CURSOR_RESEND_SQL),
    (TJ.incremental_extract, TJ.INCREMENTAL_ROWS_SQL),
    (TJ.strict_cursor_extract, TJ.STRICT_CURSOR_ROWS_SQL),
    (TJ.envelope_stamp, TJ.STAMPED_ROWS_SQL),
    (TJ.stable_event_ids, TJ.STABLE_IDS_SQL),
    (TJ.page_assign, TJ.PAGE_POSITIONS_SQL),
    (TJ.page_counts, TJ.PAGE_SIZES_SQL),
    (TJ.ordered_page, TJ.THIRD_PAGE_SQL),
    (TJ.event_cap, TJ.CAPPED_PAGES_SQL),
    (TJ.cursor_high_water, TJ.PAGE_HIGH_WATER_SQL),
    (TJ.paged_extract_loop, TJ.PAGED_FETCH_SQL),
    (TJ.attempt_error_metrics, TJ.ATTEMPT_ERRORS_SQL),
    (SJ.stream_passthrough, SJ.PASSTHROUGH_SQL),
    (SJ.replay_dedup, SJ.DISTINCT_MESSAGES_SQL),
    (SJ.topic_stream_source, SJ.TOPIC_SOURCE_MESSAGES_SQL),
    (SJ.topic_partition_progress, SJ.PARTITION_PROGRESS_SQL),
    (SJ.oversize_event_quarantine, SJ.OVERSIZE_MESSAGES_SQL),
    (TJ.snapshot_extract, TJ.SNAPSHOT_ROWS_SQL),
    (PJ.daily_failure_classes, PJ.DAILY_FAILURE_CLASSES_SQL),
]

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(tables(s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    folder = tables(scale)
    assert_matches(job(spark, folder), duck(folder), sql)
