"""Every query with expected-result SQL returns exactly its rows, at sf0.01 and on odd rows."""

import os

import pytest

from ticktally.plans import audits, audits_sql, clicks, clicks_sql, counting, counting_sql, profiles, profiles_sql, records
from ticktally.plans import reports, reports_sql, store, store_sql
from tests.compare import assert_same
from tests.conftest import data_root, duck

CASES = [
    (counting.window_count_changes, counting_sql.WINDOW_COUNT_JOB_SQL, ()),
    (counting.emit_on_change_dev, counting_sql.EMIT_ON_CHANGE_SQL, ()),
    (counting.emit_on_change_immediate, counting_sql.EMIT_ON_CHANGE_IMMEDIATE_SQL, ()),
    (counting.incremental_count, counting_sql.INCREMENTAL_COUNT_SQL, ()),
    (counting.feed_count_job, counting_sql.FEED_COUNT_JOB_SQL, ()),
    (counting.hot_key_change_log, counting_sql.HOT_KEY_CHANGE_LOG_SQL, ()),
    (counting.change_volume_per_minute, counting_sql.CHANGE_VOLUME_PER_MINUTE_SQL, ()),
    (counting.sliding_count, counting_sql.SLIDING_COUNT_SQL, ()),
    (counting.sliding_count_long_window, counting_sql.SLIDING_COUNT_LONG_WINDOW_SQL, ()),
    (counting.approx_sliding_count, counting_sql.APPROX_SLIDING_COUNT_SQL, ()),
    (counting.tumbling_count, counting_sql.TUMBLING_COUNT_SQL, ()),
    (counting.active_keys, counting_sql.ACTIVE_KEYS_SQL, ()),
    (counting.active_key_count_per_tick, counting_sql.ACTIVE_KEY_COUNT_PER_TICK_SQL, ()),
    (counting.top_payloads_at_tick, counting_sql.TOP_PAYLOADS_AT_TICK_SQL, ()),
    (counting.top_payloads_hourly, counting_sql.TOP_PAYLOADS_HOURLY_SQL, ()),
    (counting.count_spike_alerts, counting_sql.COUNT_SPIKE_ALERTS_SQL, ()),
    (counting.payload_peak_count, counting_sql.PAYLOAD_PEAK_COUNT_SQL, ()),
    (counting.key_presence_intervals, counting_sql.KEY_PRESENCE_INTERVALS_SQL, ()),
    (counting.pending_expiries_as_of, counting_sql.PENDING_EXPIRIES_AS_OF_SQL, ()),
    (counting.result_table_as_of, counting_sql.RESULT_TABLE_AS_OF_SQL, ()),
    (counting.store_reconciliation, counting_sql.STORE_RECONCILIATION_SQL, ()),
    (counting.state_keys_per_minute, counting_sql.STATE_KEYS_PER_MINUTE_SQL, ()),
    (reports.batch_ticks, reports_sql.BATCH_TICKS_SQL, ()),
    (reports.batch_sizes, reports_sql.BATCH_SIZES_SQL, ()),
    (reports.console_preview, reports_sql.CONSOLE_PREVIEW_SQL, ()),
    (reports.distinct_payloads_hourly, reports_sql.DISTINCT_PAYLOADS_HOURLY_SQL, ()),
    (reports.payload_inventory, reports_sql.PAYLOAD_INVENTORY_SQL, ()),
    (reports.hot_key_share, reports_sql.HOT_KEY_SHARE_SQL, ()),
    (reports.approx_heavy_hitters, reports_sql.APPROX_HEAVY_HITTERS_SQL, ()),
    (reports.custom_transform, reports_sql.CUSTOM_TRANSFORM_SQL, ()),
    (records.kafka_source, reports_sql.KAFKA_SOURCE_SQL, ()),
    (records.payload_values, reports_sql.PAYLOAD_VALUES_SQL, ()),
    (records.key_by_payload, reports_sql.KEY_BY_PAYLOAD_SQL, ()),
    (records.drop_empty, reports_sql.DROP_EMPTY_SQL, ()),
    (records.payload_schema_validation, reports_sql.PAYLOAD_SCHEMA_VALIDATION_SQL, ()),
    (records.click_event_parse, reports_sql.CLICK_EVENT_PARSE_SQL, ()),
    (audits.redelivery_report, audits_sql.REDELIVERY_REPORT_SQL, ()),
    (audits.offset_gap_report, audits_sql.OFFSET_GAP_REPORT_SQL, ()),
    (audits.partition_offsets, audits_sql.PARTITION_OFFSETS_SQL, ()),
    (audits.late_record_report, audits_sql.LATE_RECORD_REPORT_SQL, ()),
    (audits.on_time_topic_counts, audits_sql.ON_TIME_TOPIC_COUNTS_SQL, ()),
    (store.latest_update_per_id, store_sql.LATEST_UPDATE_PER_ID_SQL, ()),
    (store.keyed_upsert, store_sql.KEYED_UPSERT_SQL, ()),
    (store.result_documents, store_sql.RESULT_DOCUMENTS_SQL, ()),
    (store.bulk_upsert_sink, store_sql.BULK_UPSERT_SINK_SQL, ("action_line", "doc_line")),
    (store.reset_on_zero, store_sql.RESET_ON_ZERO_SQL, ()),
    (store.expire_idle, store_sql.EXPIRE_IDLE_SQL, ()),
    (store.store_validation, store_sql.STORE_VALIDATION_SQL, ()),
    (store.update_validation, store_sql.UPDATE_VALIDATION_SQL, ()),
    (store.bulk_request_sizes, store_sql.BULK_REQUEST_SIZES_SQL, ()),
    (store.write_metrics, store_sql.WRITE_METRICS_SQL, ()),
    (store.sink_failures_final, store_sql.SINK_FAILURES_FINAL_SQL, ()),
    (store.sink_error_summary, store_sql.SINK_ERROR_SUMMARY_SQL, ()),
    (store.incremental_store_upsert, store_sql.INCREMENTAL_STORE_UPSERT_SQL, ()),
    (store.bulk_retry_replay, store_sql.BULK_RETRY_REPLAY_SQL, ()),
    (store.failed_write_repair, store_sql.FAILED_WRITE_REPAIR_SQL, ()),
    (clicks.visitor_sessions, clicks_sql.VISITOR_SESSIONS_SQL, ()),
    (clicks.two_hour_traffic_report, clicks_sql.TWO_HOUR_TRAFFIC_REPORT_SQL, ()),
    (clicks.split_payload_counts, clicks_sql.SPLIT_PAYLOAD_COUNTS_SQL, ()),
    (profiles.profile_resolution, profiles_sql.PROFILE_RESOLUTION_SQL, ()),
    (profiles.profile_topics, profiles_sql.PROFILE_TOPICS_SQL, ()),
    (profiles.profile_backfill, profiles_sql.PROFILE_BACKFILL_SQL, ()),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("fn,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf001, con, fn, sql, json_cols):
    assert_same(fn(spark, sf001), con, sql, json_cols)


# The odd tables hold nulls, repeated rows and repeated keys.
@pytest.mark.parametrize("fn,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql_on_odd_rows(spark, odd, odd_con, fn, sql, json_cols):
    assert_same(fn(spark, odd), odd_con, sql, json_cols)
