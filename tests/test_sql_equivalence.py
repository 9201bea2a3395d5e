"""Each job with DuckDB SQL returns exactly what DuckDB computes from the
same tables, on the regular tables and on the odd copy (nulls, repeated rows
and keys)."""

import pytest

from compare import assert_same_rows, duckdb_rows, rows_of_spark
from framelake.plans import consumers, inspect, landing, log_jobs, profiles, publish
from framelake.streaming import jobs as streaming

CASES = [
    (consumers.consumer_lag_report, consumers.CONSUMER_LAG_REPORT_SQL),
    (inspect.frame_split, inspect.FRAME_SPLIT_SQL),
    (inspect.schema_lookup, inspect.SCHEMA_LOOKUP_SQL),
    (log_jobs.dedupe_redelivered, log_jobs.DEDUPE_REDELIVERED_SQL),
    (log_jobs.latest_value_per_key, log_jobs.LATEST_VALUE_PER_KEY_SQL),
    (log_jobs.tombstoned_keys, log_jobs.TOMBSTONED_KEYS_SQL),
    (log_jobs.partition_offset_summary, log_jobs.PARTITION_OFFSET_SUMMARY_SQL),
    (log_jobs.offset_gap_report, log_jobs.OFFSET_GAP_REPORT_SQL),
    (log_jobs.late_record_report, log_jobs.LATE_RECORD_REPORT_SQL),
    (log_jobs.envelope_validation, log_jobs.ENVELOPE_VALIDATION_SQL),
    (profiles.schema_usage_by_topic_day, profiles.SCHEMA_USAGE_BY_TOPIC_DAY_SQL),
    (profiles.hourly_throughput, profiles.HOURLY_THROUGHPUT_SQL),
    (profiles.partition_skew, profiles.PARTITION_SKEW_SQL),
    (profiles.top_keys_per_topic, profiles.TOP_KEYS_PER_TOPIC_SQL),
    (profiles.retention_expired_records, profiles.RETENTION_EXPIRED_RECORDS_SQL),
    (profiles.session_activity_per_key, profiles.SESSION_ACTIVITY_PER_KEY_SQL),
    (profiles.approx_hot_keys, profiles.APPROX_HOT_KEYS_SQL),
    (publish.require_fields, publish.REQUIRE_FIELDS_SQL),
    (publish.outbox_retry_groups, publish.OUTBOX_RETRY_GROUPS_SQL),
    (landing.json_landing_duplicate_files, landing.JSON_LANDING_DUPLICATE_FILES_SQL),
    (streaming.archive_raw_envelopes, streaming.ARCHIVE_RAW_ENVELOPES_SQL),
    (streaming.stream_dedupe_positions, streaming.STREAM_DEDUPE_POSITIONS_SQL),
    (streaming.minute_counts_stream, streaming.MINUTE_COUNTS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    got = rows_of_spark(job(spark, data_dir))
    assert_same_rows(got, duckdb_rows(data_dir, sql))
