"""Each deterministic query against the SQL statement of what it returns."""

import pytest

from commentflow.plans import (
    alert_jobs, alert_sql, cdc_jobs, cdc_sql, eval_jobs, eval_sql, lake_jobs, lake_sql,
    staging_jobs, staging_sql, stream_jobs,
)
from tests.sqlcheck import assert_same, duck

TABLES = ["node_samples", "lake_rows", "lake_log", "staging_rows", "eval_logits", "comment_changes"]

CASES = [
    (alert_jobs.series_asof, alert_sql.INSTANT_VALUES_SQL),
    (alert_jobs.series_ratio, alert_sql.GAUGE_RATIOS_SQL),
    (alert_jobs.counter_rate, alert_sql.COUNTER_RATES_SQL),
    (alert_jobs.series_avg_by, alert_sql.IDLE_RATE_BY_INSTANCE_SQL),
    (alert_jobs.alert_memory, alert_sql.MEMORY_ALERTS_SQL),
    (alert_jobs.alert_cpu, alert_sql.CPU_ALERTS_SQL),
    (alert_jobs.alert_disk, alert_sql.DISK_ALERTS_SQL),
    (alert_jobs.alert_episodes, alert_sql.ALERT_EPISODES_SQL),
    (lake_jobs.lake_discover, lake_sql.DISCOVERED_TABLES_SQL),
    (lake_jobs.parquet_scan, lake_sql.GLOB_ROWS_SQL),
    (lake_jobs.snapshot_scan, lake_sql.SNAPSHOT_ROWS_SQL),
    (lake_jobs.table_detail, lake_sql.TABLE_DETAIL_SQL),
    (lake_jobs.table_history, lake_sql.TABLE_HISTORY_SQL),
    (lake_jobs.orphan_files, lake_sql.ORPHAN_FILES_SQL),
    (lake_jobs.file_stats, lake_sql.FILE_STATS_SQL),
    (lake_jobs.load_reconcile, lake_sql.LOAD_RECONCILE_SQL),
    (staging_jobs.check_not_null, staging_sql.NOT_NULL_CHECKS_SQL),
    (staging_jobs.check_in_set, staging_sql.IN_SET_CHECK_SQL),
    (staging_jobs.check_unique, staging_sql.UNIQUE_CHECK_SQL),
    (staging_jobs.check_regex, staging_sql.REGEX_CHECKS_SQL),
    (staging_jobs.check_staging, staging_sql.STAGING_SUITE_SQL),
    (staging_jobs.array_to_json_text, staging_sql.ARRAYS_AS_JSON_TEXT_SQL),
    (staging_jobs.array_to_pg_text, staging_sql.ARRAYS_AS_PG_TEXT_SQL),
    (staging_jobs.parse_json_array, staging_sql.PARSED_IDS_SQL),
    (staging_jobs.clean_table, staging_sql.CLEAN_TABLE_SQL),
    (staging_jobs.row_count, staging_sql.ROW_COUNTS_SQL),
    (staging_jobs.preview, staging_sql.PREVIEW_SQL),
    (staging_jobs.warehouse_scan, staging_sql.WAREHOUSE_SCAN_SQL),
    (staging_jobs.staging_append, staging_sql.STAGING_APPEND_SQL),
    (eval_jobs.bce_loss, eval_sql.BATCH_MEAN_LOSS_SQL),
    (eval_jobs.score_threshold, eval_sql.SCORES_SQL),
    (eval_jobs.roc_auc, eval_sql.EXACT_AUC_SQL),
    (eval_jobs.threshold_curve, eval_sql.THRESHOLD_CURVE_SQL),
    (eval_jobs.run_metrics, eval_sql.RUN_METRICS_SQL),
    (eval_jobs.score_calibration, eval_sql.CALIBRATION_SQL),
    (cdc_jobs.cdc_decode, cdc_sql.DECODED_CHANGES_SQL),
    (stream_jobs.change_lag, cdc_sql.CHANGE_LAG_SQL),
]


@pytest.fixture(scope="module")
def small_con(sf001):
    return duck(sf001, TABLES)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_its_sql(spark, sf001, small_con, query, sql):
    assert_same(query(spark, sf001), small_con, sql)


def test_mirror_matches_its_sql(spark, sf001, small_con):
    assert_same(cdc_jobs.keyed_upsert(spark, sf001), small_con, cdc_sql.MIRRORED_ROWS_SQL, drop=("id",))


@pytest.fixture(scope="module")
def odd():
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd, TABLES)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_rows(spark, odd, odd_con, query, sql):
    assert_same(query(spark, odd), odd_con, sql)


def test_mirror_refuses_a_delete_of_a_comment_never_inserted(spark, odd):
    # the odd copy holds a delete whose before-image no insert produced
    with pytest.raises(Exception, match="matches no live row"):
        cdc_jobs.keyed_upsert(spark, odd).collect()
