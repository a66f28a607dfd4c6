"""Tests that each plan with a SQL equivalent returns the same rows as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.plans import (
    audits,
    audits_sql,
    loading,
    loading_sql,
    operators,
    operators_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    traffic,
    traffic_sql,
    upkeep,
    upkeep_sql,
)
from tests.awkward import write_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_CONF,
    query_duckdb,
    assert_same_rows,
    settings,
    collect_tuples,
)

RESTATEMENTS = {
    reports.count_per_day: reports_sql.COUNT_PER_DAY,
    reports.busiest_days: reports_sql.BUSIEST_DAYS,
    reports.newest_record_date: reports_sql.NEWEST_RECORD_DATE,
    reports.robot_counts: reports_sql.ROBOT_COUNTS,
    reports.most_accessed: reports_sql.MOST_ACCESSED,
    reports.ip_summary: reports_sql.IP_SUMMARY,
    reports.referrer_summary: reports_sql.REFERRER_SUMMARY,
    reports.country_counts: reports_sql.COUNTRY_COUNTS,
    reports.non_ok_requests: reports_sql.NON_OK_REQUESTS,
    reports.raw_get_counts: reports_sql.RAW_GET_COUNTS,
    reports.hits_since_last_load: reports_sql.HITS_SINCE_LAST_LOAD,
    reports.hits_on_day: reports_sql.HITS_ON_DAY,
    reports.hits_last_hours: reports_sql.HITS_LAST_HOURS,
    reports.hits_last_days: reports_sql.HITS_LAST_DAYS,
    reports.hits_by_host: reports_sql.HITS_BY_HOST,
    reports.hit_by_id: reports_sql.HIT_BY_ID,
    reports.path_history: reports_sql.PATH_HISTORY,
    reports.ip_trail: reports_sql.IP_TRAIL,
    reports.all_visitor_trails: reports_sql.ALL_VISITOR_TRAILS,
    reports.recent_country_visitors: reports_sql.RECENT_COUNTRY_VISITORS,
    reports.load_history: reports_sql.LOAD_HISTORY,
    operators.read_log_lines: operators_sql.NUMBERED_RAW_LINES,
    operators.union_rotations: operators_sql.LINES_IN_LOADING_ORDER,
    operators.parse_combined_log: operators_sql.RAW_HITS,
    operators.parse_normalized_log: operators_sql.ARCHIVED_HITS,
    operators.rejected_lines: operators_sql.REJECTED_LINES,
    operators.normalize_lines: operators_sql.NORMALIZED_LINES,
    operators.upgrade_legacy_lines: operators_sql.UPGRADED_LINES,
    operators.encode_method: operators_sql.METHOD_CODES,
    operators.flag_requisite: operators_sql.ASSET_FLAGS,
    operators.classify_robot: operators_sql.ROBOT_NAMES,
    operators.flag_rogue: operators_sql.ROGUE_FLAGS,
    operators.rogue_path: operators_sql.PROBE_FLAGS,
    operators.rogue_referrer: operators_sql.SPAM_FLAGS,
    operators.rogue_path_referrer: operators_sql.PAIR_FLAGS,
    operators.rogue_ip: operators_sql.BLOCKED_FLAGS,
    operators.geolocate: operators_sql.GEOLOCATED_HITS,
    operators.resolve_hosts: operators_sql.HOST_NAMES,
    operators.missing_late_hits: operators_sql.MISSING_LATE_HITS,
    operators.incremental_merge: operators_sql.HITS_TO_STORE,
    operators.human_traffic: operators_sql.HUMAN_TRAFFIC,
    operators.exclude_rogue_and_robots: operators_sql.HITS_WITHOUT_ROGUE_OR_ROBOTS,
    operators.time_scope: operators_sql.HITS_AFTER_LAST_LOAD,
    operators.external_referrers: operators_sql.EXTERNAL_REFERRER_HITS,
    loading.archive_raw_logs: loading_sql.ARCHIVED_RAW_LOGS,
    loading.upgrade_legacy_archives: loading_sql.UPGRADED_ARCHIVES,
    loading.load_logs: loading_sql.STRICTLY_LOADED_HITS,
    loading.load_last_month: loading_sql.HITS_LOADED_WITH_LAST_MONTH,
    loading.first_load: loading_sql.FIRST_LOAD_PER_DAY,
    loading.load_restart: loading_sql.STORE_AFTER_EACH_RUN,
    loading.refresh_and_report: loading_sql.PAGES_READ_AFTER_REFRESH,
    upkeep.migrate_log_table: upkeep_sql.MIGRATED_HITS,
    upkeep.denormalize_hosts: upkeep_sql.LEGACY_HITS_WITH_HOSTS,
    upkeep.backfill_requisite: upkeep_sql.LEGACY_ASSET_FLAGS,
    upkeep.conform_log_types: upkeep_sql.LEGACY_HITS_TYPED,
    upkeep.add_geo_placeholders: upkeep_sql.LEGACY_HITS_WITH_PLACEHOLDERS,
    upkeep.reconcile_row_counts: upkeep_sql.ROWS_PER_MIGRATION,
    upkeep.requisite_distribution: upkeep_sql.ASSET_FLAGS_PER_STEP,
    upkeep.type_profile: upkeep_sql.VALUE_TYPES,
    upkeep.backfill_geo: upkeep_sql.REFRESHED_LOCATIONS,
    upkeep.reclassify_log: upkeep_sql.RECLASSIFIED_HITS,
    upkeep.snapshot_tables: upkeep_sql.SNAPSHOT_ROWS_PER_DAY,
    upkeep.sql_over_stored_log: upkeep_sql.REQUESTS_BY_DAY_METHOD_AND_STATUS,
    upkeep.daily_summary_upsert: upkeep_sql.MERGED_DAILY_SUMMARY,
    audits.validate_archives: audits_sql.ARCHIVE_VALIDATION,
    audits.load_stats: audits_sql.LOAD_STATS,
    audits.reconcile_archives: audits_sql.ARCHIVE_RECONCILIATION,
    audits.repeated_stored_hits: audits_sql.DUPLICATE_STORED_HITS,
    audits.hits_per_load: audits_sql.HITS_PER_LOAD,
    audits.logging_gaps: audits_sql.LOGGING_GAPS,
    audits.validate_geo_ranges: audits_sql.GEO_RANGE_VALIDATION,
    audits.default_probe_paths: audits_sql.PROBE_PATHS,
    audits.rogue_rule_usage: audits_sql.RULE_USAGE,
    audits.blocklist_candidates: audits_sql.BLOCKLIST_CANDIDATES,
    audits.request_bursts: audits_sql.REQUEST_BURSTS,
    audits.similar_scanners: audits_sql.SIMILAR_SCANNERS,
    audits.scanner_campaigns: audits_sql.SCANNER_CAMPAIGNS,
    traffic.visit_sessions: traffic_sql.VISITS,
    traffic.landing_and_exit_pages: traffic_sql.LANDING_AND_EXIT_PAGES,
    traffic.weekly_retention: traffic_sql.WEEKLY_RETENTION,
    traffic.daily_traffic_mix: traffic_sql.DAILY_TRAFFIC_MIX,
    traffic.crawler_activity: traffic_sql.CRAWLER_ACTIVITY,
    traffic.top_pages_per_country: traffic_sql.TOP_PAGES_PER_COUNTRY,
    traffic.trending_pages: traffic_sql.TRENDING_PAGES,
    traffic.traffic_spikes: traffic_sql.TRAFFIC_SPIKES,
    traffic.directory_rollup: traffic_sql.DIRECTORY_ROLLUP,
    traffic.broken_links: traffic_sql.BROKEN_LINKS,
    traffic.click_depth: traffic_sql.CLICK_DEPTHS,
    streams.stream_logs: streams_sql.HITS_LOADED_FILE_BY_FILE,
    streams.stream_raw_hourly_status: streams_sql.HOURLY_STATUS,
    streams.stream_country_traffic: streams_sql.COUNTRY_TRAFFIC,
    streams.stream_rogue_alerts: streams_sql.ROGUE_ALERTS,
    streams.stream_visit_sessions: streams_sql.VISIT_SPANS,
    loading.load_journal: loading_sql.LOAD_JOURNAL,
    loading.consolidate_history: loading_sql.CONSOLIDATED_HITS,
    upkeep.apply_retention: upkeep_sql.RETAINED_HITS,
    audits.discover_referrer_spam: audits_sql.REFERRER_SPAM,
    audits.verify_crawlers: audits_sql.CRAWLER_VERIFICATION,
    traffic.page_weight: traffic_sql.PAGE_WEIGHTS,
    traffic.frequent_routes: traffic_sql.FREQUENT_ROUTES,
}

SORTED_PLANS = {plan for plan in RESTATEMENTS if plan.__module__ == reports.__name__}
SORTED_PLANS = SORTED_PLANS - {reports.all_visitor_trails} | {
    loading.refresh_and_report
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def outcomes(request, spark, sample_dir, tmp_path_factory):
    """Map each selected plan to a future of its Spark and DuckDB results on one dataset.

    Job scheduling overhead dominates on small data, so several plans run concurrently.
    """
    if request.param == "sample":
        data_dir, spark_conf = sample_dir, {}
    else:
        data_dir, spark_conf = (
            write_edge_case_tables(tmp_path_factory.mktemp("data")),
            CLUSTER_LIKE_CONF,
        )

    def run_plan(plan):
        session = spark.newSession()
        with settings(session, spark_conf):
            result_df = plan(session, data_dir)
            return (result_df.columns, collect_tuples(result_df)), query_duckdb(
                data_dir, RESTATEMENTS[plan]
            )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    plans = [case["plan"] for case in cases if case["outcomes"] == request.param]
    pool = ThreadPoolExecutor(4)
    yield {plan: pool.submit(run_plan, plan) for plan in plans}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", RESTATEMENTS, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(outcomes, plan):
    (columns, rows), (expected_columns, expected_rows) = outcomes[plan].result()
    assert columns == expected_columns
    assert expected_rows, "the data should give the plan something to find"
    assert_same_rows(rows, expected_rows)
    if plan in SORTED_PLANS:
        assert rows == expected_rows
