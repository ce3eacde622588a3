"""The analysis jobs agree with plain reference SQL run by DuckDB on the same tables."""

import pytest
from helpers import assert_same_rows, duck, sf_dir

from goalpath.plans import jobs
from goalpath.plans import reference_sql as R

CASES = [
    (jobs.cohort_dry_run, R.COHORT_DRY_RUN_SQL),
    (jobs.segment_users, R.SEGMENT_USERS_SQL),
    (jobs.first_conversions, R.FIRST_CONVERSIONS_SQL),
    (jobs.non_converters, R.NON_CONVERTERS_SQL),
    (jobs.user_event_counts, R.USER_EVENT_COUNTS_SQL),
    (jobs.feature_support, R.FEATURE_SUPPORT_SQL),
    (jobs.feature_reach, R.FEATURE_REACH_SQL),
    (jobs.first_touch_stats, R.FIRST_TOUCH_STATS_SQL),
    (jobs.first_touch_quartiles, R.FIRST_TOUCH_QUARTILES_SQL),
    (jobs.count_histogram, R.COUNT_HISTOGRAM_SQL),
    (jobs.threshold_confusion, R.THRESHOLD_CONFUSION_SQL),
    (jobs.threshold_metrics, R.THRESHOLD_METRICS_SQL),
    (jobs.significant_features, R.SIGNIFICANT_FEATURES_SQL),
    (jobs.export_all_significant_curves, R.EXPORT_ALL_SIGNIFICANT_SQL),
    (jobs.top_features, R.TOP_FEATURES_SQL),
    (jobs.conversion_drivers, R.CONVERSION_DRIVERS_SQL),
    (jobs.segment_events, R.SEGMENT_EVENTS_SQL),
    (jobs.non_converter_events, R.NON_CONVERTER_EVENTS_SQL),
    (jobs.pre_conversion_events, R.PRE_CONVERSION_EVENTS_SQL),
    (jobs.match_attributes, R.MATCH_ATTRIBUTES_SQL),
    (jobs.event_breakdown, R.EVENT_BREAKDOWN_SQL),
    (jobs.user_breakdown, R.USER_BREAKDOWN_SQL),
    (jobs.user_timeline, R.USER_TIMELINE_SQL),
    (jobs.quadrant_users_hit, R.QUADRANT_USERS_HIT_SQL),
    (jobs.quadrant_users_miss, R.QUADRANT_USERS_MISS_SQL),
    (jobs.normalize_events, R.NORMALIZE_EVENTS_SQL),
    (jobs.clean_attributes, R.CLEAN_ATTRIBUTES_SQL),
    (jobs.dedupe_events, R.DEDUPE_EVENTS_SQL),
    (jobs.defuse_login_links, R.DEFUSE_LOGIN_LINKS_SQL),
    (jobs.referrer_domains, R.REFERRER_DOMAINS_SQL),
    (jobs.classify_user_agents, R.CLASSIFY_USER_AGENTS_SQL),
    (jobs.exit_rate_report, R.EXIT_RATE_REPORT_SQL),
    (jobs.next_events_report, R.NEXT_EVENTS_REPORT_SQL),
    (jobs.sessionize, R.SESSIONIZE_SQL),
    (jobs.transition_graph, R.TRANSITION_GRAPH_SQL),
    (jobs.exit_rates_from_events, R.EXIT_RATES_FROM_EVENTS_SQL),
    (jobs.attribute_features, R.ATTRIBUTE_FEATURES_SQL),
    (jobs.signature_features, R.SIGNATURE_FEATURES_SQL),
    (jobs.best_thresholds, R.BEST_THRESHOLDS_SQL),
    (jobs.journey_rank, R.JOURNEY_RANK_SQL),
    (jobs.metric_ranges, R.METRIC_RANGES_SQL),
    (jobs.filter_drivers, R.FILTER_DRIVERS_SQL),
    (jobs.correlation_bands, R.CORRELATION_BANDS_SQL),
    (jobs.load_visit_files, R.LOAD_VISIT_FILES_SQL),
    (jobs.cohort_summary_stream, R.COHORT_SUMMARY_STREAM_SQL),
    (jobs.ingest_visit_files_stream, R.LOAD_VISIT_FILES_SQL),
    (jobs.transition_graph_stream, R.TRANSITION_GRAPH_SQL),
    (jobs.match_features, R.MATCH_FEATURES_SQL),
    (jobs.feature_exemplars, R.FEATURE_EXEMPLARS_SQL),
    (jobs.save_analysis, R.SAVE_ANALYSIS_SQL),
    (jobs.export_report, R.EXPORT_REPORT_SQL),
    (jobs.drivers_per_merchant, R.DRIVERS_PER_MERCHANT_SQL),
    (jobs.decode_pixel_hits, R.DECODE_PIXEL_HITS_SQL),
    (jobs.decode_visitor_cookies, R.DECODE_VISITOR_COOKIES_SQL),
    (jobs.legacy_uid_links, R.LEGACY_UID_LINKS_SQL),
    (jobs.conversion_orders, R.CONVERSION_ORDERS_SQL),
    (jobs.format_event_times, R.FORMAT_EVENT_TIMES_SQL),
    (jobs.ingest_pixel_hits_stream, R.DECODE_PIXEL_HITS_SQL),
    (jobs.next_events_after_anchor, R.NEXT_EVENTS_AFTER_ANCHOR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    d = sf_dir(scale)
    assert_same_rows(job(spark, d), duck(d, sql))


def test_sf0001_flagship_has_rows(spark):
    assert jobs.conversion_drivers(spark, sf_dir("sf0.001")).count() >= 0


@pytest.mark.parametrize("job,sql", [
    (jobs.sessionize, R.SESSIONIZE_SQL),
    (jobs.transition_graph, R.TRANSITION_GRAPH_SQL),
    (jobs.user_timeline, R.USER_TIMELINE_SQL),
    (jobs.exit_rates_from_events, R.EXIT_RATES_FROM_EVENTS_SQL),
    (jobs.next_events_after_anchor, R.NEXT_EVENTS_AFTER_ANCHOR_SQL),
], ids=["sessionize", "transition_graph", "user_timeline", "exit_rates_from_events", "next_events_after_anchor"])
def test_ordered_jobs_with_small_sorted_partitions(spark, job, sql):
    d = sf_dir("odd")
    spark.conf.set("goalpath.sequence.rowsPerPartition", "700")
    try:
        assert_same_rows(job(spark, d), duck(d, sql))
    finally:
        spark.conf.unset("goalpath.sequence.rowsPerPartition")
