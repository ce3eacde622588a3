"""Every ready-made job runs on the odd tables (nulls, repeats, dirty values) with a stable schema."""

import pytest
from helpers import sf_dir

from goalpath.plans import jobs

JOBS = [
    "cohort_dry_run", "segment_users", "first_conversions", "non_converters", "non_converter_events",
    "pre_conversion_events", "segment_events", "user_event_counts", "normalize_events", "clean_attributes",
    "match_attributes", "match_features", "event_breakdown", "user_breakdown", "recommendation_examples",
    "user_timeline", "quadrant_users_hit", "quadrant_users_miss", "best_thresholds", "journey_rank",
    "metric_ranges", "curve_series", "filter_drivers", "correlation_bands", "resolve_links", "referrer_domains",
    "classify_user_agents", "element_previews", "defuse_login_links", "format_event_times", "page_metadata",
    "extract_page_elements", "page_element_scores", "attribute_features", "signature_features",
    "feature_exemplars", "approx_feature_reach", "approx_first_touch_quartiles", "load_visit_files",
    "decode_pixel_hits", "decode_visitor_cookies", "legacy_uid_links", "conversion_orders", "dedupe_events",
    "assign_hit_counter", "sessionize", "transition_graph", "exit_rate_report", "exit_rates_from_events",
    "next_events_report", "drivers_per_merchant", "fill_visit_fields", "save_analysis", "export_report",
    "load_report", "export_all_significant", "beacon_conversion_drivers",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables(spark, name):
    df = getattr(jobs, name)(spark, sf_dir("odd"))
    rows = df.collect()
    assert len(df.columns) == len(set(df.columns))
    assert len(rows) >= 0


def test_dedupe_copies_sum_to_rows(spark):
    d = sf_dir("odd")
    out = jobs.dedupe_events(spark, d)
    total = out.agg({"copies": "sum"}).collect()[0][0]
    assert total == jobs.visit_events(spark, d).count()


def test_defused_links_hold_no_login_key(spark):
    rows = jobs.defuse_login_links(spark, sf_dir("odd")).collect()
    assert rows and all("loginkey" not in r.safe_url for r in rows)


def test_user_breakdown_sums_to_matches(spark):
    d = sf_dir("sf0.01")
    a = jobs.example_analysis(spark, d)
    total = jobs.user_breakdown(spark, d).agg({"events": "sum"}).collect()[0][0]
    from goalpath.operators.drilldown import match_attributes
    assert total == match_attributes(a.drill_events, jobs.CLICKS).count()


def test_save_analysis_replaces_previous_run(spark):
    d = sf_dir("sf0.01")
    first = {r.table_name: r.rows for r in jobs.save_analysis(spark, d).collect()}
    second = {r.table_name: (r.workspace, r.rows) for r in jobs.save_analysis(spark, d).collect()}
    assert {k: v[1] for k, v in second.items()} == first
    assert {v[0] for v in second.values()} == {"jokimops"}


def test_load_report_in_rank_order(spark):
    d = sf_dir("sf0.01")
    ranks = [r["rank"] for r in jobs.load_report(spark, d).collect()]
    assert ranks == sorted(ranks) and ranks == list(range(1, len(ranks) + 1))
