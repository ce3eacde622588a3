"""Results kept up to date as data arrives equal those computed from scratch."""

import collections
import random

import pytest
from helpers import sf_dir
from pyspark.sql import functions as F

from goalpath.functions.text import prepare_attributes
from goalpath.operators import visits as V
from goalpath.operators.features import atomic_keys
from goalpath.plans import jobs, run_jobs
from goalpath.schema import SESSION_GAP_MS
from goalpath.sources import reports


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=str)


def expected_visits(events):
    now = events.agg(F.max("log_time")).first()[0]
    return V.sessionize(events).groupBy("merchant", "uid", "visit_start").agg(
        F.max("log_time").alias("visit_end"), F.first("landing_url").alias("landing_url"), F.count("*").alias("events"),
        F.coalesce(F.bool_or(F.col("is_conversion") == 1), F.lit(False)).alias("converted"),
    ).withColumn("closed", F.lit(now) - F.col("visit_end") > SESSION_GAP_MS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_visits_of_the_event_table(spark, scale):
    expected = expected_visits(jobs.visit_events(spark, sf_dir(scale)))
    assert rows(run_jobs.live_visits(spark, sf_dir(scale)), *expected.columns) == rows(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refreshed_run_equals_one_over_all_events(spark, scale):
    data = sf_dir(scale)
    found, expected = run_jobs.refresh_saved_run(spark, data), jobs.user_event_counts(spark, data)
    assert rows(found, *expected.columns) == rows(expected)
    saved = reports.open_analysis(spark, jobs.workspace_root(spark), jobs.ANALYST)
    for name, table in jobs.workspace_tables(jobs.example_analysis(spark, data)).items():
        assert rows(saved[name], *table.columns) == rows(table)


def test_reach_is_within_its_error(spark):
    data = sf_dir("sf0.01")
    events = prepare_attributes(jobs.visit_events(spark, data).where("uid IS NOT NULL"))
    day = F.date_from_unix_date(F.floor(F.col("log_time") / 86_400_000).cast("int")).cast("string")
    users = collections.defaultdict(set)
    for r in events.select("merchant", "uid", day.alias("day"), F.explode(atomic_keys()).alias("feature")).distinct().collect():
        for start, end in run_jobs.REACH_RANGES:
            if start <= r.day <= end:
                users[r.merchant, start, end, r.feature].add(r.uid)
    found = {(r.merchant, str(r.from_day), str(r.to_day), r.feature): (r.users, r.users_with_cart) for r in run_jobs.reach_by_dates(spark, data).collect()}
    assert set(found) == set(users)
    for key, who in users.items():
        cart = users.get((*key[:3], "name_attr=add_to_cart"), set())
        assert abs(found[key][0] - len(who)) <= 0.05 * len(who) + 1
        assert abs(found[key][1] - len(who & cart)) <= 0.05 * len(who | cart) + 1
