"""Serving the request queue agrees with running each request on its own."""

import pytest
from helpers import sf_dir
from pyspark.sql import functions as F

from goalpath.plans import jobs
from goalpath.plans.analysis import Analysis


def test_requests_match_single_runs(spark):
    d = sf_dir("sf0.01")
    served = {r.request_id: r for r in jobs.drivers_per_request(spark, d).collect()}
    requests = spark.read.parquet(f"{d}/analysis_requests.parquet").collect()
    assert set(served) == {r.request_id for r in requests}
    merchants = {r.merchant for r in spark.read.parquet(f"{d}/merchants.parquet").collect()}
    events = jobs.visit_events(spark, d)
    checked = 0
    for req in sorted(requests, key=lambda r: r.request_id):
        got = served[req.request_id]
        if req.merchant not in merchants:
            assert got.status == "unknown_merchant" and got.total_users is None
            continue
        if got.status != "ok":
            assert got.status in ("bad_segment", "bad_goal") and got.drivers is None
            continue
        if checked >= 4:
            continue
        a = Analysis(events, req.segment_sql, req.goal_sql, req.merchant)
        s = a.summary.collect()
        want = (s[0].total_users, s[0].users_considered, s[0].success_users) if s else (0, 0, 0)
        assert (got.total_users, got.users_considered, got.success_users) == want
        if req.dry_run:
            assert got.drivers is None
        else:
            assert got.drivers == a.top.count()
        checked += 1
    assert checked == 4
