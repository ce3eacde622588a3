"""The sketch-based queries stay within their stated error of the exact answers."""

import bisect

from helpers import sf_dir

from goalpath.operators.features import approx_feature_reach
from goalpath.plans import jobs


def test_approx_reach_within_five_percent(spark):
    d = sf_dir("sf0.01")
    exact = {r.feature: r.num_people_clicked for r in jobs.feature_reach(spark, d).collect()}
    approx = {r.feature: r.approx_users for r in jobs.approx_feature_reach(spark, d).collect()}
    assert set(exact) == set(approx)
    for f, n in exact.items():
        assert abs(approx[f] - n) <= 0.05 * n + 1, f


def test_sketches_of_rare_features_are_small(spark):
    features = spark.range(10).selectExpr("'m' AS merchant", "'f=' || id AS feature", "IF(id = 0, '', 'u') AS uid")
    reach = approx_feature_reach(features)
    # sketches of a fixed size would be kept in a table of fixed-size rows
    assert "ObjectHashAggregate" in reach._jdf.queryExecution().executedPlan().toString()
    assert [r.approx_users for r in reach.collect()] == [1] * 10


def test_approx_quartiles_within_rank_error(spark):
    d = sf_dir("sf0.01")
    a = jobs.example_analysis(spark, d)
    values = {}
    for r in a.features.select("feature", "first_hc").where("first_hc is not null").collect():
        values.setdefault(r.feature, []).append(r.first_hc)
    rows = jobs.approx_first_touch_quartiles(spark, d).collect()
    assert {r.feature for r in rows} == {r.feature for r in a.features.select("feature").distinct().collect()}
    for r in rows:
        vals = sorted(values.get(r.feature, []))
        m = len(vals)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            if m == 0:
                assert q is None
                continue
            lo = bisect.bisect_left(vals, q) + 1
            hi = bisect.bisect_right(vals, q)
            assert lo <= hi, (r.feature, q)
            best = min(abs(rank - p * m) for rank in (lo, hi, min(max(round(p * m), lo), hi)))
            assert best <= 0.01 * m + 1, (r.feature, p, q)
