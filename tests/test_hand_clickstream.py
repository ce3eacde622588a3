"""A four-visitor clickstream worked out by hand."""

import pytest
from pyspark.sql import functions as F

from goalpath.operators import scoring as S
from goalpath.operators import visits as V
from goalpath.plans.analysis import Analysis
from goalpath.schema import EVENT_SCHEMA

VISITS = {
    "u1": [["/a", "/a", "/buy", "/b"]],
    "u2": [["/b", "/a"], ["/a", "/buy"]],
    "u3": [["/a", "/b"]],
    "u4": [["/b"]],
}


@pytest.fixture(scope="module")
def events(spark):
    rows = []
    for uid, visits in VISITS.items():
        hc = 0
        for v, pages in enumerate(visits, start=1):
            for pos, url in enumerate(pages):
                hc += 1
                # visits are two hours apart, hits one minute apart
                t = v * 7_200_000 + pos * 60_000
                rec = {c: None for c in EVENT_SCHEMA.fieldNames()}
                rec.update(merchant="m", uid=uid, visit_id=v, url=url, log_time=t, hc=hc,
                           etype="click" if url == "/buy" else "pageview", ip_address="198.51.100.1",
                           user_agent="test")
                rows.append(rec)
    return spark.createDataFrame(rows, EVENT_SCHEMA)


@pytest.fixture(scope="module")
def analysis(events):
    return Analysis(events, "true", "url = '/buy'", merchant="m")


def curve(analysis, feature):
    rows = analysis.curves.where(F.col("feature") == feature).orderBy("i").collect()
    return [(r.i, r.tp, r.fp, r.tn, r.fn, round(r.mcc, 6)) for r in rows]


def test_summary(analysis):
    r = analysis.summary.collect()[0]
    assert (r.total_users, r.users_considered, r.success_users) == (4, 4, 2)


def test_curves(analysis):
    assert curve(analysis, "url=/a") == [(0, 2, 2, 0, 0, 0.0), (1, 2, 1, 1, 0, 0.57735), (2, 2, 0, 2, 0, 1.0)]
    assert curve(analysis, "url=/b")[:2] == [(0, 2, 2, 0, 0, 0.0), (1, 1, 2, 0, 1, -0.57735)]
    assert curve(analysis, "etype=pageview") == [
        (1, 2, 2, 0, 0, 0.0), (2, 2, 1, 1, 0, 0.57735), (3, 1, 0, 2, 1, 0.57735)]


def test_one_class_features_dropped(analysis):
    feats = {r.feature for r in analysis.support.collect()}
    assert "url=/buy" not in feats and "etype=click" not in feats


def test_significant_and_best(analysis):
    sig = {r.feature for r in analysis.significant.collect()}
    assert sig == {"url=/a", "etype=pageview::url=/a"}
    best = {r.feature: r for r in analysis.best.collect()}
    assert best["etype=pageview"].mcc_i == 2
    top = analysis.top.orderBy("rank").collect()
    assert top[0].i == 2 and round(top[0].significance, 6) == 4.0


def test_first_touch(analysis):
    stats = {r.feature: r for r in analysis.first_touch.collect()}
    s = stats["url=/a"]
    assert round(s.ave_clicks, 6) == 1.333333 and round(s.ave_clicks_stdev, 6) == 0.57735
    d = {r.feature: r for r in analysis.drivers.collect()}["url=/a"]
    assert (d.q25, d.q50, d.q75) == (1.0, 1.0, 1.5)


def test_exit_rates(spark, events):
    edges = V.transition_graph(events)
    rates = {r.url: round(r.exit_rate, 6) for r in V.exit_rates(edges, ["merchant"], min_source=0).collect()}
    assert rates == {"/b": 0.6, "/buy": round(1 / 3, 6), "/a": round(1 / 6, 6)}


def test_next_events_with_url(events):
    rows = V.next_events(events, {"url": "/a"}, include_url=True).collect()
    assert {r.url: r.pairs for r in rows} == {"/a": 7, "/b": 4, "/buy": 3}


def test_quadrants_agree_with_curve(analysis):
    from goalpath.operators.drilldown import quadrant_users_hit, quadrant_users_miss

    for i in (0, 1, 2, 3):
        hit = quadrant_users_hit(analysis.counts, analysis.cohort, {"url": "/a"}, i).groupBy("quadrant").count().collect()
        miss = quadrant_users_miss(analysis.counts, analysis.cohort, {"url": "/a"}, i).groupBy("quadrant").count().collect()
        cells = {r.quadrant: r["count"] for r in hit + miss}
        rows = [r for r in curve(analysis, "url=/a") if r[0] == i]
        if rows:
            _, tp, fp, tn, fn, _ = rows[0]
            assert (cells.get("tp", 0), cells.get("fp", 0), cells.get("tn", 0), cells.get("fn", 0)) == (tp, fp, tn, fn)


def test_golden_metric_record(spark):
    df = spark.createDataFrame([(9, 5, 414, 103)], "tp long, fp long, tn long, fn long")
    r = S.score(df).collect()[0]
    assert r.mcc == pytest.approx(0.17422681335658385, rel=1e-12)
    assert r.significance == pytest.approx(16.11849570345904, rel=1e-12)
    assert r.precision == pytest.approx(0.6) and r.cost == 85 and r.num_users == 14
    assert r.recall == pytest.approx(0.07964601769911504)
    assert r.npv == pytest.approx(0.7992277992277992)
    assert r.f1 == pytest.approx(0.6854304635761589)
    assert r.scaled_mcc == pytest.approx(0.4249697548934587)
    assert r.lift == pytest.approx(3.047831632653061)
    assert r.leverage == pytest.approx(0.011388099772663595)


def test_f1_zero_when_no_true_cells(spark):
    df = spark.createDataFrame([(0, 7, 0, 6)], "tp long, fp long, tn long, fn long")
    assert S.score(df).collect()[0].f1 == 0.0
