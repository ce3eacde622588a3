"""Laws of the ordered jobs on the odd tables, where ties make exact outputs open."""

from helpers import sf_dir

from goalpath.operators import visits as V
from goalpath.plans import jobs

GAP = 30 * 60 * 1000


def test_hit_counter_laws(spark):
    d = sf_dir("odd")
    out = jobs.assign_hit_counter(spark, d).toPandas()
    assert len(out) == jobs.visit_events(spark, d).where("uid is not null").count()
    for _, g in out.groupby(["merchant", "uid"]):
        g = g.sort_values("derived_hc")
        assert list(g["derived_hc"]) == list(range(1, len(g) + 1))
        assert g["log_time"].is_monotonic_increasing


def test_fill_visit_fields_laws(spark):
    d = sf_dir("odd")
    out = jobs.fill_visit_fields(spark, d).toPandas()
    assert len(out) == jobs.load_visit_files(spark, d).count()
    known = out[out["uid"].notna()]
    assert out[out["uid"].isna()][["derived_hc", "visit_no", "visit_start"]].isna().all().all()
    merchants = jobs.load_visit_files(spark, d).select("file_name", "line_no", "merchant").toPandas()
    known = known.merge(merchants, on=["file_name", "line_no"])
    for _, g in known.groupby(["merchant", "uid"]):
        g = g.sort_values(["log_time", "derived_hc"])
        assert list(g["derived_hc"].sort_values()) == list(range(1, len(g) + 1))
        assert g["visit_no"].is_monotonic_increasing
        for _, v in g.groupby("visit_no"):
            assert (v["log_time"].diff().dropna() <= GAP).all()
            assert v["visit_start"].nunique() == 1 and v["visit_start"].iloc[0] == v["log_time"].min()


def test_landing_page_of_tied_times_is_that_of_the_lowest_stored_counter(spark):
    rows = [("shop", str(u), 1000, hc, url, None) for u in range(5) for hc, url in [(3, "/c"), (None, "/0"), (1, "/b"), (1, "/a"), (2, "/0")]]
    loaded = spark.createDataFrame(rows, "merchant string, uid string, log_time long, hc int, url string, landing_url string")
    out = V.fill_visit_fields(loaded).collect()
    assert len(out) == 25 and {r.landing_url for r in out} == {"/a"}
    assert sorted((r.hc or 0, r.url) for r in out if r.uid == "0") == [(0, "/0"), (1, "/a"), (1, "/b"), (2, "/0"), (3, "/c")]
