"""Laws of the threshold sweep on random clickstreams, and plan checks."""

import contextlib
import io
import random

import pytest
from pyspark.sql import functions as F

from goalpath.plans.analysis import Analysis
from goalpath.schema import EVENT_SCHEMA

PAGES = ["/a", "/b", "/c", "/buy", " /A ", "NULL", ""]


def random_events(seed: int, users: int = 30):
    rnd = random.Random(seed)
    rows = []
    for u in range(users):
        uid = "hot" if u == 0 else f"u{u}"
        n = 120 if u == 0 else rnd.randint(1, 12)
        for k in range(n):
            rec = {c: None for c in EVENT_SCHEMA.fieldNames()}
            rec.update(merchant="m", uid=uid, log_time=k * 60_000 + rnd.randint(0, 5), hc=k + 1,
                       url=rnd.choice(PAGES), etype=rnd.choice(["pageview", "click", " Click", None]),
                       element=rnd.choice([None, "a", "button"]), start_hc=rnd.randint(1, 9),
                       ip_address="198.51.100.1", user_agent="test")
            rows.append(rec)
    rows.append(dict(rows[-1]))   # an exact repeat
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_curve_laws(spark, seed):
    events = spark.createDataFrame(random_events(seed), EVENT_SCHEMA)
    a = Analysis(events, "start_hc <= 3", "url = '/buy'", merchant="m")
    curves = a.curves.toPandas()
    if curves.empty:
        return
    for _, g in curves.groupby("feature"):
        g = g.sort_values("i")
        assert (g["tp"] + g["fn"]).nunique() == 1 and (g["fp"] + g["tn"]).nunique() == 1
        assert g["tp"].is_monotonic_decreasing and g["fp"].is_monotonic_decreasing
        assert list(g["i"]) == list(range(int(g["i"].min()), int(g["i"].max()) + 1))
        first = g.iloc[0]
        assert first["fn"] == 0 and first["tn"] == 0
    sig = {r.feature for r in a.significant.collect()}
    best = curves.groupby("feature")["significance"].max()
    assert sig == set(best[best >= 2.5].index)


def test_results_do_not_depend_on_partitioning(spark):
    rows = random_events(5)
    one = spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1)
    shuffled = list(rows)
    random.Random(9).shuffle(shuffled)
    many = spark.createDataFrame(shuffled, EVENT_SCHEMA).repartition(7)
    cols = ["rank", "feature", "i", "tp", "fp", "tn", "fn", "num_people_clicked", "ave_clicks", "q50", "pixel_url"]
    a = Analysis(one, "start_hc <= 3", "url = '/buy'", merchant="m").drivers.select(cols).collect()
    b = Analysis(many, "start_hc <= 3", "url = '/buy'", merchant="m").drivers.select(cols).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_flagship_plan_stays_in_the_jvm(spark):
    events = spark.createDataFrame(random_events(7), EVENT_SCHEMA)
    a = Analysis(events, "start_hc <= 3", "url = '/buy'", merchant="m")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        a.drivers.explain("formatted")
    plan = buf.getvalue()
    assert "Project" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
