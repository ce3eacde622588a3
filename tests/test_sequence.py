"""Distributed ordered scans agree with a brute-force pandas model.

The rows include a hot visitor holding most rows, ties in time, and NULL
visitor ids; sorted partitions are kept small so that one visitor spans
several of them.
"""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from goalpath.operators import cohort, features
from goalpath.operators import visits as V
from goalpath.operators.reach import daily_reach
from goalpath.operators.sequence import PID, assign_visits, global_positions, sorted_with_ids
from goalpath.schema import EVENT_SCHEMA
from goalpath.sources.visit_files import load_visit_files

GAP = 30 * 60 * 1000


@pytest.fixture(scope="module")
def events(spark):
    rnd = random.Random(7)
    rows = []
    for uid, n in (("hot", 600), ("a", 40), ("b", 15), (None, 5)):
        t = 1_000_000
        for k in range(n):
            t += rnd.choice([0, 1000, 60_000, GAP, GAP + 1, 5 * GAP])
            rec = {c: None for c in EVENT_SCHEMA.fieldNames()}
            rec.update(merchant="m", uid=uid, log_time=t, hc=k + 1, url=f"/p{rnd.randint(0, 3)}",
                       etype="pageview", ip_address="198.51.100.7", user_agent="test")
            rows.append(rec)
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, EVENT_SCHEMA).repartition(5)


@pytest.fixture()
def many_partitions(spark):
    """Small sorted partitions, so one visitor spans many of them."""
    spark.conf.set("goalpath.sequence.rowsPerPartition", "37")
    yield
    spark.conf.unset("goalpath.sequence.rowsPerPartition")


def test_global_positions(spark, events, many_partitions):
    out = global_positions(events.select("uid", "log_time", "hc"), [F.col("log_time"), F.col("hc")], "pos").toPandas()
    out = out.sort_values(["log_time", "hc"]).reset_index(drop=True)
    assert list(out["pos"]) == list(range(1, len(out) + 1))


def test_hit_counter(spark, events, many_partitions):
    out = V.assign_hit_counter(events).toPandas()
    assert out["uid"].notna().all()
    for uid, g in out.groupby("uid"):
        g = g.sort_values("derived_hc")
        assert list(g["derived_hc"]) == list(range(1, len(g) + 1))
        assert g["log_time"].is_monotonic_increasing


def brute_sessions(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for uid, g in pdf[pdf["uid"].notna()].groupby("uid"):
        g = g.sort_values(["log_time", "hc", "url"]).reset_index(drop=True)
        start = (g["log_time"].diff() > GAP) | (g.index == 0)
        g["visit_no"] = start.cumsum()
        firsts = g[start].set_index("visit_no")
        g["visit_start"] = g["visit_no"].map(firsts["log_time"])
        g["visit_start_hc"] = g["visit_no"].map(firsts["hc"])
        g["landing_url"] = g["visit_no"].map(firsts["url"])
        out.append(g)
    return pd.concat(out)


def test_sessionize(spark, events, many_partitions):
    got = V.sessionize(events).select("uid", "log_time", "hc", "visit_no", "visit_start", "visit_start_hc",
                                       "landing_url").toPandas()
    want = brute_sessions(events.toPandas())
    cols = ["uid", "log_time", "hc", "visit_no", "visit_start", "visit_start_hc", "landing_url"]
    a = got[cols].sort_values(cols).reset_index(drop=True).astype(str)
    b = want[cols].sort_values(cols).reset_index(drop=True).astype(str)
    pd.testing.assert_frame_equal(a, b)


def test_transition_graph_laws(spark, events, many_partitions):
    edges = V.transition_graph(events).toPandas()
    n_events = events.where("uid is not null").distinct().count()
    assert edges["num_pairs"].sum() == n_events
    node = edges.groupby(["merchant", "url1", "event1"])["num_pairs"].sum()
    src = edges.groupby(["merchant", "url1", "event1"])["num_source"].max()
    assert (node == src).all()
    visits = V.sessionize(events.distinct()).select("uid", "visit_no").distinct().count()
    assert edges[edges["event2"] == '"EXIT"']["num_pairs"].sum() == visits


def test_hot_visitor_spans_partitions(spark, events, many_partitions):
    from goalpath.operators.sequence import PID, sorted_with_ids

    s = sorted_with_ids(events.where("uid = 'hot'").select("uid", "log_time"), [F.col("uid"), F.col("log_time")])
    assert s.select(PID).distinct().count() >= 10


def test_sorted_partitions_stay_small_by_default(spark):
    rows = sorted_with_ids(spark.range(600_000), [F.col("id")])
    assert max(r["count"] for r in rows.groupBy("_pid").count().collect()) < 400_000


def test_sorted_partitions_meet_in_no_task(events, many_partitions):
    out = assign_visits(events.where("uid IS NOT NULL"), ["merchant", "uid"], GAP, [F.col("hc")])
    met = out.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct(PID).alias("n")).collect()
    assert len(met) > 8 and all(r.n == 1 for r in met)


def test_repeated_lines_are_removed_in_small_tasks(spark, many_partitions):
    lines = spark.range(1000).selectExpr("'incoming/m/visits_' || id % 3 || '.tsv' AS file_name", "id AS line_no", "repeat('\\\\N\t', 21) || '\\\\N' AS line")
    merchants = spark.createDataFrame([("m", 22)], "merchant string, file_layout int")
    loaded = load_visit_files(lines, merchants)
    tasks = [r["count"] for r in loaded.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 1000 and max(tasks) < 150


def test_daily_reach_spreads_events_before_it_counts(events, many_partitions, capsys):
    daily_reach(events).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_features_are_counted_in_tasks_of_bounded_size(events, many_partitions, capsys):
    labelled = cohort.cohort(cohort.visitor_labels(events, "true", "false"))
    kept = cohort.kept_events(events, labelled)
    kept.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    features.feature_table(features.user_event_counts(events.withColumn("converted", F.lit(False)))).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert kept.count() == events.where("uid IS NOT NULL").count()
