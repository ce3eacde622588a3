"""Runs saved as one version and reopened, holdout checks and ranking by other objectives."""

import pytest
from helpers import sf_dir
from pyspark.sql import functions as F

from goalpath.operators import scoring
from goalpath.plans import jobs, run_jobs
from goalpath.plans.analysis import Analysis, SavedAnalysis
from goalpath.sources import reports

CELLS = ["rank", "feature", "i", "tp", "fp", "tn", "fn", "mcc"]


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_saved_run_answers_like_the_run_itself(spark, scale):
    data = sf_dir(scale)
    found = run_jobs.drivers_from_workspace(spark, data)
    assert rows(found, *CELLS) == rows(jobs.top_features(spark, data), *CELLS)
    assert rows(found.where("rank <= 20"), "rank", "feature", "matching_events", "matching_users") == rows(jobs.match_features(spark, data))
    saved = SavedAnalysis(reports.open_analysis(spark, jobs.workspace_root(spark), jobs.ANALYST))
    for name, table in run_jobs.drill_downs(saved).items():
        assert rows(table.drop("merchant")) == rows(getattr(jobs, name)(spark, data)), name


def tables(spark, value):
    return {name: spark.createDataFrame([(value,)], "x string") for name in reports.WORKSPACE_TABLES}


def test_a_crash_while_saving_leaves_the_last_run_whole(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        reports.open_analysis(spark, root, "ann")
    reports.save_analysis(tables(spark, "first"), root, "ann")
    reports.save_analysis(tables(spark, "other"), root, "bob")
    broken = tables(spark, "second")
    broken["events"] = broken["events"].withColumn("x", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception, match="lost"):
        reports.save_analysis(broken, root, "ann")
    assert {t.first()[0] for t in reports.open_analysis(spark, root, "ann").values()} == {"first"}
    reports.save_analysis(tables(spark, "third"), root, "ann")
    assert {t.first()[0] for t in reports.open_analysis(spark, root, "ann").values()} == {"third"}
    assert {t.first()[0] for t in reports.open_analysis(spark, root, "bob").values()} == {"other"}


def test_holdout_uses_early_visitors_to_find_and_late_ones_to_check(spark):
    data = sf_dir("sf0.01")
    found = run_jobs.driver_holdout_check(spark, data).collect()
    run = jobs.example_analysis(spark, data)
    seen = run.events.groupBy("uid").agg(F.min("log_time").alias("t"))
    early, late = (run.raw_events.join(seen.where(side), "uid", "left_semi") for side in (F.col("t") < run_jobs.HOLDOUT_FROM_MS, F.col("t") >= run_jobs.HOLDOUT_FROM_MS))
    expected = Analysis.from_spec(early, jobs.EXAMPLE_RUN).top
    assert sorted(((r.rank, r.feature, r.i, r.early_mcc) for r in found), key=str) == rows(expected, "rank", "feature", "i", "mcc")
    others = Analysis.from_spec(late, jobs.EXAMPLE_RUN)
    converters, rest = others.totals.select("converters_total", "others_total").first()
    counts = {(r.feature, r.uid): (r.n, r.converted) for r in others.features.collect()}
    assert found and {(r.tp + r.fn, r.fp + r.tn) for r in found} == {(converters, rest)}
    for r in found[:40]:
        hits = [converted for (feature, _), (n, converted) in counts.items() if feature == r.feature and n >= r.i]
        assert (r.tp, r.fp) == (sum(hits), len(hits) - sum(hits))
        assert r.holds == (r.significance >= 2.5 and (r.mcc > 0) == (r.early_mcc > 0) and r.mcc != 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lists_by_objective(spark, scale):
    data = sf_dir(scale)
    found = run_jobs.drivers_by_objective(spark, data)
    assert rows(found.where("objective = 'mcc'"), *CELLS) == rows(jobs.top_features(spark, data), *CELLS)
    best = {r.feature: r for r in jobs.best_thresholds(spark, data).collect()}
    lists = {}
    for r in sorted(found.collect(), key=lambda r: r.rank):
        own = abs(r.mcc) if r.objective == "mcc" else r[r.objective]
        assert r.i == best[r.feature][f"{r.objective}_i"] and r[r.objective] == best[r.feature][r.objective]
        lists.setdefault(r.objective, []).append((-own, r.feature))
    assert set(lists) <= set(scoring.OBJECTIVES) and all(entries == sorted(entries) for entries in lists.values())
