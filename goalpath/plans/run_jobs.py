"""Ready-made jobs around analysis runs: saved runs, holdout checks, other objectives, reach and live visits.

Like the jobs in :mod:`goalpath.plans.jobs`, each takes ``(spark, data_dir)``
and runs the standard example.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpath.operators import cohort as C
from goalpath.operators import drilldown as D
from goalpath.operators import scoring as S
from goalpath.operators.reach import daily_reach, reach_in_ranges
from goalpath.plans import jobs
from goalpath.plans.analysis import Analysis, RunSpec, SavedAnalysis
from goalpath.sources import reports as REP
from goalpath.storage import cut_lineage, join_path, new_run_dir, workspace_root
from goalpath.streaming.ingest import table_stream
from goalpath.streaming.visits import current_visits, live_visits_stream

#: Visitors first seen from 2026-10-16 (UTC) on are the later ones of a holdout check.
HOLDOUT_FROM_MS = 1_792_108_800_000
#: 2026-11-01 (UTC), where the second load of a refreshed run begins.
SECOND_LOAD_MS = 1_793_491_200_000


def drill_downs(run: Analysis) -> dict[str, DataFrame]:
    """Every drill-down of a run, with the parameters of the example's own drill-down jobs."""
    return {
        "event_breakdown": D.event_breakdown(run.drill_events, jobs.CLICKS),
        "user_breakdown": D.user_breakdown(run.drill_events, jobs.CLICKS),
        "user_timeline": D.user_timeline(run.segment_events, jobs.INSPECTED_VISITOR),
        "quadrant_users_hit": D.quadrant_users_hit(run.counts, run.cohort, jobs.BUTTON, 2),
        "quadrant_users_miss": D.quadrant_users_miss(run.counts, run.cohort, jobs.BUTTON, 2),
    }


def drivers_from_workspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the example run, then answer from its saved tables: drivers and what each matches.

    The drill-downs of the reopened run are written beside each other in a new folder.
    """
    root = workspace_root(spark)
    REP.save_analysis(jobs.workspace_tables(jobs.example_analysis(spark, data_dir)), root, jobs.ANALYST)
    run = SavedAnalysis(REP.open_analysis(spark, root, jobs.ANALYST))
    folder = new_run_dir(spark, "drill-downs")
    for name, table in drill_downs(run).items():
        table.write.parquet(join_path(folder, name))
    drivers = run.top.select("merchant", "rank", "feature", "i", "tp", "fp", "tn", "fn", "mcc")
    return jobs.matches_of_drivers(run, drivers).drop("merchant")


def drivers_by_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest significant features by each objective, with the metrics of their best threshold."""
    run = jobs.example_analysis(spark, data_dir)
    return S.top_by_objective(run.runs, run.run_summary, run.min_significance, run.k).drop("merchant")


def driver_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers found among visitors first seen before the holdout date, scored on those seen later."""
    run = jobs.example_analysis(spark, data_dir)
    first = run.events.groupBy("merchant", "uid").agg(F.min("log_time").alias("first_seen"))
    return run.holdout(first.where(F.col("first_seen") < HOLDOUT_FROM_MS)).drop("merchant")


def refreshed_tables(saved: dict[str, DataFrame], events: DataFrame, load: DataFrame, spec: RunSpec) -> dict[str, DataFrame]:
    """A saved run's tables after the rows ``load`` have joined ``events``.

    Only visitors in the load are computed again, from all their rows: a new
    row can bring them into the segment, make them converters or move their
    first goal event.  Everyone else's saved rows are kept as they are.
    """
    touched = cut_lineage(C.scoped_events(load, spec.merchant).select("merchant", "uid").distinct(), "touched-visitors")
    theirs = jobs.workspace_tables(Analysis.from_spec(events.join(touched, ["merchant", "uid"], "left_semi"), spec))
    return {name: table.join(touched, ["merchant", "uid"], "left_anti").unionByName(theirs[name]) for name, table in saved.items()}


def refresh_saved_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the run over the rows of before 2026-10-16, load the later ones in two parts, return the count table."""
    root, events = workspace_root(spark), jobs.visit_events(spark, data_dir)
    first = events.where(F.col("log_time") < HOLDOUT_FROM_MS)
    REP.save_analysis(jobs.workspace_tables(Analysis.from_spec(first, jobs.EXAMPLE_RUN)), root, jobs.ANALYST)
    start = HOLDOUT_FROM_MS
    for end in (SECOND_LOAD_MS, None):
        load = events.where(F.col("log_time") >= start)
        known = events
        if end is not None:
            load, known = (df.where(F.col("log_time") < end) for df in (load, events))
            start = end
        saved = REP.open_analysis(spark, root, jobs.ANALYST)
        REP.save_analysis(refreshed_tables(saved, known, load, jobs.EXAMPLE_RUN), root, jobs.ANALYST)
    return REP.open_analysis(spark, root, jobs.ANALYST)["counts"].drop("merchant")


#: The months and other ranges that reach is reported for, first and last day.
REACH_RANGES = [
    ("2026-09-01", "2026-09-30"), ("2026-10-01", "2026-10-31"), ("2026-11-01", "2026-11-30"),
    ("2026-09-15", "2026-10-14"), ("2026-09-01", "2026-11-30"),
]


def reach_by_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily visitor sketches of every feature, then answer all date ranges from them."""
    daily = cut_lineage(daily_reach(jobs.visit_events(spark, data_dir)), "daily-reach")
    ranges = spark.createDataFrame(REACH_RANGES, "from_day string, to_day string").select(*[F.col(c).cast("date").alias(c) for c in ("from_day", "to_day")])
    return reach_in_ranges(daily, ranges, "name_attr=add_to_cart").withColumnRenamed("users_with", "users_with_cart")


def live_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits maintained by a stream over the event table."""
    run = new_run_dir(spark, "live-visits")
    events = table_stream(spark, data_dir, "visit_events", jobs.visit_events(spark, data_dir).schema)
    jobs.run_to_end(live_visits_stream(events, join_path(run, "visits"), join_path(run, "checkpoint")))
    return current_visits(spark, join_path(run, "visits")).select(
        "merchant", "uid", "visit_start", "visit_end", "landing_url", "events", "converted", "closed"
    )
