"""A live cohort summary: segment and goal counts kept up to date as events arrive.

Per visitor the state is two flags, "has a segment row" and "has a goal row".
They only ever switch on, so each micro-batch emits a change only when a
visitor is new, gains the segment, or becomes a converter; the summary is the
previous summary plus the batch's changes.  Work per trigger follows the
batch, not the number of visitors seen so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from goalpath.operators.cohort import predicate

DELTA_SCHEMA = "merchant string, d_total long, d_considered long, d_success long"
FLAG_STATE = "seg int, goal int"
SUMMARY_COLUMNS = ["merchant", "total_users", "users_considered", "success_users"]


def _flag_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seg = goal = 0
    for pdf in batches:
        if len(pdf):
            seg = max(seg, int(pdf["seg"].max()))
            goal = max(goal, int(pdf["goal"].max()))
    old_seg, old_goal = state.get if state.exists else (0, 0)
    new_seg, new_goal = max(seg, old_seg), max(goal, old_goal)
    change = {
        "merchant": [key[0]],
        "d_total": [0 if state.exists else 1],
        "d_considered": [int(new_seg == 1 and old_seg == 0)],
        "d_success": [int(new_seg == 1 and new_goal == 1 and not (old_seg == 1 and old_goal == 1))],
    }
    state.update((new_seg, new_goal))
    if change["d_total"][0] or change["d_considered"][0] or change["d_success"][0]:
        yield pd.DataFrame(change)


def latest_summary(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame | None:
    """The summary rows of the newest version (older than ``before`` when given)."""
    try:
        versions = spark.read.parquet(sink)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    last = versions.agg(F.max("batch_id")).collect()[0][0]
    if last is None:
        return None
    return versions.where(F.col("batch_id") == last).select(*SUMMARY_COLUMNS)


def cohort_summary_stream(events: DataFrame, merchant: str, segment: str, goal: str, sink: str, checkpoint: str):
    """Start a query that keeps one merchant's dry-run counts current under ``sink``."""
    flags = events.where((F.col("merchant") == F.lit(merchant)) & F.col("uid").isNotNull()).select(
        "merchant", "uid",
        predicate(segment).cast("int").alias("seg"),
        predicate(goal).cast("int").alias("goal"),
    )
    changes = flags.groupBy("merchant", "uid").applyInPandasWithState(
        _flag_changes, DELTA_SCHEMA, FLAG_STATE, "append", GroupStateTimeout.NoTimeout,
    )

    def add_changes(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = batch.groupBy("merchant").agg(
            F.sum("d_total").alias("dt"), F.sum("d_considered").alias("dc"), F.sum("d_success").alias("ds")
        )
        previous = latest_summary(spark, sink, before=batch_id)
        if previous is None:
            previous = spark.createDataFrame([], "merchant string, total_users long, users_considered long, "
                                                 "success_users long")
        merged = previous.join(delta, "merchant", "full_outer").select(
            "merchant",
            (F.coalesce("total_users", F.lit(0)) + F.coalesce("dt", F.lit(0))).cast("long").alias("total_users"),
            (F.coalesce("users_considered", F.lit(0)) + F.coalesce("dc", F.lit(0))).cast("long")
            .alias("users_considered"),
            (F.coalesce("success_users", F.lit(0)) + F.coalesce("ds", F.lit(0))).cast("long").alias("success_users"),
        )
        merged.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    return (
        changes.writeStream.foreachBatch(add_changes)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
