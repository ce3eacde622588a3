"""Visits kept up to date while events stream in, late events included.

A micro-batch is first reduced to its own visits.  These are merged with the
stored visits of the same visitor that they touch: a visit is an interval, and
intervals less than a gap apart are one visit, whatever order they came in.

Only open visits are the working state: a small table rewritten with every
batch.  A visit closes when its last event lies more than a gap before the
latest event time seen; it then moves to a log of closed visits and leaves the
working state.  Only a batch with late events reads that log, and only its days
from the earliest late event on; a closed visit that changes is taken back in
the log and written anew.  All tables are written per batch and read from
earlier batches only, so a replayed batch gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goalpath.operators.visits import sessionize
from goalpath.schema import SESSION_GAP_MS
from goalpath.storage import cut_lineage, join_path
from goalpath.streaming.graph import DAY_MS, _read_versions

VISITOR = ["merchant", "uid"]
VISIT = "merchant string, uid string, visit_start long, visit_end long, hc int, landing_url string, events long, converted boolean"
VISIT_COLUMNS = [field.split()[0] for field in VISIT.split(", ")]


def batch_visits(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """The visits that a set of event rows makes on its own; ``hc`` is that of the first row."""
    rows = events.select(*VISITOR, "log_time", "hc", "url", F.coalesce(F.col("is_conversion") == 1, F.lit(False)).alias("_order"))
    return sessionize(rows, gap_ms).groupBy(*VISITOR, "visit_start").agg(
        F.max("log_time").alias("visit_end"), F.first("visit_start_hc").alias("hc"), F.first("landing_url").alias("landing_url"),
        F.count(F.lit(1)).alias("events"), F.bool_or("_order").alias("converted"),
    ).select(VISIT_COLUMNS)


def merge_visits(visits: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Join visits of one visitor that lie no more than a gap apart.

    The windows hold a visitor's visits in a batch and near it, not their events.
    """
    order = Window.partitionBy(*VISITOR).orderBy("visit_start", "visit_end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.col("visit_start") > F.max("visit_end").over(before) + gap_ms, F.lit(True)).cast("int")
    numbered = visits.withColumn("_starts", starts).withColumn("_visit", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.struct("visit_start", F.col("hc").isNull(), "hc", F.col("landing_url").isNull(), "landing_url")
    return numbered.groupBy(*VISITOR, "_visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.min_by(F.struct("hc", "landing_url"), first).alias("_first"),
        F.sum("events").alias("events"), F.bool_or("converted").alias("converted"),
    ).select(*VISITOR, "visit_start", "visit_end", "_first.hc", "_first.landing_url", "events", "converted")


def _version(spark: SparkSession, sink: str, name: str, schema: str, before: int | None) -> DataFrame:
    """The table ``name`` as of the last batch (before ``before``), empty if there is none."""
    versions = _read_versions(spark, join_path(sink, name))
    if versions is not None and before is not None:
        versions = versions.where(F.col("batch_id") < before)
    last = None if versions is None else versions.agg(F.max("batch_id")).first()[0]
    return spark.createDataFrame([], schema) if last is None else versions.where(F.col("batch_id") == last).drop("batch_id")


def _closed(spark: SparkSession, sink: str, before: int | None, from_day: int | None = None) -> DataFrame:
    """Closed visits that weren't taken back, from those that end on ``from_day`` on."""
    log = _read_versions(spark, join_path(sink, "closed"))
    if log is None:
        return spark.createDataFrame([], VISIT)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    if from_day is not None:
        log = log.where(F.col("end_day") >= from_day)
    return log.groupBy(VISIT_COLUMNS).agg(F.sum("sign").alias("sign")).where("sign > 0").select(VISIT_COLUMNS)


def current_visits(spark: SparkSession, sink: str) -> DataFrame:
    """All visits as of the last completed batch, open and closed."""
    closed = _closed(spark, sink, None).withColumn("closed", F.lit(True))
    return _version(spark, sink, "open", VISIT, None).withColumn("closed", F.lit(False)).unionByName(closed).drop("hc")


def _touching(near: DataFrame, visits: DataFrame, gap_ms: int) -> DataFrame:
    """Rows of ``near`` no more than a gap away from one of ``visits``."""
    spans = visits.select(*VISITOR, F.col("visit_start").alias("_start"), F.col("visit_end").alias("_end"))
    apart: Column = (F.col("visit_start") <= F.col("_end") + gap_ms) & (F.col("visit_end") >= F.col("_start") - gap_ms)
    return near.join(spans, VISITOR).where(apart).select(near.columns).distinct()


def live_visits_stream(events: DataFrame, sink: str, checkpoint: str, gap_ms: int = SESSION_GAP_MS) -> StreamingQuery:
    """Start the query that keeps the visits under ``sink`` current.

    ``events`` may come in any order and batching.  Rows without ``uid`` belong
    to no visit, but their time counts for closing visits.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = cut_lineage(batch_visits(batch, gap_ms), "batch-visits")
        last = _version(spark, sink, "clock", "now long", batch_id).agg(F.max("now")).first()[0]
        now = batch.agg(F.max("log_time")).first()[0]
        now = max((t for t in (last, now) if t is not None), default=0)
        open_visits = _version(spark, sink, "open", VISIT, batch_id)
        reopened = None
        late = None if last is None else new.where(F.col("visit_start") < last).agg(F.min("visit_start")).first()[0]
        if late is not None:
            reopened = cut_lineage(_touching(_closed(spark, sink, batch_id, (late - gap_ms) // DAY_MS), new, gap_ms), "reopened-visits")
        touched = new.unionByName(open_visits)
        merged = cut_lineage(merge_visits(touched if reopened is None else touched.unionByName(reopened), gap_ms), "merged-visits")
        done = F.col("visit_end") < now - gap_ms
        log = merged.where(done).withColumn("sign", F.lit(1))
        if reopened is not None:
            log = log.unionByName(reopened.withColumn("sign", F.lit(-1)))
        part = f"batch_id={batch_id}"
        log.withColumn("end_day", F.floor(F.col("visit_end") / DAY_MS)).repartition("end_day").write.mode("overwrite").partitionBy("end_day") \
            .parquet(join_path(sink, "closed", part))
        merged.where(~done).write.mode("overwrite").parquet(join_path(sink, "open", part))
        spark.range(1).select(F.lit(now).cast("long").alias("now")).write.mode("overwrite").parquet(join_path(sink, "clock", part))

    return (
        events.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
