"""The transition graph maintained as events stream in, late events included.

Every distinct event has exactly one outgoing edge: to the next event of the
same visitor when that follows within the inactivity gap, else to the exit
node.  A late event ``x`` therefore changes only edges of events within one
gap of ``x``: its own edge and its predecessor's.  Per micro-batch:

1. keep the batch's distinct rows that are not already stored (exact repeats
   count once);
2. read the stored rows of the same visitors in the same or a neighbouring
   gap-wide time bucket as a new row, a superset of those within one gap
   (the store is partitioned by day, so only the touched days are scanned);
3. on that neighbourhood ``U``, the change to the graph is
   ``edges(U with the new rows) - edges(stored rows of U)``; rows whose next
   event does not change cancel out, and a row whose next event lies outside
   ``U`` is more than a gap away from it in both terms, so both give the exit;
4. the graph's next version is the previous version plus that change.

Work per batch follows the batch and its neighbourhood, not the history.
Versions and stored rows are written per batch id and read only from earlier
batches, so a replayed batch recomputes the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpath.operators.visits import EDGE, consecutive_edges, graph_nodes
from goalpath.schema import EVENT_COLUMNS, EVENT_SCHEMA, SESSION_GAP_MS
from goalpath.storage import join_path

VISITOR = ["merchant", "uid"]
DAY_MS = 86_400_000
EDGE_SCHEMA = "merchant string, url1 string, event1 string, url2 string, event2 string, num_pairs long"


def _read_versions(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def graph_version(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame | None:
    """Edge counts of the newest graph version (older than ``before`` when given)."""
    versions = _read_versions(spark, join_path(sink, "graph"))
    if versions is None:
        return None
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    last = versions.agg(F.max("batch_id")).collect()[0][0]
    if last is None:
        return None
    return versions.where(F.col("batch_id") == last).drop("batch_id")


def current_graph(spark: SparkSession, sink: str) -> DataFrame:
    """The graph as of the last completed batch, with ``num_source`` per node."""
    from goalpath.operators.visits import edge_table

    edges = graph_version(spark, sink)
    if edges is None:
        edges = spark.createDataFrame([], EDGE_SCHEMA)
    return edge_table(edges, "num_pairs")


def _buckets(t: Column, gap_ms: int) -> Column:
    return F.floor(t / gap_ms)


def graph_changes(new_raw: DataFrame, stored: DataFrame, gap_ms: int = SESSION_GAP_MS) -> tuple[DataFrame, DataFrame]:
    """(truly new rows, edge-count changes) for a batch against the stored rows."""
    batch = new_raw.where(F.col("uid").isNotNull()).select(*EVENT_COLUMNS).distinct()
    probe = batch.select(
        *VISITOR, F.explode(F.array(*[_buckets(F.col("log_time"), gap_ms) + d for d in (-1, 0, 1)])).alias("_b")
    ).distinct()
    # stored rows in the same or a neighbouring gap-wide bucket: a superset of
    # the rows within one gap of a new row, found with an equi-join only
    near = stored.withColumn("_b", _buckets(F.col("log_time"), gap_ms)).join(
        probe, [*VISITOR, "_b"], "left_semi"
    ).select(*EVENT_COLUMNS).distinct()
    fresh = batch.subtract(near)
    added = consecutive_edges(graph_nodes(near.unionByName(fresh)), gap_ms).withColumn("_w", F.lit(1))
    removed = consecutive_edges(graph_nodes(near), gap_ms).withColumn("_w", F.lit(-1))
    change = added.drop("uid").unionByName(removed.drop("uid")).groupBy(*EDGE).agg(F.sum("_w").cast("long").alias("num_pairs")).where(
        F.col("num_pairs") != 0
    )
    return fresh, change


def transition_graph_stream(events: DataFrame, sink: str, checkpoint: str, gap_ms: int = SESSION_GAP_MS):
    """Start the query that keeps the transition graph under ``sink`` current."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store_path = join_path(sink, "events")
        stored = _read_versions(spark, store_path)
        if stored is None:
            stored = spark.createDataFrame([], EVENT_SCHEMA).withColumns(
                {"batch_id": F.lit(0).cast("int"), "day": F.lit(0).cast("long")})
        days = [r["d"] for r in batch.select(F.floor(F.col("log_time") / DAY_MS).alias("d")).distinct().collect()]
        touched = sorted({d + k for d in days if d is not None for k in (-1, 0, 1)})
        stored = stored.where((F.col("batch_id") < batch_id) & F.col("day").isin(touched)).select(*EVENT_COLUMNS)
        fresh, change = graph_changes(batch, stored, gap_ms)
        fresh.withColumn("day", F.floor(F.col("log_time") / DAY_MS)).write.mode("overwrite").partitionBy("day") \
            .parquet(join_path(store_path, f"batch_id={batch_id}"))
        previous = graph_version(spark, sink, before=batch_id)
        if previous is None:
            previous = spark.createDataFrame([], EDGE_SCHEMA)
        merged = previous.unionByName(change).groupBy(*EDGE).agg(F.sum("num_pairs").cast("long").alias("num_pairs"))
        merged.where(F.col("num_pairs") != 0).write.mode("overwrite").parquet(
            join_path(sink, "graph", f"batch_id={batch_id}"))

    return (
        events.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
