"""Ordered scans that stay distributed, even for a visitor with a huge history.

A window partitioned by visitor sends all of one visitor's rows to one task;
a monitoring client can hold a large share of all rows.  Instead, rows are
globally sorted (range partitioning spreads one visitor over many
partitions), the sorted rows are materialised so every later pass sees the
same rows and ids, and running values are computed per sorted partition with
windows over ``_pid`` (bounded by the rows-per-partition setting).  What must cross a
partition boundary (a count, the last or first row) is carried through a
per-partition summary whose size is the number of partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalpath.storage import cut_lineage

PID = "_pid"
MID = "_mid"

# Rows per sorted partition: bounds the size of every partition-local window.
ROWS_PER_PARTITION_CONF = "goalpath.sequence.rowsPerPartition"
DEFAULT_ROWS_PER_PARTITION = 250_000


def bounded_parts(df: DataFrame) -> int:
    """How many partitions ``df`` needs to hold at most about ``goalpath.sequence.rowsPerPartition`` rows in each."""
    per_part = int(df.sparkSession.conf.get(ROWS_PER_PARTITION_CONF, str(DEFAULT_ROWS_PER_PARTITION)))
    return max(1, math.ceil(df.count() / per_part))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` over at least as many tasks as :func:`bounded_parts` tells, rows with equal ``keys`` in the same one.

    Repeats of these keys can then be removed in place: no task first looks for
    them in a large part of a file, which it would have to hold whole.
    """
    return df.repartition(max(bounded_parts(df), df.sparkSession.sparkContext.defaultParallelism), *keys)


def one_task_each(rows: DataFrame) -> DataFrame:
    """Rows of :func:`sorted_with_ids`, each sorted partition in a task of its own.

    A shuffle by hash would let several meet, and one task would hold them all.
    """
    last = rows.agg(F.max(PID)).first()[0] or 0
    return rows.repartitionById(last + 1, PID)


def sorted_with_ids(df: DataFrame, order: list[Column]) -> DataFrame:
    """Globally sort and tag rows with their sorted partition and row id; materialised.

    The number of range partitions follows the row count, so each sorted
    partition holds at most about ``goalpath.sequence.rowsPerPartition`` rows
    whatever the shuffle settings; one key with many rows spans several
    partitions because the sort key also orders rows within the key.
    """
    tagged = df.repartitionByRange(bounded_parts(df), *order).sortWithinPartitions(*order).withColumns({
        PID: F.spark_partition_id(),
        MID: F.monotonically_increasing_id(),
    })
    return cut_lineage(tagged, "sorted")


def _local_index() -> Column:
    """0-based index of a row within its sorted partition."""
    return F.col(MID) - F.shiftleft(F.col(PID).cast("long"), 33)


def _pid_order() -> Window:
    # One row per partition: the window's size is the number of partitions.
    return Window.orderBy(PID)


def exclusive_offsets(per_partition: DataFrame, value: str, name: str) -> DataFrame:
    """Sum of ``value`` over all earlier partitions, per partition."""
    w = _pid_order().rowsBetween(Window.unboundedPreceding, -1)
    return per_partition.select(PID, F.coalesce(F.sum(value).over(w), F.lit(0)).cast("long").alias(name))


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Attach the 1-based position of every row in the given total order."""
    s = sorted_with_ids(df, order)
    sizes = s.groupBy(PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = exclusive_offsets(sizes, "_n", "_off")
    return s.join(F.broadcast(offsets), PID).withColumn(
        name, F.col("_off") + _local_index() + 1
    ).drop("_off", PID, MID)


def rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    """Number the rows of each key group 1..n in the given order, without a per-key window.

    The group's first global position comes from a map-side-combined
    aggregate; the join back is split by adaptive skew handling when a group
    is hot.
    """
    ordered = global_positions(df, [*[F.col(k) for k in keys], *order], "_gpos")
    first = ordered.groupBy(*keys).agg(F.min("_gpos").alias("_first"))
    return ordered.join(first, keys).withColumn(name, F.col("_gpos") - F.col("_first") + 1).drop("_gpos", "_first")


def assign_visits(df: DataFrame, visitor: list[str], gap_ms: int, tiebreak: list[Column],
                  hc_col: str = "hc") -> DataFrame:
    """Split each visitor's rows into visits at inactivity gaps longer than ``gap_ms``.

    Adds ``visit_no`` (1.. per visitor in time order) and ``visit_start``,
    ``visit_start_hc``, ``landing_url`` from each visit's first row.  Visit
    starts, their running count and the first row's fields are carried
    forward in partition-local windows over the sorted rows; what crosses a
    partition boundary (the previous row, the open visit, the current
    visitor's first visit) comes from per-partition summaries.  No join on a
    visitor or visit key is needed, so a hot visitor or visit is no problem.
    """
    order = [*[F.col(k) for k in visitor], F.col("log_time"), *tiebreak]
    s = one_task_each(sorted_with_ids(df, order))
    who = F.struct(*[F.col(k) for k in visitor])
    w = Window.partitionBy(PID).orderBy(MID)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = _pid_order().rowsBetween(Window.unboundedPreceding, -1)

    # previous row across a partition boundary: the last row of the previous partition
    last_rows = s.groupBy(PID).agg(
        F.max_by(F.struct(who.alias("v"), F.col("log_time").alias("t")), F.col(MID)).alias("_last")
    )
    carry = last_rows.select(PID, F.lag("_last").over(_pid_order()).alias("_carry"))
    first_in_part = F.row_number().over(w) == 1
    prev_v = F.when(first_in_part, F.col("_carry.v")).otherwise(F.lag(who).over(w))
    prev_t = F.when(first_in_part, F.col("_carry.t")).otherwise(F.lag("log_time").over(w))
    marked = s.join(F.broadcast(carry), PID, "left").withColumns({
        "_new_visitor": (prev_v.isNull() | (prev_v != who)).cast("int"),
        "_start": (prev_v.isNull() | (prev_v != who) | ((F.col("log_time") - prev_t) > gap_ms)).cast("int"),
    }).drop("_carry")
    marked = marked.withColumn("_local_starts", F.sum("_start").over(running))

    # global visit index: starts in earlier partitions plus the running count here
    starts_per_part = marked.groupBy(PID).agg(F.sum("_start").alias("_ns"))
    gid = marked.join(F.broadcast(exclusive_offsets(starts_per_part, "_ns", "_soff")), PID).withColumn(
        "_visit_gid", F.col("_soff") + F.col("_local_starts")
    ).drop("_soff", "_local_starts")

    info = F.struct(
        F.col("log_time").alias("visit_start"),
        F.col(hc_col).alias("visit_start_hc"),
        F.col("url").alias("landing_url"),
    )
    # open visit and current visitor's first visit, carried from earlier partitions
    summary = gid.groupBy(PID).agg(
        F.max(F.when(F.col("_start") == 1, F.struct(F.col(MID).alias("m"), info.alias("i")))).alias("_open"),
        F.max(F.when(F.col("_new_visitor") == 1, F.col("_visit_gid"))).alias("_vfirst"),
    )
    carries = summary.select(
        PID,
        F.last(F.col("_open.i"), ignorenulls=True).over(before).alias("_carry_info"),
        F.last("_vfirst", ignorenulls=True).over(before).alias("_carry_first"),
    )
    out = gid.join(F.broadcast(carries), PID, "left")
    visit = F.coalesce(F.last(F.when(F.col("_start") == 1, info), ignorenulls=True).over(running), F.col("_carry_info"))
    first_gid = F.coalesce(
        F.last(F.when(F.col("_new_visitor") == 1, F.col("_visit_gid")), ignorenulls=True).over(running),
        F.col("_carry_first"),
    )
    out = out.withColumns({"_visit": visit, "_first_gid": first_gid})
    drop_cols = [c for c in ("landing_url",) if c in df.columns]
    return out.drop(*drop_cols).withColumns({
        "visit_no": (F.col("_visit_gid") - F.col("_first_gid") + 1).cast("int"),
        "visit_start": F.col("_visit.visit_start"),
        "visit_start_hc": F.col("_visit.visit_start_hc"),
        "landing_url": F.col("_visit.landing_url"),
    }).drop("_visit", "_first_gid", "_carry_info", "_carry_first", "_start", "_new_visitor")


def next_in_order(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``next_<col>`` from the following row in the sorted order (NULL after the last row).

    ``rows`` must carry ``_pid`` and ``_mid`` from :func:`sorted_with_ids`.
    """
    w = Window.partitionBy(PID).orderBy(MID)
    payload = F.struct(*[F.col(c) for c in cols])
    first_rows = rows.groupBy(PID).agg(F.min_by(payload, F.col(MID)).alias("_first"))
    carry = first_rows.select(PID, F.lead("_first").over(_pid_order()).alias("_next_first"))
    is_last = F.lead(F.lit(1)).over(w).isNull()
    nxt = F.when(is_last, F.col("_next_first")).otherwise(F.lead(payload).over(w))
    out = rows.join(F.broadcast(carry), PID, "left").withColumn("_next", nxt)
    return out.withColumns({f"next_{c}": F.col("_next")[c] for c in cols}).drop("_next", "_next_first")


def running_sum_within(df: DataFrame, keys: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """Sum of ``value`` over the earlier rows of each key group (the row itself excluded).

    A running sum over the global order, minus the running sum at the group's
    first row; both come from partition-local windows and per-partition
    offsets, so no window is partitioned by the (possibly hot) key.
    """
    s = sorted_with_ids(df, [*[F.col(k) for k in keys], *order])
    w = Window.partitionBy(PID).orderBy(MID).rowsBetween(Window.unboundedPreceding, -1)
    local = s.withColumn("_before", F.coalesce(F.sum(value).over(w), F.lit(0)))
    totals = s.groupBy(PID).agg(F.sum(value).alias("_tot"))
    offsets = exclusive_offsets(totals, "_tot", "_off")
    glob = local.join(F.broadcast(offsets), PID).withColumn("_g", F.col("_off") + F.col("_before"))
    # row ids grow along the global order, so the smallest id is the group's first row
    first = glob.groupBy(*keys).agg(F.min_by("_g", F.col(MID)).alias("_g0"))
    return glob.join(first, keys).withColumn(name, F.col("_g") - F.col("_g0")).drop(
        "_before", "_off", "_g", "_g0", PID, MID
    )
