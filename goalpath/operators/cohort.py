"""Cohorts: segment visitors, their first goal event and the analysed history.

A visitor is ``(merchant, uid)``.  Segment and goal are SQL predicates over
the raw event columns; a NULL result counts as false.  Everything is keyed by
merchant so that one plan can serve one merchant or all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpath.operators.sequence import spread
from goalpath.schema import EVENT_COLUMNS

VISITOR = ["merchant", "uid"]
# Per-row flags of the segment and goal predicates, evaluated on raw values.
SEGMENT_FLAG = "_in_segment_row"
GOAL_FLAG = "_goal_row"
# Copies of each label in the join with events.
COPIES = 8


def predicate(sql_or_column: str | Column) -> Column:
    """A predicate as a Column, where NULL counts as false."""
    col = F.expr(sql_or_column) if isinstance(sql_or_column, str) else sql_or_column
    return F.coalesce(col.cast("boolean"), F.lit(False))


def scoped_events(events: DataFrame, merchant: str | None) -> DataFrame:
    """Rows of one merchant (all merchants when ``merchant`` is None) with a visitor id.

    A NULL uid (cookies blocked) can never be joined to itself, so it is
    dropped first; the filters reach the Parquet scan.
    """
    out = events.where(F.col("uid").isNotNull())
    if merchant is not None:
        out = out.where(F.col("merchant") == F.lit(merchant))
    return out


def visitor_labels(events: DataFrame, segment: str | Column, goal: str | Column) -> DataFrame:
    """One row per visitor: whether they are in the segment and reached the goal.

    A single aggregation, combined map-side, so a visitor with a huge history
    costs no more than a small one.
    """
    seg = predicate(segment)
    hit = predicate(goal)
    return events.groupBy(*VISITOR).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(seg).alias("matching_events"),
        F.count_if(hit).alias("goal_events"),
        F.min(F.when(hit, F.col("log_time"))).alias("conv_time"),
    ).withColumns({
        "in_segment": F.col("matching_events") > 0,
        "converted": (F.col("matching_events") > 0) & (F.col("goal_events") > 0),
    })


def segment_users(labels: DataFrame) -> DataFrame:
    """Visitors with at least one segment event, and how many such events."""
    return labels.where("in_segment").select(*VISITOR, "matching_events")


def cohort(labels: DataFrame) -> DataFrame:
    """Segment visitors with their class and first goal time (NULL if none)."""
    return labels.where("in_segment").select(
        *VISITOR, "converted",
        F.when(F.col("converted"), F.col("conv_time")).alias("conv_time"),
        "goal_events", "events",
    )


def first_conversions(cohort_df: DataFrame) -> DataFrame:
    """Converters and the time of their first goal event, before or after the segment event."""
    return cohort_df.where("converted").select(*VISITOR, "conv_time", "goal_events")


def non_converters(cohort_df: DataFrame) -> DataFrame:
    """Segment visitors who never reached the goal, with their row count."""
    return cohort_df.where(~F.col("converted")).select(*VISITOR, "events")


def kept_events(events: DataFrame, cohort_df: DataFrame) -> DataFrame:
    """The analysed history: non-converters' rows, and converters' rows up to the goal.

    Rows tied with the first goal event in time are kept; repeats stay.  Each
    visitor's label is joined in several copies, and the rows are dealt over
    them by time, so a very active visitor's rows meet in no single task.
    Tasks stay of one size however many events there are.
    """
    labels = cohort_df.select(*VISITOR, "converted", "conv_time", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("_copy"))
    dealt = events.withColumn("_copy", F.pmod(F.xxhash64("log_time"), F.lit(COPIES)).cast("int"))
    return spread(dealt, *VISITOR, "_copy").join(labels, [*VISITOR, "_copy"], "inner").drop("_copy").where(
        ~F.col("converted") | (F.col("log_time") <= F.col("conv_time"))
    )


def non_converter_events(events: DataFrame, cohort_df: DataFrame) -> DataFrame:
    """Every row of every non-converter, unchanged."""
    others = cohort_df.where(~F.col("converted")).select(*VISITOR)
    return events.join(others, VISITOR, "left_semi").select(*EVENT_COLUMNS)


def pre_conversion_events(events: DataFrame, cohort_df: DataFrame) -> DataFrame:
    """Each converter's rows with ``log_time <= conv_time``, unchanged."""
    conv = cohort_df.where("converted").select(*VISITOR, "conv_time")
    return events.join(conv, VISITOR, "inner").where(
        F.col("log_time") <= F.col("conv_time")
    ).select(*EVENT_COLUMNS)


def segment_events(kept: DataFrame) -> DataFrame:
    """The drill-down event set: the analysed rows without exact repeats.

    Repeats go where they are first; rows then move by all their columns, so
    one very active visitor is spread over many tasks.
    """
    return kept.select(*EVENT_COLUMNS).distinct()


def cohort_summary(labels: DataFrame) -> DataFrame:
    """Dry run per merchant: all visitors, segment visitors, segment visitors who converted."""
    return labels.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if("in_segment").alias("users_considered"),
        F.count_if("converted").alias("success_users"),
    )


def class_totals(cohort_df: DataFrame) -> DataFrame:
    """Number of converters and non-converters per merchant."""
    return cohort_df.groupBy("merchant").agg(
        F.count_if("converted").alias("converters_total"),
        F.count_if(~F.col("converted")).alias("others_total"),
    )
