"""Reach of actions over any range of dates, from stored daily sketches.

Visitors of several days can't be added up, because many come back.  So each
merchant, day and feature keeps a theta sketch of its visitors.  Sketches of
several days merge into that of the whole range, and two features' sketches
intersect, all without reading events again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpath.functions.text import prepare_attributes
from goalpath.operators.features import atomic_keys
from goalpath.operators.sequence import spread
from goalpath.schema import FEATURE_FIELDS

#: Visitors that a sketch keeps, as a power of two; its standard error is about 0.8 %.
LOG_ENTRIES = 14


def daily_reach(events: DataFrame) -> DataFrame:
    """``merchant``, ``day`` (UTC), ``feature`` and the sketch of its visitors.

    Features are the atomic ``field=value`` keys of normalised attributes.  A
    visitor is reduced to one row per day and feature before sketches are built,
    so repeated rows and very active visitors add nothing.  A visitor's day is
    in one task, and tasks stay of one size however many events there are.
    """
    day = F.date_from_unix_date(F.floor(F.col("log_time") / 86_400_000).cast("int"))
    known = events.where("uid IS NOT NULL AND log_time IS NOT NULL").select("merchant", "uid", day.alias("day"), *FEATURE_FIELDS)
    rows = prepare_attributes(spread(known, "merchant", "uid", "day").distinct())
    seen = rows.select("merchant", "day", "uid", F.explode(atomic_keys()).alias("feature")).distinct()
    return seen.groupBy("merchant", "day", "feature").agg(F.theta_sketch_agg("uid", LOG_ENTRIES).alias("visitors"))


def _users(sketch: Column) -> Column:
    return F.theta_sketch_estimate(sketch).cast("long")


def reach_in_ranges(daily: DataFrame, ranges: DataFrame, beside: str) -> DataFrame:
    """Visitors of each feature in each range, and those who also have the feature ``beside`` in it.

    ``ranges`` (``from_day``, ``to_day``, both included) is a short list and is
    broadcast.  Up to 16,384 visitors are counted exactly; beyond that the
    standard error is about 0.8 % of the visitors, for ``users_with`` of those
    with either feature.
    """
    within = F.col("day").between(F.col("from_day"), F.col("to_day"))
    key = ["merchant", "from_day", "to_day"]
    merged = daily.join(F.broadcast(ranges), within).groupBy(*key, "feature").agg(F.theta_union_agg("visitors", LOG_ENTRIES).alias("visitors"))
    other = daily.where(F.col("feature") == beside).join(F.broadcast(ranges), within).groupBy(*key).agg(
        F.theta_union_agg("visitors", LOG_ENTRIES).alias("others")
    )
    # one row per merchant and range
    both = merged.join(F.broadcast(other), key, "left")
    together = F.when(F.col("others").isNotNull(), _users(F.theta_intersection("visitors", "others"))).otherwise(F.lit(0))
    return both.select(*key, "feature", _users(F.col("visitors")).alias("users"), together.cast("long").alias("users_with"))
