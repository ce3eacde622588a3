"""Shaping the driver table and curves for dashboards: ranges, series, filters, bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalpath.functions.bands import heat_class, strength_label
from goalpath.schema import METRIC_COLUMNS

DRIVER_NUMERIC_COLUMNS = [
    "rank", "i", "tp", "fp", "tn", "fn", "mcc", "significance", "precision", "recall", "cost",
    "npv", "f1", "num_users", "scaled_mcc", "lift", "leverage", "num_people_clicked",
    "ave_clicks", "ave_clicks_stdev", "q25", "q50", "q75", "ave_clicks_rank",
]


def metric_ranges(drivers: DataFrame, columns: Sequence[str] = DRIVER_NUMERIC_COLUMNS) -> DataFrame:
    """One row per numeric column with its minimum and maximum as doubles (NULLs ignored).

    One aggregate over the driver table, then a fixed-size unpivot; an empty
    table still yields every column, with NULL bounds.
    """
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("double")).alias(f"min__{c}"), F.max(F.col(c).cast("double")).alias(f"max__{c}")]
    one = drivers.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"min__{c}").alias("min_value"), F.col(f"max__{c}").alias("max_value"))
        for c in columns
    ])
    return one.select(F.inline(entries))


def curve_series(top: DataFrame, curves: DataFrame, metrics: Sequence[str] = METRIC_COLUMNS) -> DataFrame:
    """One chart series of ``(i, value)`` per top feature and metric, sorted by ``i``.

    Curves are unpivoted to long form and collected per (feature, metric);
    a series holds one point per threshold of one feature.
    """
    long = curves.join(F.broadcast(top.select("merchant", "feature", "rank")), ["merchant", "feature"]).select(
        "merchant", "rank", "feature",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.struct(F.col("i"), F.col(m).cast("double").alias("value")).alias("pt"))
            for m in metrics
        ])).alias("_e"),
    )
    return long.groupBy("merchant", "rank", "feature", F.col("_e.metric").alias("metric")).agg(
        F.array_sort(F.collect_list("_e.pt")).alias("points")
    )


def filter_drivers(drivers: DataFrame, ranges: dict[str, list[tuple[float, float]]],
                   minimums: dict[str, float] | None = None, order_by: str = "scaled_mcc") -> DataFrame:
    """Keep drivers inside any of each column's ranges (inclusive) and re-sort, largest first.

    ``ranges`` maps a column to a list of ``(lo, hi)`` intervals; ``minimums``
    maps a column to a lower bound.  The driver table holds at most ``k`` rows
    per merchant, so the numbering window is bounded.
    """
    cond = F.lit(True)
    for col, intervals in ranges.items():
        any_of = F.lit(False)
        for lo, hi in intervals:
            any_of = any_of | F.col(col).between(lo, hi)
        cond = cond & any_of
    for col, lo in (minimums or {}).items():
        cond = cond & (F.col(col) >= lo)
    kept = drivers.where(cond)
    w = Window.partitionBy("merchant").orderBy(F.col(order_by).desc(), F.col("feature").asc())
    return kept.withColumn("position", F.row_number().over(w).cast("int"))


def correlation_bands(drivers: DataFrame) -> DataFrame:
    """Strength label and heat class of every driver's signed MCC."""
    return drivers.withColumns({"strength": strength_label(F.col("mcc")), "heat_class": heat_class(F.col("mcc"))})
