"""Drill-downs from a feature to its events, its visitors and its confusion cells.

All of them read the run's drill-down event set (analysed rows without exact
repeats, attributes normalised and cleaned) or its count table.  Filters are
typed literals compared exactly; an empty filter matches every row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalpath.functions.previews import with_element_preview
from goalpath.operators.sequence import global_positions
from goalpath.schema import (
    ESCAPED_KEY_FIELDS, EVENT_BREAKDOWN_FIELDS, FEATURE_FIELDS, KEY_SEPARATOR,
    TIMELINE_FIELDS, USER_BREAKDOWN_FIELDS,
)

VISITOR = ["merchant", "uid"]


def attribute_condition(df: DataFrame, attrs: Mapping[str, object]) -> Column:
    """AND of ``column = value``, the literal typed like the column; NULL never matches."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for field, value in attrs.items():
        lit = F.lit(value).cast(types[field]) if field in types else F.lit(value)
        cond = cond & F.coalesce(F.col(field) == lit, F.lit(False))
    return cond


def match_attributes(events: DataFrame, attrs: Mapping[str, object]) -> DataFrame:
    """Events whose attributes equal all given field values."""
    return events.where(attribute_condition(events, attrs))


def _ordered_limit(grouped: DataFrame, count_col: str, keys: list[str], limit: int | None,
                   partition: list[str] | None = None) -> DataFrame:
    """Largest groups first, ties by the key columns ascending (NULLs last); positions 1..

    With a limit, only ``limit`` rows reach the numbering window.  Without
    one, positions come from a distributed global sort.
    """
    order = [F.col(count_col).desc(), *[F.col(k).asc_nulls_last() for k in keys]]
    if limit is None:
        return global_positions(grouped, order, "position").withColumn("position", F.col("position").cast("int"))
    top = grouped.orderBy(*order).limit(limit)
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def event_breakdown(events: DataFrame, attrs: Mapping[str, object], limit: int = 1000) -> DataFrame:
    """Matching events counted by page and element attributes, largest first."""
    grouped = match_attributes(events, attrs).groupBy(*EVENT_BREAKDOWN_FIELDS).agg(
        F.count(F.lit(1)).alias("events")
    )
    return _ordered_limit(grouped, "events", EVENT_BREAKDOWN_FIELDS, limit).select(
        "position", *EVENT_BREAKDOWN_FIELDS, "events"
    )


def user_breakdown(events: DataFrame, attrs: Mapping[str, object]) -> DataFrame:
    """Matching events counted per visitor and element; every group is returned."""
    return match_attributes(events, attrs).groupBy(*USER_BREAKDOWN_FIELDS).agg(
        F.count(F.lit(1)).alias("events")
    )


def recommendation_examples(events: DataFrame, attrs: Mapping[str, object], k: int = 5) -> DataFrame:
    """The ``k`` most frequent element groups as count, preview and URL."""
    top = with_element_preview(event_breakdown(events, attrs, k))
    return top.select("position", "events", "url", "preview")


def user_timeline(events: DataFrame, uid: str) -> DataFrame:
    """One visitor's events in time order, with positions; all rows, however many."""
    rows = events.where(F.col("uid") == F.lit(uid)).select("hc", *TIMELINE_FIELDS)
    order = [F.col("log_time").asc_nulls_last(), F.col("hc").asc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in TIMELINE_FIELDS if c != "log_time"]]
    return global_positions(rows, order, "position").select("position", *TIMELINE_FIELDS)


def quadrant_users_hit(counts: DataFrame, cohort_df: DataFrame, attrs: Mapping[str, object], i: int) -> DataFrame:
    """Visitors in the tp (converters) and fp cells: matching ``sum(cnt) >= i``.

    Every cohort visitor is considered, with 0 when nothing matches, so at
    ``i <= 0`` the cells agree with the threshold curve.
    """
    sums = match_attributes(counts, attrs).groupBy(*VISITOR).agg(F.sum("cnt").alias("_m"))
    users = cohort_df.select(*VISITOR, "converted").join(sums, VISITOR, "left")
    cnt = F.coalesce(F.col("_m"), F.lit(0)).cast("bigint")
    return users.withColumn("cnt", cnt).where(F.col("cnt") >= i).select(
        "merchant", F.when(F.col("converted"), "tp").otherwise("fp").alias("quadrant"), "uid", "cnt"
    )


def quadrant_users_miss(counts: DataFrame, cohort_df: DataFrame, attrs: Mapping[str, object], i: int) -> DataFrame:
    """The rest of each class: fn (converters) and tn, with their number of count rows."""
    hit = quadrant_users_hit(counts, cohort_df, attrs, i).select(*VISITOR)
    rest = cohort_df.select(*VISITOR, "converted").join(hit, VISITOR, "left_anti")
    rows = counts.groupBy(*VISITOR).agg(F.count(F.lit(1)).alias("_rows"))
    return rest.join(rows, VISITOR, "left").select(
        "merchant", F.when(F.col("converted"), "fn").otherwise("tn").alias("quadrant"), "uid",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("cnt"),
    )


def parse_feature_keys(keys: DataFrame) -> DataFrame:
    """Split feature keys into ``(field, value)`` pairs, undoing ``%23``/``%26`` in URL fields.

    A key splits on ``::`` into pairs, each at its first ``=``.
    """
    pairs = keys.select("*", F.posexplode(F.split(F.col("feature"), KEY_SEPARATOR)).alias("_p", "_pair"))
    field = F.substring_index(F.col("_pair"), "=", 1)
    raw = F.when(F.col("_pair").contains("="), F.expr("substr(_pair, instr(_pair, '=') + 1)"))
    value = F.when(
        field.isin(*ESCAPED_KEY_FIELDS),
        F.replace(F.replace(raw, F.lit("%23"), F.lit("#")), F.lit("%26"), F.lit("&")),
    ).otherwise(raw)
    return pairs.select(*keys.columns, field.alias("field"), value.alias("value"))


def match_feature_keys(events: DataFrame, keys: DataFrame, key_cols: list[str]) -> DataFrame:
    """Pairs of (key, event) where the event matches every ``field=value`` of the key.

    Each key becomes a set of constrained fields (its mask) and the values in
    field order.  An event is matched by equi-joining, per mask, its own
    values on those fields.  The masks come from the key table (at most one
    per subset of the 11 fields, collected as a bounded list); nothing pairs
    events with keys they cannot match.
    """
    pairs = parse_feature_keys(keys)
    grouped = pairs.groupBy(*key_cols).agg(
        F.bool_and(F.col("field").isin(*FEATURE_FIELDS) & F.col("value").isNotNull()).alias("_ok"),
        F.collect_set(F.struct("field", "value")).alias("_set"),
        F.countDistinct("field").alias("_fields"),
    )
    # unknown fields, or one field named twice with two values, can never match
    valid = grouped.where(F.col("_ok") & (F.size("_set") == F.col("_fields"))).withColumn(
        "_m", F.map_from_entries("_set")
    )
    mask_of = F.concat_ws(",", *[F.when(F.col("_m")[f].isNotNull(), F.lit(f)) for f in FEATURE_FIELDS])
    text_of = F.to_json(F.array(*[F.col("_m")[f] for f in FEATURE_FIELDS]))
    keyed = valid.select(*key_cols, mask_of.alias("_mask"), text_of.alias("_text"))
    masks = [r["_mask"] for r in keyed.select("_mask").distinct().collect()] or ["etype"]
    per_event = []
    for mask in masks:
        fields = set(mask.split(","))
        text = F.to_json(F.array(*[F.col(f) if f in fields else F.lit(None).cast("string") for f in FEATURE_FIELDS]))
        present = F.lit(True)
        for f in fields:
            present = present & F.col(f).isNotNull()
        per_event.append(F.when(present, F.struct(F.lit(mask).alias("_mask"), text.alias("_text"))))
    exploded = events.withColumn("_probe", F.explode(F.array_compact(F.array(*per_event))))
    exploded = exploded.select("*", "_probe._mask", "_probe._text").drop("_probe")
    shared = [c for c in key_cols if c in events.columns]
    return exploded.join(keyed, [*shared, "_mask", "_text"]).drop("_mask", "_text")
