"""Features: what a visitor did, and how often, as ``field=value`` keys.

The count table holds one row per visitor and distinct attribute combination.
Each count row yields its atomic keys (one per present field) and its
signature (all present fields joined by ``::``).  The feature table ``F``
holds one row per ``(merchant, uid, feature)`` with the visitor's frequency
``n`` and first hit counter ``first_hc``; it stays in long form because the
feature space is open-ended.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpath.functions.text import prepare_attributes
from goalpath.operators.sequence import spread
from goalpath.schema import COUNT_FIELDS, FEATURE_FIELDS, KEY_SEPARATOR
from goalpath.storage import cut_lineage

VISITOR = ["merchant", "uid"]


def user_event_counts(kept: DataFrame) -> DataFrame:
    """Count analysed events per visitor and attribute combination, with the least ``hc``.

    ``kept`` carries ``converted``.  Attributes are normalised and cleaned
    first; NULL is a value of its own in the grouping.  Rows are summed where
    they are and then move by the whole grouping key, so a very active visitor
    is spread over many tasks.
    """
    prepared = prepare_attributes(kept).select(*VISITOR, *COUNT_FIELDS, "converted", "hc")
    return prepared.groupBy(*VISITOR, "converted", *COUNT_FIELDS).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.min("hc").alias("min_hc"),
    )


def atomic_key(field: str) -> Column:
    """``field=value`` when the field is present, else NULL."""
    return F.when(F.col(field).isNotNull(), F.concat(F.lit(field + "="), F.col(field)))


def signature_key() -> Column:
    """All present fields as ``f1=v1::f2=v2``; NULL when none is present."""
    joined = F.concat_ws(KEY_SEPARATOR, *[atomic_key(f) for f in FEATURE_FIELDS])
    return F.when(joined != "", joined)


def atomic_keys() -> Column:
    return F.array_compact(F.array(*[atomic_key(f) for f in FEATURE_FIELDS]))


def all_keys() -> Column:
    """The distinct keys a count row yields: atomic keys and its signature.

    A one-field signature equals its atomic key and is kept once.
    """
    return F.array_distinct(F.array_compact(F.array(*[atomic_key(f) for f in FEATURE_FIELDS], signature_key())))


def attribute_map() -> Column:
    """Map from field name to value over the present feature fields."""
    pairs = []
    for f in FEATURE_FIELDS:
        pairs += [F.lit(f), F.col(f)]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def feature_table(counts: DataFrame, keys: Column | None = None) -> DataFrame:
    """Explode count rows into keys and fold them per visitor and feature.

    Count rows are first spread over tasks of bounded size, since each yields several keys.
    """
    keys = all_keys() if keys is None else keys
    exploded = spread(counts, *VISITOR, *COUNT_FIELDS).select(*VISITOR, "converted", "cnt", "min_hc", F.explode(keys).alias("feature"))
    return exploded.groupBy(*VISITOR, "converted", "feature").agg(
        F.sum("cnt").alias("n"),
        F.min("min_hc").alias("first_hc"),
    )


def attribute_features(counts: DataFrame) -> DataFrame:
    """Atomic features only, per visitor."""
    return feature_table(counts, atomic_keys())


def signature_features(counts: DataFrame) -> DataFrame:
    """Composite signature features only, per visitor."""
    return feature_table(counts, F.array_compact(F.array(signature_key())))


def feature_counts(features: DataFrame) -> DataFrame:
    """Visitors per class at each frequency ``n``, per feature (the sparse histogram)."""
    return features.groupBy("merchant", "feature", "n").agg(
        F.count_if("converted").alias("converters"),
        F.count_if(~F.col("converted")).alias("others"),
    )


def feature_support(histogram: DataFrame, totals: DataFrame) -> DataFrame:
    """Visitors per class holding each feature, for features seen in both classes.

    ``totals`` has one row per merchant (or run) and is broadcast: a join
    keyed only by merchant must never shuffle, since one merchant can hold
    most rows.
    """
    per_feature = histogram.groupBy("merchant", "feature").agg(
        F.sum("converters").alias("converters_with"),
        F.sum("others").alias("others_with"),
    )
    return per_feature.where(
        (F.col("converters_with") > 0) & (F.col("others_with") > 0)
    ).join(F.broadcast(totals), "merchant")


def feature_reach(features: DataFrame) -> DataFrame:
    """Visitors of both classes with each feature."""
    return features.groupBy("merchant", "feature").agg(
        F.count(F.lit(1)).alias("num_people_clicked")
    )


def first_touch_stats(features: DataFrame) -> DataFrame:
    """Mean and sample deviation of the first hit number at which visitors did each feature."""
    return features.groupBy("merchant", "feature").agg(
        F.count("first_hc").alias("users"),
        F.avg("first_hc").alias("ave_clicks"),
        F.when(F.count("first_hc") == 1, F.lit(0.0))
        .otherwise(F.stddev_samp("first_hc")).alias("ave_clicks_stdev"),
    )


def first_touch_quartiles(features: DataFrame) -> DataFrame:
    """Exact linearly interpolated quartiles of first_hc per feature.

    ``percentile`` keeps a map of distinct values to counts and merges it
    map-side, so a feature shared by every visitor stays cheap.
    """
    q = F.percentile(F.col("first_hc"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return features.groupBy("merchant", "feature").agg(q.alias("_q")).select(
        "merchant", "feature",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
    )


def approx_first_touch_quartiles(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of first_hc from a bounded-size sketch; rank error at most ``1/accuracy``."""
    q = F.percentile_approx(F.col("first_hc"), [0.25, 0.5, 0.75], accuracy)
    return features.groupBy("merchant", "feature").agg(q.alias("_q")).select(
        "merchant", "feature",
        F.col("_q")[0].cast("double").alias("q25"),
        F.col("_q")[1].cast("double").alias("q50"),
        F.col("_q")[2].cast("double").alias("q75"),
    )


def approx_feature_reach(features: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct visitors per feature from a HyperLogLog sketch (relative error ``rsd``).

    A sketch grows with its visitors, so the many rare features take little
    memory.  Ids are hashed first, as a sketch passes over empty ones.
    """
    log_size = math.ceil(2 * math.log2(1.04 / rsd))
    return features.groupBy("merchant", "feature").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("uid"), log_size)).alias("approx_users")
    )


def feature_exemplars(counts: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """One example count row per feature: lowest uid, then lowest signature.

    ``only`` (merchant, feature), when given, restricts the work to those
    features; it must be small (a top-k list) because it is broadcast.
    """
    rows = counts.select(
        *VISITOR, "url", signature_key().alias("signature"), attribute_map().alias("attrs"),
        F.explode(all_keys()).alias("feature"),
    )
    if only is not None:
        rows = rows.join(F.broadcast(only.select("merchant", "feature")), ["merchant", "feature"], "left_semi")
    order = F.struct(F.col("uid"), F.col("signature").isNull(), F.col("signature"))
    best = F.min_by(F.struct("uid", F.col("url").alias("pixel_url"), "attrs"), order)
    return rows.groupBy("merchant", "feature").agg(best.alias("_ex")).select(
        "merchant", "feature", "_ex.uid", "_ex.pixel_url", "_ex.attrs"
    )


def feature_details(counts: DataFrame, only: DataFrame) -> DataFrame:
    """Reach, first-touch mean, spread and quartiles, and an example of each feature in ``only``.

    ``only`` (merchant, feature) is a top-k list and is broadcast, so the rest
    of the expanded count table never moves.  The example is that of the lowest
    uid, so attributes are only read for one visitor of each feature.
    """
    keys = ["merchant", "feature"]
    rows = spread(counts, *VISITOR, *COUNT_FIELDS).select(*VISITOR, "min_hc", F.explode(all_keys()).alias("feature"))
    per_visitor = rows.join(F.broadcast(only.select(*keys)), keys, "left_semi").groupBy(*VISITOR, "feature").agg(F.min("min_hc").alias("first_hc"))
    stats = cut_lineage(per_visitor.groupBy(*keys).agg(
        F.min("uid").alias("uid"),
        F.count(F.lit(1)).alias("num_people_clicked"),
        F.avg("first_hc").alias("ave_clicks"),
        F.when(F.count("first_hc") == 1, F.lit(0.0)).otherwise(F.stddev_samp("first_hc")).alias("ave_clicks_stdev"),
        F.percentile(F.col("first_hc"), [0.25, 0.5, 0.75]).alias("_q"),
    ), "first-touch")
    first = counts.select("*", F.explode(all_keys()).alias("feature")).join(F.broadcast(stats.select(*keys, "uid")), [*keys, "uid"], "left_semi")
    example = F.min_by(F.struct("url", attribute_map().alias("attrs")), F.struct(signature_key().isNull(), signature_key()))
    return stats.join(first.groupBy(*keys).agg(example.alias("_ex")), keys).select(
        *keys, "num_people_clicked", "ave_clicks", "ave_clicks_stdev",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
        F.col("_ex.url").alias("pixel_url"), "_ex.attrs",
    )
