"""Threshold sweep: score "did it at least i times" against converting.

The sweep works on the sparse histogram.  With observed counts ``p < v`` and
none between, the thresholds ``p+1 .. v`` share one confusion matrix, so one
*run* row ``(i_start = p+1, i_end = v)`` stands for all of them.  Ranking and
significance only need run rows (ties go to the lowest ``i``, which is
``i_start``); dense curves are expanded from runs only where whole curves are
returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalpath.schema import CURVE_COLUMNS, METRIC_COLUMNS

FEATURE = ["merchant", "feature"]
OBJECTIVES = ["mcc", "precision", "recall", "cost", "npv", "f1", "scaled_mcc"]

# Longest threshold range one generated array may hold when expanding a run.
EXPAND_CHUNK = 4096


def count_histogram(histogram: DataFrame, support: DataFrame) -> DataFrame:
    """Per supported feature, visitors per class with exactly ``n``, including ``n = 0``.

    The zero bucket is class size minus holders, so visitors without the
    feature are never materialised.
    """
    sup = support.select(*FEATURE, "converters_with", "others_with", "converters_total", "others_total")
    positive = histogram.join(sup, FEATURE, "inner").select(
        *FEATURE, "n", "converters", "others", "converters_total", "others_total"
    )
    zero = sup.select(
        *FEATURE, F.lit(0).cast("bigint").alias("n"),
        (F.col("converters_total") - F.col("converters_with")).alias("converters"),
        (F.col("others_total") - F.col("others_with")).alias("others"),
        "converters_total", "others_total",
    ).where((F.col("converters") > 0) | (F.col("others") > 0))
    return positive.unionByName(zero)


def confusion_runs(hist: DataFrame) -> DataFrame:
    """One row per observed count: the confusion matrix shared by ``i_start .. i_end``.

    ``tp``/``fp`` are reverse running sums over ``n``; one window spec (one
    sort) per feature, whose size is its number of distinct counts.
    """
    w = Window.partitionBy(*FEATURE).orderBy(F.col("n").desc())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.select(
        *FEATURE,
        F.coalesce(F.lead("n").over(w) + 1, F.col("n")).alias("i_start"),
        F.col("n").alias("i_end"),
        F.sum("converters").over(running).alias("tp"),
        F.sum("others").over(running).alias("fp"),
        "converters_total", "others_total",
    ).select(
        *FEATURE, "i_start", "i_end", "tp", "fp",
        (F.col("others_total") - F.col("fp")).alias("tn"),
        (F.col("converters_total") - F.col("tp")).alias("fn"),
    )


def expand_runs(runs: DataFrame, ordered: bool = False) -> DataFrame:
    """Dense rows, one per integer threshold, from run rows.

    Long runs are cut into chunks of at most ``EXPAND_CHUNK`` thresholds so no
    single generated array grows with the data, and the chunks are spread
    over tasks by hash before they are expanded: a feature whose largest
    count is huge (one very active visitor) is not generated by one task.
    With ``ordered``, each task holds one stretch of the rows in order of
    feature and threshold, so dense rows needn't move again to be sorted.
    """
    length = F.col("i_end") - F.col("i_start") + 1
    # an explicit partition count: adaptive execution would otherwise merge
    # these few, small chunk rows back into one task before they expand
    spread = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunked = runs.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((length - 1) / EXPAND_CHUNK).cast("bigint")))
    )
    place = [*FEATURE, "i_start", "_chunk"]
    dealt = chunked.repartitionByRange(spread, *place).sortWithinPartitions(*place) if ordered else chunked.repartition(spread, *place)
    lo = F.col("i_start") + F.col("_chunk") * EXPAND_CHUNK
    hi = F.least(F.col("i_end"), lo + EXPAND_CHUNK - 1)
    return dealt.withColumn("i", F.explode(F.sequence(lo, hi))).drop("_chunk", "i_start", "i_end")


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def metric_columns() -> dict[str, Column]:
    """The eleven threshold metrics from ``tp, fp, tn, fn``, in double precision."""
    tp, fp, tn, fn = _d("tp"), _d("fp"), _d("tn"), _d("fn")
    n = tp + fp + tn + fn

    def m(x: Column) -> Column:
        return F.greatest(x, F.lit(1.0))

    mcc = (tp * tn - fp * fn) / F.sqrt(m(tp + fp) * m(tp + fn) * m(tn + fp) * m(tn + fn))
    precision = tp / (tp + fp + 1)
    recall = tp / (tp + fn + 1)
    npv = tn / (tn + fn + 1)
    num_users = F.col("tp") + F.col("fp")
    f1 = F.when(precision + npv == 0, F.lit(0.0)).otherwise(
        F.try_divide(2 * precision * npv, precision + npv)
    )
    lift = F.try_divide(tp / n, ((tp + fp) / n) * ((tp + fn) / n))
    leverage = tp / n - ((tp + fp) / n) * ((tp + fn) / n)
    return {
        "mcc": mcc,
        "significance": mcc * mcc * n,
        "precision": precision,
        "recall": recall,
        "cost": 10 * F.col("tp") - F.col("fp"),
        "npv": npv,
        "f1": f1,
        "num_users": num_users,
        "scaled_mcc": num_users.cast("double") * mcc * mcc,
        "lift": lift,
        "leverage": leverage,
    }


def score(confusion: DataFrame) -> DataFrame:
    """Add the metrics to confusion rows (runs or dense)."""
    return confusion.withColumns(metric_columns())


def threshold_curves(runs_scored: DataFrame, ordered: bool = False) -> DataFrame:
    """Dense scored curves in report column order, from scored runs."""
    return expand_runs(runs_scored, ordered).select(*FEATURE, *CURVE_COLUMNS)


def _objective_value(name: str) -> Column:
    return F.abs(F.col("mcc")) if name == "mcc" else F.col(name).cast("double")


def run_summary(runs_scored: DataFrame) -> DataFrame:
    """Per feature: highest significance and the winner of every objective.

    A winner has the greatest positive objective value, the lowest threshold
    among ties; ``max`` of ``struct(value, -i, ...)`` finds it map-side.
    """
    aggs = [F.max("significance").alias("max_significance")]
    for name in OBJECTIVES:
        value = _objective_value(name)
        payload = [value.alias("value"), (-F.col("i_start")).alias("neg_i")]
        if name == "mcc":
            payload += [F.struct(*[F.col(c) for c in ["i_start", *METRIC_COLUMNS]]).alias("row")]
        else:
            payload += [F.col(name).alias("own")]
        aggs.append(F.max(F.when(value > 0, F.struct(*payload))).alias(f"_best_{name}"))
    return runs_scored.groupBy(*FEATURE).agg(*aggs)


def best_thresholds(summary: DataFrame) -> DataFrame:
    """Winning threshold and value for each of the seven objectives."""
    cols = [*FEATURE]
    for name in OBJECTIVES:
        best = F.col(f"_best_{name}")
        cols.append((-best["neg_i"]).alias(f"{name}_i"))
        if name == "mcc":
            cols.append(F.coalesce(best["row"]["mcc"], F.lit(0.0)).alias("mcc"))
        elif name == "cost":
            cols.append(F.coalesce(best["own"], F.lit(0).cast("bigint")).alias("cost"))
        else:
            cols.append(F.coalesce(best["own"], F.lit(0.0)).alias(name))
    return summary.select(*cols)


def significant_features(summary: DataFrame, min_significance: float) -> DataFrame:
    """Features with at least one threshold at or above the significance cut."""
    return summary.where(F.col("max_significance") >= min_significance).select(*FEATURE)


def positive_significant_features(runs_scored: DataFrame, min_significance: float, min_mcc: float) -> DataFrame:
    """Features with one threshold that is both significant and correlated at ``min_mcc`` or more."""
    hit = (F.col("significance") >= min_significance) & (F.col("mcc") >= min_mcc)
    return runs_scored.groupBy(*FEATURE).agg(F.bool_or(hit).alias("_q")).where("_q").select(*FEATURE)


def top_features(summary: DataFrame, min_significance: float, k: int) -> DataFrame:
    """Top ``k`` significant features per merchant by best absolute MCC, with that row's metrics.

    Ties break on the feature text.  ``row_number <= k`` lets Spark keep a
    per-partition top-k before the shuffle, so only ``k`` rows per merchant
    and partition travel.
    """
    best = F.col("_best_mcc")
    rows = summary.where(
        (F.col("max_significance") >= min_significance) & best.isNotNull()
    ).select(
        *FEATURE,
        best["value"].alias("_abs"),
        best["row"]["i_start"].alias("i"),
        *[best["row"][c].alias(c) for c in METRIC_COLUMNS],
    )
    w = Window.partitionBy("merchant").orderBy(F.col("_abs").desc(), F.col("feature").asc())
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "merchant", F.col("rank").cast("int"), "feature", "i", *METRIC_COLUMNS
    )


def top_by_objective(runs_scored: DataFrame, summary: DataFrame, min_significance: float, k: int) -> DataFrame:
    """Top ``k`` significant features per merchant for each objective, with their winning threshold's metrics.

    ``mcc`` ranks by absolute value, so its list equals :func:`top_features`.
    Ties break on the feature text; a feature without a positive value for an
    objective is absent from its list.
    """
    winners = F.array(*[
        F.struct(F.lit(name).alias("objective"), F.col(f"_best_{name}.value").alias("value"), (-F.col(f"_best_{name}.neg_i")).alias("i"))
        for name in OBJECTIVES
    ])
    rows = summary.where(F.col("max_significance") >= min_significance).select(*FEATURE, F.explode(winners).alias("w")).select(*FEATURE, "w.*")
    order = Window.partitionBy("merchant", "objective").orderBy(F.col("value").desc(), F.col("feature").asc())
    top = rows.where("i IS NOT NULL").withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    # at most k rows per merchant and objective: small enough to broadcast
    found = runs_scored.withColumnRenamed("i_start", "i").join(F.broadcast(top.drop("value")), [*FEATURE, "i"])
    return found.select("merchant", "objective", "rank", "feature", "i", "tp", "fp", "tn", "fn", *OBJECTIVES)


def confusion_at(drivers: DataFrame, features: DataFrame, totals: DataFrame) -> DataFrame:
    """Score each driver's own threshold ``i`` on other visitors.

    ``features`` and ``totals`` describe those visitors; whoever lacks the
    feature counts as 0 times.  ``drivers`` is a top-k list and is broadcast.
    """
    held = features.join(F.broadcast(drivers.select(*FEATURE, "i")), FEATURE).where(F.col("n") >= F.col("i")).groupBy(*FEATURE).agg(
        F.count_if("converted").alias("tp"), F.count_if(~F.col("converted")).alias("fp"),
    )
    rows = drivers.join(held, FEATURE, "left").join(F.broadcast(totals), "merchant", "left")
    count = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("tp", "fp", "converters_total", "others_total")}
    return score(rows.select(*drivers.columns, *[c.alias(name) for name, c in count.items()]).withColumns({
        "tn": F.col("others_total") - F.col("fp"), "fn": F.col("converters_total") - F.col("tp"),
    }).drop("converters_total", "others_total"))


def journey_rank(top: DataFrame, stats: DataFrame, k: int) -> DataFrame:
    """Percentile band of how early visitors first did each top feature.

    ``r`` is the average rank of ``ave_clicks`` among the top rows with a
    value; the band is ``ceil(r / (k / 100))``.  Works on at most ``k`` rows
    per merchant.
    """
    rows = top.select("merchant", "rank", "feature").join(
        stats.select("merchant", "feature", "ave_clicks"), ["merchant", "feature"], "left"
    )
    w_rank = Window.partitionBy("merchant").orderBy(F.col("ave_clicks").asc_nulls_last())
    w_ties = Window.partitionBy("merchant", "ave_clicks")
    has = F.col("ave_clicks").isNotNull()
    r = F.rank().over(w_rank) + (F.count(F.lit(1)).over(w_ties) - 1) / 2.0
    return rows.withColumn(
        "ave_clicks_rank",
        F.when(has, F.ceil(r / (k / 100.0))).cast("bigint"),
    )
