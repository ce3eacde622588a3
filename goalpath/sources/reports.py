"""Analysis outputs on storage: analysts' workspaces and dashboard report files.

A workspace holds the latest run of one analyst (cohort, counts and events)
and is replaced by their next run.  A report holds a run's summary, its driver
table and one curve dataset keyed by rank.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goalpath.schema import CURVE_COLUMNS
from goalpath.storage import join_path

WORKSPACE_TABLES = ("cohort", "counts", "events")

SUMMARY_SCHEMA = T.StructType([
    T.StructField("merchant", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("goal", T.StringType()),
    T.StructField("total_users", T.LongType()),
    T.StructField("users_considered", T.LongType()),
    T.StructField("success_users", T.LongType()),
    T.StructField("drivers", T.LongType()),
    T.StructField("curve_rows", T.LongType()),
])


CURVE_SCHEMA = T.StructType([T.StructField("rank", T.IntegerType())] + [
    T.StructField(c, T.DoubleType() if c in (
        "mcc", "significance", "precision", "recall", "npv", "f1", "scaled_mcc", "lift", "leverage"
    ) else T.LongType()) for c in CURVE_COLUMNS
])


def workspace_name(username: str) -> str:
    """The analyst's name reduced to ``A-Z a-z 0-9 _ -``."""
    cleaned = re.sub(r"[^A-Za-z0-9_-]", "", username)
    if not cleaned:
        raise ValueError(f"analyst name {username!r} leaves no usable workspace name")
    return cleaned


def save_analysis(tables: dict[str, DataFrame], root: str, analyst: str) -> DataFrame:
    """Save the run's tables as the analyst's current run, in place of their last one.

    The tables go to a new folder ``root/<workspace>/runs/<id>``; one row added
    to ``root/<workspace>/published`` then makes all of them current at once.
    Until that row is written, readers see the last run whole, so a crash while
    saving changes nothing.  Folders of earlier runs stay until the storage's
    own retention removes them.  Returns one row per table with the rows
    written, read back from storage.
    """
    spark = next(iter(tables.values())).sparkSession
    ws = workspace_name(analyst)
    run = uuid.uuid4().hex
    for name in WORKSPACE_TABLES:
        tables[name].write.parquet(join_path(root, ws, "runs", run, name))
    last = _current_run(spark, root, ws)
    version = F.lit(last["version"] + 1 if last else 1).cast("long").alias("version")
    spark.range(1).coalesce(1).select(version, F.lit(run).alias("run")).write.mode("append").parquet(join_path(root, ws, "published"))
    saved = open_analysis(spark, root, analyst)
    counted = [
        saved[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(ws).alias("workspace"), F.lit(name).alias("table_name"), "rows")
        for name in WORKSPACE_TABLES
    ]
    return reduce(DataFrame.unionByName, counted)


def _current_run(spark: SparkSession, root: str, workspace: str) -> Row | None:
    """Version and folder of the workspace's current run, None before the first."""
    try:
        published = spark.read.schema("version long, run string").parquet(join_path(root, workspace, "published"))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return published.orderBy(F.col("version").desc(), F.col("run").desc()).first()


def open_analysis(spark: SparkSession, root: str, analyst: str) -> dict[str, DataFrame]:
    """The tables of the analyst's current run, all from one and the same save."""
    ws = workspace_name(analyst)
    current = _current_run(spark, root, ws)
    if current is None:
        raise FileNotFoundError(f"{analyst!r} has no saved run in {join_path(root, ws)}")
    return {name: spark.read.parquet(join_path(root, ws, "runs", current["run"], name)) for name in WORKSPACE_TABLES}


def export_report(summary: DataFrame, drivers: DataFrame, curves: DataFrame, path: str) -> DataFrame:
    """Write summary, driver table and curves (keyed by rank); return the summary written.

    ``curves`` holds ``rank`` and the 16 curve columns.  The summary's
    ``drivers`` and ``curve_rows`` are counted from what was written.
    """
    spark = summary.sparkSession
    drivers.write.mode("overwrite").json(join_path(path, "drivers"))
    # one dataset, each rank's curve in one file and sorted by i: no folder per
    # rank, and Parquet statistics let a reader skip to one rank's curve
    curves.select("rank", *CURVE_COLUMNS).repartition("rank").sortWithinPartitions("rank", "i") \
        .write.mode("overwrite").parquet(join_path(path, "curves"))
    written_drivers = spark.read.schema(drivers.schema).json(join_path(path, "drivers")).count()
    curve_schema = curves.select("rank", *CURVE_COLUMNS).schema
    written_curves = spark.read.schema(curve_schema).parquet(join_path(path, "curves")).count()
    full = summary.withColumns({
        "drivers": F.lit(written_drivers).cast("bigint"),
        "curve_rows": F.lit(written_curves).cast("bigint"),
    }).select(*[f.name for f in SUMMARY_SCHEMA.fields])
    full.write.mode("overwrite").json(join_path(path, "summary"))
    return spark.read.schema(SUMMARY_SCHEMA).json(join_path(path, "summary"))


def load_report(spark: SparkSession, path: str, driver_schema: T.StructType) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read a report back: (summary, drivers in numeric rank order, curves with rank)."""
    summary = spark.read.schema(SUMMARY_SCHEMA).json(join_path(path, "summary"))
    drivers = spark.read.schema(driver_schema).json(join_path(path, "drivers")).orderBy(F.col("rank").cast("int"))
    curves = spark.read.schema(CURVE_SCHEMA).parquet(join_path(path, "curves"))
    return summary, drivers, curves
