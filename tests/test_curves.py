"""Whole threshold curves of chosen features, where tables are too large to broadcast."""

import pytest

from goalpath.plans.analysis import SavedAnalysis
from goalpath.schema import COUNT_FIELDS

MANY_TIMES = 10**13


@pytest.fixture
def run(spark):
    large = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10",
    }
    before = {name: spark.conf.get(name) for name in large}
    for name, value in large.items():
        spark.conf.set(name, value)
    yield saved_run(spark)
    for name, value in before.items():
        spark.conf.set(name, value)


def saved_run(spark):
    visitors = [("m", f"u{n}", n < 8) for n in range(16)]
    counts = [(*v, None, "subscribe", 2, 1) for v in visitors[:9]]
    # done very often, but as much by buyers as by others: a curve too long to write down
    counts += [(*v, "click", None, MANY_TIMES, 1) for v in (visitors[0], visitors[15])]
    table = spark.createDataFrame(counts, "merchant string, uid string, converted boolean, etype string, name_attr string, cnt long, min_hc int")
    missing = {f: "CAST(NULL AS string)" for f in COUNT_FIELDS if f not in table.columns}
    return SavedAnalysis({
        "cohort": spark.createDataFrame(visitors, "merchant string, uid string, converted boolean"),
        "counts": table.selectExpr("*", *[f"{null} AS {f}" for f, null in missing.items()]),
    })


@pytest.mark.parametrize("curves", [lambda run: run.significant_curves, lambda run: run.positive_curves(0.2)])
def test_long_curves_of_other_features_are_never_made(run, curves):
    rows = curves(run).select("feature", "i", "tp", "fp").collect()
    assert sorted(map(tuple, rows)) == [("name_attr=subscribe", 0, 8, 8), ("name_attr=subscribe", 1, 8, 1), ("name_attr=subscribe", 2, 8, 1)]
