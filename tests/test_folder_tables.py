"""Jobs over tables stored as folders of part files, and over odd input rows made up for the tests."""

import os

import pytest
from helpers import sf_dir
from pyspark.sql import functions as F

from goalpath.functions.agents import browser_version
from goalpath.operators import cohort, features
from goalpath.plans import jobs
from goalpath.sources import visit_files

TABLES = ["visit_events", "visit_file_lines", "pixel_hits", "merchants"]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        spark.read.parquet(os.path.join(sf_dir("sf0.001"), f"{name}.parquet")).repartition(3).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize(("stream", "batch"), [
    (jobs.ingest_visit_files_stream, jobs.load_visit_files),
    (jobs.ingest_pixel_hits_stream, jobs.decode_pixel_hits),
    (jobs.cohort_summary_stream, jobs.cohort_dry_run),
    (jobs.transition_graph_stream, jobs.transition_graph),
])
def test_streams_over_folders_equal_the_batch_jobs(spark, folders, stream, batch):
    streamed, expected = stream(spark, folders), batch(spark, folders)
    columns = [c for c in expected.columns if c in streamed.columns]
    rows = sorted(map(str, expected.select(*columns).collect()))
    assert rows
    assert sorted(map(str, streamed.select(*columns).collect())) == rows


def test_escapes_are_decoded_in_one_pass(spark):
    cases = {"a\\\\tb": "a\\tb", "a\\tb": "a\tb", "x\0y": "x\0y", "\\\\\\n": "\\\n", "\\N": None, "end\\\\": "end\\"}
    frame = spark.createDataFrame([(c,) for c in cases], "field string")
    assert {r[0]: r[1] for r in frame.select("field", visit_files.unescape(F.col("field"))).collect()} == cases


def test_redelivered_lines_reach_neither_table_twice(spark, folders, tmp_path):
    lines, merchants = (spark.read.parquet(os.path.join(folders, f"{t}.parquet")) for t in ("visit_file_lines", "merchants"))
    lines = lines.unionByName(lines.limit(1).select("file_name", F.lit(10**6).alias("line_no"), F.lit("cut").alias("line")))
    counts = []
    for _ in range(2):
        visit_files.append_visit_files(lines, merchants, str(tmp_path / "events"), str(tmp_path / "quarantine"))
        counts.append([spark.read.parquet(str(tmp_path / t)).count() for t in ("events", "quarantine")])
    assert counts[0] == counts[1] and counts[0][1] > 0


def test_a_browser_without_its_version_token_has_no_version(spark):
    frame = spark.createDataFrame([("Opera/10.5 (X11)",), ("Opera/9.80 Version/12.16",)], "ua string")
    assert [r[0] for r in frame.select(browser_version(F.col("ua"))).collect()] == [None, 12.16]


def test_a_very_active_visitor_is_spread_over_tasks(spark, folders):
    events = spark.read.parquet(os.path.join(folders, "visit_events.parquet")).where("uid is not null")
    busy = events.withColumns({"uid": F.lit("1"), "merchant": F.lit("m"), "converted": F.lit(False)})
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        for found in (features.user_event_counts(busy), cohort.segment_events(busy)):
            assert found.select(F.spark_partition_id().alias("task")).distinct().count() > 1
    finally:
        spark.conf.unset(merging)
