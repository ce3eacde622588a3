"""Streams over files that arrive in several drops, with stops and restarts."""

import os
import tempfile

from pyspark.sql import functions as F
from goalpath.streaming import cohort as SC
from goalpath.streaming import graph as SG
from goalpath.operators import visits as V
from goalpath.schema import EVENT_SCHEMA


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def drop_parts(df, folder, name, parts):
    """Write ``df`` as ``parts`` separate files named ``name-<k>.parquet`` into ``folder``."""
    chunks = df.randomSplit([1.0] * parts, seed=3)
    for k, chunk in enumerate(chunks):
        tmp = tempfile.mkdtemp(dir=folder)
        chunk.coalesce(1).write.parquet(os.path.join(tmp, "out"))
        src = [f for f in os.listdir(os.path.join(tmp, "out")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, "out", src), os.path.join(folder, f"{name}-{k}.parquet"))


def test_cohort_stream_counts_goal_before_segment(spark, tmp_path):
    def ev(uid, t, start_hc, name_attr):
        rec = {c: None for c in EVENT_SCHEMA.fieldNames()}
        rec.update(merchant="m", uid=uid, log_time=t, start_hc=start_hc, name_attr=name_attr, url="/",
                   etype="pageview", ip_address="198.51.100.9", user_agent="test")
        return rec

    src = tmp_path / "src"
    src.mkdir()
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    batches = [
        [ev("u1", 1, 9, "place_order"), ev("u2", 1, 1, None)],
        [ev("u1", 2, 2, None), ev("u2", 1, 1, None), ev("u3", 3, 9, None)],
    ]
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(str(src / f"b{k}"))
        stream = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(str(src))
        run(SC.cohort_summary_stream(stream, "m", "start_hc <= 5", "name_attr = 'place_order'", sink, ckpt))
    r = SC.latest_summary(spark, sink).collect()[0]
    assert (r.total_users, r.users_considered, r.success_users) == (3, 2, 1)


def test_graph_stream_places_late_rows(spark, tmp_path):
    gap = 30 * 60 * 1000

    def ev(uid, t, url):
        rec = {c: None for c in EVENT_SCHEMA.fieldNames()}
        rec.update(merchant="m", uid=uid, log_time=t, url=url, etype="pageview", ip_address="198.51.100.9",
                   user_agent="test")
        return rec

    on_time = [ev("u", 0, "/a"), ev("u", 2 * gap, "/c"), ev("v", 0, "/a"), ev("v", 1000, "/b")]
    late = [ev("u", gap, "/b"), ev("v", 1000, "/b")]   # bridges u's two visits; repeats a row of v
    src = tmp_path / "src"
    src.mkdir()
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for k, rows in enumerate([on_time, late]):
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(str(src / f"b{k}"))
        stream = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(str(src))
        run(SG.transition_graph_stream(stream, sink, ckpt))
    got = SG.current_graph(spark, sink)
    want = V.transition_graph(spark.createDataFrame(on_time + late, EVENT_SCHEMA))
    cols = ["merchant", "url1", "event1", "url2", "event2", "num_pairs", "num_source"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))
    exits = {r.url1 for r in got.where(F.col("url2") == '"EXIT"').collect()}
    assert exits == {"/c", "/b"}
