"""Visit-file lines and pixel hits parsed from small rows made up for the tests."""

from pathlib import Path

from pyspark.sql import functions as F

from goalpath.operators.sequence import ROWS_PER_PARTITION_CONF
from goalpath.sources import visit_files as VF
from goalpath.storage import publish_files

MERCHANTS = [("shop", "www.shop.example", "100", "UTC", 22), ("lab", "lab.example", "200", "UTC", 26)]
MERCHANT_SCHEMA = "merchant string, site_host string, acct_id string, time_zone string, file_layout int"


def line22(**over):
    vals = {c: "\\N" for c in VF.LAYOUT_22}
    vals.update(uid="u1", start_time="5", visit_id="1", url="https://www.shop.example/", etype="pageview",
                log_time="10", is_conversion="0")
    vals.update(over)
    return "\t".join(vals[c] for c in VF.LAYOUT_22)


def test_visit_lines(spark):
    merchants = spark.createDataFrame(MERCHANTS, MERCHANT_SCHEMA)
    lines = [
        ("incoming/shop/visits_1.tsv", 1, line22(element_txt="a\\tb\\\\n\\nc")),
        ("incoming/shop/visits_1.tsv", 1, line22(element_txt="a\\tb\\\\n\\nc")),   # re-delivered copy
        ("incoming/shop/visits_1.tsv", 2, line22(log_time="12x")),
        ("incoming/shop/visits_1.tsv", 3, line22() + "\textra"),
        ("incoming/shop/visits_1.tsv", 4, ""),
        ("incoming/nobody/visits_1.tsv", 1, line22()),
        ("incoming/shop/visits_1.tsv", 5, line22(visit_id="99999999999")),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    loaded = VF.load_visit_files(df, merchants).collect()
    assert len(loaded) == 1
    row = loaded[0]
    assert row.element_txt == "a\tb\\n\nc" and row.hc is None and row.merchant == "shop" and row.css_class is None
    reasons = {(r.file_name, r.line_no): r.reason for r in VF.quarantined_lines(df, merchants).collect()}
    assert reasons == {
        ("incoming/shop/visits_1.tsv", 2): "bad_number",
        ("incoming/shop/visits_1.tsv", 3): "field_count",
        ("incoming/shop/visits_1.tsv", 4): "field_count",
        ("incoming/nobody/visits_1.tsv", 1): "unknown_merchant",
        ("incoming/shop/visits_1.tsv", 5): "bad_number",
    }


def test_visit_files_from_paths_round_trip(spark, tmp_path):
    from goalpath.sources.visit_files import read_visit_lines

    merchants = spark.createDataFrame(MERCHANTS, MERCHANT_SCHEMA)
    folder = tmp_path / "incoming" / "shop"
    folder.mkdir(parents=True)
    lines = [line22(uid=f"u{k}", log_time=str(10 + k)) for k in range(25)] + [line22(log_time="bad")]
    (folder / "visits_20260901_p000.tsv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    spark.conf.set("goalpath.sequence.rowsPerPartition", "7")
    try:
        raw = read_visit_lines(spark, str(folder), str(tmp_path))
        rows = raw.orderBy("line_no").collect()
    finally:
        spark.conf.unset("goalpath.sequence.rowsPerPartition")
    assert [r.line_no for r in rows] == list(range(1, 27))
    assert {r.file_name for r in rows} == {"incoming/shop/visits_20260901_p000.tsv"}
    assert [r.line for r in rows] == lines
    loaded = VF.load_visit_files(raw, merchants)
    assert loaded.count() == 25
    assert {r.uid for r in loaded.collect()} == {f"u{k}" for k in range(25)}


def test_transition_files_round_trip(spark, tmp_path):
    from goalpath.sources.transitions import FILE_COLUMNS, read_transition_files, write_transition_files

    edges = spark.createDataFrame(
        [("/a", '"etype=pageview"', '"EXIT"', '"EXIT"', 3, 5), ("/a", '"etype=pageview"', "/b", '"x=1"', 2, None)],
        "url1 string, event1 string, url2 string, event2 string, num_pairs int, num_source int")
    write_transition_files(edges, str(tmp_path / "graph"))
    back = read_transition_files(spark, str(tmp_path / "graph"))
    assert sorted(map(tuple, back.select(FILE_COLUMNS).collect())) == sorted(map(tuple, edges.collect()))


def test_fill_ref_domain(spark):
    from goalpath.functions.links import fill_ref_domain

    df = spark.createDataFrame([(None, "https://news.example.co.uk/x"), ("kept.example", "https://a.example/")],
                               "ref_domain string, referrer string")
    got = [r.d for r in df.select(fill_ref_domain(F.col("ref_domain"), F.col("referrer")).alias("d")).collect()]
    assert got == ["example.co.uk", "kept.example"]


def test_visit_files_in_latin_1_keep_their_accents(spark, tmp_path):
    from goalpath.sources.visit_files import read_visit_lines

    folder = tmp_path / "incoming"
    folder.mkdir()
    lines = ["caf\u00e9\tna\u00efve", "plain", "\u00fcber \u00a3"]
    (folder / "visits.tsv").write_bytes("\n".join(lines).encode("latin-1"))
    rows = read_visit_lines(spark, str(folder), str(tmp_path), encoding="ISO-8859-1").collect()
    assert [r.line for r in sorted(rows, key=lambda r: r.line_no)] == lines


def test_more_lines_are_written_by_more_tasks(spark, tmp_path, monkeypatch):
    lines = spark.range(4000).selectExpr("concat('incoming/m/', id % 40, '.tsv') AS file_name", "id", "concat('line ', id) AS line")
    tasks = set()

    def publish(session, folder, root):
        tasks.update(part.name.split("-")[1] for part in Path(folder.removeprefix("file:")).glob("*/part-*"))
        publish_files(session, folder, root)

    monkeypatch.setattr(VF, "publish_files", publish)
    spark.conf.set(ROWS_PER_PARTITION_CONF, "200")
    try:
        VF.write_visit_lines(lines, str(tmp_path), ["id"])
    finally:
        spark.conf.unset(ROWS_PER_PARTITION_CONF)
    assert len(tasks) > 10
    assert (tmp_path / "incoming/m/7.tsv").read_text() == "".join(f"line {i}\n" for i in range(7, 4000, 40))
