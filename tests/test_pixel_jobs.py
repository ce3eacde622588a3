"""Jobs on pixel hits against plain Python over the decoded hits."""

import collections
import re

import pytest

from goalpath.plans import jobs
from goalpath.sources import visit_files
from goalpath.storage import read_table

GAP = 30 * 60 * 1000
SCALES = ["sf0.01", "odd"]


def base_domain(referrer):
    host = re.search(r"://([^/?#:]*)", referrer or "")
    if not host or not host[1]:
        return None
    labels = host[1].lower().split(".")
    three = len(labels) >= 3 and len(labels[-1]) <= 2 and len(labels[-2]) <= 3
    return ".".join(labels[-3 if three else -2 :])


def known_hits(spark, data):
    rows = [r for r in jobs.decode_pixel_hits(spark, data).collect() if r.merchant and r.uid is not None]
    return sorted(rows, key=lambda r: (r.log_time, r.hit_id))


def test_only_a_newline_ends_a_line(spark, tmp_path):
    folder = tmp_path / "incoming" / "m"
    folder.mkdir(parents=True)
    (folder / "a.tsv").write_bytes("Größe\tb\rc\x85d\n\nCafé".encode("latin-1"))
    lines = visit_files.read_visit_lines(spark, str(folder), str(tmp_path), "ISO-8859-1")
    assert {r.line_no: r.line for r in lines.collect()} == {1: "Größe\tb\rc\x85d", 2: "", 3: "Café"}
