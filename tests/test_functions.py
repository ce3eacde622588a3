"""Column functions on small hand-made rows, including odd values."""

import pytest
from pyspark.sql import functions as F

from goalpath.functions import agents as UA
from goalpath.functions import links as L
from goalpath.functions.bands import heat_class, strength_label
from goalpath.functions.previews import element_preview
from goalpath.functions.text import cleaned, normalized
from goalpath.functions.times import wall_clock


def one(spark, value, fn, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(fn(F.col("v")).alias("o")).collect()[0].o


@pytest.mark.parametrize("ref,expected", [
    ("../a#b", "https://www.shop.example/a#b"),
    ("/x?y", "https://www.shop.example/x?y"),
    ("x/./y/../z", "https://www.shop.example/x/z"),
    ("?q=1", "https://www.shop.example/?q=1"),
    ("//cdn.example/i.png", "https://cdn.example/i.png"),
    ("javascript:void(0)", "javascript:void(0)"),
    ("http://other.example/p", "http://other.example/p"),
    ("   ", None),
    (None, None),
])
def test_resolve_against_origin(spark, ref, expected):
    df = spark.createDataFrame([(ref, "https://www.shop.example/deep/page?x=1")], "r string, u string")
    out = df.select(L.resolve_against_origin(F.col("r"), L.origin(F.col("u"))).alias("o")).collect()[0].o
    assert out == expected


def test_origin_without_scheme_is_null(spark):
    assert one(spark, "/relative/page", L.origin) is None
    assert one(spark, "https://a.example:8080/x", L.origin) == "https://a.example:8080/"


@pytest.mark.parametrize("ref,host,base", [
    ("https://news.example.co.uk/a", "news.example.co.uk", "example.co.uk"),
    ("https://www.findr.example/?q", "www.findr.example", "findr.example"),
    ("http://m.socialnet.example:80/", "m.socialnet.example", "socialnet.example"),
    ("https://Example.com", "example.com", "example.com"),
    ("not a url", None, None),
])
def test_referrer_domains(spark, ref, host, base):
    df = spark.createDataFrame([(ref,)], "r string")
    h = L.host(F.col("r"))
    row = df.select(h.alias("h"), L.base_domain(h).alias("b")).collect()[0]
    assert (row.h, row.b) == (host, base)


@pytest.mark.parametrize("ua,browser,version,os", [
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/118.0.5993.88 Safari/537.36",
     "Chrome", 118.0, "Windows"),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 17_1 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.1 Mobile/15E148 Safari/604.1",
     "Safari", 17.1, "iPhone/iPod"),
    ("Mozilla/5.0 (X11; Linux x86_64; rv:109.0) Gecko/20100101 Firefox/119.0", "Firefox", 119.0, "Linux"),
    ("Mozilla/4.0 (compatible; MSIE 8.0; Windows NT 6.1)", "Explorer", 8.0, "Windows"),
    ("Opera/9.80 (Windows NT 6.1) Presto/2.12.388 Version/12.16", "Opera", 12.16, "Windows"),
    ("", "An unknown browser", None, "an unknown OS"),
])
def test_user_agents(spark, ua, browser, version, os):
    df = spark.createDataFrame([(ua,)], "u string")
    u = F.col("u")
    r = df.select(UA.browser(u).alias("b"), UA.browser_version(u).alias("v"), UA.operating_system(u).alias("o")).collect()[0]
    assert (r.b, r.v, r.o) == (browser, version, os)


def test_wall_clock(spark):
    assert one(spark, 1788220800000, wall_clock, "bigint") == "2026-08-31 19:00:00"
    assert one(spark, 1788220800999, wall_clock, "bigint") == "2026-08-31 19:00:00"
    # January: standard time, six hours behind UTC
    assert one(spark, 1767225600000, wall_clock, "bigint") == "2025-12-31 18:00:00"


@pytest.mark.parametrize("raw,norm,clean", [
    ("  PageView\t", "pageview", "pageview"),
    ("NULL", "null", None),
    (" undefined ", "undefined", None),
    ("\t", "", None),
    ("Öffnen", "öffnen", "öffnen"),
    (None, None, None),
])
def test_normalize_and_clean(spark, raw, norm, clean):
    assert one(spark, raw, lambda c: normalized(c, "etype")) == norm
    assert one(spark, raw, lambda c: cleaned(normalized(c, "etype"))) == clean


def test_clean_keeps_value_untrimmed(spark):
    assert one(spark, "  Keep  ", cleaned) == "  Keep  "


def test_path_loses_inner_spaces(spark):
    assert one(spark, " BODY|div.row A ", lambda c: normalized(c, "path")) == "body|div.rowa"


def test_bands(spark):
    df = spark.createDataFrame([(v,) for v in (-0.3, 0.0, 0.1, 0.25, 0.5, 0.204, 0.055)], "m double")
    rows = df.select("m", strength_label(F.col("m")).alias("s"), heat_class(F.col("m")).alias("h")).collect()
    got = {r.m: (r.s, r.h) for r in rows}
    assert got[-0.3] == (None, 0)
    assert got[0.0] == ("none", 0)
    assert got[0.1] == ("weak", 1)
    assert got[0.25] == ("strong", 2)
    assert got[0.5] == ("very strong", 4)
    assert got[0.204] == ("weak", 1)
    assert got[0.055] == ("none", 1)


def test_previews_escape(spark):
    # made-up element attributes for the test, including markup in the text
    df = spark.createDataFrame(
        [("a", "<b>deal</b>", "nav", "/x", None, None, "q", None, "https://s.example/p"),
         (None, None, None, None, None, None, None, None, "https://s.example/"),
         ("input", None, "f", None, None, "Search", "q", "text", "https://s.example/")],
        "e string, t string, c string, h string, i string, l string, n string, y string, u string")
    out = df.select(element_preview(*[F.col(c) for c in "e t c h i l n y u".split()]).alias("p")).collect()
    assert out[0].p == 'Name: q <a class="nav" href="https://s.example/x">&lt;b&gt;deal&lt;/b&gt;</a>'
    assert out[1].p == "Pageview"
    assert out[2].p == 'Name: q Search <input class="f" type="text">'
