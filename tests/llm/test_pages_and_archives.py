"""Web archives and page text on small pages made up for the tests."""

import hashlib
import time

from goalpath.llm import html_text, warc
from goalpath.storage import new_run_dir

LONG = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 10


def test_archives_store_each_payload_once(spark):
    pages = [(3, "u3", LONG), (1, "u1", LONG), (2, None, LONG), (4, "u4", "short"), (5, "u5", "short"), (6, "u6", None), (7, "u7", LONG + "x")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    found = {r.page_id: r for r in warc.archive_pages(frame, new_run_dir(spark, "warc-test")).collect()}
    assert len(found) == len(pages)
    for page_id, url, page in pages:
        payload, row = (page or "").encode(), found[page_id]
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 1) if page_id in (2, 3) else ("response", None))


def test_main_text_leaves_out_what_surrounds_an_article():
    page = """<title>t</title><header><h1>Site</h1></header><nav>menu</nav><div class="cookie-notice">We use</div>
    <article><header><h1>T<b>it</b>le</h1></header><p>One<span class="ad">buy <span>x</span></span> two<p>three &amp; &lt;b&gt;
    <ul><li>a<li>b</ul><form>mail</form><script>var t="</p>";</script><section class="comments"><article>c</article></section>
    <footer>f</footer></article><aside>s</aside>tail"""
    assert html_text.main_text(page, []) == "Title One two three & <b> a b"


def test_wrappers_tell_a_site_s_own_text_from_slots(spark):
    pages = [(i, "http://A.example/x", f"<div>Shop</div><div><p>text {i}</p><p>more</p></div>{'<ul><li>extra</ul>' * (i % 2)}<div>All rights</div>") for i in range(6)]
    pages += [(9, None, None), (10, "no url", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    found = {r.page_id: r.text for r in html_text.extract_text(frame).collect()}
    assert found[0] == "text 0 more"
    assert found[9] == found[10] == ""
    assert "Shop" not in found[3] and "text 3 more" in found[3]


def _texts(spark, pages):
    rows = [(i, "http://a.example/", page) for i, page in enumerate(pages)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_slots_beside_and_inside_articles_are_text(spark):
    follow = "<p>Follow our site for more stories.</p>"
    beside = [f"<div>Shop</div><div><p>story {i} in plain divs</p></div><article>card {i}</article>" for i in range(6)]
    assert _texts(spark, beside) == [f"story {i} in plain divs card {i}" for i in range(6)]
    inside = [f"<article><p>story {i} of an article that is long enough</p><p>its end {i}</p>{follow}</article>" for i in range(6)]
    assert _texts(spark, inside) == [f"story {i} of an article that is long enough its end {i}" for i in range(6)]
    assert _texts(spark, [inside[0]] * 4) == [html_text.main_text(inside[0], None)] * 4


def test_names_of_the_layout_do_not_hide_the_text(spark):
    story = "<p>the story {0} itself</p><div class=sidebar>links {0}</div>"
    for page in (
        f'<body class="has-sidebar"><article class="post no-comments">{story}</article>',
        f'<main><div class="no-sidebar"><article>{story}</article><div class="comments"><article>me too</article></div></div></main>',
        f'<body class="sticky-header"><div class="with-sidebar">{story}</div>',
    ):
        assert html_text.main_text(page.format(1), None) == "the story 1 itself"
        assert _texts(spark, [page.format(i) for i in range(5)]) == [f"the story {i} itself" for i in range(5)]


def test_comments_and_sidebars_longer_than_the_article(spark):
    def page(i, aside):
        return f"<body><h1>Story {i}</h1><article><p>Short report number {i} of the day.</p></article>{aside.format(i=i)}</body>"

    asides = ["<section class='comments'><p>I read it {i} times, " + "and again " * 40 + "</p></section>", "<div class='sidebar'><p>Teaser {i} " + "of more news " * 30 + "</p></div>"]
    rows = [(n * 10 + i, f"http://site{n}.example/{i}", page(i, aside)) for n, aside in enumerate(asides) for i in range(6)]
    rows.append((99, "http://alone.example/", "<p>Only text.</p><div class='comments'>" + "Reply. " * 50 + "</div>"))
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(f"Short report number {i % 10} of the day." in text for i, text in found.items() if i < 99) and found[99] == "Only text."
    assert not any(word in text for text in found.values() for word in ("again", "Teaser", "Reply"))


def test_stray_quotes_and_broken_tags():
    page = """<article><p><b title=it's>two</b> three</p><p>don't <a href="x"">four</a> a < b</p></article>"""
    assert html_text.main_text(page, None) == "two three don't four a < b"
    for broken in ("<a ", "<a b='", "<b x=\"", "<", "</", "<!--"):
        start = time.monotonic()
        html_text.main_text("<p>text</p>" + broken * (1_000_000 // len(broken)), None)
        assert time.monotonic() - start < 10
