"""Link resolution agrees with the standard library's RFC 3986 resolver on the odd tables."""

import re
from urllib.parse import urljoin

from helpers import sf_dir

from goalpath.plans import jobs

SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*:")


def expected(origin, ref):
    if origin is None or ref is None or ref.strip(" \t\n\r") == "":
        return None
    if SCHEME.match(ref):
        return ref
    return urljoin(origin, ref)


def test_resolve_links_matches_urljoin(spark):
    rows = jobs.resolve_links(spark, sf_dir("odd")).select(
        "url", "origin", "href", "href_abs", "img_src", "img_src_abs"
    ).distinct().collect()
    checked = 0
    for r in rows:
        for ref, got in ((r.href, r.href_abs), (r.img_src, r.img_src_abs)):
            if ref is None or any(c in ref for c in " \t\n\r"):
                continue
            want = expected(r.origin, ref)
            # the resolver lower-cases the scheme; the job keeps text as written
            if got is not None and want is not None and "://" in got and "://" in want:
                g_scheme, g_rest = got.split("://", 1)
                w_scheme, w_rest = want.split("://", 1)
                assert (g_scheme.lower(), g_rest) == (w_scheme.lower(), w_rest), (r.url, ref, got)
            else:
                assert got == want, (r.url, ref, got)
            checked += 1
    assert checked > 100
