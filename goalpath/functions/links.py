"""URL helpers as native expressions: site origin, link resolution, domains.

``parse_url`` returns NULL for URLs with spaces and other browser junk, so
these use regular expressions and array functions instead; everything stays
in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from goalpath.functions.text import strip_ws

_ORIGIN = r"^(.*?)://([^/?#]*)"
_HAS_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def origin(url: Column) -> Column:
    """``scheme://authority/`` of a URL; NULL when it has no ``://``."""
    return F.when(
        url.contains("://"),
        F.concat(
            F.regexp_extract(url, _ORIGIN, 1), F.lit("://"),
            F.regexp_extract(url, _ORIGIN, 2), F.lit("/"),
        ),
    )


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 dot-segment removal for a path that starts with ``/``."""
    segs = F.split(F.substring(path, 2, 1 << 30), "/")
    folded = F.aggregate(
        segs,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.try_element_at(segs, F.lit(-1))
    trailing = F.when(last.isin(".", "..") & (F.size(folded) > 0), F.lit("/")).otherwise(F.lit(""))
    return F.concat(F.lit("/"), F.array_join(folded, "/"), trailing)


def resolve_against_origin(ref: Column, base: Column) -> Column:
    """Resolve a link as an RFC 3986 reference against a site origin (path ``/``).

    A reference with its own scheme (``http:``, ``javascript:``) is returned
    unchanged; NULL or blank references and a NULL origin give NULL.  A
    network-path reference (``//host/p``) keeps its own authority.
    """
    blank = ref.isNull() | (strip_ws(ref) == "")
    is_net = ref.startswith("//")
    scheme = F.regexp_extract(base, r"^(.*?)://", 1)
    authority = F.when(is_net, F.regexp_extract(ref, r"^//([^/?#]*)", 1)).otherwise(
        F.regexp_extract(base, r"^.*?://([^/?#]*)", 1)
    )
    after = F.when(is_net, F.regexp_extract(ref, r"^//[^/?#]*(.*)$", 1)).otherwise(ref)
    path_part = F.regexp_extract(after, r"^([^?#]*)", 1)
    rest = F.substring(after, F.length(path_part) + 1, 1 << 30)
    merged = F.when(path_part.startswith("/"), path_part).otherwise(F.concat(F.lit("/"), path_part))
    path = F.when(path_part == "", F.when(is_net, F.lit("")).otherwise(F.lit("/"))).otherwise(
        remove_dot_segments(merged)
    )
    return (
        F.when(blank | base.isNull(), F.lit(None).cast("string"))
        .when(ref.rlike(_HAS_SCHEME), ref)
        .otherwise(F.concat(scheme, F.lit("://"), authority, path, rest))
    )


def host(url: Column) -> Column:
    """Lower-cased host: text after the first ``://`` up to ``/ ? # :``; NULL if none."""
    h = F.lower(F.regexp_extract(url, r"://([^/?#:]*)", 1))
    return F.when(url.contains("://") & (h != ""), h)


def base_domain(host_col: Column) -> Column:
    """Last two host labels, or three for ``x.co.uk``-style suffixes.

    Three labels are kept when the last label has at most 2 characters and the
    one before it at most 3.
    """
    labels = F.split(host_col, r"\.")
    n = F.size(labels)
    last = F.try_element_at(labels, F.lit(-1))
    prev = F.try_element_at(labels, F.greatest(n - 1, F.lit(1)))
    three = (F.length(last) <= 2) & (F.length(prev) <= 3) & (n >= 3)
    take = F.when(three, 3).otherwise(2)
    return F.when(host_col.isNull(), None).when(n <= 2, host_col).otherwise(
        F.array_join(F.slice(labels, n - take + 1, take), ".")
    )


def defuse_login_key(url: Column) -> Column:
    """Rename every ``loginkey`` to ``lk`` so a report link cannot log anyone in."""
    return F.replace(url, F.lit("loginkey"), F.lit("lk"))


def fill_ref_domain(ref_domain: Column, referrer: Column) -> Column:
    """Keep a stored referrer domain; where it is missing, derive the referrer's base domain."""
    return F.coalesce(ref_domain, base_domain(host(referrer)))
