"""Browser, version and operating system of a user agent, by ordered substring rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Browser rules in the order they are tried: (substring, browser name, version token).
# A token of None means the name itself.
BROWSER_RULES = [
    ("Chrome", "Chrome", None),
    ("OmniWeb", "OmniWeb", "OmniWeb/"),
    ("Apple", "Safari", "Version"),
    ("Opera", "Opera", "Version"),
    ("iCab", "iCab", None),
    ("KDE", "Konqueror", None),
    ("Firefox", "Firefox", None),
    ("Camino", "Camino", None),
    ("Netscape", "Netscape", None),
    ("MSIE", "Explorer", "MSIE"),
    ("Gecko", "Mozilla", "rv"),
    ("Mozilla", "Netscape", "Mozilla"),
]
UNKNOWN_BROWSER = "An unknown browser"

# Operating system rules in the order they are tried: (substring, name).
OS_RULES = [
    ("Win", "Windows"),
    ("iPhone", "iPhone/iPod"),
    ("Mac", "Mac"),
    ("Linux", "Linux"),
]
UNKNOWN_OS = "an unknown OS"


def _version_after(ua: Column, token: str) -> Column:
    """Leading decimal number after the token's first occurrence and one more character."""
    start = F.instr(ua, F.lit(token)) + len(token) + 1
    rest = F.substring(ua, start, 1 << 30)
    number = F.regexp_extract(rest, r"^([0-9]+(\.[0-9]+)?)", 1)
    return F.when((F.instr(ua, F.lit(token)) > 0) & (number != ""), number.cast("double"))


def browser(ua: Column) -> Column:
    out = F.lit(UNKNOWN_BROWSER)
    for needle, name, _ in reversed(BROWSER_RULES):
        out = F.when(ua.contains(needle), F.lit(name)).otherwise(out)
    return out


def browser_version(ua: Column) -> Column:
    out = F.lit(None).cast("double")
    for needle, name, token in reversed(BROWSER_RULES):
        out = F.when(ua.contains(needle), _version_after(ua, token or name)).otherwise(out)
    return out


def operating_system(ua: Column) -> Column:
    out = F.lit(UNKNOWN_OS)
    for needle, name in reversed(OS_RULES):
        out = F.when(ua.contains(needle), F.lit(name)).otherwise(out)
    return out
