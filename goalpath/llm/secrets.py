"""Secrets in text: fixed patterns, and literals that are assigned to sensitive names.

Text is read as source code or configuration: a lexer finds assignments of a name and
the literals and names on their right side.  A constant that a later assignment uses
takes over the sensitivity of its target, so ``a = "..."; password = a`` finds the
literal.  A literal is judged by how telling the name is and how random the value.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpath.llm import words as W
from goalpath.storage import read_table

FINDING = "kind string, start long, end long, name string, score double"
KINDS = ["assign", "access", "hex", "literal"]
MIN_SCORE = 0.5
MIN_LETTERS = 8

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

# Words that tell of a secret when a name holds them, also run together, with how surely they do.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "apikey": 1.0, "accesskey": 1.0, "privatekey": 1.0,
    "signingkey": 1.0, "encryptionkey": 1.0, "masterkey": 1.0, "token": 0.9, "credential": 0.9, "credentials": 0.9, "bearer": 0.9, "authkey": 0.9,
    "pass": 0.7, "auth": 0.6, "authorization": 0.8, "salt": 0.6, "pin": 0.5, "key": 0.5,
}
# Values that stand where a secret belongs but aren't one.
PLACEHOLDER = re.compile(r"\$\{|\{\{|<[^>]*>|%\(|example|changeme|change_me|placeholder|your[_-]|dummy|redacted|(.)\1{5}|^[a-z]+://[^@]*$", re.IGNORECASE)

_NAME = r"[A-Za-z_$][\w$.-]*+"
ASSIGNMENT = re.compile(rf"""(?<![\w$.-])({_NAME})(?:["'\]]{{1,2}})?+[\x20\t]*+(?::=|=>|=(?!=)|:(?!//))[\x20\t]*+""", re.ASCII)
TERM = re.compile(
    rf"""[\x20\t]*+(?:[rbuf]?"((?:[^"\\\n]|\\.)*+)"|[rbuf]?'((?:[^'\\\n]|\\.)*+)'|\$?\{{?({_NAME})\}}?(?![^\s+;,)]))[\x20\t]*+(\+(?!=))?""", re.ASCII
)
BARE = re.compile(r"""[^\s"'`;,(){}\[\]<>]+""")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def base_findings(text: str) -> Iterator[tuple[str, int, int, str | None, float]]:
    """Matches of the fixed patterns."""
    lower = text.lower()
    if any(word in lower for word in ("password", "passwd", "secret", "token", "api")):
        yield from (("assign", *m.span(), m[1], 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_LETTERS)
    if "AKIA" in text:
        yield from (("access", *m.span(), None, 1.0) for m in ACCESS.finditer(text))
    yield from (("hex", *m.span(), None, 1.0) for m in HEX.finditer(text))


def sensitivity(name: str) -> float:
    """How surely a value of this name is secret, by its words and neighbouring words run together."""
    words = [w.lower() for w in WORD.findall(name)]
    return max((SENSITIVE.get(w, 0.0) for w in [*words, *map("".join, zip(words, words[1:], strict=False))]), default=0.0)


def randomness(value: str) -> float:
    """From 0 for plain words and placeholders to 1 for long mixed strings."""
    if len(value) < MIN_LETTERS or any(c.isspace() for c in value) or PLACEHOLDER.search(value):
        return 0.0
    kinds = sum(map(bool, (re.search("[a-z]", value), re.search("[A-Z]", value), re.search("[0-9]", value), re.search("[^A-Za-z0-9]", value))))
    if kinds < 2:
        return 0.0
    entropy = -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values())
    return min(1.0, entropy / 3.0) * (1.0 if kinds > 2 or re.search("[0-9]", value) else 0.5)


def assignments(text: str) -> Iterator[tuple[str, list[tuple[int, int]], list[str]]]:
    """Name, spans of the literals and names used of each assignment, in order."""
    at = 0
    while found := ASSIGNMENT.search(text, at):
        at, literals, used = found.end(), [], []
        while term := TERM.match(text, at):
            at = term.end()
            if term[3] is None:
                literals.append(term.span(1 if term[1] is not None else 2))
            else:
                used.append(term[3])
                literals.append(term.span(3))
            if not term[4]:
                break
        if not literals and (bare := BARE.match(text, at)):
            at, literals = bare.end(), [bare.span()]
        yield found[1], literals, used


def assigned_secrets(text: str) -> Iterator[tuple[str, int, int, str, float]]:
    """Literals that reach a sensitive name, directly or through constants assigned before."""
    if "=" not in text and ":" not in text:
        return
    known: dict[str, int] = {}
    steps, sources = [], []
    for name, literals, used in assignments(text):
        sources.append([known[u] for u in used if u in known])
        steps.append((name, [span for span in literals if text[slice(*span)] not in known]))
        known[name] = len(steps) - 1
    # Constants come before their uses, so one pass from the end hands every target's sensitivity down.
    reached = [(sensitivity(name), name) for name, _ in steps]
    for i in range(len(steps) - 1, -1, -1):
        for source in sources[i]:
            reached[source] = max(reached[source], reached[i])
        telling, name = reached[i]
        if telling and steps[i][1]:
            score = telling * randomness("".join(text[a:b] for a, b in steps[i][1]))
            if score >= MIN_SCORE:
                yield from (("literal", a, b, name, score) for a, b in steps[i][1] if a < b)


def secrets(text: str) -> list[tuple[str, int, int, str | None, float]]:
    """All findings by start and kind; literals within a match of a fixed pattern aren't repeated."""
    found = sorted(base_findings(text), key=lambda f: f[1])
    more, i, end = [], 0, 0
    for literal in sorted(assigned_secrets(text), key=lambda f: f[1]):
        while i < len(found) and found[i][1] <= literal[1]:
            end = max(end, found[i][2])
            i += 1
        if end < literal[2]:
            more.append(literal)
    return sorted([*found, *more], key=lambda f: (f[1], KINDS.index(f[0])))


def find_secrets(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds the array ``secrets`` (fields of ``FINDING``) to the columns ``keep`` (default: all) of ``docs``.

    ``assign``, ``access`` and ``hex`` are matches of fixed patterns, ``literal`` the
    values assigned to sensitive names beyond them.  ``start`` and ``end`` count
    characters of ``text``, ``end`` exclusive.  A null or empty text has none, and an
    existing column ``secrets`` is replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string()), ("score", pa.float64())]))
    fields = [f.name for f in kind.value_type]

    def run(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([[dict(zip(fields, f, strict=True)) for f in secrets(text or "")] for text in texts.to_pylist()], kind)]

    return W.with_columns(docs, "text", f"secrets array<struct<{FINDING.replace(' ', ': ').replace(',:', ',')}>>", run, keep)


def _spans(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of the secrets in all documents."""
    found = find_secrets(read_table(spark, data_dir, "documents"), ["doc_id"])
    fixed = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select("doc_id", *map(_count, KINDS[:3]), F.sha2(_spans(fixed), 256).alias("base_sha256"), _spans(F.col("secrets")).alias("spans"))
