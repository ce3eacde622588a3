"""Secret scans on credentials made up for the tests."""

import hashlib
import os
import random
import re
import time

import pytest

from goalpath.llm.secrets import document_secrets, find_secrets, secrets
from goalpath.storage import read_table


def values(text):
    return [(f[0], text[f[1] : f[2]]) for f in secrets(text)]


@pytest.mark.parametrize("text, literal", [
    ('db_pwd = "hunter2-Blue"', "hunter2-Blue"),
    ("export SMTP_PASS=k3yb0ard!cat", "k3yb0ard!cat"),
    ('{"clientCredentials": "Zx81-Spectrum9"}', "Zx81-Spectrum9"),
    ("conf['signing_key'] = 'q8Wm2!rTz0'", "q8Wm2!rTz0"),
    ("base = 'w0nder!Land7'\nother = base\ndb.passphrase = other", "w0nder!Land7"),
])
def test_literals_of_sensitive_names(text, literal):
    assert values(text) == [("literal", literal)]


@pytest.mark.parametrize("text", [
    "title = 'w0nder!Land7'", "Note: the bypass: opened", "pwd = '${DB_PWD}'", "auth: https://a1.b2/c3", "pass = 'changeme1!'", "", "= : == ::", "if pwd == 'abc123!xyz': x",
])
def test_harmless_text(text):
    assert values(text) == []


def test_split_values_and_overlaps():
    text = "head = 'aB3$'\npwd = 'x9Y!' + 'q7Z?w' + head"
    assert ("literal", "x9Y!") in values(text) and ("literal", "q7Z?w") in values(text)
    text = 'token = "0123456789abcdef0123456789abcdef"'
    assert [kind for kind, _ in values(text)] == ["assign", "hex"]


def test_fixed_patterns_equal_plain_matching():
    pieces = ["token", "Secret", "api_key", "=", ": ", '"', "abc", "0123456789abcdef" * 2, "AKIA", "ABCDEF123456", "é", " ", "passwd='"]
    pick = random.Random(2)
    patterns = [
        ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32),
    ]
    for _ in range(2_000):
        text = "".join(pick.choices(pieces, k=12))
        plain = [(m.start(), i, m.end()) for i, (_, p, group, least) in enumerate(patterns) for m in re.finditer(p, text) if len(m[group]) >= least]
        assert [f[:3] for f in secrets(text) if f[0] != "literal"] == [(patterns[i][0], a, b) for a, i, b in sorted(plain)]


@pytest.mark.parametrize("text", ["a" * 1_000_000, "a = b + " * 100_000, "'\\" * 300_000, "pwd=" * 200_000, "k: " + " " * 1_000_000, "x = x + 'a1B!' \n" * 50_000, "= " * 400_000])
def test_long_texts_take_seconds(text):
    start = time.monotonic()
    secrets(text)
    assert time.monotonic() - start < 10


def test_table_with_nulls_and_clashing_columns(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "ü token=abcdefgh1", "x"), (3, "ü token=abcdefgh1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    found = sorted(((r.doc_id, r.text, [tuple(s)[:3] for s in r.secrets]) for r in find_secrets(docs).collect()), key=str)
    assert found == [(1, None, []), (2, "", []), *[(3, rows[2][1], [("assign", 2, 17)])] * 2]
    assert find_secrets(docs.limit(0)).collect() == []


def test_digests_of_all_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}
    rows = document_secrets(spark, folder).collect()
    assert rows and sum(r.n_hex for r in rows)
    for row in rows:
        found = secrets(texts[row.doc_id])
        fixed = [f for f in found if f[0] != "literal"]
        joined = [",".join(f"{kind}:{start}:{end}" for kind, start, end, *_ in group) for group in (fixed, found)]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(f[0] == kind for f in fixed) for kind in ("assign", "access", "hex")]
        assert (row.base_sha256, row.spans) == (hashlib.sha256(joined[0].encode()).hexdigest(), joined[1])
