"""The conversation trie against one built turn by turn, on turns made up for the tests."""

import hashlib
import random

from goalpath.llm import conversations
from goalpath.llm.conversations import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(talks):
    """Nodes of conversations given as lists of (role, text)."""
    members = {}
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = {}
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(o[: len(n)] == n and len(o) > len(n) for o in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(talks[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out[min(ids), len(node)] = parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()
    return out


def found(df):
    rows = df.collect()
    out = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch):
    pick = random.Random(4)
    talks = {i * 7: [(pick.choice(["user", "bot"]), pick.choice(["a", "b c", ""])) for _ in range(pick.choice([0, 1, 2, 3, 3, 9]))] for i in range(300)}
    for copy in range(100):
        talks[5_000 + copy] = talks[7 * 3] = [("user", "hello there")] * 5
    rows = [(i, n, *turn) for i, turns in talks.items() for n, turn in enumerate(turns)]
    pick.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    monkeypatch.setattr(conversations, "SHARD_ROWS", 50)
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)) == expected(talks)


def test_nulls_repeated_rows_and_other_columns(spark):
    rows = [(1, None, None, "x"), (1, 3, "user", None), (2, 1, "", "x"), (2, 2, "user", ""), (None, 1, "user", "lost"), (3, 1, "u", "y"), (3, 1, "u", "y")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS depth", "'?' AS path")
    talks = {1: [("", "x"), ("user", "")], 2: [("", "x"), ("user", "")], 3: [("u", "y"), ("u", "y")]}
    assert found(prefix_trie(turns)) == expected(talks)


def test_no_conversations_and_a_very_long_one(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    long = spark.range(20_000).selectExpr("id % 2 AS conv_id", "id AS turn", "'user' AS role", "'two words' AS text")
    nodes = found(prefix_trie(long))
    assert len(nodes) == 10_001 and nodes[0, 0][4] == 20_000 and nodes[0, 10_000][1] == 2
