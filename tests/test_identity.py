"""Visitors joined across id changes, against union-find; ids and hits are made up for the tests."""

import random

import pytest

from goalpath.operators.identity import connected_components, person_activity, unify_visitors


def union_find(pairs):
    parent = {}

    def top(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent[top(a)] = top(b)
    groups = {}
    for x in parent:
        groups.setdefault(top(x), set()).add(x)
    return sorted(map(sorted, groups.values()))


def groups_of(df):
    groups = {}
    for r in df.collect():
        groups.setdefault(r.component, set()).add(r.node)
    return sorted(map(sorted, groups.values()))


@pytest.mark.parametrize("pairs", [
    [(i, i + 1) for i in range(400)],
    [(0, i) for i in range(1, 300)] + [(500, 501), (501, 500), (500, 501)],
    [(random.Random(i).randrange(400), random.Random(-i - 1).randrange(400)) for i in range(220)],
    [(7, 7)], [],
])
def test_components_equal_union_find(spark, pairs):
    found = groups_of(connected_components(spark.createDataFrame(pairs, "a long, b long")))
    assert found == [g for g in union_find(pairs) if len(g) > 1]


def test_people_join_within_a_merchant_only(spark):
    ids = spark.createDataFrame([("m", "9"), ("m", "10"), ("m", "10"), ("n", "9"), ("m", "5"), (None, "1"), ("m", None), ("m", "")], "merchant string, uid string")
    links = spark.createDataFrame([("m", "9", "30"), ("m", "30", "10"), ("m", "5", ""), ("m", "5", None), ("n", "8", "7"), (None, "1", "2")],
                                  "merchant string, uid string, earlier_uid string")
    people = unify_visitors(ids, links)
    assert sorted(map(tuple, people.collect())) == [
        ("m", "10", "10"), ("m", "30", "10"), ("m", "5", "5"), ("m", "9", "10"), ("n", "7", "7"), ("n", "8", "7"), ("n", "9", "9"),
    ]
    hits = spark.createDataFrame([(1, "m", "9", 50), (2, "m", "10", 20), (3, "n", "9", 7), (4, None, "9", 1)], "hit_id long, merchant string, uid string, log_time long")
    found = {(r.merchant, r.person): tuple(r)[2:] for r in person_activity(hits, people).collect()}
    assert found == {("m", "10"): (3, 2, 20, 50), ("m", "5"): (1, 0, None, None), ("n", "7"): (2, 0, None, None), ("n", "9"): (1, 1, 7, 7)}
