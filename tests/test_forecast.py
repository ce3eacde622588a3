"""Goal chances against a solved linear system, and how well likely buyers are told from others."""

import numpy as np
import pytest
from helpers import sf_dir

from goalpath.operators import forecast
from goalpath.operators import visits as V
from goalpath.plans import forecast_jobs, jobs

EXIT = '"EXIT"'
GOAL = '"etype=click|name_attr=place_order"'.replace("|", forecast.KEY_SEPARATOR)
DAY = forecast.DAY_MS
NOW = 100 * DAY


def solved(edges):
    """The chance of every node, from one system of equations over all nodes."""
    nodes = {key: i for i, key in enumerate(sorted({(e.merchant, e.url1, e.event1) for e in edges}, key=str))}
    goal = [event.strip('"').split(forecast.KEY_SEPARATOR)[-1] == "name_attr=place_order" for _, _, event in nodes]
    left, right = np.eye(len(nodes)), np.array(goal, float)
    for e in edges:
        source = nodes[e.merchant, e.url1, e.event1]
        if e.event2 != EXIT and not goal[source]:
            left[source, nodes[e.merchant, e.url2, e.event2]] -= e.num_pairs / e.num_source
    return dict(zip(nodes, np.linalg.solve(left, right), strict=True))


def chances(rows):
    return {(r.merchant, r.url, r.event): r.goal_chance for r in rows.collect()}


def test_goal_chances_of_a_small_graph(spark):
    rows = [
        ("m", "/a", '"x"', "/a", '"x"', 8, 10), ("m", "/a", '"x"', None, '"y"', 1, 10), ("m", "/a", '"x"', EXIT, EXIT, 1, 10),
        ("m", None, '"y"', "/a", GOAL, 1, 2), ("m", None, '"y"', "/a", '"x"', 1, 2),
        ("m", "/a", GOAL, "/end", '"z"', 1, 1), ("m", "/end", '"z"', EXIT, EXIT, 1, 1),
        ("other", "/a", '"x"', EXIT, EXIT, 3, 3),
    ]
    edges = spark.createDataFrame(rows, "merchant string, url1 string, event1 string, url2 string, event2 string, num_pairs long, num_source long")
    found = chances(forecast.goal_chances(edges))
    # From /a half of the visits that move on leave; the others reach the goal or come back.
    assert found == pytest.approx({
        ("m", "/a", '"x"'): 1 / 3, ("m", None, '"y"'): 2 / 3, ("m", "/a", GOAL): 1.0, ("m", "/end", '"z"'): 0.0, ("other", "/a", '"x"'): 0.0,
    }, abs=1e-8)
    assert found["m", "/end", '"z"'] == found["other", "/a", '"x"'] == 0
    assert forecast.goal_chances(edges.limit(0)).count() == 0


def test_rare_nodes_are_left_out_first(spark):
    rows = [(i, i + 1, 0.5) for i in range(40)] + [(i, forecast.LEFT, 0.5) for i in range(40)] + [(40, forecast.REACHED, 1.0)]
    moves, passed = forecast.without_passed_nodes(spark.createDataFrame(rows, "source long, node long, weight double"))
    assert moves.count() == 0 and sum(p.select("source").distinct().count() for p in passed) == 41


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_goal_chances_solve_the_equations(spark, scale):
    edges = V.transition_graph(jobs.visit_events(spark, sf_dir(scale))).collect()
    assert chances(forecast_jobs.goal_chance_by_page(spark, sf_dir(scale))) == pytest.approx(solved(edges), abs=1e-7)


def visits(spark, rows):
    return spark.createDataFrame(rows, "merchant string, uid string, log_time long, url string, etype string, name_attr string")


def test_only_visitors_without_an_earlier_order_are_scored(spark):
    rows = [
        ("m", "new", NOW - 1, "/", "pageview", None), ("m", "bought", NOW - 5, "/", "click", "place_order"),
        ("m", "later", NOW, "/", "pageview", None), ("m", None, NOW - 1, "/", "pageview", None),
        ("m", "buys", NOW - 2 * DAY, None, None, None), ("m", "buys", NOW, "/", "click", "place_order"),
    ]
    found = {r.uid: r.score for r in forecast.likely_buyers(visits(spark, rows), NOW).collect()}
    assert found == {"new": 0.0, "buys": 0.0}
    assert forecast.likely_buyers(visits(spark, rows[:0]), NOW).count() == 0


def test_later_and_repeated_rows_change_no_score(spark):
    rows = [("m", f"u{i}", NOW - (31 + i % 25) * DAY, "/", "pageview", None) for i in range(60)]
    rows += [("m", f"u{i}", NOW - 20 * DAY, "/", "click", "place_order") for i in range(0, 60, 5)]
    later = [("m", f"u{i}", NOW + DAY, "/", "click", "place_order") for i in range(1, 60, 5)]
    before = {r.uid: r.score for r in forecast.likely_buyers(visits(spark, rows), NOW).collect()}
    after = {r.uid: r.score for r in forecast.likely_buyers(visits(spark, later + rows[::-1] + rows[:9]), NOW).collect()}
    assert len(before) == 48 and after == pytest.approx(before)
    assert len(set(before.values())) > 1 and all(0 <= score <= 1 for score in before.values())


def test_buyers_score_higher_than_others(spark):
    data = sf_dir("sf0.1")
    now = forecast_jobs.NOW_MS
    orders = jobs.visit_events(spark, data).where(f"name_attr = 'place_order' AND log_time >= {now} AND log_time < {now + 30 * DAY}")
    buyers = {(r.merchant, r.uid) for r in orders.select("merchant", "uid").distinct().collect()}
    scores = {(r.merchant, r.uid): r.score for r in forecast_jobs.likely_buyers(spark, data).collect()}
    high = np.array([s for who, s in scores.items() if who in buyers])
    low = np.array([s for who, s in scores.items() if who not in buyers])
    assert len(high) >= 20
    assert np.mean((high[:, None] > low) + 0.5 * (high[:, None] == low)) >= 0.85
