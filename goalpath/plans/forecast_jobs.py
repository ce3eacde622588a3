"""Ready-made jobs that tell what visitors are likely to do next.

Like the jobs in :mod:`goalpath.plans.jobs`, each takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goalpath.operators import forecast
from goalpath.plans.jobs import transition_graph, visit_events

#: 2026-10-31 00:00 UTC.
NOW_MS = 1793404800000


def goal_chance_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every page event, the chance that a visit now there still leads to an order before it ends."""
    return forecast.goal_chances(transition_graph(spark, data_dir))


def likely_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors who haven't ordered by the end of October 2026, scored by the chance of an order in 30 days."""
    return forecast.likely_buyers(visit_events(spark, data_dir), NOW_MS)
