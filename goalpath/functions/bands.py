"""Display bands for a signed Matthews correlation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strength_label(mcc: Column) -> Column:
    """none from 0, weak from 0.1, strong from 0.25, very strong from 0.5; NULL below 0."""
    return (
        F.when(mcc >= 0.5, "very strong")
        .when(mcc >= 0.25, "strong")
        .when(mcc >= 0.1, "weak")
        .when(mcc >= 0, "none")
    )


def heat_class(mcc: Column) -> Column:
    """0..5 after rounding to two places (half away from zero), cut strictly above each bound."""
    r = F.round(mcc, 2)
    return (
        F.when(r > 0.5, 5).when(r > 0.4, 4).when(r > 0.3, 3).when(r > 0.2, 2).when(r > 0.05, 1)
        .otherwise(0).cast("int")
    )
