"""Event weights (preferences and ratings)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_weight(event_type: Column, weights: Mapping[str, int | float], default=0) -> Column:
    """Weight of an event by its exact type; any other or NULL type weighs ``default``."""
    expr = None
    for kind, weight in weights.items():
        expr = (F.when(event_type == kind, F.lit(weight)) if expr is None
                else expr.when(event_type == kind, F.lit(weight)))
    return expr.otherwise(F.lit(default))


def weight_events(clicks, weights: Mapping[str, int | float], name: str = "score"):
    """Adds the weight of each event as a column; no row is dropped."""
    return clicks.withColumn(name, event_weight(F.col("event_type"), weights))
