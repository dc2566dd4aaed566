"""Column expressions shared by the operators: weights, labels, cleaning and rules."""

from shopfold.functions.cleaning import parse_user_id, scrub_non_finite, without_nan
from shopfold.functions.labels import churn_risk_label, value_tier_label
from shopfold.functions.weights import event_weight

__all__ = [
    "churn_risk_label",
    "event_weight",
    "parse_user_id",
    "scrub_non_finite",
    "value_tier_label",
    "without_nan",
]
