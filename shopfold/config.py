"""Presets for weights, value tiers and churn bands.

Every operator takes these as arguments, so a caller can scale the limits to
its own data; the defaults below are the production values.
"""

from __future__ import annotations

from dataclasses import dataclass

# Event types as they appear in click data (exact text, case-sensitive).
VIEW = "view"
CART = "cart"
PURCHASE = "purchase"
REMOVE = "remove_from_cart"

# Label used as a preference or issue key when the category, brand or issue is missing.
MISSING_KEY = "unknow"

# Preference weights per event type, in hundredths (0.1, 0.2, 0.3).
PREFERENCE_WEIGHTS = {VIEW: 10, CART: 20, PURCHASE: 30}
# Rating weights per event type for the recommender (1, 3, 5).
RATING_WEIGHTS = {VIEW: 1, CART: 3, PURCHASE: 5}

# Value tier labels, in the order they are tested.
VIP = "VIP"
HIGH_VALUE = "High Value"
RECENT_BUYER = "Recent Active Buyers"
GENERAL = "General Audience"

# Churn band labels, in the order they are tested.
CHURN_VERY_HIGH = "Very High"
CHURN_HIGH = "High"
CHURN_NORMAL = "Normal"
CHURN_LOW = "Low"


@dataclass(frozen=True)
class TierLimits:
    """Thresholds of the value tier: first match wins."""

    vip_spend: float = 100000
    vip_visits: int = 100
    vip_items: int = 5
    high_value_spend: float = 50000
    recent_days: int = 15


@dataclass(frozen=True)
class ChurnLimits:
    """Day thresholds of the churn band: first match wins."""

    very_high: int = 30
    high: int = 20
    normal: int = 10


# Limits applied on every day that merges into an earlier snapshot.
DAILY_TIERS = TierLimits()
# Limits applied when a profile starts from nothing (no earlier snapshot).
FIRST_RUN_TIERS = TierLimits(vip_spend=500000, high_value_spend=100000)
DEFAULT_CHURN = ChurnLimits()

# Support contacts above this count mark a user as support-prone.
SUPPORT_PRONE_CONTACTS = 5
# Number of issue categories kept per user.
TOP_ISSUES = 3

# Recommender settings.
ALS_RANK = 10
ALS_MAX_ITER = 10
ALS_REG_PARAM = 0.1
ALS_SEED = 42
RECOMMENDATIONS = 5

# Topics of the message stream.
CLICK_TOPIC_PREFIX = "logs_data_"
CLICK_TOPICS = ("logs_data_10", "logs_data_11")
SUPPORT_TOPIC = "customer_support_logs"

# Paging limits of list views.
MAX_PAGE_SIZE = 100
