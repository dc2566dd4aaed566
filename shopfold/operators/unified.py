"""The unified profile: lifetime click profile joined with the month-to-date support profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfold import config
from shopfold.operators.daily import as_date
from shopfold.schemas import HISTORY, ISSUES, PREFERENCES, UNIFIED_PROFILE


def apply_profile_defaults(df: DataFrame, as_of) -> DataFrame:
    """Typed defaults for the side a user lacks.

    Counts and spend 0, collections empty, tier General Audience, flag false,
    ``update_day`` as_of. Times, churn risk and satisfaction stay NULL.
    """
    zero = F.lit(0).cast("bigint")
    defaults = {
        "total_visits": zero,
        "total_items_purchased": zero,
        "total_spend": F.lit(0.0),
        "purchase_history": F.array().cast(HISTORY),
        "category_preferences": F.create_map().cast(PREFERENCES),
        "brand_preferences": F.create_map().cast(PREFERENCES),
        "segments": F.lit(config.GENERAL),
        "update_day": F.lit(as_date(as_of)),
        "total_support_interactions": zero,
        "total_calls": zero,
        "total_chats": zero,
        "total_tickets": zero,
        "support_prone_flag": F.lit(False),
        "most_frequent_issue_category": F.create_map().cast(ISSUES),
    }
    cols = []
    for field in UNIFIED_PROFILE.fields:
        c = F.col(field.name)
        if field.name in defaults:
            c = F.coalesce(c, defaults[field.name])
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def unified_profile(click_profile: DataFrame, support_profile: DataFrame, as_of) -> DataFrame:
    """One row per user on either side; both sides are keyed by user, one row each."""
    support_side = support_profile.drop("total_resolved_issues", "total_unresolved_issues")
    return apply_profile_defaults(click_profile.join(support_side, "user_id", "full"), as_of)
