"""Schemas of inputs and outputs.

Times are wall-clock timestamps without a zone (``TimestampNTZType``) in the
tables; message payloads are decoded into session-zone timestamps, which the
session keeps at UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

ITEM = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
    ]
)

ORDER = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_timestamp", T.TimestampNTZType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("items", T.ArrayType(ITEM)),
    ]
)

HISTORY = T.ArrayType(ORDER)
PREFERENCES = T.MapType(T.StringType(), T.DoubleType())
ISSUES = T.MapType(T.StringType(), T.LongType())


def _fields(spec: str) -> list[T.StructField]:
    out = []
    for part in spec.split(","):
        name, kind = part.split()
        out.append(T.StructField(name, _TYPES[kind]))
    return out


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "ts": T.TimestampType(),
    "ntz": T.TimestampNTZType(),
    "date": T.DateType(),
    "bool": T.BooleanType(),
    "binary": T.BinaryType(),
}

# The nine click fields carried by a message (no row id).
CLICK_FIELDS = T.StructType(
    _fields(
        "event_time ts, event_type string, product_id bigint, category_id bigint, "
        "category_code string, brand string, price double, user_id bigint, user_session string"
    )
)

# A click table with its source row id.
CLICKS = T.StructType([T.StructField("event_id", T.LongType())] + list(CLICK_FIELDS.fields))

SUPPORT = T.StructType(
    _fields(
        "event_time ts, user_id string, interaction_type string, issue_category string, "
        "resolution_status string, satisfaction_score double"
    )
)

MESSAGES = T.StructType(
    _fields(
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp ts, timestampType int"
    )
)

CLICK_PROFILE = T.StructType(
    _fields(
        "user_id bigint, first_visit_timestamp ntz, last_visit_timestamp ntz, "
        "last_purchase_date ntz, last_active_date ntz, total_visits bigint, "
        "total_items_purchased bigint, total_spend double"
    )
    + [
        T.StructField("purchase_history", HISTORY),
        T.StructField("category_preferences", PREFERENCES),
        T.StructField("brand_preferences", PREFERENCES),
    ]
    + _fields("segments string, churn_risk string, update_day date")
)

UNIFIED_PROFILE = T.StructType(
    list(CLICK_PROFILE.fields)
    + _fields(
        "total_support_interactions bigint, total_calls bigint, total_chats bigint, "
        "total_tickets bigint, last_support_interaction_time ntz, "
        "avg_satisfaction_score double, support_prone_flag bool"
    )
    + [T.StructField("most_frequent_issue_category", ISSUES)]
)

# The sixteen profile fields that list and lookup views serve.
SERVED_FIELDS = [
    "user_id",
    "first_visit_timestamp",
    "last_visit_timestamp",
    "last_purchase_date",
    "last_active_date",
    "total_visits",
    "purchase_history",
    "total_items_purchased",
    "total_spend",
    "update_day",
    "segments",
    "churn_risk",
    "category_preferences",
    "brand_preferences",
    "total_support_interactions",
    "avg_satisfaction_score",
]

DAILY_METRICS = T.StructType(
    _fields(
        "user_id bigint, date date, daily_total_event bigint, daily_total_visits bigint, "
        "daily_total_view bigint, daily_total_add_to_cart bigint, daily_total_purchase bigint, "
        "daily_total_spend double, daily_total_interaction bigint, "
        "daily_average_satisfaction double"
    )
)

MEMBERS = T.StructType(_fields("user_id bigint, segment_id bigint, assigned_at ntz"))

# Columns whose rule values are dates (midnight of YYYY-MM-DD).
TIME_FIELDS = frozenset(
    {
        "first_visit_timestamp",
        "last_visit_timestamp",
        "last_purchase_date",
        "last_active_date",
        "update_day",
        "last_support_interaction_time",
    }
)

# Map columns a rule can reach into with ``column.key``.
MAP_FIELDS = frozenset({"category_preferences", "brand_preferences", "most_frequent_issue_category"})
