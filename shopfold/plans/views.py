"""Standard reports over a warehouse folder.

Each function takes a session and the folder that holds the input tables
(``click_log``, ``support_log``, ``topic_messages``, ``prior_profiles``,
``segment_defs``, ``segment_rules``, ``memberships``) and returns a DataFrame.
Dates and other parameters are keyword arguments whose defaults follow the
shop's reporting calendar: the stored snapshot closes September 2023, the
profile run covers October and November, the recommender trains on October
and predicts on 1 November, and the serving views read the profile of
15 November.

Reports that must write (snapshots, exports, models) write below a fresh
folder inside the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfold import tables
from shopfold.functions import labels
from shopfold.functions.cleaning import parse_user_id
from shopfold.functions.cleaning import scrub_non_finite as scrub_columns
from shopfold.operators import daily as daily_ops
from shopfold.operators import aftermath, audience, baskets, carts, clean_events, explore, metrics, profiles, recommend, replay, segments, support
from shopfold.operators.daily import as_date
from shopfold.operators.unified import unified_profile as join_unified
from shopfold.plans import churn_forecast, erasure, profile_jobs, recommend_jobs, segment_jobs
from shopfold.schemas import DAILY_METRICS, UNIFIED_PROFILE
from shopfold.session import stored, work_dir
from shopfold.sources import files, keyed, lake, messages, snapshots

PRIOR_DAY = "2023-09-30"
FIRST_DAY = "2023-10-01"
LAST_DAY = "2023-11-30"
PROFILE_DAY = "2023-10-15"
SERVING_DAY = "2023-11-15"
TRAIN_START, TRAIN_END = "2023-10-01", "2023-10-31"
PREDICT_DAY = "2023-11-01"
ASSIGN_AT = "2023-11-16 00:00:00"
CHOSEN_SEGMENTS = (2, 4, 8)
RANGE_START, RANGE_END, TODAY = "2023-10-10", "2023-10-20", "2023-11-30"


def _next(day) -> dt.date:
    return as_date(day) + dt.timedelta(days=1)


# ---------------------------------------------------------------- click profiles


def daily_profile(spark: SparkSession, root: str, day=PROFILE_DAY) -> DataFrame:
    return profiles.daily_profile(tables.clicks(spark, root), day)


def activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return daily_ops.activity_summary(tables.clicks(spark, root))


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    return daily_ops.order_lines(tables.clicks(spark, root))


def session_orders(spark: SparkSession, root: str) -> DataFrame:
    return daily_ops.session_orders(tables.clicks(spark, root))


def purchase_history(spark: SparkSession, root: str, day=PROFILE_DAY) -> DataFrame:
    return daily_ops.purchase_history(tables.clicks(spark, root), day)


def category_preferences(spark: SparkSession, root: str, day=PROFILE_DAY) -> DataFrame:
    return daily_ops.category_preferences(tables.clicks(spark, root), day)


def brand_preferences(spark: SparkSession, root: str, day=PROFILE_DAY) -> DataFrame:
    return daily_ops.brand_preferences(tables.clicks(spark, root), day)


def purchase_totals(spark: SparkSession, root: str) -> DataFrame:
    return daily_ops.purchase_totals(tables.clicks(spark, root))


def value_tier(spark: SparkSession, root: str, as_of=PROFILE_DAY) -> DataFrame:
    return labels.value_tier(tables.prior_profiles(spark, root), as_of).select("user_id", "segments")


def churn_risk(spark: SparkSession, root: str, as_of=PROFILE_DAY) -> DataFrame:
    return labels.churn_risk(tables.prior_profiles(spark, root), as_of).select("user_id", "churn_risk")


def first_day_profiles(spark: SparkSession, root: str, day=FIRST_DAY) -> DataFrame:
    return profile_jobs.first_run(tables.clicks(spark, root), work_dir(spark, "click-profiles"), day)


def merge_profiles(spark: SparkSession, root: str, day=FIRST_DAY) -> DataFrame:
    return profiles.merge_profiles(tables.prior_profiles(spark, root), tables.clicks(spark, root), day)


def merge_preferences(spark: SparkSession, root: str, day=FIRST_DAY) -> DataFrame:
    return profiles.merge_preferences(tables.prior_profiles(spark, root), tables.clicks(spark, root), day)


def merge_purchase_history(spark: SparkSession, root: str, day=FIRST_DAY) -> DataFrame:
    return profiles.merge_purchase_history(tables.prior_profiles(spark, root), tables.clicks(spark, root), day)


def backfill_profiles(spark: SparkSession, root: str, start=FIRST_DAY, end=LAST_DAY) -> DataFrame:
    """Writes every day's snapshot from start to end and returns the last."""
    return profile_jobs.backfill(
        tables.clicks(spark, root), work_dir(spark, "click-profiles"), start, end,
        previous=tables.prior_profiles(spark, root),
    )


def lifetime_profiles(spark: SparkSession, root: str, as_of=LAST_DAY, prior_day=PRIOR_DAY) -> DataFrame:
    """The lifetime snapshot of ``as_of``, folded from the stored snapshot without
    writing the days in between."""
    return profile_jobs.profiles_as_of(
        tables.clicks(spark, root), tables.prior_profiles(spark, root), _next(prior_day), as_of
    )


def tier_churn_summary(spark: SparkSession, root: str, as_of=LAST_DAY, prior_day=PRIOR_DAY) -> DataFrame:
    """Only totals and labels are needed, so the fold skips histories and preferences."""
    totals = profiles.lifetime_totals(
        tables.prior_profiles(spark, root), tables.clicks(spark, root), _next(prior_day), as_of
    )
    return profiles.tier_churn_summary(totals)


def tier_churn_moves(spark: SparkSession, root: str, before="2023-10-31", after=LAST_DAY,
                     prior_day=PRIOR_DAY) -> DataFrame:
    """Customers who moved between value tiers and churn bands in a month, and those who stayed."""
    return profiles.tier_churn_moves(
        tables.prior_profiles(spark, root), tables.clicks(spark, root), _next(prior_day), before, after
    )


def flatten_orders(spark: SparkSession, root: str) -> DataFrame:
    return explore.flatten_orders(tables.prior_profiles(spark, root))


def flatten_preferences(spark: SparkSession, root: str) -> DataFrame:
    return explore.flatten_preferences(tables.prior_profiles(spark, root))


# ---------------------------------------------------------------- support and metrics


def support_summary(spark: SparkSession, root: str) -> DataFrame:
    return support.support_summary(tables.support(spark, root))


def top_issues(spark: SparkSession, root: str) -> DataFrame:
    return support.top_issues(tables.support(spark, root))


def support_profile(spark: SparkSession, root: str, as_of=SERVING_DAY) -> DataFrame:
    """Writes the month-to-date support snapshot of ``as_of`` and returns it."""
    out = work_dir(spark, "support-profiles")
    snapshots.write_snapshot(support.support_profile(tables.support(spark, root), as_of), out, as_of)
    return snapshots.read_snapshot(spark, out, as_of).drop("update_day")


def daily_click_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_click_metrics(tables.clicks(spark, root))


def daily_support_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_support_metrics(tables.support(spark, root))


def _metrics(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Daily metrics, of the days from ``start`` to ``end`` only if given: the range
    filters both logs, since it could not pass the full join of their metrics."""
    logs = tables.clicks(spark, root), tables.support(spark, root)
    return metrics.daily_user_metrics(*(daily_ops.rows_in_days(log, start, end) for log in logs))


def daily_user_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Writes the metrics partitioned by date (a rerun replaces its days) and returns them."""
    out = work_dir(spark, "daily-metrics")
    (
        _metrics(spark, root)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(out)
    )
    return spark.read.schema(DAILY_METRICS).parquet(out).select(*DAILY_METRICS.fieldNames())


def support_issue_trends(spark: SparkSession, root: str) -> DataFrame:
    return support.issue_trends(tables.support(spark, root))


def metrics_in_range(spark: SparkSession, root: str, start=RANGE_START, end=RANGE_END, today=TODAY) -> DataFrame:
    return metrics.metrics_in_range(_metrics(spark, root, start, end), start, end, today)


def metric_series(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metric_series(_metrics(spark, root))


def behaviour_totals(spark: SparkSession, root: str, start=RANGE_START, end=RANGE_END, today=TODAY) -> DataFrame:
    return metrics.behaviour_totals(metrics.metrics_in_range(_metrics(spark, root, start, end), start, end, today))


def segment_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """How each segment behaves day by day: active members, buyers, spend and contacts."""
    return metrics.segment_metrics(
        _metrics(spark, root), tables.memberships(spark, root), tables.segment_defs(spark, root)
    )


def user_dashboard(spark: SparkSession, root: str, segment_id: int = 4, start="2023-10-25", end="2023-11-05",
                   today=TODAY) -> DataFrame:
    """Daily figures of one segment's members, served from the stored metrics table."""
    stored = daily_user_metrics(spark, root)
    wanted = segments.chosen_members(tables.memberships(spark, root), [segment_id])
    return metrics.metrics_in_range(stored, start, end, today, wanted).select(
        "user_id", "date", "daily_total_visits", "daily_total_view", "daily_total_add_to_cart",
        "daily_total_purchase", "daily_total_spend",
    )


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Exports the daily metrics as CSV and reads them back."""
    out = work_dir(spark, "metrics-csv")
    rows = _metrics(spark, root)
    files.export_csv(rows, out)
    return files.read_csv(spark, out, DAILY_METRICS)


# ---------------------------------------------------------------- unified profile


def unified_profile(spark: SparkSession, root: str, as_of=SERVING_DAY, prior_day=PRIOR_DAY) -> DataFrame:
    clicks_side = lifetime_profiles(spark, root, as_of, prior_day)
    return join_unified(clicks_side, support.support_profile(tables.support(spark, root), as_of), as_of)


def _rule_profiles(spark: SparkSession, root: str, as_of) -> DataFrame:
    """Unified profiles with empty order histories, which no segment rule can compare."""
    clicks_side = profile_jobs.profiles_as_of(
        tables.clicks(spark, root), tables.prior_profiles(spark, root), _next(PRIOR_DAY), as_of, history=False
    )
    return join_unified(clicks_side, support.support_profile(tables.support(spark, root), as_of), as_of)


def _listed_profiles(spark: SparkSession, root: str, as_of) -> DataFrame:
    """Unified profiles with empty histories and preferences, for lists that show neither."""
    totals = profiles.lifetime_totals(
        tables.prior_profiles(spark, root), tables.clicks(spark, root), _next(PRIOR_DAY), as_of
    )
    nested = ("purchase_history", "category_preferences", "brand_preferences")
    clicks_side = totals.withColumns({c: F.lit(None).cast(UNIFIED_PROFILE[c].dataType) for c in nested})
    return join_unified(clicks_side, support.support_profile(tables.support(spark, root), as_of), as_of)


def publish_profiles(spark: SparkSession, root: str, as_of=SERVING_DAY) -> DataFrame:
    """Publishes the unified profile and reads it back."""
    target = work_dir(spark, "published-profiles")
    unified = unified_profile(spark, root, as_of)
    files.publish_documents(unified, target)
    return files.read_documents(spark, target, UNIFIED_PROFILE)


# ---------------------------------------------------------------- segments


def filter_by_rule(spark: SparkSession, root: str, as_of=SERVING_DAY) -> DataFrame:
    return segments.filter_by_rule(_rule_profiles(spark, root, as_of), tables.segment_rules(spark, root))


def filter_by_rules(spark: SparkSession, root: str, as_of=SERVING_DAY) -> DataFrame:
    return segments.filter_by_rules(_rule_profiles(spark, root, as_of), tables.segment_rules(spark, root))


def assign_segments(spark: SparkSession, root: str, as_of=SERVING_DAY, at=ASSIGN_AT) -> DataFrame:
    return segments.assign_segments(
        _rule_profiles(spark, root, as_of), tables.segment_defs(spark, root), tables.segment_rules(spark, root), at
    )


def insert_new_members(spark: SparkSession, root: str, as_of=SERVING_DAY, at=ASSIGN_AT) -> DataFrame:
    return segments.insert_new_members(tables.memberships(spark, root), assign_segments(spark, root, as_of, at))


def refresh_memberships(spark: SparkSession, root: str, as_of=SERVING_DAY, at=ASSIGN_AT) -> DataFrame:
    """Writes the refreshed memberships as a new snapshot and returns it."""
    return segment_jobs.refresh_segments(
        _rule_profiles(spark, root, as_of),
        tables.memberships(spark, root),
        tables.segment_defs(spark, root),
        tables.segment_rules(spark, root),
        at,
        work_dir(spark, "memberships"),
    )


def refresh_chosen_segments(
    spark: SparkSession, root: str, ids=(3, 8, 9, 11), as_of=SERVING_DAY, at=ASSIGN_AT
) -> DataFrame:
    """After an edit of the segments ``ids``: their members anew, all other members as stored."""
    return segment_jobs.refresh_chosen_segments(
        _rule_profiles(spark, root, as_of),
        tables.memberships(spark, root),
        tables.segment_defs(spark, root),
        tables.segment_rules(spark, root),
        ids,
        at,
        work_dir(spark, "memberships"),
    )


def segment_membership_changes(spark: SparkSession, root: str, as_of=SERVING_DAY, at=ASSIGN_AT) -> DataFrame:
    """Users who joined or left each segment in the refresh, for auditing rule edits."""
    return segments.membership_changes(tables.memberships(spark, root), refresh_memberships(spark, root, as_of, at))


def prune_memberships(spark: SparkSession, root: str) -> DataFrame:
    return segments.prune_memberships(tables.memberships(spark, root), tables.segment_defs(spark, root))


def user_segment_lists(spark: SparkSession, root: str) -> DataFrame:
    return segments.user_segment_lists(tables.memberships(spark, root))


def attach_segments(spark: SparkSession, root: str, as_of=SERVING_DAY) -> DataFrame:
    return segments.attach_segments(
        _listed_profiles(spark, root, as_of), tables.memberships(spark, root), tables.segment_defs(spark, root)
    )


def profiles_in_segments(spark: SparkSession, root: str, ids=CHOSEN_SEGMENTS, as_of=SERVING_DAY) -> DataFrame:
    return segments.profiles_in_segments(
        _listed_profiles(spark, root, as_of), tables.memberships(spark, root), ids
    ).select("user_id")


def audience_size(spark: SparkSession, root: str, ids=CHOSEN_SEGMENTS, size: int = 10,
                  as_of=SERVING_DAY) -> DataFrame:
    return segments.audience_size(_listed_profiles(spark, root, as_of), tables.memberships(spark, root), ids, size)


def segment_added_reach(spark: SparkSession, root: str, ids=CHOSEN_SEGMENTS) -> DataFrame:
    """How many more users a message to the chosen segments would reach with one further segment."""
    return audience.added_reach(stored(audience.segment_bitmaps(tables.memberships(spark, root)), "audience"), ids)


def segment_sizes(spark: SparkSession, root: str, as_of=SERVING_DAY, at=ASSIGN_AT) -> DataFrame:
    return segments.segment_sizes(refresh_memberships(spark, root, as_of, at), tables.segment_defs(spark, root))


def scrub_non_finite(spark: SparkSession, root: str) -> DataFrame:
    return scrub_columns(tables.support(spark, root))


def lookup_profiles(spark: SparkSession, root: str, segment_id: int = 4, as_of=SERVING_DAY) -> DataFrame:
    """Only the requested users' clicks, contacts and stored profiles are summarised."""
    members = tables.memberships(spark, root)
    wanted = members.where(F.col("segment_id") == segment_id).select("user_id").distinct()
    clicks, prior = (
        table(spark, root).join(wanted, "user_id", "left_semi") for table in (tables.clicks, tables.prior_profiles)
    )
    clicks_side = profile_jobs.profiles_as_of(clicks, prior, _next(PRIOR_DAY), as_of)
    contacts = tables.support(spark, root).join(
        wanted.withColumnRenamed("user_id", "_wanted"), parse_user_id(F.col("user_id")) == F.col("_wanted"), "left_semi"
    )
    support_side = support.support_profile(contacts, as_of)
    return explore.lookup_profiles(join_unified(clicks_side, support_side, as_of), members, wanted)


def serve_profiles(spark: SparkSession, root: str, segment_id: int = 4, as_of=SERVING_DAY) -> DataFrame:
    """The profiles of requested users from a table stored once a day for lookups, not from the logs."""
    path = work_dir(spark, "served-profiles")
    keyed.write_keyed(unified_profile(spark, root, as_of), path, "user_id")
    members = tables.memberships(spark, root)
    wanted = members.where(F.col("segment_id") == segment_id).select("user_id").distinct()
    return explore.lookup_profiles(keyed.read_keys(wanted, path, "user_id"), members, wanted)


def page_profiles(spark: SparkSession, root: str, page: int = 3, size: int = 10, as_of=SERVING_DAY) -> DataFrame:
    return explore.page_profiles(_listed_profiles(spark, root, as_of), page, size)


def segment_profile_page(spark: SparkSession, root: str, ids=CHOSEN_SEGMENTS, page: int = 1, size: int = 10,
                         as_of=SERVING_DAY) -> DataFrame:
    return explore.segment_profile_page(
        _listed_profiles(spark, root, as_of), tables.memberships(spark, root), tables.segment_defs(spark, root),
        ids, page, size,
    )


# ---------------------------------------------------------------- analysis and upkeep


def clean_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Writes the clean clicks by date and the unusable rows to a quarantine table; returns the clean ones."""
    clicks, out = tables.clicks(spark, root), work_dir(spark, "clean-clicks")
    clean_events.quarantined(clicks).write.parquet(f"{out}/quarantine")
    # Rebalancing gives each date few files, and a date with many rows several tasks.
    dated = lake.with_date_parts(clean_events.clean_clicks(clicks)).hint("rebalance", *lake.PARTITIONS)
    lake.write_lake(dated, f"{out}/clicks")
    return lake.read_lake(spark, f"{out}/clicks", clicks.schema).select(*clicks.columns)


def open_carts(spark: SparkSession, root: str) -> DataFrame:
    return carts.open_carts(tables.clicks(spark, root))


def bought_together(spark: SparkSession, root: str, as_of=LAST_DAY) -> DataFrame:
    return baskets.bought_together(lifetime_profiles(spark, root, as_of))


def support_aftermath(spark: SparkSession, root: str, start="2023-10-08", end="2023-11-23") -> DataFrame:
    """Contacts whose week before and week after both lie within the click log."""
    return aftermath.support_aftermath(tables.support(spark, root), tables.clicks(spark, root), start, end)


def erase_users(spark: SparkSession, root: str, segment_id: int = 4) -> DataFrame:
    """Erases the members of the segment that collects privacy requests from all tables."""
    members = tables.memberships(spark, root)
    known = {
        tables.CLICK_LOG: tables.clicks(spark, root),
        tables.SUPPORT_LOG: tables.support(spark, root),
        tables.PRIOR_PROFILES: tables.prior_profiles(spark, root),
        tables.MEMBERSHIPS: members,
    }
    return erasure.erase_users(known, members.where(F.col("segment_id") == segment_id), work_dir(spark, "erased"))


def predict_churn(spark: SparkSession, root: str, as_of=SERVING_DAY) -> DataFrame:
    """Trains on the weeks before ``as_of`` and gives each customer's chance of staying away after it."""
    return churn_forecast.predict_churn(
        tables.prior_profiles(spark, root), tables.clicks(spark, root), tables.support(spark, root),
        _next(PRIOR_DAY), as_of, work_dir(spark, "churn-model"),
    )


# ---------------------------------------------------------------- recommendations


def interaction_ratings(spark: SparkSession, root: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    return recommend.interaction_ratings(tables.clicks(spark, root), start, end)


def active_users(spark: SparkSession, root: str, day=PREDICT_DAY) -> DataFrame:
    return recommend.active_users(tables.clicks(spark, root), day)


def popular_products(spark: SparkSession, root: str, day=PREDICT_DAY, k: int = 5) -> DataFrame:
    return recommend.popular_products(tables.clicks(spark, root), day, k)


def cold_start_users(spark: SparkSession, root: str, day=PREDICT_DAY, start=TRAIN_START,
                     end=TRAIN_END) -> DataFrame:
    clicks = tables.clicks(spark, root)
    known = recommend.interaction_ratings(clicks, start, end).select("user_id").distinct()
    return recommend.cold_start_users(recommend.active_users(clicks, day), known)


def fallback_recommendations(spark: SparkSession, root: str, day=PREDICT_DAY, k: int = 5) -> DataFrame:
    clicks = tables.clicks(spark, root)
    return recommend.fallback_recommendations(
        cold_start_users(spark, root, day), recommend.popular_products(clicks, day, k)
    )


def _trained(spark: SparkSession, root: str, start=TRAIN_START, end=TRAIN_END):
    path = work_dir(spark, "recommender")
    model = recommend_jobs.train(tables.clicks(spark, root), start, end, path)
    return model, path


def train_recommender(spark: SparkSession, root: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    """Trains and saves the model; returns the user factors of the saved model."""
    model, path = _trained(spark, root, start, end)
    if model is None:
        return spark.createDataFrame([], "user_id bigint, features array<float>")
    return recommend.user_factors(recommend.load_model(path))


def recommend_known_users(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    model, path = _trained(spark, root)
    if model is None:
        return spark.createDataFrame([], "user_id bigint, recommendations array<bigint>")
    return recommend.recommend_known_users(recommend.load_model(path), k)


def evaluate_recommender(spark: SparkSession, root: str, start=PREDICT_DAY, end=LAST_DAY, k: int = 5) -> DataFrame:
    """How many purchases of the month after training the recommendations and the popular list foresaw."""
    clicks = tables.clicks(spark, root)
    truth = recommend.purchased_pairs(clicks, start, end)
    popular = recommend.popular_products(clicks, TRAIN_END, k)
    model, path = _trained(spark, root)
    if model is None:
        lists = spark.createDataFrame([], "user_id bigint, recommendations array<bigint>")
    else:
        lists = recommend.recommend_known_users(recommend.load_model(path), k, truth)
    return recommend.evaluate(lists, truth, popular)


def all_recommendations(spark: SparkSession, root: str, day=PREDICT_DAY, k: int = 5) -> DataFrame:
    """Trains and saves, then reloads the model and publishes every user's list."""
    model, path = _trained(spark, root)
    if model is None:
        return spark.createDataFrame([], "user_id bigint, recommendations array<bigint>")
    return recommend_jobs.predict(tables.clicks(spark, root), day, path, work_dir(spark, "recommendations"), k)


# ---------------------------------------------------------------- messages and replay


def route_topics(spark: SparkSession, root: str) -> DataFrame:
    return messages.route_topics(tables.messages(spark, root)).select(
        "kind", "topic", "partition", "offset", "key", "value"
    )


def decode_clicks(spark: SparkSession, root: str) -> DataFrame:
    routed = messages.route_topics(tables.messages(spark, root), {"click": ("logs_data_10", "logs_data_11")})
    return messages.decode_clicks(routed)


def decode_support(spark: SparkSession, root: str) -> DataFrame:
    routed = messages.route_topics(tables.messages(spark, root), {"support": ("customer_support_logs",)})
    return messages.decode_support(routed)


def encode_click_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages.encode_click_messages(tables.clicks(spark, root))


def encode_support_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages.encode_support_messages(tables.support(spark, root))


def day_manifest(spark: SparkSession, root: str) -> DataFrame:
    return replay.day_manifest(tables.clicks(spark, root))


def slice_day(spark: SparkSession, root: str, day=PROFILE_DAY, after=0, size: int = 10000) -> DataFrame:
    return replay.slice_day(tables.clicks(spark, root), day, after, size)
