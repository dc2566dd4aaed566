"""Support-contact aggregates: per-user summary, top issues and the month-to-date profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfold import config
from shopfold.functions.cleaning import parse_user_id, without_nan
from shopfold.operators.daily import as_date, rows_in_days


def contacts(support: DataFrame) -> DataFrame:
    """Support rows keyed by an integer user id; rows without a readable id are left out."""
    return support.withColumn("user_id", parse_user_id(F.col("user_id"))).where(
        F.col("user_id").isNotNull()
    )


def support_rollup(support: DataFrame, label: str = config.MISSING_KEY,
                   prone_above: int = config.SUPPORT_PRONE_CONTACTS) -> DataFrame:
    """Per user: the summary counts plus ``_issues``, the user's (contacts, category)
    pairs sorted by contacts descending, then category.

    One partial aggregation per (user, issue category) and one per user, so the
    summary and the issue ranking share a scan and a shuffle. A user has at
    most a handful of categories, so ``_issues`` is small.
    """
    kind = F.col("interaction_type")
    status = F.col("resolution_status")
    score = without_nan(F.col("satisfaction_score"))
    per_issue = (
        contacts(support)
        .withColumn("issue_category", F.coalesce("issue_category", F.lit(label)))
        .groupBy("user_id", "issue_category")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(kind == "call").alias("calls"),
            F.count_if(kind == "chat").alias("chats"),
            F.count_if(kind == "ticket").alias("tickets"),
            F.count_if(status == "resolved").alias("resolved"),
            F.count_if(status == "unresolved").alias("unresolved"),
            F.max("event_time").alias("last"),
            F.sum(score).alias("score_sum"),
            F.count(score).alias("score_n"),
        )
    )
    scored = F.sum("score_n")
    return per_issue.groupBy("user_id").agg(
        F.sum("n").alias("total_support_interactions"),
        F.sum("calls").alias("total_calls"),
        F.sum("chats").alias("total_chats"),
        F.sum("tickets").alias("total_tickets"),
        F.sum("resolved").alias("total_resolved_issues"),
        F.sum("unresolved").alias("total_unresolved_issues"),
        F.max("last").alias("last_support_interaction_time"),
        F.when(scored > 0, F.sum("score_sum") / scored).alias("avg_satisfaction_score"),
        (F.sum("n") > prone_above).alias("support_prone_flag"),
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("neg"), "issue_category", F.col("n").alias("contacts"))))
        .alias("_issues"),
    )


SUMMARY_COLUMNS = [
    "user_id",
    "total_support_interactions",
    "total_calls",
    "total_chats",
    "total_tickets",
    "total_resolved_issues",
    "total_unresolved_issues",
    "last_support_interaction_time",
    "avg_satisfaction_score",
    "support_prone_flag",
]


def support_summary(support: DataFrame, prone_above: int = config.SUPPORT_PRONE_CONTACTS) -> DataFrame:
    """Per user: contacts in total, by channel and by resolution, last contact, mean score
    (NaN and NULL ignored) and the support-prone flag."""
    return support_rollup(support, prone_above=prone_above).select(*SUMMARY_COLUMNS)


def _issue_counts(support: DataFrame, label: str) -> DataFrame:
    return (
        contacts(support)
        .withColumn("issue_category", F.coalesce("issue_category", F.lit(label)))
        .groupBy("user_id", "issue_category")
        .agg(F.count(F.lit(1)).alias("contacts"))
    )


def _ranked_issues(support: DataFrame, n: int, label: str) -> DataFrame:
    """Per user, the n most frequent categories (ties by name) as a sorted array.

    A user has at most a handful of categories, so the per-user array is small;
    the sort key is (contacts descending, name ascending).
    """
    return (
        _issue_counts(support, label)
        .groupBy("user_id")
        .agg(
            F.slice(
                F.sort_array(F.collect_list(F.struct((-F.col("contacts")).alias("neg"), "issue_category",
                                                     "contacts"))),
                1,
                n,
            ).alias("top")
        )
    )


def top_issues(support: DataFrame, n: int = config.TOP_ISSUES, label: str = config.MISSING_KEY) -> DataFrame:
    """Rows (user_id, issue_rank, issue_category, contacts) for each user's top n issues."""
    return _ranked_issues(support, n, label).select(
        "user_id", F.posexplode("top").alias("pos", "t")
    ).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("issue_rank"),
        F.col("t.issue_category").alias("issue_category"),
        F.col("t.contacts").alias("contacts"),
    )


def month_to_date(support: DataFrame, as_of) -> DataFrame:
    """Support rows from the first of ``as_of``'s month to ``as_of`` inclusive."""
    day = as_date(as_of)
    return rows_in_days(support, day.replace(day=1), day)


def support_profile(support: DataFrame, as_of, n: int = config.TOP_ISSUES,
                    label: str = config.MISSING_KEY) -> DataFrame:
    """Month-to-date support profile per user: the summary plus a map of the top issues."""
    rolled = support_rollup(month_to_date(support, as_of), label)
    top = F.slice("_issues", 1, n)
    issues = F.map_from_entries(F.transform(top, lambda t: F.struct(t["issue_category"], t["contacts"])))
    return rolled.select(*SUMMARY_COLUMNS, issues.alias("most_frequent_issue_category"))


def issue_trends(support: DataFrame) -> DataFrame:
    """Contacts per week (from Monday), issue category and channel, with the share resolved
    and the mean of the known scores. Contacts of unknown users count too."""
    return support.groupBy(
        F.to_date(F.date_trunc("week", "event_time")).alias("week_start"),
        F.coalesce("issue_category", F.lit("unknow")).alias("issue_category"),
        "interaction_type",
    ).agg(
        F.count("*").alias("contacts"),
        F.avg(F.coalesce((F.col("resolution_status") == "resolved").cast("double"), F.lit(0.0))).alias("resolution_rate"),
        F.avg(without_nan(F.col("satisfaction_score"))).alias("mean_satisfaction"),
    )
