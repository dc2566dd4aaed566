"""Each customer's chance of staying away, learned from what earlier customers did.

The past is cut at several dates. For every date, what was known of each customer by then
is paired with whether they stayed away in the days after it. A logistic regression
learns from all these pairs and is applied to what is known today.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfold.operators.daily import as_date, rows_in_days, user_clicks
from shopfold.operators.profiles import lifetime_totals
from shopfold.operators.support import contacts
from shopfold.session import stored

# Days without a click after which a customer counts as gone.
HORIZON = 15
# Recent activity is counted over these many days.
RECENT_DAYS = (3, 7, 15)
# Cuts of the past that the model learns from, each HORIZON days before the next.
CUTS = 2


def _since(time: Column, day: dt.date) -> Column:
    """Days from ``time`` to the end of ``day`` on a logarithmic scale; a missing time counts as a year ago."""
    end = F.lit(day + dt.timedelta(1)).cast("timestamp").cast("double")
    return F.log1p(F.coalesce((end - time.cast("timestamp").cast("double")) / 86400, F.lit(365.0)))


def customer_features(previous: DataFrame, clicks: DataFrame, support: DataFrame, start, day) -> DataFrame:
    """What is known of every customer by the end of ``day``: one row each, with churn_risk and numbers.

    ``previous`` is the snapshot of the day before ``start``.
    """
    day = as_date(day)
    known = lifetime_totals(previous, clicks, start, day)
    first = day - dt.timedelta(max(RECENT_DAYS) - 1)
    date = F.to_date("event_time")

    def recent(days: int) -> Column:
        return date > F.lit(day - dt.timedelta(days))

    per_day = user_clicks(clicks, first, day).groupBy("user_id", date.alias("event_time")).agg(F.count("*").alias("n"))
    active = per_day.groupBy("user_id").agg(
        *[F.log1p(F.count_if(recent(n)).cast("double")).alias(f"days_{n}") for n in RECENT_DAYS],
        *[F.log1p(F.sum(F.when(recent(n), F.col("n")).otherwise(0)).cast("double")).alias(f"clicks_{n}") for n in RECENT_DAYS],
    )
    asked = rows_in_days(contacts(support), first, day).groupBy("user_id").agg(
        F.log1p(F.count("*").cast("double")).alias("contacts"),
        F.log1p(F.count_if(F.col("resolution_status") == "unresolved").cast("double")).alias("unresolved"),
    )
    numbers = {
        "since_visit": _since(F.col("last_visit_timestamp"), day),
        "since_purchase": _since(F.col("last_purchase_date"), day),
        "since_first_visit": _since(F.col("first_visit_timestamp"), day),
        **{c: F.log1p(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("double"))
           for c in ("total_visits", "total_items_purchased", "total_spend")},
    }
    rows = known.select("user_id", "churn_risk", *[v.alias(k) for k, v in numbers.items()])
    return rows.join(active, "user_id", "left").join(asked, "user_id", "left").fillna(0.0)


def past_outcomes(previous: DataFrame, clicks: DataFrame, support: DataFrame, start, as_of) -> DataFrame:
    """Customers at each cut of the past, with ``left`` 1 where no click followed within HORIZON days.

    Cuts before ``start`` are left out. Nothing after ``as_of`` is read.
    """
    rows = None
    for cut in range(1, CUTS + 1):
        day = as_date(as_of) - dt.timedelta(cut * HORIZON)
        if day < as_date(start):
            break
        stayed = user_clicks(clicks, day + dt.timedelta(1), day + dt.timedelta(HORIZON)).select("user_id").distinct()
        then = customer_features(previous, clicks, support, start, day)
        then = then.join(stayed.withColumn("left", F.lit(0.0)), "user_id", "left").fillna(1.0, ["left"])
        rows = then if rows is None else rows.unionByName(then)
    if rows is None:
        raise ValueError(f"no past to learn from: {as_of} is less than {HORIZON} days after {start}")
    return rows


def train(examples: DataFrame, path: str) -> PipelineModel | None:
    """Fits and saves the model; None, and nothing saved, unless some customers left and some stayed."""
    if examples.select("left").distinct().count() < 2:
        return None
    names = [c for c in examples.columns if c not in ("user_id", "churn_risk", "left")]
    steps = [VectorAssembler(inputCols=names, outputCol="features"),
             LogisticRegression(labelCol="left", regParam=0.01, maxIter=100)]
    Pipeline(stages=steps).fit(examples).write().save(path)
    # The fitted model refers to the session through its training summary and so cannot be sent
    # to executors once the session has observed a query; the saved one has no summary.
    return PipelineModel.load(path)


def predict_churn(previous: DataFrame, clicks: DataFrame, support: DataFrame, start, as_of, path: str) -> DataFrame:
    """Per customer of ``as_of``: the fixed churn band and the chance of no click in the HORIZON days after.

    The model is saved to ``path``. Where all past customers did the same, that share (0 or 1)
    is everyone's chance, and without past customers it is one half.
    """
    examples = stored(past_outcomes(previous, clicks, support, start, as_of), "churn-examples")
    today = customer_features(previous, clicks, support, start, as_of)
    model = train(examples, path)
    if model is None:
        share = examples.agg(F.avg("left")).first()[0]
        return today.select("user_id", "churn_risk", F.lit(0.5 if share is None else share).alias("churn_probability"))
    chance = vector_to_array("probability")[1]
    return model.transform(today).select("user_id", "churn_risk", chance.alias("churn_probability"))
