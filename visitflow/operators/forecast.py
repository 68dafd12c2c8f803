"""How likely each user is to pay within the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = dt.timedelta(days=7)
# Behaviour older than this is not looked at, so that an early week and a late one are alike.
LOOK_BACK = dt.timedelta(days=14)
FEATURES = ["sessions", "recent_sessions", "paid_sessions", "actions"]


def _instant(at: dt.datetime) -> Column:
    return F.lit(at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def user_behaviour(actions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per user known before ``as_of``: what it did up to then, and up to one week earlier.

    ``now`` and ``before`` hold the features at either time (``before`` is null for users not yet
    known then), and ``paid`` says whether the user paid in the week between. One pass over the log.
    """
    cuts = {"now": as_of, "before": as_of - HORIZON}
    paid, time = F.col("pay_category_ids").isNotNull(), F.col("action_time")
    sessions, users = [], []
    for name, cut in cuts.items():
        recent = (time >= _instant(cut - LOOK_BACK)) & (time < _instant(cut))
        sessions += [F.count_if(recent).alias(f"{name}_actions"), F.max(recent & paid).alias(f"{name}_paid"),
                     F.max(recent & (time >= _instant(cut - HORIZON))).alias(f"{name}_recent")]
        users.append(F.when(F.min("first") < _instant(cut), F.struct(*[F.log1p(c).alias(n) for n, c in zip(FEATURES, (
            F.count_if(F.col(f"{name}_actions") > 0), F.count_if(f"{name}_recent"), F.count_if(f"{name}_paid"),
            F.sum(f"{name}_actions")))])).alias(name))
    week = time >= _instant(as_of - HORIZON)
    return (actions.where(F.col("user_id").isNotNull() & (time < _instant(as_of))).groupBy("user_id", "session_id")
            .agg(F.min(time).alias("first"), F.max(week & paid).alias("paid"), *sessions)
            .groupBy("user_id").agg(*users, F.max("paid").alias("paid")))


def payment_forecast(behaviour: DataFrame) -> DataFrame:
    """``pay_chance`` of every user: the estimated chance of a payment in the seven days to come.

    ``behaviour`` comes from :func:`user_behaviour` and is read several times. The estimate is
    learned one week earlier: from what users had done by then, and whether they paid in the week
    that followed. Where nobody or everybody paid in that week, or nobody was known before it,
    each user gets that share, or one half. The result is a plain formula of the learned weights:
    a fitted model holds on to its training session, which does not always reach the executors.
    """
    learned = behaviour.where(F.col("before").isNotNull()).select(
        array_to_vector(F.array(*[F.col(f"before.{c}").cast("double") for c in FEATURES])).alias("features"),
        F.col("paid").cast("double").alias("label"))
    now = behaviour.where(F.col("now").isNotNull()).select("user_id", "now.*")
    share = learned.agg(F.avg("label").alias("share")).first()["share"]
    if share is None or share in (0.0, 1.0):
        return now.select("user_id", F.lit(0.5 if share is None else share).alias("pay_chance"))
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(learned)
    score = sum((F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, FEATURES)), F.lit(float(model.intercept)))
    return now.select("user_id", (1 / (1 + F.exp(-score))).alias("pay_chance"))
