"""Distinct users per service over any range of days, from small daily summaries.

A distinct count cannot be added up over days, but a sketch of the users can be
merged.  So the log is read once per day, and every range is answered from the
stored summaries.
"""

from __future__ import annotations

from datetime import timedelta
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormancy.functions import date_lit
from dormancy.operators.activity import counted_logins, name_key
from dormancy.policy import Policy

# Sketches of 2^13 registers: a standard error of about 1 %.
SKETCH_SIZE = 13


def daily_users(logins: DataFrame, p: Policy) -> DataFrame:
    """One summary per service name and login day: ``name_key, login_date, logins, users`` (a sketch)."""
    rows = counted_logins(logins, p)
    day = F.to_date("loginstamp").alias("login_date")
    return rows.groupBy(name_key("spentityid", p.ignore_case).alias("name_key"), day).agg(
        F.count(F.lit(1)).alias("logins"), F.hll_sketch_agg("userid", SKETCH_SIZE).alias("users")
    )


def users_by_range(daily: DataFrame, p: Policy, ranges: Sequence[int] = (7, 30, 90, 180)) -> DataFrame:
    """Logins and estimated distinct users of the last ``days`` days before a run at midnight.

    Returns ``name_key, days, logins, users`` for every service and range with a
    login.  ``logins`` is exact; a user who came on several days counts once.
    """
    if p.as_of.time() != p.as_of.min.time():
        raise ValueError("daily summaries answer ranges that end at midnight")
    today = p.as_of.date()
    recent = daily.where(
        (F.col("login_date") >= date_lit(today - timedelta(days=max(ranges)))) & (F.col("login_date") < date_lit(today))
    )
    covers = [F.when(F.col("login_date") >= date_lit(today - timedelta(days=n)), F.lit(n)) for n in sorted(ranges)]
    spread = recent.withColumn("days", F.explode(F.array_compact(F.array(*covers))))
    return spread.groupBy("name_key", "days").agg(
        F.sum("logins").alias("logins"), F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users")
    )
