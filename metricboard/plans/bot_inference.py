"""Scoring members whose bot flag is unknown from how they act.

Per member, the activity log is reduced (one distributed aggregation) to a
small behaviour profile: volume, the share of each activity type, the share
of events at night and on exact midnights, and events per active day. A
logistic regression (Spark MLlib, trained on the executors) is fitted on
members with a known flag and scores those without one.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricboard.operators.filters import COMMIT_TYPES, ISSUE_PR_TYPES
from metricboard.session import materialize

# Activity types whose shares describe a member.
PROFILE_TYPES = ISSUE_PR_TYPES + COMMIT_TYPES + ("star", "fork", "discussion-started")


def member_profiles(activities: DataFrame, members: DataFrame) -> DataFrame:
    """One feature row per member that has activity (live or not).

    The features are shares and rates, so the few exact repeats of rows are
    not removed first: that would shuffle the whole log, where grouping by
    member lets each task pre-aggregate its rows.
    """
    acts = activities.select("id", "memberid", "type", "timestamp")
    hour = F.hour("timestamp")
    agg = acts.groupBy("memberid").agg(
        F.count(F.lit(1)).alias("_n"),
        F.countDistinct(F.to_date("timestamp")).alias("_days"),
        F.avg(((hour < 6) | (hour >= 22)).cast("double")).alias("night_share"),
        F.avg((F.date_trunc("day", "timestamp") == F.col("timestamp")).cast("double")).alias(
            "midnight_share"),
        *[F.avg((F.col("type") == t).cast("double")).alias(f"share_{i}")
          for i, t in enumerate(PROFILE_TYPES)],
    )
    agg = agg.withColumn("log_events", F.log1p("_n")).withColumn(
        "per_day", F.col("_n") / F.col("_days")).drop("_n", "_days")
    m = members.select(F.col("id").alias("memberid"), "is_bot")
    return agg.join(m, "memberid")


FEATURES = ["log_events", "per_day", "night_share", "midnight_share"] + [
    f"share_{i}" for i in range(len(PROFILE_TYPES))]


def fit_bot_model(profiles: DataFrame, seed: int = 7):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = profiles.where(F.col("is_bot").isNotNull())
    # Bots are rare: weight each class by the other's share so both count equally.
    share = known.select(F.avg(F.col("is_bot").cast("double"))).first()[0] or 0.0
    weight = F.when(F.col("is_bot"), F.lit(1.0 - share)).otherwise(F.lit(share))
    train = assembler.transform(known).withColumn(
        "label", F.col("is_bot").cast("double")).withColumn("weight", weight)
    model = LogisticRegression(maxIter=50, regParam=0.01, weightCol="weight").fit(train)
    return assembler, model


def score_members(profiles: DataFrame, assembler, model) -> DataFrame:
    scored = model.transform(assembler.transform(profiles))
    return scored.select(
        F.col("memberid").alias("id"),
        vector_to_array("probability").getItem(1).alias("bot_score"),
        (F.col("prediction") == 1.0).alias("predicted_bot"),
        "is_bot",
    )


def infer_bot_flags(activities: DataFrame, members: DataFrame) -> DataFrame:
    """Scores of members with unknown flag: ``id, bot_score, predicted_bot``."""
    profiles = materialize(member_profiles(activities, members))
    assembler, model = fit_bot_model(profiles)
    return score_members(profiles.where(F.col("is_bot").isNull()), assembler, model).drop("is_bot")
