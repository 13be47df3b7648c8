"""Telling bots from people by how they act, with every score from a model that never saw the member.

Bots repeat themselves: the same titles, the same minute of the day, many repositories.
A member's profile holds how much of its activity falls on its most frequent title,
minute and repository, and how many different ones it has, besides volume and kinds
of activity. Members are dealt into folds, and each fold is scored by a model that was
fitted on the known flags of the others. So the scores of members with a known flag
tell how well the method does on members whose flag it doesn't know.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricboard.plans.bot_inference import PROFILE_TYPES
from metricboard.session import materialize

FOLDS = 5
#: What a member can repeat, each counted by value.
HABITS = ("title", "minute", "channel", "type", "day")


def behaviour(events: DataFrame, members: DataFrame) -> DataFrame:
    """``member_id``, ``is_bot`` and ``profile`` of each member, also without events.

    ``events`` has ``event_id, member_id, type, timestamp, channel, title``; rows with
    one event id count once. Values are counted for each member and value first, so a
    member with very many events is spread over many tasks.
    """
    once = events.dropDuplicates(["event_id"]).select(
        "member_id", "title", F.date_format("timestamp", "HH:mm").alias("minute"), "channel", "type",
        F.to_date("timestamp").cast("string").alias("day"), (F.dayofweek("timestamp").isin(1, 7)).cast("int").alias("weekend"))
    counted = once.unpivot(["member_id", "weekend"], list(HABITS), "habit", "value").groupBy("member_id", "habit", "value").agg(
        F.count("*").alias("n"), F.sum("weekend").alias("weekend"))
    of = lambda habit, what: F.when(F.col("habit") == habit, what)
    total = F.sum(of("type", F.col("n")))
    known = F.col("value").isNotNull()
    features = [F.log1p(total), F.sum(of("type", F.col("weekend"))) / total]
    for habit in HABITS:
        named = F.sum(of(habit, F.when(known, F.col("n"))))
        features += [F.max(of(habit, F.when(known, F.col("n")))) / named, F.count(of(habit, F.when(known, F.lit(1)))) / named,
                     F.log1p(F.count(of(habit, F.when(known, F.lit(1)))))]
    features += [F.sum(of("type", F.when(F.col("value") == kind, F.col("n")).otherwise(0))) / total for kind in PROFILE_TYPES]
    profiles = counted.groupBy("member_id").agg(F.transform(F.array(*features), lambda x: F.coalesce(x, F.lit(0.0))).alias("seen"))
    silent = F.array_repeat(F.lit(0.0), len(features))
    return members.select("member_id", "is_bot").join(profiles, "member_id", "left").select(
        "member_id", "is_bot", F.coalesce("seen", silent).alias("profile"))


def cross_fitted_scores(profiles: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Bot scores from 0 to 1, each from a model without the member's own fold.

    ``predicted_bot`` is true from 0.5 on. If the other folds hold no known bot or no
    known person, nothing can be learned, and the score is the share of known bots, or 0.
    """
    names = [f"x{k}" for k in range(len(profiles.select("profile").first()[0]))] if profiles.take(1) else ["x0"]
    table = materialize(profiles.select(
        "member_id", "is_bot", F.pmod(F.xxhash64("member_id"), F.lit(folds)).alias("fold"),
        *[F.col("profile")[k].alias(name) for k, name in enumerate(names)]))
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(table)
    known = {(r.fold, r.is_bot): r["count"] for r in table.where("is_bot is not null").groupBy("fold", "is_bot").count().collect()}
    scored = None
    for fold in range(folds):
        people, bots = (sum(n for (k, flag), n in known.items() if k != fold and flag is kind) for kind in (False, True))
        own = vectors.where(F.col("fold") == fold)
        if people and bots:
            # Bots are rarer, and both kinds count equally.
            weight = F.when(F.col("is_bot"), F.lit(people / (people + bots))).otherwise(F.lit(bots / (people + bots)))
            training = vectors.where((F.col("fold") != fold) & F.col("is_bot").isNotNull()).withColumns(
                {"label": F.col("is_bot").cast("double"), "weight": weight})
            model = LogisticRegression(maxIter=100, regParam=0.01, weightCol="weight").fit(training)
            own = model.transform(own).withColumn("bot_score", vector_to_array("probability")[1])
        else:
            own = own.withColumn("bot_score", F.lit(bots / max(people + bots, 1)))
        own = own.select("member_id", "is_bot", "bot_score", (F.col("bot_score") >= 0.5).alias("predicted_bot"))
        scored = own if scored is None else scored.unionByName(own)
    return scored


def balanced_accuracy(scored: DataFrame) -> float | None:
    """Mean share of bots and of people that are told right, over the known flags; None without both kinds."""
    rates = [r[1] for r in scored.where("is_bot is not null").groupBy("is_bot").agg(
        F.avg((F.col("predicted_bot") == F.col("is_bot")).cast("double"))).collect()]
    return sum(rates) / 2 if len(rates) == 2 else None
