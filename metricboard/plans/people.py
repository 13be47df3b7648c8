"""Which member ids belong to the same person.

Two ids are linked if the log has both under one username of one platform. The
ids of a name are linked to the smallest of them, first within shares of the name
and then across the shares, so a very common name makes as many links as it has
ids and no task sees all of them. Chains of links are followed to their end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricboard.operators.components import connected_components

#: Shares into which the ids of each name are dealt.
SHARES = 64


def folded_name() -> Column:
    """A username without spaces at its ends and in lower case."""
    return F.lower(F.trim("username"))


def name_links(activities: DataFrame, shares: int = SHARES) -> DataFrame:
    """(memberid, hub): links that join all ids of each platform and username."""
    names = activities.select("platform", folded_name().alias("name"), "memberid").where(
        "platform is not null and name <> '' and memberid is not null").distinct()
    dealt = names.withColumn("share", F.pmod(F.xxhash64("memberid"), F.lit(shares)))
    hubs = dealt.groupBy("platform", "name", "share").agg(F.min("memberid").alias("hub"), F.count("*").alias("ids"))
    inside = dealt.join(hubs.where("ids > 1"), ["platform", "name", "share"]).select("memberid", "hub")
    tops = hubs.groupBy("platform", "name").agg(F.min("hub").alias("top"), F.count("*").alias("hubs")).where("hubs > 1")
    across = hubs.join(tops, ["platform", "name"]).select(F.col("hub").alias("memberid"), F.col("top").alias("hub"))
    return inside.unionByName(across).where("memberid <> hub")


def person_groups(activities: DataFrame, members: DataFrame) -> DataFrame:
    """Each distinct member id with its person.

    ``person_id`` is the smallest id of the group, ``group_size`` the number of ids
    in it, and ``known`` tells whether the id is in the member dimension. Ids without
    a link are persons of their own; NULL ids have no row.
    """
    ids = members.select(F.col("id").alias("memberid"), F.lit(True).alias("known")).unionByName(
        activities.select("memberid", F.lit(False).alias("known"))).where("memberid is not null").groupBy(
        "memberid").agg(F.max("known").alias("known"))
    groups = connected_components(name_links(activities), "memberid", "hub")
    people = ids.join(groups, ids["memberid"] == groups["node"], "left").select(
        "memberid", F.coalesce("component", "memberid").alias("person_id"), "known")
    sizes = people.groupBy("person_id").agg(F.count("*").alias("group_size"))
    return people.join(sizes, "person_id").select("memberid", "person_id", "group_size", "known")
