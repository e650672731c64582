"""Who draws a course's attention: PageRank over who acts on whose contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.session import checkpoint_root

DAMPING = 0.85

#: Rounds per checkpoint: enough that a round costs little more than its join, few enough for short plans.
ROUNDS = 5


def interactions(activities: DataFrame) -> DataFrame:
    """``course_id, actor_id, user_id, n``: how often one member acted on what another made."""
    known = activities.filter("course_id IS NOT NULL AND actor_id <> user_id")
    return known.groupBy("course_id", "actor_id", "user_id").agg(F.count(F.lit(1)).alias("n"))


def member_influence(activities: DataFrame, tolerance: float = 1e-6, max_rounds: int = 200) -> DataFrame:
    """One row per member who acted on someone's contribution in a course, or had one acted on.

    ``influence`` is the PageRank of the member in the course: attention flows
    from a member to those acted on, in proportion to the interactions, and the
    course's members share a base. It is positive and sums to 1 in a course.

    Members who never act would pass their attention to everyone alike. That
    changes all members' base by the same factor, so the rounds leave it out
    and each course is scaled to 1 at the end: no round needs a course-wide sum.
    Rounds end when no member's value changes by more than ``tolerance`` of itself.
    """
    checkpoint_root(activities.sparkSession)
    links = interactions(activities).checkpoint()
    made = links.groupBy("course_id", F.col("actor_id").alias("_from")).agg(F.sum("n").alias("_all"))
    shares = (
        links.withColumnRenamed("actor_id", "_from").join(made, ["course_id", "_from"])
        .select("course_id", "_from", "user_id", (DAMPING * F.col("n") / F.col("_all")).alias("_share"))
        .checkpoint()
    )
    sides = links.select("course_id", F.explode(F.array(
        F.struct(F.col("actor_id").alias("user_id"), F.col("n").alias("made"), F.lit(0).cast("long").alias("received")),
        F.struct(F.col("user_id"), F.lit(0).cast("long").alias("made"), F.col("n").alias("received")),
    )).alias("s"))
    members = sides.groupBy("course_id", "s.user_id").agg(
        F.sum("s.made").alias("interactions_made"), F.sum("s.received").alias("interactions_received")
    ).checkpoint()

    # What a member has if all attention stays in the course: close to the end, whatever the course's size.
    ranks = members.select("course_id", "user_id", F.lit(1 / (1 - DAMPING)).alias("rank"), F.lit(0.0).alias("before"))
    for _ in range(0, max_rounds, ROUNDS):
        for _ in range(ROUNDS):
            passed = shares.join(ranks.select("course_id", F.col("user_id").alias("_from"), "rank"), ["course_id", "_from"])
            kept = ranks.select("course_id", "user_id", F.lit(1.0).alias("rank"), F.col("rank").alias("before"))
            passed = passed.select("course_id", "user_id", (F.col("_share") * F.col("rank")).alias("rank"), F.lit(0.0).alias("before"))
            ranks = kept.unionByName(passed).groupBy("course_id", "user_id").agg(F.sum("rank").alias("rank"), F.sum("before").alias("before"))
        ranks = ranks.checkpoint()
        if ranks.filter(F.abs(F.col("rank") - F.col("before")) > tolerance * F.col("rank")).isEmpty():
            break
    totals = ranks.groupBy("course_id").agg(F.sum("rank").alias("_total"))
    return (
        members.join(ranks.select("course_id", "user_id", "rank"), ["course_id", "user_id"])
        .join(totals, "course_id")
        .select("course_id", "user_id", "interactions_made", "interactions_received", (F.col("rank") / F.col("_total")).alias("influence"))
    )
