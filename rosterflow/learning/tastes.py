"""Member segmentation for targeted messaging, and goal recommendations, both based on goals and age."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.analytics.goals import get_members_with_goals
from rosterflow.functions.profile import GOAL_BITS, all_goals, serialize_goals
from rosterflow.learning.classifier import Classifier, feature
from rosterflow.sources.folders import materialize

_DEFAULT_AGE = 40
_MAX_AGE = 100
# Feature scaling: an age difference of this many years has the same weight as one goal.
_YEARS_PER_GOAL = 50


def segment_members(
    member_views: DataFrame, as_of: date, num_segments: int = 4, num_inits: int = 3
) -> DataFrame:
    """Cluster members who have goals into segments by goals and age, using k-means.

    There are only a few thousand distinct points, so k-means runs on those, weighted by member count. A single random
    initialization can converge to a poor local optimum, so the best of ``num_inits`` runs is used.
    """
    goal_indicators = (
        F.array_contains("goals", goal).cast("double") for goal in GOAL_BITS
    )
    scaled_age = (
        F.least(F.coalesce("age", F.lit(_DEFAULT_AGE)), F.lit(_MAX_AGE))
        / _YEARS_PER_GOAL
    )
    members = get_members_with_goals(member_views, as_of).withColumn(
        "point", F.array(*goal_indicators, scaled_age)
    )
    points = materialize(members.groupBy("point").count())
    if points.isEmpty():
        segmented = members.withColumn("segment", F.lit(0))
    else:
        # The default solver fails with fewer points than clusters, and too few initialization steps can miss a cluster.
        kmeans = KMeans(
            k=num_segments, solver="row", initSteps=num_segments, maxIter=100
        )
        kmeans.setWeightCol("count").setPredictionCol("segment")
        # At most 31 goal sets x 101 ages. A single sorted partition makes the initialization, and therefore
        # the segments, deterministic regardless of input partitioning and order.
        weighted_points = (
            points.coalesce(1)
            .sortWithinPartitions("point")
            .withColumn("features", array_to_vector("point"))
        )
        models = (
            kmeans.setSeed(seed).fit(weighted_points) for seed in range(num_inits)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        segmented = best_model.transform(
            members.withColumn("features", array_to_vector("point"))
        )
    return segmented.select(
        "id", serialize_goals("goals").alias("goals"), "age", "segment"
    )


def suggest_goals(member_views: DataFrame, as_of: date, is_test: Column) -> DataFrame:
    """For each member with goals, score every goal from their age and other goals, and flag the top unselected one."""
    decade = F.when(F.isnull("age"), -1).otherwise(
        F.floor(F.least("age", F.lit(_MAX_AGE)) / 10)
    )
    members = materialize(
        get_members_with_goals(member_views, as_of).select(
            "id", is_test.alias("is_test"), "goal_mask", decade.alias("decade")
        )
    )
    classifier = Classifier.train(
        _explode_by_goal(members.where(~F.col("is_test"))), shrinkage=1.0
    )

    scores = classifier.score(
        _explode_by_goal(members.select("goal_mask", "decade").distinct()), "score"
    )
    rank_window = Window.partitionBy("goal_mask", "decade").orderBy(
        "label", F.desc("score"), "place"
    )
    ranked = scores.withColumn(
        "is_suggested", (F.row_number().over(rank_window) == 1) & ~F.col("label")
    )
    # Safe to broadcast: goal sets x decades x goals is under 2,000 rows, regardless of member count.
    return members.join(F.broadcast(ranked), ["goal_mask", "decade"]).select(
        "id",
        "goal",
        "is_test",
        F.col("label").alias("is_held"),
        "score",
        "is_suggested",
    )


def _explode_by_goal(profiles: DataFrame) -> DataFrame:
    """Explode to one row per profile and goal, labelled by whether the goal is selected. Features do not leak the label."""
    target_bit = F.expr("shiftleft(1, place)")
    other_goals_mask = F.col("goal_mask").bitwiseAND(F.bitwise_not(target_bit))
    features = F.array(
        feature("goal", "goal"),
        feature("decade", "goal", "decade"),
        feature("other goals", "goal", other_goals_mask),
        feature("no other goal", other_goals_mask == 0),
        *(
            feature(other_goal, "goal", other_goals_mask.bitwiseAND(bit))
            for other_goal, bit in GOAL_BITS.items()
        ),
    )
    exploded = profiles.select("*", F.posexplode(all_goals()).alias("place", "goal"))
    return exploded.withColumns(
        {"label": F.col("goal_mask").bitwiseAND(target_bit) != 0, "features": features}
    )
