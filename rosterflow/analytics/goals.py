"""Reports on which goals members choose. Members are pre-aggregated by goal set, which has low cardinality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.analytics.totals import ALL, explode_with_total
from rosterflow.functions.checks import first_matching_label
from rosterflow.functions.instants import age_in_years, utc_date
from rosterflow.functions.profile import (
    GOAL_BITS,
    serialize_goals,
    mask_to_goals,
    goals_to_mask,
)

# Minimum age of each band, in descending order.
AGE_BANDS = {"60_plus": 60, "45_59": 45, "30_44": 30, "18_29": 18, "under_18": 0}


def get_members_with_goals(member_views: DataFrame, as_of: date) -> DataFrame:
    """Return members with at least one goal, adding their ``goal_mask`` and their ``age`` as of the given date."""
    derived_cols = {
        "goal_mask": goals_to_mask("goals"),
        "age": age_in_years("date_of_birth", as_of),
    }
    return member_views.where(F.array_size("goals") > 0).withColumns(derived_cols)


def goal_age_cube(member_views: DataFrame, as_of: date) -> DataFrame:
    """Count distinct members by registration quarter, age band and goal, with subtotals labelled ``ALL``."""
    registration_date = utc_date("registered_at")
    cohort = F.format_string("%04d-Q%d", F.year("quarter"), F.quarter("quarter"))
    age_band = first_matching_label(
        {name: F.col("age") >= min_age for name, min_age in AGE_BANDS.items()},
        otherwise="unknown",
    )
    group_counts = (
        get_members_with_goals(member_views, as_of)
        .groupBy(
            F.trunc(registration_date, "quarter").alias("quarter"),
            age_band.alias("age_band"),
            "goals",
        )
        .count()
    )
    # Append ALL to every goal set so that a plain sum counts each member once per cell.
    cells = (
        group_counts.withColumn("cohort", explode_with_total(cohort))
        .withColumn("age_band", explode_with_total(F.col("age_band")))
        .withColumn("goal", F.explode(F.array_append("goals", ALL)))
        .groupBy("cohort", "age_band", "goal")
        .agg(F.sum("count").alias("member_count"))
    )
    group_total = F.max("member_count").over(Window.partitionBy("cohort", "age_band"))
    return cells.withColumn("share", F.col("member_count") / group_total)


def goal_association_rules(member_views: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for every observed association rule with a single goal as consequent."""
    mask_counts = (
        member_views.groupBy(goals_to_mask("goals").alias("held"))
        .count()
        .where("held > 0")
    )
    all_itemsets = F.sequence(F.lit(0), F.lit(sum(GOAL_BITS.values())))
    itemset_counts = (
        mask_counts.withColumn("goal_set", F.explode(all_itemsets))
        .where(_contains_subset("held", "goal_set"))
        .groupBy("goal_set")
        .agg(F.sum("count").alias("member_count"))
    )
    # The goal catalogue bounds the number of itemsets, so a map of all their counts fits in each row.
    count_lookup = itemset_counts.agg(
        F.map_from_entries(F.collect_list(F.struct("goal_set", "member_count"))).alias(
            "counts"
        )
    )
    rules = (
        count_lookup.select(
            "counts", F.explode("counts").alias("goal_set", "member_count")
        )
        .withColumn("goal", F.explode(F.lit(list(GOAL_BITS.values()))))
        .where(
            _contains_subset("goal_set", "goal") & (F.col("goal_set") != F.col("goal"))
        )
    )
    antecedent = F.col("goal_set") - F.col("goal")
    counts = F.col("counts")
    confidence = F.col("member_count") / counts[antecedent]
    return rules.select(
        serialize_goals(mask_to_goals(antecedent)).alias("antecedent"),
        serialize_goals(mask_to_goals("goal")).alias("consequent"),
        "member_count",
        (F.col("member_count") / counts[0]).alias("support"),
        confidence.alias("confidence"),
        (confidence / (counts[F.col("goal")] / counts[0])).alias("lift"),
    )


def _contains_subset(mask: str, subset: str) -> Column:
    return F.col(mask).bitwiseAND(F.col(subset)) == F.col(subset)
