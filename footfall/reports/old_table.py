"""Profiling reports for a v0 hit table, used to assess the data before migration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import total
from footfall.functions.numbers import value_type
from footfall.operators.upgrades import ASSET_RULE_STEPS, matches_asset_rules


def requisite_distribution(hits_df: DataFrame) -> DataFrame:
    """Count hits with ``requisite`` 1, 0 and null after each step of the asset backfill."""
    numbered_rules = list(enumerate(ASSET_RULE_STEPS, 1))
    zero_fill_step = ASSET_RULE_STEPS.index(None) + 1
    step_matches = (
        F.when(matches_asset_rules([rule]), step)
        for step, rule in numbered_rules
        if rule
    )
    flagged_at = F.when(
        matches_asset_rules(ASSET_RULE_STEPS), F.coalesce(*step_matches)
    )

    step_no, count = F.col("step_no"), F.col("count")
    flag = F.when(F.col("flagged_at") <= step_no, 1).when(step_no >= zero_fill_step, 0)
    # A zero-count placeholder row keeps all steps in the result when the table is empty.
    placeholder_df = hits_df.sparkSession.range(1).select(F.lit(0).alias("count"))
    return (
        hits_df.groupBy(flagged_at.alias("flagged_at"))
        .count()
        .unionByName(placeholder_df, allowMissingColumns=True)
        .withColumn(
            "step_no", F.explode(F.sequence(F.lit(1), F.lit(len(numbered_rules))))
        )
        .groupBy("step_no")
        .agg(
            total(F.when(flag == 1, count)).alias("n_one"),
            total(F.when(flag == 0, count)).alias("n_zero"),
            total(F.when(flag.isNull(), count)).alias("n_null"),
        )
        .orderBy("step_no")
    )


def type_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values of each string column by inferred type: null, integer, real or text."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    grouped = unpivoted_df.groupBy(
        "column_name", value_type(F.col("value")).alias("value_type")
    )
    return grouped.agg(F.count("*").alias("cnt"))
