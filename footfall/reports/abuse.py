"""Reports on abusive traffic: its sources, coordinated scanners and rule effectiveness."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.aggregates import most_frequent
from footfall.functions.http import is_error
from footfall.functions.times import HOUR, period_index
from footfall.operators.classify import count_blocklist_matches
from footfall.operators.default_rules import default_rogue_rules
from footfall.operators.graph import connected_components
from footfall.operators.lookup import Lookup
from footfall.operators.rules import (
    ROGUE_FIELDS,
    RogueRuleSet,
    matches_any,
    matching_rule_ids,
    get_match_column,
)
from footfall.operators.similarity import find_similar_sets
from footfall.sources.workspace import pin


def default_probe_paths(log_df: DataFrame) -> DataFrame:
    """Count total and unflagged hits for each path that matches the built-in probe rules."""
    probes_df = log_df.filter(matches_any(default_rogue_rules().inline))
    return probes_df.groupBy("path").agg(
        F.count("*").alias("cnt"), F.count_if(F.col("rogue") == 0).alias("unflagged")
    )


def rogue_rule_usage(log_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return match statistics per rogue rule.

    A rule with no ``hits`` is unused, and a rule with no ``sole_hits`` is redundant.
    """
    rules = RogueRuleSet.from_table(rules_df)

    # Prefilter with the cheap combined predicate, then evaluate individual rules on the matches.
    blocklist_df = count_blocklist_matches(
        log_df.select("id", "t", *ROGUE_FIELDS), rules, "listings"
    )
    matched_df = pin(
        rules.match_by_path(blocklist_df, "rule_ids")
        .filter(
            matches_any(rules.inline) | (F.col("listings") + F.size("rule_ids") > 0)
        )
        .groupBy(*ROGUE_FIELDS, "listings", "rule_ids")
        .agg(F.count("*").alias("hits"), F.max("t").alias("last_t"))
        .withColumn("rule_ids", F.concat("rule_ids", matching_rule_ids(rules.inline)))
    )

    is_sole_match = F.size("rule_ids") + F.col("listings") == 1
    agg_exprs = [
        F.sum("hits").alias("hits"),
        F.sum(F.when(is_sole_match, F.col("hits"))).alias("sole_hits"),
        F.count_distinct("ipnr").alias("addresses"),
        F.max("last_t").alias("last_t"),
    ]
    rule_matches_df = matched_df.withColumn("rule_id", F.explode_outer("rule_ids"))
    usage_df = rule_matches_df.groupBy("rule_id").agg(*agg_exprs)
    for field in rules.block_lists:
        value_stats_df = matched_df.groupBy(
            get_match_column(field).alias("pattern")
        ).agg(*agg_exprs)
        blocklist_df = rules.listed.filter(F.col("field") == field).join(
            value_stats_df, "pattern"
        )
        usage_df = usage_df.union(blocklist_df.select(*usage_df.columns))
    all_rules_df = rules_df.select("rule_id").join(usage_df, "rule_id", "left")
    return all_rules_df.fillna(0, ["hits", "sole_hits", "addresses"])


def blocklist_candidates(
    log_df: DataFrame, rules_df: DataFrame, min_hits: int = 10
) -> DataFrame:
    """Find unblocked IPs with at least ``min_hits`` rogue hits and a rogue share of 50% or more."""
    rogue_path = F.col("rogue_path")
    hits_df = log_df.withColumn(
        "rogue_path", F.when(F.col("rogue") == 1, F.col("path"))
    )
    path_stats_df = hits_df.groupBy("ipnr", rogue_path).agg(
        F.count("*").alias("hits"),
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
    )
    is_rogue = rogue_path.isNotNull()
    blocked_ips_df = rules_df.filter(
        (F.col("field") == "ipnr") & (F.col("kind") == "equals") & F.isnull("only_path")
    )
    return (
        path_stats_df.groupBy("ipnr")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum(F.when(is_rogue, F.col("hits"))).alias("rogue_hits"),
            F.count(rogue_path).alias("rogue_paths"),
            F.min(F.when(is_rogue, F.col("first_t"))).alias("first_t"),
            F.max(F.when(is_rogue, F.col("last_t"))).alias("last_t"),
            most_frequent(rogue_path, F.col("hits")).alias("top_path"),
        )
        .filter(
            (F.col("rogue_hits") >= min_hits)
            & (2 * F.col("rogue_hits") >= F.col("hits"))
        )
        .join(
            blocked_ips_df.select(F.col("pattern").alias("ipnr")), "ipnr", "left_anti"
        )
    )


def request_bursts(
    log_df: DataFrame, window_seconds: int = 60, min_rate: int = 20
) -> DataFrame:
    """Find IPs whose peak request count in a sliding window is at least ``min_rate``."""
    t, rate = F.col("t"), F.col("rate")
    # Partition by IP and hour so that each hour is sorted independently. Rows near the end of an
    # hour are replicated into the next one so that its trailing windows are complete.
    hour_buckets = F.explode(
        F.sequence(period_index(t, HOUR), period_index(t + window_seconds - 1, HOUR))
    )
    trailing_window = (
        Window.partitionBy("ipnr", "hour")
        .orderBy("t")
        .rangeBetween(1 - window_seconds, 0)
    )
    return (
        log_df.groupBy("ipnr", "t")
        .count()
        .withColumn("hour", hour_buckets)
        .withColumn("rate", F.sum("count").over(trailing_window))
        .filter(F.col("hour") == period_index(t, HOUR))
        .groupBy("ipnr")
        .agg(
            F.max(rate).alias("peak_hits"),
            most_frequent(t, rate).alias("peak_t"),
            F.sum(F.when(rate >= min_rate, F.col("count"))).alias("burst_hits"),
            F.sum("count").alias("hits"),
        )
        .filter(F.col("peak_hits") >= min_rate)
    )


def probes(log_df: DataFrame) -> DataFrame:
    """Return the IP and path of each probe, i.e. each rogue hit with an error status."""
    return log_df.filter((F.col("rogue") == 1) & is_error(F.col("status"))).select(
        "ipnr", "path"
    )


def similar_scanners(
    log_df: DataFrame, threshold: Fraction = Fraction(3, 5), min_paths: int = 5
) -> DataFrame:
    """Find all pairs of IPs that probe similar sets of paths, and so likely run the same tool."""
    pairs_df = find_similar_sets(
        probes(log_df).toDF("owner", "item"), threshold, min_paths
    )
    return pairs_df.toDF("ipnr_a", "ipnr_b", "shared_paths", "similarity")


def scanner_campaigns(log_df: DataFrame, max_addresses: int = 10) -> DataFrame:
    """Group probing IPs into campaigns: connected components linked by shared rare paths.

    Each campaign is labelled with its smallest IP. Paths probed by more than ``max_addresses``
    IPs are too common to indicate a link and produce no edges.
    """
    probe_counts_df = pin(probes(log_df).groupBy("ipnr", "path").count())
    rare_paths_df = (
        probe_counts_df.groupBy("path")
        .agg(F.min("ipnr").alias("target"), F.count("*").alias("addresses"))
        .filter(F.col("addresses").between(2, max_addresses))
    )
    # Linking a path's IPs to one representative gives the same components as linking all pairs.
    edges_df = (
        Lookup(rare_paths_df, "path")
        .join(probe_counts_df, "inner")
        .select(F.col("ipnr").alias("source"), "target")
    )
    components_df = connected_components(
        edges_df.filter(F.col("source") != F.col("target"))
    )
    scanners_df = pin(
        probe_counts_df.groupBy("ipnr")
        .agg(F.sum("count").alias("probes"))
        .join(components_df.withColumnRenamed("node", "ipnr"), "ipnr", "left")
        .withColumn("component", F.coalesce("component", "ipnr"))
    )
    campaigns_df = scanners_df.groupBy("component").agg(
        F.min("ipnr").alias("campaign"), F.count("*").alias("campaign_size")
    )
    return Lookup(campaigns_df, "component").join(scanners_df).drop("component")
