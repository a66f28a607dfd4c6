"""Groups unclassified user agents into product families and proposes crawler rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import most_frequent
from footfall.functions.evaluation import evaluate_once
from footfall.functions.text import ascii_lower, char_ngrams
from footfall.learning.robots import robot_signals
from footfall.operators.classify import classify_robot
from footfall.operators.lookup import Lookup
from footfall.operators.rules import RobotRule
from footfall.sources.workspace import pin

# Matches a product name in a user agent, such as `Firefox` in `Firefox/120.0`.
_PRODUCT_NAME_PATTERN = r"[A-Za-z][\w.-]*+"

_SHARE_COLUMNS = [
    "direct_share",
    "asset_share",
    "robots_txt_share",
    "feed_share",
    "error_share",
]
_MIN_PATTERN_LENGTH = 3


def agent_family(agent: Column) -> Column:
    """Extract a user agent's lowercase product name without its version, or an empty string.

    In order of precedence, this is the product following ``compatible``, the last product in a
    browser-style user agent, or the first word.
    """
    patterns = [
        f".*?compatible; *({_PRODUCT_NAME_PATTERN}(?: {_PRODUCT_NAME_PATTERN})?)",
        f"Mozilla/.* ({_PRODUCT_NAME_PATTERN})/",
        f".*?({_PRODUCT_NAME_PATTERN})",
    ]
    return F.lower(
        F.regexp_replace(agent, rf"(?s)\A(?:{'|'.join(patterns)})?.*", "$1$2$3")
    )


def discover_robot_agents(
    log_df: DataFrame,
    rules: Sequence[RobotRule],
    min_hits: int = 20,
    min_addresses: int = 3,
) -> DataFrame:
    """Return one row per product family among hits that match no crawler rule, robots first.

    Human visitors follow links, and their browsers fetch assets. ``acts_like`` is therefore
    ``scanner``, ``feed reader`` or ``crawler`` if a family rarely sends a referrer and either
    rarely fetches assets or requests ``/robots.txt``. Other families are labelled ``browser``, or
    ``too rare`` if there is too little data to classify them.

    For robots, ``proposed_pattern`` is the pattern for a new ``agent`` rule. It is null if that
    rule would also match a browser.
    """
    agent_rules = [rule for rule in rules if rule.field == "agent"]
    signals = robot_signals()
    clients_df = pin(
        _filter_unclassified(log_df, [rule for rule in rules if rule.field != "agent"])
        .groupBy("agent", "ipnr")
        .agg(
            F.count("*").alias("hits"),
            *(F.count_if(signals[name]).alias(name) for name in _SHARE_COLUMNS),
        )
    )
    # Aggregate first so that each distinct user agent is parsed once rather than once per hit.
    totals_df = clients_df.groupBy("agent").agg(
        *(F.sum(name).alias(name) for name in ["hits", *_SHARE_COLUMNS])
    )
    agents_df = pin(
        _filter_unclassified(pin(totals_df), agent_rules)
        .withColumn("family", evaluate_once(agent_family(F.col("agent"))))
        .filter(F.col("family") != "")
    )
    is_rare = (F.col("hits") < min_hits) | (F.col("addresses") < min_addresses)
    families_df = pin(
        _aggregate_families(agents_df, clients_df).withColumn(
            "acts_like", _classify_behaviour(is_rare)
        )
    )
    proposals_df = families_df.join(
        _find_safe_patterns(families_df, agents_df), "family", "left"
    )
    return proposals_df.orderBy(F.isnull("proposed_pattern"), F.desc("hits"), "family")


def _filter_unclassified(df: DataFrame, rules: Sequence[RobotRule]) -> DataFrame:
    return (
        classify_robot(df, rules).filter(F.isnull("rule_id")).drop("robot", "rule_id")
    )


def _aggregate_families(agents_df: DataFrame, clients_df: DataFrame) -> DataFrame:
    address_counts_df = (
        Lookup(agents_df.select("agent", "family"), "agent")
        .join(clients_df.select("agent", "ipnr"), "inner")
        .groupBy("family")
        .agg(F.count_distinct("ipnr").alias("addresses"))
    )
    metrics_df = agents_df.groupBy("family").agg(
        F.count("*").alias("agents"),
        F.sum("hits").alias("hits"),
        *((F.sum(name) / F.sum("hits")).alias(name) for name in _SHARE_COLUMNS),
        most_frequent(F.col("agent"), F.col("hits")).alias("top_agent"),
    )
    return address_counts_df.join(metrics_df, "family")


def _classify_behaviour(is_rare: Column) -> Column:
    renders_pages = (F.col("asset_share") > 0.05) & (F.col("robots_txt_share") < 0.01)
    return (
        F.when(is_rare, "too rare")
        .when((F.col("direct_share") < 0.8) | renders_pages, "browser")
        .when(F.col("error_share") > 0.5, "scanner")
        .when(F.col("feed_share") > 0.5, "feed reader")
        .otherwise("crawler")
    )


def _find_safe_patterns(families_df: DataFrame, agents_df: DataFrame) -> DataFrame:
    """Return the robot family names that are not a substring of any browser user agent."""
    family = F.col("family")
    acts_like = F.col("acts_like")
    browser_lookup = Lookup(
        families_df.filter(acts_like == "browser").select(family), "family"
    )
    browser_agents_df = browser_lookup.join(agents_df, "left_semi").select(
        ascii_lower(F.col("agent")).alias("text")
    )
    robots_df = families_df.filter(
        ~acts_like.isin("browser", "too rare")
        & (F.length(family) >= _MIN_PATTERN_LENGTH)
    )
    # Use each name's prefix as the join key, so only user agents with that n-gram are searched.
    prefix_lookup = Lookup(
        robots_df.select(family, family.substr(1, _MIN_PATTERN_LENGTH).alias("run")),
        "run",
    )
    ngrams = F.explode(
        F.array_distinct(char_ngrams(F.col("text"), _MIN_PATTERN_LENGTH))
    )
    unsafe_df = prefix_lookup.join(
        browser_agents_df.withColumn("run", ngrams),
        "inner",
        where=F.contains("text", family),
    )
    safe_df = robots_df.select(family).exceptAll(unsafe_df.select(family))
    return safe_df.withColumn("proposed_pattern", family)
