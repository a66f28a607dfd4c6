"""Reports that detect referrer spam and spoofed crawlers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import total
from footfall.functions.evaluation import evaluate_once
from footfall.functions.hosts import host_domain
from footfall.functions.http import referrer_host
from footfall.functions.text import ascii_lower
from footfall.functions.times import period_start
from footfall.operators.classify import flag_rogue
from footfall.operators.lookup import Lookup
from footfall.operators.rules import RogueRuleSet
from footfall.operators.scope import is_robot
from footfall.operators.visits import SESSION_GAP_SECONDS
from footfall.schema import VISITOR_KEY_COLUMNS
from footfall.site import Site
from footfall.sources.workspace import pin


def discover_referrer_spam(
    log: DataFrame, site: Site, rules: RogueRuleSet, min_arrivals: int = 5
) -> DataFrame:
    """Detect referrer spam by counting each referring host's arrivals with a follow-up request.

    A real browser requests assets or another page within 30 minutes, with the site as its referrer.
    A host is a ``candidate`` for a new rule if it has at least ``min_arrivals`` arrivals, at most
    10% have such a follow-up (``followed``), and some match no existing rule (``uncaught``).
    """
    t, host = F.col("t"), F.col("host")
    hits = log.withColumn(
        "host", evaluate_once(referrer_host(F.col("referrer")))
    ).filter(host != "")
    hits = hits.withColumns(
        {
            "visitor": F.struct(*VISITOR_KEY_COLUMNS),
            "period": period_start(t, SESSION_GAP_SECONDS),
        }
    )
    is_internal = host == referrer_host(F.lit(site.origin))

    # Only the last internal hit in an arrival's 30-minute bucket and the first in the next matter.
    buckets = hits.filter(is_internal).groupBy("visitor", "period")
    buckets = pin(buckets.agg(F.min(t).alias("first_t"), F.max(t).alias("last_t")))
    next_buckets = buckets.select(
        "visitor", (F.col("period") - SESSION_GAP_SECONDS).alias("period"), "first_t"
    )
    arrivals = (
        flag_rogue(hits.filter(~is_internal & (F.col("requisite") == 0)), rules)
        .groupBy("visitor", "period", t, host)
        .agg(
            F.count("*").alias("hits"),
            F.count_if(F.col("rogue") == 0).alias("uncaught"),
        )
        .join(buckets.drop("first_t"), ["visitor", "period"], "left")
        .join(next_buckets, ["visitor", "period"], "left")
    )
    has_follow_up = (F.col("last_t") >= t) | (
        F.col("first_t") <= t + SESSION_GAP_SECONDS
    )
    host_stats = arrivals.groupBy(host).agg(
        F.sum("hits").alias("arrivals"),
        F.count_distinct("visitor.ipnr").alias("addresses"),
        total(F.when(has_follow_up, F.col("hits"))).alias("followed"),
        F.sum("uncaught").alias("uncaught"),
    )
    has_low_engagement = (F.col("arrivals") >= min_arrivals) & (
        10 * F.col("followed") <= F.col("arrivals")
    )
    return host_stats.withColumn(
        "candidate", has_low_engagement & (F.col("uncaught") > 0)
    )


def verify_crawlers(log: DataFrame) -> DataFrame:
    """Check whether each IP address that identifies as a crawler resolves to that crawler's domain.

    ``home_domain`` is the domain shared by a majority of the crawler's resolved IP addresses. The
    ``verdict`` is ``genuine`` or ``suspect``, or ``unknown`` if there is no majority or no hostname.
    """
    fqn = F.col("fqn")
    home_domain = F.col("home_domain")
    is_resolved = F.rtrim(fqn, F.lit(".")).contains(".")
    crawler_hosts = pin(
        log.filter(is_robot())
        .groupBy("robot", "ipnr", fqn)
        .agg(
            F.count("*").alias("hits"),
            F.count_if(F.col("rogue") == 1).alias("rogue_hits"),
        )
        .withColumn("domain", F.when(is_resolved, host_domain(ascii_lower(fqn))))
    )
    majority_domains = (
        crawler_hosts.filter(is_resolved)
        .groupBy("robot", "domain")
        .agg(F.count_distinct("ipnr").alias("weight"))
        .groupBy("robot")
        .agg(
            F.when(2 * F.max("weight") > F.sum("weight"), F.max_by("domain", "weight"))
        )
        .toDF("robot", "home_domain")
    )
    hit_totals = (F.sum(name).alias(name) for name in ("hits", "rogue_hits"))
    domain_matches = F.some(F.col("domain") == home_domain)
    verdict = (
        F.when(domain_matches, "genuine")
        .when(~domain_matches, "suspect")
        .otherwise("unknown")
    )
    return (
        Lookup(majority_domains, "robot")
        .join(crawler_hosts)
        .groupBy("robot", "ipnr", home_domain)
        .agg(*hit_totals, verdict.alias("verdict"))
        .select("robot", "ipnr", "hits", "rogue_hits", home_domain, "verdict")
    )
