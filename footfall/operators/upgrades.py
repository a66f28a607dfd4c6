"""Transformations that migrate the hit table from its original schema to the current one.

None of them drops rows. A row that cannot be migrated gets a rejection reason in the ``loss``
column, and :mod:`footfall.jobs.migrate` quarantines it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import whole_number
from footfall.functions.text import ends_with_nocase
from footfall.operators.lookup import Lookup

# Asset backfill rules in the order they were introduced. Each is an exact path, a suffix (ASCII
# case-insensitive), or None for the step that sets all remaining unset flags to 0.
ASSET_RULE_STEPS = (
    "/favicon.ico",
    ".css",
    ".png",
    ".jpg",
    ".woff",
    ".js",
    ".gif",
    "/robots.txt",
    ".php",
    ".svg",
    ".pdf",
    None,
    ".ttf",
)

# Placeholder values for the geolocation columns until they are backfilled.
GEO_PLACEHOLDERS = {"gip_country": "??", "gip_city": "??????????????????"}


def denormalize_hosts(log: DataFrame, ip_hosts: DataFrame) -> DataFrame:
    """Join ``fqn`` from the host table onto the hits, marking unmatched hits as rejected."""
    host_lookup = Lookup(
        ip_hosts.select("ipnr", "fqn", F.lit(True).alias("_known")), "ipnr"
    )
    columns = list(log.columns)
    columns.insert(columns.index("ipnr") + 1, "fqn")
    rejection_reason = F.when(F.isnull("_known"), "address not in host table")
    return host_lookup.join(log).select(*columns, rejection_reason.alias("loss"))


def matches_asset_rules(rules: Sequence[str | None]) -> Column:
    """Return whether the path matches any of the given rules from ``ASSET_RULE_STEPS``."""
    paths = [rule for rule in rules if rule and rule.startswith("/")]
    suffixes = [rule for rule in rules if rule and rule.startswith(".")]
    return F.col("path").isin(paths) | ends_with_nocase(F.col("path"), suffixes)


def backfill_requisite(log: DataFrame) -> DataFrame:
    """Add the ``requisite`` flag, which marks asset requests.

    Unlike the loader's rule, this one matches suffixes case-insensitively and includes ``.svg``,
    but matches only the top-level ``/favicon.ico``.
    """
    return log.withColumn(
        "requisite", F.when(matches_asset_rules(ASSET_RULE_STEPS), 1).otherwise(0)
    )


def require_non_null(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mark hits with a null in any of the given columns as rejected."""
    null_reasons = (F.when(F.isnull(name), f"{name} is null") for name in columns)
    return log.withColumn("loss", F.coalesce(*null_reasons))


def conform_log_types(log: DataFrame) -> DataFrame:
    """Cast ``t`` and ``size`` to integers. An invalid size becomes null; an invalid time rejects the row."""
    typed_df = log.withColumns(
        {name: whole_number(F.col(name)) for name in ("t", "size")}
    )
    return typed_df.withColumn("loss", F.when(F.isnull("t"), "t is no whole number"))


def add_geo_placeholders(log: DataFrame) -> DataFrame:
    """Add the country and city columns with placeholder values."""
    return log.withColumns(
        {name: F.lit(placeholder) for name, placeholder in GEO_PLACEHOLDERS.items()}
    )
