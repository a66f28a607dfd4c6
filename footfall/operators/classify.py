"""Encodes the HTTP method of hits and classifies them as static assets, crawlers or abuse."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.evaluation import (
    collection_literal,
    create_literal_df,
    evaluate_once,
)
from footfall.functions.http import method_code
from footfall.functions.text import any_of, ascii_lower
from footfall.operators.default_rules import default_robot_rules, default_rogue_rules
from footfall.operators.lookup import Lookup
from footfall.operators.rules import (
    ROBOT_FIELDS,
    ROGUE_FIELDS,
    RobotRule,
    RogueRuleSet,
    matches_any,
    read_robot_rules,
    get_match_column,
)
from footfall.site import Site
from footfall.sources.tables import has_table, read_table

logger = logging.getLogger(__name__)

# File extensions that the loader treats as static assets.
ASSET_EXTENSIONS = ("png", "css", "jpg", "woff", "js", "gif", "php", "pdf", "ttf")

ROGUE_FLAGS = ["by_path", "by_referrer", "by_pair", "by_address"]

# Above this many crawler rules on one field, the rules are not evaluated per hit. Exact host and
# referrer rules become a join, and substring rules are evaluated once per distinct user agent.
MAX_SEQUENTIAL_PATTERNS = 64


@dataclass(frozen=True)
class HitClassifier:
    """Applies all of a site's classification rules."""

    robot_rules: tuple[RobotRule, ...] = default_robot_rules()
    rogue_rules: RogueRuleSet = default_rogue_rules()
    asset_paths: tuple[str, ...] = ()

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, site: Site) -> HitClassifier:
        """Load the rule tables in ``data_dir``, using the built-in rules for any missing table."""
        readers = {
            "robot_rules": read_robot_rules,
            "rogue_rules": RogueRuleSet.from_table,
        }
        rules = {}
        for table_name, read_rules in readers.items():
            if has_table(spark, data_dir, table_name):
                rules[table_name] = read_rules(read_table(spark, data_dir, table_name))
            else:
                logger.warning(
                    "%s has no %s; using the built-in ones", data_dir, table_name
                )
        return cls(**rules, asset_paths=site.asset_paths)

    def flag(self, hits: DataFrame) -> DataFrame:
        """Set ``robot``, ``rogue`` and ``requisite``. Host names must already be resolved."""
        return (
            hits.transform(classify_robot, self.robot_rules)
            .transform(flag_rogue, self.rogue_rules)
            .transform(flag_requisite, self.asset_paths)
            .drop("rule_id", *ROGUE_FLAGS)
        )


def encode_method(hits: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Add ``method``, the code for ``verb``.

    Hits with an unknown verb are dropped, or get null if ``keep_unknown`` is set.
    """
    encoded = hits.withColumn("method", method_code(F.col("verb")))
    return encoded if keep_unknown else encoded.filter(F.isnotnull("method"))


def flag_requisite(hits: DataFrame, asset_paths: Iterable[str] = ()) -> DataFrame:
    """Add ``requisite``: 1 for a static asset, 0 for a page.

    Matching is case-sensitive and includes the query string.
    """
    path = F.col("path")
    suffixes = ["/favicon.ico", *(f".{extension}" for extension in ASSET_EXTENSIONS)]
    is_asset = path.isin("/robots.txt", *asset_paths) | any_of(
        map(path.endswith, suffixes)
    )
    return hits.withColumn("requisite", F.when(is_asset, 1).otherwise(0))


def classify_robot(hits: DataFrame, rules: Iterable[RobotRule]) -> DataFrame:
    """Add ``robot`` and ``rule_id`` from the first matching rule, or ``''`` and null if none match.

    Rules are prioritised by field (host, referrer, then agent) and then by ascending id.
    """
    sorted_rules = sorted(
        (rule for rule in rules if rule.field in ROBOT_FIELDS),
        key=lambda rule: (ROBOT_FIELDS.index(rule.field), rule.rule_id),
    )
    # ``_winner`` is the index of the first matching rule, or the number of rules if none match.
    classified = hits.withColumn("_winner", F.lit(len(sorted_rules)))
    for field in ROBOT_FIELDS:
        patterns = {
            rank: rule.pattern
            for rank, rule in enumerate(sorted_rules)
            if rule.field == field
        }
        if patterns:
            matched = _with_first_match(classified, field, patterns)
            classified = matched.withColumn(
                "_winner", F.least("_winner", "_rank")
            ).drop("_rank")
    robot_names = collection_literal(
        [*(rule.robot for rule in sorted_rules), ""], "array<string>"
    )
    rule_ids = collection_literal(
        [rule.rule_id for rule in sorted_rules], "array<long>"
    )
    robot_cols = {
        "robot": F.get(robot_names, "_winner"),
        "rule_id": F.get(rule_ids, "_winner"),
    }
    return classified.withColumns(robot_cols).drop("_winner")


def rogue_path(hits: DataFrame, rules: RogueRuleSet) -> DataFrame:
    """Add ``by_path``: 1 if the path is a known scanner probe."""
    return _flag_rogue_by_field(hits, rules, "path", "by_path")


def rogue_referrer(hits: DataFrame, rules: RogueRuleSet) -> DataFrame:
    """Add ``by_referrer``: 1 if the referrer is spam regardless of the path."""
    return _flag_rogue_by_field(hits, rules, "referrer", "by_referrer")


def rogue_path_referrer(hits: DataFrame, rules: RogueRuleSet) -> DataFrame:
    """Add ``by_pair``: 1 if the hit matches a rule that is scoped to a single path."""
    scoped_rules = (rule for rule in rules.inline if rule.only_path is not None)
    is_match = matches_any(scoped_rules) | (F.size("by_pair") > 0)
    return rules.match_by_path(hits, "by_pair").withColumn(
        "by_pair", is_match.cast("int")
    )


def rogue_ip(hits: DataFrame, rules: RogueRuleSet) -> DataFrame:
    """Add ``by_address``: 1 if the IP address is blocked."""
    return _flag_rogue_by_field(hits, rules, "ipnr", "by_address")


def flag_rogue(hits: DataFrame, rules: RogueRuleSet) -> DataFrame:
    """Add a flag for each of the four abuse rule types, and ``rogue``: 1 if any flag is set."""
    for add_flag in (rogue_path, rogue_referrer, rogue_path_referrer, rogue_ip):
        hits = add_flag(hits, rules)
    return hits.withColumn("rogue", F.greatest(*ROGUE_FLAGS))


def count_blocklist_matches(
    hits: DataFrame,
    rules: RogueRuleSet,
    output_col: str,
    fields: Iterable[str] = ROGUE_FIELDS,
) -> DataFrame:
    """Add ``output_col``: the number of blocklist rules on ``fields`` that each hit matches."""
    counted = hits.withColumn(output_col, F.lit(0))
    for field in fields:
        if field in rules.block_lists:
            keyed = counted.withColumn("_value", get_match_column(field))
            joined = rules.block_lists[field].join(
                keyed, pattern="_value", rules="_rules"
            )
            match_count = F.col(output_col) + F.coalesce("_rules", F.lit(0))
            counted = joined.withColumn(output_col, match_count).drop(
                "_value", "_rules"
            )
    return counted


def _with_first_match(
    hits: DataFrame, field: str, patterns: dict[int, str]
) -> DataFrame:
    """Add ``_rank``: the lowest rank whose pattern matches, or null.

    ``patterns`` is keyed by consecutive ranks.
    """
    if len(patterns) <= MAX_SEQUENTIAL_PATTERNS or (
        field == "agent" and hits.isStreaming
    ):
        return _match_sequentially(hits, field, patterns)
    if field == "agent":
        ranks = _match_sequentially(
            hits.select(field).distinct(), field, patterns
        ).dropna()
    else:
        min_ranks = {pattern: rank for rank, pattern in reversed(patterns.items())}
        rows = [{field: pattern, "_rank": rank} for pattern, rank in min_ranks.items()]
        ranks = create_literal_df(hits.sparkSession, rows, f"{field} string, _rank int")
    return Lookup(ranks, field).join(hits)


def _match_sequentially(
    hits: DataFrame, field: str, patterns: dict[int, str]
) -> DataFrame:
    # Iterating over an array keeps the query plan small. One condition per rule would quickly make
    # the generated code too large for the JIT compiler.
    if field == "agent":
        hits = hits.withColumn("_agent", evaluate_once(ascii_lower(F.col("agent"))))
        lowercased = [
            pattern.encode().lower().decode() for pattern in patterns.values()
        ]
        substrings = collection_literal(lowercased, "array<string>")
        matches = F.transform(
            substrings, lambda substring: F.contains("_agent", substring)
        )
    else:
        values = collection_literal(list(patterns.values()), "array<string>")
        matches = F.transform(values, lambda value: F.col(field) == value)
    # array_position returns 0 if nothing matches, and the resulting index of -1 yields null.
    index = F.array_position(matches, True).cast("int") - 1
    rank = F.get(collection_literal(list(patterns), "array<int>"), index)
    return hits.withColumn("_rank", rank).drop("_agent")


def _flag_rogue_by_field(
    hits: DataFrame, rules: RogueRuleSet, field: str, flag_col: str
) -> DataFrame:
    inline_rules = (
        rule for rule in rules.inline if rule.field == field and rule.only_path is None
    )
    counted = count_blocklist_matches(hits, rules, flag_col, [field])
    return counted.withColumn(
        flag_col, ((F.col(flag_col) > 0) | matches_any(inline_rules)).cast("int")
    )
