"""A site's rules for abusive hits and for crawlers, turned from table rows into conditions.

Rules are configuration. They are read once and become part of the scan, so that classifying hits
needs no join or shuffle. There is no limit to their number: patterns are merged into a few regexes,
and rules that name one exact value are joined on it when there are many.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall import schema
from footfall.functions.evaluation import collection_literal, create_literal_df
from footfall.functions.text import any_of, build_alternation_regex
from footfall.operators.lookup import Lookup

# In a longer rule table, the block lists are joined instead of being compiled.
MAX_INLINE_RULES = 2000

# Rules for one path are compiled for the paths that have most of them, and joined for the others.
MAX_INLINE_PATHS = 16

ROGUE_FIELDS = ("path", "referrer", "ipnr")

# In order of precedence.
ROBOT_FIELDS = ("fqn", "referrer", "agent")

# For each kind of literal pattern: the test for one pattern, and the regex for a list of them.
_LITERAL_MATCHERS = {
    "prefix": (F.startswith, r"\A{}"),
    "suffix": (F.endswith, r"{}\z"),
    "contains": (F.contains, "{}"),
}

# Single tests are faster than a regex, but many make the generated code too long for the JIT.
_MAX_LITERAL_PREDICATES = 8

_PATTERNS_PER_REGEX = 250
_RULES_PER_PREFILTER = 50

# Regexes that would change their meaning, or that of their neighbours, as one alternative of many.
_UNMERGEABLE_REGEX = re.compile(r"\\[1-9kQ]|\(\?[^:=!]")

# A rule as a value, for tests that are not compiled.
_RULE_ARRAY_TYPE = f"array<{schema.ROGUE_RULES.simpleString()}>"

_REGEX_TOKEN = re.compile(r"\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\$", re.DOTALL)


@dataclass(frozen=True)
class RogueRule:
    """One test for abuse.

    Attributes:
        field: ``path``, ``referrer`` or ``ipnr``. A missing referrer counts as empty.
        kind: ``equals``, ``prefix``, ``suffix`` or ``contains`` (all literal), ``regex`` (found
            anywhere unless anchored) or ``longer`` (more UTF-8 bytes than the pattern's number).
        only_path: If set, the rule holds only for hits with exactly this path.
    """

    rule_id: int
    field: str
    kind: str
    pattern: str
    only_path: str | None = None


@dataclass(frozen=True)
class RobotRule:
    """Names a crawler by its exact ``fqn`` or ``referrer``, or by a part of its ``agent``."""

    rule_id: int
    field: str
    pattern: str
    robot: str


@dataclass(frozen=True)
class RogueRuleSet:
    """A set of abuse rules.

    Attributes:
        inline: Rules that are compiled into conditions.
        listed: Unconditional ``equals`` rules of a set too large to inline; they are joined.
        by_path: The ``path_rules`` of each ``path`` that is not among the inlined ones.
    """

    inline: tuple[RogueRule, ...]
    listed: DataFrame | None = None
    by_path: Lookup | None = None

    @classmethod
    def from_table(
        cls, table: DataFrame, max_inline: int = MAX_INLINE_RULES
    ) -> RogueRuleSet:
        """Read the rules, leaving out unknown fields and kinds and unusable patterns."""
        table = table.select(*schema.ROGUE_RULES.names).filter(
            F.col("field").isin(*ROGUE_FIELDS)
        )
        rows, listed = table.head(max_inline + 1), None
        if len(rows) > max_inline:
            is_listed = (F.col("kind") == "equals") & F.isnull("only_path")
            rows, listed = table.filter(~is_listed).collect(), table.filter(is_listed)
        compile_regex = table.sparkSession._jvm.java.util.regex.Pattern.compile
        rules = [
            rule
            for row in rows
            if _is_valid_rule(rule := RogueRule(*row), compile_regex)
        ]

        paths = Counter(rule.only_path for rule in rules if rule.only_path is not None)
        joined = {path: [] for path, _ in paths.most_common()[MAX_INLINE_PATHS:]}
        inline = []
        for rule in rules:
            joined.get(rule.only_path, inline).append(rule)
        if not joined:
            return cls(tuple(inline), listed)
        lists = [
            {"path": path, "path_rules": _rules_to_dicts(own)}
            for path, own in joined.items()
        ]
        by_path = create_literal_df(
            table.sparkSession, lists, f"path string, path_rules {_RULE_ARRAY_TYPE}"
        )
        return cls(tuple(inline), listed, Lookup(by_path, "path"))

    def match_by_path(self, hits: DataFrame, name: str) -> DataFrame:
        """Add the ids of the rules in ``by_path`` that each hit matches."""
        if self.by_path is None:
            return hits.withColumn(name, _empty_id_array())
        ids = F.coalesce(_filter_matching_ids(F.col("path_rules")), _empty_id_array())
        return self.by_path.join(hits).withColumn(name, ids).drop("path_rules")

    @cached_property
    def block_lists(self) -> dict[str, Lookup]:
        """Per field with listed rules, how many of them (``rules``) name each ``pattern``."""
        if self.listed is None:
            return {}
        counted = self.listed.groupBy("field", "pattern").agg(
            F.count("*").alias("rules")
        )
        lists = {
            field: Lookup(
                counted.filter(F.col("field") == field).drop("field"), "pattern"
            )
            for field in ROGUE_FIELDS
        }
        return {field: lookup for field, lookup in lists.items() if lookup.count}


def read_robot_rules(table: DataFrame) -> tuple[RobotRule, ...]:
    """The crawler rules in a table."""
    return tuple(
        RobotRule(*row) for row in table.select(*schema.ROBOT_RULES.names).collect()
    )


def get_match_column(field: str) -> Column:
    """The text of a hit that abuse rules on the given field look at."""
    return F.coalesce(field, F.lit("")) if field == "referrer" else F.col(field)


def matches_any(rules: Iterable[RogueRule]) -> Column:
    """Whether a hit matches one of the rules."""
    patterns = defaultdict(list)
    for rule in rules:
        patterns[rule.only_path, rule.field, rule.kind].append(rule.pattern)
    conditions = []
    for (only_path, field, kind), alike in patterns.items():
        test = _build_match_condition(get_match_column(field), kind, alike)
        conditions.append(
            test if only_path is None else (F.col("path") == only_path) & test
        )
    return F.coalesce(any_of(conditions), F.lit(False))


def matching_rule_ids(rules: Iterable[RogueRule]) -> Column:
    """The ids of the rules that a hit matches. Each is tried only if its batch matches together."""
    alike = sorted(
        rules, key=lambda rule: (rule.only_path or "", rule.field, rule.kind)
    )
    found = (
        F.when(
            matches_any(batch),
            _filter_matching_ids(
                collection_literal(_rules_to_dicts(batch), _RULE_ARRAY_TYPE)
            ),
        )
        for batch in batched(alike, _RULES_PER_PREFILTER)
    )
    return F.flatten(F.array_compact(F.array(_empty_id_array(), *found)))


def _rules_to_dicts(rules: Iterable[RogueRule]) -> list[dict]:
    return [
        vars(rule)
        | ({"pattern": _to_java_regex(rule.pattern)} if rule.kind == "regex" else {})
        for rule in rules
    ]


def _filter_matching_ids(rules: Column) -> Column:
    def matches(rule: Column) -> Column:
        kind, pattern = rule["kind"], rule["pattern"]
        value = F.coalesce(
            *(F.when(rule["field"] == f, get_match_column(f)) for f in ROGUE_FIELDS)
        )
        test = F.when(
            kind == "longer", F.octet_length(value) > pattern.try_cast("double")
        )
        for name, (literal_test, _) in _LITERAL_MATCHERS.items():
            test = test.when(kind == name, literal_test(value, pattern))
        test = test.when(kind == "regex", F.rlike(value, pattern)).otherwise(
            value == pattern
        )
        return F.coalesce(rule["only_path"] == F.col("path"), F.lit(True)) & test

    return F.filter(rules, matches)["rule_id"]


def _empty_id_array() -> Column:
    return F.array().cast("array<long>")


def _build_match_condition(value: Column, kind: str, patterns: list[str]) -> Column:
    if kind == "equals":
        return value.isin(patterns)
    if kind == "longer":
        return F.octet_length(value) > min(map(float, patterns))
    if kind == "regex":
        return any_of(
            value.rlike(_to_java_regex(pattern)) for pattern in _merge_regexes(patterns)
        )
    test, regex = _LITERAL_MATCHERS[kind]
    if len(patterns) > _MAX_LITERAL_PREDICATES:
        return value.rlike(regex.format(build_alternation_regex(patterns)))
    return any_of(test(value, F.lit(pattern)) for pattern in patterns)


def _merge_regexes(patterns: list[str]) -> list[str]:
    """Make a few regexes of many. Those that plainly start with ``^`` share that anchor."""
    anchored, floating, alone = [], [], []
    for pattern in dict.fromkeys(patterns):
        if _UNMERGEABLE_REGEX.search(pattern):
            alone.append(pattern)
        elif re.fullmatch(r"\^(?![?*+{])[^(|]*", pattern):
            anchored.append(pattern[1:])
        else:
            floating.append(pattern)
    return [
        *(f"^(?:{'|'.join(some)})" for some in batched(anchored, _PATTERNS_PER_REGEX)),
        *("|".join(some) for some in batched(floating, _PATTERNS_PER_REGEX)),
        *alone,
    ]


def _to_java_regex(pattern: str) -> str:
    """Undo Java's peculiarities: ``$`` before a final line break, and set algebra in classes."""

    def rewrite(match: re.Match) -> str:
        token = match.group()
        if token.startswith("["):
            return "[" + re.sub(
                r"(\\.)|[\[&]", lambda m: m[1] or "\\" + m[0], token[1:]
            )
        return r"\z" if token == "$" else token

    return "(?d)" + _REGEX_TOKEN.sub(rewrite, pattern)


def _is_valid_rule(rule: RogueRule, compile_regex: Callable[[str], object]) -> bool:
    if rule.kind == "longer":
        return re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]*)? *", rule.pattern) is not None
    if rule.kind == "regex":
        try:
            compile_regex(_to_java_regex(rule.pattern))
        except (IllegalArgumentException, Py4JJavaError):
            return False
        return True
    return rule.kind == "equals" or rule.kind in _LITERAL_MATCHERS
