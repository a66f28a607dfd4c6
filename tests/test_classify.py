"""Tests for the asset, crawler and abuse classification rules."""

import re
from collections import Counter

import pytest

from footfall import schema
from footfall.operators import classify
from footfall.operators.rules import MAX_INLINE_RULES, RobotRule, RogueRuleSet
from footfall.reports.abuse import rogue_rule_usage
from tests.support import make_df, hit_log, collect_tuples, values


def make_rules_df(spark, rules):
    rows = [(rule_id, *rule, None)[:5] for rule_id, rule in enumerate(rules, 1)]
    return make_df(spark, rows, schema.ROGUE_RULES)


def get_flagged_paths(spark, rules, paths):
    hits_df = hit_log(spark, [{"path": path} for path in paths])
    flagged_df = classify.flag_rogue(
        hits_df, RogueRuleSet.from_table(make_rules_df(spark, rules))
    )
    return values(flagged_df.filter("rogue = 1"), "path")


def test_default_rules(spark):
    expected = {
        "/s/site.css": (1, 0),
        "/i/logo.PNG": (0, 0),
        "/i/map.svg": (0, 0),
        "/sub/favicon.ico": (1, 0),
        "/s/app.js?v=2": (0, 0),
        "/wp-login.php": (1, 1),
        "/administrator": (0, 1),
        "/Admin": (0, 0),
        "/user": (0, 1),
        "/user/": (0, 0),
        "/" + "a" * 499: (0, 0),
        "/" + "é" * 250: (0, 1),
    }
    flagged_df = classify.HitClassifier().flag(
        hit_log(spark, [{"path": path} for path in expected])
    )
    assert {
        row.path: (row.requisite, row.rogue) for row in flagged_df.collect()
    } == expected

    agents = {
        "Mozilla/5.0 (compatible; bingbot/2.0)": "Bingbot",
        "curl/8": "Other robot",
        "X": "",
    }
    classified_df = classify.HitClassifier().flag(
        hit_log(spark, [{"agent": agent} for agent in agents])
    )
    assert dict(collect_tuples(classified_df, "agent", "robot")) == agents


def test_robot_rule_precedence_is_host_then_referrer_then_agent(spark):
    rules = [
        RobotRule(2, "agent", "BOT", "late"),
        RobotRule(1, "agent", "a.bot", "early"),
        RobotRule(8, "referrer", "r", "by referrer"),
        RobotRule(9, "fqn", "h.", "by host"),
    ]
    hits = [
        {"agent": "A.Bot", "referrer": "r", "fqn": "h."},
        {"agent": "A.Bot", "referrer": "r"},
        {"agent": "A.Bot"},
        {"agent": "axbot"},
        {"agent": None, "referrer": None},
    ]
    classified_df = classify.classify_robot(hit_log(spark, hits), rules)
    expected = [
        ("by host", 9),
        ("by referrer", 8),
        ("early", 1),
        ("late", 2),
        ("", None),
    ]
    assert collect_tuples(classified_df, "robot", "rule_id") == expected


@pytest.mark.parametrize(
    ("patterns", "matching", "others"),
    [
        ([r"\.bak$"], ["/a.bak"], ["/a.bak\n", "/a.bak\r", "/axbak"]),
        ([r"[$]\$"], ["/$$x"], ["/$"]),
        (["^/[a&&b[]$"], ["/a", "/&", "/["], ["/c"]),
        (["^/a|b$", "^/c", "^/d"], ["/ax", "/xb", "/c", "/d"], ["/xa", "/x/d"]),
        (["[unclosed", "*", "^/ok"], ["/ok"], ["[unclosed", "*"]),
    ],
)
def test_regex_rules(spark, patterns, matching, others):
    rules = [("path", "regex", pattern) for pattern in patterns]
    assert get_flagged_paths(spark, rules, matching + others) == matching


@pytest.mark.parametrize("kind", ["prefix", "suffix", "contains"])
def test_large_literal_rule_sets_escape_regex_metacharacters(spark, kind):
    rules = [("path", kind, f"/{i}.(\\E é") for i in range(300)]
    paths = {"prefix": "/7.(\\E éz", "suffix": "z/7.(\\E é", "contains": "z/7.(\\E éz"}
    expected = list(paths.values()) if kind == "contains" else [paths[kind]]
    assert get_flagged_paths(spark, rules, [*paths.values(), "/7x(\\E é"]) == expected


def test_empty_rule_set_flags_nothing(spark):
    assert get_flagged_paths(spark, [], ["/admin"]) == []
    assert values(classify.classify_robot(hit_log(spark, [{}]), []), "robot") == [""]


def test_large_blocklist_is_applied_with_join(spark, any_scale):
    blocklist = [
        ("ipnr", "equals", f"10.0.{i // 256}.{i % 256}")
        for i in range(MAX_INLINE_RULES)
    ]
    rules_df = make_rules_df(
        spark, [("path", "prefix", "/x"), ("referrer", "equals", ""), *blocklist]
    )
    rules = RogueRuleSet.from_table(rules_df)
    assert len(rules.inline) == 1

    hits = [
        {},
        {"referrer": None},
        {"ipnr": "10.0.0.0"},
        {"ipnr": "10.0.0.0", "path": "/x"},
    ]
    hits_df = hit_log(spark, hits)
    flagged_df = classify.flag_rogue(hits_df, rules).orderBy("id")
    assert collect_tuples(flagged_df, "by_referrer", "by_address") == [
        (0, 0),
        (1, 0),
        (0, 1),
        (0, 1),
    ]
    usage_df = rogue_rule_usage(hits_df, rules_df).filter("hits > 0")
    expected = [(1, 1, 0), (2, 1, 1), (3, 2, 1)]
    assert sorted(collect_tuples(usage_df, "rule_id", "hits", "sole_hits")) == expected


def test_scales_to_thousands_of_regex_and_path_scoped_rules(spark):
    rules = [("path", "regex", rf"x{i}[a-c]+\.bak", None) for i in range(5000)]
    rules += [("referrer", "equals", f"spam{i % 7}", f"/{i}") for i in range(5000)]
    rules += [("referrer", "regex", "m[35]$", f"/{i}") for i in range(0, 5000, 50)]
    rules += [("path", "regex", r"(q)\1", None), ("path", "regex", "(?i)caps", None)]
    paths = [
        template.format(i)
        for i in range(0, 5200, 65)
        for template in ("/{}", "/x{}ab.bak")
    ]
    hits = [
        (path, f"spam{i}")
        for path in [*paths, "/qq", "/CAPS", "/X1a.bak"]
        for i in (2, 3)
    ]

    def get_matching_rule_ids(path, referrer):
        hit = {"path": path, "referrer": referrer}
        return [
            rule_id
            for rule_id, field, matches, scope in matchers
            if scope in (None, path) and matches(hit[field])
        ]

    matchers = [
        (
            rule_id,
            field,
            re.compile(pattern).search if kind == "regex" else pattern.__eq__,
            scope,
        )
        for rule_id, (field, kind, pattern, scope) in enumerate(rules, 1)
    ]
    expected = [get_matching_rule_ids(*hit) for hit in hits]
    rules_df = make_rules_df(spark, rules)
    hits_df = hit_log(
        spark, [{"path": path, "referrer": referrer} for path, referrer in hits]
    )
    flagged_df = classify.flag_rogue(
        hits_df, RogueRuleSet.from_table(rules_df)
    ).orderBy("id")
    assert values(flagged_df, "rogue") == [int(bool(ids)) for ids in expected]
    usage_df = rogue_rule_usage(hits_df, rules_df).filter("hits > 0")
    assert dict(collect_tuples(usage_df, "rule_id", "hits")) == Counter(
        rule_id for ids in expected for rule_id in ids
    )


def test_scales_to_thousands_of_robot_rules(spark):
    fields = ["fqn", "referrer", "agent"]
    rules = [
        RobotRule(i, fields[i % 3], f"<{i % 4500}>", f"bot {i}") for i in range(5000)
    ]
    steps = dict(zip(fields, (83, 50, 41)))
    hits = [{name: f"<{i * step}>" for name, step in steps.items()} for i in range(140)]
    ranked_rules = sorted(rules, key=lambda rule: fields.index(rule.field))
    expected = [
        next((r.robot for r in ranked_rules if hit[r.field] == r.pattern), "")
        for hit in hits
    ]
    classified_df = classify.classify_robot(hit_log(spark, hits), rules)
    assert values(classified_df.orderBy("id"), "robot") == expected


def test_large_agent_rule_set_is_case_insensitive_and_preserves_rows(spark, any_scale):
    rules = [RobotRule(i, "agent", f"Bot{i}/", f"bot {i}") for i in range(200)]
    agents = [None, "", "Fox/1", "BOT150/2 like bot7/1", *["bot199/3"] * 50]
    classified_df = classify.classify_robot(
        hit_log(spark, [{"agent": agent} for agent in agents]), rules
    )
    assert values(classified_df.orderBy("id"), "robot") == [
        "",
        "",
        "",
        "bot 7",
        *["bot 199"] * 50,
    ]
