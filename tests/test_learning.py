"""Tests for the ML models: accuracy on held-out days and absence of data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.functions.aggregates import fraction_where
from footfall.functions.times import DAY, HOUR, WEEK, day_start_epoch
from footfall.jobs import train
from footfall.learning import agents, forecast, probes, segments
from footfall.operators.classify import classify_robot
from footfall.operators.rules import RobotRule
from footfall.operators.scope import is_robot
from footfall.plans import models, shared_sql
from footfall.plans.example import NOW, SITE
from footfall.plans.traffic_sql import CLICKS
from footfall.sources.commits import open_version
from footfall.sources.tables import read_table
from tests.support import (
    MONDAY_EPOCH,
    query_duckdb,
    assert_same_rows,
    make_df,
    hit_log,
    collect_tuples,
    values,
)

CUTOFF_EPOCH = day_start_epoch(models.TRAIN_TEST_SPLIT_DATE)


@pytest.fixture
def log(spark, sample_dir):
    return read_table(spark, sample_dir, "hit_log")


def compute_auc(labelled_scores):
    labels, scores = map(np.array, zip(*labelled_scores))
    assert ((scores >= 0) & (scores <= 1)).all()
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_robot_model_uses_only_behavioural_features(log, sample_dir, tmp_path):
    result = train.learn_robot_behaviour(
        log, models.TRAIN_TEST_SPLIT_DATE, f"{tmp_path}/model"
    )
    query = f"""SELECT ipnr, {shared_sql.epoch_to_date()}, count(*) AS n, 2 * count(nullif(robot, '')) > n
                FROM hit_log WHERE t >= {CUTOFF_EPOCH} GROUP BY 1, 2 HAVING n >= 3"""
    assert_same_rows(
        collect_tuples(result.rows.drop("score")), query_duckdb(sample_dir, query)[1]
    )
    auc = compute_auc(collect_tuples(result.rows, "is_robot", "score"))
    assert auc >= 0.9
    assert result.quality == pytest.approx(auc, abs=0.005)

    is_training_row = F.col("t") < CUTOFF_EPOCH
    masked_df = log.repartition(5).withColumns(
        {
            name: F.when(is_training_row, F.col(name)).otherwise("")
            for name in ("agent", "fqn", "robot")
        }
    )
    rescored_df = train.learn_robot_behaviour(
        masked_df, models.TRAIN_TEST_SPLIT_DATE, f"{tmp_path}/again"
    ).rows
    assert_same_rows(
        collect_tuples(rescored_df.drop("is_robot")),
        collect_tuples(result.rows.drop("is_robot")),
    )


def test_probe_model_uses_only_path_text(spark, log, sample_dir, tmp_path):
    result = train.learn_probe_paths(
        log, models.TRAIN_TEST_SPLIT_DATE, f"{tmp_path}/model"
    )
    query = f"SELECT path, count(*), min(rogue) = 1 FROM hit_log GROUP BY 1 HAVING min(t) >= {CUTOFF_EPOCH}"
    assert_same_rows(
        collect_tuples(result.rows.drop("score")), query_duckdb(sample_dir, query)[1]
    )
    assert compute_auc(collect_tuples(result.rows, "is_probe", "score")) >= 0.95

    probe_path = result.rows.orderBy(F.desc("score")).first().path
    edge_cases_df = make_df(
        spark, [("",), ("/" * 50_000,), ("/" * 50_000 + probe_path,)], "path string"
    )
    empty_score, padding_score, probe_score = values(
        probes.score_paths(edge_cases_df, f"{tmp_path}/model"), "score"
    )
    assert 0 <= empty_score <= 1
    assert probe_score > padding_score


def test_models_detect_unlabelled_crawler_and_unseen_probe(spark, tmp_path):
    def make_daily_hits(day_no, t, crawler_name):
        crawler_fields = {
            "ipnr": f"192.0.2.{day_no}",
            "robot": crawler_name,
            "size": None,
        }
        human_fields = {
            "ipnr": f"198.51.100.{day_no}",
            "referrer": f"{SITE.origin}/",
            "agent": None,
        }
        crawled_paths = ["/robots.txt", "", "/"]
        return [
            *(
                {**crawler_fields, "t": t + 600 * i, "path": path}
                for i, path in enumerate(crawled_paths)
            ),
            *(
                {
                    **human_fields,
                    "t": t,
                    "path": f"/notes/é {day_no}",
                    "requisite": i % 2,
                }
                for i in range(4)
            ),
            {
                "t": t,
                "ipnr": "999.1.1.1",
                "path": f"/panel{day_no}/login",
                "rogue": 1,
                "robot": None,
            },
        ]

    history = [
        hit
        for day_no in range(1, 20)
        for hit in make_daily_hits(day_no, CUTOFF_EPOCH - day_no * DAY, "Kit")
    ]
    log = hit_log(spark, history + make_daily_hits(77, CUTOFF_EPOCH, ""))

    robot_scores_df = train.learn_robot_behaviour(
        log, models.TRAIN_TEST_SPLIT_DATE, f"{tmp_path}/robots"
    ).rows
    scores = dict(collect_tuples(robot_scores_df, "ipnr", "score"))
    assert scores["192.0.2.77"] > 0.8 and scores["198.51.100.77"] < 0.2
    probe_scores_df = train.learn_probe_paths(
        log, models.TRAIN_TEST_SPLIT_DATE, f"{tmp_path}/probes"
    ).rows
    scores = dict(collect_tuples(probe_scores_df, "path", "score"))
    assert scores["/panel77/login"] > 0.8 and scores["/notes/é 77"] < 0.2


@pytest.mark.parametrize("job", [train.learn_robot_behaviour, train.learn_probe_paths])
def test_models_return_neutral_score_without_training_data(spark, tmp_path, job):
    hits_df = hit_log(
        spark, [{"t": CUTOFF_EPOCH, "size": None, "referrer": None, "robot": None}] * 3
    )
    result = job(hits_df, models.TRAIN_TEST_SPLIT_DATE, f"{tmp_path}/model")
    assert (values(result.rows, "score"), result.quality) == (
        [pytest.approx(0.5)],
        None,
    )


def test_suggestions_start_with_the_most_clicked_targets(spark, sample_dir):
    _, clicks = query_duckdb(sample_dir, CLICKS)
    click_counts = defaultdict(Counter)
    for _, t, source, target in clicks:
        if t < CUTOFF_EPOCH:
            click_counts[source][target] += 1
    known_targets = {target for targets in click_counts.values() for target in targets}

    rows = collect_tuples(models.predict_next_page(spark, sample_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(i, s, d) for i, t, s, d in clicks if t >= CUTOFF_EPOCH],
    )
    assert any(source not in click_counts for _, source, _, _ in rows)
    for _, source, _, suggestions in rows:
        top_targets = sorted(
            click_counts[source],
            key=lambda target: (-click_counts[source][target], target),
        )[:3]
        assert suggestions[: len(top_targets)] == top_targets
        assert len(set(suggestions) & known_targets) == len(suggestions) == 3


def test_suggests_all_known_targets_when_fewer_than_limit(spark, tmp_path):
    def make_click(source, target, t=CUTOFF_EPOCH - 1):
        return {"referrer": SITE.origin + source, "path": target, "t": t}

    def predict(hits):
        result = train.predict_next_page(
            hit_log(spark, hits), SITE, models.TRAIN_TEST_SPLIT_DATE, tmp_path
        )
        return (
            dict(collect_tuples(result.rows, "source", "suggestions")),
            result.quality,
        )

    test_clicks = [
        make_click("/?x", "/a", CUTOFF_EPOCH),
        make_click("/a", "/new", CUTOFF_EPOCH),
        make_click("/unseen", "", CUTOFF_EPOCH),
    ]
    assert predict(test_clicks) == ({"/": [], "/a": [], "/unseen": []}, 0)
    train_clicks = [
        make_click("/", "/a?x"),
        make_click("/", "/a"),
        make_click("/a", ""),
    ]
    expected = {"/": ["/a", ""], "/a": ["", "/a"], "/unseen": ["/a", ""]}
    assert predict(train_clicks + test_clicks) == (expected, pytest.approx(2 / 3))


def test_forecast_error_does_not_exceed_weekly_mean_baseline(spark, sample_dir):
    query = f"SELECT t - t % 3600, count(*) FROM {shared_sql.HUMAN_HITS} GROUP BY 1"
    counts = Counter(dict(query_duckdb(sample_dir, query)[1]))
    hours, actual, predicted = zip(
        *collect_tuples(models.forecast_hourly_traffic(spark, sample_dir))
    )
    assert list(hours) == list(range(NOW - WEEK, NOW, HOUR))
    assert list(actual) == [counts[hour] for hour in hours]
    baseline = [
        np.mean([counts[t] for t in range(h - WEEK, min(counts) - 1, -WEEK)])
        for h in hours
    ]
    assert (
        np.abs(np.subtract(predicted, actual)).sum()
        <= np.abs(np.subtract(baseline, actual)).sum()
    )


@pytest.mark.parametrize("volume", [1, 100])
def test_forecast_captures_weekend_seasonality(spark, volume):
    day, hour = np.divmod(np.arange(168), 24)
    is_busy = np.where(day < 5, (hour >= 8) & (hour < 18), hour >= 18)
    *train_weeks, test_week = np.random.default_rng(1).poisson(
        volume * np.where(is_busy, 60, 5), (12, 168)
    )
    history = [
        (slot * HOUR, int(count))
        for week in train_weeks
        for slot, count in enumerate(week)
    ]
    profile_df = forecast.build_weekly_profile(
        make_df(spark, history, "slot long, actual long")
    )
    error = np.abs(values(profile_df.orderBy("slot"), "forecast") - test_week).sum()
    assert error <= 1.05 * np.abs(np.mean(train_weeks, axis=0) - test_week).sum()


def test_forecast_ignores_future_data_and_dampens_spikes(spark):
    start = MONDAY_EPOCH + 5 * WEEK
    history = [{"t": t} for t in range(MONDAY_EPOCH, start, DAY)] + [
        {"t": MONDAY_EPOCH + WEEK}
    ] * 500

    def run_forecast(hits):
        forecast_df = forecast.forecast_hourly_traffic(
            hit_log(spark, hits), SITE, start
        )
        return values(forecast_df, "forecast")

    baseline = run_forecast(history)
    assert run_forecast(history + [{"t": start}] * 99) == baseline
    assert 1 <= baseline[0] < 3 and baseline[1] == 0
    assert run_forecast([{"t": start}]) == [0] * 168


def test_segments_explain_most_of_the_variance(spark, log, sample_dir, tmp_path):
    rows = collect_tuples(train.segment_visitors(log, tmp_path))
    query = """SELECT ipnr, count(*), count(DISTINCT path), count(DISTINCT t // 86400),
                   sum(requisite), count(*) FILTER (status >= 400) FROM hit_log GROUP BY 1"""
    assert_same_rows([row[:-1] for row in rows], query_duckdb(sample_dir, query)[1])

    points = np.log1p([row[1:-1] for row in rows])
    labels = np.array([row[-1] for row in rows])
    inertia = sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in range(5)
    )
    assert inertia <= 0.3 * points.var(axis=0).sum() * len(points)
    segments_df = open_version(spark, tmp_path).read(segments.SEGMENTS)
    assert dict(collect_tuples(segments_df, "segment", "addresses")) == Counter(labels)


def test_segmentation_handles_fewer_distinct_ips_than_segments(spark, tmp_path):
    hits_df = hit_log(spark, [{"ipnr": ipnr} for ipnr in "abcc"])
    segmented_df = train.segment_visitors(hits_df, tmp_path)
    assert dict(collect_tuples(segmented_df, "ipnr", "segment")) == {
        "a": 0,
        "b": 0,
        "c": 1,
    }


def test_small_dataset_with_outliers_leaves_no_segment_empty(spark, tmp_path):
    hit_counts = [10**6, 10**6 + 1, 10**6 + 2, 10**6 + 200, 10**6 + 40_000, 1]
    profiles_df = spark.createDataFrame(
        [(count, 1, 1, 0, 0) for count in hit_counts], segments.FEATURE_COLUMNS
    )
    segments.train_segments(profiles_df, tmp_path)
    assignments = segments.assign_segments(profiles_df, tmp_path).collect()
    assert {row.segment for row in assignments} == set(range(5))


def test_proposes_rules_for_robot_families_unless_they_match_human_traffic(spark):
    def make_agent_hits(agent, count, **overrides):
        return [
            {"agent": agent, "ipnr": f"192.0.2.{i}", **overrides} for i in range(count)
        ]

    hits = [
        *make_agent_hits(
            "Mozilla/5.0 (compatible; NewBot/1.0; +http://new.example/)", 30
        ),
        *make_agent_hits("NEWBOT/2.1", 30),
        *make_agent_hits("poke-http/1", 25, status=404),
        *make_agent_hits(
            "Mozilla/5.0 (X11) WebKit/5.1 Fox/120.0", 40, referrer=f"{SITE.origin}/"
        ),
        *make_agent_hits("Kit/1.0", 35, path="/rss.xml"),
        *make_agent_hits("Lone/1.0", 30, ipnr="192.0.2.1"),
        *make_agent_hits("KnownBot/1.0", 30),
        *make_agent_hits("Hosted/1.0", 30, fqn="spider.example."),
        *make_agent_hits(None, 30),
        *make_agent_hits("", 30),
    ]
    rules = (
        RobotRule(1, "agent", "knownbot", "K"),
        RobotRule(2, "fqn", "spider.example.", "S"),
    )
    families_df = agents.discover_robot_agents(hit_log(spark, hits), rules)
    assert collect_tuples(
        families_df, "family", "agents", "hits", "acts_like", "proposed_pattern"
    ) == [
        ("newbot", 2, 60, "crawler", "newbot"),
        ("poke-http", 1, 25, "scanner", "poke-http"),
        ("fox", 1, 40, "browser", None),
        ("kit", 1, 35, "feed reader", None),
        ("lone", 1, 30, "too rare", None),
    ]


def test_held_out_crawler_rules_are_rediscovered(log):
    patterns = filter(
        None, values(agents.discover_robot_agents(log, []), "proposed_pattern")
    )
    proposed_rules = [
        RobotRule(rule_id, "agent", pattern, pattern)
        for rule_id, pattern in enumerate(patterns)
    ]
    classified_df = classify_robot(
        log.withColumn("was_robot", is_robot()), proposed_rules
    )
    match_rate = fraction_where(F.isnotnull("rule_id"))
    assert classified_df.filter("was_robot").agg(match_rate).first()[0] > 0.85
    assert (
        classified_df.filter("NOT was_robot AND requisite = 1")
        .agg(match_rate)
        .first()[0]
        < 0.02
    )
