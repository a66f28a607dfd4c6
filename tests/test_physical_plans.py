"""Tests for the physical plan properties that performance at scale depends on."""

import re
from datetime import date
from pathlib import Path

import pytest

from footfall import schema
from footfall.functions.times import DAY
from footfall.jobs import maintain
from footfall.operators import classify, enrich, lookup, merge, parsing
from footfall.operators.scope import ReportScope
from footfall.plans import traffic
from footfall.plans.example import SITE
from footfall.reports import catalog, counts, listings
from footfall.sources.store import HITS, create_store
from footfall.sources.tables import read_table
from footfall.sources.workspace import pin
from tests.support import (
    MONDAY_EPOCH,
    make_df,
    hit_log,
    parsed_hits,
    settings,
    collect_tuples,
)

# The JVM does not JIT-compile methods larger than this many bytes; it interprets them.
JIT_LIMIT = 8000


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield explain


def test_report_uses_partition_pruning_predicate_pushdown_and_column_pruning(
    spark, tmp_path, plan_of
):
    log_df = create_store(
        tmp_path, hit_log(spark, [{}, {"t": MONDAY_EPOCH + 2 * DAY}])
    ).read(HITS)
    plan = plan_of(
        counts.most_accessed(log_df, ReportScope(SITE, after=MONDAY_EPOCH + DAY))
    )
    assert re.search(r"PartitionFilters: .*dt#\d+ >= 2024-01-02", plan)
    assert f"GreaterThan(t,{MONDAY_EPOCH + DAY})" in plan
    assert "referrer" not in re.search("ReadSchema: .*", plan)[0]


def test_parsing_evaluates_regex_once_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(
        parsing.parse_combined_log(read_table(spark, sample_dir, "raw_lines"))
    )
    assert plan.count("regexp_replace(") == 1
    assert "Exchange" not in plan


def test_small_lookups_and_rules_avoid_shuffles_and_python_udfs(
    spark, sample_dir, plan_of
):
    host_index = enrich.build_host_index(read_table(spark, sample_dir, "dns_answers"))
    geo_index = enrich.build_geo_index(read_table(spark, sample_dir, "geo_ranges"))
    hits_df = enrich.resolve_hosts(
        read_table(spark, sample_dir, "parsed_hits"), host_index
    )
    flagged_df = classify.HitClassifier.read(spark, sample_dir, SITE).flag(
        enrich.geolocate(hits_df, geo_index)
    )
    assert not re.search(
        r"\bExchange|NestedLoop|Cartesian|EvalPython", plan_of(flagged_df)
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(flagged_df, "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_LIMIT


def test_large_merge_shuffles_only_keys_from_partitions_with_late_hits(
    spark, tmp_path, plan_of, monkeypatch
):
    daily_hits = [{"t": MONDAY_EPOCH + day * DAY} for day in (0, 1, 2, 300)]
    stored_df = create_store(tmp_path, hit_log(spark, daily_hits)).read(HITS)
    hits_df = classify.encode_method(
        parsed_hits(spark, [daily_hits[0], daily_hits[3], {"path": "/missed"}])
    )
    plans = []
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 1)
    monkeypatch.setattr(lookup, "pin", lambda df: plans.append(plan_of(df)) or pin(df))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = merge.incremental_merge(
            hits_df.cache(), stored_df, daily_hits[3]["t"], "hit_no"
        )
    (plan,) = plans
    assert "Broadcast" not in plan
    assert re.search(r"PartitionFilters: .*dt#\d+ IN \(2024-01-01,2024-10-27\)", plan)
    exchanges = re.findall(r"\) Exchange\nInput .*", plan)
    assert (len(exchanges), plan.count("[partial_")) == (2, 2)
    assert not re.search("referrer|agent", "".join(exchanges))
    assert not re.search(r"\bExchange", plan_of(merged_df))
    assert collect_tuples(merged_df, "path", "agent") == [("/missed", "Demo/1.0")]


def test_stored_keys_are_prefiltered_for_millions_of_late_hits(spark, monkeypatch):
    hits = [{"path": f"/{i}"} for i in range(300)]
    stored_df = hit_log(spark, hits)
    late_df = hit_log(spark, hits[:100])

    def get_candidate_paths():
        keys_df = merge.count_stored_keys(
            stored_df, late_df, merge.LateHitStats(25_000_000, [MONDAY_EPOCH])
        )
        return set(collect_tuples(keys_df, "path"))

    assert get_candidate_paths() == set(collect_tuples(late_df, "path"))
    monkeypatch.setattr(merge, "MAX_FILTER_WORDS", 3)
    assert get_candidate_paths() > set(
        collect_tuples(late_df, "path")
    ), "a crowded filter lets more through, and loses none"


def test_pruning_host_index_to_batch_avoids_shuffle(spark, plan_of):
    dns_rows = [(f"192.0.2.{i}", 1, f"h{i}.") for i in range(99)]
    dns_df = make_df(spark, dns_rows, schema.DNS_ANSWERS)
    hits_df = parsed_hits(spark, [{}, {}, {"ipnr": "203.0.113.1"}])
    with settings(spark, {lookup.BROADCAST_BYTES_CONF[0]: "500"}):
        resolved_df = enrich.resolve_hosts(
            hits_df, enrich.build_host_index(dns_df).needed_by(hits_df)
        )
    assert not re.search(r"\bExchange", plan_of(resolved_df))
    assert sorted(collect_tuples(resolved_df, "fqn")) == [
        ("NXDOMAIN",),
        ("h1.",),
        ("h1.",),
    ]


def test_recent_and_single_day_reports_skip_old_partitions(spark, tmp_path):
    hits = [{"t": MONDAY_EPOCH - days * DAY} for days in (0, 0, 3, 4, 500)]
    store = create_store(tmp_path, hit_log(spark, hits))
    # Corrupt the oldest partition so that any query reading it fails.
    for file in Path(store.paths(HITS)[0]).glob("*.parquet"):
        file.write_bytes(b"no Parquet")
    geo_ranges_df = make_df(
        spark, [(0xC0000200, 0xC00002FF, "CH", "CHE", "")], schema.GEO_RANGES
    )
    args = store.read(HITS), enrich.build_geo_index(geo_ranges_df), "CHE"
    recent_df = listings.recent_country_visitors(*args, newest=3, latest_t=MONDAY_EPOCH)
    assert collect_tuples(recent_df, "id") == [(2,), (1,), (3,)]
    single_day_df = catalog.run_report_on_store(
        "hits_on_day", store, day=date(2024, 1, 1)
    )
    assert len(single_day_df.inputFiles()) == 1


def test_update_comparison_does_not_shuffle_store(spark, tmp_path, plan_of):
    create_store(tmp_path, hit_log(spark, [{}, {"t": MONDAY_EPOCH + DAY, "rogue": 1}]))
    result = maintain.reclassify_log(spark, tmp_path, classify.HitClassifier())
    assert not re.search(r"\bExchange", plan_of(result.comparison()))
    assert len(result.changed().inputFiles()) == 1


def test_top_pages_applies_partial_window_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert "row_number(), 10, Partial" in plan_of(
        traffic.top_pages_per_country(spark, sample_dir)
    )
