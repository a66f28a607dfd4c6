"""Tests for lookup joins, range joins and the incremental merge."""

import random

import pytest
from pyspark.sql import functions as F

from footfall import schema
from footfall.operators.classify import encode_method
from footfall.operators.enrich import (
    geolocate,
    build_host_index,
    build_geo_index,
    resolve_hosts,
)
from footfall.operators.lookup import Lookup
from footfall.operators.merge import incremental_merge, find_missing_late_hits
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    make_df,
    hit_log,
    parsed_hits,
    settings,
    collect_tuples,
    values,
)


def make_skewed_facts(spark):
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 != 0, F.col("id") % 500)
    return spark.range(4000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, any_scale, how):
    facts_df = make_skewed_facts(spark)
    names_df = spark.range(300).selectExpr("id AS key", "-id AS name")
    joined_df = Lookup(names_df, "key").join(facts_df, how)
    assert_same_rows(
        collect_tuples(joined_df),
        collect_tuples(facts_df.join(names_df, "key", how), *joined_df.columns),
    )


def test_hot_key_is_spread_across_partitions_when_lookup_is_too_large_to_broadcast(
    spark,
):
    with settings(spark, CLUSTER_LIKE_CONF):
        lookup = Lookup(spark.range(300).selectExpr("id AS key", "-id AS name"), "key")
        joined_df = lookup.join(make_skewed_facts(spark)).withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = values(joined_df.groupBy("task").count(), "count")
    assert not lookup.is_small
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_geolocate_picks_matching_range_with_highest_start(spark, any_scale):
    rng = random.Random(5)
    starts = rng.sample(range(2**31 - 3000, 2**31 + 30_000), 300)
    widths = [-3, 0, 0, 1, 9, 40, 40, 40, 90, 1024]
    ranges = [
        (start, start + rng.choice(widths), str(start), None, None) for start in starts
    ]
    ranges.append((2**31 + 20_000, 2**31 + 2**22, "wide", None, None))
    ip_numbers = {
        bound + offset
        for ip_range in ranges
        for bound in ip_range[:2]
        for offset in (-1, 0, 1)
    }

    hits_df = hit_log(
        spark,
        [{"ipnr": ".".join(map(str, n.to_bytes(4))), "size": n} for n in ip_numbers],
    )
    geo_index = build_geo_index(make_df(spark, ranges, schema.GEO_RANGES))
    expected = [
        (n, max((r for r in ranges if r[0] <= n <= r[1]), default=[None] * 3)[2])
        for n in ip_numbers
    ]
    located_df = geolocate(hits_df, geo_index, keep_unlocated=True)
    assert_same_rows(collect_tuples(located_df, "size", "gip_country"), expected)
    assert geolocate(hits_df, geo_index).count() == sum(
        country is not None for _, country in expected
    )


def test_geolocate_scales_to_thousands_of_wide_nested_ranges(spark):
    ranges = [(1000 * i, 2**23 - i, str(i), None, None) for i in range(3000)]
    hits_df = hit_log(
        spark, [{"ipnr": ipnr} for ipnr in ("0.0.7.207", "0.64.0.0", "0.127.255.250")]
    )
    located_df = geolocate(
        hits_df, build_geo_index(make_df(spark, ranges, schema.GEO_RANGES))
    )
    assert values(located_df.orderBy("id"), "gip_country") == ["1", "2999", "6"]


def test_resolve_hosts_uses_last_dns_answer(spark):
    answers = [
        ("a", 2, "m."),
        ("a", 1, "z."),
        ("a", 2, "n."),
        ("a", 2, "n."),
        ("b", 1, "SERVFAIL"),
    ]
    hits_df = parsed_hits(spark, [{"ipnr": ipnr} for ipnr in "aabc"])
    resolved_df = resolve_hosts(
        hits_df, build_host_index(make_df(spark, answers, schema.DNS_ANSWERS))
    )
    assert values(resolved_df.orderBy("hit_no"), "fqn") == [
        "n.",
        "n.",
        "SERVFAIL",
        "NXDOMAIN",
    ]


def test_merge_deduplicates_late_hits_and_keeps_new_duplicates(spark):
    stored_df = hit_log(spark, [{"t": 90, "path": "/a"}, {"t": 100, "path": "/b"}])
    incoming = [
        (90, "/a"),
        (100, "/b"),
        (100, "/c"),
        *[(80, "/d")] * 2,
        *[(110, "/e")] * 2,
    ]
    hits_df = encode_method(
        parsed_hits(spark, [{"t": t, "path": p, "size": 1} for t, p in incoming])
    )

    assert sorted(
        values(find_missing_late_hits(hits_df, stored_df, 100), "hit_no")
    ) == [3, 4, 5]
    inserts_df = incremental_merge(hits_df, stored_df, 100, "hit_no")
    assert sorted(values(inserts_df, "hit_no")) == [3, 4, 6, 7]

    merged_df = stored_df.unionByName(inserts_df, allowMissingColumns=True)
    assert incremental_merge(hits_df, merged_df, 110, "hit_no").isEmpty()
    assert incremental_merge(
        hits_df, stored_df.limit(0), None, "hit_no"
    ).count() == len(incoming)
