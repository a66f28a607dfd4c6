"""Tests comparing sketch estimates and search terms with exact counts computed in plain Python."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from footfall.functions.times import DAY
from footfall.jobs.sketches import store_visitor_sketches
from footfall.plans import shared_sql, traffic
from footfall.plans.example import SITE
from footfall.reports import estimates
from tests.awkward import write_edge_case_tables
from tests.support import (
    DEFAULT_HIT,
    query_duckdb,
    assert_same_rows,
    hit_log,
    collect_tuples,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_dir, tmp_path):
    return sample_dir if request.param == "sample" else write_edge_case_tables(tmp_path)


def test_visitor_estimates_are_within_tolerance(spark, data_dir):
    query = f"SELECT {shared_sql.epoch_to_date()}, (ipnr, agent) FROM {shared_sql.HUMAN_HITS}"
    _, hits = query_duckdb(data_dir, query)
    rows = collect_tuples(traffic.approx_visitors(spark, data_dir))
    assert {day: count for day, count, *_ in rows} == Counter(day for day, _ in hits)
    for day, _, *approx_counts in rows:
        for window_days, estimate in zip((1, 7, 28), approx_counts, strict=True):
            exact_count = len(
                {
                    visitor
                    for hit_day, visitor in hits
                    if 0 <= (day - hit_day).days < window_days
                }
            )
            assert estimate == pytest.approx(exact_count, rel=0.02, abs=1)


def test_sketches_are_bounded_in_size_and_update_incrementally(spark, tmp_path):
    first_day_df = spark.range(200_000).withColumns(
        {name: F.lit(value) for name, value in DEFAULT_HIT.items()}
    )
    store_visitor_sketches(
        first_day_df.withColumn("agent", F.col("id").cast("string")), SITE, tmp_path
    )
    next_day_df = hit_log(spark, [{"t": DEFAULT_HIT["t"] + DAY}])
    store_visitor_sketches(next_day_df, SITE, tmp_path)
    sketches_df = store_visitor_sketches(next_day_df, SITE, tmp_path)

    assert max(len(row.visitors) for row in sketches_df.collect()) < 40_000
    _, latest = estimates.approx_visitors(sketches_df).orderBy("dt").collect()
    assert (latest.hits, latest.visitors_1d) == (1, 1)
    assert latest.visitors_7d == pytest.approx(200_001, rel=0.02)


def test_size_quantiles_are_within_rank_error(spark, data_dir):
    query = """SELECT (status, requisite), list(size ORDER BY size) FROM hit_log
               WHERE size IS NOT NULL GROUP BY ALL"""
    groups = dict(query_duckdb(data_dir, query)[1])
    rows = traffic.approx_size_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        sizes = groups[row.status, row.requisite]
        assert (row.n, row.max_size) == (len(sizes), sizes[-1])
        for quantile, size in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert size in sizes
            assert bisect_left(sizes, size) <= (quantile + 0.001) * row.n + 1
            assert bisect_right(sizes, size) >= (quantile - 0.001) * row.n - 1


def assert_heavy_hitters(rows, field, counts):
    total = sum(counts.values())
    rows_by_value = {row.value: row for row in rows if row.field == field}
    assert {value for value, count in counts.items() if count >= 0.005 * total} <= set(
        rows_by_value
    )
    for value, row in rows_by_value.items():
        assert counts[value] >= 0.004 * total
        assert (row.estimate, row.total) == (
            pytest.approx(counts[value], abs=total / 2000),
            total,
        )


def test_finds_all_heavy_hitters(spark, data_dir):
    rows = traffic.approx_heavy_hitters(spark, data_dir).collect()
    for field in ("ipnr", "path", "referrer", "agent"):
        query = f"SELECT {field}, count(*) FROM hit_log WHERE {field} IS NOT NULL GROUP BY ALL"
        assert_heavy_hitters(rows, field, dict(query_duckdb(data_dir, query)[1]))


def test_finds_heavy_hitter_at_threshold_in_high_cardinality_column(spark):
    hits_df = spark.range(400_000, numPartitions=4).selectExpr(
        "CASE WHEN id < 2000 THEN 'early' WHEN id % 3 = 0 THEN '' ELSE string(id) END AS path"
    )
    counts = Counter(
        "early" if n < 2000 else "" if n % 3 == 0 else str(n) for n in range(400_000)
    )
    assert_heavy_hitters(
        estimates.approx_heavy_hitters(hits_df, ["path"]).collect(), "path", counts
    )


def reference_search_term(referrer):
    query_params = referrer.partition("#")[0].partition("?")[2].split("&")
    encoded = next((param[2:] for param in query_params if param.startswith("q=")), "")
    if re.search("%(?![0-9a-fA-F]{2})", encoded):
        return ""
    return " ".join(
        filter(None, unquote_plus(encoded).encode().lower().decode().split(" "))
    )


def test_search_terms_match_reference(spark, data_dir):
    query = f"""SELECT referrer, ipnr, path FROM {shared_sql.HUMAN_HITS}
                WHERE starts_with({shared_sql.ascii_lower("referrer")}, 'https://search.')"""
    ips_by_term = defaultdict(set)
    path_counts_by_term = defaultdict(Counter)
    for referrer, ipnr, path in query_duckdb(data_dir, query)[1]:
        if term := reference_search_term(referrer):
            ips_by_term[term].add(ipnr)
            path_counts_by_term[term][path] += 1
    expected = [
        (
            term,
            counts.total(),
            len(ips_by_term[term]),
            max(sorted(counts), key=counts.get),
        )
        for term, counts in path_counts_by_term.items()
    ]
    assert expected
    assert_same_rows(collect_tuples(traffic.search_terms(spark, data_dir)), expected)
