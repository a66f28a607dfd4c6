"""Test that shards have balanced sizes, contiguous slots and the corpus's source distribution."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import get_executed_plan


def collect_shards(rows, num_shards):
    sorted_rows = sorted(rows, key=lambda row: row.slot)
    shards = [
        [row for row in sorted_rows if row.shard == shard]
        for shard in range(num_shards)
    ]
    assert sum(map(len, shards)) == len(rows)
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    return shards


@pytest.fixture(scope="module")
def skewed(spark):
    source = F.expr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 13) END"
    )
    return spark.range(5003).select(F.col("id").alias("doc_id"), source.alias("source"))


def test_shards_and_shard_slices_preserve_source_distribution(skewed, any_scale):
    result = assign_shards(skewed, 8).collect()
    assert sorted(row.doc_id for row in result) == list(range(5003))
    corpus_counts = Counter(row.source for row in result)
    for shard in collect_shards(result, 8):
        for shard_slice in (shard, shard[100:300]):
            slice_counts = Counter(row.source for row in shard_slice)
            assert all(
                abs(slice_counts[s] - n * len(shard_slice) / 5003) < 4
                for s, n in corpus_counts.items()
            )


def test_assignment_depends_on_seed_but_not_partitioning(skewed):
    baseline_df = assign_shards(skewed, 8, seed=1)
    assert "Python" not in get_executed_plan(
        baseline_df
    ) and "Arrow" not in get_executed_plan(baseline_df)
    assert set(baseline_df.collect()) == set(
        assign_shards(skewed.repartition(3), 8, seed=1).collect()
    )
    assert (
        len(
            set(baseline_df.collect()) & set(assign_shards(skewed, 8, seed=2).collect())
        )
        < 50
    )


@pytest.mark.parametrize("count", [1, 4, 40])
def test_assigns_slot_to_every_edge_case_row(docs, rows, count):
    result = assign_shards(docs, count).collect()
    collect_shards(result, count)
    assert Counter(row[:4] for row in result) == Counter(rows)
    assert {row.rank for row in result} == {"theirs"}


def test_handles_empty_input(no_docs):
    assert assign_shards(no_docs, 8).collect() == []


def test_written_shards_are_in_slot_order(spark, skewed, tmp_path):
    write_shards(assign_shards(skewed, 2), f"{tmp_path}/shards")
    files = sorted((tmp_path / "shards/shard=1").glob("part-*"))
    slots = [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert slots == list(range(2501))
