"""Tests for commits, the hit store, text logs and the temporary workspace."""

import gzip
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from footfall import schema
from footfall.functions.times import DAY
from footfall.jobs import backup
from footfall.operators.ordering import add_line_numbers
from footfall.operators.scope import filter_time_range
from footfall.sources import store, workspace
from footfall.sources.commits import (
    Transaction,
    Table,
    get_latest_snapshot,
    open_version,
)
from footfall.sources.tables import read_table
from footfall.sources.text_logs import LogFolder, assign_line_positions
from tests.support import (
    MONDAY_EPOCH,
    assert_same_rows,
    make_df,
    hit_log,
    collect_tuples,
    values,
    write_logs,
)

NOTES = Table(
    "notes", schema.columns(text=schema.TEXT, shelf=schema.TEXT), partition_by="shelf"
)


def test_writes_are_visible_only_after_commit(spark, tmp_path):
    txn = Transaction(get_latest_snapshot(spark, tmp_path))
    txn.append(NOTES, make_df(spark, [("a", "1"), ("b", "x=/%y")], NOTES.schema))
    assert get_latest_snapshot(spark, tmp_path).read(NOTES).isEmpty()
    first_snapshot = txn.commit()

    txn = Transaction(first_snapshot)
    txn.replace(NOTES, make_df(spark, [("c", "x=/%y")], NOTES.schema), ["x=/%y"])
    second_snapshot = txn.commit()
    assert sorted(collect_tuples(open_version(spark, tmp_path).read(NOTES))) == [
        ("a", "1"),
        ("c", "x=/%y"),
    ]
    assert sorted(values(open_version(spark, tmp_path, 1).read(NOTES), "text")) == [
        "a",
        "b",
    ]
    assert second_snapshot.unused_paths() == first_snapshot.paths(NOTES, ["x=/%y"])


def test_second_concurrent_commit_fails(spark, tmp_path):
    first_txn, second_txn = (
        Transaction(get_latest_snapshot(spark, tmp_path)) for _ in range(2)
    )
    first_txn.notes["by"] = "faster"
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()
    assert open_version(spark, tmp_path).notes == {"by": "faster"}


def test_get_latest_snapshot_returns_highest_version(spark, tmp_path):
    for expected_version in range(10):
        snapshot = get_latest_snapshot(spark, tmp_path)
        assert snapshot.number == expected_version
        Transaction(snapshot).commit()


def test_store_round_trips_hits(spark, tmp_path):
    hits_df = hit_log(
        spark, [{"t": -1}, {"t": MONDAY_EPOCH + DAY, "agent": None}, {"size": 2**40}]
    )
    with pytest.raises(FileNotFoundError):
        open_version(spark, tmp_path)
    store.create_store(tmp_path, hits_df)
    with pytest.raises(FileExistsError):
        store.create_store(tmp_path, hits_df)

    snapshot = open_version(spark, tmp_path)
    assert_same_rows(
        collect_tuples(snapshot.read(store.HITS).drop("dt")), collect_tuples(hits_df)
    )
    assert snapshot.partitions(store.HITS) == ["1969-12-31", "2024-01-01", "2024-01-02"]
    assert store.get_hit_stats(snapshot) == store.HitStats(
        hits=3, max_id=3, max_t=MONDAY_EPOCH + DAY
    )


def test_only_outlier_hits_are_repartitioned_by_day(spark, tmp_path):
    time_col = (
        F.when(F.col("id") % 1000 == 0, MONDAY_EPOCH - DAY)
        .otherwise(MONDAY_EPOCH)
        .cast("long")
    )
    defaults_df = F.broadcast(hit_log(spark, [{}]).drop("id", "t"))
    hits_df = (
        spark.range(300_000, numPartitions=3)
        .withColumn("t", time_col)
        .crossJoin(defaults_df)
    )
    snapshot = store.create_store(tmp_path, hits_df)
    assert values(snapshot.file_sizes(store.HITS).orderBy("dt"), "files") == [1, 3]
    daily_counts_df = (
        snapshot.read(store.HITS).groupBy("t").agg(F.count("*"), F.count_distinct("id"))
    )
    assert sorted(collect_tuples(daily_counts_df)) == [
        (MONDAY_EPOCH - DAY, 300, 300),
        (MONDAY_EPOCH, 299_700, 299_700),
    ]
    assert store.get_hit_stats(snapshot) == store.HitStats(
        300_000, 299_999, MONDAY_EPOCH
    )


def test_store_copy_uses_small_input_partitions_and_zstd(spark, tmp_path, monkeypatch):
    source = store.create_store(tmp_path / "source", hit_log(spark, [{}]))
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_append = Transaction.append
    observed_sizes = []
    original_size = spark.conf.get(conf_key)
    monkeypatch.setattr(
        Transaction,
        "append",
        lambda *args: observed_sizes.append(spark.conf.get(conf_key))
        or original_append(*args),
    )
    restored = backup.restore_snapshot(source, tmp_path / "copy")
    assert (observed_sizes, spark.conf.get(conf_key)) == (
        [str(16 * 2**20)],
        original_size,
    )
    (file,) = restored.read(store.HITS).inputFiles()
    assert file.endswith(".zstd.parquet")


def test_invalid_hits_are_rejected_before_any_write(spark, tmp_path):
    with pytest.raises(store.InvalidHitsError, match=r"nulls in fqn \(1 rows\)"):
        store.create_store(tmp_path, hit_log(spark, [{}, {"fqn": None}]))
    with pytest.raises(store.InvalidHitsError, match="t, size"):
        store.create_store(
            tmp_path, hit_log(spark, [{}]).withColumn("t", F.lit("1")).drop("size")
        )
    assert list(tmp_path.iterdir()) == []


def test_expensive_to_compute_hits_are_validated_before_commit(spark, tmp_path):
    txn = store.begin_new_store(spark, tmp_path)
    with pytest.raises(store.InvalidHitsError, match="nulls in t"):
        store.append_hits(txn, hit_log(spark, [{}, {"t": None}]), costly=True)


def test_logs_preserve_lines_and_order_across_two_round_trips(
    spark, any_scale, tmp_path
):
    rng = random.Random(6)
    edge_cases = [
        "",
        "\r",
        "a\rb",
        "  ",
        "é" * 300,
        "same",
        "same",
        "\ufeff",
        "\ufeff\ufeffmarked",
    ]
    names = ["plain", "zipped.1.gz", "odd [name] 100%+*=?", "_old", ".a/b:%2F"]
    logs = {
        name: [rng.choice([*edge_cases, f"line {n}"]) for n in range(1500)]
        for name in names
    }
    rows = [
        (line_no, name, line)
        for name in names
        for line_no, line in enumerate(logs[name], 1)
    ]

    first_folder = LogFolder(spark, tmp_path / "first")
    second_folder = LogFolder(spark, tmp_path / "second")
    shuffled_df = make_df(spark, rng.sample(rows, len(rows)), schema.LINES)
    first_folder.write(assign_line_positions(shuffled_df, "line_id"), names)
    second_folder.write(first_folder.read(), names)
    assert_same_rows(
        collect_tuples(
            add_line_numbers(second_folder.read()), "line_no", "file_name", "line"
        ),
        rows,
    )
    assert list(tmp_path.rglob("*.txt.gz"))


def test_write_fails_on_line_with_unknown_log_name(spark, tmp_path):
    lines_df = assign_line_positions(
        make_df(spark, [(1, "a", "x"), (2, "b", "y")], schema.LINES), "line_id"
    )
    with pytest.raises(ValueError, match="none of the logs"):
        LogFolder(spark, tmp_path).write(lines_df, ["a"])
    assert LogFolder(spark, tmp_path).names() == []


def test_out_of_range_timestamps_are_stored_and_queryable(spark, tmp_path):
    timestamps = [-(10**18) + 1, -5, 17 * 10**14, 10**18 - 1]
    snapshot = store.create_store(
        tmp_path, hit_log(spark, [{"t": t} for t in timestamps])
    )
    assert snapshot.partitions(store.HITS) == ["0001-01-01", "1969-12-31", "9999-12-31"]
    for t in timestamps:
        assert values(
            filter_time_range(store.read_days(snapshot, t - 1, t), t - 1, t), "t"
        ) == [t]


def test_external_log_files_are_read_in_requested_order(spark, any_scale, tmp_path):
    long_log = [f"line {line_no}" for line_no in range(9000)]
    write_logs(tmp_path, {"a b+[1]%": long_log, "c": ["last\r"], ".hidden": ["x"]})
    (tmp_path / "b.gz").write_bytes(gzip.compress(b"first\n\nno line feed"))
    folder = LogFolder(spark, tmp_path)
    assert folder.names() == ["a b+[1]%", "b.gz", "c"]
    lines_df = folder.read(["b.gz", "a b+[1]%", "c"]).orderBy("position")
    assert values(lines_df, "line") == [
        "first",
        "",
        "no line feed",
        *long_log,
        "last\r",
    ]
    with pytest.raises(FileNotFoundError, match="lacks d"):
        folder.read(["c", "d"])


def test_csv_reader_distinguishes_null_from_empty_and_validates_header(spark, tmp_path):
    csv_lines = ["rule_id,field,kind,pattern,only_path"]
    csv_lines += ['1,referrer,equals,"",', '2,path,regex," ""\\.,\r",/']
    write_logs(
        tmp_path,
        {"rogue_rules.csv": csv_lines, "ip_hosts.csv": ["fqn,ipnr", "h.,192.0.2.1"]},
    )
    assert collect_tuples(read_table(spark, tmp_path, "rogue_rules")) == [
        (1, "referrer", "equals", "", None),
        (2, "path", "regex", ' "\\.,\r', "/"),
    ]
    with pytest.raises(Exception, match="header does not conform"):
        read_table(spark, tmp_path, "ip_hosts").collect()
    with pytest.raises(FileNotFoundError, match="no table hit_log"):
        read_table(spark, tmp_path, "hit_log")


def test_temp_folder_is_created_under_checkpoint_dir_and_removed_on_exit(spark):
    with workspace.create_temp_folder(spark, "test") as folder:
        local_path = Path(folder.path.removeprefix("file:"))
        assert workspace.work_table(spark.range(3), folder).count() == 3
    assert local_path.is_relative_to(spark.conf.get(workspace.CHECKPOINT_DIR_KEY))
    assert local_path.parent.exists() and not local_path.exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
