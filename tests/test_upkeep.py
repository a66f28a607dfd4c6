"""Tests for migrations, updates, snapshots and summaries, including unchanged data and rejected operations."""

from datetime import date

import pytest

from footfall import schema
from footfall.functions.times import DAY
from footfall.jobs import (
    backup,
    consolidate,
    load,
    maintain,
    migrate,
    retention,
    summary,
)
from footfall.operators.classify import HitClassifier
from footfall.operators.enrich import build_host_index, build_geo_index
from footfall.sources import store
from footfall.sources.commits import Transaction, open_version
from footfall.sources.store import (
    HITS,
    InvalidHitsError,
    create_store,
    begin_new_store,
    record_load,
)
from tests.support import (
    DEFAULT_HIT,
    MONDAY_EPOCH,
    archive_line,
    assert_same_rows,
    make_df,
    hit_log,
    parsed_hits,
    collect_tuples,
    values,
    write_logs,
)


@pytest.fixture
def old_log(spark):
    overrides = [
        {},
        {"ipnr": None},
        {"path": None, "t": "x"},
        {"t": "1.5"},
        {"size": "-"},
    ]
    hits = [
        {**DEFAULT_HIT, "id": i, "t": " 5.0", "size": "+7", **fields}
        for i, fields in enumerate(overrides, 1)
    ]
    return make_df(spark, hits, schema.HIT_LOG_V0)


def test_migration_accounts_for_every_row_and_is_idempotent(spark, tmp_path, old_log):
    hosts_df = make_df(spark, [(DEFAULT_HIT["ipnr"], "h.")], schema.IP_HOSTS)
    geo_index = build_geo_index(make_df(spark, [], schema.GEO_RANGES))
    for _ in range(2):
        result = migrate.migrate_log_table(old_log, hosts_df, geo_index, tmp_path)
        migrated_rows = collect_tuples(result.rows, "id", "t", "size", "gip_country")
        assert sorted(migrated_rows) == [(1, 5, 7, None), (5, 5, None, None)]
    assert sorted(collect_tuples(result.lost, "id", "t", "step_no", "reason")) == [
        (2, " 5.0", 1, "address not in host table"),
        (3, "x", 2, "path is null"),
        (4, "1.5", 3, "t is no whole number"),
    ]
    assert collect_tuples(result.counts, "n_before", "n_after") == [
        (5, 4),
        (4, 3),
        (3, 2),
        (2, 2),
    ]

    txn = Transaction(open_version(spark, tmp_path))
    record_load(txn, 1, 2)
    txn.commit()
    with pytest.raises(FileExistsError):
        migrate.migrate_log_table(old_log, hosts_df, geo_index, tmp_path)


def test_strict_migration_fails_before_any_write(tmp_path, old_log):
    with pytest.raises(InvalidHitsError, match="t is no whole number"):
        migrate.run_migration(old_log, migrate.CHANGE_TYPES, tmp_path, strict=True)
    assert list(tmp_path.iterdir()) == []


def test_reclassify_rewrites_only_stale_partitions(spark, tmp_path):
    hits = [
        {},
        {"t": MONDAY_EPOCH + DAY},
        {"t": MONDAY_EPOCH + DAY, "rogue": 1, "robot": None},
    ]
    before = create_store(tmp_path, hit_log(spark, hits))
    result = maintain.reclassify_log(spark, tmp_path, HitClassifier())
    assert values(result.comparison().filter("changed"), "id") == [3]
    assert result.after.added_since(before).partitions(HITS) == ["2024-01-02"]
    expected_df = hit_log(spark, [hits[0], hits[1], hits[1]])
    assert_same_rows(
        collect_tuples(result.after.read(HITS).drop("dt")), collect_tuples(expected_df)
    )
    assert maintain.reclassify_log(spark, tmp_path, HitClassifier()).after.number == 2


def test_repeated_geo_backfill_reports_changes_without_a_join(
    spark, any_scale, tmp_path, capsys
):
    def backfill(*ranges):
        geo_index = build_geo_index(make_df(spark, ranges, schema.GEO_RANGES))
        comparison_df = maintain.backfill_geo(spark, tmp_path, geo_index).comparison()
        comparison_df.explain()
        assert "Join" not in capsys.readouterr().out
        return collect_tuples(
            comparison_df.orderBy("id"), "old_gip_city", "gip_city", "changed"
        )

    null_geo = {"gip_country": None, "gip_city": None}
    next_day_hit = {"t": MONDAY_EPOCH + DAY, "ipnr": "192.0.2.2"}
    create_store(
        tmp_path, hit_log(spark, [{}, null_geo, {"ipnr": "999.1.1.1"}, next_day_hit])
    )
    bern_range = (0xC0000200, 0xC00002FF, "CH", "CHE", "Bern")
    unchanged = ("Bern", "Bern", False)
    assert backfill(bern_range) == [
        unchanged,
        (None, "Bern", True),
        ("Bern", None, True),
        unchanged,
    ]

    thun_range = 0xC0000202, 0xC0000202, "CH", "CHE", "Thun"
    assert backfill(bern_range, thun_range) == [
        unchanged,
        unchanged,
        (None, None, False),
        ("Bern", "Thun", True),
    ]
    expected = [
        {},
        {},
        {"ipnr": "999.1.1.1", **null_geo},
        {**next_day_hit, "gip_city": "Thun"},
    ]
    stored_df = store.read_log(spark, tmp_path).drop("dt")
    assert_same_rows(
        collect_tuples(stored_df), collect_tuples(hit_log(spark, expected))
    )


def test_snapshot_is_complete_and_cannot_be_overwritten(spark, tmp_path):
    day = date(2024, 3, 25)
    store_dir = tmp_path / "store"
    backup_dir = tmp_path / "backups"
    with pytest.raises(FileNotFoundError):
        backup.snapshot_tables(spark, store_dir, backup_dir, day)
    hits_df = create_store(store_dir, hit_log(spark, [{}, {"t": 0}])).read(HITS)

    uncommitted_txn = begin_new_store(spark, backup_dir / "log-2024-03-25")
    uncommitted_txn.append(HITS, hits_df.limit(1))
    backup.snapshot_tables(spark, store_dir, backup_dir, day)
    with pytest.raises(FileExistsError):
        backup.snapshot_tables(spark, store_dir, backup_dir, day)
    snapshot = open_version(spark, backup_dir / "log-2024-03-25")
    assert_same_rows(collect_tuples(snapshot.read(HITS)), collect_tuples(hits_df))


def test_summary_merge_counts_each_hit_once_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    log_df = hit_log(spark, [{}, {"t": MONDAY_EPOCH + DAY}])
    batch = [
        {},
        {"t": MONDAY_EPOCH + 1, "size": None},
        {"t": MONDAY_EPOCH + 2 * DAY},
        {"t": MONDAY_EPOCH + 2 * DAY},
    ]
    initial_snapshot = summary.build_summary(log_df, tmp_path)

    def merge(hits):
        merged = summary.merge_into_summary(parsed_hits(spark, hits), log_df, tmp_path)
        changes_df = summary.get_summary_changes(merged).orderBy("dt")
        return collect_tuples(changes_df, "hits", "bytes", "added", "action")

    expected = [(2, 100, 1, "updated"), (1, 100, 0, "kept"), (2, 200, 2, "inserted")]
    assert merge(batch) == expected
    assert merge(batch) == expected
    overlapping_batch = [*batch, {"t": MONDAY_EPOCH + 2}]
    assert merge(overlapping_batch) == [
        (3, 200, 1, "updated"),
        expected[1],
        (2, 200, 0, "kept"),
    ]
    rewritten_partitions = (
        open_version(spark, tmp_path)
        .added_since(initial_snapshot)
        .partitions(summary.DAILY_PATHS)
    )
    assert rewritten_partitions == ["2024-01-01", "2024-01-03"]


def test_restore_succeeds_when_store_data_files_are_corrupt(spark, tmp_path):
    day = date(2024, 3, 25)
    store_dir = tmp_path / "store"
    backup_dir = tmp_path / "backups"
    original_df = hit_log(spark, [{}, {"t": 0}, {"agent": None}])
    txn = Transaction(create_store(store_dir, original_df))
    with pytest.raises(FileNotFoundError):
        backup.open_snapshot(spark, backup_dir, day)
    snapshot = backup.snapshot_tables(spark, store_dir, backup_dir, day)
    txn.clear(HITS)
    store.append_hits(txn, hit_log(spark, [{}, {"id": 9}, {"agent": ""}]))
    record_load(txn, 1, 2)
    differences = collect_tuples(
        backup.diff_against_snapshot(txn.commit(), snapshot), "id", "action"
    )
    assert sorted(differences) == [(2, "recovered"), (3, "reverted"), (9, "removed")]

    # Simulate corruption: truncate every data file in the store so that none is readable.
    for file in store_dir.rglob("*.parquet"):
        file.write_bytes(b"")
    restored = backup.restore_snapshot(snapshot, store_dir)
    assert_same_rows(
        collect_tuples(restored.read(HITS).drop("dt")), collect_tuples(original_df)
    )
    assert (restored.paths(store.LOADS), store.get_hit_stats(restored).max_id) == (
        [],
        3,
    )


def test_compaction_rewrites_only_selected_partitions_and_is_idempotent(
    spark, tmp_path
):
    txn = begin_new_store(spark, tmp_path)
    for i in range(3):
        store.append_hits(
            txn, hit_log(spark, [{"id": i}, {"id": i + 3, "t": MONDAY_EPOCH + DAY}])
        )
    before = txn.commit()
    after = maintain.compact_store(spark, tmp_path, first_day=date(2024, 1, 2))
    assert values(after.file_sizes(HITS).orderBy("dt"), "files") == [3, 1]
    assert after.paths(HITS, ["2024-01-01"]) == before.paths(HITS, ["2024-01-01"])
    assert_same_rows(
        collect_tuples(after.read(HITS)), collect_tuples(before.read(HITS))
    )
    assert (
        maintain.compact_store(spark, tmp_path, date(2024, 1, 2)).number == after.number
    )


def test_retention_counts_each_deleted_hit_once(spark, tmp_path):
    ages = [61 * DAY, 60 * DAY + 1, 60 * DAY, 30 * DAY, 0]
    now = MONDAY_EPOCH + 600
    before = create_store(tmp_path, hit_log(spark, [{"t": now - age} for age in ages]))
    after = retention.apply_retention(spark, tmp_path, now)
    retained = collect_tuples(after.read(HITS).orderBy("id"), "id", "ipnr", "gip_city")
    assert retained == [
        (3, "192.0.2.0", None),
        (4, DEFAULT_HIT["ipnr"], "Bern"),
        (5, DEFAULT_HIT["ipnr"], "Bern"),
    ]
    assert after.unused_paths() == before.paths(HITS)[:2]
    assert retention.apply_retention(spark, tmp_path, now).number == after.number

    totals_df = retention.apply_retention(spark, tmp_path, now + 1).read(
        store.DELETED_TOTALS
    )
    assert collect_tuples(totals_df.orderBy("dt"), "hits", "bytes") == [
        (1, 100),
        (2, 200),
    ]


def test_rerunning_consolidation_does_not_duplicate_hits(spark, tmp_path, old_log):
    create_store(tmp_path / "store", hit_log(spark, [{"id": 7}]))
    lines = [
        archive_line(),
        archive_line(path="/b"),
        archive_line(verb="get"),
        "made-up junk",
    ]
    legacy_dir = write_logs(
        tmp_path / "legacy", {"old": [f"[x] {line}" for line in lines]}
    )
    hosts_df = make_df(spark, [(DEFAULT_HIT["ipnr"], "h.")], schema.IP_HOSTS)
    geo_index = build_geo_index(
        make_df(spark, [(0xC0000200, 0xC00002FF, "CH", "", "")], schema.GEO_RANGES)
    )
    lookups = load.Lookups(
        build_host_index(make_df(spark, [], schema.DNS_ANSWERS)),
        geo_index,
        HitClassifier(),
    )

    args = (
        old_log,
        hosts_df,
        legacy_dir,
        tmp_path / "archives",
        tmp_path / "store",
        lookups,
    )
    result = consolidate.consolidate_history(*args)
    hits = collect_tuples(
        consolidate.get_hits_with_origin(result), "id", "origin", "old_id"
    )
    assert sorted(hits) == [(8, "table", 1), (9, "table", 5), (10, "legacy", None)]
    counts = collect_tuples(result.after.read(store.ORIGIN_COUNTS))
    assert sorted(counts) == [("legacy", 4, 1, 1, 1, 1), ("table", 5, 2, 0, 0, 3)]
    assert consolidate.consolidate_history(*args).hits().isEmpty()
