"""Tests for batch and streaming loads: validation, idempotency and restarts. Malformed lines are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from footfall.functions.times import DAY
from footfall.jobs import archive, load, maintain
from footfall.plans import loading
from footfall.reports.audits import load_stats
from footfall.site import Site
from footfall.sources.commits import open_version
from footfall.sources.store import HITS, LOADS, QUARANTINE, create_store
from footfall.sources.text_logs import LogFolder
from footfall.streaming import loader
from footfall.streaming.runner import Sink
from tests.awkward import write_edge_case_tables
from tests.support import (
    MONDAY_EPOCH,
    archive_line,
    hit_log,
    raw_line,
    collect_tuples,
    values,
    write_logs,
    write_tables,
)

NEW_LINE = archive_line(t=MONDAY_EPOCH + 5, path="/new")
LATE_LINE = archive_line(t=MONDAY_EPOCH - 400 * DAY, path="/late")
DROPPED_LINES = [
    archive_line(),
    archive_line(verb="PROPFIND"),
    archive_line(ipnr="203.0.113.1"),
]
GEO_RANGE_ROWS = [(0xC0000200, 0xC00002FF, "CH", "CHE", "Bern")]


@pytest.fixture(scope="module")
def lookups(spark, tmp_path_factory):
    tables = {"geo_ranges": GEO_RANGE_ROWS, "dns_answers": []}
    return load.Lookups.read(
        spark, write_tables(tmp_path_factory.mktemp("data"), **tables), Site()
    )


@pytest.fixture
def store_dir(spark, tmp_path):
    return create_store(tmp_path / "store", hit_log(spark, [{"id": 7}])).root.path


@pytest.fixture
def sink(tmp_path, store_dir):
    return Sink(store_dir, str(tmp_path / "progress"))


def logs(spark, tmp_path, **files):
    return LogFolder(spark, write_logs(tmp_path / "archives", files))


def read_store_state(spark, store_dir):
    store = open_version(spark, store_dir)
    watermarks = sorted(values(store.read(LOADS), "max_t_at_load_start"))
    return sorted(collect_tuples(store.read(HITS), "id", "path")), watermarks


def test_loading_twice_adds_only_an_audit_row(spark, tmp_path, store_dir, lookups):
    archives = logs(
        spark,
        tmp_path,
        a=[LATE_LINE, NEW_LINE],
        b=[NEW_LINE, *DROPPED_LINES, LATE_LINE],
    )
    result = load.load_logs(archives, ["b", "a"], store_dir, lookups)
    expected_hits = [(7, "/"), (8, "/new"), (9, "/late"), (10, "/new")]
    assert read_store_state(spark, store_dir) == (expected_hits, [MONDAY_EPOCH])
    assert collect_tuples(result.late_hits(), "id", "fqn", "gip_city") == [
        (9, "NXDOMAIN", "Bern")
    ]

    assert load.load_logs(archives, ["b", "a"], store_dir, lookups).hits().isEmpty()
    assert read_store_state(spark, store_dir) == (
        expected_hits,
        [MONDAY_EPOCH, MONDAY_EPOCH + 5],
    )

    compacted = maintain.compact_store(spark, store_dir)
    assert compacted.partitions(HITS) == ["2022-11-27", "2024-01-01"]
    assert read_store_state(spark, store_dir) == (
        expected_hits,
        [MONDAY_EPOCH, MONDAY_EPOCH + 5],
    )


def test_strict_load_reports_malformed_line_and_writes_nothing(
    spark, tmp_path, store_dir, lookups
):
    archives = logs(spark, tmp_path, a=[NEW_LINE, "first bad", "second bad"])
    with pytest.raises(load.MalformedArchiveError, match="of a: 'first bad'"):
        load.load_logs(archives, ["a"], store_dir, lookups)
    with pytest.raises(FileNotFoundError):
        load.load_logs(archives, ["a", "missing"], store_dir, lookups, strict=False)
    store = open_version(spark, store_dir)
    assert (store.number, store.unused_paths()) == (1, [])


def test_uncommitted_files_from_failed_load_are_not_read(
    spark, tmp_path, store_dir, lookups
):
    archives = logs(spark, tmp_path, a=[NEW_LINE])
    with pytest.raises(loading.SimulatedFailure):
        failing_change = loading.FailingChange(open_version(spark, store_dir))
        load.write_load(archives.read(), failing_change, lookups, strict=True)
    orphan_path, _, _ = open_version(spark, store_dir).unused_paths()
    assert values(spark.read.parquet(orphan_path), "path") == ["/new"]
    assert read_store_state(spark, store_dir) == ([(7, "/")], [])

    load.load_logs(archives, ["a"], store_dir, lookups)
    assert read_store_state(spark, store_dir) == (
        [(7, "/"), (8, "/new")],
        [MONDAY_EPOCH],
    )


def test_initial_load_requires_force_to_overwrite_store(
    spark, tmp_path, store_dir, lookups
):
    archives = logs(spark, tmp_path, b=[LATE_LINE, LATE_LINE], a=[NEW_LINE, "junk"])
    with pytest.raises(FileExistsError):
        load.run_initial_load(archives, store_dir, lookups)
    result = load.run_initial_load(archives, store_dir, lookups, force=True)
    assert read_store_state(spark, store_dir) == (
        [(1, "/new"), (2, "/late"), (3, "/late")],
        [-1],
    )
    assert collect_tuples(result.quarantined()) == [("a", "junk", "layout")]


def test_load_records_dropped_lines_in_counts_and_journal(
    spark, tmp_path, store_dir, lookups
):
    archives = logs(
        spark, tmp_path, a=[NEW_LINE, "junk"], b=[*DROPPED_LINES, LATE_LINE, LATE_LINE]
    )
    result = load.load_logs(archives, ["a", "b"], store_dir, lookups, strict=False)
    expected_stats_df = load_stats(
        archives.read(), result.before.read(HITS), MONDAY_EPOCH, lookups.places
    )
    assert collect_tuples(result.counts().drop("run_no")) == collect_tuples(
        expected_stats_df
    )

    latest_version = load.load_logs(
        archives, ["a"], store_dir, lookups, strict=False
    ).after
    assert values(load.read_load_journal(latest_version), "line") == ["junk"]
    journal_df = load.read_load_journal(latest_version, result.after.number)
    assert sorted(
        collect_tuples(journal_df, "file_name", "line_no", "event", "id")
    ) == [
        ("a", 2, "damaged", None),
        ("b", 2, "late", None),
        ("b", 2, "unknown_verb", None),
        ("b", 3, "late", None),
        ("b", 3, "unlocated", None),
        ("b", 4, "late", 9),
    ]


def test_micro_batch_replay_is_idempotent(spark, tmp_path, store_dir, lookups, sink):
    def run_stream(**files):
        loader.stream_logs(
            logs(spark, tmp_path, **files), lambda: lookups, sink
        ).awaitTermination()

    run_stream(a=[NEW_LINE, "junk", NEW_LINE])
    # Simulate a crash between the store commit and the checkpoint commit.
    for commit_file in (tmp_path / "progress/commits").iterdir():
        commit_file.unlink()
    run_stream(b=[NEW_LINE, LATE_LINE])

    expected_hits = [(7, "/"), (8, "/new"), (9, "/new"), (10, "/late")]
    assert read_store_state(spark, store_dir) == (
        expected_hits,
        [MONDAY_EPOCH, MONDAY_EPOCH + 5],
    )
    assert collect_tuples(open_version(spark, store_dir).read(QUARANTINE)) == [
        ("a", "junk", "layout")
    ]


def test_stream_loads_one_complete_log_at_a_time(spark, tmp_path, lookups, sink):
    write_logs(tmp_path / "archives/a", {"part-0": [NEW_LINE], "part-1": [NEW_LINE]})
    archives = logs(spark, tmp_path, b=[NEW_LINE])
    loader.stream_logs(archives, lambda: lookups, sink).awaitTermination()
    expected_hits = [(7, "/"), (8, "/new"), (9, "/new")]
    assert read_store_state(spark, sink.table_dir) == (
        expected_hits,
        [MONDAY_EPOCH, MONDAY_EPOCH + 5],
    )


def test_running_stream_picks_up_new_archives_and_dns_answers(
    spark, tmp_path, sink, monkeypatch
):
    monkeypatch.setattr(loader, "MAX_PIECES", 2)
    data_dir = write_tables(tmp_path / "data", geo_ranges=GEO_RANGE_ROWS)
    archives = logs(spark, tmp_path)
    lookups = load.LookupCache(spark, data_dir, Site())
    stream = loader.stream_logs(
        archives, lookups, replace(sink, every="100 milliseconds")
    )
    try:
        for seconds, dns_answers in ((5, []), (6, [("192.0.2.1", 1, "host.example.")])):
            write_tables(data_dir, dns_answers=dns_answers)
            raw_dir = write_logs(
                tmp_path / "raw", {"log": [raw_line(t=MONDAY_EPOCH + seconds), "junk"]}
            )
            archive.archive_raw_logs(spark, raw_dir, archives.path, date(2024, 1, 1))
            for _ in range(2):
                stream.processAllAvailable()
    finally:
        stream.stop()
    store = open_version(spark, sink.table_dir)
    assert values(store.read(HITS).orderBy("id"), "fqn")[1:] == [
        "NXDOMAIN",
        "host.example.",
    ]
    assert store.partitions(HITS) == ["2024-01-01"], "the three writes were merged"
    assert store.read(QUARANTINE).isEmpty()


def test_strict_plan_returns_no_rows_for_malformed_archive(spark, tmp_path):
    lines = [(1, "access_ssl_log", NEW_LINE), (2, "access_ssl_log.processed", "junk")]
    data_dir = write_tables(write_edge_case_tables(tmp_path), archive_lines=lines)
    assert loading.load_logs(spark, data_dir).isEmpty()
