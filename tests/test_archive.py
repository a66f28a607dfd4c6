"""Tests for archiving raw and legacy logs. The malformed lines are synthetic."""

import gzip
from datetime import date

import pytest

from footfall.jobs import archive
from footfall.sources import text_logs
from footfall.sources.text_logs import LogFolder
from tests.support import archive_line, raw_line, collect_tuples, values, write_logs

TODAY = date(2024, 1, 31)


def read_log_contents(spark, folder):
    logs = LogFolder(spark, folder)
    return {
        name: values(logs.read([name]).orderBy("position"), "line")
        for name in logs.names()
    }


def test_archive_naming():
    assert archive.archive_name("log.processed", TODAY) == "log.processed"
    assert archive.archive_name("log.processed.1.gz", TODAY) == "log.2023_12"
    assert archive.archive_name("a.b.processed.23.gz", TODAY) == "a.b.2022_02"
    assert (
        archive.upgraded_archive_name("2023-06-30_01-00___2023-07-31_04-00")
        == "access_log.2023_07"
    )
    assert archive.upgraded_archive_name("undated") == "undated"
    names = list(
        archive.upgraded_archive_names(f"{i:02}___2023-10" for i in range(28)).values()
    )
    assert [name.removeprefix("access_log.2023_10") for name in names[-3:]] == [
        "z",
        "aa",
        "ab",
    ]


def test_overwrites_only_archives_with_same_name(spark, tmp_path):
    raw_dir = write_logs(
        tmp_path / "raw", {"log": [raw_line(path="/b"), "junk", raw_line(path="/a")]}
    )
    rotated_log = gzip.compress(raw_line(path="/old").encode())
    (tmp_path / "raw/log.processed.1.gz").write_bytes(rotated_log)
    archive_dir = write_logs(
        tmp_path / "archives", {"log": ["outdated"], "by hand": ["kept"]}
    )

    result = archive.archive_raw_logs(
        spark, raw_dir, archive_dir, TODAY, earlier_months=True
    )
    expected = {
        "by hand": ["kept"],
        "log": [archive_line(path="/b"), archive_line(path="/a")],
        "log.2023_12": [archive_line(path="/old")],
    }
    assert read_log_contents(spark, archive_dir) == expected
    assert collect_tuples(result.skipped) == [("log", "junk", "layout")]

    write_logs(raw_dir, {"log": [""]})
    result = archive.archive_raw_logs(spark, raw_dir, archive_dir, TODAY)
    assert result.names == ["log"]
    assert read_log_contents(spark, archive_dir) == {**expected, "log": []}
    assert collect_tuples(result.skipped) == [("log", "", "empty")]


def test_logs_with_special_names_are_not_silently_dropped(spark, tmp_path, caplog):
    raw_dir = write_logs(
        tmp_path / "raw", {"part-a.log": [raw_line(), "junk"], ".swap": ["x"]}
    )
    write_logs(
        tmp_path / "raw/_old",
        {"part-10": [raw_line(path="/b")], "part-9": [raw_line()]},
    )
    result = archive.archive_raw_logs(spark, raw_dir, tmp_path / "archives", TODAY)
    expected = {
        "_old": [archive_line(), archive_line(path="/b")],
        "part-a.log": [archive_line()],
    }
    assert read_log_contents(spark, tmp_path / "archives") == expected
    assert collect_tuples(result.skipped) == [("part-a.log", "junk", "layout")]
    assert "passing over the hidden file .swap" in caplog.text

    with pytest.raises(ValueError, match="cannot read _file"):
        archive.archive_raw_logs(
            spark, write_logs(raw_dir, {"_file": []}), tmp_path / "more", TODAY
        )


def test_gzip_file_is_split_into_multiple_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_logs, "UNZIPPED_BLOCK_LINES", 10)
    raw_dir = write_logs(tmp_path / "raw", {})
    paths = [f"/{i}" for i in range(125)]
    text = "".join(f"{raw_line(path=path)}\n" for path in paths)
    (tmp_path / "raw/log.processed.1.gz").write_bytes(gzip.compress(text.encode()))
    archive.archive_raw_logs(
        spark, raw_dir, tmp_path / "archives", TODAY, earlier_months=True
    )
    parts = [
        part.read_text() for part in sorted(tmp_path.glob("archives/log.2023_12/part*"))
    ]
    assert len(parts) == 13
    assert "".join(parts).splitlines() == [archive_line(path=path) for path in paths]


def test_legacy_archives_from_same_month_get_distinct_names(spark, tmp_path, caplog):
    late = "2023-07-16___2023-07-31"
    early = "2023-07-01___2023-07-15"
    originals = {late: ["c [x] d"], early: ["a [x] b", ""]}
    legacy_dir = write_logs(tmp_path / "legacy", originals)
    archive_dir = write_logs(
        tmp_path / "archives", {"access_log.2023_07a": ["outdated"]}
    )
    with pytest.raises(ValueError, match="would become july"):
        archive.upgrade_legacy_archives(
            spark, legacy_dir, archive_dir, {early: "july", late: "july"}
        )
    assert read_log_contents(spark, archive_dir) == {
        "access_log.2023_07a": ["outdated"]
    }

    archive.upgrade_legacy_archives(spark, legacy_dir, archive_dir)
    expected = {"access_log.2023_07a": ["a b", ""], "access_log.2023_07b": ["c d"]}
    assert (
        read_log_contents(spark, archive_dir),
        read_log_contents(spark, legacy_dir),
    ) == (expected, originals)
    assert "access_log.2023_07a exists already" in caplog.text
    (backup_dir,) = LogFolder(spark, archive_dir).replaced()
    assert read_log_contents(spark, backup_dir) == {"access_log.2023_07a": ["outdated"]}

    names = archive.upgrade_legacy_archives(
        spark, legacy_dir, tmp_path / "own", {late: "late july"}
    )
    assert names == ["access_log.2023_07", "late july"]
