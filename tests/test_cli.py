"""End-to-end CLI tests, from raw log ingestion to reports."""

import csv
import gzip
from datetime import date

import pytest

from footfall import cli
from footfall.functions.times import DAY
from footfall.plans import audits, reports_sql, streams_sql, traffic, upkeep_sql
from footfall.plans.example import NOW, SITE
from footfall.reports import catalog
from footfall.site import Site
from footfall.sources.commits import open_version
from footfall.sources.store import create_store
from footfall.sources.tables import read_table
from tests.awkward import GATEWAY_IP, write_edge_case_tables
from tests.support import (
    MONDAY_EPOCH,
    archive_line,
    query_duckdb,
    assert_same_rows,
    hit_log,
    raw_line,
    collect_tuples,
    write_logs,
    write_tables,
)
from tests.test_plans import RESTATEMENTS


@pytest.fixture
def run(spark, tmp_path, tmp_path_factory):
    """Run a CLI command and return its output rows. ``@name`` expands to ``tmp_path/name``."""

    def run_command(command, *extra_args):
        args = [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        output_dir = tmp_path_factory.mktemp("output") / "rows"
        assert (
            cli.main(
                [*args, *extra_args, "--output", str(output_dir), "--format", "csv"]
            )
            == 0
        )
        parts = (
            part.read_text().splitlines()[1:]
            for part in sorted(output_dir.glob("*.csv"))
        )
        return [row for lines in parts for row in csv.reader(lines)]

    return run_command


def test_pipeline_from_raw_files_to_reports(run, tmp_path):
    (tmp_path / "site.toml").write_text('log_name = "log"\nowner_agent = "Me"')
    ranges = [(0xC0000200, 0xC00002FF, "CH", "CHE", "Bern")]
    write_tables(tmp_path / "lookups", geo_ranges=ranges, dns_answers=[])
    write_logs(tmp_path / "raw", {"log": [raw_line(), "junk"], "log.processed": []})
    path_args = (
        "--archives @archives --store @store --lookups @lookups --site @site.toml"
    )

    assert run("archive --raw @raw --archives @archives") == [["log", "junk", "layout"]]
    assert run("validate --archives @archives")[0][:3] == ["log", "1", "0"]
    assert run(f"first-load {path_args}") == []

    new_hits = [
        {"path": "/read"},
        {"path": "/mine", "agent": "Me"},
        {"path": "/wp-admin"},
    ]
    write_logs(
        tmp_path / "raw",
        {"log": [raw_line(t=MONDAY_EPOCH + 9, **hit) for hit in new_hits]},
    )
    rotated_log = gzip.compress(raw_line(t=MONDAY_EPOCH - 9).encode())
    (tmp_path / "raw/log.processed.1.gz").write_bytes(rotated_log)
    date_args = "--today 2024-01-01 --last-month"
    assert run(f"refresh --raw @raw {path_args} {date_args}") == [["1", "/read"]]
    assert run(f"load-stats {path_args} {date_args}")[0][1:4] == ["4", "0", "4"]

    report_command = "report most_accessed --store @store --site @site.toml"
    assert run(f"{report_command} --include-owner") == [["1", "/mine"], ["1", "/read"]]
    assert run(f"{report_command} --now {MONDAY_EPOCH} --last-days 1") == [
        ["1", "/read"],
        ["2", "/"],
    ]

    run("snapshot --store @store --target @backups --today 2024-01-02")
    query = "SELECT count(*), (SELECT count(*) FROM load_hist_v) AS loads FROM log"
    assert run("sql --store @backups/log-2024-01-02", query) == [["5", "2"]]


def test_missing_store_logs_error_and_exits_nonzero(spark, tmp_path, caplog):
    assert cli.main(["report", "most_accessed", "--store", str(tmp_path)]) == 1
    assert "nothing is stored at" in caplog.text


def test_every_command_has_help(capsys):
    for name in cli.COMMANDS:
        with pytest.raises(SystemExit):
            cli.main([name, "--help"])
        assert f"footfall {name}" in capsys.readouterr().out


def test_site_config_is_read_from_toml():
    assert Site.from_toml('asset_paths = ["/f?"]') == Site(asset_paths=("/f?",))
    with pytest.raises(ValueError, match="owner"):
        Site.from_toml('owner = "Me"')


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("data"))


@pytest.fixture(scope="module")
def store(spark, data_dir):
    assert cli.main(["import", "--data", data_dir, "--store", f"{data_dir}/store"]) == 0
    return open_version(spark, f"{data_dir}/store")


EXPECTED_REPORTS = {
    "most_accessed": reports_sql.MOST_ACCESSED,
    "robot_counts": reports_sql.ROBOT_COUNTS,
    "ip_summary": reports_sql.IP_SUMMARY,
    "referrer_summary": reports_sql.REFERRER_SUMMARY,
    "non_ok_requests": reports_sql.NON_OK_REQUESTS,
    "newest_record_date": reports_sql.NEWEST_RECORD_DATE,
    "human_hits": reports_sql.HITS_SINCE_LAST_LOAD,
    **{
        plan.__name__: sql
        for plan, sql in RESTATEMENTS.items()
        if plan.__module__ in (audits.__name__, traffic.__name__)
    },
}


@pytest.mark.parametrize("name", catalog.REPORTS)
def test_every_report_runs_on_store(store, data_dir, name):
    options = {
        "site": SITE,
        "now": NOW,
        "day": date(2024, 3, 13),
        "hours": 48,
        "host": "isp",
        "hit_id": 1,
        "path": "/",
        "ipnr": GATEWAY_IP,
        "harmless_only": True,
        "country": "CHE",
        "lookup_dir": data_dir,
    }
    rows = collect_tuples(catalog.run_report_on_store(name, store, **options))
    assert rows
    if name in EXPECTED_REPORTS:
        assert_same_rows(rows, query_duckdb(data_dir, EXPECTED_REPORTS[name])[1])


def test_period_and_owner_options_are_applied_or_rejected(spark, tmp_path):
    hits = [
        {"t": NOW - 9 * DAY},
        {"t": NOW - 1},
        {"t": NOW - 2, "agent": SITE.owner_agent},
    ]
    store = create_store(tmp_path, hit_log(spark, hits))

    def get_session_ages(**options):
        sessions_df = catalog.run_report_on_store(
            "visit_sessions", store, site=SITE, now=NOW, **options
        )
        return sorted(
            NOW - start for (start,) in collect_tuples(sessions_df, "start_t")
        )

    assert (get_session_ages(), get_session_ages(last_days=7, include_owner=True)) == (
        [1, 9 * DAY],
        [1, 2],
    )
    with pytest.raises(ValueError, match="does not take the option last_days"):
        catalog.run_report_on_store("load_history", store, last_days=7)


def test_result_is_printed_without_truncation(spark, tmp_path, capsys):
    top_path = "/" + "long" * 100 + "\t\x1b"
    paths = [top_path, top_path, *(f"/{i}" for i in range(1500))]
    create_store(tmp_path, hit_log(spark, [{"path": path} for path in paths]))
    assert cli.main(["report", "most_accessed", "--store", str(tmp_path)]) == 0
    header, *rows = capsys.readouterr().out.splitlines()
    assert (header, len(rows), rows[-1]) == (
        "cnt\tpath",
        1501,
        f"2\t{top_path[:-2]}\\t\\x1b",
    )


OTHER_COMMANDS = [
    "migrate --data DATA --store @store",
    "backfill-geo --store @store --lookups DATA",
    "reclassify --store @store --lookups DATA",
    "upgrade-legacy --legacy @logs --archives @archives",
    "load --archives @archives --store @store --lookups DATA --lenient",
    "stream --inbox @logs --store @store --checkpoint @progress --lookups DATA",
    "journal --store @store",
    "compact --store @store",
    "snapshot --store @store --target @backups --today 2024-03-25",
    "retain --store @store",
    "restore --store @store --backups @backups --taken 2024-03-25",
    "unused --store @store",
    "reconcile --archives @archives --store @store",
    "count-raw --raw @logs",
    "summarise --store @store --target @summary",
    "summarise --store @store --target @summary --batch DATA/parsed_hits.parquet",
    "monitor status --inbox @logs --target @status --checkpoint @c1",
    "monitor visits --inbox @hit_log --target @visits --checkpoint @c2",
    "monitor alerts --inbox @parsed_hits --target @alerts --checkpoint @c3 --lookup-dir DATA",
    "monitor countries --inbox @parsed_hits --target @lands --checkpoint @c4 --lookup-dir DATA",
    "learn next-page --store @store --target @pages --cut 2024-03-04",
    "learn probes --store @store --target @probes --cut 2024-03-04",
    "segment --store @store --target @segments",
]


def test_other_commands_run_in_sequence(spark, run, tmp_path, data_dir):
    legacy_lines = [archive_line(ipnr=GATEWAY_IP).replace(' "', ' [host] "', 1)]
    write_logs(
        tmp_path / "logs",
        {SITE.log_name: legacy_lines, f"{SITE.log_name}.processed": []},
    )
    for name in ("hit_log", "parsed_hits"):
        read_table(spark, data_dir, name).write.parquet(f"{tmp_path}/{name}")
    outputs = {
        command.partition(" --")[0]: run(command.replace("DATA", data_dir))
        for command in OTHER_COMMANDS
    }
    for command, sql in {
        "migrate": upkeep_sql.ROWS_PER_MIGRATION,
        "monitor alerts": streams_sql.ROGUE_ALERTS,
        "monitor countries": streams_sql.COUNTRY_TRAFFIC,
    }.items():
        expected = [list(map(str, row)) for row in query_duckdb(data_dir, sql)[1]]
        assert_same_rows(outputs[command], expected)
    assert [row[:3] for row in outputs["journal"]] == [[SITE.log_name, "1", "damaged"]]
    assert ["2024-01-01", "1", "0", "0"] in outputs["reconcile"]
    assert run(
        "sql --store @store", f"SELECT ipnr FROM log WHERE t = {MONDAY_EPOCH}"
    ) == [[GATEWAY_IP]]


def test_report_error_names_missing_option(store):
    with pytest.raises(ValueError, match="needs the option ipnr"):
        catalog.run_report_on_store("ip_trail", store)
