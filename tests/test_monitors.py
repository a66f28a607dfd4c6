"""Tests for the streaming monitors' output tables across micro-batches."""

from datetime import date

import pytest

from footfall import schema
from footfall.functions.times import DAY
from footfall.operators.default_rules import default_rogue_rules
from footfall.operators.enrich import build_geo_index
from footfall.site import Site
from footfall.sources.commits import open_version
from footfall.streaming import monitors
from footfall.streaming.runner import Sink
from tests.support import MONDAY_EPOCH, make_df, hit_log, parsed_hits, collect_tuples


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a stream, runs a monitor to completion and returns its tables."""
    source_dir = f"{tmp_path}/inbox"
    sink = Sink(f"{tmp_path}/tables", f"{tmp_path}/progress")

    def run(df, monitor, *args):
        df.write.parquet(source_dir, mode="append")
        stream_df = spark.readStream.schema(df.schema).parquet(source_dir)
        monitor(stream_df, *args, sink).awaitTermination()
        return open_version(spark, sink.table_dir)

    return run


def test_late_hit_merges_two_visits_across_midnight(spark, deliver):
    def process_batch(*timestamps, **overrides):
        hits_df = hit_log(spark, [{"t": t, **overrides} for t in timestamps])
        return deliver(hits_df, monitors.stream_visit_sessions, Site())

    def read_visits(tables):
        return sorted(
            collect_tuples(tables.read(monitors.VISITS), "start_t", "end_t", "hits")
        )

    before = process_batch(-1800, 1800, 5 * DAY)
    assert read_visits(process_batch(0, robot="Kit")) == [
        (t, t, 1) for t in (-1800, 1800, 5 * DAY)
    ]
    after = process_batch(0, 0)
    assert read_visits(after) == [(-1800, 1800, 4), (5 * DAY, 5 * DAY, 1)]
    assert after.added_since(before).partitions(monitors.VISITS) == ["1970-01-01"]


def test_small_batch_skips_finished_visits_and_updates_long_visits(spark, deliver):
    def process_batch(hits):
        return deliver(hit_log(spark, hits), monitors.stream_visit_sessions, Site())

    long_visit_hits = [{"t": t, "agent": "kiosk"} for t in range(0, 9 * DAY, 1800)]
    process_batch([{"t": 10, "agent": "gone"}, {"t": 10}, *long_visit_hits])
    before = process_batch([{"t": 20}])
    after = process_batch([{"t": 30}, {"t": 1, "agent": "kiosk"}])
    written_visits = collect_tuples(
        after.added_since(before).read(monitors.VISITS), "agent", "hits"
    )
    assert sorted(written_visits) == [
        ("Demo/1.0", 3),
        ("kiosk", len(long_visit_hits) + 1),
    ]
    assert after.read(monitors.VISITS).count() == 3


def test_late_hit_triggers_alert(spark, deliver):
    def process_and_read_alerts(*timestamps):
        hits_df = parsed_hits(
            spark, [{"t": t, "path": "/admin"} for t in timestamps] + [{"t": 400}]
        )
        tables = deliver(hits_df, monitors.stream_rogue_alerts, default_rogue_rules())
        return collect_tuples(
            monitors.rogue_alerts(tables), "period_t", "rogue_hits", "first_t", "last_t"
        )

    assert process_and_read_alerts(300, 300, 600, 899, 900, MONDAY_EPOCH) == []
    assert process_and_read_alerts(599) == [(300, 5, 300, 899)]


def test_country_traffic_deduplicates_redelivered_requests(spark, deliver):
    geo_index = build_geo_index(make_df(spark, [], schema.GEO_RANGES))
    deliver(
        parsed_hits(spark, [{}, {"status": 500}]),
        monitors.stream_country_traffic,
        geo_index,
    )
    second_batch_df = parsed_hits(
        spark, [{"agent": None}, {"verb": "get"}, {"ipnr": "999.1.1.1"}]
    )
    tables = deliver(second_batch_df, monitors.stream_country_traffic, geo_index)
    assert collect_tuples(tables.read(monitors.COUNTRY_TRAFFIC)) == [
        (date(2024, 1, 1), "??", 3, 2)
    ]
