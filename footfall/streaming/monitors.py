"""Streaming aggregates: errors per hour, requests per country, abuse alerts and visits."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import DAY, HOUR, date_of, epoch_date, period_start
from footfall.operators.classify import flag_rogue
from footfall.operators.enrich import GeoIndex, geolocate
from footfall.operators.lookup import Lookup
from footfall.operators.parsing import COMBINED_FORMAT, parse_fields
from footfall.operators.rules import ROGUE_FIELDS, RogueRuleSet
from footfall.operators.scope import filter_human_traffic, filter_periods
from footfall.operators.visits import aggregate_activity_spans, sessionize_spans
from footfall.schema import DATE, LONG, TEXT, VISITOR_KEY_COLUMNS, columns
from footfall.site import Site
from footfall.sources.commits import (
    Transaction,
    Table,
    Snapshot,
    rebalance_by_day,
    collect_partition_dates,
    source_folder_column,
)
from footfall.sources.store import QUARANTINE
from footfall.sources.workspace import pin
from footfall.streaming.runner import MAX_PIECES, Sink

HOURLY_STATUS = Table(
    "hourly_status",
    columns(hour_t=LONG, hits=LONG, client_errors=LONG, server_errors=LONG, bytes=LONG),
)
COUNTRY_TRAFFIC = Table(
    "country_traffic", columns(dt=DATE, country=TEXT, requests=LONG, addresses=LONG)
)
SEEN_REQUESTS = Table(
    "seen_requests",
    columns(dt=DATE, ipnr=TEXT, t=LONG, path=TEXT, verb=TEXT),
    partition_by="dt",
)
SEEN_ADDRESSES = Table("seen_addresses", columns(dt=DATE, ipnr=TEXT), partition_by="dt")

# Each batch appends partial counts to ROGUE_PERIODS. ALERTS holds the totals that reach the threshold.
_ROGUE_PERIOD_SCHEMA = columns(
    ipnr=TEXT, period_t=LONG, rogue_hits=LONG, first_t=LONG, last_t=LONG, dt=DATE
)
ROGUE_PERIODS = Table("rogue_periods", _ROGUE_PERIOD_SCHEMA, partition_by="dt")
ALERTS = Table("alerts", _ROGUE_PERIOD_SCHEMA, partition_by="dt")

# Visits are partitioned by end date. The few that last longer than a day share a sentinel partition,
# so finding every visit near a hit requires scanning only a few partitions.
LONG_VISITS_PARTITION = str(date.max)
VISITS = Table(
    "visits",
    columns(ipnr=TEXT, agent=TEXT, start_t=LONG, end_t=LONG, hits=LONG, dt=DATE),
    partition_by="dt",
)

UNKNOWN_COUNTRY = "??"


def stream_raw_hourly_status(lines: DataFrame, sink: Sink) -> StreamingQuery:
    """Update ``HOURLY_STATUS`` from raw server log lines, quarantining malformed ones."""

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        is_malformed = F.isnotnull("reason")
        status = F.col("status")
        malformed_line = F.when(is_malformed, F.col("line")).alias("line")
        fields = parse_fields(batch_df, COMBINED_FORMAT)
        parsed = pin(
            fields.select("file_name", malformed_line, "reason", "t", "status", "size")
        )
        hits = parsed.filter(~is_malformed).select(
            period_start(F.col("t"), HOUR).alias("hour_t"),
            F.lit(1).alias("hits"),
            status.between(400, 499).cast("long").alias("client_errors"),
            status.between(500, 599).cast("long").alias("server_errors"),
            F.col("size").alias("bytes"),
        )
        by_hour = txn.base.read(HOURLY_STATUS).unionByName(hits).groupBy("hour_t")
        txn.replace(HOURLY_STATUS, by_hour.agg(*_sum_columns(*hits.columns[1:])))
        if not parsed.filter(is_malformed).isEmpty():
            txn.append(QUARANTINE, parsed.filter(is_malformed).hint("rebalance"))
            txn.merge_pieces(QUARANTINE, MAX_PIECES)

    return sink.start(lines, write_batch)


def stream_country_traffic(
    hits: DataFrame, places: GeoIndex, sink: Sink
) -> StreamingQuery:
    """Update ``COUNTRY_TRAFFIC``, deduplicating requests that are delivered more than once."""

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        dedup_keys = SEEN_REQUESTS.schema.names
        batch_requests = pin(
            batch_df.withColumn("dt", epoch_date(F.col("t")))
            .select(*dedup_keys)
            .distinct()
        )
        hours = _collect_period_starts(batch_requests, F.col("t"), HOUR)
        days = set(map(date_of, hours))
        seen_requests = filter_periods(txn.base.read(SEEN_REQUESTS, days), hours, HOUR)
        new_requests = pin(batch_requests.join(seen_requests, dedup_keys, "left_anti"))
        seen_addresses = txn.base.read(SEEN_ADDRESSES, days).withColumn(
            "addresses", F.lit(0)
        )
        increments = new_requests.groupBy("dt", "ipnr").agg(
            F.count("*").alias("requests")
        )
        increments = pin(
            increments.join(seen_addresses, ["dt", "ipnr"], "left").fillna(
                {"addresses": 1}
            )
        )

        geolocated = geolocate(increments, places, keep_unlocated=True)
        country = F.coalesce("gip_country", F.lit(UNKNOWN_COUNTRY)).alias("country")
        traffic = (
            txn.base.read(COUNTRY_TRAFFIC)
            .unionByName(geolocated.select("dt", country, "requests", "addresses"))
            .groupBy("dt", "country")
        )
        txn.replace(
            COUNTRY_TRAFFIC, traffic.agg(*_sum_columns("requests", "addresses"))
        )
        _append_and_compact(txn, SEEN_REQUESTS, new_requests, "t")
        _append_and_compact(
            txn, SEEN_ADDRESSES, increments.filter(F.col("addresses") == 1), "ipnr"
        )

    return sink.start(hits, write_batch)


def stream_rogue_alerts(
    hits: DataFrame, rules: RogueRuleSet, sink: Sink, step: int = 300, min_hits: int = 5
) -> StreamingQuery:
    """Update ``ALERTS`` with IP addresses that reach ``min_hits`` rogue hits in a sliding window.

    Windows slide by ``step`` seconds and are two steps long. Counts below the threshold are also
    stored, because late-arriving hits may still trigger an alert.
    """
    join_keys, t = ["ipnr", "period_t"], F.col("t")

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        latest_start = period_start(t, step)
        window_starts = F.explode(F.array(latest_start - step, latest_start)).alias(
            "period_t"
        )
        rogue_hits = flag_rogue(batch_df, rules).filter(F.col("rogue") == 1)
        hit_metrics = (
            F.lit(1).alias("rogue_hits"),
            t.alias("first_t"),
            t.alias("last_t"),
        )
        new_counts = pin(
            _aggregate_by_period(rogue_hits.select("ipnr", window_starts, *hit_metrics))
        )

        hours = _collect_period_starts(new_counts, F.col("period_t"), HOUR)
        stored_counts = txn.base.read(ROGUE_PERIODS, map(date_of, hours))
        stored_counts = filter_periods(stored_counts, hours, HOUR, "period_t").join(
            new_counts, join_keys, "left_semi"
        )
        alerts = pin(
            _aggregate_by_period(new_counts.unionByName(stored_counts)).filter(
                F.col("rogue_hits") >= min_hits
            )
        )
        _append_and_compact(txn, ROGUE_PERIODS, new_counts, "period_t")
        if days := collect_partition_dates(alerts):
            unchanged_alerts = txn.base.read(ALERTS, days).join(
                alerts, join_keys, "left_anti"
            )
            txn.replace(
                ALERTS,
                rebalance_by_day(alerts.unionByName(unchanged_alerts), "period_t"),
                days,
            )

    return sink.start(hits.select("t", *ROGUE_FIELDS), write_batch)


def rogue_alerts(tables: Snapshot) -> DataFrame:
    """Return the alerts raised so far by :func:`stream_rogue_alerts`."""
    return tables.read(ALERTS).drop("dt")


def stream_visit_sessions(log: DataFrame, site: Site, sink: Sink) -> StreamingQuery:
    """Sessionize hits into ``VISITS``. A late-arriving hit can extend a stored visit or merge two.

    Only directories that contain a replaced visit are rewritten. Their unchanged visits have
    probably ended and are written to a separate directory, so the next batch rewrites little more
    than the visits this batch changed.
    """

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        spans = pin(aggregate_activity_spans(batch_df).drop("period"))
        visitors = Lookup(
            spans.select(*VISITOR_KEY_COLUMNS).distinct(), *VISITOR_KEY_COLUMNS
        )
        if not visitors.count:
            return
        day_starts = _collect_period_starts(spans, F.col("start_t"), DAY)
        nearby_dates = {
            date_of(start + offset * DAY)
            for start in day_starts
            for offset in range(-1, 3)
        }
        stored_visits = txn.base.read(
            VISITS, [*nearby_dates, LONG_VISITS_PARTITION]
        ).withColumn("folder", source_folder_column())
        all_spans = spans.unionByName(
            visitors.join(stored_visits, "left_semi"), allowMissingColumns=True
        )
        stored_visit_ref = F.when(
            F.isnotnull("dt"), F.struct("start_t", "dt", "folder")
        )
        changed_visits = pin(
            sessionize_spans(all_spans)
            .groupBy(*VISITOR_KEY_COLUMNS, F.col("visit_t"))
            .agg(
                F.max("end_t").alias("end_t"),
                *_sum_columns("hits"),
                F.collect_list(stored_visit_ref).alias("replaces"),
                F.some(F.isnull("dt")).alias("is_changed"),
            )
            .filter("is_changed")
        )
        replaced = Lookup(
            changed_visits.select(*VISITOR_KEY_COLUMNS, F.inline("replaces")),
            *VISITOR_KEY_COLUMNS,
            "start_t",
        )
        if replaced.count:
            affected_dirs = dict(
                replaced.rows.select("folder", "dt").distinct().collect()
            )
            visits_to_rewrite = txn.base.read(VISITS, affected_dirs.values()).filter(
                source_folder_column().isin(*affected_dirs)
            )
            txn.withdraw(VISITS, affected_dirs)
            txn.append(
                VISITS,
                rebalance_by_day(
                    replaced.join(visits_to_rewrite, "left_anti"), "end_t"
                ),
            )

        is_long = F.col("end_t") - F.col("visit_t") > DAY
        partition_date = F.when(
            is_long, F.lit(LONG_VISITS_PARTITION).cast("date")
        ).otherwise(epoch_date(F.col("end_t")))
        output_df = changed_visits.withColumns(
            {"start_t": F.col("visit_t"), "dt": partition_date}
        )
        _append_and_compact(txn, VISITS, output_df, "end_t")

    return sink.start(
        filter_human_traffic(log, site).select(*VISITOR_KEY_COLUMNS, "t"), write_batch
    )


def _append_and_compact(
    txn: Transaction, table: Table, df: DataFrame, sort_column: str
) -> None:
    txn.append(table, rebalance_by_day(df, sort_column))
    txn.merge_pieces(table, MAX_PIECES, sort_column)


def _collect_period_starts(
    df: DataFrame, time_col: Column, period_seconds: int
) -> list[int]:
    return df.agg(F.collect_set(period_start(time_col, period_seconds))).first()[0]


def _aggregate_by_period(counts: DataFrame) -> DataFrame:
    return counts.groupBy(
        "ipnr", "period_t", epoch_date(F.col("period_t")).alias("dt")
    ).agg(
        *_sum_columns("rogue_hits"),
        F.min("first_t").alias("first_t"),
        F.max("last_t").alias("last_t"),
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
