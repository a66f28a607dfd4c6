"""Plans that replay a table as a stream, with checkpoint restarts, and return the output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.jobs.archive import monthly_archive_name
from footfall.jobs.load import LookupCache, LoadResult
from footfall.operators.enrich import build_geo_index
from footfall.operators.rules import RogueRuleSet
from footfall.plans.example import FETCH_DATE, SITE
from footfall.plans.loading import ARCHIVES_WITH_LAST_MONTH
from footfall.plans.staging import (
    stage_store,
    list_file_names,
    split_into_batches,
    new_temp_dir,
)
from footfall.sources.commits import Snapshot, get_latest_snapshot
from footfall.sources.tables import read_table
from footfall.sources.text_logs import LogFolder, assign_line_positions
from footfall.streaming import loader, monitors
from footfall.streaming.runner import Sink, read_line_stream

StreamStarter = Callable[[DataFrame, Sink], StreamingQuery]

ARCHIVES_OLDEST_FIRST = [
    monthly_archive_name(SITE.log_name, FETCH_DATE, 2),
    *reversed(ARCHIVES_WITH_LAST_MONTH),
]


def stream_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archives one at a time, oldest first, and return the appended hits."""
    lookups = LookupCache(spark, data_dir, SITE)
    snapshot_before = get_latest_snapshot(spark, stage_store(spark, data_dir))
    archive_lines_df = read_table(spark, data_dir, "archive_lines")
    available_files = list_file_names(archive_lines_df)
    files_to_replay = (
        name for name in ARCHIVES_OLDEST_FIRST if name in available_files
    )
    snapshot_after = _replay_logs(
        spark,
        {
            name: archive_lines_df.filter(F.col("file_name") == name)
            for name in files_to_replay
        },
        snapshot_before.root.path,
        lambda input_folder, sink: loader.stream_logs(input_folder, lookups, sink),
    )
    return LoadResult(snapshot_before, snapshot_after).hits()


def stream_raw_hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw server log lines and return requests, errors and bytes per hour."""
    batches = split_into_batches(read_table(spark, data_dir, "raw_lines"), "line_id")
    snapshot = _replay_logs(
        spark,
        {
            f"{SITE.log_name}.{batch_no}": batch_df
            for batch_no, batch_df in enumerate(batches, 1)
        },
        new_temp_dir(spark, "tables"),
        lambda input_folder, sink: monitors.stream_raw_hourly_status(
            read_line_stream(spark, input_folder.path), sink
        ),
    )
    return snapshot.read(monitors.HOURLY_STATUS)


def stream_country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incoming hits and return distinct request counts per day and country."""
    geo_index = build_geo_index(read_table(spark, data_dir, "geo_ranges"))
    snapshot = _replay_rows(
        read_table(spark, data_dir, "parsed_hits"),
        "hit_no",
        lambda hits_df, sink: monitors.stream_country_traffic(hits_df, geo_index, sink),
    )
    return snapshot.read(monitors.COUNTRY_TRAFFIC)


def stream_rogue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incoming hits and return alerts for five or more rogue hits in ten minutes."""
    rules = RogueRuleSet.from_table(read_table(spark, data_dir, "rogue_rules"))
    snapshot = _replay_rows(
        read_table(spark, data_dir, "parsed_hits"),
        "hit_no",
        lambda hits_df, sink: monitors.stream_rogue_alerts(hits_df, rules, sink),
    )
    return monitors.rogue_alerts(snapshot)


def stream_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored hits in ID order and return the resulting visits table."""
    snapshot = _replay_rows(
        read_table(spark, data_dir, "hit_log"),
        "id",
        lambda log_df, sink: monitors.stream_visit_sessions(log_df, SITE, sink),
    )
    return snapshot.read(monitors.VISITS).drop("dt")


def _replay_logs(
    spark: SparkSession,
    lines_by_file: dict[str, DataFrame],
    table_dir: str,
    start_query: Callable[[LogFolder, Sink], StreamingQuery],
) -> Snapshot:
    """Replay log files one at a time, restarting the query from its checkpoint for each file."""
    input_folder = LogFolder(spark, new_temp_dir(spark, "inbox"))
    sink = Sink(table_dir, new_temp_dir(spark, "progress"))
    for name, lines_df in lines_by_file.items():
        input_folder.write(
            assign_line_positions(
                lines_df.withColumn("file_name", F.lit(name)), "line_id"
            ),
            [name],
        )
        start_query(input_folder, sink).awaitTermination()
    return get_latest_snapshot(spark, table_dir)


def _replay_rows(df: DataFrame, order_col: str, start_query: StreamStarter) -> Snapshot:
    """Replay a table in batches, restarting the query from its checkpoint for each batch."""
    spark = df.sparkSession
    input_dir = new_temp_dir(spark, "inbox")
    sink = Sink(new_temp_dir(spark, "tables"), new_temp_dir(spark, "progress"))
    for batch_df in split_into_batches(df, order_col):
        batch_df.write.parquet(input_dir, mode="append")
        start_query(
            spark.readStream.schema(df.schema).parquet(input_dir), sink
        ).awaitTermination()
    return get_latest_snapshot(spark, sink.table_dir)
