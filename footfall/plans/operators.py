"""Plans that run the individual steps of reading, classifying, enriching and filtering hits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.hosts import host_domain, host_or_ip
from footfall.jobs.load import get_current_archives
from footfall.operators import classify, enrich, merge, parsing, scope
from footfall.operators.ordering import (
    assign_ids,
    assign_ids_by_position,
    add_line_numbers,
)
from footfall.operators.rules import RogueRuleSet, read_robot_rules
from footfall.plans.example import FETCH_DATE, SITE
from footfall.plans.staging import stage_log_folder
from footfall.schema import HIT_KEY_COLUMNS
from footfall.sources.tables import read_table


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the plain and gzipped server log files and number their lines."""
    lines = stage_log_folder(spark, data_dir, "raw_lines").read()
    return add_line_numbers(lines).select("file_name", "line_no", "line")


def union_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union today's, this month's and last month's archives and number the lines in load order."""
    archive_names = get_current_archives(SITE.log_name, FETCH_DATE, last_month=True)
    lines = stage_log_folder(spark, data_dir, "archive_lines").read(archive_names)
    return assign_ids_by_position(lines).select(
        F.col("id").alias("input_no"), "file_name", "line"
    )


def parse_combined_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw server log lines into hits."""
    return parsing.parse_combined_log(
        read_table(spark, data_dir, "raw_lines").drop("file_name")
    )


def parse_normalized_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archive lines into hits."""
    lines = read_table(spark, data_dir, "archive_lines")
    return parsing.parse_normalized_log(lines.drop("file_name"))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable server log and archive lines with their rejection reason."""
    raw_rejects, archive_rejects = (
        parsing.get_rejected_lines(
            read_table(spark, data_dir, f"{source}_lines"), line_format
        ).select(F.lit(source).alias("source"), "*")
        for source, line_format in (
            ("raw", parsing.COMBINED_FORMAT),
            ("archive", parsing.NORMALIZED_FORMAT),
        )
    )
    return raw_rejects.union(archive_rejects)


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the valid server log lines to the archive format."""
    return parsing.normalize_lines(read_table(spark, data_dir, "raw_lines"))


def upgrade_legacy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the bracketed field from the legacy archive lines."""
    return parsing.upgrade_legacy_lines(read_table(spark, data_dir, "legacy_lines"))


def encode_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the HTTP method of incoming hits, dropping those with an unsupported method."""
    return classify.encode_method(_read_parsed_hits(spark, data_dir, "verb"))


def flag_requisite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming hits that request static assets."""
    return classify.flag_requisite(
        _read_parsed_hits(spark, data_dir, "path"), SITE.asset_paths
    )


def classify_robot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawler name and matching rule ID for each incoming hit."""
    host_index = enrich.build_host_index(read_table(spark, data_dir, "dns_answers"))
    hits = enrich.resolve_hosts(
        _read_parsed_hits(spark, data_dir, "ipnr", "referrer", "agent"), host_index
    )
    rules = read_robot_rules(read_table(spark, data_dir, "robot_rules"))
    return classify.classify_robot(hits, rules).select("hit_no", "robot", "rule_id")


def flag_rogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag abusive incoming hits, both overall and per rule type."""
    hits = _read_parsed_hits(spark, data_dir, "path", "referrer", "ipnr")
    flagged_hits = classify.flag_rogue(hits, _read_rogue_rules(spark, data_dir))
    return flagged_hits.select("hit_no", *classify.ROGUE_FLAGS, "rogue")


def rogue_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming hits that request a known probe path."""
    return classify.rogue_path(
        _read_parsed_hits(spark, data_dir, "path"), _read_rogue_rules(spark, data_dir)
    )


def rogue_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming hits with a spam referrer."""
    hits = _read_parsed_hits(spark, data_dir, "referrer")
    return classify.rogue_referrer(hits, _read_rogue_rules(spark, data_dir))


def rogue_path_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming hits that match a path-specific abuse rule."""
    hits = _read_parsed_hits(spark, data_dir, "path", "referrer", "ipnr")
    return classify.rogue_path_referrer(hits, _read_rogue_rules(spark, data_dir)).drop(
        "ipnr"
    )


def rogue_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming hits from a blocked IP address."""
    return classify.rogue_ip(
        _read_parsed_hits(spark, data_dir, "ipnr"), _read_rogue_rules(spark, data_dir)
    )


def geolocate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add country and city to incoming hits, dropping those that cannot be geolocated."""
    geo_index = enrich.build_geo_index(read_table(spark, data_dir, "geo_ranges"))
    return enrich.geolocate(_read_parsed_hits(spark, data_dir, "ipnr"), geo_index)


def resolve_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fully qualified name and the derived host and domain to each incoming hit."""
    host_index = enrich.build_host_index(read_table(spark, data_dir, "dns_answers"))
    fqn = F.col("fqn")
    host_columns = {"host": host_or_ip(fqn, F.col("ipnr")), "domain": host_domain(fqn)}
    return enrich.resolve_hosts(
        _read_parsed_hits(spark, data_dir, "ipnr"), host_index
    ).withColumns(host_columns)


def missing_late_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving hits (at or before the watermark) that are missing from the hit table."""
    stored_hits = read_table(spark, data_dir, "hit_log")
    watermark = stored_hits.agg(F.max("t")).first()[0]
    hits = _read_parsed_hits(spark, data_dir, "t", "ipnr", "path", "verb")
    missing_hits = merge.find_missing_late_hits(
        classify.encode_method(hits, keep_unknown=True), stored_hits, watermark
    )
    return missing_hits.select(
        "hit_no",
        *HIT_KEY_COLUMNS,
        (F.lit(watermark) - F.col("t")).alias("seconds_late"),
    )


def incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming hits to append to the hit table, with their assigned IDs."""
    stored_hits = read_table(spark, data_dir, "hit_log")
    watermark, max_id = stored_hits.agg(F.max("t"), F.max("id")).first()
    hits = classify.encode_method(
        _read_parsed_hits(spark, data_dir, "t", "ipnr", "path", "verb", "status")
    )
    hits_to_insert = merge.incremental_merge(
        hits.drop("verb"), stored_hits, watermark, order="hit_no"
    )
    return assign_ids(hits_to_insert, ["hit_no"], after=max_id).select(
        "hit_no",
        "id",
        *HIT_KEY_COLUMNS,
        "status",
        merge.is_late(watermark).alias("late"),
    )


def human_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored hits to human page requests."""
    return scope.filter_human_traffic(read_table(spark, data_dir, "hit_log"), SITE)


def exclude_rogue_and_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored hits, excluding abusive and crawler traffic."""
    return scope.exclude_rogue_and_robots(read_table(spark, data_dir, "hit_log"))


def time_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored hits to those after the last load's watermark."""
    watermark = scope.get_last_load_watermark(read_table(spark, data_dir, "load_hist"))
    return scope.filter_time_range(read_table(spark, data_dir, "hit_log"), watermark)


def external_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored hits to those with an external referrer other than a search engine."""
    return scope.filter_external_referrers(read_table(spark, data_dir, "hit_log"), SITE)


def _read_parsed_hits(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "parsed_hits").select("hit_no", *columns)


def _read_rogue_rules(spark: SparkSession, data_dir: str) -> RogueRuleSet:
    return RogueRuleSet.from_table(read_table(spark, data_dir, "rogue_rules"))
