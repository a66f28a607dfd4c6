"""Readers for a site's log, lookup and rule tables in a data directory.

Each table is stored as ``<name>.parquet`` or as ``<name>.csv`` with a header. CSV is convenient for
hand-edited rules and database exports.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall import schema
from footfall.sources.files import FileStatus, StoragePath

SCHEMAS = {
    "hit_log": schema.HIT_LOG,
    "hit_log_v0": schema.HIT_LOG_V0,
    "load_hist": schema.LOAD_HIST,
    "parsed_hits": schema.PARSED_HITS,
    "raw_lines": schema.LINES,
    "archive_lines": schema.LINES,
    "legacy_lines": schema.LINES,
    "ip_hosts": schema.IP_HOSTS,
    "dns_answers": schema.DNS_ANSWERS,
    "geo_ranges": schema.GEO_RANGES,
    "rogue_rules": schema.ROGUE_RULES,
    "robot_rules": schema.ROBOT_RULES,
}

# Match SQL shell exports: an empty field is null and a quoted empty field is an empty string.
_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "\0",
}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the named table exists in the data directory."""
    return _detect_format(spark, data_dir, name) is not None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    file_format = _detect_format(spark, data_dir, name)
    if file_format is None:
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    reader = spark.read.schema(SCHEMAS[name]).format(file_format)
    options = _CSV_OPTIONS if file_format == "csv" else {}
    return reader.load(f"{data_dir}/{name}.{file_format}", **options)


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> list[FileStatus]:
    """List the names, sizes and modification times of a table's files, for change detection."""
    file_format = _detect_format(spark, data_dir, name)
    return (
        StoragePath(spark, f"{data_dir}/{name}.{file_format}").entries()
        if file_format
        else []
    )


def _detect_format(spark: SparkSession, data_dir: str, name: str) -> str | None:
    for file_format in ("parquet", "csv"):
        if StoragePath(spark, f"{data_dir}/{name}.{file_format}").exists():
            return file_format
    return None
