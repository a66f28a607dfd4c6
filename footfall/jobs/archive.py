"""Convert raw server logs and legacy-format archives to date-first text archives."""

import logging
import re
import string
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import count, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.evaluation import collection_literal
from footfall.operators.parsing import (
    COMBINED_FORMAT,
    parse_fields,
    upgrade_legacy_lines,
)
from footfall.schema import REJECTED_LINES
from footfall.sources.text_logs import LogFolder

logger = logging.getLogger(__name__)

_ROTATED_LOG_PATTERN = re.compile(r"(?P<base>.*)\.processed\.(?P<months>[0-9]+)\.gz")
_PERIOD_END_PATTERN = re.compile(r"___(?P<year>[0-9]{4})-(?P<month>[0-9]{2})")

# Hidden subdirectory of the archive directory that stores each run's skipped lines as JSON records.
SKIPPED_SUFFIX = ".skipped"


@dataclass(frozen=True)
class ArchiveResult:
    """The names of the archives written, and the skipped lines with their file and reason."""

    names: list[str]
    skipped: DataFrame


def monthly_archive_name(base: str, today: date, months_ago: int) -> str:
    """Return the archive name ``BASE.YYYY_MM`` for an earlier month."""
    year, month = divmod(today.year * 12 + today.month - 1 - months_ago, 12)
    return f"{base}.{year:04d}_{month + 1:02d}"


def archive_name(file_name: str, today: date) -> str:
    """Name a rotated log ``BASE.processed.N.gz`` after its month; other logs keep their name."""
    match = _ROTATED_LOG_PATTERN.fullmatch(file_name)
    return (
        monthly_archive_name(match["base"], today, int(match["months"]))
        if match
        else file_name
    )


def upgraded_archive_name(file_name: str) -> str:
    """Name a legacy archive ``START___END`` after the month in which it ends."""
    match = _PERIOD_END_PATTERN.search(file_name)
    return f"access_log.{match['year']}_{match['month']}" if match else file_name


def upgraded_archive_names(file_names: Iterable[str]) -> dict[str, str]:
    """Map each file to its :func:`upgraded_archive_name`.

    Colliding names get the suffixes a, b, ... z, aa, ab and so on.
    """
    files_by_target = defaultdict(list)
    for file_name in sorted(file_names):
        files_by_target[upgraded_archive_name(file_name)].append(file_name)
    return {
        file_name: name + suffix
        for name, files in files_by_target.items()
        for file_name, suffix in zip(
            files, _generate_letter_suffixes() if len(files) > 1 else [""]
        )
    }


def archive_raw_logs(
    spark: SparkSession,
    raw_dir: str,
    archive_dir: str,
    today: date,
    earlier_months: bool = False,
) -> ArchiveResult:
    """Archive the server logs in a directory, overwriting archives with the same names.

    Args:
        today: The date the logs were fetched, used to determine the month of each rotated log.
        earlier_months: Whether to also archive the gzipped rotated logs.
    """
    raw_logs = LogFolder(spark, raw_dir)
    source_names = [
        name
        for name in raw_logs.names()
        if earlier_months or not _ROTATED_LOG_PATTERN.fullmatch(name)
    ]
    targets = {name: archive_name(name, today) for name in source_names}
    names = sorted(set(targets.values()))
    skipped_name = f"skipped-{today}-{uuid.uuid4().hex}"

    # Route malformed lines to a separate log, as JSON records, in the same pass.
    is_valid = F.isnull("reason")
    json_record = F.to_json(F.struct(*REJECTED_LINES.names))
    routed_df = parse_fields(raw_logs.read(source_names), COMBINED_FORMAT).select(
        F.when(is_valid, _map_file_name(targets))
        .otherwise(skipped_name)
        .alias("file_name"),
        "position",
        F.when(is_valid, F.col("normalized")).otherwise(json_record).alias("line"),
    )
    skipped_logs = LogFolder(spark, f"{archive_dir}/{SKIPPED_SUFFIX}")
    LogFolder(spark, archive_dir).write(
        routed_df, [skipped_name, *names], elsewhere={skipped_name: skipped_logs}
    )

    skipped_df = skipped_logs.read([skipped_name]).select(
        F.inline(F.array(F.from_json("line", REJECTED_LINES)))
    )
    for file_name, line_count in sorted(
        skipped_df.groupBy("file_name").count().collect()
    ):
        logger.warning("skipped %d unreadable lines of %s", line_count, file_name)
    return ArchiveResult(names, skipped_df)


def upgrade_legacy_archives(
    spark: SparkSession,
    legacy_dir: str,
    archive_dir: str,
    names: Mapping[str, str] | None = None,
) -> list[str]:
    """Convert each legacy archive to the current format, leaving the originals in place.

    Args:
        names: Archive name overrides by file. Other files use :func:`upgraded_archive_names`.

    Returns:
        The new archive names, in the order of the legacy file names.

    Raises:
        ValueError: If two files map to the same name. Raised before anything is written.
    """
    legacy_logs = LogFolder(spark, legacy_dir)
    archives = LogFolder(spark, archive_dir)
    files = legacy_logs.names()
    overrides = dict(names or {})
    if missing_files := set(overrides) - set(files):
        raise FileNotFoundError(
            f"{legacy_logs.path} lacks {', '.join(sorted(missing_files))}"
        )
    targets = upgraded_archive_names(set(files) - set(overrides)) | overrides
    new_names = [targets[file_name] for file_name in files]
    if duplicates := [
        name for name, file_count in Counter(new_names).items() if file_count > 1
    ]:
        raise ValueError(f"several legacy files would become {', '.join(duplicates)}")
    for name in sorted(set(new_names) & set(archives.names())):
        logger.warning("archive %s exists already and is replaced", name)
    upgraded_df = upgrade_legacy_lines(legacy_logs.read(files))
    archives.write(
        upgraded_df.withColumn("file_name", _map_file_name(targets)), new_names
    )
    return new_names


def _generate_letter_suffixes() -> Iterator[str]:
    for length in count(1):
        yield from map("".join, product(string.ascii_lowercase, repeat=length))


def _map_file_name(name_mapping: Mapping[str, str]) -> Column:
    return collection_literal(dict(name_mapping), "map<string, string>")[
        F.col("file_name")
    ]
