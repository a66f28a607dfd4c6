"""Read and write directories of text logs, preserving line order.

A log is a plain or gzipped file, or a directory of sequentially numbered part files, and is named
after that file or directory. The library writes one part file per input block, so large logs are
read and written in parallel and can be rewritten without a shuffle.

Each line is a row of ``file_name``, ``position`` and ``line``. Sorting by ``position`` restores the
original order. It is a struct of ``block``, whose lines all belong to one task, and ``row``, which
increases by one for each line in the block.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.evaluation import collection_literal, create_literal_df
from footfall.session import get_shuffle_partitions
from footfall.sources.files import FileStatus, StoragePath, TempFolder

logger = logging.getLogger(__name__)

# Split on line feeds only: paths and headers may contain carriage returns.
LINE_END = "\n"

# Gzip is not splittable, so one task reads the file and repartitions it into blocks of this size.
UNZIPPED_BLOCK_LINES = 250_000

# Readers strip this character from the start of a file.
_BYTE_ORDER_MARK = "\ufeff"

_SOURCE_LINE_SCHEMA = "file_name string, piece long, tag long, start long, line string"

# Subdirectories for staging in-progress writes and for backups of replaced logs.
_DRAFTS, _REPLACED = ".drafts", ".replaced"
_INTERNAL_FILE_PATTERN = re.compile(r"\.drafts|\.replaced|\.skipped|_SUCCESS|\..*\.crc")

# Percent-encode characters that are invalid in a file name or would make Spark ignore the file.
_ESCAPES = "%(?:2F|3A|2E|5F|25)"
_NEEDS_ESCAPE = re.compile(rf"[/:]|\A[._]|_(?=COPYING_\Z)|(?={_ESCAPES})%")


class LogFolder:
    """A directory of logs, written either by this class or by external tools."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = StoragePath(spark, path)
        self.path = self.root.path

    def names(self) -> list[str]:
        """Return the sorted names of all logs, skipping hidden files with a warning."""
        for entry in self.root.entries():
            if entry.name.startswith(".") and not _INTERNAL_FILE_PATTERN.fullmatch(
                entry.name
            ):
                logger.warning(
                    "passing over the hidden file %s in %s", entry.name, self.path
                )
        return sorted(self._logs())

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read the named logs, positioned in the given order. Defaults to all logs, sorted by name.

        Raises:
            FileNotFoundError: if the directory or one of the logs is missing.
            ValueError: if a file has a name that Spark would ignore.
        """
        if not self.root.exists():
            raise FileNotFoundError(f"no folder {self.path}")
        names, logs = self.names() if names is None else list(names), self._logs()
        if missing := set(names) - set(logs):
            raise FileNotFoundError(f"{self.path} lacks {', '.join(sorted(missing))}")
        entries = [logs[name] for name in names]
        files = [entry.name for entry in entries if not entry.is_folder]
        if skipped := [
            name for name in files if name[0] == "_" or name.endswith("._COPYING_")
        ]:
            raise ValueError(
                f"Spark cannot read {', '.join(skipped)} in {self.path}; rename it"
            )

        entry_names = [entry.name for entry in entries]
        rank = F.array_position(
            collection_literal(entry_names, "array<string>"), F.col("file_name")
        ).cast("int")
        file_cols = {
            "file": rank,
            "file_name": F.get(collection_literal(names, "array<string>"), rank - 1),
        }
        gzip_files = [name for name in files if name.endswith(".gz")]
        lines = _with_position(
            self._scan(set(entry_names) - set(gzip_files)).withColumns(file_cols)
        )
        if gzip_files:
            gzip_lines = _with_position(
                self._scan(set(gzip_files)).withColumns(file_cols)
            )
            lines = lines.unionByName(_repartition_by_block(gzip_lines))
        return lines

    def write(
        self,
        lines: DataFrame,
        names: Sequence[str],
        as_files: bool = False,
        elsewhere: Mapping[str, LogFolder] | None = None,
    ) -> None:
        """Write the named logs, publishing each atomically. Names ending in ``.gz`` are compressed.

        The lines of each block must still be in one task. A name with no lines yields an empty log.
        An existing log with the same name is backed up rather than deleted; see :meth:`replaced`.

        Args:
            as_files: Write single-part logs as plain files instead of directories.
            elsewhere: Destination overrides by log name. These must be on the same file system.

        Raises:
            ValueError: if a line belongs to none of the named logs. No log is modified in that case.
        """
        if "" in names or len(set(names)) < len(names):
            raise ValueError("every log needs a name of its own")
        log_id_col = F.array_position(
            collection_literal(list(names), "array<string>"), F.col("file_name")
        )
        part_key = F.concat_ws("-", "position.block.*")
        rows = lines.select(
            log_id_col.alias("log"), part_key.alias("piece"), "position.row", "line"
        )
        gzip_log_ids = [
            log_id for log_id, name in enumerate(names, 1) if name.endswith(".gz")
        ]
        with TempFolder(self.root / _DRAFTS, "logs") as staging_dir:
            output_dirs = _write_parts(
                rows.fillna({"log": 0}), gzip_log_ids, staging_dir
            )
            for log_id, name in enumerate(names, 1):
                log = _assemble_parts(
                    output_dirs[log_id in gzip_log_ids] / f"log={log_id}",
                    staging_dir,
                    as_files,
                )
                (elsewhere or {}).get(name, self)._publish(log, name)

    def replaced(self) -> list[str]:
        """Return the backup directories of replaced logs, for external storage management."""
        backup_dir = self.root / _REPLACED
        return [(backup_dir / name).path for name in backup_dir.children()]

    def log_begun_by(self, file_path: str) -> str | None:
        """Return the log's name if this file still exists and is its first or only part, else None."""
        segments = re.sub(r"\A[^:/]+:(//[^/]*)?/", "", file_path).split("/")
        name, *nested_segments = segments[self.root.depth() :]
        current_path = self.root / name
        for segment in nested_segments:
            parts = (
                entry.name
                for entry in current_path.entries()
                if entry.size or entry.is_folder
            )
            if segment != min(
                (part for part in parts if part[0] not in "._"), default=None
            ):
                return None
            current_path /= segment
        return _decode_log_name(name) if current_path.exists() else None

    def _logs(self) -> dict[str, FileStatus]:
        entries = (
            entry
            for entry in self.root.entries()
            if entry.name[0] != "." and entry.name != "_SUCCESS"
        )
        return {_decode_log_name(entry.name): entry for entry in entries}

    def _scan(self, entry_names: set[str]) -> DataFrame:
        if not entry_names:
            return create_literal_df(self.spark, [], _SOURCE_LINE_SCHEMA).limit(0)
        paths = [_escape_glob(f"{self.path}/{name}") for name in sorted(entry_names)]
        text = self.spark.read.text(paths, lineSep=LINE_END, recursiveFileLookup=True)
        return with_source_metadata(text, self.root)

    def _publish(self, log: StoragePath, name: str) -> None:
        encoded_name = _NEEDS_ESCAPE.sub(lambda match: f"%{ord(match[0]):02X}", name)
        target = self.root.make_folder() / encoded_name
        if target.exists():
            target.move_to(
                (self.root / _REPLACED / uuid.uuid4().hex).make_folder() / encoded_name
            )
        log.move_to(target)


def with_source_metadata(text: DataFrame, folder: StoragePath) -> DataFrame:
    """Add the log name, part number and block start offset to each row of a text scan or stream."""
    uri = F.col("_metadata.file_path")
    slash_count = F.when(uri.contains("://"), 3).otherwise(1) + folder.depth()
    folder_uri = F.call_function("substring_index", uri, F.lit("/"), slash_count)
    relative_path = F.substr(uri, F.length(folder_uri) + 2)
    name = F.substring_index(relative_path, "/", 1)
    part_path = F.substr(relative_path, F.length(name) + 2)
    return text.select(
        F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.coalesce(
            F.regexp_extract(part_path, r"\d+", 0).try_cast("long"), F.lit(0)
        ).alias("piece"),
        # Tiebreaker for part files with the same number or no number.
        F.shiftrightunsigned(F.xxhash64(part_path), 1).alias("tag"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"),
    )


def assign_line_positions(lines: DataFrame, order: str) -> DataFrame:
    """Assign positions to lines read from a table, sorting each file by the ``order`` column."""
    block_cols = dict.fromkeys(["file", "tag", "start"], F.lit(0)) | {
        "piece": F.spark_partition_id()
    }
    sorted_lines = lines.repartitionByRange("file_name", order).sortWithinPartitions(
        "file_name", order
    )
    return _with_position(sorted_lines.withColumns(block_cols))


def _with_position(lines: DataFrame) -> DataFrame:
    block = F.struct("file", "piece", "tag", "start").alias("block")
    position = F.struct(block, F.monotonically_increasing_id().alias("row"))
    return lines.select("file_name", position.alias("position"), "line")


def _repartition_by_block(lines: DataFrame) -> DataFrame:
    start = F.floor(F.col("position.row") / UNZIPPED_BLOCK_LINES)
    blocks = lines.withColumn(
        "position", F.col("position").withField("block.start", start)
    )
    return blocks.repartition(
        get_shuffle_partitions(lines.sparkSession), "position.block"
    )


def _write_parts(
    rows: DataFrame, gzip_log_ids: list[int], staging_dir: StoragePath
) -> dict[bool, StoragePath]:
    """Write the part files of plain and gzipped logs so that they round-trip exactly.

    A part that starts with a byte order mark (BOM) needs a second one, as readers strip the first.
    Finding each part's first line requires a shuffle, so it is only done if a line starts with a BOM.
    """
    output_dirs = {}
    for is_gzip in {False, bool(gzip_log_ids)}:
        observation = Observation()
        starts_with_bom = F.col("line").startswith(_BYTE_ORDER_MARK)
        subset_df = rows.filter(F.col("log").isin(gzip_log_ids) == is_gzip)
        metrics = F.max(starts_with_bom).alias("marks"), F.min("log").alias("lowest")
        output_dirs[is_gzip] = _write_sorted(
            subset_df.observe(observation, *metrics), is_gzip, staging_dir
        )
        if observation.get["lowest"] == 0:
            raise ValueError(
                "some lines belong to none of the logs that are being written"
            )
        if observation.get["marks"]:
            is_first = (
                F.row_number().over(Window.partitionBy("log", "piece").orderBy("row"))
                == 1
            )
            extra_bom = F.when(is_first & starts_with_bom, _BYTE_ORDER_MARK).otherwise(
                ""
            )
            escaped_df = subset_df.withColumn("line", F.concat(extra_bom, "line"))
            output_dirs[is_gzip] = _write_sorted(escaped_df, is_gzip, staging_dir)
    return output_dirs


def _write_sorted(
    rows: DataFrame, is_gzip: bool, staging_dir: StoragePath
) -> StoragePath:
    output_dir = staging_dir / uuid.uuid4().hex
    sorted_df = rows.sortWithinPartitions("log", "piece", "row")
    writer = (
        sorted_df.drop("row")
        .write.partitionBy("log", "piece")
        .option("maxRecordsPerFile", 0)
    )
    writer.text(output_dir.path, compression="gzip" if is_gzip else "none")
    return output_dir


def _assemble_parts(
    parts_dir: StoragePath, staging_dir: StoragePath, as_file: bool
) -> StoragePath:
    """Move a log's part files into one directory, giving them names unique to this write."""
    blocks = sorted(
        parts_dir.children(), key=lambda name: list(map(int, re.findall(r"\d+", name)))
    )
    files = [
        parts_dir / f"{block}/{name}"
        for block in blocks
        for name in (parts_dir / block).children()
    ]
    if as_file and len(files) == 1:
        return files[0]
    write_id = uuid.uuid4().hex[:12]
    log_dir = (staging_dir / write_id).make_folder()
    for part_number, file in enumerate(files):
        extension = "txt.gz" if file.path.endswith(".gz") else "txt"
        file.move_to(log_dir / f"part-{part_number:07d}-{write_id}.{extension}")
    return log_dir


def _decode_log_name(encoded_name: str) -> str:
    return re.sub(_ESCAPES, lambda match: unquote(match[0]), encoded_name)


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
