"""Stage the tables of a data directory as job inputs: text logs, a store or a stream.

Rows are copied unchanged into the temporary workspace, so plans never modify the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.store import create_store
from footfall.sources.tables import read_table
from footfall.sources.text_logs import LogFolder, assign_line_positions
from footfall.sources.workspace import create_temp_folder


def new_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory for the lifetime of the Spark application and return its path."""
    return create_temp_folder(spark, purpose).path


def list_file_names(lines: DataFrame) -> list[str]:
    """Return the distinct file names in a DataFrame of log lines, sorted."""
    return sorted(
        row.file_name for row in lines.select("file_name").distinct().collect()
    )


def stage_log_folder(spark: SparkSession, data_dir: str, table_name: str) -> LogFolder:
    """Read a table of log lines and stage it as text log files."""
    return stage_log_files(read_table(spark, data_dir, table_name))


def stage_log_files(lines: DataFrame) -> LogFolder:
    """Write lines as plain and gzipped files; logs too large for one task are split into parts."""
    log_folder = LogFolder(lines.sparkSession, new_temp_dir(lines.sparkSession, "logs"))
    log_folder.write(
        assign_line_positions(lines, "line_id"), list_file_names(lines), as_files=True
    )
    return log_folder


def stage_store(spark: SparkSession, data_dir: str, with_history: bool = True) -> str:
    """Create a temporary store from ``hit_log`` and, optionally, ``load_hist``; return its path."""
    store_dir = new_temp_dir(spark, "store")
    loads = read_table(spark, data_dir, "load_hist") if with_history else None
    create_store(store_dir, read_table(spark, data_dir, "hit_log"), loads)
    return store_dir


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split a DataFrame into batches by consecutive ranges of an integer column."""
    low, high = (
        bound or 0 for bound in df.agg(F.min(order_col), F.max(order_col)).first()
    )
    width = (high - low) // num_batches + 1
    starts = range(low, high + 1, width)
    return [
        df.filter(F.col(order_col).between(start, min(start + width - 1, high)))
        for start in starts
    ]
