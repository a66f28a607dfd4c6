"""Ad hoc SQL queries against a store."""

from pyspark.sql import DataFrame, SparkSession

from footfall.reports.listings import load_history
from footfall.sources.commits import Snapshot, open_version
from footfall.sources.store import HITS, LOADS, QUARANTINE

LOAD_HISTORY_VIEW = "load_hist_v"


def register_load_history(loads_df: DataFrame) -> None:
    """Create or replace a temporary view of the human-readable load history."""
    load_history(loads_df).createOrReplaceTempView(LOAD_HISTORY_VIEW)


def register_views(snapshot: Snapshot) -> None:
    """Register the temporary views ``log``, ``load_hist``, ``load_hist_v`` and ``quarantine``."""
    snapshot.read(HITS).createOrReplaceTempView("log")
    snapshot.read(QUARANTINE).createOrReplaceTempView("quarantine")
    loads_df = snapshot.read(LOADS)
    loads_df.createOrReplaceTempView("load_hist")
    register_load_history(loads_df)


def run_sql(spark: SparkSession, store_dir: str, sql: str) -> DataFrame:
    """Run a SQL query against the latest snapshot. Filters on ``log.dt`` prune partitions."""
    register_views(open_version(spark, store_dir))
    return spark.sql(sql)
