"""Stores one visitor sketch per day for estimating distinct visitors over any date range."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from footfall.reports.estimates import build_daily_visitor_sketches
from footfall.schema import DATE, LONG, columns
from footfall.site import Site
from footfall.sources.commits import Transaction, Table, get_latest_snapshot
from footfall.sources.workspace import pin

VISITOR_SKETCHES = Table(
    "visitor_sketches", columns(dt=DATE, hits=LONG, visitors=BinaryType())
)


def store_visitor_sketches(log_df: DataFrame, site: Site, sketch_dir: str) -> DataFrame:
    """Upsert daily sketches from ``log_df``, which must hold whole days, and return all sketches."""
    txn = Transaction(get_latest_snapshot(log_df.sparkSession, sketch_dir))
    updates_df = pin(build_daily_visitor_sketches(log_df, site))
    unchanged_df = txn.base.read(VISITOR_SKETCHES).join(updates_df, "dt", "left_anti")
    txn.replace(VISITOR_SKETCHES, unchanged_df.unionByName(updates_df))
    return txn.commit().read(VISITOR_SKETCHES)
