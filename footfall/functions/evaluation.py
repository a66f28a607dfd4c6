"""Helpers that control how often an expression is evaluated."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row, however often it is used.

    Catalyst inlines a column's expression into every predicate it pushes down, but a generator acts
    as an optimisation barrier. Only one such column is allowed per ``select`` or ``withColumn``.
    """
    return F.explode(F.array(expr))


def collection_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a list or dict. ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: list[dict], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame that, unlike ``createDataFrame``, needs no Python worker."""
    rows_array = collection_literal(rows, f"array<struct<{schema_ddl}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))
