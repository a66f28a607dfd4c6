"""Shared aggregate functions. All support map-side partial aggregation in constant memory."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(values: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows in a group for which the condition is true."""
    return F.count_if(condition) / F.count("*")


def most_frequent(value: Column, count: Column) -> Column:
    """Return the non-null value with the highest precomputed count, or the smallest on a tie.

    Unlike ``mode``, this does not hold a group's distinct values in memory.
    """
    sort_key = F.struct((-count).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
