"""Fact-to-lookup joins that handle lookup tables of any size and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, types
from pyspark.sql import functions as F

from footfall.functions.aggregates import total
from footfall.session import get_shuffle_partitions
from footfall.sources.workspace import pin

# Spark session config keys and their defaults.
BROADCAST_BYTES_CONF = ("spark.footfall.lookup.broadcastBytes", str(64 * 2**20))
ROWS_PER_KEY_CONF = ("spark.footfall.lookup.rowsPerKey", "250000")

# A key with less than 1 / _SLICES_PER_TASK of one task's rows is not worth salting.
_SLICES_PER_TASK = 16

# Estimated broadcast size per row and per field, excluding variable-length data.
_ROW_BYTES, _FIELD_BYTES = 32, 8


class Lookup:
    """A table with one or a few rows per key, materialized and sized once for reuse across joins.

    It is broadcast if its estimated size is within the threshold, and joined with
    :func:`salted_join` otherwise.

    Attributes:
        rows: The table, with a broadcast hint if ``is_small``.
        count: The row count.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        observation = Observation()
        column_sizes = (
            _estimate_bytes(rows[column.name], column.dataType)
            for column in rows.schema
        )
        size = total(sum(column_sizes, F.lit(_ROW_BYTES))).alias("size")
        materialized = pin(rows.observe(observation, F.count("*").alias("count"), size))
        self.count = observation.get["count"]
        size = observation.get["size"]
        self.is_small = size <= int(rows.sparkSession.conf.get(*BROADCAST_BYTES_CONF))
        self.rows = F.broadcast(materialized) if self.is_small else materialized
        self.keys = keys

    def join(
        self,
        facts: DataFrame,
        how: str = "left",
        where: Column | None = None,
        **renames: str,
    ) -> DataFrame:
        """Join ``facts`` to the lookup on its keys and the optional ``where`` condition.

        Additional keyword arguments rename lookup columns, including keys, for this join.
        """
        rows = self.rows.toDF(*(renames.get(name, name) for name in self.rows.columns))
        keys = [renames.get(key, key) for key in self.keys]
        return (_join if self.is_small else salted_join)(facts, rows, keys, how, where)

    def needed_by(self, facts: DataFrame) -> "Lookup":
        """Prune a large lookup to the keys in ``facts``, which may make it broadcastable."""
        if self.is_small:
            return self
        fact_keys = facts.select(*self.keys).distinct()
        return Lookup(self.rows.join(fact_keys, list(self.keys)), *self.keys)


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None = None,
) -> DataFrame:
    """Shuffle join (inner, left, semi or anti) that salts hot keys to spread them over tasks.

    The salt is a hash of ``id``, or of all columns if ``facts`` has no ``id``, so it is stable
    across task retries. The rows of ``other`` are replicated for every salt value of their key.

    The rows per salt value scale with ``facts``, which limits hot keys to a few per task.
    """
    spark = facts.sparkSession
    observation = Observation()
    rows_per_key = int(spark.conf.get(*ROWS_PER_KEY_CONF))
    key_hash = F.xxhash64(*keys).alias("_key")
    key_counts = (
        facts.groupBy(key_hash)
        .count()
        .observe(observation, total("count").alias("rows"))
    )
    frequent_keys = pin(key_counts.filter(F.col("count") > rows_per_key))
    rows_per_task = observation.get["rows"] / get_shuffle_partitions(spark)
    required_salts = F.ceil(
        F.col("count") / max(rows_per_key, rows_per_task / _SLICES_PER_TASK)
    )
    hot_keys = frequent_keys.select("_key", required_salts.alias("_slices")).filter(
        F.col("_slices") > 1
    )

    def with_salt_count(rows: DataFrame) -> DataFrame:
        joined = rows.select("*", key_hash).join(F.broadcast(hot_keys), "_key", "left")
        return joined.fillna({"_slices": 1})

    salt_count = F.col("_slices")
    row_hash = F.xxhash64("id") if "id" in facts.columns else F.xxhash64(*facts.columns)
    salt = F.when(salt_count > 1, F.pmod(row_hash, salt_count)).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    salted = with_salt_count(facts).select(*facts.columns, salt.alias("_salt"))
    replicated = with_salt_count(other).select(*other.columns, all_salts.alias("_salt"))
    return _join(salted, replicated, [*keys, "_salt"], how, where).drop("_salt")


def _join(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return facts.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _estimate_bytes(value: Column, data_type: types.DataType) -> Column:
    if isinstance(data_type, types.StructType):
        field_sizes = (
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
        return sum(field_sizes, F.lit(_FIELD_BYTES))
    if isinstance(data_type, types.ArrayType | types.MapType):
        return _estimate_bytes(F.to_json(value), types.StringType())
    if isinstance(data_type, types.StringType | types.BinaryType):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + _FIELD_BYTES
    return F.lit(_FIELD_BYTES)
