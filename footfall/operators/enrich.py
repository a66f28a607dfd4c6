"""Enriches hits with host names and geolocation by joining lookup tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.aggregates import total
from footfall.functions.evaluation import evaluate_once
from footfall.functions.hosts import MAX_IPV4_ADDRESS, ip_number
from footfall.operators.lookup import Lookup

UNKNOWN_HOST = "NXDOMAIN"

# The address block size approximates the average range width, clamped to these powers of two.
_MIN_BLOCK_BITS, _MAX_BLOCK_BITS = 6, 12


@dataclass(frozen=True)
class GeoIndex:
    """IP ranges split into non-overlapping intervals, each within a single address block.

    The block is the join key, which turns the range join into an equi-join.
    """

    stretches: Lookup
    block_bits: int


def build_host_index(dns_answers: DataFrame) -> Lookup:
    """Build a lookup of one ``fqn`` per ``ipnr``: the last DNS answer, or the largest on a tie."""
    last_answer = F.max(F.struct("answer_no", "fqn"))
    return Lookup(
        dns_answers.groupBy("ipnr").agg(last_answer["fqn"].alias("fqn")), "ipnr"
    )


def resolve_hosts(hits: DataFrame, host_index: Lookup) -> DataFrame:
    """Add ``fqn`` from a :func:`build_host_index` lookup. Unresolved addresses get ``NXDOMAIN``."""
    return host_index.join(hits).fillna({"fqn": UNKNOWN_HOST})


def build_geo_index(geo_ranges: DataFrame) -> GeoIndex:
    """Build a join index from IP ranges.

    Where ranges overlap, the one with the highest start takes precedence, so the join never
    duplicates a hit. Ranges that end before they start are ignored.
    """
    intervals = geo_ranges.select(
        F.greatest("ip_start", F.lit(0)).alias("low"),
        F.least("ip_end", F.lit(MAX_IPV4_ADDRESS)).alias("high"),
        F.struct("ip_start", "country_code", "country_code3", "city").alias("place"),
    ).filter(F.col("low") <= F.col("high"))
    count, total_width = intervals.agg(
        F.count("*"), total(F.col("high") - F.col("low"))
    ).first()
    average_bits = (min(total_width, MAX_IPV4_ADDRESS) // max(count, 1)).bit_length()
    block_bits = min(max(average_bits, _MIN_BLOCK_BITS), _MAX_BLOCK_BITS)

    # Split wide, heavily overlapping ranges from coarse to fine, so that shadowed intervals are
    # dropped before they inflate the row count.
    coarser_bits = range(28, block_bits, -3) if total_width > MAX_IPV4_ADDRESS else []
    for bits in (*coarser_bits, block_bits):
        intervals = _split_at_block_boundaries(intervals, bits)
    return GeoIndex(
        Lookup(_resolve_overlaps(intervals, block_bits), "_block"), block_bits
    )


def with_location(hits: DataFrame, geo_index: GeoIndex) -> DataFrame:
    """Add ``place``: a struct of ``country_code``, ``country_code3`` and ``city``, or null."""
    ip_value = F.col("_number")
    keyed = hits.withColumn("_number", evaluate_once(ip_number(F.col("ipnr"))))
    keyed = keyed.withColumn("_block", F.shiftright(ip_value, geo_index.block_bits))
    in_range = ip_value.between(F.col("_low"), F.col("_high"))
    return geo_index.stretches.join(keyed, where=in_range).select(
        *hits.columns, "place"
    )


def geolocate(
    hits: DataFrame, geo_index: GeoIndex, keep_unlocated: bool = False
) -> DataFrame:
    """Set ``gip_country`` and ``gip_city``.

    Hits whose address is malformed or matches no range are dropped, or get nulls if
    ``keep_unlocated`` is set.
    """
    located = with_location(hits, geo_index)
    if not keep_unlocated:
        located = located.filter(F.isnotnull("place"))
    return located.withColumns(location_columns()).drop("place")


def geolocate_and_repartition(
    hits: DataFrame, geo_index: GeoIndex, num_partitions: int, *group_cols: str
) -> DataFrame:
    """:func:`geolocate` all hits and repartition by ``group_cols``, shuffling the hits only once.

    Only each group's distinct addresses are joined to the index, which may be too large to
    broadcast. The resulting locations are unioned with the hits and shuffled along with them.
    """
    key_cols = [*group_cols, "ipnr"]
    locations = with_location(hits.select(*key_cols).distinct(), geo_index).filter(
        F.isnotnull("place")
    )
    combined = hits.unionByName(locations, allowMissingColumns=True).repartition(
        num_partitions, *group_cols
    )
    location_first = Window.partitionBy(*key_cols).orderBy("_is_hit")
    location = F.first("place").over(
        location_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    located = combined.withColumn("_is_hit", F.isnull("place")).withColumn(
        "place", location
    )
    return (
        located.filter("_is_hit")
        .withColumns(location_columns())
        .drop("place", "_is_hit")
    )


def location_columns() -> dict[str, Column]:
    """Return the two stored columns that are derived from a hit's ``place`` struct."""
    return {"gip_country": F.col("place.country_code"), "gip_city": F.col("place.city")}


def _split_at_block_boundaries(intervals: DataFrame, bits: int) -> DataFrame:
    """Split intervals at block boundaries and deduplicate, keeping the highest ``ip_start``."""
    blocks = F.explode(
        F.sequence(F.shiftright("low", bits), F.shiftright("high", bits))
    )
    low = F.greatest("low", F.shiftleft("block", bits))
    high = F.least("high", F.shiftleft(F.col("block") + 1, bits) - 1)
    return (
        intervals.withColumn("block", blocks)
        .groupBy(low.alias("low"), high.alias("high"))
        .agg(F.max("place").alias("place"))
    )


def _resolve_overlaps(intervals: DataFrame, bits: int) -> DataFrame:
    """Split each block into disjoint intervals, each using the covering range that starts highest.

    Range starts are unique, so a block has at most two input intervals per address: one that
    starts there, and one that starts before the block and ends there.
    """
    low = F.col("_low")
    boundaries = F.sort_array(
        F.array_union(F.collect_list("low"), F.collect_list(F.col("high") + 1))
    )
    covering = F.filter(
        "pieces", lambda interval: low.between(interval["low"], interval["high"])
    )
    return (
        intervals.groupBy(F.shiftright("low", bits).alias("_block"))
        .agg(
            F.collect_list(F.struct("place", "low", "high")).alias("pieces"),
            boundaries.alias("borders"),
        )
        .select("*", F.posexplode("borders").alias("index", "_low"))
        .select(
            "_block",
            low,
            (F.get("borders", F.col("index") + 1) - 1).alias("_high"),
            evaluate_once(F.array_max(covering)["place"]).alias("place"),
        )
        .filter(F.isnotnull("place"))
        .withColumn("place", F.col("place").dropFields("ip_start"))
    )
