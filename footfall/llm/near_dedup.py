"""Near-duplicate clustering with locality-sensitive hashing (LSH) and connected components.

Texts whose signatures match in every slot of a band share a *bucket* and become candidates. Two
candidates are joined by an edge if their exact similarity meets the threshold, and each connected
component is a cluster. With 25 bands of 5 slots, a pair with similarity 0.8 has about a 1 in 20,000
chance of sharing no bucket.

The result is the same as comparing all pairs in every bucket. However, a skewed bucket can hold a
third of the corpus, so the pairs are never materialised:

1. Exact duplicates are collapsed into one *node*.
2. Each bucket's most central node is compared with the others. This connects a group of near
   duplicates in linear time and resolves every bucket whose nodes end up in one cluster.
3. In the remaining buckets, a node can only match a node of another cluster through shingles that
   occur outside its own cluster. Counting those prunes texts that merely share a passage.
4. The remaining candidates are compared exactly, tile by tile, skipping pairs within a bucket's
   largest cluster.
"""

from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm import arrays
from footfall.llm.bag_minhash import BagMinHash
from footfall.llm.columns import (
    batched_arrow_udf,
    columns_except,
    quoted,
    text_or_empty,
)
from footfall.llm.overlap import TILE_BYTES, JaccardMatcher
from footfall.llm.words import ShingleCounts, count_shingles
from footfall.operators.graph import connected_components
from footfall.operators.lookup import Lookup
from footfall.sources.workspace import (
    materialize_with_count,
    releasing_shuffles,
    create_temp_folder,
    work_table,
)

SIMILARITY_THRESHOLD = 0.8
BAND_SLOTS = 5

# Only the centre's text is replicated across its tiles, so the tiles can be small and balanced.
_TEXTS_PER_CENTRE = 64


class SignatureScheme(Protocol):
    """A hashing scheme whose signature slots match with probability equal to text similarity."""

    shingle_words: int
    counts_repeats: bool

    def sign(self, shingle_counts: ShingleCounts) -> np.ndarray:
        """Return one signature row of unsigned 64-bit values per text."""


def find_near_duplicates(
    docs: DataFrame,
    scheme: SignatureScheme = BagMinHash(),
    threshold: float = SIMILARITY_THRESHOLD,
    **tuning_options: int
) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in each row's cluster, and ``class_size``.

    Texts are compared as word shingles, ignoring ASCII case. A text shorter than one shingle only
    matches texts with the same words, so null, empty and blank texts form one cluster. ``class_id``
    is null only if every ``doc_id`` in the cluster is null. See :func:`cluster_texts` for the
    tuning options.
    """
    clusters = cluster_texts(docs, scheme, threshold, **tuning_options)
    clustered_df = clusters.join(
        _key_by_digest(docs, columns_except(docs, ["class_id", "class_size"]))
    )
    return clustered_df.select(
        "row.*",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: SignatureScheme = BagMinHash(),
    threshold: float = SIMILARITY_THRESHOLD,
    **tuning_options: int
) -> DataFrame:
    """Keep exactly one row per cluster, unchanged: the one with the smallest ``doc_id``.

    Ties are broken by row content. Only the candidate representative rows are shuffled.
    """
    clusters = cluster_texts(docs, scheme, threshold, **tuning_options)
    clustered_df = clusters.join(_key_by_digest(docs, list(map(quoted, docs.columns))))
    canonical_df = clustered_df.filter(
        F.col("leads") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    )
    canonical_df = canonical_df.groupBy("digest").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return (
        clustered_df.filter(F.col("class_size").isNull())
        .select("row.*")
        .union(canonical_df.select("row.*"))
    )


def cluster_texts(
    docs: DataFrame,
    scheme: SignatureScheme,
    threshold: float,
    band_slots: int = BAND_SLOTS,
    tile_bytes: int = TILE_BYTES,
) -> Lookup:
    """Return a lookup, keyed by ``digest``, of the texts in clusters with more than one row.

    ``leads`` marks each cluster's representative text. Thresholds well below 0.8 need fewer
    ``band_slots`` to maintain the same recall.
    """
    matcher = JaccardMatcher(
        scheme.shingle_words, scheme.counts_repeats, threshold, tile_bytes
    )
    spark = docs.sparkSession
    with create_temp_folder(spark, "near-duplicates") as folder, releasing_shuffles(
        spark
    ):
        materialize = partial(work_table, folder=folder)
        nodes = materialize(_compute_distinct_signatures(docs, scheme, band_slots))
        members = materialize(_find_shared_buckets(nodes))
        texts = materialize(
            _get_node_texts(nodes.join(members, "node", "left_semi"), docs)
        )

        edges = matcher.links(
            materialize(_build_centre_comparisons(members)), texts, _TEXTS_PER_CENTRE
        )
        nodes = materialize(
            _merge_components(
                nodes.drop("bands").withColumn("component", F.col("node")), edges
            )
        )
        members = members.join(nodes.select("node", "component"), "node")
        unresolved, num_unresolved = materialize_with_count(
            _filter_mixed_buckets(members), folder
        )
        if num_unresolved:
            unresolved_texts = (
                unresolved.select("node", "component").distinct().join(texts, "node")
            )
            overlap_ratios = matcher.outside_shares(unresolved_texts).select(
                "node", "share"
            )
            edges = matcher.links(
                materialize(
                    _build_cross_cluster_comparisons(
                        unresolved, overlap_ratios, threshold
                    )
                ),
                texts,
            )
            nodes = _merge_components(nodes, _cross_component_edges(edges, nodes))
        return _assign_cluster_ids(nodes)


def _key_by_digest(docs: DataFrame, columns: list[Column]) -> DataFrame:
    return docs.select("doc_id", _text_digest(), F.struct(*columns).alias("row"))


def _text_digest() -> Column:
    return F.unhex(F.md5(text_or_empty())).alias("digest")


def _compute_distinct_signatures(
    docs: DataFrame, scheme: SignatureScheme, band_slots: int
) -> DataFrame:
    """Return one node per distinct text. Node IDs are nondeterministic and must be materialised."""

    def hash_bands(texts: pa.Array) -> pa.Array:
        signatures = scheme.sign(count_shingles(texts, scheme.shingle_words))
        num_bands = signatures.shape[1] // band_slots
        band_keys = arrays.GOLDEN_GAMMA * np.arange(num_bands, dtype=np.uint64)
        for slot in range(band_slots):
            band_keys = arrays.mix64(
                band_keys + signatures[:, slot * num_bands : (slot + 1) * num_bands]
            )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(offsets, band_keys.ravel().view(np.int64))

    banded_df = docs.select(
        "doc_id",
        _text_digest(),
        F.octet_length(text_or_empty()).alias("size"),
        batched_arrow_udf(hash_bands, "array<long>")("text").alias("bands"),
    )
    nodes = banded_df.groupBy("digest", "size", "bands").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple nodes, with the bucket size as ``crowd``."""
    members = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    return Lookup(bucket_sizes, "bucket").join(members, "inner")


def _get_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", _text_digest(), text_or_empty().alias("text"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id"))
    node_lookup = Lookup(nodes.select("digest", "first_id", "node"), "digest")
    matched_df = node_lookup.join(texts, "inner", is_first)
    return matched_df.select("node", "text").dropDuplicates(["node"])


def _build_centre_comparisons(members: DataFrame) -> DataFrame:
    """Build one comparison group per centre node, against the other nodes in the buckets it centres.

    A bucket's centre is the node with the most collisions across all its buckets. In a group of
    edited copies, this is typically the original.
    """
    collision_count = F.sum("crowd").over(Window.partitionBy("node"))
    scored_df = members.select(
        "bucket", F.struct(collision_count, "node").alias("rating")
    )
    centre = F.max("rating")["node"].alias("contest")
    centres = Lookup(scored_df.groupBy("bucket").agg(centre), "bucket")
    comparisons = (
        centres.join(members, "inner").select("contest", "node", "size").distinct()
    )
    return comparisons.withColumn("is_left", F.col("node") == F.col("contest"))


def _merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Update each node's ``component``, merging the components connected by ``edges``."""
    component_lookup = Lookup(
        connected_components(edges).toDF("component", "merged"), "component"
    )
    component = F.coalesce("merged", "component")
    return (
        component_lookup.join(nodes).withColumn("component", component).drop("merged")
    )


def _cross_component_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = edges.join(
            nodes.select(F.col("node").alias(endpoint), "component"), endpoint
        )
        edges = edges.withColumn(endpoint, F.col("component")).drop("component")
    return edges.filter("source <> target")


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets; ``in_largest`` marks each one's largest cluster."""
    cluster_sizes = members.groupBy("bucket", "component").count()
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        largest, F.count("*").alias("classes")
    )
    mixed_members = Lookup(
        bucket_stats.filter("classes > 1").drop("classes"), "bucket"
    ).join(members, "inner")
    in_largest = F.col("component") == F.col("largest")
    return mixed_members.select(
        "bucket", "node", "size", "component", in_largest.alias("in_largest")
    )


def _build_cross_cluster_comparisons(
    members: DataFrame, overlap_ratios: DataFrame, threshold: float
) -> DataFrame:
    """Build two comparison groups per bucket, covering all pairs that could still merge clusters.

    For threshold ``t``, both texts in such a pair share at least a fraction ``t`` of their elements.
    The shorter one has *high overlap*: it shares at least ``2t / (1 + t)``. At least one of the two
    is outside the bucket's largest cluster.
    """
    has_high_overlap = F.col("share") >= 2 * threshold / (1 + threshold) - 1e-9
    in_largest = F.col("in_largest")
    assignment_rules = [
        (1, True, ~in_largest & has_high_overlap),
        (1, False, F.lit(True)),
        (2, True, ~in_largest & ~has_high_overlap),
        (2, False, in_largest & has_high_overlap),
    ]
    assignments = (
        F.struct(
            F.xxhash64("bucket", F.lit(group_number)).alias("contest"),
            F.lit(is_left).alias("is_left"),
            condition.alias("takes_part"),
        )
        for group_number, is_left, condition in assignment_rules
    )
    candidates = members.join(
        overlap_ratios.filter(F.col("share") >= threshold), "node"
    )
    return candidates.select("node", "size", F.inline(F.array(*assignments))).filter(
        "takes_part"
    )


def _assign_cluster_ids(nodes: DataFrame) -> Lookup:
    representative = F.min(
        F.struct(F.col("first_id").isNull(), "first_id", "digest")
    ).alias("first")
    clusters = nodes.groupBy("component").agg(
        representative, F.sum("copies").alias("class_size")
    )
    clustered_nodes = Lookup(clusters.filter("class_size > 1"), "component").join(
        nodes, "inner"
    )
    is_representative = (F.col("digest") == F.col("first.digest")).alias("leads")
    cluster_id = F.col("first.first_id").alias("class_id")
    return Lookup(
        clustered_nodes.select("digest", cluster_id, "class_size", is_representative),
        "digest",
    )
