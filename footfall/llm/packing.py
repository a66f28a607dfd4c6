"""Pack tokenised documents into fixed-length training sequences with minimal padding.

``tokenize_and_split`` tokenises, ``assign_sequences`` assigns each piece a sequence and offset, and
``build_sequences`` assembles the sequences. ``pack_documents`` combines the first two steps.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import total
from footfall.llm import arrays
from footfall.llm.byte_tokens import load_byte_tokenizer
from footfall.llm.columns import (
    batched_arrow_udf,
    bind_once,
    columns_except,
    arrow_return_type,
)
from footfall.llm.differencing import assign_bins
from footfall.llm.vocabularies import (
    BYTE_BPE_FILE,
    TOKEN_ID_DTYPE,
    resolve_vocabulary_path,
)
from footfall.session import get_shuffle_partitions

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1

# Approximate maximum size of a random bin-packing group. Larger groups barely reduce padding.
PIECES_PER_GROUP = 2048


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return each document's pieces with their token ids, sequence id and offset."""
    pieces = tokenize_and_split(docs, tokenizer, capacity)
    return assign_sequences(pieces, estimate_group_count(docs, capacity), capacity)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise with a byte-level BPE file, splitting only documents longer than ``capacity``.

    ``eos_id`` is appended to each document, so a null or empty text yields one single-token piece.
    Returns ``doc_id``, the piece's ``start`` and ``length`` in tokens, the document's total
    ``doc_tokens``, and the piece's token ``ids``. Other columns are dropped.
    """
    path = resolve_vocabulary_path(tokenizer, BYTE_BPE_FILE)

    def encode(texts: pa.Array) -> pa.Array:
        return arrays.pack_binary(*load_byte_tokenizer(path).encode(texts))

    ids = batched_arrow_udf(encode, "binary", bulky=True)(F.make_valid_utf8("text"))
    ids = F.concat(ids, F.lit(np.array(eos_id, TOKEN_ID_DTYPE).tobytes()))
    return docs.select(
        "doc_id", F.inline(bind_once(ids, lambda ids: _split_token_ids(ids, capacity)))
    )


def estimate_group_count(docs: DataFrame, capacity: int = SEQUENCE_TOKENS) -> int:
    """Estimate the number of packing groups, using the upper bound of one token per byte."""
    num_docs, total_bytes = docs.agg(
        F.count("*"), total(F.octet_length("text"))
    ).first()
    return max(1, ceil((num_docs + total_bytes / capacity) / PIECES_PER_GROUP))


def assign_sequences(
    pieces: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``. Pieces are laid out contiguously from 0.

    Pieces are hash-partitioned into groups, and each group is packed into nearly equal bins by
    :func:`footfall.llm.differencing.assign_bins`. Sequence ids are unique but not consecutive.
    Duplicate rows each get their own position. Other columns are preserved.
    """
    columns = columns_except(pieces, ["sequence_id", "offset"])
    group_id = F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(groups))
    keyed_df = pieces.select(
        group_id.alias("group"),
        "doc_id",
        "start",
        "length",
        F.struct(*columns).alias("piece"),
    )
    piece_type = arrow_return_type(keyed_df, "piece")

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "length")]
        )
        lengths = group["length"].to_numpy().astype(np.int64)
        if lengths.max() > capacity:
            raise ValueError(
                f"a piece of {lengths.max()} ids does not fit into {capacity}"
            )
        bin_ids = assign_bins(lengths, capacity)
        order = np.argsort(bin_ids, kind="stable")
        bin_ids = bin_ids[order]
        offsets = arrays.lengths_to_offsets(lengths[order])[:-1]
        assignments = {
            "piece": group["piece"].take(order).cast(piece_type),
            "sequence_id": group["group"][0].as_py() + groups * bin_ids,
            "offset": offsets - arrays.group_minimum(bin_ids, offsets),
        }
        return pa.table(assignments)

    schema = (
        keyed_df.select("piece").schema.add("sequence_id", "long").add("offset", "long")
    )
    partitioned_df = keyed_df.repartition(
        get_shuffle_partitions(pieces.sparkSession), "group"
    )
    packed_df = partitioned_df.groupBy("group").applyInArrow(pack_group, schema)
    return packed_df.select("piece.*", "sequence_id", "offset")


def build_sequences(
    packed_df: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity``.

    ``n_tokens`` is the length before padding. ``doc_ids`` and ``lengths`` list the pieces in order,
    as needed to build an attention mask.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.rpad(ids, F.lit(capacity * TOKEN_ID_DTYPE.itemsize), padding).alias("ids"),
    )


def _split_token_ids(ids: Column, capacity: int) -> Column:
    num_tokens = (F.octet_length(ids) / TOKEN_ID_DTYPE.itemsize).cast("long")

    def build_piece(start: Column) -> Column:
        piece_ids = F.substring(
            ids, start * TOKEN_ID_DTYPE.itemsize + 1, capacity * TOKEN_ID_DTYPE.itemsize
        )
        return F.struct(
            start.alias("start"),
            F.least(num_tokens - start, F.lit(capacity)).alias("length"),
            num_tokens.alias("doc_tokens"),
            piece_ids.alias("ids"),
        )

    return F.transform(
        F.sequence(F.lit(0), num_tokens - 1, F.lit(capacity)), build_piece
    )
