"""Remove byte spans from texts, the final step shared by the substring deduplicators."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import lengths_to_offsets, pack_binary, run_start_mask
from footfall.llm.columns import columns_except, struct_array

SPAN_REMOVAL_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, remainder binary"


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Remove spans from the texts and return the ``SPAN_REMOVAL_SCHEMA`` columns.

    Spans must be sorted and disjoint, and each must lie within a single text.
    """
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = struct_array(start=starts - text_starts, end=ends - text_starts)
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": np.diff(cumulative_removed),
        "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        "remainder": pack_binary(data[keep_mask], offsets - cumulative_removed),
    }


def merge_spans(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple:
    """Merge adjacent or overlapping spans within each text. Starts and ends must both be sorted."""
    is_group_start = run_start_mask(np.searchsorted(offsets, starts, "right"))
    is_group_start[1:] |= starts[1:] > ends[:-1]
    return starts[is_group_start], ends[np.roll(is_group_start, -1)]


def align_to_char_boundaries(
    data: np.ndarray, positions: np.ndarray, step: int
) -> np.ndarray:
    """Move positions inside a UTF-8 character to its start (``step=-1``) or end (``step=1``)."""
    for _ in range(3):
        is_mid_char = (positions > 0) & (positions < len(data))
        is_mid_char[is_mid_char] = data[positions[is_mid_char]] & 0xC0 == 0x80
        positions = positions + step * is_mid_char
    return positions


def apply_span_removal(
    docs: DataFrame, remove_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace ``text`` with the remainder from ``remove_fn``, which must remove whole characters.

    ``n_chars``, if present, is recomputed for changed texts. Other columns are preserved. Documents
    whose entire text is removed are dropped.
    """
    result_df = remove_fn(
        docs.select(
            "doc_id", "text", F.struct(*columns_except(docs, ["text"])).alias("row")
        )
    )
    is_changed = F.col("n_removed") > 0
    new_text = F.col("remainder").cast("string")
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns["text"] = F.when(is_changed, new_text).otherwise(F.col("text"))
    if "n_chars" in columns:
        n_chars = F.length(new_text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_changed, n_chars).otherwise(columns["n_chars"])
    remaining_df = result_df.filter(
        ~is_changed | (F.col("n_removed") < F.col("n_bytes"))
    )
    return remaining_df.select(
        *(column.alias(name) for name, column in columns.items())
    )
