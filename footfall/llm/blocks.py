"""Join documents to corpus-wide statistics without exploding to one row per word or chunk.

Documents are hash-partitioned into blocks of a few megabytes. Each block emits lookup requests for
its *distinct* keys, the requests are bucketed by key, and the responses are cogrouped with the
originating block:

    blocks --ask--> buckets of requests --answer--> blocks with responses

This limits skew: a key that occurs in every document reaches its bucket only once per block. There
are as many buckets as blocks, which bounds the size of both for any corpus. All requests from one
block to one bucket are shuffled as a single row of packed arrays, and the responses return in the
same order, without keys. These rows shrink as the corpus grows, down to one key each; larger
blocks delay that.

No state is kept between steps. A block recomputes its requests when the responses arrive, and all
steps read the same shuffle of the documents, so Spark can retry any lost task.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.aggregates import total
from footfall.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    run_start_mask,
    unpack_binary,
)
from footfall.llm.columns import columns_except, arrow_return_type, text_or_empty
from footfall.llm.memory import release_memory
from footfall.session import get_shuffle_partitions

BLOCK_BYTES = 8 * 2**20

# A task processes its blocks sequentially, so this bounds its runtime rather than its memory.
_BLOCKS_PER_TASK = 32
_BYTES_PER_ROW = 64
_MAX_ID = 2**63 - 1

Arrays = Mapping[str, np.ndarray]


class DocumentBlocks:
    """Documents partitioned into blocks of about ``block_bytes`` for computing result columns.

    ``result_ddl`` is the schema of those columns. Callbacks receive a block as an unordered Arrow
    table with the columns ``text`` (never null), ``doc_id`` (nulls replaced by the maximum long)
    and any passed by keyword. The block is followed by one array per ``Answers`` argument.
    """

    def __init__(
        self,
        docs: DataFrame,
        result_ddl: str,
        block_bytes: int = BLOCK_BYTES,
        **columns,
    ):
        total_bytes = docs.agg(
            total(F.octet_length(text_or_empty()) + _BYTES_PER_ROW)
        ).first()[0]
        min_blocks = ceil(total_bytes / block_bytes)
        self._tasks = max(
            get_shuffle_partitions(docs.sparkSession),
            ceil(min_blocks / _BLOCKS_PER_TASK),
        )
        self._count = self._tasks * max(1, ceil(min_blocks / self._tasks))
        self._results = StructType.fromDDL(result_ddl)
        self._passed_on = columns_except(docs, self._results.names)

        self._rows = docs.select(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(self._count))
            .cast("int")
            .alias("block"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("doc_id"),
            text_or_empty().alias("text"),
            F.col("text").isNotNull().alias("has_text"),
            F.struct(*columns_except(docs, ["text", *self._results.names])).alias(
                "others"
            ),
            *(column.alias(name) for name, column in columns.items()),
        ).repartitionById(self._tasks, "block")

    def ask(
        self,
        request_func: Callable[..., tuple[np.ndarray, Arrays]],
        dtypes: Mapping[str, np.dtype],
        *responses: "Answers",
    ) -> "Questions":
        """Build each block's lookup requests and shuffle them into buckets.

        ``request_func`` returns sorted, uniformly distributed uint64 hashes, which determine the
        buckets, and an array of the same length for each entry in ``dtypes``.
        """
        num_buckets = self._count

        def pack_requests(block: pa.Table, *response_arrays: np.ndarray) -> pa.Table:
            hashes, arrays = request_func(block, *response_arrays)
            buckets = ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(np.int32)
            starts = np.flatnonzero(run_start_mask(buckets))
            offsets = np.append(starts, len(buckets))
            packed = {
                name: _encode_lists(arrays[name], offsets, dtypes[name])
                for name in dtypes
            }
            sender = pa.repeat(block["block"][0], len(starts))
            return pa.table(
                {
                    "bucket": buckets[starts],
                    "sender": sender,
                    "entries": np.diff(offsets),
                    **packed,
                }
            )

        schema = "bucket int, sender int, entries long" + "".join(
            f", {n} binary" for n in dtypes
        )
        requests = self._apply(pack_requests, schema, responses).repartitionById(
            self._tasks, "bucket"
        )
        return Questions(requests.groupBy("bucket"), dtypes)

    def finish(
        self, func: Callable[..., Mapping], *responses: "Answers", **columns
    ) -> DataFrame:
        """Return the documents with the result columns that ``func`` computes for each block.

        Keyword arguments add columns to the blocks for this step only.
        """
        names = self._results.names
        others_type = arrow_return_type(self._rows, "others")

        def append_results(block: pa.Table, *response_arrays: np.ndarray) -> pa.Table:
            results = func(block, *response_arrays)
            release_memory()
            passthrough = [
                block["others"].cast(others_type),
                block["text"],
                block["has_text"],
            ]
            columns = [*passthrough, *(results[name] for name in names)]
            return pa.table(columns, ["others", "text", "has_text", *names])

        base_schema = self._rows.select("others", "text", "has_text").schema
        rows = self._apply(
            append_results,
            StructType([*base_schema, *self._results]),
            responses,
            columns,
        )
        text = F.when(F.col("has_text"), F.col("text")).alias("text")
        return rows.select("others.*", text, *names).select(*self._passed_on, *names)

    def _apply(self, func, schema, responses, columns=None) -> DataFrame:
        blocks = self._rows.withColumns(columns or {}).groupBy("block")
        if not responses:
            return blocks.applyInArrow(lambda block: func(block), schema)
        dtypes = [response.dtype for response in responses]

        def apply_with_responses(block: pa.Table, response_table: pa.Table) -> pa.Table:
            response_table = response_table.sort_by("bucket")
            steps = response_table["step"].to_numpy()
            encoded = (
                response_table["answers"].filter(steps == step)
                for step in range(len(dtypes))
            )
            return func(block, *map(_decode_lists, encoded, dtypes))

        step_dfs = (
            response.rows.withColumn("step", F.lit(step))
            for step, response in enumerate(responses)
        )
        response_df = reduce(DataFrame.unionByName, step_dfs).repartitionById(
            self._tasks, "sender"
        )
        return blocks.cogroup(response_df.groupBy("sender")).applyInArrow(
            apply_with_responses, schema
        )


class Questions:
    """Lookup requests from all blocks. Callbacks receive a bucket's arrays as keyword arguments."""

    def __init__(self, buckets: GroupedData, dtypes: Mapping[str, np.dtype]):
        self._buckets = buckets
        self._dtypes = dtypes

    def answer(self, func: Callable[..., np.ndarray], dtype: np.dtype) -> "Answers":
        """Apply ``func`` to each bucket to compute one response value per request."""
        dtypes = self._dtypes

        def build_responses(bucket: pa.Table) -> pa.Table:
            values = func(
                **{name: _decode_lists(bucket[name], dtypes[name]) for name in dtypes}
            )
            encoded = _encode_lists(
                values, lengths_to_offsets(bucket["entries"].to_numpy()), dtype
            )
            release_memory()
            return bucket.select(["bucket", "sender"]).append_column("answers", encoded)

        rows = self._buckets.applyInArrow(
            build_responses, "bucket int, sender int, answers binary"
        )
        return Answers(rows, dtype)

    def summarise(self, func: Callable[..., Mapping], schema: str) -> DataFrame:
        """Aggregate each bucket into one row using ``func``."""
        dtypes = self._dtypes

        def aggregate_bucket(bucket: pa.Table) -> pa.Table:
            arrays = {
                name: _decode_lists(bucket[name], dtypes[name]) for name in dtypes
            }
            return pa.Table.from_pylist([func(**arrays)])

        return self._buckets.applyInArrow(aggregate_bucket, schema)


class Answers:
    """Encoded lookup responses, with one row per bucket and requesting block."""

    def __init__(self, rows: DataFrame, dtype: np.dtype):
        self.rows = rows
        self.dtype = dtype


def _encode_lists(values: np.ndarray, offsets: np.ndarray, dtype: np.dtype) -> pa.Array:
    """Serialise lists to bytes, using LEB128 varints for int64 (mostly small counts or IDs)."""
    values = values.astype(dtype, copy=False)
    if values.dtype != np.int64:
        return pack_binary(values, offsets)
    remaining = values.view(np.uint64)
    sizes = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << bits
    starts = lengths_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(remaining):
        has_more = remaining > 0x7F
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return pack_binary(data, starts[offsets])


def _decode_lists(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    if np.dtype(dtype) != np.int64:
        return unpack_binary(column, dtype)[0]
    data = unpack_binary(column)[0]
    ends = np.flatnonzero(data <= 0x7F)
    values = data[ends].astype(np.uint64)
    sizes = np.diff(ends, prepend=-1)
    for bytes_read in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > bytes_read)
        values[pending] = values[pending] << 7 | data[ends[pending] - bytes_read] & 0x7F
    return values.view(np.int64)
