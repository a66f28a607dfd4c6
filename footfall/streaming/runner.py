"""Write streaming micro-batches to a set of tables with exactly-once semantics."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.sources.commits import Transaction, get_latest_snapshot
from footfall.sources.files import StoragePath
from footfall.sources.text_logs import LINE_END, with_source_metadata

BatchWriter = Callable[[DataFrame, Transaction], None]
TransactionStep = Callable[[Transaction], None]

# Compact a date partition once this many batches have written to it, to keep commits small.
MAX_PIECES = 48


@dataclass(frozen=True)
class Sink:
    """The table directory, checkpoint location and trigger interval of a stream.

    Attributes:
        every: Trigger interval, such as ``"5 minutes"``. If unset, the stream processes all
            available data and stops, resuming from its checkpoint on the next start.
    """

    table_dir: str
    checkpoint_dir: str
    every: str | None = None

    def start(self, stream: DataFrame, write_batch: BatchWriter) -> StreamingQuery:
        """Start the stream, committing the output of ``write_batch`` for each batch."""
        return self.start_in_steps(
            stream, lambda batch_df: {"": partial(write_batch, batch_df)}
        )

    def start_in_steps(
        self,
        stream: DataFrame,
        build_steps: Callable[[DataFrame], Mapping[str, TransactionStep]],
    ) -> StreamingQuery:
        """Start a stream that commits each batch in multiple steps, ordered by step name."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            metadata_path = StoragePath(spark, self.checkpoint_dir) / "metadata"
            stream_id = json.loads(metadata_path.read_text())["id"]
            for name, step in sorted(build_steps(batch_df).items()):
                commit_idempotently(
                    spark, self.table_dir, stream_id, [batch_id, name], step
                )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.start(checkpointLocation=self.checkpoint_dir)


def commit_idempotently(
    spark: SparkSession,
    table_dir: str,
    stream_id: str,
    step_key: list[int | str],
    step: TransactionStep,
) -> None:
    """Commit a step together with its batch ID and name, skipping it if already committed.

    Spark replays the last batch if the stream stopped between this commit and its own checkpoint.
    """
    txn = Transaction(get_latest_snapshot(spark, table_dir))
    progress = txn.notes.get("steps", {})
    if step_key > progress.get(stream_id, []):
        step(txn)
        txn.notes["steps"] = {**progress, stream_id: step_key}
        txn.commit()


def read_line_stream(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Return a streaming DataFrame of the lines of logs that arrive in a directory.

    Files must appear atomically and under a new name; lines appended later are not picked up.
    """
    text = spark.readStream.text(inbox_dir, lineSep=LINE_END, recursiveFileLookup=True)
    return with_source_metadata(text, StoragePath(spark, inbox_dir))
