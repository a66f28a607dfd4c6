"""Load archives into the store as they arrive."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.jobs.load import Lookups, write_load
from footfall.sources.commits import Transaction
from footfall.sources.store import HITS, AUDIT_TABLES
from footfall.sources.text_logs import LogFolder
from footfall.streaming.runner import MAX_PIECES, Sink, TransactionStep

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def stream_logs(
    inbox: LogFolder, lookups: Callable[[], Lookups], sink: Sink
) -> StreamingQuery:
    """Run one load for each log that arrives in a directory, oldest first. The sink is the store.

    The stream carries only the names of new files. When a log's first part file appears, the whole
    log is loaded against the snapshot committed by the previous load, so the result does not depend
    on micro-batch boundaries. Unparseable lines are quarantined.

    A log must appear atomically, e.g. by a rename. Archives from :mod:`footfall.jobs.archive` do,
    and are picked up again when replaced. A plain file is picked up only once per name.

    Args:
        lookups: Callable that returns the lookups and rules for each load, such as
            :class:`~footfall.jobs.load.LookupCache`.
    """

    def load_log(name: str, txn: Transaction) -> None:
        write_load(inbox.read([name]), txn, lookups(), strict=False)
        txn.merge_pieces(HITS, MAX_PIECES, "t")
        for table in AUDIT_TABLES:
            txn.merge_pieces(table, MAX_PIECES)

    def build_steps(files_df: DataFrame) -> dict[str, TransactionStep]:
        log_names = {
            f"{mtime:020d} {path}": inbox.log_begun_by(path)
            for mtime, path in files_df.collect()
        }
        return {
            step_name: partial(load_log, name)
            for step_name, name in log_names.items()
            if name
        }

    reader = inbox.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.load(
        inbox.path, recursiveFileLookup=True, ignoreMissingFiles=True
    )
    return sink.start_in_steps(
        files_df.selectExpr("unix_micros(modificationTime)", "path"), build_steps
    )
