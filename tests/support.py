"""Test data builders and assertion helpers. All addresses, hosts and user agents are fictitious."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall import schema
from footfall.functions.times import MONTHS
from footfall.operators.lookup import BROADCAST_BYTES_CONF, ROWS_PER_KEY_CONF
from footfall.sources.tables import SCHEMAS

MONDAY_EPOCH = 1_704_067_200

# Disable broadcast joins and shuffle partition coalescing, and lower the hot-key threshold.
CLUSTER_LIKE_CONF = {
    BROADCAST_BYTES_CONF[0]: "-1",
    ROWS_PER_KEY_CONF[0]: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.files.openCostInBytes": "0",
}

DEFAULT_HIT = {
    "t": MONDAY_EPOCH,
    "method": "G",
    "verb": "GET",
    "path": "/",
    "protocol": "HTTP/1.1",
    "status": 200,
    "referrer": "-",
    "requisite": 0,
    "rogue": 0,
    "robot": "",
    "gip_country": "CH",
    "gip_city": "Bern",
    "ipnr": "192.0.2.1",
    "fqn": "a.dsl.isp.example.",
    "agent": "Demo/1.0",
    "size": 100,
}


@contextmanager
def settings(spark, values):
    """Set Spark session configs for the duration of a ``with`` block, then unset them."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def _to_arrow_table(rows, row_schema):
    records = [
        row if isinstance(row, dict) else dict(zip(row_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(row_schema))


def make_df(spark, rows, row_schema):
    """Create a DataFrame from tuples or dicts, using a ``StructType`` or DDL string as schema."""
    row_schema = (
        StructType.fromDDL(row_schema) if isinstance(row_schema, str) else row_schema
    )
    return spark.createDataFrame(_to_arrow_table(rows, row_schema), row_schema)


def hit_log(spark, overrides):
    """Create a hit log with IDs from 1, applying each dict of overrides to a default human hit."""
    hits = [
        {**DEFAULT_HIT, "id": hit_id, **change}
        for hit_id, change in enumerate(overrides, 1)
    ]
    return make_df(spark, hits, schema.HIT_LOG)


def parsed_hits(spark, overrides):
    """Like :func:`hit_log`, but create incoming hits with the ``PARSED_HITS`` schema."""
    hits = [
        {**DEFAULT_HIT, "hit_no": hit_no, **change}
        for hit_no, change in enumerate(overrides, 1)
    ]
    return make_df(spark, hits, schema.PARSED_HITS)


def _format_request_fields(hit):
    return '"{verb} {path} {protocol}" {status} {size} "{referrer}" "{agent}"'.format(
        **hit
    )


def archive_line(**change):
    """Return an archive log line for the default hit with the given field overrides."""
    hit = {**DEFAULT_HIT, **change}
    return f"{datetime.fromtimestamp(hit['t'], UTC):%F %T} {hit['ipnr']} {_format_request_fields(hit)}"


def raw_line(**change):
    """Return a raw server log line for the default hit with the given field overrides."""
    hit = {**DEFAULT_HIT, **change}
    ts = datetime.fromtimestamp(hit["t"], UTC)
    return f"{hit['ipnr']} - - [{ts.day}/{MONTHS[ts.month - 1]}/{ts:%Y:%T} +0100] {_format_request_fields(hit)}"


def write_logs(folder, logs):
    """Write text files from a dict of file names to lines. Return the folder path as a string."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, lines in logs.items():
        (Path(folder) / name).write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    return str(folder)


def write_tables(folder, **tables):
    """Write each table's rows to a Parquet file. Return the folder path as a string."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(rows, SCHEMAS[name]),
            f"{folder}/{name}.parquet",
            row_group_size=200,
        )
    return str(folder)


def collect_tuples(df, *columns):
    """Collect the given columns of a DataFrame (all by default) as a list of tuples."""
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def values(df, column):
    """Collect one column of a DataFrame as a list."""
    return [row[0] for row in collect_tuples(df, column)]


def evaluate(spark, column_fn, inputs, data_type="string"):
    """Apply a column function to the inputs and return a dict mapping each input to its result."""
    df = make_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(collect_tuples(df.repartition(1), "value", column_fn(df["value"])))


def query_duckdb(data_dir, sql):
    """Run a DuckDB query on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to ten significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return f"{value:.10g}"
        return tuple(value) if isinstance(value, list) else value

    def to_multiset(rows):
        return Counter(tuple(map(normalize, row)) for row in rows)

    unexpected = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (list(unexpected)[:3], list(missing)[:3]) == ([], [])
