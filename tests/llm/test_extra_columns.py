"""Test that Arrow-based operators pass through extra columns of any type unchanged."""

from pyspark.sql import functions as F

from footfall.llm import packing
from footfall.llm.chunk_dedup import remove_repeated_chunks
from footfall.llm.sharding import assign_shards
from tests.llm.corpora import Doc, make_documents_df

EXTRA_COLUMNS = {
    "seen": "timestamp_seconds(doc_id * 86400)",
    "local": "TIMESTAMP_NTZ '2024-03-10 02:30:00'",
    "tags": "map('k', array(doc_id, NULL))",
    "meta": "named_struct('price', 1.50, 'day', DATE '2024-01-01', 'raw', X'00FF')",
    "nothing": "NULL",
}


def test_extra_columns_are_preserved(spark):
    extra_cols = {name: F.expr(sql) for name, sql in EXTRA_COLUMNS.items()}
    docs = make_documents_df(spark, [Doc(1, "a b"), Doc(None, None)]).withColumns(
        extra_cols
    )
    pieces = packing.tokenize_and_split(docs).withColumns(extra_cols)
    expected = docs.orderBy("doc_id").select(*EXTRA_COLUMNS).collect()
    for result in (
        remove_repeated_chunks(docs),
        packing.assign_sequences(pieces, groups=1),
        assign_shards(docs, 2),
    ):
        assert result.orderBy("doc_id").select(*EXTRA_COLUMNS).collect() == expected
