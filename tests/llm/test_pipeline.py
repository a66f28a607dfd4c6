"""Test the corpus pipeline, per stage and end to end."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from footfall.llm.vocabularies import (
    BYTE_BPE_FILE,
    TOKEN_ID_DTYPE,
    resolve_vocabulary_path,
)
from tests.llm.corpora import Doc, make_documents_df, generate_text, replace_words

STAGES = dict(corpus_pipeline.STAGES)

# Row numbers that each stage drops when run on the full set of edge-case rows.
DROPPED_IDS_BY_STAGE = {
    # Rows with no letters, plus the mixed-script row, which matches none of the languages.
    "language_id": {9, 10, 11, 12, 14, 15},
    "quality_rules": {7, *range(9, 22)},
    "minhash_near_dedup": {1, 2, 3, 4, 10, 11, 12},
    "suffix_array_dedup": {2, 3},
}


@pytest.mark.parametrize("name", DROPPED_IDS_BY_STAGE)
def test_stage_handles_edge_case_rows_and_preserves_columns(spark, docs, rows, name):
    result = STAGES[name](spark, docs, "unused")
    assert result.dtypes == docs.dtypes
    output_rows = result.collect()
    # Ignore row 13: a single letter may be too short for language identification.
    assert set(range(len(rows))) - {row.number for row in output_rows} - {
        13
    } == DROPPED_IDS_BY_STAGE[name] - {13}
    assert {value for row in output_rows for value in row[6:]} == {"theirs"}


def test_pipeline_applies_every_stage(spark, tmp_path):
    shared_passage = generate_text(99, 60)
    unique_text = generate_text(50, 100)
    clean_docs = [
        Doc(n, generate_text(n, 120, lang), lang)
        for n, lang in enumerate(["en", "de", "el"] * 4)
    ]
    clean_docs.append(
        Doc(12, f"{generate_text(12, 3000)}\n{shared_passage}", None, None)
    )
    dirty_docs = [
        Doc(20, "1234 5678 " * 40),
        Doc(21, generate_text(21, 120).replace(" ", " ### ")),
        Doc(22, clean_docs[0].text),
        Doc(23, replace_words(clean_docs[1].text, [60]), "de"),
        Doc(24, f"{unique_text} {shared_passage}"),
        Doc(25, None),
    ]
    make_documents_df(spark, clean_docs + dirty_docs).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    tokens_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(None, BYTE_BPE_FILE))
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert texts == {
        **{doc.doc_id: doc.text for doc in clean_docs},
        24: f"{unique_text} ",
    }


def test_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
