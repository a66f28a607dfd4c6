"""Document fixtures for the corpus operator tests."""

import pytest

from footfall.llm.corpus import ship_library
from tests.llm.corpora import make_documents_df, make_edge_case_docs


@pytest.fixture(scope="session")
def spark(spark):
    ship_library(spark)
    return spark


@pytest.fixture(scope="session")
def rows():
    return make_edge_case_docs()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """Edge-case documents with a ``number`` index and columns that clash with output and internal names."""
    return make_documents_df(spark, rows, clashing=True).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])
