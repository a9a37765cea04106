import duckdb
import pytest

from tests.llm.support import documents


@pytest.fixture(scope="session")
def corpus_dir(medium_snapshot):
    return medium_snapshot


@pytest.fixture
def corpus(corpus_dir):
    """Return a DuckDB connection with the sample corpus tables registered as views."""
    connection = duckdb.connect()
    for table in ("documents", "labels", "benchmark", "pages"):
        connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
    return connection


@pytest.fixture
def corpus_texts(corpus):
    return dict(corpus.sql("SELECT doc_id, text FROM documents").fetchall())


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])
