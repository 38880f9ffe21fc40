import pytest

from tallyweave.llm.queries import read_table
from tallyweave.session import session_settings
from tallyweave.sources.tables import create_local_df
from tests.llm.support import DOCUMENTS_SCHEMA, make_edge_case_rows


def write_corpus(spark, folder, rows):
    labels = [
        (doc_id, None if doc_id == 7 else int(len(text or "") > 100))
        for doc_id, text, *_ in rows
    ]
    create_local_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(folder / "documents.parquet")
    )
    create_local_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_corpus(
        spark, tmp_path_factory.mktemp("awkward"), make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def no_documents_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("no_documents"), [])


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    return read_table(spark, awkward_dir, "documents")


@pytest.fixture
def tiny_batches(spark):
    """Limit Arrow batches to three rows to exercise state that tasks carry across batches."""
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        yield
