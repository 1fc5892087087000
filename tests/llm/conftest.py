import pyarrow.parquet as pq
import pytest

from blocklens.llm.tokenizer import load_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="session")
def small(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small_texts(small):
    table = pq.read_table(f"{small}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
