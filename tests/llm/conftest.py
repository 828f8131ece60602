import pytest

from ridecast.llm.jobs import TOKENIZER_FILE
from ridecast.llm.tokenizing import load_tokenizer, read_tokenizer
from ridecast.session import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(materialize(documents(spark, EDGE_CASE_ROWS)))


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_conflicting_columns(documents(spark, []))


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return read_tokenizer(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    reference_tokenizer = load_tokenizer(tokenizer)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
