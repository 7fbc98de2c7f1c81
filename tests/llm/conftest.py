import os

import pytest
import tokenizers

from panelcast.llm.queries import TOKENIZER_FILE
from panelcast.llm.tokenizer import load_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, add_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls, blanks, very long texts, duplicate rows and conflicting column names."""
    return add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_tokenizer(spark, TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids():
    """Reference encoder that returns token IDs directly from the tokenizers library."""
    reference = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids
