from __future__ import annotations

import pytest

from lensmill.llm.corpus import read_corpus, vocabulary_path
from lensmill.llm.queries import TOKENIZER


@pytest.fixture(scope="session")
def documents(spark, generated_dir):
    return read_corpus(spark, generated_dir, "documents")


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return vocabulary_path(TOKENIZER)
