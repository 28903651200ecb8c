import os

import pytest

from tests.conftest import scratch, spark, tables, tables_small  # re-exported fixtures

__all__ = ["scratch", "spark", "tables", "tables_small"]


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    """A tokenizer that lower-cases and takes punctuation off words."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
