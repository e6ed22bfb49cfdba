import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Return the directory containing the tokenizer vocabulary files."""
    return os.environ["TOKENIZER_DIR"]
