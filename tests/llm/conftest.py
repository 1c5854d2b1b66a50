import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    """Folder of the public tokenizers' files (from TOKENIZER_DIR)."""
    return os.environ["TOKENIZER_DIR"]
