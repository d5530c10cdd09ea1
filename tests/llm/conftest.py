import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_files() -> None:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder that holds the tokenizer files.")
