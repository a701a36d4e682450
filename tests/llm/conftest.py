import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_path():
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
