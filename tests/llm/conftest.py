import os

import pytest

from skyledger.llm.vocabularies import LANGUAGE_PIECES, read_pieces, tokenizer_file


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Return the directory of public tokenizer files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the tokenizer files.")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def pieces(tokenizer_dir) -> list[bytes]:
    return read_pieces(tokenizer_file(LANGUAGE_PIECES, tokenizer_dir))
