"""Helpers for locating and reading the vocabulary files of public tokenizers."""

import base64
import os
from pathlib import Path

# The tokenizer that encodes the corpus, and the multilingual vocabulary for language detection.
TOKENIZER = "word_bpe_49k.json"
LANGUAGE_PIECES = "byte_bpe_multi_50k.tiktoken"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of the file `name` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(directory) / name)


def read_pieces(path: str) -> list[bytes]:
    """Read the token bytes from a rank file, where each line holds a base64 token and its rank."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    ]
