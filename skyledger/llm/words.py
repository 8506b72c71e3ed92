"""Word tokenization of UTF-8 text on ASCII punctuation and whitespace."""

import string

_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def only_words(text: bytes) -> bytes:
    """Lowercase ASCII letters and replace each non-alphanumeric ASCII byte with a space.

    Calling `split` on the result gives the words, and byte offsets are the same as in `text`.
    """
    return text.translate(_NORMALISATION_TABLE)
