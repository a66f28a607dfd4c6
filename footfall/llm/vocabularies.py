"""Locations of the public tokenizer files and the storage format of token ids.

The files are never trained or modified here. Their paths must be readable on every executor.
"""

import os

import numpy as np

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"
MULTILINGUAL_BPE_FILE = "byte_bpe_multi_50k.tiktoken"

# Token ids are packed into a binary column as little-endian unsigned 32-bit integers. Spark can
# shuffle and slice that as a single value, and a trainer reads it with ``numpy.frombuffer``.
TOKEN_ID_DTYPE = np.dtype("<u4")


def resolve_vocabulary_path(path: str | None, default_name: str) -> str:
    """Return ``path`` if given, otherwise the path of ``default_name`` in ``TOKENIZER_DIR``."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the path of a file like {default_name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)


def bytes_to_unicode() -> list[str]:
    """Return the character that represents each byte in byte-level vocabularies.

    Visible characters map to themselves, and the rest to consecutive code points from 256.
    """
    fallback_codes = iter(range(256, 512))
    visible = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return [
        chr(byte if is_visible else next(fallback_codes))
        for byte, is_visible in enumerate(visible)
    ]
