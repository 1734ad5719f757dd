"""Tokenizer file resolution and the storage format for token ids."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

# A text's token ids are packed into one binary value of little-endian uint32s, as loaders expect.
TOKEN_ID_DTYPE = np.dtype("<u4")


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` env var.

    Only the driver reads the file; executors get the vocabulary by broadcast.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def find_splittable_punctuation(tokenizer: Tokenizer) -> str:
    """Return the punctuation marks that the tokenizer never merges with the preceding word.

    Splitting them off first leaves token ids unchanged and reduces the distinct words to encode.
    """
    added_token_text = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    pre_tokenizer = tokenizer.pre_tokenizer
    if pre_tokenizer is None:
        raise ValueError("the tokenizer must split its text into words")
    candidates = (char for char in ".,;:!?" if char not in added_token_text)
    return "".join(
        char
        for char in candidates
        if len(pre_tokenizer.pre_tokenize_str(f"a{char}")) == 2
    )
