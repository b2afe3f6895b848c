"""Byte-level BPE encoding from a rank file."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

import tiktoken

#: How byte-level BPE parts a text into pre-tokens.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The string that the vocabulary has as one token of its own.
END_OF_TEXT = {"<|endoftext|>": 50256}


def default_ranks() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoder(ranks_path: str) -> tiktoken.Encoding:
    """The encoder of a rank file, kept for the life of the worker process.

    Its ``encode_ordinary`` takes strings of special tokens for ordinary text.
    """
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


def token_ids(ranks_path: str) -> Callable[[str], list[int]]:
    """Function from a text to its token ids, in which the end-of-text string is a single token."""
    encoding = encoder(ranks_path)
    (special,) = END_OF_TEXT
    return lambda text: encoding.encode(text, allowed_special="all") if special in text else encoding.encode_ordinary(text)
