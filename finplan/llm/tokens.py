"""Token ids of texts by a public byte-level vocabulary."""

from __future__ import annotations

import base64
import json
import os
from functools import cache

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How this vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(path: str | None = None, name: str = VOCABULARY) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names.

    Called on the driver, so that tasks get a full path whatever their environment;
    the file must lie there on every machine.
    """
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file, loaded once for each Python worker.

    Names of special tokens that occur in a text are ordinary text.
    """
    return _encoding(path, {})


def _encoding(path: str, added: dict[str, int]) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


@cache
def encoding_with_added_tokens(path: str) -> tiktoken.Encoding:
    """Like ``encoding``, with the added tokens that the vocabulary's JSON file, which lies beside the rank file, names."""
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return _encoding(path, added)


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of ``text`` as unsigned 32-bit integers; an added token's name in the text is that token."""
    return encoding_with_added_tokens(path).encode_to_numpy(text, allowed_special="all")
