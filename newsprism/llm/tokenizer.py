"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import base64

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Encodes a text as the bytes of its ids, little-endian unsigned 32-bit numbers.

    ``rank_file`` has a token in base64 and its rank, which is its id, in each line.  Strings
    that stand for special tokens are ordinary text.
    """

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), "<u4").tobytes()
