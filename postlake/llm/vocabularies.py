"""Tokenizers over vocabulary files, loaded once in each worker process."""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

BYTE_RANKS, BYTE_RULES = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
# How the byte-level vocabulary's texts are split before pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_folder(folder: str | None = None) -> str:
    """``folder``, or the one that the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


class ByteTokens:
    """Byte-level tokens.  The rank file's reader is the faster one; it refuses
    very long runs of white space, which the reader of the rules then takes."""

    def __init__(self, folder: str):
        self.folder = folder
        with open(os.path.join(folder, BYTE_RANKS), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.bytes = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])]
        self.special = {x.content: i for i, x in self._rules(False).get_added_tokens_decoder().items() if x.special}
        self.fast = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)

    @cache
    def _rules(self, plain: bool) -> tokenizers.Tokenizer:
        rules = tokenizers.Tokenizer.from_file(os.path.join(self.folder, BYTE_RULES))
        rules.encode_special_tokens = plain
        return rules

    def ids(self, text: str, plain: bool = True) -> list[int]:
        """The ids of a text.  Strings of special tokens are ordinary text if ``plain``, else they give their own id."""
        try:
            return self.fast.encode(text, allowed_special=set() if plain else "all", disallowed_special=())
        except ValueError:
            return self._rules(plain).encode(text, add_special_tokens=False).ids

    def array(self, text: str, plain: bool = True) -> np.ndarray:
        """The same ids as an array of little-endian 32-bit numbers."""
        try:
            ids = self.fast.encode_to_numpy(text, allowed_special=set() if plain else "all", disallowed_special=())
        except ValueError:
            ids = self._rules(plain).encode(text, add_special_tokens=False).ids
        return np.asarray(ids, "<u4")


class PieceTokens:
    """Pieces that mark a space before a word, with single bytes for rare characters."""

    def __init__(self, folder: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i in range(self.model.get_piece_size()) for piece in [self.model.id_to_piece(i)]]

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@cache
def byte_tokens(folder: str) -> ByteTokens:
    return ByteTokens(folder)


@cache
def piece_tokens(folder: str) -> PieceTokens:
    return PieceTokens(folder)


def sizes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, tokens), np.int64, len(tokens))
