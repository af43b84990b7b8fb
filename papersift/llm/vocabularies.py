"""Public tokeniser files, read once where the job starts and carried to the tasks as plain bytes."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

# Contractions, letters, digits, other marks, then white space: how byte-level BPE cuts a text.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str) -> str:
    """The path of ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=4)
def _byte_encoding(data: bytes, end_of_text: str):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
    return tiktoken.Encoding("pieces", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={end_of_text: len(ranks)})


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary from a rank file (base64 token and rank per line)."""

    data: bytes
    end_of_text: str = "<|endoftext|>"

    @classmethod
    def load(cls, path: str) -> ByteVocabulary:
        return cls(read_bytes(path))

    def encoding(self):
        return _byte_encoding(self.data, self.end_of_text)

    def encoder(self) -> Callable[[bytes], list[int]]:
        """UTF-8 bytes to ids; the end-of-text mark, where a text spells it, is one id."""
        encode, marks = self.encoding().encode, {self.end_of_text}
        return lambda text: encode(text.decode("utf-8", "replace"), allowed_special=marks, disallowed_special=())
