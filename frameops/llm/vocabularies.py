"""Public tokenizer vocabularies, built once per Python process from their files' content.

Callers read a vocabulary file where the job starts and pass its content on to
the tasks, so executors need no copy of the file.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import tiktoken

#: How byte-level BPE cuts a text into the parts that it encodes one by one.
BYTE_BPE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of vocabulary file ``name`` in ``folder``, by default the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    return Path(path).read_bytes()


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_bpe(tokenizer_json: bytes) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE ``tokenizer.json`` whose merges are in the order of their ids."""
    spec = json.loads(tokenizer_json)
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    to_byte = _byte_of_character()
    ranks = {
        bytes(to_byte[c] for c in token): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("byte_bpe", pat_str=BYTE_BPE_SPLIT, mergeable_ranks=ranks, special_tokens=special)


#: White space as the split pattern knows it, in runs that its look-ahead must not go back over step by step.
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{100000,}")


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of ``text`` as the ``tokenizers`` library gives them: special tokens' strings are those tokens."""
    ids: list[int] = []
    done = 0
    for blank in LONG_BLANK.finditer(text):
        end = blank.end()
        if end < len(text) and not text.startswith(tuple(encoding.special_tokens_set), end):
            end -= 1  # the last one belongs to what follows
        ids += encoding.encode(text[done : blank.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[blank.start() : end])
        done = end
    return ids + encoding.encode(text[done:], allowed_special="all")
