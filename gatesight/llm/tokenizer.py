"""Published tokenizers, read from their files and applied inside tasks."""

import base64
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers

Encoder = Callable[[str], list[int]]

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
DEFAULT_END_TOKEN = 50_256
MAX_FILE_BYTES = 64 * 2**20

# How byte-level BPE splits a text before merging; rank files do not carry their pattern. The usual
# one also looks ahead, to leave the last of several blanks to the next word. That would put the
# library on a slower matcher, whose stack overflows on long runs, so texts are cut there instead.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)
_WHITESPACE_RUN_END = re.compile(r"[^\S\x1c-\x1f][^\S\x1c-\x1f](?=[\S\x1c-\x1f])")


@dataclass(frozen=True)
class Tokenizer:
    """The content of a tokenizer file, which travels with the tasks.

    Strings of special tokens are encoded as ordinary text, and nothing is added, padded or cut.
    """

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | os.PathLike | None = None) -> "Tokenizer":
        """Read a .tiktoken, .json or .model file; by default, `DEFAULT_FILE` in $TOKENIZER_DIR."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        if file.suffix not in _LOADERS:
            raise ValueError(f"{file} is of none of the kinds {', '.join(_LOADERS)}")
        if file.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{file} is too large to send to every task")
        return cls(file.suffix, file.read_bytes())

    def encoder(self) -> Encoder:
        """Load the tokenizer as a function from a text to its token ids."""
        return _LOADERS[self.suffix](self.content)


def _load_ranks(content: bytes) -> Encoder:
    entries = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    loaded = tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> list[int]:
        ids, start = [], 0
        for blanks in _WHITESPACE_RUN_END.finditer(text):
            ids += loaded.encode_ordinary(text[start : blanks.end() - 1])
            start = blanks.end() - 1
        return ids + loaded.encode_ordinary(text[start:])

    return encode


def _load_json(content: bytes) -> Encoder:
    loaded = tokenizers.Tokenizer.from_buffer(content)
    loaded.encode_special_tokens = True
    loaded.no_truncation()
    loaded.no_padding()
    return lambda text: loaded.encode(text, add_special_tokens=False).ids


def _load_sentencepiece(content: bytes) -> Encoder:
    return sentencepiece.SentencePieceProcessor(model_proto=content).encode


_LOADERS = {
    ".tiktoken": _load_ranks,
    ".json": _load_json,
    ".model": _load_sentencepiece,
}
