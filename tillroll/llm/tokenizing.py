"""Tokenizer files inside Spark tasks.

The tokenizer's JSON text is read once by the calling process and travels with the
task (a few MB at most), so executors need no folder of their own. Each Python
worker builds a tokenizer once and remembers what it has encoded.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from typing import Any

import regex
from tokenizers import Tokenizer

# Longer words are not remembered but encoded each time they are met.
MEMO_WORD_CHARS = 64

# How byte-level tokenizers split text if their file names no pattern.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Printable ASCII and accented Latin letters, which normalising leaves as they are.
_PLAIN = re.compile("[ -~\u00c0-\u017f]*")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: the byte's own where
    it is printable, else one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(others)}


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON text of tokenizer file ``name`` in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=4)
def special_tokens(source: str) -> tuple[str, ...]:
    """The strings that the tokenizer takes for one token wherever they stand."""
    return tuple(t["content"] for t in json.loads(source)["added_tokens"])


@lru_cache(maxsize=4)
def load_tokenizer(source: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Encodes single words exactly as the tokenizer does.

    Most of a tokenizer's time goes into normalising and splitting text in general. For
    a word of plain Latin letters and ASCII symbols this comes to lower case, if the file
    asks for it, and the file's own pattern; only then are the pieces merged. Other words,
    and those with a special token in them, take the tokenizer's whole path."""

    def __init__(self, source: str):
        spec = json.loads(source)
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        patterns = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
        self.split = regex.compile(patterns[0] if patterns else BYTE_LEVEL_PATTERN).findall
        self.lower = "Lowercase" in json.dumps(spec["normalizer"])
        self.special = special_tokens(source)
        self.tokenizer = load_tokenizer(source)
        self.merge = self.tokenizer.model.tokenize
        self.letters = byte_letters()

    def __call__(self, word: str) -> list[int]:
        if _PLAIN.fullmatch(word) and not any(s in word for s in self.special):
            pieces = self.split(word.lower() if self.lower else word)
            spelt = (p.encode().decode("latin-1").translate(self.letters) for p in pieces)
            return [t.id for p in spelt for t in self.merge(p)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids


class WordMemo(dict):
    """What ``encode`` gives for each word, worked out when it is first asked for.

    Words given by ``keep`` stay; the others are forgotten when all are more than
    ``size``."""

    def __init__(self, encode: Callable[[str], Any], size: int):
        super().__init__()
        self.encode, self.size, self.known = encode, size, {}

    def keep(self, known: dict[str, Any]) -> None:
        if self.known is not known:
            self.known = known
            self.update(known)

    def __missing__(self, word: str) -> Any:
        value = self.encode(word)
        if len(word) <= MEMO_WORD_CHARS:
            if len(self) >= self.size:
                self.clear()
                self.update(self.known)
            self[word] = value
        return value
