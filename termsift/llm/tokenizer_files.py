"""Read byte-level BPE vocabularies in the JSON form of the tokenizers library."""

from __future__ import annotations

import json
import os
from functools import lru_cache

from tokenizers import Regex, pre_tokenizers


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_of_symbol() -> dict[str, int]:
    """The byte that each printable stand-in of a byte-level vocabulary means.

    Visible Latin-1 characters stand for their own code; the other bytes, in
    ascending order, are written as the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = sorted(set(range(256)) - visible)
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def read_tokenizer(path: str) -> dict:
    with open(path, encoding="utf-8") as f:
        return json.load(f)


@lru_cache(maxsize=1)
def character_ranges() -> dict[str, list[tuple[int, int]]]:
    """The code points that the tokenizers library takes for letters, numbers and white space.

    Unicode versions differ in what they class as a letter, so the library itself
    is asked. Only the first four planes are, since no other holds such characters.
    """
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    classes = {"L": r"\p{L}+", "N": r"\p{N}+", "S": r"\s+"}
    return {
        name: [(ord(run[0]), ord(run[-1])) for run, _ in pre_tokenizers.Split(Regex(p), "removed", invert=True).pre_tokenize_str(text)]
        for name, p in classes.items()
    }


def with_ranges(pattern: str, code_point: str) -> str:
    """A pattern whose ``<L>``, ``<N>`` and ``<S>`` stand for ranges, written for one regex engine."""
    for name, ranges in character_ranges().items():
        pattern = pattern.replace(f"<{name}>", "".join(f"{code_point % a}-{code_point % b}" for a, b in ranges))
    return pattern
