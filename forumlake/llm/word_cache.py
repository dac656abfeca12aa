"""Texts encoded word by word, each distinct word once.

For tokenizers that never join what stands on both sides of a word's border.
Words repeat, so a Python worker keeps the ids of those it has seen. New words
are encoded many at a time, which lets encoders work on whole arrays.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import regex

# Words whose ids a worker keeps; beyond that it starts afresh.
REMEMBERED_WORDS = 250_000
# Characters of texts split into words at a time; longer texts go alone.
CHARACTERS = 1_000_000

# What the classes of a split pattern hold in Latin-1: letters, numbers and white space.
LATIN_CLASSES = {r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-ÿ", r"\p{N}": "0-9²³¹¼-¾", r"\s": r"\t-\r \x85\xa0"}
LATIN_TEXT = re.compile(r"[\x00-\xff]*")


def latin_pattern(pattern: str) -> re.Pattern:
    """A split pattern for Latin-1 texts, which takes half the time; its classes must stand in brackets."""
    for name, letters in LATIN_CLASSES.items():
        pattern = pattern.replace(name, letters)
    return re.compile(pattern)


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """A function that lists a pattern's matches in a text."""
    in_latin, in_any = latin_pattern(pattern).findall, regex.compile(pattern).findall
    return lambda text: in_latin(text) if LATIN_TEXT.fullmatch(text) else in_any(text)


class WordCache:
    """Ids of words, as 32-bit integers in a row."""

    def __init__(self, split: Callable[[str], list[str]], encode_words: Callable[[list[str]], list[bytes]]):
        self.split, self.encode_words = split, encode_words
        self.known: dict[str, bytes] = {}

    def encode_split(self, split: list[list[str]]) -> list[bytes]:
        """Ids of texts that are split into words, as 32-bit integers in a row."""
        words = set().union(*split)
        new = list(words - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, new = {}, list(words)
        if new:
            self.known.update(zip(new, self.encode_words(new)))
        known = self.known
        return [b"".join([known[w] for w in words]) for words in split]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as 32-bit integers in a row."""
        out, part, size = [], [], 0
        for text in texts:
            if part and size + len(text) > CHARACTERS:
                out += self.encode_split([self.split(t) for t in part])
                part, size = [], 0
            part.append(text)
            size += len(text)
        return out + self.encode_split([self.split(t) for t in part])
