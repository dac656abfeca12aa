"""Byte-level BPE: texts to token ids and back, from a public tokenizer file.

A text is split into words by the tokenizer's pattern, and each word's pairs
of neighbouring symbols are merged, lowest rank first and leftmost among
equals. The ranks of a word's pairs sit in a segment tree: its root is the
next merge, and a merge updates three leaves, so a word of n bytes takes
O(n log n) steps however long it is. Short words that a Python worker hasn't
seen yet are merged side by side: one array holds the trees of many words, and
each step merges the next pair of all of them.

Null texts count as empty and give an empty list of ids; null ids decode to
an empty text.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from .kept import keep
from .word_cache import WordCache, splitter

# How a text is cut into words before merging, as the vocabulary was made.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
find_words = splitter(WORDS)

# Bytes of the longest words that are merged side by side.
SHORT = 32
# Words merged side by side at a time; each takes up to 3 KB meanwhile.
TOGETHER = 8192
NO_PAIR = 1 << 62
POSITION_BITS = 32


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file.

    Visible Latin-1 characters stand for themselves; the others take the
    code points from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class PairTree:
    """The merge ranks of a word's neighbouring symbols, smallest at the root.

    A leaf holds rank and position in one integer, so the smallest value is
    the leftmost pair of the lowest rank.
    """

    def __init__(self, ranks: list[int]):
        self.width = 1 << max(0, (len(ranks) - 1).bit_length())
        leaves = [r if r == NO_PAIR else (r << POSITION_BITS) | i for i, r in enumerate(ranks)]
        self.nodes = [NO_PAIR] * self.width + leaves + [NO_PAIR] * (self.width - len(ranks))
        for i in range(self.width - 1, 0, -1):
            self.nodes[i] = min(self.nodes[2 * i], self.nodes[2 * i + 1])

    def put(self, position: int, rank: int) -> None:
        """Change one pair's rank and the minima above it."""
        nodes, i = self.nodes, position + self.width
        nodes[i] = rank if rank == NO_PAIR else (rank << POSITION_BITS) | position
        while i > 1:
            i >>= 1
            low = min(nodes[2 * i], nodes[2 * i + 1])
            if nodes[i] == low:
                break
            nodes[i] = low

    def best(self) -> int | None:
        """Position of the next pair to merge, or None if no pair can be."""
        root = self.nodes[1]
        return None if root == NO_PAIR else root & ((1 << POSITION_BITS) - 1)


class ByteBpe:
    """The vocabulary, merges and special tokens of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.first_ids = [vocab[c] for c in letters]
        self.merges = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        self.pieces = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces |= {i: token.encode() for token, i in self.special.items()}
        self.special_pattern = None
        if self.special:
            longest_first = sorted(self.special, key=len, reverse=True)
            self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")
        self.cache = WordCache(self.split, self.encode_words)
        # The same merges in arrays, ordered by the two symbols; the merged symbol goes by rank.
        pairs = np.array([(left << POSITION_BITS) | right for left, right in self.merges], dtype=np.int64)
        rank_and_id = np.array(list(self.merges.values()), dtype=np.int64).reshape(-1, 2)
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = np.append(pairs[order], NO_PAIR), np.append(rank_and_id[order, 0], NO_PAIR)
        self.merged = np.zeros(len(pairs) + 1, dtype=np.int64)
        self.merged[rank_and_id[:, 0]] = rank_and_id[:, 1]

    def split(self, text: str) -> list[str]:
        """Words of a text; a special token's string is one word."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return find_words(text)
        out = []
        for i, part in enumerate(self.special_pattern.split(text)):
            out += [part] if i % 2 else find_words(part)
        return out

    def leaves(self, left: np.ndarray, right: np.ndarray, position: np.ndarray | int) -> np.ndarray:
        """Leaf values of many pairs, as ``PairTree`` holds them; symbols below 0 form no pair."""
        keys = np.where((left < 0) | (right < 0), NO_PAIR - 1, (left << POSITION_BITS) | right)
        at = np.searchsorted(self.pairs, keys)
        ranks = np.where(self.pairs[at] == keys, self.pair_ranks[at], NO_PAIR)
        return np.where(ranks == NO_PAIR, NO_PAIR, (ranks << POSITION_BITS) | position)

    def merge_words(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of 2 to ``width`` bytes, as 32-bit integers in a row; ``width`` is a power of two."""
        n = len(words)
        letters = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), dtype=np.uint8).reshape(n, width).T
        sizes = np.array([len(w) for w in words])
        places = np.arange(width)[:, None]
        # A row below the last symbol stands for the word's end.
        ids = np.full((width + 1, n), -1, dtype=np.int64)
        ids[:width] = np.where(places < sizes, np.array(self.first_ids)[letters], -1)
        after = np.repeat(np.minimum(places + 1, width), n, axis=1)
        before = np.repeat(np.arange(-1, width)[:, None], n, axis=1)
        nodes = np.full((2 * width, n), NO_PAIR, dtype=np.int64)
        nodes[width:] = self.leaves(ids[:-1], ids[1:], places)
        for i in range(width - 1, 0, -1):
            nodes[i] = np.minimum(nodes[2 * i], nodes[2 * i + 1])

        def put(position: np.ndarray, of: np.ndarray, leaf: np.ndarray | int) -> None:
            at = position + width
            nodes[at, of] = leaf
            for _ in range(width.bit_length() - 1):
                at = at >> 1
                nodes[at, of] = np.minimum(nodes[2 * at, of], nodes[2 * at + 1, of])

        going = np.flatnonzero(nodes[1] != NO_PAIR)
        while len(going):
            best = nodes[1, going]
            i = best & ((1 << POSITION_BITS) - 1)
            j = after[i, going]
            ids[i, going] = self.merged[best >> POSITION_BITS]
            ids[j, going] = -1
            k = after[j, going]
            after[i, going], before[k, going] = k, i
            put(j, going, NO_PAIR)
            put(i, going, self.leaves(ids[i, going], ids[k, going], i))
            inner = np.flatnonzero(before[i, going] >= 0)
            h, of = before[i[inner], going[inner]], going[inner]
            put(h, of, self.leaves(ids[h, of], ids[i[inner], of], h))
            going = going[nodes[1, going] != NO_PAIR]
        kept = ids[:width].T
        alive = kept >= 0
        packed = kept[alive].astype(np.int32).tobytes()
        ends = (4 * alive.sum(axis=1).cumsum()).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as 32-bit integers in a row."""
        out: list[bytes] = []
        by_width: dict[int, list[int]] = {}
        raw = [w.encode("utf-8", "replace") for w in words]
        for i, (word, data) in enumerate(zip(words, raw)):
            if word in self.special:
                out.append(np.int32(self.special[word]).tobytes())
            elif 1 < len(data) <= SHORT:
                out.append(b"")
                by_width.setdefault(1 << (len(data) - 1).bit_length(), []).append(i)
            else:
                out.append(np.array(self.merge_word(data), dtype=np.int32).tobytes())
        for width, chosen in by_width.items():
            for start in range(0, len(chosen), TOGETHER):
                part = chosen[start:start + TOGETHER]
                for i, ids in zip(part, self.merge_words([raw[i] for i in part], width)):
                    out[i] = ids
        return out

    def merge_word(self, word: bytes) -> list[int]:
        """The token ids of one word."""
        ids = [self.first_ids[b] for b in word]
        n = len(ids)
        if n < 2:
            return ids
        none = (NO_PAIR, -1)
        pair = self.merges.get
        tree = PairTree([pair((ids[i], ids[i + 1]), none)[0] for i in range(n - 1)])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        alive = [True] * n
        while (i := tree.best()) is not None:
            j = after[i]
            ids[i] = pair((ids[i], ids[j]))[1]
            alive[j] = False
            k = after[i] = after[j]
            if j < n - 1:
                tree.put(j, NO_PAIR)
            if k < n:
                before[k] = i
                tree.put(i, pair((ids[i], ids[k]), none)[0])
            else:
                tree.put(i, NO_PAIR)
            if (h := before[i]) >= 0:
                tree.put(h, pair((ids[h], ids[i]), none)[0])
        return [x for x, live in zip(ids, alive) if live]

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


def tokenizer(path: str) -> ByteBpe:
    """The tokenizer of a file, loaded once in a Python worker until another is needed."""
    return keep(path, lambda: ByteBpe(path))


def default_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def int_lists(packed: list[bytes]) -> pa.Array:
    """An Arrow array of integer lists from their packed 32-bit values."""
    offsets = np.zeros(len(packed) + 1, dtype=np.int64)
    np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
    values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(packed))])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def encode(text: Column, path: str) -> Column:
    """Token ids of a text column, as an array of integers."""

    @F.arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return int_lists(tokenizer(path).cache.encode([t or "" for t in texts.to_pylist()]))

    return bpe_encode(text)


def decode(ids: Column, path: str) -> Column:
    """The text of a column of token ids."""

    @F.arrow_udf("string")
    def bpe_decode(lists: pa.Array) -> pa.Array:
        bpe = tokenizer(path)
        lists = lists.fill_null([])
        values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        return pa.array([bpe.decode(values[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:])], pa.string())

    return bpe_decode(ids)
