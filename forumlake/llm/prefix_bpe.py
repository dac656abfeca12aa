"""Byte-level BPE from a rank file, by dynamic programming over prefixes.

In byte-level BPE a token may follow another one if merging their joined bytes
gives back just the two, and a row of tokens is a word's encoding if every
neighbouring pair may stand side by side. Each prefix of a word therefore has
exactly one last token: the one that ends there and may follow the last token
of what comes before it. ``PrefixTokens`` stores these last tokens, one per
byte. The encoding is read off backwards from the end.

Nothing stored depends on later bytes, so bytes can be appended exactly, and
after an edit only prefixes from the edit on are worked out again, until as
many in a row as the longest token is long agree with the old ones.

Texts are first cut into words by the split pattern; merges never cross them.
New words of many texts are worked out side by side, prefix by prefix, in whole
arrays; tokens are found there by a 64-bit hash of their bytes.
Null texts count as empty and give an empty list of ids; null ids decode to no
bytes.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .byte_bpe import find_words, int_lists
from .kept import keep
from .word_cache import WordCache
from .words import BASE, INVERSE, mix

# Token pairs that a Python worker remembers for single words; beyond that it starts afresh.
REMEMBERED_PAIRS = 1_000_000
# Places for pairs that it remembers for words side by side; a new pair takes the place of an old one.
PAIR_PLACES = 1 << 20
# Bytes of the longest words that are worked out side by side.
SHORT = 32


def prefix_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Hashes of every word's prefixes: row ``n`` has those of the first ``n`` bytes, up to ``width``."""
    padded = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), dtype=np.uint8)
    columns = padded.reshape(len(words), width).T.astype(np.uint64) + np.uint64(1)
    out = np.zeros((width + 1, len(words)), dtype=np.uint64)
    for i in range(width):
        out[i + 1] = out[i] * np.uint64(BASE) + columns[i]
    return out


class RankBpe:
    """The tokens of one rank file. A token's id is its rank: lower ones are merged first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces = {i: token for token, i in ranks.items()}
        self.longest = max(map(len, ranks))
        # The longest token that ends in each byte bounds the search for last tokens.
        self.reach = [0] * 256
        for token in ranks:
            self.reach[token[-1]] = max(self.reach[token[-1]], len(token))
        self.pairs: dict[tuple[int | None, int], bool] = {}
        self.cache = WordCache(find_words, self.encode_words)
        tokens = list(ranks)
        lengths = np.array([len(t) for t in tokens])
        hashes = prefix_hashes(tokens, self.longest)[lengths, np.arange(len(tokens))]
        order = np.argsort(hashes)
        self.hashes, self.hashed_ids = hashes[order], np.array([ranks[t] for t in tokens])[order]
        self.powers = np.cumprod(np.full(self.longest + 1, BASE, dtype=np.uint64)) * np.uint64(INVERSE)
        self.lengths = np.zeros(max(self.pieces) + 1, dtype=np.int64)
        self.lengths[list(ranks.values())] = lengths
        self.pair_keys = np.full(PAIR_PLACES, -1, dtype=np.int64)
        self.pair_fits = np.zeros(PAIR_PLACES, dtype=bool)

    @classmethod
    def from_file(cls, path: str) -> RankBpe:
        """Read a file with a base64 token and its rank in each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merge(self, word: bytes) -> list[int]:
        """Ids of a few bytes by merging neighbours, lowest rank first and leftmost among equals."""
        parts = [word[i:i + 1] for i in range(len(word))]
        rank_of = self.ranks.get
        while len(parts) > 1:
            found = [rank_of(a + b, 1 << 62) for a, b in zip(parts, parts[1:])]
            lowest = min(found)
            if lowest == 1 << 62:
                break
            i = found.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def may_follow(self, before: int | None, token: int) -> bool:
        """Whether merging leaves a token, the one before it and their border as they are.

        Without a token before it, ``token`` begins a word.
        """
        pair = before, token
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            first = [] if before is None else [before]
            joined = b"".join(self.pieces[t] for t in (*first, token))
            known = self.pairs[pair] = self.merge(joined) == [*first, token]
        return known

    def add_last_tokens(self, word: bytes, last: list[int | None], end: int) -> None:
        """Extend ``last`` by the last tokens of longer prefixes, up to the first ``end`` bytes.

        ``last`` begins with None, for the prefix without bytes.
        """
        rank_of, fits, reach, may_follow = self.ranks.get, self.pairs.get, self.reach, self.may_follow
        for stop in range(len(last), end + 1):
            for start in range(max(0, stop - reach[word[stop - 1]]), stop):
                token = rank_of(word[start:stop])
                if token is not None:
                    before = last[start]
                    fit = fits((before, token))
                    if fit or (fit is None and may_follow(before, token)):
                        last.append(token)
                        break
            else:
                raise ValueError(f"no token for the byte {word[stop - 1]}")

    def all_may_follow(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """``may_follow`` for many pairs; -1 stands for no token before."""
        keys = (before + 1) << 32 | token
        places = (mix(keys.view(np.uint64)) % np.uint64(PAIR_PLACES)).astype(np.int64)
        fits = self.pair_fits[places]
        new = np.flatnonzero(self.pair_keys[places] != keys)
        if len(new):
            pairs, first, back = np.unique(keys[new], return_index=True, return_inverse=True)
            found = np.array([self.may_follow(None if b < 0 else b, t) for b, t in
                              zip(before[new[first]].tolist(), token[new[first]].tolist())])
            fits[new] = found[back]
            # Of pairs that share a place, the last one written stays, with its own answer.
            at, last = np.unique(places[new[first]][::-1], return_index=True)
            last = len(pairs) - 1 - last
            self.pair_keys[at], self.pair_fits[at] = pairs[last], found[last]
        return fits

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as 32-bit integers in a row."""
        raw = [w.encode() for w in words]
        out = [b"" if len(w) <= SHORT else np.array(PrefixTokens(self, w).ids(), dtype=np.int32).tobytes() for w in raw]
        # Longest first, so that those which have a prefix of some length come first.
        order = sorted((i for i, w in enumerate(raw) if 0 < len(w) <= SHORT), key=lambda i: -len(raw[i]))
        if not order:
            return out
        sizes = np.array([len(raw[i]) for i in order])
        hashes = prefix_hashes([raw[i] for i in order], int(sizes[0]))
        last = np.full(hashes.shape, -1, dtype=np.int64)
        for stop in range(1, len(hashes)):
            left = np.arange(np.searchsorted(-sizes, -stop, side="right"))
            for start in range(stop - 1, max(0, stop - self.longest) - 1, -1):
                wanted = hashes[stop, left] - hashes[start, left] * self.powers[stop - start]
                at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
                found = np.flatnonzero(self.hashes[at] == wanted)
                token = self.hashed_ids[at[found]]
                fits = self.all_may_follow(last[start, left[found]], token)
                last[stop, left[found[fits]]] = token[fits]
                left = np.delete(left, found[fits])
                if not len(left):
                    break
        # Read off from the words' ends, into rows filled from the right.
        width = int(sizes[0])
        ids = np.zeros((len(order), width), dtype=np.int32)
        rows, end, column = np.arange(len(order)), sizes.copy(), width
        count = np.zeros(len(order), dtype=np.int64)
        while len(rows):
            column -= 1
            token = last[end[rows], rows]
            ids[rows, column] = token
            count[rows] += 1
            end[rows] -= self.lengths[token]
            rows = rows[end[rows] > 0]
        packed = ids.tobytes()
        for row, (i, n) in enumerate(zip(order, count.tolist()), 1):
            out[i] = packed[4 * (row * width - n):4 * row * width]
        return out

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.pieces.__getitem__, ids))


class PrefixTokens:
    """One word and the last token of each of its prefixes.

    ``last[n]`` is the last token of the first ``n`` bytes; ``last[0]`` is None.
    """

    def __init__(self, bpe: RankBpe, word: bytes = b""):
        self.bpe, self.word, self.last = bpe, b"", [None]
        self.append(word)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored for the others stays as it is."""
        self.word += more
        self.bpe.add_last_tokens(self.word, self.last, len(self.word))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of the bytes from ``start`` to ``end``.

        Returns how many prefixes were worked out again.
        """
        old, moved = self.last, len(new) - (end - start)
        self.word = self.word[:start] + new + self.word[end:]
        self.last = old[:start + 1]
        same = 0
        for stop in range(start + 1, len(self.word) + 1):
            self.bpe.add_last_tokens(self.word, self.last, stop)
            unchanged = stop > start + len(new) and self.last[stop] == old[stop - moved]
            same = same + 1 if unchanged else 0
            if same == self.bpe.longest:
                self.last += old[stop - moved + 1:]
                return stop - start
        return len(self.word) - start

    def ids(self) -> list[int]:
        """The word's token ids, read off from its end."""
        out, at, pieces = [], len(self.word), self.bpe.pieces
        while at:
            token = self.last[at]
            out.append(token)
            at -= len(pieces[token])
        return out[::-1]


def tokenizer(path: str) -> RankBpe:
    """The tokenizer of a rank file, loaded once in a Python worker until another is needed."""
    return keep(path, lambda: RankBpe.from_file(path))


def default_path() -> str:
    """The vocabulary for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode(text: Column, path: str) -> Column:
    """Token ids of a text column, as an array of integers."""

    @F.arrow_udf("array<int>")
    def prefix_encode(texts: pa.Array) -> pa.Array:
        return int_lists(tokenizer(path).cache.encode([t or "" for t in texts.to_pylist()]))

    return prefix_encode(text)


def decode(ids: Column, path: str) -> Column:
    """The bytes of a column of token ids."""

    @F.arrow_udf("binary")
    def prefix_decode(lists: pa.Array) -> pa.Array:
        bpe = tokenizer(path)
        lists = lists.fill_null([])
        values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        return pa.array([bpe.decode(values[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())

    return prefix_decode(ids)
