"""Words of many texts at once, hashed or numbered.

A text's words are what stands between white space. For hashes they are put in
lower case, and each is hashed to 64 bits from its UTF-8 bytes. Everything
works on whole Arrow columns, so a text costs a few passes over its bytes and
no Python objects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier, so that its powers can be divided out again.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Texts hashed in one go, in bytes; longer texts go alone.
CHUNK = 1 << 20
# Texts whose words are numbered together, in bytes; longer texts go alone.
NUMBERED = 1 << 23

_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, INVERSE)):
            steps = np.full(max(n, CHUNK + 1), base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each place in ``begins`` to the one in ``ends``."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * inverse[begins])


def hash_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of every text's words, some texts at a time.

    Yields the number of the first text, the hashes of the words of that text
    and the next ones, and where each text begins among them, with the end as
    the last entry. Null texts have no words.
    """
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, side="right")) - 1)
        starts = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        letter = ~SPACE[part]
        before = np.zeros(len(part) + 1, dtype=bool)
        before[1:] = letter
        before[starts] = False
        begins = np.flatnonzero(letter & ~before[:-1])
        after = np.zeros(len(part) + 1, dtype=bool)
        after[:-1] = letter
        after[starts] = False
        ends = np.flatnonzero(letter & ~after[1:]) + 1
        yield first, hash_spans(part, begins, ends), np.searchsorted(begins, starts)
        first = last


def number_words(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Distinct words of texts, some texts at a time, so that each is looked up once.

    Yields the distinct words, the number among them of every word of these
    texts in a row, and where each text begins in that row, with the end as the
    last entry. Null texts have no words; the case stays as it is.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + NUMBERED, side="right")))
        split = pc.ascii_split_whitespace(texts.slice(first, last - first))
        coded = split.flatten().dictionary_encode()
        words, numbers = coded.dictionary, coded.indices.to_numpy()
        starts = split.offsets.to_numpy() - split.offsets[0].as_py()
        # White space at a text's border leaves an empty word there.
        if (empty := pc.index(words, pa.scalar("", words.type)).as_py()) >= 0:
            real = numbers != empty
            starts = np.concatenate([[0], np.cumsum(real)])[starts]
            numbers = numbers[real]
            numbers = numbers - (numbers > empty)
            words = pa.concat_arrays([words[:empty], words[empty + 1:]])
        yield words, numbers, starts
        first = last


def shingles(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row within each text, and where each text begins among them.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(starts)
    full = np.maximum(counts - size + 1, 0)
    where = np.zeros(len(starts), dtype=np.int64)
    np.cumsum(np.where((counts > 0) & (full == 0), 1, full), out=where[1:])
    text = np.repeat(np.arange(len(counts)), np.diff(where))
    at = np.arange(where[-1]) - where[text] + starts[text]
    padded = np.append(words, np.zeros(size, dtype=np.uint64))
    out = np.zeros(len(at), dtype=np.uint64)
    for i in range(size):
        inside = at + i < starts[text + 1]
        out = out * np.uint64(BASE) + np.where(inside, padded[at + i], np.uint64(0))
    return mix(out), where
