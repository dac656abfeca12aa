"""Token ids of documents as ORC files, in document order.

Documents are dealt into ranges of ascending id, sorted, encoded and written
as ORC: integer run-length encoding holds the ids, row indexes and Bloom
filters on the document id let a reader skip stripes, and every stripe can be
read by its own task. Each row also has the number of its range and the count
of ids before it in that range; with one total per range, any row's place in
the whole stream follows without reading the ids before it.

Null texts count as empty and consist of the end token alone. Rows with equal
document ids stay, next to each other; null ids come first.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_bpe import byte_letters
from .kept import keep
from .word_cache import WordCache, latin_pattern
from .words import number_words

# Rows between entries of the row index; Bloom filters cover as many.
ROWS_PER_INDEX = 1000
SPACES = re.compile(r"[ \t\n\r]+")
# Stands for a line end among token ids.
LINE_END = -1
# Texts that lower-casing alone normalises: visible ASCII, accented Latin letters and white space.
LATIN = re.compile(r"[ \t\n\r!-~À-ÿ]*")


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct piece once.

    For tokenizers that lower-case a text, split it by a pattern that drops
    white space, and merge the bytes of each piece; the ids of a text are then
    those of its pieces in a row. Of many texts, each distinct word is split
    once. Latin letters are split here, and only new pieces go to the library's
    model. A word with any other character, or with a special token, goes
    through the whole library.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_pieces = latin_pattern(pattern).findall
        self.find_in_lines = latin_pattern(pattern + "|\n").findall
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.letters = dict(enumerate(byte_letters()))
        self.cache = WordCache(self.split, self.encode_pieces)

    def is_plain(self, text: str) -> bool:
        return LATIN.fullmatch(text) is not None and not any(s in text for s in self.special)

    def split(self, text: str) -> list[str]:
        """Pieces of a text; a space marks words that are left whole."""
        if self.is_plain(text):
            return self.find_pieces(text.lower())
        out = []
        for word in SPACES.split(text):
            out += self.find_pieces(word.lower()) if self.is_plain(word) else [" " + word]
        return out

    def split_lines(self, lines: str) -> list[str]:
        """Pieces of lines of one word each, with a line end after each word's."""
        if self.is_plain(lines):
            return self.find_in_lines(lines.lower())
        return [p for line in lines.split("\n")[:-1] for p in (*self.split(line), "\n")]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, as 32-bit integers in a row; a line end is ``LINE_END``."""
        tokenize, letters = self.model.tokenize, self.letters
        whole = self.tokenizer.encode_batch_fast([p[1:] for p in pieces if p[0] == " "], add_special_tokens=False)
        ids_of_whole = (e.ids for e in whole)
        return [array("i", next(ids_of_whole) if p[0] == " " else [LINE_END] if p == "\n" else [t.id for t in tokenize(
            p if p.isascii() else p.encode().decode("latin-1").translate(letters))]).tobytes() for p in pieces]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of texts in a row and how many each text has, some texts at a time."""
        for words, numbers, starts in number_words(texts):
            # Words with other letters stand apart, so that the rest is split in one go.
            ascii_only = pc.string_is_ascii(words).to_numpy(zero_copy_only=False)
            order = np.argsort(~ascii_only, kind="stable")
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            lines = [w + "\n" for w in words.take(pa.array(order)).to_pylist()]
            n = int(ascii_only.sum())
            pieces = [self.split_lines("".join(part)) for part in (lines[:n], lines[n:])]
            ids = np.frombuffer(b"".join(self.cache.encode_split(pieces)), dtype=np.int32)
            ends = np.flatnonzero(ids == LINE_END)
            begins = np.concatenate([[0], ends + 1])[:-1]
            word = place[numbers]
            times = (ends - begins)[word]
            total = np.concatenate([[0], np.cumsum(times)])
            # Where each id of the texts stands among those of the distinct words.
            at = np.repeat(begins[word] - total[:-1], times) + np.arange(total[-1])
            yield ids[at], np.diff(total[starts])


def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once in a Python worker until another is needed."""
    return keep(path, lambda: WordEncoder(path))


def default_path() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write(docs: DataFrame, doc_id: Column, text: Column, tokenizer_path: str, end_id: int, folder: str) -> None:
    """Encode every document, append ``end_id`` to each, and write ORC files to ``folder``."""
    schema = "doc_id long, file_range int, start_in_range long, n_tokens long, tokens array<int>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            first = 0
            for ids, counts in encoder(tokenizer_path).encode(batch.column(1)):
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                ends = np.concatenate([[0], np.cumsum(counts)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(np.full(len(counts), part, dtype=np.int32)),
                     pa.array(start + ends[:-1]), pa.array(counts),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))],
                    names=["doc_id", "file_range", "start_in_range", "n_tokens", "tokens"])
                start, first = start + int(ends[-1]), first + len(counts)

    (
        docs.select(doc_id.cast("long").alias("doc_id"), text.alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(encode, schema)
        .write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", ROWS_PER_INDEX)
        .option("orc.compress", "ZSTD").orc(folder)
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the written files: ``doc_id, start, n_tokens, tokens``.

    ``start`` is the number of ids of all documents before this one.
    """
    rows = spark.read.orc(folder)
    totals = sorted(
        (r["file_range"], r["total"])
        for r in rows.groupBy("file_range").agg(F.sum("n_tokens").alias("total")).collect()
    )
    starts, before = [], 0
    for part, total in totals:
        starts.append((part, before))
        before += total
    first = spark.createDataFrame(starts, "file_range int, range_start long")
    return rows.join(F.broadcast(first), "file_range").select(
        "doc_id", (F.col("range_start") + F.col("start_in_range")).alias("start"), "n_tokens", "tokens")


def ids_crc32(tokens: Column) -> Column:
    """Unsigned CRC-32 of token ids as little-endian unsigned 32-bit integers."""
    import zlib

    @F.arrow_udf("long")
    def crc_of_ids(lists: pa.Array) -> pa.Array:
        values = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), dtype="<u4")
        offsets = lists.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())

    return crc_of_ids(tokens)
