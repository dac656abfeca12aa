"""Token ids against the tokenizers library, over texts made up for the tests."""

from __future__ import annotations

import os
import tracemalloc
import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forumlake.llm import byte_bpe, prefix_bpe, token_files

ODD = [None, "", " ", "a", "\n\n  x", "It's 42% <|endoftext|> done", "Ünï cödé ñ 漢字 🙂", "aaaa" * 3000, "x\x00y", "same", "same"]


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.ByteBpe(byte_bpe.default_path())


@pytest.fixture(scope="module")
def byte_library():
    return Tokenizer.from_file(byte_bpe.default_path())


@settings(max_examples=200, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=60))
def test_byte_ids_equal_the_library(bpe, byte_library, text):
    ids = np.frombuffer(bpe.cache.encode([text])[0], dtype=np.int32).tolist()
    assert ids == byte_library.encode(text, add_special_tokens=False).ids
    assert bpe.decode(ids) == text


def test_byte_round_trip_of_odd_rows(spark, byte_library):
    path = byte_bpe.default_path()
    docs = spark.createDataFrame(list(enumerate(ODD)), "n int, text string").withColumn("ids", F.lit("another column"))
    rows = docs.select("n", "text", byte_bpe.encode(F.col("text"), path).alias("found")).withColumn(
        "back", byte_bpe.decode(F.col("found"), path)).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        assert r.found == byte_library.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == (r.text or "")


def test_token_files_hold_every_document_in_order(spark, tmp_path):
    library = Tokenizer.from_file(token_files.default_path())
    docs = spark.createDataFrame([(50 - n, t) for n, t in enumerate(ODD)], "doc_id long, text string").repartition(3)
    folder = str(tmp_path / "ids")
    token_files.write(docs, F.col("doc_id"), F.col("text"), token_files.default_path(), 2, folder)
    rows = token_files.read(spark, folder).withColumn("crc", token_files.ids_crc32(F.col("tokens"))).orderBy("doc_id").collect()
    start = 0
    for r, text in zip(rows, reversed(ODD), strict=True):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.tokens) == (start, len(want), want)
        assert r.crc == zlib.crc32(np.array(want, dtype="<u4").tobytes())
        start += len(want)
    assert any(name.endswith(".orc") for name in os.listdir(folder))


PARTS = ["a", "B", "'s", "'LL", "é", "É", "×", "ß", "0", "²", "µ", "İ", "Σ", "\u0301", "中", "<|endoftext|>", "<|",
         "\x00", "\x1c", "\x85", "\xa0", "\u200b", " ", "\t", "\r\n", "!", "-"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join))
def test_ids_of_word_pieces_equal_the_library(text):
    encoder = token_files.encoder(token_files.default_path())
    ids = np.frombuffer(encoder.cache.encode([text])[0], dtype=np.int32).tolist()
    assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*PARTS, "\v", "\f"]), max_size=8).map("".join), max_size=5))
def test_ids_of_many_texts_equal_the_library(texts):
    encoder = token_files.encoder(token_files.default_path())
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    found = list(encoder.encode(pa.array([*texts, None], pa.string())))
    assert [i for ids, _ in found for i in ids] == [i for ids in want for i in ids]
    assert [n for _, sizes in found for n in sizes] == [*map(len, want), 0]


def test_repeated_words_are_split_once(monkeypatch):
    encoder = token_files.WordEncoder(token_files.default_path())
    split, seen = encoder.split_lines, []
    monkeypatch.setattr(encoder, "split_lines", lambda lines: seen.append(lines) or split(lines))
    list(encoder.encode(pa.array(["water, green water, " * 100, "green house"] * 50)))
    assert sorted("".join(seen).split()) == ["green", "house", "water,"]


def test_a_worker_keeps_one_tokenizer_at_a_time():
    first = byte_bpe.tokenizer(byte_bpe.default_path())
    assert byte_bpe.tokenizer(byte_bpe.default_path()) is first
    gone = weakref.ref(first)
    del first
    token_files.encoder(token_files.default_path())
    assert gone() is None


def test_no_documents(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    folder = str(tmp_path / "none")
    token_files.write(none, F.col("doc_id"), F.col("text"), token_files.default_path(), 2, folder)
    assert none.select(byte_bpe.encode(F.col("text"), byte_bpe.default_path())).count() == 0


@pytest.fixture(scope="module")
def ranked():
    return prefix_bpe.RankBpe.from_file(prefix_bpe.default_path())


@pytest.fixture(scope="module")
def rank_library(ranked):
    return tiktoken.Encoding("ranks", pat_str=byte_bpe.WORDS, mergeable_ranks=ranked.ranks, special_tokens={})


@settings(max_examples=200, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=60))
def test_prefix_ids_equal_the_library(ranked, rank_library, text):
    ids = np.frombuffer(ranked.cache.encode([text])[0], dtype=np.int32).tolist()
    assert ids == rank_library.encode_ordinary(text)
    assert ranked.decode(ids) == text.encode()


@settings(max_examples=100, deadline=None)
@given(st.text("abcdeinorst", min_size=1, max_size=150), st.text("aeinst", max_size=5), st.data())
def test_appends_and_edits_equal_a_fresh_start(ranked, rank_library, word, new, data):
    start = data.draw(st.integers(0, len(word)))
    end = data.draw(st.integers(start, len(word)))
    edited = prefix_bpe.PrefixTokens(ranked, word[:start].encode())
    edited.append(word[start:].encode())
    assert edited.ids() == rank_library.encode_ordinary(word)
    edited.replace(start, end, new.encode())
    changed = word[:start] + new + word[end:]
    assert edited.ids() == rank_library.encode_ordinary(changed)
    assert edited.last == prefix_bpe.PrefixTokens(ranked, changed.encode()).last


def test_an_edit_leaves_far_prefixes_alone(ranked):
    tokens = prefix_bpe.PrefixTokens(ranked, b"internationalisation" * 500)
    assert tokens.replace(50, 51, b"x") < 200


def test_prefix_round_trip_of_odd_rows(spark, rank_library):
    path = prefix_bpe.default_path()
    docs = spark.createDataFrame(list(enumerate(ODD)), "n int, text string")
    rows = docs.select("text", prefix_bpe.encode(F.col("text"), path).alias("found")).withColumn(
        "back", prefix_bpe.decode(F.col("found"), path)).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        assert r.found == rank_library.encode_ordinary(r.text or "")
        assert r.back == (r.text or "").encode()


def test_a_document_is_found_without_reading_all_rows(spark, tmp_path):
    docs = spark.range(50_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    folder = str(tmp_path / "many")
    token_files.write(docs, F.col("doc_id"), F.col("text"), token_files.default_path(), 2, folder)
    one = spark.read.orc(folder).where("doc_id = 31234").select("doc_id")
    plan = one._jdf.queryExecution().executedPlan()
    assert "EqualTo(doc_id,31234)" in plan.toString()
    assert plan.executeCollect().__len__() == 1
    scan = plan.collectLeaves().apply(0)
    assert 1 <= scan.metrics().apply("numOutputRows").value() <= 2 * token_files.ROWS_PER_INDEX


def test_many_new_words_take_little_memory(bpe):
    words = [f"word{n:016}" for n in range(40_000)]
    tracemalloc.start()
    try:
        found = bpe.encode_words(words)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found[-1] == np.array(bpe.merge_word(words[-1].encode()), dtype=np.int32).tobytes()
    assert peak < 60e6
