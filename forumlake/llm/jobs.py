"""The text operators applied to the tables of a folder.

Each job takes ``(spark, tables_dir)`` and reads its tables whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.tables import read_table, scratch_dir

from . import (
    benchmark_leaks,
    byte_bpe,
    collocations,
    language,
    page_text,
    prefix_bpe,
    quality,
    recurrent_lm,
    shared_passages,
    token_files,
    vector_neighbors,
    weighted_minhash,
)
from .batches import prepare


def fold(doc_id: str, folds: int) -> Column:
    """A fixed fold of a document: the CRC-32 of its id's digits, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = language.fit(docs.where(~held_out), F.col("text"), F.col("lang"))
    return docs.select("doc_id", held_out.alias("held_out"),
                       language.predict(docs, F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text they decode to."""
    prepare(spark)
    path = byte_bpe.default_path()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = docs.select("doc_id", byte_bpe.encode(F.col("text"), path).alias("ids"))
    decoded = encoded.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), path).alias("decoded"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids as ORC files and check them by reading back."""
    prepare(spark)
    folder = scratch_dir(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents")
    token_files.write(docs, F.col("doc_id"), F.col("text"), token_files.default_path(), 2, folder)
    return token_files.read(spark, folder).select(
        "doc_id", "start", "n_tokens", token_files.ids_crc32(F.col("tokens")).alias("ids_crc32"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = quality.fit(docs, "doc_id", "text", labels.where(fold("doc_id", 5) != 0), "quality")
    scored = docs.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                         quality.score(docs, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def score_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from four fifths of them."""
    # Texts are read side by side, so that many at once take no longer than the longest.
    prepare(spark, 10_000)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 5) == 1, F.lit(False))
    model, words = recurrent_lm.fit(docs.where(~held_out), F.col("text"))
    scored = recurrent_lm.score(docs, F.col("doc_id"), F.col("text"), model, words)
    return scored.withColumnRenamed("key", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.counts.total).cast("long").alias("train_tokens"), "base_score", "score")


def link_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between embeddings of cosine 0.9 or more, and the groups they form."""
    prepare(spark)
    return vector_neighbors.link(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    prepare(spark)
    found = page_text.extract(read_table(spark, tables_dir, "pages"), "page_id", "url", "html")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def group_near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    prepare(spark)
    return weighted_minhash.group(read_table(spark, tables_dir, "documents"), "doc_id", "text")


def find_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    prepare(spark)
    return shared_passages.find(read_table(spark, tables_dir, "documents"), "doc_id", "text")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, word for word or reworded."""
    prepare(spark)
    return benchmark_leaks.find(read_table(spark, tables_dir, "documents"), "doc_id", "text",
                                read_table(spark, tables_dir, "benchmark"), "item_id", "text")


def prefix_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids for many languages and of the bytes they decode to."""
    prepare(spark)
    path = prefix_bpe.default_path()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = docs.select("doc_id", prefix_bpe.encode(F.col("text"), path).alias("ids"))
    decoded = encoded.select("doc_id", "ids", prefix_bpe.decode(F.col("ids"), path).alias("decoded"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language in all documents."""
    prepare(spark)
    return collocations.find(read_table(spark, tables_dir, "documents"), F.col("text"), F.col("lang"))
