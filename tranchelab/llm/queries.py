"""The operators with production settings, as functions of (spark, folder).

``folder`` holds one Parquet table per name.  Tokenizer files are looked up
in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchelab.llm import (archive, jaccard, likelihood, mixing, near_vectors, neighbours, packing, pivot_search, quality,
                            substrings, token_counts, whitening)
from tranchelab.llm.blocks import scaled_vectors
from tranchelab.operators.ordering import with_position
from tranchelab.session import work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and report each record as read back from the archive."""
    path = work_folder(spark, "archive", unique=True)
    archive.write_archive(_table(spark, folder, "pages"), path)
    payloads = archive.read_payloads(spark, path).drop("payload")
    return (archive.read_records(spark, path).join(payloads, "content")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = neighbours.usable_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("id % 100 = 0"), k=10)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into power-of-two sequences and report every piece."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return (packing.with_crc32(pieces)
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                    F.lit(0).cast("long").alias("offset")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model that never saw the held-out quarter of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    weights = quality.train_quality(docs, _table(spark, folder, "labels").where(~held_out))
    return quality.score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and tokens of every line of all documents."""
    return token_counts.section_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens that start in each line, counted from 1, of all documents with any text."""
    return section_tokens(spark, folder).where("n_chars > 0").select(
        "doc_id", (F.col("section") + 1).alias("line"), F.col("n_tokens").cast("long").alias("tokens"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating over the sources by code point, null last."""
    names = docs.select("source").distinct()
    placed = with_position(names, [F.col("source").isNull(), F.col("source")])
    return placed.select("source", ((F.col("position") - 1) % 3 + 1).alias("weight"))


def word_count(column: str) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(column, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by source, at most three times each."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", word_count("text").alias("size"))
    return mixing.mix_sources(docs, source_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link all vectors with a cosine of 0.9 or more."""
    return near_vectors.near_duplicates(_table(spark, folder, "embeddings"), threshold=0.9)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of twenty words and more from all documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return substrings.remove_repeats(docs).select("doc_id", "n_words", "n_removed",
                                                  F.sha2(kept, 256).alias("kept_sha256"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a language model that never saw a held-out seventh of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = _table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return likelihood.score_documents(docs, _tokenizer("piece_bpe_32k.model"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share 85% of their four-word shingles."""
    return jaccard.jaccard_components(_table(spark, folder, "documents"), percent=85, size=4)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors on their four leading components, whitened."""
    found = whitening.whitened_vectors(_table(spark, folder, "embeddings"), count=4, scale=256)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def highest_scoring_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = scaled_vectors(_table(spark, folder, "embeddings"), 1024)
    return pivot_search.highest_products(vectors, vectors.where("id % 100 = 0"), k=10)
