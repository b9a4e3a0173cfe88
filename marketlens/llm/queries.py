"""Ready-made corpus queries: each applies one operator, with production
parameters, to a whole table of ``folder`` and returns its result per row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.centroids import cluster_vectors
from marketlens.llm.hilbert import hilbert_shards, text_rank
from marketlens.llm.language import fit_languages, with_language
from marketlens.llm.mixing import mix_sources, words_taken
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.neighbours import nearest_neighbours
from marketlens.llm.packing import pack_sources
from marketlens.llm.passages import without_repeated_passages
from marketlens.llm.quality_classifier import QualityModel, fit_quality, with_quality
from marketlens.llm.quality_rules import language_references, measured_texts, with_verdicts
from marketlens.llm.ranked_search import search_documents
from marketlens.llm.tables import documents, word_count
from marketlens.llm.token_files import read_token_files, write_token_files
from marketlens.llm.tokens import read_tokenizer
from marketlens.llm.web_archive import read_archives, write_archives
from marketlens.session import written_once


def _fold(folds: int) -> Column:
    """Fold of a document, by the CRC-32 of its id as text; ids that are null fall in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the folds that are not held out."""
    docs = documents(spark, folder)
    model = fit_languages(docs.where(_fold(4) != 2))
    return with_language(docs.select("doc_id", (_fold(4) == 2).alias("held_out"), "text"), model).drop("text")


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Quality classifier fitted on the labels outside the held-out fold."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").cast("int").alias("label"))
    return fit_quality(documents(spark, folder), labels.where(_fold(5) != 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision of every document."""
    docs = documents(spark, folder)
    model = quality_model(spark, folder)
    return with_quality(docs.select("doc_id", (_fold(5) == 0).alias("held_out"), "text"), model).drop("text")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources to their target weights takes from every document."""
    sized = documents(spark, folder).select("doc_id", "source", word_count("text").alias("size"))
    mixed = words_taken(mix_sources(written_once(sized, "word-counts")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def metadata_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard and place of every document, along a Hilbert curve over source, language and length.

    Shards hold equal numbers of documents. ``grown_shard`` is null: adding a
    shard moves the cuts between all of them.
    """
    content = F.col("text").cast("binary")
    facts = documents(spark, folder).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(content), F.lit(0)).cast("long").alias("text_crc32"),
        "source",
        "lang",
    )
    dimensions = {"source": text_rank("source"), "lang": text_rank("lang"), "size": F.col("size")}
    placed = hilbert_shards(facts, dimensions, shards, ties=["text_crc32", "doc_id"])
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown, "source", "lang")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    measured = measured_texts(documents(spark, folder).select("doc_id", "lang", "text"))
    return with_verdicts(measured, language_references(measured)).drop("lang")


def _word_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most 2048 tokens."""
    return pack_sources(documents(spark, folder), _word_tokenizer()).drop("ids")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from bit-packed token files."""
    return read_token_files(write_token_files(documents(spark, folder), _word_tokenizer()))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows to every twentieth row of ``embeddings``, by inner product."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles that are 85 percent alike."""
    return near_duplicates(documents(spark, folder), shingle_words=3, percent=85)


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that an earlier document holds."""
    docs = documents(spark, folder).select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    kept = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return without_repeated_passages(docs).select("doc_id", size, "n_removed", "n_spans", kept)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its words."""
    return search_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from dictionary-compressed WARC files."""
    return read_archives(write_archives(spark.read.parquet(f"{folder}/pages.parquet")), with_html=False).drop("url")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, around 40 centroids that start at vectors chosen by a hash of their id."""
    chosen = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), chosen)
