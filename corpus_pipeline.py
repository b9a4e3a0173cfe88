"""From raw documents to packed training sequences.

Each stage of ``STAGES`` takes ``(spark, docs, folder)``: the documents that the
stage before kept, and the folder of tables the pipeline started from. All but
the last return documents with the same columns; columns beyond doc_id, text,
lang, source and n_chars travel in one struct inside a stage and keep their
values, whatever their names. ``run`` writes every stage's result before the
next one reads it.

A null text is treated as an empty one. Documents without words are judged by
the classifier like any other, have no near duplicates, and take no part in the
mix. Of rows that repeat an id and its text, one stays after the second stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.mixing import mix_sources, mixed_documents
from marketlens.llm.near_duplicates import near_duplicates, one_of_each_group
from marketlens.llm.packing import pack_sources
from marketlens.llm.passages import without_repeated_passages
from marketlens.llm.quality_classifier import with_quality
from marketlens.llm.queries import quality_model
from marketlens.llm.tables import documents, set_aside, word_count
from marketlens.llm.tokens import read_tokenizer
from marketlens.session import written_once


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_all_columns(stage: Stage) -> Stage:
    """``stage`` for documents with any further columns."""

    @wraps(stage)
    def carried(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        plain, columns = set_aside(docs, "doc_id", "text", "lang", "source", "n_chars")
        return stage(spark, plain, folder).select(*columns.values())

    return carried


@with_all_columns
def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the folder's labels, doesn't reject."""
    return with_quality(docs, quality_model(spark, folder)).where("predicted = 1").select(*docs.columns)


@with_all_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose 5-word shingles are at least 80 percent alike."""
    return one_of_each_group(docs, near_duplicates(docs))


@with_all_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 50 bytes or more that an earlier document holds.

    A document of which nothing is left stays as an empty text.
    """
    cut = without_repeated_passages(docs, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept_bytes").cast("string")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


@with_all_columns
def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated, kept or cut so that the sources' words meet their target weights."""
    return mixed_documents(mix_sources(docs, word_count("text")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of up to 2048 tokens, as pieces of documents with their ids."""
    return pack_sources(docs, read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written_once(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '-')}")
    return docs
