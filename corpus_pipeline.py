"""The training-corpus pipeline: from raw documents to packed sequences.

Each stage takes a session, the documents its predecessor kept and the source folder, and
returns the documents it keeps with all their columns; the last returns the packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact, language, mixing, neardup, packing, queries
from tidemark.session import shared_root


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not among ``dropped``; those without an id stay."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts in which no language can be told, and name the language of the others.

    Null texts and those without letters go. Where ``lang`` is null it is set to the language
    found; a given one stays.
    """
    shared_root(spark)
    found = language.identify(docs, language.learn_profiles(docs)).checkpoint()
    unnamed = docs.filter("lang is null").select("doc_id")
    named = found.join(unnamed, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("lang_pred").alias("_found"))
    kept = _without(docs, found.filter(f"lang_pred = '{language.UNKNOWN}'"))
    return kept.join(named, "doc_id", "left").withColumn("lang", F.coalesce("lang", "_found")).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each text.

    Where an id is repeated, only its rows with a copied text go.
    """
    dropped = exact.exact_copies(docs).filter("not kept").select("doc_id", F.col("text_sha256").alias("_digest"))
    digest = F.sha2(exact.single_spaced(F.col("text")), 256)
    return docs.withColumn("_digest", digest).join(dropped, ["doc_id", "_digest"], "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, neardup.near_duplicates(docs).filter("not kept"))


def mix_kinds(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents drawn for a mix with the target shares of good and poor text."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    mixed = mixing.mix(docs, queries.document_kinds(labels), queries.KIND_TARGETS)
    return _without(docs, mixed.filter("copies = 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut the documents into pieces and place these in sequences."""
    return packing.pack(packing.token_pieces(docs, queries.vocabulary_file()))


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_duplicates),
    ("mix", mix_kinds),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents; each result is written and read again.

    The tables go to a new folder below the one the cluster shares for checkpoints.
    """
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = queries.documents(spark, source_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
