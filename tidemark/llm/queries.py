"""The operators applied to the ``documents`` table of a source folder.

Each function takes a session and the folder and returns one row per document or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    credentials,
    exact,
    fingerprint,
    language,
    mixing,
    neardup,
    packing,
    personal,
    repeats,
    resampling,
    whitening,
    wordparts,
    wordpieces,
)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each text, by profiles of the documents that are not held out."""
    docs = documents(spark, source_dir)
    held_out = language.held_out(F.col("doc_id"))
    profiles = language.learn_profiles(docs.filter(~held_out))
    return language.identify(docs, profiles).withColumn("held_out", held_out)


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    return personal.find_personal_data(documents(spark, source_dir))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return wordpieces.count_pieces(documents(spark, source_dir), vocabulary_file())


def leaked_credentials(spark: SparkSession, source_dir: str) -> DataFrame:
    return credentials.find_credentials(documents(spark, source_dir))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words left of each document without passages that occur earlier, as a digest."""
    return repeats.remove_repeats(documents(spark, source_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def edit_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    return fingerprint.compare_with_edited(documents(spark, source_dir))


def identical_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return exact.exact_copies(documents(spark, source_dir))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    return packing.pack(packing.token_pieces(documents(spark, source_dir), vocabulary_file()))


def similar_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return neardup.near_duplicates(documents(spark, source_dir))


# Shares of the words that documents of each kind get in the training mix.
KIND_TARGETS = {"good": 0.95, "poor": 0.05, "toxic": 0.0}


def document_kinds(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` (good, poor or toxic) of the labelled documents."""
    return labels.select("doc_id", F.expr(
        "case when toxic = 1 then 'toxic' when quality = 1 then 'good' when quality = 0 then 'poor' end"
    ).alias("domain"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document enters a mix with the shares of ``KIND_TARGETS``."""
    docs = documents(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return mixing.mix(docs, document_kinds(labels), KIND_TARGETS)


def encoded_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """SentencePiece ids of each text and the text they decode to, as digests."""
    model = piece_model_file()
    return wordparts.decode(wordparts.encode(documents(spark, source_dir), model), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark's texts."""
    target = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return resampling.resample(documents(spark, source_dir), target).select(
        "doc_id", "n_features", "weight", "score", "rank")


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight whitened coordinates of each embedding; a deviation beyond 64 bits is null."""
    return whitening.whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet")).withColumn(
        "deviation", F.expr("try_cast(deviation as long)"))
