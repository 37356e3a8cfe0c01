"""The training-data operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.llm import embeddings, language, mixing, near_duplicates, packing, quality, sequences, sharding, token_files, whitening
from tablestats.llm.rows import word_count
from tablestats.sources.tables import read_table
from tablestats.sources.workspace import new_work_dir, saved_table

SHARDS = 8


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bucket and batch of 65,536 padded words, in 16 buckets of least padding."""
    sizes = read_table(spark, data_dir, "documents").select("doc_id", word_count("text").alias("n_words"))
    return packing.pack_by_length(saved_table(sizes, "sizes"), F.col("n_words")).drop("n_words")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over eight equal shards by rendezvous hashing of their ids.

    ``grown_shard`` is where a document is when there are nine.
    """
    docs = sharding.shard_records(read_table(spark, data_dir, "documents").select("doc_id", "text"), [1.0] * SHARDS)
    return docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with sources weighing 1, 2, 3, repeating."""
    pieces = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return pieces.groupBy(F.col("key").alias("doc_id")).agg(
        F.first("size").alias("size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.sum("n_words").alias("taken"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.95 or more."""
    return embeddings.embedding_links(read_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good, and whether it is accepted."""
    trusted = read_table(spark, data_dir, "labels").filter("quality = 1")
    return quality.judge_quality(read_table(spark, data_dir, "documents"), trusted).select("doc_id", "lang", "perplexity", "perplexity_limit", "accepted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them, by id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.fit_languages(docs.filter("not held_out"))
    return docs.select("doc_id", "held_out", language.predicted_language(model, F.col("text")).alias("p")).select("doc_id", "held_out", "p.*")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to ORC files, and report from the files where each document lies."""
    path = new_work_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer)
    return token_files.token_positions(token_files.read_token_files(spark, path)).withColumnRenamed("key", "doc_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their four leading principal components, each with variance 1."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def pack_token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's token ids in sequences of 2,048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return sequences.pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
