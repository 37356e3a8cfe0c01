"""The training corpus from end to end: five stages, each over all that the one before kept.

Every stage takes the session, the documents so far and the data folder, and returns a table that
is written before the next stage reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.llm import language, mixing, near_duplicates, packing, quality
from tablestats.llm.rows import pack, unpack, word_count
from tablestats.sources.tables import read_table
from tablestats.sources.workspace import saved_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no learned language; ``lang`` becomes the language found in the text."""
    model = language.fit_languages(docs)
    found = pack(docs, found=language.predicted_language(model, F.col("text"))).filter("found.accepted")
    return unpack(found.withColumn("lang", F.col("found.lang_pred")), "lang").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts unlike those labelled good."""
    trusted = read_table(spark, data_dir, "labels").filter("quality = 1")
    return quality.judge_quality(docs, trusted).filter("accepted").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate class."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of documents that a mix of all sources by weight consists of, each as a row.

    A piece has the id, language and source of its document; one taken more than once has as many rows.
    Every row counts as a document of its own, also if its id is NULL or repeated, or if it equals another row.
    """
    # Equal rows share a key: one of them stands for all, and carries the pieces of all.
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    text_hash = F.md5(F.col("text").cast("binary")).alias("text")
    keyed = docs.withColumn("key", F.md5(F.to_json(F.struct(*others, text_hash)).cast("binary")))
    taken = mixing.mix_sources(keyed, key="key").filter("n_words > 0")
    listed = taken.groupBy("key").agg(F.collect_list(F.struct("first_word", "n_words")).alias("pieces"))
    texts = keyed.dropDuplicates(["key"]).join(listed, "key").withColumn("text", F.explode(mixing.piece_text(F.col("text"), F.col("pieces"))))
    return texts.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece with its bucket, batch and place in the batch."""
    return packing.pack_by_length(docs, word_count("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", keep_known_languages),
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("length packing", pack_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
