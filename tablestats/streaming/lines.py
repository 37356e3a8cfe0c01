"""Streaming jobs over arriving text lines.

A replayed line (same ``line_id``) counts once however late it arrives, so the set of seen
ids is kept in the state store; late lines are never dropped by these jobs, except by the
daily counts, which close a day once the watermark passes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.functions.text import line_token_array, strip_trailing_cr
from tablestats.streaming.common import read_batches, run_to_completion, write_batch


def ingest_lines(stream: DataFrame, out_dir: str, checkpoint: str):
    """Append each new ``line_id`` once to the Parquet table ``out_dir`` (exactly-once file sink).

    The line loses one trailing CR; ``file_name``, ``line_no`` and ``written_at`` are kept.
    """
    clean = stream.dropDuplicates(["line_id"]).select(
        "line_id", "file_name", "line_no", strip_trailing_cr("line").alias("line"), "written_at"
    )
    return run_to_completion(clean.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint)


def running_word_counts(stream: DataFrame, out_dir: str, checkpoint: str):
    """Maintain token counts over the distinct lines; each batch writes the counts it changed."""
    tokens = stream.dropDuplicates(["line_id"]).select(F.explode(line_token_array("line")).alias("word"))
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    return run_to_completion(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def current_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every word written by :func:`running_word_counts`."""
    df = read_batches(spark, out_dir)
    if df is None:
        return spark.createDataFrame([], "word string, n bigint")
    return df.groupBy("word").agg(F.max_by("n", "batch").alias("n"))


def daily_word_counts(stream: DataFrame, out_dir: str, checkpoint: str, lateness: str = "30 days"):
    """Token counts per UTC calendar day of ``written_at``, updated after every micro-batch.

    Lines arriving more than ``lateness`` behind the newest event time seen are dropped; that
    limit is what lets the state of old days (and of their seen line ids) be evicted.
    Replays are removed while their line's day is still open.
    """
    dedup = stream.withWatermark("written_at", lateness).dropDuplicates(["line_id", "written_at"])
    tokens = dedup.select("written_at", F.explode(line_token_array("line")).alias("word"))
    counts = tokens.groupBy(F.window("written_at", "1 day").alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
    out = counts.select(F.date_from_unix_date(F.floor(F.unix_micros("w.start") / F.lit(86400000000)).cast("int")).alias("day"), "word", "n")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    return run_to_completion(out.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def current_daily_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every (day, word) written by :func:`daily_word_counts`."""
    df = read_batches(spark, out_dir)
    if df is None:
        return spark.createDataFrame([], "day date, word string, n bigint")
    return df.groupBy("day", "word").agg(F.max_by("n", "batch").alias("n"))
