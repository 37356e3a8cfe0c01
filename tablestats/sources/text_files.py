"""Text-file readers: one row per line, or one row per whole file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every text file under ``path``: ``file_path, line``.

    Lines are split at LF only, so a lone CR inside a line never creates a new row; a CR
    directly before the LF is removed.  Empty lines and lines of spaces are kept.
    """
    df = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.regexp_replace("value", "\\r\\z", "").alias("line"),
    )


def scan_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: ``file_path, text``, the whole content.

    Every CRLF and every lone CR becomes LF, as reading in text mode does; all other
    characters, trailing newlines and blank lines included, are kept.  An empty file gives
    the empty string.
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    text = F.coalesce(F.decode(F.col("content"), "UTF-8"), F.lit(""))
    read = df.select(_plain_path(F.col("path")).alias("file_path"),
                     F.regexp_replace(text, "\\r\\n?", "\n").alias("text"))
    # File sources skip zero-length files; the folder listing (which the driver already holds
    # to plan the scan) names them, and each becomes an empty text.
    listed = spark.createDataFrame([(f,) for f in df.inputFiles()], "file_path string")
    # The listing is URL-encoded, the reader's paths are not.
    decoded = F.url_decode(F.regexp_replace("file_path", "\\+", "%2B"))
    listed = listed.select(_plain_path(decoded).alias("file_path"))
    empty = listed.join(read.select("file_path"), "file_path", "left_anti").withColumn("text", F.lit(""))
    return read.unionByName(empty)


def _plain_path(p):
    """A file URI with its scheme's slashes collapsed, so listings and readers compare equal."""
    return F.regexp_replace(p, "^file:/+", "file:/")


def relative_path(file_path, root: str):
    """The part of a ``_metadata.file_path`` URI below ``root``, URL-decoded."""
    rel = F.regexp_replace(file_path, "^.*?" + _root_pattern(root), "")
    return F.url_decode(F.regexp_replace(rel, "\\+", "%2B"))


def _root_pattern(root: str) -> str:
    import re

    tail = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    return re.escape(tail) + "/"


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line with its 1-based number in its file: ``file_path, line_no, line``.

    Files are read in splits.  Within one split Spark keeps the file order, so a line's
    number is its rank inside its split plus the line count of the file's earlier splits.
    Only the per-split counts (one row per split) meet in a small aggregate; no file has
    to fit in one task.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    lines = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    in_block = Window.partitionBy("file_path", "block_start").orderBy("_seq")
    ranked = lines.withColumn("_rank", F.row_number().over(in_block))
    sizes = ranked.groupBy("file_path", "block_start").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        "file_path",
        "block_start",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    return ranked.join(offsets, ["file_path", "block_start"]).select(
        "file_path",
        (F.col("_offset") + F.col("_rank")).cast("bigint").alias("line_no"),
        "line",
    )
