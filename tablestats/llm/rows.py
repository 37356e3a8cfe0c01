"""Helpers shared by the training-data operators.

Operators carry their input rows through as one struct, ``row``, so that an input column may
have any name.  ``unpack`` puts the columns back; an added column replaces an input column of
the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: A word is a run of characters other than space and the five ASCII control spaces.
WORD = r"[^\x20\x09-\x0D]+"


def pack(df: DataFrame, **computed: Column) -> DataFrame:
    """The whole input row as the struct ``row`` beside the computed columns."""
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"), *[v.alias(k) for k, v in computed.items()])


def unpack(df: DataFrame, *added: str) -> DataFrame:
    """The columns of ``row`` followed by the added ones, which win where names clash."""
    taken = {a.lower() for a in added}
    kept = [f.name for f in df.schema["row"].dataType.fields if f.name.lower() not in taken]
    return df.select(*[F.col("row").getField(c).alias(c) for c in kept], *added)


def short_batches(df: DataFrame, rows: int = 500) -> DataFrame:
    """``df``, after making sure that Python tasks get at most ``rows`` rows at a time.

    Texts can be long, and Spark's default of 10,000 rows a batch is held several times over by
    every task.  A session that already has a smaller setting keeps it.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(setting)) <= rows:
        df.sparkSession.conf.set(setting, rows)
    return df


def hinted(ids: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``ids``, a narrow table, marked for broadcast if it was counted to be small; else joins shuffle."""
    return F.broadcast(ids) if ids.count() <= most_rows else ids


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def with_offset(df: DataFrame, group: Sequence[str], order: Sequence[str], size: Column, name: str,
                slice_rows: int = 2000) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows of the same group that come before.

    With ``size = 1`` this numbers the rows of each group from 0 without gaps.  The order within
    a group is pseudorandom but fixed by the values of ``order``.  A group is cut into hash
    slices of about ``slice_rows`` rows, summed on their own and joined with the totals of the
    slices before them, so that even a group holding most rows is spread over many tasks.
    ``df`` is read twice and should be a scan or a saved table.
    """
    slices = 1 + df.count() // slice_rows
    cut = df.withColumns({"_group": F.struct(*group) if group else F.struct(F.lit(0)),
                          "_slice": F.pmod(F.xxhash64(*order), F.lit(slices)), "_size": size.cast("bigint")})
    totals = cut.groupBy("_group", "_slice").agg(F.sum("_size").alias("_total"))
    earlier = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("_group", "_slice", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_group", "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = cut.join(before, ["_group", "_slice"])
    return placed.withColumn(name, F.col("_before") + F.coalesce(F.sum("_size").over(inside), F.lit(0))).drop(
        "_group", "_slice", "_size", "_before")
