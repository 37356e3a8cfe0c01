"""Weighted rendezvous hashing of records over shards.

Every record draws one exponential variate a shard, at a rate that is the shard's weight, from a
hash of its key and the shard's number.  The shard with the smallest draw holds the record.  A
shard's chance is its weight's share, and a further shard only takes the records for which its
own draw is the smallest: no record moves between the shards there were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestats.llm.rows import pack, unpack, with_offset


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that holds ``key``; a shard of weight 0 gets nothing.

    Rows with equal keys share a shard, and so do rows whose key is NULL.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a weight above 0")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
            draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0]).getField("shard")


def shard_records(records: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """Every record with its ``shard`` and its ``slot``, numbered from 0 without gaps in each shard.

    Only key and weights decide on the shard, so a rerun, or a table with other rows added, gives
    the same one.  Slots follow a fixed pseudorandom order and change when rows are added.  Added
    columns replace input columns of the same name; an empty table gives an empty result.
    """
    rows = pack(records, key=F.col(f"`{key}`"))
    rows = rows.withColumn("shard", rendezvous_shard(F.col("key"), weights))
    ties = rows.withColumn("tie", F.xxhash64("row"))
    return unpack(with_offset(ties, ["shard"], ["key", "tie"], F.lit(1), "slot"), "shard", "slot")
