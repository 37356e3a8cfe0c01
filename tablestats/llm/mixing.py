"""Mixing sources to target weights, in blocks of a fixed number of words.

The texts of a source are laid end to end, in a fixed pseudorandom order, and cut into blocks.
Each output shard draws how many blocks it takes from every source from a multinomial
distribution.  The draws of a source are numbered over all shards, and a pseudorandom permutation
of its block numbers turns each number into a block; a source drawn more often than it has blocks
starts over with another permutation.  So shards are filled independently, no block repeats
before all blocks of its source were used, and a rerun gives the same mix.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablestats.llm.rows import WORD, with_offset, word_count
from tablestats.sources.workspace import saved_table

#: A source takes part with at most this many times its own words.
MOST_REPEATS = 3


def mixing_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float]) -> dict[str | None, float]:
    """Words that each source should give to a mix as large as all sources together.

    Targets are in proportion to the weights.  One above ``MOST_REPEATS`` times its source's size
    stops there, and the others share the excess by weight, until none is above.
    """
    targets = {s: 0.0 for s in sizes}
    left, rest = float(sum(sizes.values())), {s for s, n in sizes.items() if n > 0 and weights[s] > 0}
    while rest:
        share = left / sum(weights[s] for s in rest)
        full = {s for s in rest if weights[s] * share > MOST_REPEATS * sizes[s]}
        for s in full or rest:
            targets[s] = float(MOST_REPEATS * sizes[s]) if full else weights[s] * share
        if not full:
            break
        left -= sum(targets[s] for s in full)
        rest -= full
    return targets


def cycled_weights(sources: list[str | None], cycle: tuple[float, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Weights 1, 2, 3, repeating, over the sources by code point with NULL last."""
    ordered = sorted((s for s in sources if s is not None)) + [None] * (None in sources)
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def permuted(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``0 .. size - 1`` sends each index.

    A four-round Feistel network permutes the next power of four; results that fall outside are
    permuted again until they are inside, which keeps the map one to one.
    """
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            key = np.uint64((seed * 4 + turn) * 0x9E3779B97F4A7C15 % (1 << 64))
            mixed = (right + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9) ^ key
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = out >= np.uint64(size)
    return out.astype(np.int64)


def block_quota(source: str | None, blocks: float, seed: int) -> int:
    """``blocks`` as a whole number: the nearest, but under half a block one with a chance of ``blocks``.

    So sources too small for a block of their own keep their share on average.  The chance is fixed
    by the source's name and ``seed``.
    """
    return max(round(blocks), int(zlib.crc32(f"{seed} {source}".encode()) < blocks * (1 << 32)))


def _draws(quota: np.ndarray, shard_blocks: int, seed: int):
    """For ``mapInPandas``: one row a shard and source with the number of blocks drawn."""
    total = int(quota.sum())

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                slots = min(shard_blocks, total - int(shard) * shard_blocks)
                n = np.random.default_rng([seed, int(shard)]).multinomial(slots, quota / total)
                yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(quota)), "drawn": n})[n > 0]

    return draw


def _slots(drawn: np.ndarray, quota: np.ndarray, blocks: np.ndarray, seed: int):
    """For ``mapInPandas``: turn each shard's draws into numbered slots with their blocks.

    Random totals differ a little from the quotas.  Draws beyond the quota of their source go, in
    order, to the sources that were drawn too rarely, so that every quota is met exactly.
    """
    short = np.maximum(quota - drawn, 0)
    spare_ends, short_ends = np.cumsum(np.maximum(drawn - quota, 0)), np.cumsum(short)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, source, n, before in zip(batch["shard"], batch["source_no"], batch["drawn"], batch["before"]):
                number, owner = np.arange(before, before + n), np.full(n, source)
                spare = number >= quota[source]
                if spare.any():
                    place = number[spare] - quota[source] + (spare_ends[source - 1] if source else 0)
                    to = np.searchsorted(short_ends, place, side="right")
                    owner[spare], number[spare] = to, drawn[to] + place - (short_ends[to] - short[to])
                block = np.empty(n, np.int64)
                epoch = number // blocks[owner]
                for s, e in set(zip(owner.tolist(), epoch.tolist())):
                    own = (owner == s) & (epoch == e)
                    block[own] = permuted(number[own] % blocks[s], int(blocks[s]), seed + 1000003 * s + e)
                yield pd.DataFrame({"shard": shard, "source_no": owner, "block": block, "draw": number})

    return fill


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, key: str = "doc_id", text: str = "text",
                source: str = "source", block_words: int = 256, shard_blocks: int = 8192, seed: int = 17) -> DataFrame:
    """The mix as pieces of documents: ``shard, source, block, draw, key, size, source_size, target, first_word, n_words``.

    A block is named by ``source, block, draw`` and consists of its pieces by ``first_word`` of the
    running text.  Every document has one more row, with ``shard`` NULL and ``n_words`` 0, that
    carries its size, so that documents outside the mix are seen too.  A NULL source is a source
    like any other.  Documents without words, with NULL text too, give no pieces.  Without
    ``weights`` the sources weigh 1, 2, 3, repeating.  The sizes of all sources, one number each,
    come to the driver.  Rows with equal keys are mixed like any others, but their pieces cannot be told apart.
    """
    spark = docs.sparkSession
    sized = saved_table(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"), word_count(F.col(f"`{text}`")).alias("size")), "sizes")
    sizes = {r.source: r.n for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    targets = mixing_targets(sizes, weights or cycled_weights(names))
    blocks = np.array([max(1, -(-sizes[s] // block_words)) for s in names], np.int64)
    # A source's last block is short, so a quota counts blocks of the source's mean length.
    quota = np.array([min(MOST_REPEATS * b, block_quota(s, targets[s] * b / max(1, sizes[s]), seed)) for s, b in zip(names, blocks)], np.int64)
    known = spark.createDataFrame([(i, s, sizes[s], targets[s]) for i, s in enumerate(names)],
                                  f"source_no int, source {docs.schema[source].dataType.simpleString()}, source_size bigint, target double")
    known = F.broadcast(known)  # a row a source, which the driver holds already
    told = sized.join(known, sized["source"].eqNullSafe(known["source"])).drop(known["source"])
    everyone = told.select(F.lit(None).cast("bigint").alias("shard"), "source", F.lit(None).cast("bigint").alias("block"),
                           F.lit(None).cast("bigint").alias("draw"), "key", "size", "source_size", "target",
                           F.lit(0).cast("bigint").alias("first_word"), F.lit(0).cast("bigint").alias("n_words"))
    if not quota.sum():
        return everyone
    shards = -(-int(quota.sum()) // shard_blocks)
    tasks = min(shards, 10_000)
    draws = saved_table(spark.range(0, shards, 1, tasks).mapInPandas(
        _draws(quota, shard_blocks, seed), "shard bigint, source_no int, drawn bigint"), "draws")
    drawn = np.zeros(len(names), np.int64)
    for r in draws.groupBy("source_no").agg(F.sum("drawn").alias("n")).collect():
        drawn[r.source_no] = r.n
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    numbered = draws.withColumn("before", F.coalesce(F.sum("drawn").over(earlier), F.lit(0)))
    slots = numbered.repartition(tasks, "shard").mapInPandas(_slots(drawn, quota, blocks, seed), "shard bigint, source_no int, block bigint, draw bigint")
    slots = saved_table(slots, "slots")  # the planner would take them for as few as the draws and broadcast them

    placed = with_offset(told.filter("size > 0"), ["source_no"], ["key", "size"], F.col("size"), "start")
    width = F.lit(block_words)
    cut = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / width), F.floor((F.col("start") + F.col("size") - 1) / width))))
    first = F.greatest(F.lit(0), F.col("block") * width - F.col("start"))
    end = F.least(F.col("size"), (F.col("block") + 1) * width - F.col("start"))
    pieces = cut.select("source_no", "source", "block", "key", "size", "source_size", "target",
                        first.cast("bigint").alias("first_word"), (end - first).cast("bigint").alias("n_words"))
    mix = slots.join(pieces, ["source_no", "block"])
    return mix.select(everyone.columns).unionByName(everyone)


def piece_text(text: Column, pieces: Column) -> Column:
    """The texts of ``pieces``, an array of structs with ``first_word`` and ``n_words``.

    White space stays with the word after it, and at the end of the text with the last word, so
    that the pieces of a whole text put together give the text.
    """
    words = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}(?:[\x20\x09-\x0D]+$)?"), F.lit(0))
    cut = lambda found: F.transform(pieces, lambda p: F.array_join(F.slice(found, (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")), ""))
    return F.transform(F.array(words), cut)[0]  # the text is split once, not once a piece
