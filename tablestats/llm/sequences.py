"""Packing documents into token sequences of one length, by the sum-of-squares rule.

For every possible gap, the number of open sequences with that gap is known.  A piece goes where the
sum of the squares of these numbers becomes smallest, so that no gap piles up and a fitting one is
nearly always at hand.  The rule needs no knowledge of the lengths to come.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestats.llm.rows import short_batches
from tablestats.llm.token_files import LETTER, WordEncoder
from tablestats.sources.workspace import saved_table

#: Pieces that are packed together in one task, on average.
GROUP_PIECES = 30_000
_NEVER = 1 << 40


class SpacedWordEncoder(WordEncoder):
    """Encodes texts with a tokenizer that lowers letters, drops white space and never merges across it."""

    @staticmethod
    def model_form(word: str) -> str:
        return word.lstrip(" ").lower()

    @staticmethod
    def folded(data: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        # A capital keeps its case before characters that may be marks, which compose with it first.  Each text ends in a NUL, so there is a next byte.
        capitals = np.flatnonzero((data >= 65) & (data <= 90))
        lowered = data.copy()
        lowered[capitals[kinds[capitals + 1] >= LETTER]] += 32
        return lowered


@cache
def encoder(path: str) -> SpacedWordEncoder:
    """One encoder a worker process, which keeps the words of earlier tasks."""
    return SpacedWordEncoder(path, most_words=500_000)


def token_pieces(text: Column, tokenizer: str, capacity: int, end_id: int = 0) -> Column:
    """An array of ``start, length, ids_crc32``: the ids of the whole text and ``end_id``, cut every ``capacity`` ids.

    ``tokenizer`` is the path of a tokenizer file that every executor has; its words must end at white space.
    The checksum is that of the ids as little-endian unsigned 32-bit integers.  A NULL text counts as empty.
    """
    kind = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}))

    @F.arrow_udf("array<struct<start: bigint, length: bigint, ids_crc32: bigint>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for at in range(0, len(texts), 500):
                ids, counts = encoder(tokenizer).encode([t or "" for t in texts[at : at + 500].to_pylist()], end_id)
                ids, ends = ids.astype("<u4"), np.cumsum(counts)
                for first, end in zip(ends - counts, ends):
                    found.append([(low - first, (part := ids[low : min(low + capacity, end)]).size, zlib.crc32(part)) for low in range(first, end, capacity)])
            yield pa.array(found, kind)

    return cut(text)


def pack_by_sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each length, placed in the given order.  Lengths are 1 to ``capacity``."""
    open_ = np.zeros(capacity + 1, np.int64)  # sequences by gap; full ones don't count
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        # A sequence that goes from gap g to g - size changes the sum by 2 * (open_[g - size] - open_[g] + 1),
        # by 1 less if it becomes full; a new one adds 2 * open_[capacity - size] + 1, or nothing if it is full.
        have = open_[size:capacity]
        change = np.where(have > 0, 2 * (open_[: capacity - size] - have + 1), _NEVER)
        if size < capacity and have[0]:
            change[0] -= 1
        gap = size + int(change.argmin()) if size < capacity else capacity
        if gap == capacity or change[gap - size] > 2 * open_[capacity - size] + 1:
            gap, sequence[i], used = capacity, used, used + 1
        else:
            sequence[i] = waiting[gap].pop()
            open_[gap] -= 1
        offset[i] = capacity - gap
        if gap > size:
            open_[gap - size] += 1
            waiting[gap - size].append(int(sequence[i]))
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int, length: str = "length", last_share: float = 0.2) -> DataFrame:
    """Add ``sequence_id, offset`` to a saved table of pieces with lengths from 1 to ``capacity``.

    A piece of full length is a sequence of its own.  The others are dealt at random to groups of about
    ``GROUP_PIECES``, each packed in one task; equal rows are dealt like any others.  In a group, the shortest
    pieces, a share of ``last_share``, come last and longest first: they close the gaps that are still open.
    """
    # The table is saved, so a task that runs again reads the same rows under the same numbers.
    marked = pieces.withColumn("mark", F.xxhash64(F.monotonically_increasing_id()))
    full = F.col(f"`{length}`") == capacity
    groups = 1 + pieces.filter(~full).count() // GROUP_PIECES
    shown = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("mark", ignore_index=True)
        sizes = group[length].to_numpy(np.int64)
        short = sizes <= np.quantile(sizes, last_share)
        order = np.concatenate([np.flatnonzero(~short), np.flatnonzero(short)[np.argsort(-sizes[short], kind="stable")]])
        group = group.iloc[order]
        sequence, offset = pack_by_sum_of_squares(sizes[order], capacity)
        return group.drop(columns=["mark", "group"]).assign(sequence_id=sequence + (int(group["group"].iloc[0]) << 32), offset=offset)

    mixed = marked.filter(~full).withColumn("group", F.pmod("mark", F.lit(groups))).groupBy("group").applyInPandas(pack, f"{shown}, sequence_id bigint, offset bigint")
    alone = pieces.filter(full).withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")})
    return mixed.unionByName(alone)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, key: str = "doc_id", text: str = "text", end_id: int = 0) -> DataFrame:
    """``key, piece, start, length, ids_crc32, sequence_id, offset`` of every piece of every document.

    Only documents of more than ``capacity`` ids are cut.  ``piece`` counts from 0, ``start`` is the number
    of the document's ids before it, and ``offset`` its place in the sequence, where pieces lie without gaps.
    A document has its text's ids and ``end_id``, so a NULL or empty text is a piece of one id.  Repeated rows
    and NULL keys are packed like any others; an empty table gives an empty result.
    """
    cut = short_batches(docs).select(F.col(f"`{key}`").alias("key"), F.posexplode(token_pieces(F.col(f"`{text}`"), tokenizer, capacity, end_id)).alias("piece", "p"))
    pieces = saved_table(cut.select("key", "piece", "p.*"), "pieces")
    return pack_pieces(pieces, capacity).withColumnRenamed("key", key)
