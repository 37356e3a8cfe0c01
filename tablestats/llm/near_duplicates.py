"""Near-duplicate documents: DartMinHash signatures, banded buckets and exact comparison.

Darts are thrown at a plane over every element of a weighted set: one axis is weight, the other
rank.  Hashes of the element decide where its darts fall, so sets that share an element share its
darts, as far as its weight reaches.  Each dart belongs to one coordinate of the signature, which
keeps its dart of lowest rank.  Two sets agree on a coordinate with a chance equal to their
weighted Jaccard similarity, and nearly all elements of a large set need no dart at all.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestats.llm.embeddings import local_roots
from tablestats.llm.rows import hinted, pack, short_batches, unpack
from tablestats.operators.graph import connected_components
from tablestats.sources.workspace import saved_table

SHINGLE_WORDS = 5
#: Similarity from which documents are near duplicates, as a fraction: 4/5.
LIKE, OF = 4, 5
BANDS, BAND_ROWS = 20, 4
#: Most texts on either side of one comparison task.
TILE = 1024
_ODD, _OTHER = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9
_SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(_OTHER)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2^64."""
    both = []
    for base in (_ODD, pow(_ODD, -1, 1 << 64)):
        out = np.ones(n, np.uint64)
        out[1:] = np.uint64(base)
        both.append(np.multiply.accumulate(out))
    return both[0], both[1]


def shingles(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the distinct runs of ``words`` words, sorted.

    A text with fewer words has one shingle, all of them; a text without words has none.
    """
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACES[raw], [True])).astype(np.int8)))
    first, end = edges[::2], edges[1::2]
    if not len(first):
        return np.zeros(0, np.uint64)
    power, inverse = _powers(1 << max(10, int(len(raw)).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * inverse[: len(raw)], dtype=np.uint64)))
    word = mixed((sums[end] - sums[first]) * power[first])
    n = max(1, len(word) - words + 1)
    run = np.zeros(n, np.uint64)
    for i in range(min(words, len(word))):
        run = run * np.uint64(_ODD) + word[i : i + n]
    return np.unique(mixed(run))


@cache
def _dart_counts(area: float) -> np.ndarray:
    """Cumulative chances of 0, 1, 2, ... darts in a cell, as 64-bit integers."""
    chance, total, out = np.exp(-area), 0.0, []
    for i in range(int(4 * area) + 24):
        total += chance
        out.append(min(total, 1.0))
        chance *= area / (i + 1)
    return (np.array(out) * (2.0**64 - 4096)).astype(np.uint64)


def dart_minhash(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The signature of a weighted set: for each of ``size`` coordinates its dart of lowest rank.

    Ranks are searched in cells that double in width, from the lowest, until every coordinate has a
    dart.  Weights are cut into cells [0, 1), [1, 2), [2, 4) and so on.  An element with a weight of
    0 has no dart.  The elements have to be distinct, and one weight above 0.
    """
    signature, open_, low, high, level = np.zeros(size, np.uint64), np.ones(size, bool), 0.0, 1 / 64, 0
    while open_.any():
        darts, ranks = [], []
        bottom, top, band = 0.0, 1.0, 0
        while (inside := weights > bottom).any():
            cell = mixed(elements[inside] + np.uint64((level * 64 + band + 1) * _ODD % (1 << 64)))
            many = np.searchsorted(_dart_counts((high - low) * (top - bottom)), cell, side="right")
            hit = many > 0
            reach = np.repeat(weights[inside][hit], many[hit])
            number = np.arange(int(many.sum())) - np.repeat(np.cumsum(many[hit]) - many[hit], many[hit])
            dart = mixed(np.repeat(cell[hit], many[hit]) * np.uint64(_OTHER) + number.astype(np.uint64))
            place = mixed(dart + np.uint64(_ODD))
            at = bottom + (top - bottom) * (place & np.uint64(0xFFFFFFFF)) / 2.0**32
            darts.append(dart[at < reach])
            ranks.append((place >> np.uint64(32))[at < reach])
            bottom, top, band = top, 2 * top, band + 1
        dart, rank = np.concatenate(darts), np.concatenate(ranks)
        order = np.lexsort((dart, rank))[::-1]  # the lowest rank is written last, and stays
        lowest = np.zeros(size, np.uint64)
        found = np.zeros(size, bool)
        where = (dart[order] % np.uint64(size)).astype(int)
        lowest[where], found[where] = dart[order], True
        signature[open_ & found] = lowest[open_ & found]
        open_ &= ~found
        low, high, level = high, 2 * high, level + 1
    return signature


def band_keys(text: str | None) -> np.ndarray:
    """One 64-bit key for each band of the text's signature; none for a text without words."""
    found = shingles(text or "")
    if not len(found):
        return np.zeros(0, np.int64)
    rows = dart_minhash(found, np.ones(len(found)), BANDS * BAND_ROWS).reshape(BANDS, BAND_ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = mixed(key * np.uint64(_ODD) + rows[:, i])
    return key.view(np.int64)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _bands(texts: pd.Series) -> pd.Series:
    return pd.Series([band_keys(t) for t in texts], dtype=object)


@F.pandas_udf(T.BinaryType())
def _shingle_set(texts: pd.Series) -> pd.Series:
    return pd.Series([shingles(t).tobytes() for t in texts], dtype=object)


def alike(left: list[np.ndarray], right: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of sets with a similarity of 4/5 or more, from a left and a right list.

    With one list, its sets are paired with each other.  The sizes of all intersections are one
    matrix product, over those elements that more than one set has.
    """
    sets, n = left + (right or []), len(left)
    sizes = np.array([len(x) for x in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    first, second = slice(0, n), slice(0, n) if right is None else slice(n, None)
    both = np.zeros((n, len(sets[second])), np.float32)
    width = max(256, (1 << 22) // len(sets))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        has = np.zeros((len(sets), width), np.float32)
        has[row[part], column[part] - low] = 1
        both += has[first] @ has[second].T
    i, j = np.nonzero(OF * both >= LIKE * (sizes[first][:, None] + sizes[second][None, :] - both))
    return (i[i < j], j[i < j]) if right is None else (i, j + n)


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """For ``applyInPandas``: link each text of a task with the first that links connect it to."""
    ids, roots = [], []
    for _, texts in group.sort_values(["part", "slice"]).groupby("part", sort=False):
        sets = [np.frombuffer(x, np.uint64) for x in texts["set"]]
        n = int((texts["slice"] == texts["i"]).sum())
        crossed = texts["i"].iloc[0] != texts["j"].iloc[0]
        a, b = alike(sets[:n], sets[n:]) if crossed and 0 < n < len(sets) else alike(sets) if not crossed else (np.zeros(0, int),) * 2
        root, own = local_roots(len(sets), a, b), texts["id"].to_numpy()
        moved = root != np.arange(len(sets))
        ids.append(own[moved])
        roots.append(own[root[moved]])
    return pd.DataFrame({"id": np.concatenate(ids), "root": np.concatenate(roots)})


def links_within(parts: DataFrame, texts: DataFrame) -> DataFrame:
    """``id, root``: links that connect all near duplicates within the parts of ``id, part``.

    ``texts`` has ``id, text``; an id may be in several parts.  A large part is cut into slices, and each two slices are one task;
    small parts share tasks.  A task returns at most one link a text.
    """
    sizes = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    known = saved_table(parts.join(sizes, "part"), "parts")
    tasks = 1 + known.count() // TILE
    sets = texts.join(hinted(known.select("id")), "id", "left_semi").select("id", _shingle_set("text").alias("set"))
    slices = F.ceil(F.col("n") / TILE).cast("int")
    cut = known.withColumn("slice", F.pmod(F.xxhash64("id"), slices).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
    dealt = cut.select("id", "part", "slice", F.least("slice", "other").alias("i"), F.greatest("slice", "other").alias("j"),
                       F.when(F.col("n") > TILE, F.col("part")).otherwise(F.pmod(F.xxhash64("part"), F.lit(tasks))).alias("task"), (F.col("n") > TILE).alias("large"))
    kind = parts.schema["id"].dataType.simpleString()
    full = dealt.join(sets.dropDuplicates(["id"]), "id")
    return saved_table(full.groupBy("large", "task", "i", "j").applyInPandas(_compare, f"id {kind}, root {kind}"), "links")


def comparison_groups(placed: DataFrame, buckets: DataFrame) -> DataFrame:
    """``id, part``: groups of texts to compare, which hold every two texts of a bucket together.

    ``placed`` has ``id, bucket`` and ``buckets`` has ``bucket, n, hub``: the number of texts of each shared bucket,
    and one of them.  Texts that buckets connect, directly or through others, are one group.  But a long chain of half-alike
    texts would be far more pairs than its buckets hold, so there each bucket is a group of its own.
    """
    member = placed.join(buckets, "bucket")
    parts = connected_components(member.select("id", "hub"), "id", "hub").select(F.col("vertex").alias("id"), F.xxhash64("component").alias("part"))
    sizes = parts.groupBy("part").agg(F.count(F.lit(1)).cast("double").alias("texts")).filter(F.col("texts") > TILE)
    held = buckets.join(parts.withColumnRenamed("id", "hub"), "hub").groupBy("part").agg(F.sum(F.col("n").cast("double") * F.col("n")).alias("pairs"))
    chains = hinted(saved_table(sizes.join(held, "part").filter("pairs < texts * texts").select("part"), "chains"))
    chained = parts.join(chains, "part", "left_semi").select("id")
    return parts.join(chains, "part", "left_anti").select("id", "part").unionByName(member.join(chained, "id", "left_semi").select("id", F.col("bucket").alias("part")))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, class_id, kept`` of every document with a key.

    Documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more are linked,
    and a class is all that links connect.  ``class_id`` is its smallest key, and ``kept`` marks
    the document that has it.  Equal texts are always in one class, also those without words.  A
    NULL text is in a class of its own.  Keys should be unique: texts that share a key count as
    linked.

    Equal texts are compared once.  Texts that share a bucket are compared exactly (see
    ``comparison_groups``).
    """
    rows = short_batches(docs).select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text")).filter("id is not null")
    signed = saved_table(rows.select("id", F.coalesce(F.md5("text"), F.concat(F.lit("id "), F.col("id").cast("string"))).alias("same"), _bands("text").alias("bands")), "signatures")
    first = saved_table(signed.groupBy("same").agg(F.min_by("bands", "id").alias("bands"), F.min("id").alias("first")), "texts")
    placed = first.select(F.col("first").alias("id"), F.explode("bands").alias("bucket"))
    shared = saved_table(placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("hub")).filter("n > 1"), "buckets")
    links = links_within(comparison_groups(placed, shared), rows)
    classes = connected_components(links, "id", "root")

    named = signed.select("id", "same").join(first.select("same", "first"), "same").join(classes.withColumnRenamed("vertex", "first"), "first", "left")
    named = named.select("id", F.coalesce("component", "first").alias("class_id"))
    return named.select(F.col("id").alias(key), "class_id", (F.col("id") == F.col("class_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that have an earlier near duplicate by key.

    Rows with a NULL key stay, and of rows that repeat a kept key one stays.
    """
    classes = near_duplicate_classes(docs, key, text)
    gone = saved_table(classes.filter("not kept").select(F.col(key).alias("key")).distinct(), "dropped")
    repeated = saved_table(classes.groupBy(F.col(key).alias("key")).count().filter("count > 1").select("key"), "repeated")
    rows = pack(docs, key=F.col(f"`{key}`")).join(hinted(gone), "key", "left_anti")
    once = rows.join(hinted(repeated), "key", "left_anti")
    return unpack(once.unionByName(rows.join(hinted(repeated), "key", "left_semi").dropDuplicates(["key"])))
