"""Finding, for each document, the earlier one that holds most of its text.

The measure is containment: the share of a document's shingles that another document also holds.
Unlike Jaccard similarity it doesn't fall when the other document is much longer, so signatures that
estimate Jaccard similarity miss such pairs.

A document is looked up by a sample of its runs of characters.  The quarter of them that most documents hold is left
out, because it would match nearly everything.  In a small corpus the runs are the shingles themselves: of the others, a
document that holds half of all shingles still holds a third at least, so a sample of ``SAMPLE`` shows it but for a chance of
about one in a thousand, whatever the texts are.

The larger a corpus is, the more documents hold any one shingle, and looking them all up would take time with the square of
the corpus.  The runs are therefore as long as it takes for most of them to be in few documents.  Text that was taken over in
passages has long runs in common too; only half-alike texts with a change every dozen characters may then be missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablestats.functions.names import col, cols
from tablestats.functions.shingle_sets import common_and_own, hashed_runs, hashed_shingles
from tablestats.llm.rows import short_batches
from tablestats.operators.similarity import large_groups, with_both_texts
from tablestats.operators.table import numbered, shuffle_partitions
from tablestats.sources.workspace import saved_table

#: Runs that a document is looked up by, and the share of its runs they are drawn from.
SAMPLE, DRAWN_FROM = 64, 0.75
ASKED = round(SAMPLE / DRAWN_FROM)
#: A run is common if more texts than this hold it.
COMMON = 32
#: Runs are counted if their hash is in this part of all hashes, and short texts' shingles by so many buckets of hashes.
COUNTED, BUCKET_BITS = 1 / 512, 20


def distinct_texts(docs: DataFrame, order: Sequence[str], k: int, doc_id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """``(members, texts)``: each document with the first one of equal text, and these texts.

    ``members`` has ``id, place, first``, where ``place`` is the struct of the order columns and the id.  ``texts`` has
    ``doc_id, place, text``: here ``doc_id`` is the number of the text in that order.
    """
    place = F.struct(*cols(order), col(doc_id).alias("id"))
    rows = docs.filter(F.length(col(text)) >= k).select(col(doc_id).alias("id"), place.alias("place"), F.sha2(col(text), 256).alias("same"), col(text).alias("text"))
    rows = rows.repartition(shuffle_partitions(docs), "id").dropDuplicates(["id"])
    keyed = saved_table(rows.select("id", "place", "same"), "copies")
    members = keyed.join(keyed.groupBy("same").agg(F.min("place").alias("first")), "same").select("id", "place", "first")
    firsts = numbered(members.filter("place = first").select("id", "place"), [F.col("place").asc()], "doc_id")
    return members, saved_table(rows.select("id", "text").join(firsts, "id").select("doc_id", "place", "text"), "distinct-texts")


def telling_length(texts: DataFrame, k: int) -> int:
    """The least length, from ``k`` on, at which three quarters of all runs aren't common."""
    lengths, most = [k, k * 3 // 2, 2 * k, 3 * k], np.uint64(int(COUNTED * 2**64))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n in lengths:
                found = [np.unique(h[h < most]) for h in (hashed_runs(t, n) for t in batch["text"])]
                yield pd.DataFrame({"length": n, "h": np.concatenate(found).view(np.int64)})

    holders = texts.select("text").mapInPandas(counted, "length int, h bigint").groupBy("length", "h").agg(F.count(F.lit(1)).alias("f"))
    common = F.sum(F.when(F.col("f") > COMMON, F.col("f")).otherwise(0)) * 4 > F.sum("f")
    too_short = {r.length for r in holders.groupBy("length").agg(common.alias("common")).collect() if r.common}
    return next((n for n in lengths if n not in too_short), lengths[-1])


def lookup_keys(texts: DataFrame, k: int, length: int) -> DataFrame:
    """``id, h, asked``: the hashed runs of each text; ``asked`` is 0, or for a run that the text is looked up by, their number.

    Texts too short for runs of ``length`` are looked up by their shingles.  Of the other texts' shingles,
    only those that may be among these are returned.
    """
    short, sc = 4 * length if length > k else 0, texts.sparkSession.sparkContext
    shift = np.uint64(64 - BUCKET_BITS)

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [hashed_shingles(t, k)[:ASKED] >> shift for t in batch["text"]]
            yield pd.DataFrame({"b": np.unique(np.concatenate(found)).astype(np.int32)})

    wanted = np.zeros(1 << BUCKET_BITS, bool)
    if short:
        wanted[texts.filter(F.length("text") < short).select("text").mapInPandas(buckets, "b int").distinct().toPandas()["b"].to_numpy(np.int64)] = True
    wanted = sc.broadcast(wanted)

    def keys(text: str) -> np.ndarray:
        # The last seven bits of a key hold `asked`.  The smallest hashes are a random sample of the text's runs.
        by_shingles = len(text) < short
        own = hashed_shingles(text, k if by_shingles else length) & ~np.uint64(127)
        own[:ASKED] |= np.uint64(min(len(own), ASKED))
        if by_shingles or not short:
            return own.view(np.int64)
        others = hashed_shingles(text, k)
        return np.concatenate((own, others[wanted.value[others >> shift]] & ~np.uint64(127))).view(np.int64)

    @F.pandas_udf("array<bigint>")
    def all_keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([keys(t) for t in batch], dtype=object)

    keyed = texts.select(F.col("doc_id").alias("id"), F.explode(all_keys("text")).alias("key"))
    return keyed.select("id", F.shiftright("key", 7).alias("h"), F.col("key").bitwiseAND(F.lit(127)).cast("int").alias("asked"))


def likely_sources(texts: DataFrame, k: int, least: float) -> DataFrame:
    """``id1, id2``: pairs of texts, the second earlier, where it may hold a share ``least`` of the first one's shingles."""
    texts = short_batches(texts.repartition(shuffle_partitions(texts), "doc_id"))
    length = telling_length(texts, k)
    by_run = Window.partitionBy("h")
    holders = lookup_keys(texts, k, length).withColumns({"f": F.count(F.lit(1)).over(by_run), "_most": F.max("asked").over(by_run)})
    held = saved_table(holders.filter("f > 1 and _most > 0").drop("_most"), "shared-runs")
    # Runs of no other text are the rarest, so they take the first ranks and can't be found anywhere.
    by_rarity = Window.partitionBy("id").orderBy("f", "h")
    whole = by_rarity.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rank = F.col("asked") - F.count(F.lit(1)).over(whole) + F.row_number().over(by_rarity)
    asked = held.filter("asked > 0").withColumn("rank", rank).filter(F.col("rank") <= F.ceil(F.lit(DRAWN_FROM) * F.col("asked")))
    # A hot run's holders are cut into slices, and each of them meets all that ask for it.
    large = large_groups(held, ["h"])
    slices = F.coalesce("slices", F.lit(1))
    asked = asked.select(F.col("id").alias("id1"), "h", "asked").join(large, "h", "left").withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1))).drop("slices")
    found = held.select("h", F.col("id").alias("id2")).join(large, "h", "left")
    found = found.withColumn("slice", F.pmod(F.xxhash64("id2"), slices).cast("int")).drop("slices")
    matches = asked.join(found, ["h", "slice"]).filter("id2 < id1").groupBy("id1", "id2").agg(F.count(F.lit(1)).alias("m"), F.first("asked").alias("asked"))
    expected = F.col("asked") * F.lit(least - (1 - DRAWN_FROM))
    # Longer runs are hit by more of the changes, but unlike texts hardly ever share several.
    enough = expected - 3 * F.sqrt(expected) if length == k else F.least(F.lit(3.0), expected / 4)
    return matches.filter(F.col("m") >= enough).select("id1", "id2")


def share_held(own: str, other: str, k: int) -> Column:
    """The part of one text's shingles that another text also has."""

    @F.pandas_udf("double")
    def shares(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for first, second in pairs:
            sizes = [common_and_own(x, y, k) for x, y in zip(first, second)]
            yield pd.Series([both / ours for both, ours, _ in sizes], dtype=float)

    return shares(own, other)


def reused_text_sources(docs: DataFrame, order: Sequence[str], k: int = 8, least: float = 0.5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, source_id, share``: the earlier document that holds most of each document's shingles.

    ``share`` is the exact part of the document's distinct shingles that the source also has, at least ``least``, which
    must be above ``1 - DRAWN_FROM``.  Documents lie in the order of the columns ``order``, then of their id;
    of sources with equal shares the first counts.  Rows that repeat an id are one document.  NULL texts and
    those shorter than ``k`` take no part, and documents without such a source have no row.

    Equal texts are compared once, and a later copy always has a source with share 1.
    """
    members, texts = distinct_texts(docs, order, k, doc_id, text)
    both = short_batches(with_both_texts(likely_sources(texts, k, least), texts))
    shares = both.select("id1", "id2", share_held("t1", "t2", k).alias("share")).filter(F.col("share") >= least)
    best = shares.groupBy("id1").agg(F.min(F.struct((-F.col("share")).alias("less"), "id2")).alias("best"))
    first, source = (texts.select(F.col("doc_id").alias(i), F.col("place").alias(p)) for i, p in (("id1", "own"), ("id2", "before")))
    best = best.select("id1", "best.*").join(first, "id1").join(source, "id2").select(F.col("own.id").alias("first_id"), F.struct("less", "before").alias("best"))
    linked = members.join(best, F.col("first.id") == F.col("first_id"), "left")
    later = F.col("place") > F.col("first")
    within = F.struct(F.lit(-1.0).alias("less"), F.col("first").alias("before"))
    # A copy's own first upload holds all of it, so only a source that does too, and is earlier, comes before that.
    chosen = F.when(later, F.least(within, F.coalesce("best", within))).otherwise(F.col("best"))
    return linked.withColumn("chosen", chosen).filter("chosen is not null").select(F.col("id").alias(doc_id), F.col("chosen.before.id").alias("source_id"), (-F.col("chosen.less")).alias("share"))
