"""Text quality by the perplexity of an n-gram model of trusted text.

An interpolated modified Kneser-Ney model over characters learns what trusted text looks like.  A
text is rejected when its perplexity is above what nearly all trusted texts of its language have.

The tables of counts grow with the corpus, so no task holds them whole.  The model is a table cut
into shards, and documents lie in blocks.  A block asks every shard once for all its distinct
n-grams; the shards answer with their probabilities, and the block scores its texts with them.
The number of shards follows the size of the model, and copies of a shard answer teams of blocks,
so requests grow with the corpus and no faster.

An n-gram is one 64-bit integer: a leading 1, then ``BITS`` bits a character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestats.llm.letters import code_points
from tablestats.llm.rows import hinted, pack, short_batches, unpack
from tablestats.sources.workspace import saved_table

#: Characters of an n-gram, and bits of each; code points with the same last bits are one symbol.
ORDER, BITS = 4, 15
#: UTF-8 bytes of text in a block, on average.
BLOCK_BYTES = 16_000_000
#: n-grams of the model in a shard, on average, and the blocks whose whole requests one task answers.
SHARD_GRAMS, TEAM_BLOCKS = 500_000, 16
#: One trusted text in this many is not learned from, but sets the limits.
HELD_OUT = 5
#: n-grams are dealt to shards by their remainder of this prime.
_PRIME = 1_000_000_007


def grams(text: str) -> np.ndarray:
    """The n-gram that ends at each character of the text, and the one at its end."""
    symbols = np.zeros(ORDER + (n := len(codes := code_points(text))), np.int64)
    symbols[ORDER - 1 : -1] = codes & ((1 << BITS) - 1)
    out = np.ones(n + 1, np.int64)
    for i in range(ORDER):
        out = out << BITS | symbols[i : i + n + 1]
    return out


def last_symbols(gram: np.ndarray, k: int) -> np.ndarray:
    """The n-grams of the last ``k`` characters."""
    return gram & ((1 << BITS * k) - 1) | 1 << BITS * k


def distinct_grams(texts: Iterator[str], together: int = 2_000_000) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts, ascending, and how often each occurs."""
    found, counts, waiting, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

    def merge() -> tuple[np.ndarray, np.ndarray]:
        new, n = np.unique(np.concatenate(waiting), return_counts=True) if waiting else (found[:0], counts[:0])
        both, where = np.unique(np.concatenate([found, new]), return_inverse=True)
        return both, np.bincount(where, np.concatenate([counts, n]), len(both)).astype(np.int64)

    for text in texts:
        waiting.append(grams(text))
        size += len(waiting[-1])
        if size > together:
            (found, counts), waiting, size = merge(), [], 0
    return merge()


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    gram, n = distinct_grams(text for batch in batches for text in batch["text"])
    yield pd.DataFrame({"gram": gram, "n": n})


def discounts(ones: int, twos: int, threes: int, fours: int) -> list[float]:
    """The discounts of modified Kneser-Ney for counts of 0, 1, 2 and 3 or more, from how many n-grams have each count."""
    if not (ones and twos and threes):
        return [0.0, 0.5, 0.75, 0.9]  # too few counts to estimate them
    y = ones / (ones + 2 * twos)
    found = [1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes]
    return [0.0, *(min(max(d, 0.05), i + 0.95) for i, d in enumerate(found))]


def kneser_ney(texts: DataFrame) -> DataFrame:
    """``gram, share, rest``: the model of the column ``text``, with n-grams of all orders.

    ``share`` is the discounted share that the last character has after those before it, and
    ``rest`` what discounts left, after this n-gram, to the model one order lower.  Below the
    highest order an n-gram counts the different characters seen before it.
    """
    level = texts.mapInPandas(_count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    seen = level = saved_table(level.withColumn("k", F.lit(ORDER)), "grams")
    for k in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << BITS * k) - 1)).bitwiseOR(F.lit(1 << BITS * k))
        level = level.groupBy(shorter.alias("gram")).agg(F.count(F.lit(1)).alias("n")).withColumn("k", F.lit(k))
        seen = seen.unionByName(level)
    seen = saved_table(seen, "all-grams")
    rare = {r.k: discounts(*r[1:]) for r in seen.groupBy("k").agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).collect()}
    table = F.array(*[F.array(*[F.lit(d) for d in rare.get(k, [0.0] * 4)]) for k in range(1, ORDER + 1)])
    off = F.element_at(F.element_at(table, F.col("k")), F.least(F.col("n"), F.lit(3)).cast("int") + 1)
    seen = seen.withColumns({"off": off, "context": F.shiftright("gram", BITS)})
    contexts = seen.groupBy("context").agg(F.sum("n").alias("total"), F.sum("off").alias("taken"))
    shares = seen.join(contexts, "context").select("gram", ((F.col("n") - F.col("off")) / F.col("total")).alias("share"), F.lit(None).cast("double").alias("rest"))
    rests = contexts.select(F.col("context").alias("gram"), F.lit(None).cast("double").alias("share"), (F.col("taken") / F.col("total")).alias("rest"))
    return shares.unionByName(rests).groupBy("gram").agg(F.coalesce(F.max("share"), F.lit(0.0)).alias("share"), F.coalesce(F.max("rest"), F.lit(1.0)).alias("rest"))


def log_probabilities(gram: np.ndarray, known: np.ndarray, share: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Log probability of the last character of each n-gram, from the model's values for ``known``, ascending.

    ``known`` holds the n-grams with all their shorter forms (see ``needed``).
    """
    chance = np.full(len(gram), 0.5**BITS)
    for k in range(1, ORDER + 1):
        short = last_symbols(gram, k)
        chance = share[np.searchsorted(known, short)] + rest[np.searchsorted(known, short >> BITS)] * chance
    return np.log(chance)


def needed(gram: np.ndarray) -> np.ndarray:
    """All n-grams whose values the probabilities of ``gram`` depend on, ascending."""
    short = [np.unique(last_symbols(gram, k)) for k in range(1, ORDER + 1)]
    return np.unique(np.concatenate(short + [s >> BITS for s in short]))


def _ask(shards: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For ``applyInPandas``: one row a shard with the n-grams that a block needs from it.

    A shard gets a part of each block's n-grams, so with more shards a team has more blocks.
    """

    def ask(block: pd.DataFrame) -> pd.DataFrame:
        gram = needed(distinct_grams(block["text"])[0])
        shard = gram % _PRIME % shards
        gram = gram[np.argsort(shard, kind="stable")]
        parts = np.split(gram, np.cumsum(np.bincount(shard, minlength=shards))[:-1])
        asked = [(i, p.tobytes()) for i, p in enumerate(parts) if len(p)]
        return pd.DataFrame(asked, columns=["shard", "grams"]).assign(block=(own := block["block"].iloc[0]), team=own // (TEAM_BLOCKS * shards))

    return ask


def _answer(asked: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    """For a cogroup by shard: the values of all n-grams asked for; those never seen have share 0 and rest 1."""
    model = model.sort_values("gram")
    gram = np.append(model["gram"].to_numpy(np.int64), np.iinfo(np.int64).max)
    values = np.append(model[["share", "rest"]].to_numpy(np.float32), np.float32([[0, 1]]), axis=0)
    answers = []
    for raw in asked["grams"]:
        wanted = np.frombuffer(raw, np.int64)
        at = np.searchsorted(gram, wanted)
        answers.append(values[np.where(gram[at] == wanted, at, len(gram) - 1)].tobytes())
    return pd.DataFrame({"block": asked["block"], "grams": asked["grams"], "values": answers})


def _score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """For a cogroup by block: the mean negative log probability of a character in each text."""
    known = np.frombuffer(b"".join(answers["grams"]), np.int64)
    values = np.frombuffer(b"".join(answers["values"]), np.float32).reshape(-1, 2)
    order = np.argsort(known)
    known, values = known[order], values[order].astype(float)
    whole = known[known >> BITS * ORDER == 1]
    logs = log_probabilities(whole, known, values[:, 0], values[:, 1])
    return pd.DataFrame({"mark": block["mark"], "surprise": [-logs[np.searchsorted(whole, grams(t))].mean() for t in block["text"]]})


def surprises(texts: DataFrame, model: DataFrame) -> DataFrame:
    """``mark, surprise`` of every row of ``mark, text``: the mean negative log probability of a character.

    ``texts`` has no NULL.  It is shuffled once: Spark reuses that exchange for the second use.
    ``model`` is a saved table.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, shards = 1 + size // BLOCK_BYTES, 1 + model.count() // SHARD_GRAMS
    teams = F.sequence(F.lit(0), F.lit((parts - 1) // (TEAM_BLOCKS * shards)))
    blocks = texts.select("mark", "text", F.pmod(F.xxhash64("mark"), F.lit(parts)).cast("int").alias("block"))
    asked = blocks.groupBy("block").applyInPandas(_ask(shards), "shard int, grams binary, block int, team int")
    known = model.withColumns({"shard": (F.col("gram") % F.lit(_PRIME) % F.lit(shards)).cast("int"), "team": F.explode(teams)})
    answers = asked.groupBy("shard", "team").cogroup(known.groupBy("shard", "team")).applyInPandas(_answer, "block int, grams binary, values binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(_score, "mark string, surprise double")


def surprise_floor(surprise: Column, text: Column) -> Column:
    """The lowest surprise that the text's source may have, as far as its length tells.

    A mean over few characters strays from its source's by about one part in the root of their
    number; without this allowance, good short texts would be rejected.
    """
    return surprise - F.lit(3.0) / F.sqrt(F.length(text) + F.lit(1))


def quality_limits(trusted: DataFrame, share: float = 0.999, margin: float = 1.05) -> DataFrame:
    """``lang, limit`` from ``lang, floor`` of trusted texts: the largest accepted floor.

    It is the given quantile of the language, with a margin.  The row with a NULL ``lang`` holds
    the limit over all trusted texts, for languages without any.
    """
    limit = F.lit(margin) * F.percentile_approx("floor", F.lit(share), F.lit(100_000))
    known = trusted.filter("floor is not null")
    return known.filter("lang is not null").groupBy("lang").agg(limit.alias("limit")).unionByName(
        known.agg(limit.alias("limit")).select(F.lit(None).cast("string").alias("lang"), "limit"))


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with ``perplexity, perplexity_limit, accepted``.

    The documents whose key is in ``trusted_ids`` are the trusted text.  The model learns from four
    fifths of them, and the others set the limits.  A text is accepted if the floor of its surprise
    is within its language's limit.  The limit is given as the perplexity at which a text of that
    length is rejected.  NULL and empty texts are rejected; without trusted text nothing is.  Added
    columns replace input columns of the same name.
    """
    ids = hinted(trusted_ids.select(F.col(f"`{key}`").alias("key")).filter("key is not null").distinct())
    mark = F.md5(F.concat_ws(" ", F.length("text"), F.col("text"), F.col(f"`{key}`").cast("string")))
    rows = pack(short_batches(docs), key=F.col(f"`{key}`"), text=F.col("text"), lang=F.col("lang"), mark=mark)
    texts = rows.select("key", "mark", "text", "lang").filter("text is not null")
    trusted, held_out = texts.join(ids, "key", "left_semi"), F.pmod(F.xxhash64("key"), F.lit(HELD_OUT)) == 0
    found = surprises(texts.select("mark", "text"), saved_table(kneser_ney(trusted.filter(~held_out).select("text")), "model"))
    found = saved_table(found, "surprises").groupBy("mark").agg(F.min("surprise").alias("s"))
    found = hinted(saved_table(found, "scores"))
    limits = quality_limits(trusted.filter(held_out).join(found, "mark").select("lang", surprise_floor(F.col("s"), F.col("text")).alias("floor")))
    by_lang = {r.lang: r.limit for r in limits.collect()}
    limit = F.lit(by_lang.pop(None, None)).cast("double")
    if by_lang:
        pairs = [F.lit(x) for lang, value in sorted(by_lang.items()) for x in (lang, value)]
        limit = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col("lang")), limit)
    scored = rows.join(found, "mark", "left").withColumn("limit", limit)
    within = F.col("limit").isNull() | (surprise_floor(F.col("s"), F.col("text")) <= F.col("limit"))
    scored = scored.withColumns({
        "perplexity": F.exp("s"), "accepted": F.coalesce((F.length("text") > 0) & within, F.lit(False)),
        "perplexity_limit": F.exp(F.col("limit") + F.lit(3.0) / F.sqrt(F.length("text") + F.lit(1)))})
    return unpack(scored, "perplexity", "perplexity_limit", "accepted")
