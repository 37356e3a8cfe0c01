"""Token streams and word counts over lines or documents.

Tokens come from :mod:`tablestats.functions.text`; exploding keeps each token's 0-based
position.  Counting is a partial (map-side) plus final hash aggregate, so a hot token costs
one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablestats.functions.names import col, cols
from tablestats.functions.text import DEFAULT_STOP_WORDS, document_token_array, line_token_array
from tablestats.sources.workspace import saved_table


def tokenize(df: DataFrame, text: str, keep: Sequence[str] = (), lines: bool = False) -> DataFrame:
    """One row per token: ``*keep, pos, word``; NULL text yields no rows.

    ``lines=True`` splits a line at single spaces after dropping one trailing CR; otherwise
    the text is a document split at spaces and line breaks.
    """
    arr = line_token_array(text) if lines else document_token_array(text)
    return df.select(*cols(keep), F.posexplode(arr).alias("pos", "word"))


def word_count(tokens: DataFrame, by: Sequence[str] = (), word: str = "word") -> DataFrame:
    """Occurrences per token (and per ``by`` keys)."""
    return tokens.groupBy(*cols(by), col(word)).agg(F.count(F.lit(1)).alias("n"))


def mask_stop_words(tokens: DataFrame, stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Replace each stop word (matched whole, case-sensitively) with NULL; keep every row."""
    return tokens.withColumn("word", F.when(~F.col("word").isin(list(stop_words)), F.col("word")))


def remove_stop_words(tokens: DataFrame, stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Drop stop-word tokens; the others keep their original positions."""
    return tokens.filter(~F.col("word").isin(list(stop_words)))


def stop_word_share(tokens: DataFrame, by: Sequence[str], stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Tokens, stop-word tokens and their share per ``by`` group."""
    stop = F.col("word").isin(list(stop_words))
    return (
        tokens.groupBy(*cols(by))
        .agg(F.count(F.lit(1)).alias("tokens"), F.count_if(stop).alias("stop_tokens"))
        .withColumn("share", F.try_divide(F.col("stop_tokens").cast("double"), F.col("tokens").cast("double")))
    )


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, ties to the smaller word, ranked 1..n."""
    order = [F.col("n").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "n")


def approx_distinct_words(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens (relative sd ``rsd``)."""
    return tokens.agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))


def keywords(docs: DataFrame, key: str, text: str, top: int = 10, stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """The ``top`` words by TF-IDF of each document: ``key, rank, word, tf, df, score``.

    ``score = tf * ln((N + 1) / (df + 1))``, rounded to 6 decimals, for ``tf`` occurrences in the document, ``df``
    documents with the word and ``N`` documents in all, empty ones included.  Equal scores rank by word.  Empty
    tokens and stop words are left out, as are documents with a NULL text.  Each key is one row of ``docs``.

    Words are counted inside each document first, so a document's length doesn't matter for the join with the
    document frequencies, and a word that nearly all documents hold is split by adaptive execution.
    """
    known = docs.select(col(key).alias("key"), col(text).alias("text")).filter("text is not null")
    words = remove_stop_words(tokenize(known, "text", ["key"]), stop_words).filter("word <> ''")
    counts = saved_table(words.groupBy("key", "word").agg(F.count(F.lit(1)).alias("tf")), "word-counts")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    score = F.round(F.col("tf") * F.ln(F.lit(known.count() + 1.0) / (F.col("df") + 1)), 6)
    best = Window.partitionBy("key").orderBy(F.desc("score"), "word")
    ranked = counts.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= top).select(F.col("key").alias(key), "rank", "word", "tf", "df", "score")


def collocations(lines: DataFrame, text: str, top: int = 100) -> DataFrame:
    """The ``top`` pairs of neighbouring words that stand together most clearly more often than chance.

    ``rank, first_word, second_word, n, score``: ``score`` is the log-likelihood ratio of the pair's two-by-two table against
    independent words, rounded to 3 decimals.  Equal scores rank by the words.  Empty tokens are skipped, pairs
    don't span lines, and pairs found once or no more often than expected take no part.

    Pairs are counted before anything is joined, so a frequent pair is one row, and only repeated pairs look up
    how often their words begin and end a pair.
    """
    words = F.filter(line_token_array(text), lambda w: w != "")
    neighbours = F.arrays_zip(words.alias("first_word"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("second_word"))
    pairs = lines.filter(col(text).isNotNull()).select(F.inline(neighbours)).toDF("first_word", "second_word").filter("second_word is not null")
    pairs = saved_table(pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n")), "word-pairs")
    total = F.lit(pairs.agg(F.sum("n")).first()[0] or 0).cast("bigint")
    begins = pairs.groupBy("first_word").agg(F.sum("n").alias("r"))
    ends = pairs.groupBy("second_word").agg(F.sum("n").alias("c"))
    n, r, c = (F.col(x) for x in "nrc")
    exact = lambda x: x.cast("decimal(19,0)")
    often = pairs.filter("n > 1").join(begins, "first_word").join(ends, "second_word").filter(exact(n) * exact(total) > exact(r) * exact(c))
    cells = [(n, r, c), (r - n, r, total - c), (c - n, total - r, c), (total - r - c + n, total - r, total - c)]
    part = lambda seen, row, column: F.when(seen > 0, seen * F.ln(seen / (row.cast("double") * column / total))).otherwise(0.0)
    scored = often.withColumn("score", F.round(2 * sum((part(*x) for x in cells[1:]), part(*cells[0])), 3))
    order = [F.desc("score"), F.asc("first_word"), F.asc("second_word")]
    best = scored.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "first_word", "second_word", "n", "score")
