"""Edited copies of documents: which earlier document each comes from, and which lines changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestats.functions.names import col, cols
from tablestats.operators.similarity import near_reps, representatives, with_both_texts
from tablestats.operators.table import one_per_key
from tablestats.sources.workspace import saved_table


def text_lines(text: Column) -> Column:
    """The lines of a text: one line end at its end is dropped, then CRLF, LF and CR all separate lines."""
    return F.split(F.regexp_replace(text, r"(\r\n|\n|\r)\z", ""), r"\r\n|\n|\r", -1)


def revised_from(docs: DataFrame, order: Sequence[str], k: int = 8, max_distance: float = 0.2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, source_id, jaccard, rep, source_rep``: the earlier document most like each document.

    Only documents at a Jaccard distance below ``max_distance`` count.  Documents lie in the order of the columns
    ``order``, then of their id; of equally similar ones the first is the source.  ``rep`` and ``source_rep`` stand for all
    documents of the same text.  Documents without a source have no row.
    """
    members, near = near_reps(docs, k, max_distance, doc_id, text)
    place = F.struct(*cols(order), col(doc_id).alias("id")).alias("place")
    placed = saved_table(members.select("doc_id", "rep").join(one_per_key(docs.select(col(doc_id).alias("doc_id"), place), ["doc_id"]), "doc_id"), "placed")
    # Only the first document of a text can be the source of another text's.
    firsts = placed.groupBy("rep").agg(F.min("place").alias("first"))
    for n in ("1", "2"):
        near = near.join(firsts.select(F.col("rep").alias("r" + n), F.struct("first", "rep").alias("f" + n)), "r" + n)
    earlier = F.struct((F.col("jaccard_distance") - 1).alias("less"), F.least("f1", "f2").alias("source"))
    best = near.groupBy(F.greatest("f1", "f2")["rep"].alias("rep")).agg(F.min(earlier).alias("best"))
    # A later copy finds its text's first document, unless another text with the same shingles came even before that.
    own = F.struct(F.lit(-1.0).alias("less"), F.struct("first", "rep").alias("source"))
    chosen = F.when(F.col("place") > F.col("first"), F.least(own, F.coalesce("best", own))).otherwise(F.col("best"))
    found = placed.join(firsts, "rep").join(best, "rep", "left").withColumn("chosen", chosen).filter("chosen is not null")
    return found.select("doc_id", F.col("chosen.source.first.id").alias("source_id"), (-F.col("chosen.less")).alias("jaccard"), "rep", F.col("chosen.source.rep").alias("source_rep"))


def compared_lines(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``id1, id2, line, own, held``: how often each line stands in the first and in the second text of a pair.

    Lines that stand equally often in both are NULL, as only their number matters.
    """
    both = with_both_texts(pairs, texts)
    sides = F.explode(F.array(F.struct(F.col("t1").alias("text"), F.lit(1).alias("own")), F.struct(F.col("t2").alias("text"), F.lit(0).alias("own"))))
    lines = both.select("id1", "id2", sides.alias("side")).select("id1", "id2", "side.own", F.explode(text_lines(F.col("side.text"))).alias("line"))
    counts = lines.groupBy("id1", "id2", "line").agg(F.sum("own").alias("own"), F.sum(1 - F.col("own")).alias("held"))
    return counts.withColumn("line", F.when(F.col("own") != F.col("held"), F.col("line")))


def document_revisions(docs: DataFrame, order: Sequence[str], k: int = 8, max_distance: float = 0.2, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """``(revisions, changes)``: each edited copy with its source, and the lines that differ.

    ``revisions`` has ``doc_id, source_id, jaccard, kept, added, removed``, the last three in lines.  Lines are compared
    exactly wherever they stand, and repeated ones as often as both texts have them.  ``changes`` has ``doc_id, source_id,
    change, line, n``: ``n`` more occurrences of a line ``added`` or ``removed``.  NULL texts and those shorter than ``k`` take no part.
    """
    found = saved_table(revised_from(docs, order, k, max_distance, doc_id, text), "revised-from")
    # Two texts are compared once, however many copies each has.
    pairs = found.select(F.col("rep").alias("id1"), F.col("source_rep").alias("id2")).distinct()
    texts = representatives(docs, found.select(F.explode(F.array("rep", "source_rep")).alias("rep")).distinct().withColumn("doc_id", F.col("rep")), doc_id, text)
    lines = saved_table(compared_lines(texts, pairs).withColumnsRenamed({"id1": "rep", "id2": "source_rep"}), "compared-lines")
    kept = F.sum(F.least("own", "held"))
    totals = lines.groupBy("rep", "source_rep").agg(kept.alias("kept"), (F.sum("own") - kept).alias("added"), (F.sum("held") - kept).alias("removed"))
    revisions = found.join(totals, ["rep", "source_rep"]).select("doc_id", "source_id", "jaccard", "kept", "added", "removed")
    changed = lines.filter("line is not null").select(
        "rep", "source_rep", F.when(F.col("own") > F.col("held"), "added").otherwise("removed").alias("change"), "line", F.abs(F.col("own") - F.col("held")).alias("n"))
    return revisions, found.join(changed, ["rep", "source_rep"]).select("doc_id", "source_id", "change", "line", "n")
