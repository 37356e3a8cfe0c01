"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed letter trigrams, weighted by TF-IDF and scaled to length 1.  All
labelled texts of each language are clustered, and a text gets the language of the centroid with
the largest cosine.  It is rejected when that cosine is lower than nearly all labelled texts of
its length reach: such a text is in no language that was learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestats.llm.letters import SPACE, code_points, lower_letters
from tablestats.llm.rows import short_batches

UNKNOWN = "und"
DIMENSIONS = 4096
#: Lengths, in trigrams, are classed by doublings up to this one.
LENGTH_CLASSES = 16
#: Vectors are summed in whole units of this size, so that sums don't depend on their order; cosines are counted in steps.
UNIT, STEPS = 2.0 ** -30, 10_000


def trigrams(text: str) -> np.ndarray:
    """The hashed trigrams of letters and word gaps in the whole text, in order."""
    codes = lower_letters()[code_points(text)]
    if not (codes != SPACE).any():
        return np.zeros(0, np.uint32)
    codes = np.concatenate(([SPACE], codes, [SPACE])).astype(np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35)
    mixed ^= mixed >> np.uint32(15)
    inside = (codes[1:-1] != SPACE) | ((codes[:-2] != SPACE) & (codes[2:] != SPACE))
    return (mixed * np.uint32(0x27D4EB2F) >> np.uint32(20))[inside]


def trigram_counts(text: str) -> np.ndarray:
    return np.bincount(trigrams(text), minlength=DIMENSIONS).astype(float)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length 1; a row without trigrams stays zero."""
    weighted = np.sqrt(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    least_cosine: np.ndarray  # by length class

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang_pred, score, accepted`` of each text."""
        counts = np.stack([trigram_counts(t or "") for t in texts]) if texts else np.zeros((0, DIMENSIONS))
        total = counts.sum(axis=1)
        if not self.languages:
            return pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "accepted": False}, index=range(len(texts)))
        cosine = vectors(counts, self.idf) @ self.centroids.T
        best = cosine.argmax(axis=1)
        score = np.clip(cosine.max(axis=1), 0.0, 1.0)
        return pd.DataFrame({
            "lang_pred": np.where(total > 0, np.array(self.languages, object)[best], UNKNOWN), "score": score,
            "accepted": (total > 0) & (score >= self.least_cosine[length_class(total)])})


def length_class(trigrams: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(trigrams, 1)).astype(int), LENGTH_CLASSES - 1)


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found, rows = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            found += trigram_counts(text) > 0
        rows += len(batch)
    yield pd.DataFrame({"gram": np.arange(-1, DIMENSIONS), "n": np.concatenate(([rows], found))})


def _sums(idf: np.ndarray, per_language: int, languages: list[str], centroids: np.ndarray):
    """For ``mapInPandas``: the summed vectors of the texts nearest to each centroid of their own language.

    Without centroids, texts are dealt out by their hash.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                points = vectors(np.stack([trigram_counts(t) for t in part["text"]]), idf)
                langs, nearest = part["lang"].to_numpy(object), part["pick"].to_numpy() % per_language
                if languages:
                    own = langs[:, None] == np.array(languages, object)
                    nearest = np.where(own, points @ centroids.T, -1.0).argmax(axis=1)
                units = np.rint(points / UNIT).astype(np.int64)
                for group, rows in pd.Series(range(len(part))).groupby([langs, nearest]):
                    sums[group] = sums.get(group, 0) + units[rows].sum(axis=0)
        if sums:
            yield pd.DataFrame({"lang": [g[0] for g in sums], "no": [g[1] for g in sums], "total": list(sums.values())})

    return add


def _total(parts: pd.DataFrame) -> pd.DataFrame:
    return parts.iloc[:1].assign(total=[np.stack(parts["total"]).sum(axis=0)])


def _excerpt_cosines(idf: np.ndarray, centroids: np.ndarray):
    """For ``mapInPandas``: how many beginnings of texts have each length class and cosine to the nearest centroid."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((LENGTH_CLASSES, STEPS + 1), np.int64)
        for batch in batches:
            for text in batch["text"]:
                grams = trigrams(text)
                if len(grams):
                    ends = [*[2 << i for i in range(LENGTH_CLASSES) if 2 << i < len(grams)], len(grams)]
                    counts = np.cumsum([np.bincount(grams[a:b], minlength=DIMENSIONS) for a, b in zip([0, *ends], ends)], axis=0)
                    best = (vectors(counts, idf) @ centroids.T).max(axis=1)
                    np.add.at(found, (length_class(np.array(ends)), (np.clip(best, 0, 1) * STEPS).astype(int)), 1)
        size, step = np.nonzero(found)
        yield pd.DataFrame({"size": size, "step": step, "n": found[size, step]})

    return count


def fit_languages(labelled: DataFrame, per_language: int = 4, rounds: int = 4, rejected_share: float = 0.002) -> LanguageModel:
    """Learn a model from ``text, lang`` of ``labelled``; rows with a NULL in either are skipped.

    Document frequencies, centroids and the smallest accepted cosines all come from all rows.  The texts of a language are
    dealt to ``per_language`` groups, and each of ``rounds`` passes moves every text to the nearest centroid (spherical
    k-means).  Acceptance is calibrated on the beginnings of all texts, in every length class.
    """
    known = short_batches(labelled).select("text", "lang", F.pmod(F.xxhash64("text"), F.lit(1 << 30)).alias("pick")).filter("text is not null and lang is not null")
    counts = {r.gram: r.n for r in known.select("text").mapInPandas(_document_frequencies, "gram int, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).collect()}
    if not counts.get(-1):
        return LanguageModel(np.ones(DIMENSIONS), [], np.zeros((0, DIMENSIONS)), np.zeros(LENGTH_CLASSES))
    idf = np.log((1 + counts[-1]) / (1 + np.array([counts[i] for i in range(DIMENSIONS)]))) + 1
    languages: list[str] = []
    centroids = np.zeros((0, DIMENSIONS))
    kind = "lang string, no bigint, total array<bigint>"
    for _ in range(1 + rounds):
        sums = known.mapInPandas(_sums(idf, per_language, languages, centroids), kind).groupBy("lang", "no").applyInPandas(_total, kind).collect()
        sums = sorted((r for r in sums if any(r.total)), key=lambda r: (r.lang, r.no))
        if not sums:
            return LanguageModel(idf, [], np.zeros((0, DIMENSIONS)), np.zeros(LENGTH_CLASSES))
        languages, centroids = [r.lang for r in sums], np.array([r.total for r in sums], float)
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)

    cosines = known.select("text").mapInPandas(_excerpt_cosines(idf, centroids), "size int, step int, n bigint").groupBy("size", "step").agg(F.sum("n").alias("n"))
    lowest = cosines.groupBy("size").agg(F.expr(f"percentile(step, {rejected_share}, n)").alias("least")).collect()
    by_size = {r["size"]: 0.8 * r.least / STEPS for r in lowest}
    least = np.zeros(LENGTH_CLASSES)
    for i in range(LENGTH_CLASSES):  # lengths that no labelled text has get the limit of shorter ones
        least[i] = by_size.get(i, least[i - 1] if i else 0.0)
    return LanguageModel(idf, languages, centroids, least)


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """A struct ``lang_pred, score, accepted`` for the whole text.

    ``lang_pred`` is the nearest learned language, or ``und`` for a text that is NULL or has no
    letter, which is never accepted.  ``score`` is the cosine to the nearest centroid.
    """

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [model.predict(texts.iloc[i : i + 256].tolist()) for i in range(0, len(texts), 256)]
            yield pd.concat(parts, ignore_index=True) if parts else model.predict([])

    return predict.asNondeterministic()(text)  # or a filter on the result would compute it a second time
