"""Document fingerprints by winnowing.

Of the rolling hashes of all k-grams, the smallest in every window of ``w`` neighbours is kept
with its position; of equal ones the rightmost.  Any passage of at least ``k + w - 1`` characters
that two texts share leaves at least one common hash in both, and nothing shorter than ``k`` does.
By default that is any passage of 15 characters, so that texts of a few words can be alike too.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablestats.llm.letters import code_points

_BASE = 0x9E3779B97F4A7C15
_ALL = np.uint64(0xFFFFFFFF)


def gram_hashes(codes: np.ndarray, k: int) -> np.ndarray:
    """32-bit hashes of all k-grams: polynomials of the code points, built by doubling."""
    power, width, done = _BASE, 1, 0
    run = codes.astype(np.uint64) + np.uint64(1)
    out = None
    while k:
        if k & 1:
            if out is None:
                out, done = run, width
            else:  # append a run of ``width`` to the ``done`` characters hashed so far
                n = len(codes) - done - width + 1
                out, done = out[:n] * np.uint64(power) + run[done : done + n], done + width
        k >>= 1
        if k:
            n = len(run) - width
            run = run[:n] * np.uint64(power) + run[width : width + n]
            power, width = power * power % (1 << 64), 2 * width
    out = (out ^ (out >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return out >> np.uint64(32)


def winnow(text: str, k: int = 8, w: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes and their positions, in order of position.

    A text of fewer than ``k`` characters has one k-gram, itself, and the empty text none.  A text
    with fewer than ``w`` k-grams has one window.
    """
    codes = code_points(text)
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    hashes = gram_hashes(codes, min(k, len(codes)))
    # Smaller hash first, then the position further right: one number orders both.
    low = (hashes << np.uint64(32)) | (_ALL - np.arange(len(hashes), dtype=np.uint64))
    size, left = 1, min(w, len(hashes))
    while size < left:
        step = min(size, left - size)
        low = np.minimum(low[:-step], low[step:])
        size += step
    kept = low[np.concatenate(([True], low[1:] != low[:-1]))]
    return (kept >> np.uint64(32)).astype(np.uint32), (_ALL - (kept & _ALL)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct hashes of either fingerprint that both have; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    either = len(a) + len(b) - both
    return both / either if either else 1.0


def as_text(hashes: np.ndarray, positions: np.ndarray) -> str:
    """A fingerprint as text: for each kept k-gram eight hex digits of hash and eight of position."""
    return np.column_stack([hashes, positions]).astype(">u4").tobytes().hex()


def compared_fingerprints(texts: Column, k: int = 8, w: int = 8) -> Column:
    """For an array of texts a struct of two arrays: their ``fingerprints`` and ``likeness``.

    ``likeness`` compares each fingerprint with the first text's.  Equal texts have equal
    fingerprints.  A NULL text counts as empty, and an empty text's fingerprint is empty.  Texts
    that occur in neighbouring rows are hashed once.
    """

    @F.pandas_udf("fingerprints array<string>, likeness array<double>")
    def compare(rows: pd.Series) -> pd.DataFrame:
        kept = lru_cache(maxsize=4)(lambda text: winnow(text, k, w))
        found, likenesses = [], []
        for row in rows:
            prints = [kept(text or "") for text in row]
            found.append([as_text(*p) for p in prints])
            likenesses.append([likeness(prints[0][0], p[0]) for p in prints])
        return pd.DataFrame({"fingerprints": found, "likeness": likenesses})

    return compare(texts)
