"""Shingle sets of whole texts as NumPy arrays: exact similarity, MinHash entries and search keys.

Shingles are the distinct runs of ``k`` Unicode code points.  Each function takes the text itself, so
Spark deals out texts, and no shingle is ever a row.
"""

from __future__ import annotations

import hashlib
import math
from functools import cache

import numpy as np

from tablestats.functions.hashing import MERSENNE_PRIME, minhash_coefficients

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Shingles are counted in so many classes, by their hash, to tell rare ones from frequent ones.
RARITY_CLASSES = 1 << 16
#: Sets from 2^8 shingles on are cut into parts, if the search is for a similarity of at least 0.75.
PARTED_FROM, PARTED_LIKENESS = 8, 0.75


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_runs(text: str, k: int) -> np.ndarray:
    """64-bit hashes of all runs of ``k`` code points, in text order."""
    codes = code_points(text).astype(np.uint64)
    n = len(codes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(k):
        runs = runs * _ODD + codes[i : i + n]
    return mixed(runs)


def hashed_shingles(text: str, k: int) -> np.ndarray:
    """64-bit hashes of the text's shingles, sorted."""
    return np.unique(hashed_runs(text, k))


def numbered_runs(codes: np.ndarray, k: int) -> np.ndarray:
    """A number for each run of ``k`` code points, the same for equal runs only.

    Two numbered runs side by side make a longer one, and numbers that would outgrow 64 bits are replaced by their ranks.
    """
    if len(codes) < k:
        return np.zeros(0, np.int64)
    ids, length, most = codes.astype(np.int64), 1, 1 << 62
    while length < k:
        step = min(length, k - length)
        if most > 1 << 31:
            values, ids = np.unique(ids, return_inverse=True)
            most = len(values)
        ids = ids[: len(ids) - step] * most + ids[step:]
        length, most = length + step, most * most
    return ids


def common_and_own(first: str, second: str, k: int) -> tuple[int, int, int]:
    """Exact sizes of the intersection of two texts' shingle sets, and of the sets."""
    a, b = code_points(first), code_points(second)
    # A run that starts in the first text and ends in the second is numbered too, and left out below.
    ids = numbered_runs(np.concatenate((a, b)), k)
    ours, theirs = np.unique(ids[: max(0, len(a) - k + 1)]), np.unique(ids[len(a) :])
    return len(np.intersect1d(ours, theirs, assume_unique=True)), len(ours), len(theirs)


def overlap(first: str, second: str, k: int) -> tuple[int, int]:
    """Exact sizes of the intersection and the union of two texts' shingle sets."""
    both, ours, theirs = common_and_own(first, second, k)
    return both, ours + theirs - both


def overlaps(texts: list[str], first: np.ndarray, second: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`overlap` of many pairs of ``texts``, given by their places in the list.

    Each text's set is made once, however many pairs it is in.
    """
    codes = [code_points(t) for t in texts]
    values, ids = np.unique(numbered_runs(np.concatenate(codes), k) if codes else np.zeros(0, np.int64), return_inverse=True)
    ends = np.cumsum([len(c) for c in codes])
    sets = [np.unique(ids[end - len(c) : max(end - len(c), end - k + 1)]) for c, end in zip(codes, ends)]
    sizes, both = np.array([len(s) for s in sets], np.int64), np.zeros(len(first), np.int64)
    held, holder = np.zeros(len(values), bool), -1
    for i in np.argsort(first, kind="stable"):
        if first[i] != holder:
            if holder >= 0:
                held[sets[holder]] = False
            holder = first[i]
            held[sets[holder]] = True
        both[i] = np.count_nonzero(held[sets[second[i]]])
    return both, sizes[first] + sizes[second] - both


coefficients = cache(minhash_coefficients)


def minhash_entries(text: str, k: int, n: int, seed: int) -> tuple[list[str], int]:
    """The ``n`` signature entries of a text and the size of its shingle set; no entries without shingles."""
    found = list({text[i : i + k] for i in range(len(text) - k + 1)})
    if not found:
        return [], 0
    md5, p = hashlib.md5, MERSENNE_PRIME
    h = np.frombuffer(b"".join([md5(s.encode()).digest()[:4] for s in found]), ">u4").astype(np.int64) % p
    entries = []
    for a, b in coefficients(n, seed):
        winner = h[((a * h + b) % p).argmin()]
        entries.append(min(found[i] for i in np.flatnonzero(h == winner)))
    return entries, len(found)


def rarity(counts: np.ndarray) -> np.ndarray:
    """Whole-number weights of the rarity classes: the rarer a class's shingles, the heavier."""
    return 1 + np.round(16 * np.log2(max(1, counts.max(initial=1)) / np.maximum(counts, 1))).astype(np.int64)


def rarity_class(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def shared_keys(size_class: int) -> int:
    """How many search keys of a size class two similar sets share at least."""
    return max(1, (1 << size_class) // 32)


def search_keys(hashes: np.ndarray, weights: np.ndarray, least: float) -> np.ndarray:
    """Keys by which two sets of a Jaccard similarity of at least ``least`` always find each other.

    The hashes are dealt into parts by their value, and a part's key stands for all of its members.  Similar sets
    differ in few members, so they differ in few parts.  Of a set's parts only the heaviest are
    keys: one set can have no more heavy parts that the other lacks than the two may differ in members, so with
    :func:`shared_keys` parts more than that, so many are keys of both.  Parts of several members, or of rare
    ones, are heavy, and unrelated sets hardly ever have them in common.

    The number of parts depends on the size class, the binary logarithm of the size, which is in the key's last six bits.  A set
    has keys for all classes of sets that are at most as large and may be similar to it.  In small sets, and for a ``least``
    below ``PARTED_LIKENESS``, each member is a part; ``least`` itself must be above 1/32.
    """
    if not len(hashes):
        return np.zeros(0, np.int64)
    size, spread = len(hashes), 1 / least - 1
    own = size.bit_length() - 1
    found = []
    for c in range(max(1, math.ceil(least * size - 1e-9)).bit_length() - 1, own + 1):
        differ = int(spread * min(size, (2 << c) - 1) + 1e-9)
        heavy, keys = weights[rarity_class(hashes)], hashes
        if c >= PARTED_FROM and least > PARTED_LIKENESS:
            parts = np.uint64(int((2.6 * spread) * (1 << c)) + 1)
            part = (hashes & np.uint64(0xFFFFFFFF)) * parts >> np.uint64(32)
            order = np.argsort(part, kind="stable")
            first = np.flatnonzero(np.diff(part[order], prepend=parts))
            keys = mixed(np.add.reduceat(mixed(hashes[order] + _ODD), first) + part[order][first])
            heavy = np.add.reduceat(heavy[order], first)
        keys = keys & ~np.uint64(63) | np.uint64(c)
        found.append(keys[np.lexsort((keys, -heavy))[: differ + shared_keys(c)]])
    return np.concatenate(found).view(np.int64)
