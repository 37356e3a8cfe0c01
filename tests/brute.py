"""Plain-Python brute-force versions of the document analyses, for small corpora."""

from __future__ import annotations

import hashlib
import itertools
from fractions import Fraction

P = 2147483647


def H(s: str) -> int:
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16)


def shingles(text, k=8):
    if text is None:
        return set()
    return {text[i:i + k] for i in range(len(text) - k + 1)}


def coefficients(n, seed=42):
    return [(1 + H(f"{seed}:a:{i}") % (P - 1), H(f"{seed}:b:{i}") % P) for i in range(n)]


def signature(sh, coefs):
    if not sh:
        return None
    hs = [(H(s) % P, s) for s in sh]
    return [min(((a * h + b) % P, s) for h, s in hs)[1] for a, b in coefs]


def jaccard(a, b):
    u = a | b
    return len(a & b) / len(u) if u else None


def near_pairs(texts: dict, k=8, max_distance=0.2):
    sh = {d: shingles(t, k) for d, t in texts.items() if t is not None and len(t) >= k}
    out = {}
    for x, y in itertools.combinations(sorted(sh), 2):
        j = jaccard(sh[x], sh[y])
        if j is not None and 1 - Fraction(len(sh[x] & sh[y]), len(sh[x] | sh[y])) < Fraction(str(max_distance)):
            out[(x, y)] = 1 - j
    return out


def components(pairs, vertices):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}, {min(g): len(g) for g in groups.values()}
