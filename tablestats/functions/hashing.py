"""Portable hashes for MinHash and keyed sampling.

``H(x)`` is the integer value of the first 8 hex digits of the MD5 of the UTF-8 string ``x``.
It can be computed identically by any SQL engine with ``md5``, so results are reproducible
outside Spark.  MinHash permutations are ``(a_i * (H(s) mod p) + b_i) mod p`` with the Mersenne
prime ``p = 2^31 - 1``; the products stay below 2^62 and fit a ``bigint`` (ANSI mode raises on
overflow).  Coefficients are derived from the seed as ``a_i = 1 + H('seed:a:i') mod (p - 1)``
and ``b_i = H('seed:b:i') mod p``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablestats.functions.names import col

MERSENNE_PRIME = 2147483647


def md5_prefix_int(s: str) -> int:
    """Python-side ``H(s)``, used only for the handful of permutation coefficients."""
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16)


def md5_prefix(c) -> Column:
    """Spark-side ``H(c)`` as a bigint in [0, 2^32)."""
    return F.conv(F.substring(F.md5(col(c).cast("string")), 1, 8), 16, 10).cast("bigint")


def minhash_coefficients(n: int, seed: int = 42) -> list[tuple[int, int]]:
    """The ``n`` pairs ``(a_i, b_i)`` of the seeded permutation family."""
    p = MERSENNE_PRIME
    return [
        (1 + md5_prefix_int(f"{seed}:a:{i}") % (p - 1), md5_prefix_int(f"{seed}:b:{i}") % p)
        for i in range(n)
    ]


def keyed_fraction_test(key, fraction: float, seed) -> Column:
    """True when ``H('seed:' || key) < fraction * 2^32``: a repeatable per-key coin flip.

    The decision depends only on the key, so repeated rows of one key are kept or dropped
    together and the result does not depend on partitioning.
    """
    salted = F.concat(F.lit(f"{seed}:"), col(key).cast("string"))
    return md5_prefix(salted) < F.lit(fraction * 4294967296.0)
