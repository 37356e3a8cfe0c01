"""Texts as arrays of code points, and lookup tables over all code points."""

from __future__ import annotations

from functools import cache

import numpy as np

CODE_POINTS = 0x110000
SPACE = 32


def code_points(text: str) -> np.ndarray:
    """The code points of a text; a lone surrogate, which UTF-8 has no form for, stays as it is."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@cache
def lower_letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space for what is no letter."""
    table = np.full(CODE_POINTS, SPACE, np.uint32)
    for i in range(CODE_POINTS):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0])
    return table
