"""Near-duplicate embeddings by cosine similarity.

Vectors are quantised to 8-bit integers.  Tiles of them are multiplied, and from the length of
what quantisation cut off each vector follows how far a product can be from the true cosine.
Pairs that are certain either way are settled; only those near the threshold are computed again
in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestats.llm.rows import hinted
from tablestats.operators.graph import connected_components
from tablestats.sources.workspace import saved_table


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors, their 8-bit codes and scales, and the length of each one's rounding error."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    return unit, codes, scale[:, 0], np.linalg.norm(unit - codes * scale, axis=1)


def tile_links(left: np.ndarray, right: np.ndarray, threshold: float, same: bool, rows: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of all pairs of a left and a right vector with a cosine of ``threshold`` or more, for one strip of left vectors after another.

    With ``same``, both are one tile, and each pair is given once.  For unit vectors x = x' + e and
    y = y' + f, the product x'y' is off by at most |e| + |f| + |e||f|.
    """
    (x, a, s, e), (y, b, t, f) = quantised(left), quantised(right)
    exact = np.float32 if x.shape[1] < 1000 else np.float64  # holds the sums of integer products exactly
    b = b.astype(exact).T
    for at in range(0, len(x), rows):
        part = slice(at, at + rows)
        product = a[part].astype(exact) @ b
        product *= s[part, None].astype(exact)
        product *= t[None, :].astype(exact)
        slack = e[part].max() + f.max() + e[part].max() * f.max() + 1e-5
        i, j = np.nonzero(product >= threshold - slack)
        i += at
        if same:
            i, j = i[i < j], j[i < j]
        near, off = product[i - at, j].astype(float), e[i] + f[j] + e[i] * f[j] + 1e-5
        for low in range(0, len(i), 1 << 18):
            one = slice(low, low + (1 << 18))
            sure = near[one] - off[one] >= threshold
            check = np.flatnonzero(~sure & (near[one] + off[one] >= threshold))
            sure[check] = np.einsum("nd,nd->n", x[i[one][check]], y[j[one][check]]) >= threshold
            yield i[one][sure], j[one][sure]


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` points the smallest that links ``a[i], b[i]`` connect it with."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def embedding_links(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", threshold: float = 0.95, tile_rows: int = 4096) -> DataFrame:
    """``key, n_links, component_id, kept`` of every vector.

    ``n_links`` counts the other vectors with a cosine of ``threshold`` or more, ``component_id`` is
    the smallest key that links reach, and ``kept`` marks the vector that has it.  A vector that is
    NULL, all zero, or holds a NULL or a non-finite component links with nothing; so do vectors of
    different lengths with each other.  Keys should be unique and not NULL.

    Equal vectors are compared once and counted.  The others are dealt to tiles by a hash of their
    key, and every pair of tiles is one group of bounded size, which returns a count and one
    link a vector, not its pairs; a task never holds more pairs than one strip has.  The work grows with the square of the number of vectors, the
    shuffle with that number times the number of tiles.
    """
    rows = vectors.select(F.col(f"`{key}`").alias("id"), F.col(f"`{embedding}`").alias("v"))
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    good = rows.filter(F.col("v").isNotNull() & ~F.coalesce(F.exists("v", odd), F.lit(True)) & F.exists("v", lambda x: x != 0))
    distinct = saved_table(good.groupBy("v").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "vectors")
    tiles = max(1, -(-distinct.count() // tile_rows))
    tile = F.pmod(F.xxhash64("first"), F.lit(tiles)).cast("int")
    placed = distinct.select("first", "copies", "v", F.size("v").alias("width"), tile.alias("tile"))
    others = F.transform(F.sequence(F.lit(0), F.lit(tiles - 1)), lambda t: F.struct(F.least(F.col("tile"), t).alias("i"), F.greatest(F.col("tile"), t).alias("j")))
    dealt = placed.withColumn("pair", F.explode(others)).select("width", "pair.i", "pair.j", "tile", "first", "copies", "v")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        own = group["tile"] == group["i"]
        left, right = group[own], group[~own]
        same = group["i"].iloc[0] == group["j"].iloc[0]
        right = left if same else right
        if left.empty or right.empty:
            return pd.DataFrame({"id": [], "links": [], "root": []})
        stack = lambda part: np.stack(part["v"].to_numpy()).astype(float)
        x = stack(left)
        both = left if same else pd.concat([left, right])
        ids, copies = both["first"].to_numpy(), both["copies"].to_numpy()
        links, root = np.zeros(len(both)), np.arange(len(both))
        for a, b in tile_links(x, x if same else stack(right), threshold, same):
            b = b if same else b + len(left)
            links += np.bincount(a, copies[b], len(both)) + np.bincount(b, copies[a], len(both))
            root = local_roots(len(both), root[a], root[b])[root]
        return pd.DataFrame({"id": ids, "links": links.astype(int), "root": ids[root]})[links > 0]

    kind = rows.schema["id"].dataType.simpleString()
    found = saved_table(dealt.groupBy("width", "i", "j").applyInPandas(compare, f"id {kind}, links bigint, root {kind}"), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first")
    classes = connected_components(found.filter("id <> root"), "id", "root").withColumnRenamed("vertex", "first")
    each = distinct.join(links, "first", "left").join(classes, "first", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    linked = good.join(each, "v").select("id", "n_links", "component_id")
    alone = rows.join(hinted(linked.select("id")), "id", "left_anti").select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
