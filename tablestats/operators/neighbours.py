"""The rows most like each row by several numeric attributes, without comparing all pairs.

Distances are Euclidean, each attribute measured in its own standard deviations.  Rows are looked up in a grid
whose cells are twice as wide as the radius searched, so a row meets its surroundings in at most two cells an
attribute.  Rows with too few others inside the radius are searched again with twice the radius.  As each of
them has only a few others near, a cell can hold only a bounded number of them, which keeps every search in
proportion to the table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablestats.functions.names import col
from tablestats.operators.similarity import large_groups
from tablestats.sources.workspace import saved_table

#: Decimals that distances are rounded to before they are ranked.
DECIMALS = 6


def distinct_points(rows: DataFrame, names: Sequence[str], most: int) -> DataFrame:
    """``*names, keys``: every combination of attributes with its ``most`` smallest keys, in order."""
    first = F.row_number().over(Window.partitionBy(*names).orderBy("key"))
    return rows.withColumn("nth", first).filter(F.col("nth") <= most).groupBy(*names).agg(F.sort_array(F.collect_list("key")).alias("keys"))


def found_within(asked: DataFrame, points: DataFrame, scales: dict[str, float], radius: float, most: int) -> DataFrame:
    """``*names, near``: for each point asked, up to ``most`` keys inside the radius as ``(distance, key)``, nearest first."""
    cells = {f"{n}_cell": n for n in scales}

    def cell(name: str, shift: float) -> Column:
        return F.floor((F.col(name) / F.lit(scales[name]) + F.lit(shift)) / F.lit(2 * radius))

    held = points.select(F.struct(*scales).alias("other"), "keys", *[cell(n, 0).alias(c) for c, n in cells.items()])
    around = asked.select(*scales)
    for c, n in cells.items():
        around = around.withColumn(c, F.explode(F.array_distinct(F.array(cell(n, -radius), cell(n, radius)))))
    # A cell with very many points is cut into slices, and each point asked meets all of them.
    large = large_groups(held, list(cells))
    slices = F.coalesce("slices", F.lit(1))
    held = held.join(large, list(cells), "left").withColumn("slice", F.pmod(F.xxhash64("other"), slices).cast("int")).drop("slices")
    around = around.join(large, list(cells), "left").withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1))).drop("slices")
    squares = [F.pow((F.col(n) - F.col(f"other.{n}")) / F.lit(s), F.lit(2.0)) for n, s in scales.items()]
    met = around.join(held, [*cells, "slice"]).select(*scales, F.sqrt(reduce(add, squares)).alias("exact"), "keys").filter(F.col("exact") <= radius)
    met = met.select(*scales, F.round("exact", DECIMALS).alias("distance"), "keys")
    # Every point brings at least one key, so the first ``most`` points hold the first ``most`` keys.
    nth = F.row_number().over(Window.partitionBy(*scales).orderBy("distance", F.col("keys")[0]))
    nearest = met.withColumn("nth", nth).filter(F.col("nth") <= most)
    pairs = F.transform("keys", lambda key: F.struct(F.col("distance"), key.alias("key")))
    near = F.slice(F.sort_array(F.flatten(F.collect_list(pairs))), 1, most)
    return nearest.groupBy(*scales).agg(near.alias("near"))


def nearest_rows(df: DataFrame, key: str, attributes: Sequence[str], k: int = 5) -> DataFrame:
    """``key, rank, other, distance``: the ``k`` other rows nearest to each row, by all ``attributes`` together.

    An attribute counts in units of its population standard deviation; one that never changes adds nothing.
    Distances are rounded to ``DECIMALS`` places, and equal ones are ranked by the other row's key.  Keys must
    be unique.  Rows with a NULL or NaN attribute take no part.  There are fewer than ``k`` rows for a key only if
    fewer other rows exist.
    """
    names = [f"a{i}" for i in range(len(attributes))]
    rows = df.select(col(key).alias("key"), *[col(a).cast("double").alias(n) for a, n in zip(attributes, names)]).dropna(subset=names)
    measures = [f(n).alias(f"{n}_{what}") for n in names for what, f in (("sd", F.stddev_pop), ("low", F.min), ("high", F.max))]
    seen = rows.agg(*measures).first()
    # Only attributes that differ somewhere place a row; a single made-up one stands in when none does.
    scales = {n: seen[f"{n}_sd"] for n in names if seen[f"{n}_sd"] and seen[f"{n}_high"] > seen[f"{n}_low"]} or {names[0]: 1.0}
    widest = math.hypot(*[((seen[f"{n}_high"] or 0) - (seen[f"{n}_low"] or 0)) / s for n, s in scales.items()])
    most = k + 1  # a row finds itself too
    points = saved_table(distinct_points(rows, list(scales), most), "points")
    radius = max(widest, 1.0) / (4 * max(points.count(), 1) ** (1 / len(scales)))
    asked, answers = points, None
    while True:
        near = saved_table(found_within(asked, points, scales, radius, most), "near")
        # Beyond the radius nothing was looked at, so the last key found must lie inside it, rounding included.
        whole = (F.size("near") == most) & (F.element_at("near", -1)["distance"] < radius - 10.0 ** -DECIMALS)
        answered = near if radius > widest else near.filter(whole)
        answers = answered if answers is None else answers.unionByName(answered)
        asked = near.filter(~whole)
        if radius > widest or asked.isEmpty():
            break
        radius *= 2
    others = F.slice(F.filter("near", lambda x: x["key"] != F.col("key")), 1, k)
    ranked = rows.join(answers, list(scales)).select("key", F.posexplode(others).alias("place", "found"))
    return ranked.select(F.col("key").alias(key), (F.col("place") + 1).alias("rank"), F.col("found.key").alias("other"), F.col("found.distance").alias("distance"))
