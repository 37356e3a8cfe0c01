"""Grouped statistics: counts, means, standard-deviation bands, quartile summaries, pairwise
mean differences and outliers.

Measures are handled in long form (one row per group and measure) by unpivoting, so every
statistic is one grouped aggregate and the number of table scans does not depend on the
number of groups or measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablestats.functions.names import col, cols, quote
from tablestats.sources.workspace import saved_table


def long_measures(df: DataFrame, by: str, measures: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``measures`` to rows ``(by, *keep, measure, value)`` with value as double."""
    entries = F.array(
        *[F.struct(F.lit(m).alias("measure"), col(m).cast("double").alias("value")) for m in measures]
    )
    return df.select(col(by).alias(by), *cols(keep), F.inline(entries))


def group_count(df: DataFrame, by: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per group; NULL is a group."""
    return df.groupBy(*cols(by)).agg(F.count(F.lit(1)).alias(name))


def column_mean(df: DataFrame, column: str, name: str = "mean") -> DataFrame:
    """Mean of the non-NULL values; NULL if there are none."""
    return df.agg(F.avg(col(column)).alias(name))


def group_means(df: DataFrame, by: str, measures: Sequence[str], prefix: str = "mean_") -> DataFrame:
    """Mean of each measure per group, in one aggregate."""
    return df.groupBy(col(by)).agg(*[F.avg(col(m)).alias(prefix + m) for m in measures])


def group_bounds(df: DataFrame, by: str, measures: Sequence[str], n_sd: float = 1.0) -> DataFrame:
    """Per group and measure: n, mean, sample sd, and ``mean -/+ n_sd * sd``.

    ``sd`` is NULL with fewer than two values (``stddev_samp``); the bounds are then NULL.
    """
    long = long_measures(df, by, measures)
    stats = long.groupBy(col(by), "measure").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
    )
    return stats.select(
        col(by),
        "measure",
        "n",
        "mean",
        "sd",
        (F.col("mean") - F.lit(n_sd) * F.col("sd")).alias("lower"),
        (F.col("mean") + F.lit(n_sd) * F.col("sd")).alias("upper"),
    )


# Relative slack under which a value counts as lying on a bound.  Means and standard
# deviations carry rounding error of order 1e-15; a value that equals a bound in exact
# arithmetic must not become an outlier by that noise.
BOUND_SLACK = 1e-9


def outside_band(value, lower, upper, scale):
    """True when ``value`` is strictly below ``lower`` or above ``upper`` by more than noise."""
    eps = F.lit(BOUND_SLACK) * F.greatest(F.abs(scale), F.abs(lower), F.abs(upper))
    return (value < lower - eps) | (value > upper + eps)


def group_outliers(df: DataFrame, by: str, measures: Sequence[str], n_sd: float = 1.0) -> DataFrame:
    """Whole rows strictly outside their group's ``mean -/+ n_sd * sd``, once per measure.

    The bounds, one row per group, are written first, so that the join with them is planned by
    their real size.  Every row meets them once and is repeated only for measures outside them.
    A value on a bound is not an outlier; groups whose sd is NULL give none.
    """
    bounds = F.map_from_entries(F.collect_list(F.struct("measure", F.struct("lower", "upper", "sd"))))
    limits = group_bounds(df, by, measures, n_sd).groupBy(col(by).alias("_group")).agg(bounds.alias("_bounds"))
    joined = df.join(saved_table(limits, "bounds"), df[quote(by)].eqNullSafe(F.col("_group")))

    def outside(measure: str):
        b = F.col("_bounds")[measure]
        return F.when(outside_band(col(measure).cast("double"), b["lower"], b["upper"], b["sd"]), F.lit(measure))

    hits = F.array_compact(F.array(*[outside(m) for m in measures]))
    return joined.select(*cols(df.columns), F.explode(hits).alias("measure"))


def pairwise_mean_diff(df: DataFrame, by: str, measures: Sequence[str]) -> DataFrame:
    """``mean(a) - mean(b)`` per measure for every pair of non-NULL groups with ``a < b``.

    The means table has one row per group and measure, so the self-join emits
    groups^2 / 2 rows per measure, independent of the row count.
    """
    long = long_measures(df.filter(col(by).isNotNull()), by, measures)
    means = long.groupBy(col(by), "measure").agg(F.avg("value").alias("mean"))
    a = means.select(col(by).alias("variety_a"), "measure", F.col("mean").alias("mean_a"))
    b = means.select(col(by).alias("variety_b"), "measure", F.col("mean").alias("mean_b"))
    pairs = a.join(b, "measure").filter(F.col("variety_a") < F.col("variety_b"))
    return pairs.select("measure", "variety_a", "variety_b", (F.col("mean_a") - F.col("mean_b")).alias("diff"))


#: Distinct values that one task may put in order, and parts that a range of more is cut into.
RANGE_VALUES, RANGE_PARTS = 1_000_000, 64


def exact_quantiles(counts: DataFrame, shares: Sequence[float]) -> DataFrame:
    """``g, share, value``: per group the smallest value with at least ``share`` of its rows at or below it.

    ``counts`` is a saved table ``g, v, c`` of each group's distinct values and their rows; neither ``g`` nor ``v`` is
    NULL.  While the value may be any of more than ``RANGE_VALUES``, approximate quantiles cut them into
    ``RANGE_PARTS``.  Exact counts tell which part holds the value, and only that one is looked at again.  So no task
    orders all values of a large group, and the result doesn't depend on the approximation.
    """
    totals = counts.groupBy("g").agg(F.sum("c").alias("n"))
    wanted = totals.select("g", F.explode(F.array(*[F.struct(F.lit(p).alias("share"), (F.lit(p) * F.col("n")).alias("left")) for p in shares])).alias("w"))
    rows = counts.join(wanted.select("g", "w.*"), "g")
    cuts = F.percentile_approx("v", [i / RANGE_PARTS for i in range(1, RANGE_PARTS)], 10_000).alias("cuts")
    while (large := saved_table(rows.groupBy("g", "share").agg(F.count("v").alias("m")).filter(F.col("m") > RANGE_VALUES).drop("m"), "large-ranges")).limit(1).count():
        cut = saved_table(rows.join(large, ["g", "share"], "left_semi").groupBy("g", "share").agg(cuts), "cuts")
        part = F.coalesce(F.size(F.filter("cuts", lambda x: x < F.col("v"))), F.lit(0))
        dealt = rows.join(cut, ["g", "share"], "left").select("g", "share", "v", "c", "left", F.when(F.col("cuts").isNull(), 0).otherwise(part).alias("part"))
        sums = dealt.groupBy("g", "share", "part").agg(F.sum("c").alias("rows"), F.first("left").alias("left"))
        upto = F.sum("rows").over(Window.partitionBy("g", "share").orderBy("part"))
        held = sums.withColumn("upto", upto).filter("upto >= left and upto - rows < left")
        held = saved_table(held.select("g", "share", "part", (F.col("left") - F.col("upto") + F.col("rows")).alias("left")), "parts")
        rows = saved_table(dealt.drop("left").join(held, ["g", "share", "part"]).select("g", "share", "v", "c", "left"), "ranges")
    upto = F.sum("c").over(Window.partitionBy("g", "share").orderBy("v"))
    return rows.withColumn("upto", upto).filter("upto >= left").groupBy("g", "share").agg(F.min("v").alias("value"))


def six_point_summary(df: DataFrame, by: str, column: str, exact: bool = True) -> DataFrame:
    """Min, three quartiles, max and non-NULL count of ``column`` per group.

    An exact quartile is the smallest value with at least p*n values at or below it, so it is always an
    actual value (see :func:`exact_quantiles`).  With ``exact=False`` they come from ``percentile_approx`` with a 0.1%
    rank error, which keeps a bounded sketch per group and reads the rows once.
    """
    c, shares = col(column), [0.25, 0.5, 0.75]
    if not exact:
        q = F.percentile_approx(c, shares, 1000)
        return df.groupBy(col(by)).agg(F.min(c).alias("min"), q[0].alias("q25"), q[1].alias("q50"), q[2].alias("q75"), F.max(c).alias("max"), F.count(c).alias("n"))
    group = F.struct(col(by).alias("by"))  # a struct joins with its equal also where it holds a NULL
    counts = saved_table(df.groupBy(group.alias("g"), c.alias("v")).agg(F.count(F.lit(1)).alias("c")), "value-counts")
    ends = counts.groupBy("g").agg(F.min("v").alias("min"), F.max("v").alias("max"), F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("c"))), F.lit(0)).alias("n"))
    found = exact_quantiles(counts.filter("v is not null"), shares)
    quartiles = found.groupBy("g").agg(*[F.max(F.when(F.col("share") == p, F.col("value"))).alias(name) for p, name in zip(shares, ("q25", "q50", "q75"))])
    return ends.join(quartiles, "g", "left").select(F.col("g.by").alias(by), "min", "q25", "q50", "q75", "max", "n")


def fill_with_medians(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """``df`` with every NULL of ``columns`` replaced by the median of comparable rows, and ``<column>_filled``.

    Comparable rows are equal in all columns ``by``; where those know no value, in all but the first, and so on down to
    all rows.  NULLs in ``by`` count as equal.  Only values known beforehand enter a median, which is always an
    actual value: the smallest with half of the values at or below it.  ``df`` is read twice.
    """
    level = lambda name, i: F.struct(F.lit(name.lower()).alias("of"), F.lit(i).alias("level"), *[(col(b) if j >= i else F.lit(None).cast(df.schema[b].dataType)).alias(f"k{j}") for j, b in enumerate(by)])
    known = F.array(*[F.struct(level(c, i).alias("g"), col(c).cast("double").alias("v")) for c in columns for i in range(len(by) + 1)])
    counts = df.select(F.inline(known)).filter("v is not null").groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    medians = saved_table(exact_quantiles(saved_table(counts, "value-counts"), [0.5]).select("g", "value"), "medians")
    out = df
    for c in columns:
        found = []
        for i in range(len(by) + 1):
            found.append(f"_{c}_{i}")
            out = out.withColumn("_g", level(c, i)).join(medians.select(F.col("g").alias("_g"), F.col("value").alias(found[-1])), "_g", "left").drop("_g")
        out = out.withColumns({f"{c}_filled": col(c).isNull() & F.coalesce(*cols(found)).isNotNull(), c: F.coalesce(col(c), *cols(found))}).drop(*found)
    return out
