"""Binary-outcome analysis: rates per cohort, group and bin, shares of positives, extreme
groups, 2x2 contingency tables and the Yates-corrected chi-square test.

A *hit* is ``outcome == positive``; a NULL outcome is a miss that stays in the denominator.
Counts that answer several questions are fused into one aggregate of ``count_if``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestats.functions.names import col, cols
from tablestats.functions.stats import chi2_critical_1df, chi2_upper_tail, chi2_upper_tail_1df, safe_ratio, yates_chi2
from tablestats.operators.table import bucket_column
from tablestats.sources.workspace import saved_table


def hit(outcome: str, positive=1) -> Column:
    """1 for a positive outcome, else 0 (NULL included)."""
    return F.when(col(outcome) == F.lit(positive), 1).otherwise(0)


def cohort_rates(df: DataFrame, outcome: str, cohorts: Mapping[str, Column]) -> DataFrame:
    """Rows, hits and rate per named predicate, from one aggregate; a NULL predicate is 'no'."""
    aggs = []
    for i, pred in enumerate(cohorts.values()):
        p = F.coalesce(pred, F.lit(False))
        aggs += [F.count_if(p).alias(f"r{i}"), F.count_if(p & (hit(outcome) == 1)).alias(f"h{i}")]
    one = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("cohort"), F.col(f"r{i}").alias("rows"), F.col(f"h{i}").alias("hits"))
            for i, name in enumerate(cohorts)
        ]
    )
    return one.select(F.inline(entries)).withColumn("rate", safe_ratio(F.col("hits"), F.col("rows")))


def rate_by_group(df: DataFrame, outcome: str, by: Sequence[str]) -> DataFrame:
    """Rows, hits and rate per group of one or several keys; NULL is a group."""
    return (
        df.groupBy(*cols(by))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(hit(outcome)).cast("bigint").alias("hits"))
        .withColumn("rate", safe_ratio(F.col("hits"), F.col("rows")))
    )


def outcome_share(df: DataFrame, outcome: str, by: str) -> DataFrame:
    """Each group's positives and share of all positives (P(group | positive)).

    The total is a one-row aggregate of the per-group rows (small: one row per group) joined
    back by broadcast; every group present gets a row even with no positives.
    """
    groups = df.groupBy(col(by)).agg(F.sum(hit(outcome)).cast("bigint").alias("positives"))
    total = groups.agg(F.sum("positives").alias("_total"))
    return groups.crossJoin(F.broadcast(total)).select(
        by, "positives", safe_ratio(F.col("positives"), F.col("_total")).alias("share")
    )


def rate_by_bucket(df: DataFrame, outcome: str, column: str, width: int = 10, name: str = "bucket") -> DataFrame:
    """Rows and rate per fixed-width bin of ``column``, ordered by bin with NULL first."""
    binned = bucket_column(df, column, width, name)
    return rate_by_group(binned, outcome, [name]).select(name, "rows", "rate").orderBy(F.col(name).asc_nulls_first())


def best_bucket(df: DataFrame, outcome: str, column: str, width: int = 10, name: str = "bucket") -> DataFrame:
    """The bin with the highest rate; ties go to the smallest bin, NULL counting as smallest."""
    rates = rate_by_bucket(df, outcome, column, width, name)
    return rates.orderBy(F.col("rate").desc_nulls_last(), F.col(name).asc_nulls_first()).limit(1)


def extreme_groups(df: DataFrame, outcome: str, by: Sequence[str]) -> DataFrame:
    """The group with the highest and the group with the lowest rate, labelled in ``which``.

    Ties go to the group first in ascending key order, NULLs first.  Each pick is a top-1
    over the (small) per-group table.
    """
    rates = rate_by_group(df, outcome, by).select(*cols(by), "rows", "rate")
    tie = [col(k).asc_nulls_first() for k in by]
    hi = rates.orderBy(F.col("rate").desc_nulls_last(), *tie).limit(1).withColumn("which", F.lit("highest"))
    lo = rates.orderBy(F.col("rate").asc_nulls_last(), *tie).limit(1).withColumn("which", F.lit("lowest"))
    return hi.unionByName(lo).select("which", *cols(by), "rows", "rate")


def contingency_counts(outcome: str, group: str, first, second) -> list[Column]:
    """The four ``count_if`` aggregates a, b, c, d (hits and misses of two groups)."""
    g = col(group)
    h = hit(outcome) == 1
    return [
        F.count_if((g == F.lit(first)) & h).alias("a"),
        F.count_if((g == F.lit(first)) & ~h).alias("b"),
        F.count_if((g == F.lit(second)) & h).alias("c"),
        F.count_if((g == F.lit(second)) & ~h).alias("d"),
    ]


def contingency_table(df: DataFrame, outcome: str, group: str, first, second) -> DataFrame:
    """One row ``a, b, c, d``: hits and misses of the first and of the second group."""
    return df.agg(*contingency_counts(outcome, group, first, second))


def with_chi_square(table: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Add rates, the Yates-corrected statistic, its p-value and the verdict to a/b/c/d rows.

    The verdict compares the statistic with the critical value, which is exact; the p-value
    comes from a closed-form ``erfc`` (absolute error < 1.5e-7).
    """
    a, b, c, d = (F.col(x) for x in "abcd")
    chi2 = yates_chi2(a, b, c, d)
    return (
        table.withColumn("rate_first", safe_ratio(a, a + b))
        .withColumn("rate_second", safe_ratio(c, c + d))
        .withColumn("chi2", chi2)
        .withColumn("p_value", chi2_upper_tail_1df(F.col("chi2")))
        .withColumn("reject", F.col("chi2") > F.lit(chi2_critical_1df(alpha)))
    )


def chi_square_test(df: DataFrame, outcome: str, group: str, first, second, by: Sequence[str] = (), alpha: float = 0.05) -> DataFrame:
    """Yates-corrected chi-square test at level ``alpha`` of the outcome between two groups, per ``by`` segment.

    Each segment's table is one grouped aggregate of four ``count_if``; the statistic, p-value
    and verdict are column arithmetic on it.  An empty margin gives NULL statistics.
    """
    counts = contingency_counts(outcome, group, first, second)
    table = df.groupBy(*cols(by)).agg(*counts) if by else df.agg(*counts)
    return with_chi_square(table, alpha)


def factor_screen(df: DataFrame, outcome: str, factors: Mapping[str, Column], alpha: float = 0.05) -> DataFrame:
    """One chi-square test of independence from the outcome per factor: ``factor, n, dof, chi2, p_value, reject``.

    Rows where a factor is NULL are left out of its test only.  Each of r categories has its hits and misses
    (see :func:`hit`).  With two categories, differences from the expected counts are reduced by up to 0.5
    (Yates).  With fewer, or without hits or misses, there is no test and the last four columns are NULL.

    One pass counts all factors; rows are combined per category before they are shuffled.
    """
    places = F.array(*[F.struct(F.lit(name).alias("factor"), c.cast("string").alias("level")) for name, c in factors.items()])
    rows = df.select(hit(outcome).alias("hit"), F.explode(places).alias("f")).select("hit", "f.*").filter("level is not null")
    levels = saved_table(rows.groupBy("factor", "level").agg(F.count(F.lit(1)).alias("size"), F.sum("hit").alias("hits")), "levels")
    totals = levels.groupBy("factor").agg(F.sum("size").alias("n"), F.sum("hits").alias("all_hits"), F.count(F.lit(1)).alias("r"))
    share = F.col("all_hits") / F.col("n")
    off = F.abs(F.col("hits") - F.col("size") * share)  # the same for hits and misses
    off = F.when(F.col("r") == 2, off - F.least(F.lit(0.5), off)).otherwise(off)
    tested = levels.join(totals.filter("r > 1 and all_hits > 0 and all_hits < n"), "factor")
    parts = off * off / (F.col("size") * share * (1 - share))
    chi2 = tested.groupBy("factor").agg((F.first("r") - 1).cast("int").alias("dof"), F.sum(parts).alias("chi2"))
    names = df.sparkSession.createDataFrame([(name,) for name in factors], "factor string")
    all_ = names.join(totals.select("factor", "n"), "factor", "left").join(chi2, "factor", "left")
    all_ = all_.withColumn("p_value", chi2_upper_tail(F.col("chi2"), F.col("dof")))
    return all_.select("factor", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "dof", "chi2", "p_value", (F.col("p_value") < alpha).alias("reject"))
