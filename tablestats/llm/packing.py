"""Length-bucketed packing: bucket boundaries that minimise padding, and batches of a token budget.

Every sequence is padded to the boundary of its bucket.  A dynamic programme over the histogram
of all lengths chooses the boundaries with the least total padding; batches then take as many
sequences of one bucket as fit the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestats.llm.rows import pack, unpack, with_offset


def length_histogram(lengths: DataFrame, column: str = "length") -> list[tuple[int, int, int]]:
    """``(length, rows, sum of lengths)`` of each length, shortest first.

    Different lengths add up to at most all tokens, so there are at most the square root of twice
    the tokens of them: 100,000 for 5 billion tokens, which the driver holds.
    """
    counts = lengths.groupBy(F.col(column).alias("length")).agg(F.count(F.lit(1)).alias("n"))
    return sorted((r.length, r.n, r.length * r.n) for r in counts.collect())


def bucket_boundaries(histogram: Sequence[tuple[int, int, int]], buckets: int) -> list[int]:
    """At most ``buckets`` boundaries, ascending, with the least possible total padding.

    ``cost[j]`` is the fewest padded tokens that hold the ``j`` shortest lengths.  Another bucket
    from length ``i`` to ``j`` adds ``longest[j] * (rows[j] - rows[i])``.  For fixed ``i`` that is a
    line in ``longest[j]``, so the best ``i`` comes from a lower envelope, in time linear in the
    number of lengths for each bucket.  Whole numbers keep the sums exact at any size.
    """
    if not histogram:
        return []
    longest = [max(1, h[0]) for h in histogram]
    rows = [0]
    for _, n, _ in histogram:
        rows.append(rows[-1] + n)
    m = len(longest)
    cost = [0] + [float("inf")] * m
    choices = []
    for _ in range(min(buckets, m)):
        lines: list[tuple[float, float, int]] = []  # slope, intercept, i; slopes fall
        best, new, at = [0] * (m + 1), [float("inf")] * (m + 1), 0
        for j in range(1, m + 1):
            if cost[j - 1] < float("inf"):
                line = (-rows[j - 1], cost[j - 1], j - 1)
                while len(lines) > 1 and _hides(lines[-2], lines[-1], line):
                    lines.pop()
                lines.append(line)
            at, x = min(at, max(len(lines) - 1, 0)), longest[j - 1]
            while at + 1 < len(lines) and lines[at + 1][0] * x + lines[at + 1][1] <= lines[at][0] * x + lines[at][1]:
                at += 1
            if lines:
                new[j], best[j] = lines[at][0] * x + lines[at][1] + x * rows[j], lines[at][2]
        choices.append(best)
        cost = [0] + new[1:]
    out, j = [], m
    for best in reversed(choices):
        if j:
            out.append(longest[j - 1])
            j = best[j]
    return sorted(set(out))


def _hides(a: tuple, b: tuple, c: tuple) -> bool:
    """Whether line ``b`` is nowhere below both ``a`` and ``c`` (slopes a > b > c)."""
    return (c[1] - a[1]) * (a[0] - b[0]) <= (b[1] - a[1]) * (a[0] - c[0])


def pack_by_length(docs: DataFrame, length: Column, key: str = "doc_id", buckets: int = 16, batch_tokens: int = 65536) -> DataFrame:
    """Add ``n_tokens, bucket, padded_length, batch, position`` to every row.

    ``bucket`` counts from 0 for the shortest sequences, ``padded_length`` is what its rows are
    padded to, ``batch`` numbers the batches of a bucket from 0, and ``position`` is the place in
    the batch.  ``docs`` is read three times: save it first if ``length`` is costly.  A batch holds at most ``batch_tokens`` padded tokens; a sequence longer than that
    is a batch of its own.  A NULL length counts as 0, and empty sequences stay, padded to the
    shortest boundary.  Rows with equal or NULL keys are packed like any others.  An empty table
    gives an empty result.  Added columns replace input columns of the same name.
    """
    hashed = [F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]  # Spark can't hash maps
    rows = pack(docs, key=F.col(f"`{key}`"), mark=F.xxhash64(*hashed), n_tokens=F.coalesce(length, F.lit(0)).cast("bigint"))
    bounds = bucket_boundaries(length_histogram(rows, "n_tokens"), buckets) or [1]
    bucket = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col("n_tokens")))
    rows = rows.withColumn("bucket", bucket)
    rows = rows.withColumn("padded_length", F.element_at(F.array(*[F.lit(b).cast("bigint") for b in bounds]), F.col("bucket") + 1))
    rows = with_offset(rows, ["bucket"], ["key", "n_tokens", "mark"], F.lit(1), "place")
    fit = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_length")))
    rows = rows.withColumns({"batch": F.floor(F.col("place") / fit), "position": F.col("place") % fit})
    return unpack(rows, "n_tokens", "bucket", "padded_length", "batch", "position")
