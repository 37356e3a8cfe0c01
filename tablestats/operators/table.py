"""Table operations: projection, renaming, scoring, binning, filters, sampling, sorting,
distinct rows and counts, appends and per-key deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablestats.functions.hashing import keyed_fraction_test
from tablestats.functions.names import col, cols


def one_per_key(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Keep one row per key, for tables whose rows sharing a key are identical copies.

    With ``partitions``, the rows are hash-partitioned by the keys into exactly that many
    partitions first; the deduplication reuses that partitioning, and adaptive execution
    keeps the count, so CPU-heavy work that follows stays spread over the cluster.
    """
    if partitions:
        df = df.repartition(partitions, *cols(keys))
    return df.dropDuplicates(list(keys))


def shuffle_partitions(df: DataFrame) -> int:
    """The session's configured shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project by name; dotted and spaced names are taken literally."""
    return df.select(*cols(names))


def select_fields(df: DataFrame, struct_col: str, fields: Mapping[str, str]) -> DataFrame:
    """Lift fields of a struct column into top-level columns: ``{alias: field}``."""
    s = col(struct_col)
    return df.select(*[s.getField(f).alias(a) for a, f in fields.items()])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename many columns at once, including case-only changes and names with spaces."""
    return df.withColumnsRenamed(dict(mapping))


def weighted_score(df: DataFrame, weights: Mapping[str, float], name: str = "score") -> DataFrame:
    """Add ``name = sum(w * c)`` in double precision; NULL if any input is NULL."""
    terms = [F.lit(float(w)) * col(c).cast("double") for c, w in weights.items()]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return df.withColumn(name, total)


def bucket_column(df: DataFrame, column: str, width: int = 10, name: str = "bucket") -> DataFrame:
    """Add the lower edge of the fixed-width bin holding ``column``: ``floor(x / w) * w``."""
    return df.withColumn(name, (F.floor(col(column) / F.lit(width)) * F.lit(width)).cast("bigint"))


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows where ``condition`` is true (unknown drops the row)."""
    return df.filter(condition)


def filter_sql(df: DataFrame, predicate: str) -> DataFrame:
    """Keep rows where the SQL predicate string is true."""
    return df.where(predicate)


def sample_rows(df: DataFrame, fraction: float = 0.5, seed: int = 5, key: str | None = None) -> DataFrame:
    """Seeded sample without replacement.

    With ``key``, each key is kept when ``H('seed:key') < fraction * 2^32``: repeatable,
    independent of partitioning, and rows of one key are kept or dropped together.  Without a
    key this is Spark's Bernoulli sample, which also depends on the partitioning.
    """
    if key is None:
        return df.sample(False, fraction, seed)
    return df.filter(keyed_fraction_test(key, fraction, seed))


def count_rows(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """One row: ``rows`` and, with a condition, ``matching`` (rows where it is true)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if condition is not None:
        aggs.append(F.count_if(F.coalesce(condition, F.lit(False))).alias("matching"))
    return df.agg(*aggs)


def distinct_rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Distinct combinations of the given columns (NULLs compare equal)."""
    return df.select(*cols(names)).distinct()


def distinct_count(df: DataFrame, names: Sequence[str], alias: str = "n") -> DataFrame:
    """Exact number of distinct combinations, those holding NULLs included.

    ``count(DISTINCT a, b)`` would skip combinations with a NULL, so this deduplicates and
    counts instead; the distinct step is a partial/final hash aggregate.
    """
    return df.select(*cols(names)).distinct().agg(F.count(F.lit(1)).alias(alias))


def sort_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Total order by ``keys`` (range-partitioned sort)."""
    return df.orderBy(*keys)


def numbered(df: DataFrame, keys: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in the total order ``keys``.

    No single-partition window: the rows are range-partitioned and sorted, then materialised
    with a reliable checkpoint so the partitions are stable.  ``monotonically_increasing_id``
    holds the partition id in its upper bits and the row's index within the partition in its
    lower 33 bits; a partition's offset is the sum of the sizes of the partitions before it
    (one small row per partition).
    """
    from tablestats.sources.workspace import checkpoint_root

    checkpoint_root(df.sparkSession)
    names = df.columns
    ordered = df.orderBy(*keys).select("*", F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    low = (1 << 33) - 1
    part = F.shiftright(F.col("_mid"), 33)
    sizes = ordered.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_off"))
    out = ordered.join(F.broadcast(offsets), part == F.col("_pid"))
    pos = (F.col("_off") + F.col("_mid").bitwiseAND(F.lit(low)) + F.lit(1)).cast("bigint")
    return out.select(pos.alias(name), *[col(c) for c in names])


def top_rows(df: DataFrame, keys: Sequence[Column], n: int = 5, name: str = "pos") -> DataFrame:
    """First ``n`` rows of the order ``keys`` with their 1-based position.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of at most
    ``n`` rows per partition, never a full sort.
    """
    top = df.orderBy(*keys).limit(n)
    w = Window.orderBy(*keys)
    return top.select(F.row_number().over(w).alias(name), *[col(c) for c in df.columns])


def append_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Positional UNION ALL: columns match by position and keep ``df``'s names; types widen."""
    return df.union(other)
