"""Applying a change feed (upserts and deletes) to a keyed table, and telling its history.

For every key only the last update matters, ordered by ``(recorded_at, update_id)``.  Both
"the last update" and "the earliest delete" are commutative aggregates (``max`` and ``min``
of structs), so they can be computed in one grouped aggregate, merged across micro-batches,
and re-applied without changing the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablestats.functions.names import col, cols, quote
from tablestats.sources.workspace import new_work_dir, saved_table


def latest_changes(updates: DataFrame, key: str, order: Sequence[str], values: Sequence[str], op: str = "op") -> DataFrame:
    """Per key: ``last`` (struct of order columns, op and values of the greatest update) and
    ``first_delete`` (struct of the order columns of the smallest delete, NULL if none)."""
    order_cols = cols(order)
    last = F.max(F.struct(*order_cols, col(op).alias("op"), *[col(v).alias(v) for v in values])).alias("last")
    first_delete = F.min(F.when(col(op) == "delete", F.struct(*order_cols))).alias("first_delete")
    return updates.groupBy(col(key).alias(key)).agg(last, first_delete)


def apply_changes(base: DataFrame, changes: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """``columns`` of every key of either table, with ``present, changed, deleted``.

    ``base`` may have the last three from an earlier call; without them all its keys are present and have had no update.  ``changed`` is the order of the last update that a key has had, and ``deleted``
    that of its first delete, both as structs and NULL if there was none.  With them it doesn't matter in how many
    parts and in which order updates arrive: one that is older than ``changed`` sets nothing.

    An upsert sets ``values`` and keeps the other columns, which are NULL when the key is new or a
    delete precedes the upsert.  A deleted key has only NULLs and is not present.
    """
    never = F.lit(None).cast(changes.schema["first_delete"].dataType)
    for name, start in (("present", F.lit(True)), ("changed", never), ("deleted", never)):
        base = base if name in base.columns else base.withColumn(name, start)
    newest = F.struct(*[F.col("c.last")[o].alias(o) for o in order])
    newer = F.col("c.last").isNotNull() & F.coalesce(newest > F.col("m.changed"), F.lit(True))
    changed = F.when(newer, newest).otherwise(F.col("m.changed"))
    deleted = F.least("m.deleted", "c.first_delete")
    present = F.when(newer, F.col("c.last")["op"] != "delete").otherwise(F.col("m.present"))
    kept = present & ~F.coalesce(deleted < changed, F.lit(False))
    out = []
    for c in columns:
        old = F.col(f"m.{quote(c)}")
        if c == key:
            out.append(F.coalesce(old, F.col(f"c.{quote(c)}")).alias(c))
        elif c in values:
            out.append(F.when(present, F.when(newer, F.col("c.last")[c]).otherwise(old)).alias(c))
        else:
            out.append(F.when(kept, old).alias(c))
    j = base.alias("m").join(changes.alias("c"), F.col(f"m.{quote(key)}") == F.col(f"c.{quote(key)}"), "full_outer")
    return j.select(*out, present.alias("present"), changed.alias("changed"), deleted.alias("deleted"))


class KeyedTable:
    """A Parquet table that changes are merged into where it lies.

    Rows lie in folders by a hash of their key, about ``folder_rows`` in each when the table is created, and
    a merge rewrites only the folders of keys that it changes.  Deleted keys stay as rows that are not present,
    so a merge never has to empty a folder.

    A run may stop at any moment.  The merged rows are written aside first, and a journal names them while folders
    are replaced; whoever reads or merges next finishes a replacement that was interrupted.  Merging the
    same changes again leaves the table as it is.  One job at a time may merge.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, columns: Sequence[str], order: Mapping[str, str], folder_rows: int = 100_000):
        """``order`` names the columns that order updates, with their types."""
        self.spark, self.path, self.key, self.columns, self.order, self.folder_rows = spark, path.rstrip("/"), key, list(columns), dict(order), folder_rows

    def create(self, rows: DataFrame) -> None:
        """Write the first rows, one per key.  The folder must not exist."""
        never = F.lit(None).cast("struct<" + ",".join(f"{quote(o)}:{kind}" for o, kind in self.order.items()) + ">")
        rows = saved_table(rows.select(*cols(self.columns), F.lit(True).alias("present"), never.alias("changed"), never.alias("deleted")), "first-rows")
        folders = 1 + rows.count() // self.folder_rows
        self._note("layout", str(folders))
        self._write(rows, folders, "errorifexists")

    def rows(self) -> DataFrame:
        """The table as it is now."""
        self.recover()
        return self._read().filter("present").select(*cols(self.columns))

    def merge(self, changes: DataFrame, values: Sequence[str]) -> None:
        """Apply what :func:`latest_changes` gives."""
        self.recover()
        folders = int(self._noted("layout"))
        changes = saved_table(changes, "changes")
        touched = [r.part for r in changes.select(self._part(folders).alias("part")).distinct().collect()]  # one number a folder
        old = self._read().filter(F.col("part").isin(touched)).drop("part")
        merged = new_work_dir(self.spark, "merged")
        apply_changes(old, changes, self.key, list(self.order), values, self.columns).write.parquet(merged)
        self._replace(merged)

    def recover(self) -> None:
        """Finish replacing folders if the last merge was stopped meanwhile."""
        pending = self._noted("journal")
        if pending:
            self._replace(pending)

    def _replace(self, merged: str) -> None:
        self._note("journal", merged)
        self._write(self.spark.read.parquet(merged), int(self._noted("layout")), "overwrite")
        self._note("journal", "")

    def _note(self, name: str, value: str) -> None:
        """Keep one value beside the table.  A single file holds it, which is there as a whole or not at all."""
        self.spark.createDataFrame([(value,)], "value string").coalesce(1).write.mode("overwrite").parquet(f"{self.path}-{name}")

    def _noted(self, name: str) -> str | None:
        try:
            row = self.spark.read.schema("value string").parquet(f"{self.path}-{name}").first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return row and row.value

    def _part(self, folders: int) -> Column:
        return F.pmod(F.xxhash64(F.col(quote(self.key)).cast("string")), F.lit(folders)).cast("int")

    def _read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def _write(self, rows: DataFrame, folders: int, mode: str) -> None:
        rows.withColumn("part", self._part(folders)).hint("rebalance", "part").write.mode(mode).option(
            "partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self.path)


def version_history(base: DataFrame, updates: DataFrame, key: str, time: str, tie: str, values: Sequence[str], op: str = "op") -> DataFrame:
    """Every version of each key with its period of validity: ``key, valid_from, valid_to, *values``.

    The row of ``base`` is a key's first version, without a start.  An upsert starts a version at its ``time`` with
    its own values, also if nothing changed.  A version ends at the key's next update, upsert or delete, and is
    current while ``valid_to`` is NULL.  Of updates with equal times only the one with the greatest ``tie`` counts,
    so periods never overlap; redelivered updates change nothing.  ``base`` has one row per key.

    Updates are combined per key and time before they are shuffled, and one window orders each key's versions.
    """
    fields = cols(values)
    last = F.max(F.struct(col(tie).alias("tie"), (col(op) == "delete").alias("gone"), F.struct(*fields).alias("v")))
    counted = updates.groupBy(col(key).alias("key"), col(time).alias("valid_from")).agg(last.alias("last"))
    first = base.select(col(key).alias("key"), F.lit(None).cast(updates.schema[time].dataType).alias("valid_from"), F.lit(False).alias("gone"), F.struct(*fields).alias("v"))
    events = first.unionByName(counted.select("key", "valid_from", "last.gone", "last.v"))
    following = F.lead("valid_from").over(Window.partitionBy("key").orderBy(F.asc_nulls_first("valid_from")))
    versions = events.withColumn("valid_to", following).filter("not gone")
    return versions.select(F.col("key").alias(key), "valid_from", "valid_to", *[F.col("v").getField(v).alias(v) for v in values])
