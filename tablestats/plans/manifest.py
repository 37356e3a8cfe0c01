"""The passenger manifest, kept up to date by a feed of changes.

The manifest is one table at a fixed path.  Each run merges the feed into it in place; updates
that were delivered or merged before change nothing.
"""

from __future__ import annotations

from tablestats.operators import table
from tablestats.operators.changes import KeyedTable, latest_changes, version_history
from tablestats.sources.tables import read_table
from tablestats.sources.workspace import new_work_dir

PASSENGER_COLUMNS = ["PassengerId", "survived", "Pclass", "Name", "sex", "age", "SibSp", "Parch",
                     "Ticket", "Fare", "Cabin", "Embarked"]
UPDATE_VALUES = ["survived", "Pclass", "sex", "age", "Fare", "Embarked"]
UPDATE_ORDER = {"recorded_at": "timestamp", "update_id": "bigint"}


def manifest_table(spark, path: str) -> KeyedTable:
    return KeyedTable(spark, path, "PassengerId", PASSENGER_COLUMNS, UPDATE_ORDER)


def create_manifest(spark, data_dir, path: str) -> KeyedTable:
    """A new manifest at ``path`` with the passengers of a data folder."""
    manifest = manifest_table(spark, path)
    manifest.create(table.one_per_key(read_table(spark, data_dir, "passengers"), ["PassengerId"]))
    return manifest


def merge_updates(manifest: KeyedTable, updates) -> None:
    """Merge a table of updates into the manifest."""
    manifest.merge(latest_changes(updates, "PassengerId", list(UPDATE_ORDER), UPDATE_VALUES), UPDATE_VALUES)


def manifest_upsert(spark, data_dir, path: str | None = None):
    """Merge the change feed into the manifest at ``path``, or into a new one, and return its rows."""
    manifest = manifest_table(spark, path) if path else create_manifest(spark, data_dir, new_work_dir(spark, "manifest"))
    merge_updates(manifest, read_table(spark, data_dir, "manifest_updates"))
    return manifest.rows()


def manifest_history(spark, data_dir):
    """Every version of each passenger's record with its period of validity."""
    passengers = table.one_per_key(read_table(spark, data_dir, "passengers").select("PassengerId", *UPDATE_VALUES), ["PassengerId"])
    return version_history(passengers, read_table(spark, data_dir, "manifest_updates"), "PassengerId", "recorded_at", "update_id", UPDATE_VALUES)


MANIFEST_HISTORY_SQL = """
WITH u AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY PassengerId, recorded_at ORDER BY update_id DESC) AS rn FROM manifest_updates) WHERE rn = 1),
e AS (SELECT PassengerId, NULL AS valid_from, 'upsert' AS op, survived, Pclass, sex, age, Fare, Embarked FROM (SELECT DISTINCT * FROM passengers)
      UNION ALL SELECT PassengerId, recorded_at, op, survived, Pclass, sex, age, Fare, Embarked FROM u)
SELECT PassengerId, valid_from, valid_to, survived, Pclass, sex, age, Fare, Embarked
FROM (SELECT *, LEAD(valid_from) OVER (PARTITION BY PassengerId ORDER BY valid_from NULLS FIRST) AS valid_to FROM e) WHERE op <> 'delete'
"""

MANIFEST_UPSERT_SQL = """
WITH p AS (SELECT DISTINCT * FROM passengers),
u AS (SELECT DISTINCT * FROM manifest_updates),
last AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY PassengerId ORDER BY recorded_at DESC, update_id DESC) AS rn FROM u) WHERE rn = 1),
del AS (SELECT l.PassengerId, BOOL_OR(d.update_id IS NOT NULL) AS deleted_before
        FROM last l LEFT JOIN u d ON d.PassengerId = l.PassengerId AND d.op = 'delete'
         AND (d.recorded_at < l.recorded_at OR (d.recorded_at = l.recorded_at AND d.update_id < l.update_id))
        GROUP BY l.PassengerId)
SELECT COALESCE(p.PassengerId, l.PassengerId) AS PassengerId,
       CASE WHEN l.PassengerId IS NULL THEN p.survived ELSE l.survived END AS survived,
       CASE WHEN l.PassengerId IS NULL THEN p.Pclass ELSE l.Pclass END AS Pclass,
       CASE WHEN l.PassengerId IS NOT NULL AND del.deleted_before THEN NULL ELSE p.Name END AS Name,
       CASE WHEN l.PassengerId IS NULL THEN p.sex ELSE l.sex END AS sex,
       CASE WHEN l.PassengerId IS NULL THEN p.age ELSE l.age END AS age,
       CASE WHEN l.PassengerId IS NOT NULL AND del.deleted_before THEN NULL ELSE p.SibSp END AS SibSp,
       CASE WHEN l.PassengerId IS NOT NULL AND del.deleted_before THEN NULL ELSE p.Parch END AS Parch,
       CASE WHEN l.PassengerId IS NOT NULL AND del.deleted_before THEN NULL ELSE p.Ticket END AS Ticket,
       CASE WHEN l.PassengerId IS NULL THEN p.Fare ELSE l.Fare END AS Fare,
       CASE WHEN l.PassengerId IS NOT NULL AND del.deleted_before THEN NULL ELSE p.Cabin END AS Cabin,
       CASE WHEN l.PassengerId IS NULL THEN p.Embarked ELSE l.Embarked END AS Embarked
FROM p FULL OUTER JOIN last l ON p.PassengerId = l.PassengerId
LEFT JOIN del ON del.PassengerId = l.PassengerId
WHERE l.PassengerId IS NULL OR l.op <> 'delete'
"""
