"""The manifest is merged where it lies, and merging again changes nothing."""

import pytest

from tablestats.operators.changes import KeyedTable, latest_changes, version_history
from tablestats.plans import manifest
from tests.compare import diff

ORDER, VALUES = {"t": "int", "u": "int"}, ["v"]


def _changes(spark, rows):
    df = spark.createDataFrame(rows, "k bigint, t int, u int, op string, v int")
    return latest_changes(df, "k", list(ORDER), VALUES)


def test_two_runs_leave_one_table_at_one_path(spark, sf0001, tmp_path):
    path = str(tmp_path / "manifest")
    manifest.create_manifest(spark, sf0001, path)
    for _ in range(2):
        assert diff(manifest.manifest_upsert(spark, sf0001, path), sf0001, manifest.MANIFEST_UPSERT_SQL) is None
    assert diff(spark.read.parquet(path).filter("present").select(*manifest.PASSENGER_COLUMNS), sf0001,
                manifest.MANIFEST_UPSERT_SQL) is None


def test_changes_arrive_in_several_merges(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k", ["k", "name", "v"], ORDER, folder_rows=1)
    table.create(spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "c", 3)], "k bigint, name string, v int"))
    untouched = {f: f.stat().st_mtime_ns for f in tmp_path.glob("t/part=*/*.parquet")}
    table.merge(_changes(spark, [(1, 5, 1, "delete", None)]), VALUES)
    assert {r.k for r in table.rows().collect()} == {2, 3}
    assert any(f.exists() and f.stat().st_mtime_ns == m for f, m in untouched.items())
    # A key that was deleted comes back without its old name; a new one has none.
    table.merge(_changes(spark, [(1, 6, 2, "upsert", 9), (4, 1, 3, "upsert", None), (2, 1, 4, "upsert", 7)]), VALUES)
    assert {tuple(r) for r in table.rows().collect()} == {(1, None, 9), (2, "b", 7), (3, "c", 3), (4, None, None)}


def test_every_row_can_be_deleted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k", ["k", "v"], ORDER, folder_rows=1)
    table.create(spark.createDataFrame([(1, 1)], "k bigint, v int"))
    table.merge(_changes(spark, [(1, 5, 1, "delete", None)]), VALUES)
    assert table.rows().count() == 0


def test_a_late_older_update_changes_nothing(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k", ["k", "name", "v"], ORDER)
    table.create(spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "c", 3)], "k bigint, name string, v int"))
    table.merge(_changes(spark, [(1, 9, 1, "upsert", 10), (2, 9, 2, "upsert", 20), (3, 9, 3, "delete", None)]), VALUES)
    late = [(1, 5, 4, "upsert", -1), (2, 5, 5, "delete", None), (3, 5, 6, "upsert", -3)]
    for _ in range(2):
        table.merge(_changes(spark, late), VALUES)
        # The late delete of 2 lies before its last upsert, so it only takes the name.
        assert {tuple(r) for r in table.rows().collect()} == {(1, "a", 10), (2, None, 20)}


@pytest.mark.parametrize("folders_done", [0, 1])
def test_a_merge_that_stops_between_folders_is_finished_later(spark, tmp_path, monkeypatch, folders_done):
    table = KeyedTable(spark, str(tmp_path / "t"), "k", ["k", "v"], ORDER, folder_rows=2)
    table.create(spark.createDataFrame([(i, i) for i in range(12)], "k bigint, v int"))
    write = KeyedTable._write

    def stop(self, rows, folders, mode):
        """One folder has been replaced and the next one is gone."""
        old = sorted(tmp_path.glob("t/part=*"))
        if folders_done:
            write(self, rows.filter(self._part(folders) == int(old[0].name[5:])), folders, mode)
        old[1].rename(tmp_path / "gone")
        raise RuntimeError("stopped")

    monkeypatch.setattr(KeyedTable, "_write", stop)
    changes = _changes(spark, [(i, 1, i, "upsert", 100 + i) for i in range(0, 14, 2)] + [(1, 1, 99, "delete", None)])
    with pytest.raises(RuntimeError):
        table.merge(changes, VALUES)
    monkeypatch.setattr(KeyedTable, "_write", write)
    want = {(i, 100 + i) for i in range(0, 14, 2)} | {(i, i) for i in range(3, 12, 2)}
    again = KeyedTable(spark, str(tmp_path / "t"), "k", ["k", "v"], ORDER)
    assert {tuple(r) for r in again.rows().collect()} == want
    again.merge(changes, VALUES)
    assert {tuple(r) for r in again.rows().collect()} == want


def test_folders_grow_with_the_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k", ["k"], ORDER, folder_rows=10)
    table.create(spark.range(200).withColumnRenamed("id", "k"))
    assert len(list(tmp_path.glob("t/part=*"))) == 21


def test_history_of_made_up_updates(spark):
    base = spark.createDataFrame([(1, 10), (2, 20), (4, 40)], "k bigint, v int")
    rows = [(1, 5, 1, "upsert", 11), (1, 5, 2, "upsert", None), (1, 7, 3, "delete", None), (1, 9, 4, "upsert", 12), (1, 9, 4, "upsert", 12), (3, 1, 5, "upsert", 30), (4, 2, 6, "delete", None)]
    updates = spark.createDataFrame(rows, "k bigint, t int, u int, op string, v int")
    got = {tuple(r) for r in version_history(base, updates, "k", "t", "u", ["v"]).collect()}
    assert got == {(1, None, 5, 10), (1, 5, 7, None), (1, 9, None, 12), (2, None, None, 20), (3, 1, None, 30), (4, None, 2, 40)}
