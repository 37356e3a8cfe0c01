"""Nearest rows and edited copies, against comparisons of all pairs."""

import math
import random
import re
from collections import Counter

import duckdb
import pytest

from tablestats.operators import similarity
from tablestats.operators.neighbours import nearest_rows
from tablestats.operators.revisions import document_revisions
from tablestats.plans import cars, documents
from tests import brute
from tests.compare import diff


def nearest(rows, k):
    """``{(key, rank): (other, distance)}`` by comparing every row with all others."""
    known = [r for r in rows if None not in r]
    columns = list(zip(*[r[1:] for r in known]))
    sds = [math.sqrt(sum((x - sum(c) / len(c)) ** 2 for x in c) / len(c)) for c in columns]
    far = lambda a, b: round(math.sqrt(sum(((x - y) / s) ** 2 for x, y, s in zip(a[1:], b[1:], sds) if s)), 6)
    out = {}
    for a in known:
        ranked = sorted((far(a, b), b[0]) for b in known if b[0] != a[0])[:k]
        out |= {(a[0], i + 1): (other, d) for i, (d, other) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("per_slice", [2000, 7])
def test_nearest_rows(spark, monkeypatch, per_slice):
    """Clusters, a large group of equal rows, far outliers, a constant column and a NULL."""
    monkeypatch.setattr(similarity, "COPIES_PER_SLICE", per_slice)
    rng = random.Random(1)
    points = [(rng.gauss(0, 1), rng.randrange(3), 7) for _ in range(80)] + [(0.5, 1, 7)] * 40 + [(900.0, 1, 7), (-4000.0, 2, 7), (None, 1, 7)]
    rows = [(f"r{i:03}", *p) for i, p in enumerate(points)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, x double, y int, z int")
    got = {(r.key, r["rank"]): (r.other, r.distance) for r in nearest_rows(df, "key", ["x", "y", "z"], 4).collect()}
    assert got == nearest(rows, 4)


def test_nearest_of_few_rows(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 1.0)], "key string, x double")
    assert sorted(tuple(r) for r in nearest_rows(df, "key", ["x"]).collect()) == [
        ("a", 1, "b", 0.0), ("a", 2, "c", 0.0), ("b", 1, "a", 0.0), ("b", 2, "c", 0.0), ("c", 1, "a", 0.0), ("c", 2, "b", 0.0)]
    assert nearest_rows(df.limit(1), "key", ["x"]).count() == 0
    assert nearest_rows(df.limit(0), "key", ["x"]).count() == 0


def test_similar_cars_of_a_larger_catalogue(spark, sf001):
    path = sf001.replace("sf0.01", "sf0.1")
    assert diff(cars.similar_cars(spark, path), path, cars.SIMILAR_CARS_SQL) is None


def revisions(rows):
    """``{id: (source, jaccard, kept, added, removed)}`` and all changed lines; rows are ``(id, text, time)``."""
    texts = {i: t for i, t, _ in rows if t is not None and len(t) >= 8}
    sets = {i: brute.shingles(t) for i, t in texts.items()}
    order = [i for _, i in sorted({(when, i) for i, _, when in rows if i in texts})]
    lines = {i: Counter(re.split("\r\n|\n|\r", re.sub("(\r\n|\n|\r)\\Z", "", t))) for i, t in texts.items()}
    out, changes = {}, set()
    for at, i in enumerate(order):
        best, source = 0.8, None
        for j in order[:at]:
            if min(len(sets[i]), len(sets[j])) > best * max(len(sets[i]), len(sets[j])) and (sim := brute.jaccard(sets[i], sets[j])) > best:
                best, source = sim, j
        if source is not None:
            added, removed = lines[i] - lines[source], lines[source] - lines[i]
            out[i] = (source, best, (lines[i] & lines[source]).total(), added.total(), removed.total())
            changes |= {(i, source, what, line, n) for what, c in (("added", added), ("removed", removed)) for line, n in c.items()}
    return out, changes


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_revisions_of_uploaded_documents(spark, sf001, tmp_path, scale):
    path = sf001.replace("sf0.01", scale)
    want, changes = revisions(duckdb.sql(f"SELECT DISTINCT doc_id, text, uploaded_at FROM '{path}/articles.parquet'").fetchall())
    got = documents.document_revisions(spark, path, str(tmp_path / "changes")).collect()
    assert len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want
    written = [tuple(r) for r in spark.read.parquet(str(tmp_path / "changes")).collect()]
    assert len(written) == len(changes) and set(written) == changes


def test_made_up_revisions(spark):
    """Other line ends, repeated lines, copies uploaded before and after an edit, different texts with the same shingles."""
    base = "\n".join(f"line {i} of a made-up text" for i in range(40))
    texts = [base, base.replace("\n", "\r") + "\r", base + "\nline 0 of a made-up text\n", base, base.replace("line 7 ", "row 7 "),
             "a" * 30, "a" * 20, "a" * 30, "a" * 20, "short", "", None, "\n" * 12, "\n" * 9]
    rows = [(i, t, (i * 5) % 3) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[:4], "doc_id bigint, text string, at int")
    found, changed = document_revisions(df, ["at"])
    want, changes = revisions(rows)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == want
    assert {tuple(r) for r in changed.collect()} == changes
    assert document_revisions(df.limit(0), ["at"])[0].count() == 0
