"""The earlier document that holds most of a text, against a comparison of all pairs."""

import random

import duckdb
import pytest

from tablestats.operators import reuse, similarity
from tablestats.operators.reuse import reused_text_sources
from tablestats.plans import documents
from tests import brute


def expected(rows, k=8):
    """``{id: (source, share)}`` by comparing every document with all earlier ones; rows are ``(id, text, time)``."""
    sets = {i: brute.shingles(t, k) for i, t, _ in rows if t is not None and len(t) >= k}
    order = sorted(((when, i) for i, _, when in set(rows) if i in sets))
    out = {}
    for at, (_, i) in enumerate(order):
        best = max(((len(sets[i] & sets[j]) / len(sets[i]), -n) for n, (_, j) in enumerate(order[:at])), default=(0, 0))
        if best[0] >= 0.5:
            out[i] = (order[-best[1]][1], best[0])
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_sources_of_uploaded_documents(spark, sf001, scale):
    path = sf001.replace("sf0.01", scale)
    want = expected(duckdb.sql(f"SELECT doc_id, text, uploaded_at FROM '{path}/articles.parquet'").fetchall())
    got = documents.reused_text_sources(spark, path).collect()
    found = {r.doc_id: (r.source_id, r.share) for r in got}
    assert len(found) == len(got) and found.keys() <= want.keys()
    assert sum(found.get(i) == w for i, w in want.items()) >= 0.99 * len(want)
    assert all(found[i][1] == 1 for i, w in want.items() if w[1] == 1)


@pytest.mark.parametrize("per_slice", [2000, 5])
def test_made_up_reuse(spark, monkeypatch, per_slice):
    """A short text inside a long one, a large family with one passage, copies before and after, and odd rows."""
    monkeypatch.setattr(similarity, "COPIES_PER_SLICE", per_slice)
    rng = random.Random(0)
    made = lambda n: "".join(rng.choice("abcdefghij klmnop") for _ in range(n))
    long, passage = made(20_000), made(300)
    texts = [long, long[5000:5030], long[7000:9000] + made(1500), *[made(100) + passage for _ in range(40)], passage, passage, "a" * 50, "a" * 9, "short", "", None, long]
    rows = [(i, t, rng.randrange(5)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[:5], "doc_id bigint, text string, at int").repartition(4)
    got = {r.doc_id: (r.source_id, r.share) for r in reused_text_sources(df, ["at"]).collect()}
    assert got == expected(rows)
    assert reused_text_sources(df.limit(0), ["at"]).count() == 0


def test_pairs_with_folders_and_counts_by_shingle_length(spark, sf0001):
    rows = duckdb.sql(f"SELECT DISTINCT doc_id, text, uploaded_at, file_path FROM '{sf0001}/articles.parquet'").fetchall()
    texts, place = {r[0]: r[1] for r in rows}, {r[0]: (r[2], r[0]) for r in rows}
    folder = {r[0]: r[3].rpartition("/")[0] for r in rows}
    want = {}
    for pair, distance in brute.near_pairs(texts).items():
        a, b = sorted(pair, key=place.get)
        want[(a, b, folder[a], folder[b])] = distance
    got = {tuple(r)[:4]: r.jaccard_distance for r in documents.exact_near_duplicate_pairs_by_source(spark, sf0001).collect()}
    assert got.keys() == want.keys() and all(abs(got[p] - want[p]) < 1e-12 for p in want)
    sweep = documents.near_duplicate_pairs_k_sweep(spark, sf0001, [5, 11]).collect()
    assert [tuple(r) for r in sweep] == [(k, sum(t is not None and len(t) >= k for t in texts.values()), len(brute.near_pairs(texts, k))) for k in (5, 11)]


def test_reuse_where_every_shingle_is_common(spark):
    """Texts of few syllables share nearly all shingles, so longer runs must tell them apart; one text is too short for these."""
    rng = random.Random(1)
    syllables = ["ba", "ko", "mi", "tu", "re", "xo"]
    made = lambda n: "".join(rng.choice(syllables) for _ in range(n))
    texts = [made(150) for _ in range(300)]
    texts += [texts[7][40:200] + made(40), made(60) + texts[200][:150], texts[5][:100] + "-" + texts[5][100:], texts[9][50:70]]
    rows = [(i, t, i // 3) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, at int").repartition(4)
    assert reuse.telling_length(df, 8) > 8
    pairs = reuse.likely_sources(df.withColumnRenamed("at", "place"), 8, 0.5).collect()
    assert {(300, 7), (301, 200), (302, 5), (303, 9)} <= {tuple(p) for p in pairs} and len(pairs) < 3000
    got = {r.doc_id: (r.source_id, r.share) for r in reused_text_sources(df, ["at"]).collect()}
    want = expected(rows)
    assert {i: got.get(i) for i in range(300, 304)} == {i: want[i] for i in range(300, 304)}
    assert all(got[i] == want[i] for i in got)


def test_pairs_by_shingle_length_count_copies_of_long_enough_texts(spark, monkeypatch):
    """Copies of a 7-character text count up to that length; the texts meet once for all lengths."""
    text = "the quick brown fox jumps over the lazy dog, and runs away from it at once"
    texts = ["seven c", "seven c", "seven c", text, text, text + "!", text[:40], None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    met = []
    monkeypatch.setattr(similarity, "with_both_texts", lambda *a, f=similarity.with_both_texts: met.append(a) or f(*a))
    got = {r.k: r.pairs for r in similarity.near_duplicate_pair_counts(df, [5, 7, 8, 80]).collect()}
    want = {k: len(brute.near_pairs(dict(enumerate(texts)), k)) for k in (5, 7, 8)}
    assert got == want == {5: 6, 7: 6, 8: 3} and len(met) == 1
