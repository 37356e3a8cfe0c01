"""Analyses without reference SQL, checked by brute force, stated error bounds or held-out
accuracy."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from tablestats.plans import documents, flowers, lines, passengers
from tests import brute


def _articles(path):
    rows = duckdb.sql(f"SELECT DISTINCT doc_id, text, uploaded_at FROM '{path}/articles.parquet'").fetchall()
    return {d: t for d, t, _ in rows}, {d: u for d, _, u in rows}


@pytest.fixture(scope="module")
def small(sf0001):
    return sf0001


@pytest.fixture(scope="module")
def corpus(small):
    return _articles(small)


@pytest.fixture(scope="module")
def wanted(corpus):
    return brute.near_pairs(corpus[0])


def test_corpus_near_duplicates_is_exact(spark, small, wanted):
    got = {(r["id1"], r["id2"]): r["jaccard_distance"] for r in documents.corpus_near_duplicates(spark, small).collect()}
    assert set(got) == set(wanted)
    assert all(math.isclose(got[p], wanted[p], abs_tol=1e-12) for p in wanted)


def test_similarity_join_is_a_subset_with_exact_distances(spark, small, wanted):
    got = {(r["id1"], r["id2"]): r["jaccard_distance"] for r in documents.similarity_join(spark, small).collect()}
    assert set(got) <= set(wanted)
    assert all(math.isclose(got[p], wanted[p], abs_tol=1e-12) for p in got)
    assert len(got) >= 0.99 * len(wanted)


def test_near_duplicate_clusters(spark, small, corpus, wanted):
    texts = corpus[0]
    vertices = [d for d, t in texts.items() if t is not None and len(t) >= 8]
    comp, sizes = brute.components(wanted, vertices)
    want = {v: (c, sizes[c]) for v, c in comp.items() if sizes[c] >= 2}
    got = {r["doc_id"]: (r["cluster_id"], r["cluster_size"]) for r in documents.near_duplicate_clusters(spark, small).collect()}
    assert got == want


def test_corpus_dedup_keeps_earliest(spark, small, corpus, wanted):
    texts, uploaded = corpus
    vertices = [d for d, t in texts.items() if t is not None]
    comp, sizes = brute.components(wanted, vertices)
    first = {}
    for v in vertices:
        c = comp[v]
        if c not in first or (uploaded[v], v) < (uploaded[first[c]], first[c]):
            first[c] = v
    want = {v: sizes[c] - 1 for c, v in first.items()}
    got = {r["doc_id"]: r["dropped"] for r in documents.corpus_dedup_keep_first(spark, small).collect()}
    assert got == want


def test_lsh_recall(spark, small, wanted):
    r = documents.lsh_recall_check(spark, small).first()
    assert r["wanted"] == len(wanted) and r["found"] <= r["wanted"]
    assert r["recall"] is None or r["recall"] >= 0.99


def _shingled_neighbours(texts):
    ids = sorted(d for d, t in texts.items() if t is not None and len(t) >= 8)
    return list(zip(ids, ids[1:]))


def test_signature_estimate_error(spark, small, corpus):
    texts = corpus[0]
    coefs = brute.coefficients(20)
    errs_p, errs_s = [], []
    for a, b in _shingled_neighbours(texts):
        A, B = brute.shingles(texts[a]), brute.shingles(texts[b])
        j = brute.jaccard(A, B)
        sa, sb = brute.signature(A, coefs), brute.signature(B, coefs)
        errs_p.append(abs(sum(x == y for x, y in zip(sa, sb)) / 20 - j))
        errs_s.append(abs(brute.jaccard(set(sa), set(sb)) - j))
    r = documents.signature_estimate_error(spark, small).first()
    assert r["pairs"] == len(errs_p)
    assert math.isclose(r["mae_positional"], sum(errs_p) / len(errs_p), abs_tol=1e-9)
    assert math.isclose(r["mae_set"], sum(errs_s) / len(errs_s), abs_tol=1e-9)
    assert math.isclose(r["max_positional"], max(errs_p), abs_tol=1e-9)


def test_lsh_tuning_curve(spark, small, corpus):
    from fractions import Fraction

    texts = corpus[0]
    coefs = brute.coefficients(100)
    want = {}
    for a, b in _shingled_neighbours(texts):
        A, B = brute.shingles(texts[a]), brute.shingles(texts[b])
        jf = Fraction(len(A & B), len(A | B))
        sa, sb = brute.signature(A, coefs), brute.signature(B, coefs)
        for bands in (100, 50, 25, 20, 10, 5, 4, 2, 1):
            r = 100 // bands
            seen = any(sa[j * r:(j + 1) * r] == sb[j * r:(j + 1) * r] for j in range(bands))
            key = (bands, math.floor(jf * 100) / 100)
            n, pred, obs = want.get(key, (0, 0.0, 0.0))
            want[key] = (n + 1, pred + 1 - (1 - float(jf) ** r) ** bands, obs + seen)
    got = {(r["bands"], r["bin"]): r for r in documents.lsh_tuning_curve(spark, small).collect()}
    assert set(got) == set(want)
    for key, (n, pred, obs) in want.items():
        assert got[key]["pairs"] == n
        assert math.isclose(got[key]["predicted"], pred / n, abs_tol=1e-9)
        assert math.isclose(got[key]["observed"], obs / n, abs_tol=1e-12)


def test_lsh_walkthrough_scores_every_candidate(spark, small, corpus):
    texts = corpus[0]
    rows = documents.lsh_walkthrough(spark, small).collect()
    cands = {(r["id1"], r["id2"]) for r in documents.lsh_candidates(spark, small).collect()}
    assert {(r["id1"], r["id2"]) for r in rows} == cands
    for r in rows:
        A, B = brute.shingles(texts[r["id1"]]), brute.shingles(texts[r["id2"]])
        assert math.isclose(r["jaccard"], brute.jaccard(A, B), abs_tol=1e-12)
        assert 0 <= r["est_positional"] <= 1 and 0 <= r["est_set"] <= 1


def test_approx_age_quartiles_within_rank_error(spark, sf001):
    got = {r["survived"]: r for r in passengers.approx_age_quartiles(spark, sf001).collect()}
    rows = duckdb.sql(f"SELECT DISTINCT PassengerId, survived, age FROM '{sf001}/passengers.parquet'").fetchall()
    by = {}
    for _, s, a in rows:
        by.setdefault(s, [])
        if a is not None:
            by[s].append(a)
    assert set(got) == set(by)
    for s, ages in by.items():
        ages.sort()
        n = len(ages)
        assert got[s]["n"] == n
        for p, q in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            exact = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(ages) if v == got[s][q]]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n


def test_approx_distinct_words_within_5_percent(spark, sf001):
    exact = duckdb.sql(f"""
        WITH l AS (SELECT DISTINCT line_id, regexp_replace(line, '\\r$', '') AS line FROM '{sf001}/text_lines.parquet')
        SELECT COUNT(DISTINCT w) FROM (SELECT UNNEST(string_split(line, ' ')) AS w FROM l)""").fetchall()[0][0]
    est = lines.approx_distinct_words(spark, sf001).first()["distinct_words"]
    assert abs(est - exact) <= 0.05 * exact


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_survival_classifier_quality(spark, sf001):
    from tablestats.functions.hashing import md5_prefix_int

    scored = {r["PassengerId"]: (r["probability"], r["predicted"]) for r in passengers.survival_classifier(spark, sf001).collect()}
    rows = duckdb.sql(f"SELECT DISTINCT PassengerId, survived FROM '{sf001}/passengers.parquet'").fetchall()
    assert set(scored) == {r[0] for r in rows}
    held = [(pid, y) for pid, y in rows if md5_prefix_int(f"holdout:{pid}") < 0.2 * 2 ** 32 and y is not None]
    train = [y for pid, y in rows if md5_prefix_int(f"holdout:{pid}") >= 0.2 * 2 ** 32 and y is not None]
    majority = max(set(train), key=train.count)
    acc = sum(scored[p][1] == (y == 1) for p, y in held) / len(held)
    base = sum(y == majority for _, y in held) / len(held)
    assert all(0 <= v[0] <= 1 for v in scored.values())
    assert _auc([(scored[p][0], y) for p, y in held]) >= 0.75
    assert acc >= base + 0.08


def test_variety_classifier_quality(spark, sf001):
    from collections import Counter

    from tablestats.functions.hashing import md5_prefix_int

    got = {r["specimen_id"]: r["predicted"] for r in flowers.variety_classifier(spark, sf001).collect()}
    rows = duckdb.sql(f"SELECT DISTINCT * FROM '{sf001}/flowers.parquet'").fetchall()

    def held(sid):
        return md5_prefix_int(f"holdout:{sid}") < 0.2 * 2 ** 32

    train_labels = Counter(r[5] for r in rows if not held(r[0]) and r[5] is not None)
    top4 = {v for v, _ in train_labels.most_common(4)}
    assert set(got) == {r[0] for r in rows}
    assert set(got.values()) <= set(train_labels)
    test = [r for r in rows if held(r[0]) and None not in r[1:5] and r[5] in top4]
    acc = sum(got[r[0]] == r[5] for r in test) / len(test)
    assert acc >= 0.85


def test_word_count_law(spark, sf001):
    toks = lines._tokens(spark, sf001).count()
    total = lines.word_count_by_file(spark, sf001).agg(F.sum("n")).first()[0]
    assert total == toks


def test_outcome_shares_sum_to_one(spark, sf001):
    assert math.isclose(passengers.outcome_share(spark, sf001).agg(F.sum("share")).first()[0], 1.0)


def test_results_survive_repartitioning(spark, sf001):
    from tablestats.operators import similarity as sim
    from tablestats.plans.documents import articles

    docs = articles(spark, sf001)
    a = {tuple(r) for r in sim.lsh_candidates(docs).collect()}
    b = {tuple(r) for r in sim.lsh_candidates(docs.repartition(3)).collect()}
    assert a == b
