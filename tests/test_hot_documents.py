"""Near-duplicate joins when one text has many partners or copies, with slices of three rows."""

import random

import pytest

from tablestats.operators import similarity
from tests import brute


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: one base with 25 edited versions, 8 copies of it, and some unrelated ones."""
    rng = random.Random(3)
    base = "".join(rng.choices("abcdefgh ", k=400))
    edited = [base[:i * 9] + "XYZ" + base[i * 9 + 3:] for i in range(1, 26)]
    other = ["".join(rng.choices("abcdefgh ", k=200)) for _ in range(5)]
    return dict(enumerate([base, *edited, *[base] * 8, *other, "", "short", "short", None]))


@pytest.fixture
def docs(spark, texts, monkeypatch):
    monkeypatch.setattr(similarity, "COPIES_PER_SLICE", 3)
    return spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")


def test_exact_join_finds_every_pair(docs, texts):
    want = brute.near_pairs(texts)
    got = [(r.id1, r.id2) for r in similarity.exact_similarity_join(docs).collect()]
    assert len(want) > 300 and sorted(got) == sorted(want)


def test_scores_of_candidates_are_exact(docs, texts):
    rows = similarity.lsh_scores(docs).collect()
    sets = {d: brute.shingles(t) for d, t in texts.items()}
    assert len({(r.id1, r.id2) for r in rows}) == len(rows) > 300
    assert all(r.jaccard == pytest.approx(brute.jaccard(sets[r.id1], sets[r.id2])) for r in rows)


def test_recall_counts_pairs_of_copies(docs, texts):
    want = brute.near_pairs(texts)
    found = {(r.id1, r.id2) for r in similarity.lsh_candidates(docs).collect()}
    row = similarity.lsh_recall(docs).first()
    assert (row.wanted, row.found) == (len(want), len(found & set(want)))
