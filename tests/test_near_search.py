"""The search for near duplicates by the keys of their shingle sets."""

import random

import numpy as np
import pytest

from tablestats.functions import shingle_sets as sets
from tablestats.operators import similarity
from tests import brute


@pytest.mark.parametrize("k", [1, 5, 8, 11])
def test_overlap_is_exact(k):
    rng = random.Random(k)
    for alphabet in ("ab", "abcdefgh é😀", "".join(map(chr, range(0x4E00, 0x5E00)))):
        a = "".join(rng.choices(alphabet, k=300))
        for b in (a, a[:150] + "x" + a[151:], a[::-1], a[:5], ""):
            ours, theirs = ({t[i : i + k] for i in range(len(t) - k + 1)} for t in (a, b))
            assert sets.overlap(a, b, k) == sets.overlap(b, a, k) == (len(ours & theirs), len(ours | theirs))


def test_two_texts_shorter_than_a_shingle():
    assert sets.overlap("abc", "def", 8) == sets.overlap("", "abcdef", 8) == (0, 0)


def test_banded_pairs_are_scored_with_one_set_a_text(spark, monkeypatch):
    """Made-up texts that all share a band: each is read once, not once for each of its pairs."""
    rng = random.Random(2)
    texts = ["the same start of all these texts, which goes on for quite a while: " + "".join(rng.choices("abc", k=40)) for _ in range(30)] + ["short"]
    first, second = np.triu_indices(len(texts), 1)
    read, code_points = [], sets.code_points
    monkeypatch.setattr(sets, "code_points", lambda text: read.append(text) or code_points(text))
    both, either = sets.overlaps(texts, first, second, 8)
    assert sorted(read) == sorted(texts)
    assert list(zip(both, either)) == [sets.overlap(texts[i], texts[j], 8) for i, j in zip(first, second)]
    docs = spark.createDataFrame(list(enumerate(texts[:-1])), "doc_id bigint, text string")
    want = {(i, j): b / e for i, j, b, e in zip(first, second, both, either) if j < 30}
    got = {(r.id1, r.id2): r.jaccard for r in similarity.lsh_scores(docs).collect()}
    assert len(got) > 30 and all(want[p] == jaccard for p, jaccard in got.items())


@pytest.mark.parametrize("least", [0.5, 0.8, 0.9])
def test_similar_sets_share_enough_keys(least):
    rng = np.random.default_rng(1)
    weights = rng.integers(1, 200, sets.RARITY_CLASSES)
    for size in [1, 2, 5, 9, 60, 63, 64, 130, 255, 256, 300, 511, 512, 900, 1023, 1030, 5000] * 3:
        own = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        lost = rng.integers(0, int((1 - least) * size + 1e-9) + 1)
        new = int((size - lost) / least - size + 1e-9)  # the similarity is just not below the limit
        other = np.unique(np.concatenate((own[rng.permutation(size)[lost:]], rng.integers(0, 1 << 63, new, dtype=np.uint64))))
        assert len(np.intersect1d(own, other)) / len(np.union1d(own, other)) >= least
        both = np.intersect1d(sets.search_keys(own, weights, least), sets.search_keys(other, weights, least))
        classes = (both & 63).tolist()
        assert any(classes.count(c) >= sets.shared_keys(c) for c in set(classes)), size


def test_texts_of_the_same_frequent_words_are_not_compared(spark):
    """Made-up texts of 40 words: they share many shingles, but only the edited copies are near duplicates."""
    rng = random.Random(5)
    words = ["".join(rng.choices("aeioulmnrst", k=7)) for _ in range(40)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(120)]
    texts += [t[:300] + "changed" + t[307:] for t in texts[:10]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(r.id1, r.id2) for r in similarity.likely_pairs(docs, 8, 0.8).collect()}
    assert set(brute.near_pairs(dict(enumerate(texts)))) <= found and len(found) < 200
