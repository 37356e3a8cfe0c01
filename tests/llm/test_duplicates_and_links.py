import random

import numpy as np
import pytest

from tablestats.llm import near_duplicates
from tablestats.llm.embeddings import embedding_links, tile_links
from tablestats.llm.near_duplicates import dart_minhash, drop_near_duplicates, near_duplicate_classes, shingles


def components(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_shingles_are_runs_of_five_words():
    text = "a b  c\nd e f g"
    assert len(shingles(text)) == 3 and set(shingles("b c d e f")) <= set(shingles(text))
    assert len(shingles("a b")) == 1 and len(shingles(" \n")) == 0
    assert len(shingles("x y " * 50)) == 2


def test_signatures_agree_as_often_as_weighted_sets_are_alike():
    rng = np.random.default_rng(0)
    elements = rng.integers(0, 1 << 62, 60).astype(np.uint64)
    a, b = rng.integers(1, 9, 60) * 0.5, rng.integers(1, 9, 60) * 0.5
    a[:5] = b[-5:] = 0
    want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    size = 4000
    assert (dart_minhash(elements, a, size) == dart_minhash(elements, b, size)).mean() == pytest.approx(want, abs=0.04)


def variants(seed):
    """Made-up texts: chains of small edits, exact copies, and texts that share only a passage."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts, passage = [], " ".join(word() for _ in range(30))
    for _ in range(12):
        text = [word() for _ in range(rng.choice([6, 60, 200]))]
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(max(1, len(text) // 60)):
                text[rng.randrange(len(text))] = word()
        texts.append(" ".join(word() for _ in range(100)) + " " + passage)
    return texts + texts[:7] + ["", "", " ", None, None]


@pytest.mark.parametrize("seed, tile", [(1, 1024), (2, 3)])
def test_classes_equal_brute_force(spark, monkeypatch, seed, tile):
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    texts = variants(seed)
    random.Random(seed).shuffle(texts)
    sets = [None if t is None else set(zip(*[t.split()[i:] for i in range(5)])) or {tuple(t.split())} for t in texts]
    links = [(i, j) for j in range(len(texts)) for i in range(j) if texts[i] is not None and texts[j] is not None and (
        texts[i] == texts[j] or (sets[i] != {()} and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in near_duplicate_classes(df).collect()}
    want = components(range(len(texts)), links)
    assert {i: r.class_id for i, r in got.items()} == want
    assert {i for i, r in got.items() if r.kept} == set(want.values())


def test_a_large_group_of_near_copies_is_one_class(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(100)]
    texts = []
    for _ in range(150):  # two of these share about 0.8 of their shingles, some pairs less
        text = list(base)
        text[rng.randrange(100)] = f"x{rng.random()}"
        texts.append(" ".join(text))
    got = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert [r.doc_id for r in got.filter("kept").collect()] == [0]


def test_chains_of_half_alike_texts_are_compared_by_bucket(spark, monkeypatch):
    """Made-up texts that each share half their words with the next: one chain, but only near neighbours meet."""
    monkeypatch.setattr(near_duplicates, "TILE", 20)
    words = [f"w{i}" for i in range(3200)]
    texts = [" ".join(words[i : i + 60]) for i in range(0, 3000, 15)]
    texts += [t + " more" for t in texts[::20]]
    compared = []
    whole = near_duplicates.links_within
    monkeypatch.setattr(near_duplicates, "links_within", lambda parts, rows: compared.append(parts.groupBy("part").count().toPandas()["count"]) or whole(parts, rows))
    got = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {r.doc_id: r.class_id for r in got.collect()} == {i: i if i < 200 else 20 * (i - 200) for i in range(len(texts))}
    assert (compared[0] ** 2).sum() < len(texts) ** 2 / 4


def test_dropping_keeps_one_of_each_class(spark):
    rows = [(3, "a b c d e f", "x"), (1, "a b c d e f", "y"), (2, "other", "z"), (2, "other", "z"), (None, "other", "n"), (4, None, "n")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, class_id string")
    assert sorted(drop_near_duplicates(df).collect(), key=str) == sorted(df.filter("doc_id is null or doc_id <> 3").distinct().collect(), key=str)
    assert drop_near_duplicates(df.limit(0)).count() == 0


def test_a_tile_of_near_copies_gives_its_pairs_in_strips():
    x = np.random.default_rng(1).normal(size=16) + np.random.default_rng(2).normal(size=(1000, 16)) * 0.001
    strips = list(tile_links(x, x, 0.95, True, rows=100))
    assert sum(len(a) for a, _ in strips) == 1000 * 999 // 2 and max(len(a) for a, _ in strips) <= 100 * 1000


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 16))
    x = np.concatenate([base, base[rng.integers(0, 8, 120)] + rng.normal(size=(120, 16)) * 0.25, 3 * base[:2], base[:9]]).astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = np.einsum("id,jd->ij", unit, unit) >= 0.95
    label = components(range(len(x)), list(zip(*np.nonzero(near))))
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], []]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in embedding_links(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), tile_rows=40).collect()}
    assert len(got) == len(rows)
    for i in range(len(x)):
        assert (got[i].n_links, got[i].component_id) == (near[i].sum() - 1, label[i])
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(1000, 1007))
