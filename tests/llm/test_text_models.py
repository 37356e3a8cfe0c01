import random
from collections import Counter
from unittest import mock

import numpy as np
from pyspark.sql import functions as F

from tablestats.llm import language
from tablestats.llm.fingerprints import compared_fingerprints, gram_hashes, likeness, winnow
from tablestats.llm.language import fit_languages, predicted_language
from tablestats.llm.letters import code_points
from tablestats.llm.quality import BITS, ORDER, discounts, grams, judge_quality, kneser_ney, log_probabilities, needed, surprises
from tablestats.sources.workspace import saved_table

# Made-up words of two made-up languages.
NORTH, SOUTH = ["skog", "fjell", "vinter", "berg", "ski", "isfjord"], ["solana", "marea", "playa", "arena", "calor", "oliva"]


def sentences(words, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) for _ in range(rng.randint(3, 60))) + "." for _ in range(n)]


def test_language_of_held_out_texts(spark):
    rows = [(i, t, "n") for i, t in enumerate(sentences(NORTH, 80, 1))] + [(i + 100, t, "s") for i, t in enumerate(sentences(SOUTH, 80, 2))]
    model = fit_languages(spark.createDataFrame([*rows, (300, None, "n"), (301, "x", None)], "doc_id bigint, text string, lang string"), per_language=2)
    test = [(t, "n") for t in sentences(NORTH, 20, 3)] + [(t, "s") for t in sentences(SOUTH, 20, 4)]
    odd = [(None, "und"), ("", "und"), ("12 + 3 = !", "und"), ("фффф щщщщ ъъъъ ыыыы эээээ юююю яяяя " * 20, "?")]
    got = spark.createDataFrame(test + odd, "text string, want string").select("want", predicted_language(model, F.col("text")).alias("p")).select("want", "p.*").collect()
    assert all(r.lang_pred == r.want and r.accepted for r in got[:40])
    assert all(r.lang_pred == "und" and not r.accepted for r in got[40:43]) and not got[43].accepted
    assert all(0 <= r.score <= 1 for r in got)


def test_no_labels_no_language(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id bigint, text string, lang string")
    assert docs.select(predicted_language(fit_languages(docs), F.col("text")).alias("p")).first().p.lang_pred == "und"


def test_few_labels_among_many_texts(spark):
    """Most tasks see no labelled text."""
    docs = spark.createDataFrame([(i, "made up text", "en" if i == 5 else None) for i in range(40)], "doc_id bigint, text string, lang string")
    assert fit_languages(docs).languages == ["en"]


def test_probabilities_match_the_formula(spark):
    """The sharded model against interpolated Kneser-Ney written out over dictionaries."""
    texts = [*sentences(NORTH, 12, 8), "", "ф"]
    padded = ["\0" * (ORDER - 1) + t + "\0" for t in texts]
    counts = {ORDER: Counter(p[i : i + ORDER] for p in padded for i in range(len(p) - ORDER + 1))}
    for k in range(ORDER - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    off = {k: discounts(*[sum(n == i for n in c.values()) for i in (1, 2, 3, 4)]) for k, c in counts.items()}

    def chance(gram):
        if not gram:
            return 0.5**BITS
        k, after = len(gram), {g: n for g, n in counts[len(gram)].items() if g[:-1] == gram[:-1]}
        if not after:
            return chance(gram[1:])
        n, total = after.get(gram, 0), sum(after.values())
        return (n - off[k][min(n, 3)] + sum(off[k][min(m, 3)] for m in after.values()) * chance(gram[1:])) / total

    tested = [*texts, "isfjell &&", "щ"]
    want = []
    for t in tested:
        p = "\0" * (ORDER - 1) + t + "\0"
        want.append(-np.mean([np.log(chance(p[i : i + ORDER])) for i in range(len(p) - ORDER + 1)]))
    model = kneser_ney(spark.createDataFrame([(t,) for t in texts], "text string"))
    got = dict(surprises(spark.createDataFrame([(str(i), t) for i, t in enumerate(tested)], "mark string, text string"), model).collect())
    assert np.allclose([got[str(i)] for i in range(len(tested))], want, rtol=1e-5)


def test_probabilities_sum_to_one(spark):
    rows = kneser_ney(spark.createDataFrame([(t,) for t in sentences(SOUTH, 20, 9)], "text string")).toPandas()
    values = {r.gram: (r.share, r.rest) for r in rows.itertuples()}
    for before in ("mar", "qqq", "\0\0\0"):
        every = (grams(before)[ORDER - 2] & ((1 << BITS * (ORDER - 1)) - 1) | 1 << BITS * (ORDER - 1)) << BITS | np.arange(1 << BITS)
        known = needed(every)
        share, rest = np.array([values.get(g, (0, 1)) for g in known.tolist()]).T
        assert np.isclose(np.exp(log_probabilities(every, known, share, rest)).sum(), 1)


def test_texts_are_shuffled_once(spark):
    """Both uses of the texts read one exchange, and blocks and shards do not change the result."""
    texts = spark.createDataFrame([(str(i), t) for i, t in enumerate(sentences(NORTH, 60, 10))], "mark string, text string")
    model = saved_table(kneser_ney(texts), "model")
    whole = surprises(texts, model)
    rows = dict(whole.collect())
    assert "ReusedExchange" in whole._jdf.queryExecution().executedPlan().toString()
    with mock.patch("tablestats.llm.quality.BLOCK_BYTES", 1000):
        cut = dict(surprises(texts, model).collect())
    with mock.patch.multiple("tablestats.llm.quality", BLOCK_BYTES=300, SHARD_GRAMS=1000, TEAM_BLOCKS=1):
        teams = dict(surprises(texts, model).collect())
    assert len(cut) == len(teams) == 60 and all(np.isclose([cut[m], teams[m]], rows[m]).all() for m in rows)


def test_quality_keeps_clean_text(spark):
    clean = sentences(NORTH, 150, 5)
    # Made-up junk: clean words drowned in symbols, and shouting.
    junk = [t.replace(" ", "&&& %%% ") for t in clean[:10]] + [t.upper() + "!!!" for t in clean[10:20]]
    rows = [(i, t, "n" if i % 2 else None, "x") for i, t in enumerate(clean + junk)] + [(500, None, "n", "x"), (501, "", "n", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, accepted string")
    trusted = spark.createDataFrame([(i,) for i in [*range(100), 5, None]], "doc_id bigint")
    got = {r.doc_id: r for r in judge_quality(docs, trusted).collect()}
    assert len(got) == len(rows)
    assert all(got[i].accepted for i in range(150)) and not any(got[i].accepted for i in [*range(150, 170), 500, 501])
    assert judge_quality(docs, trusted.limit(0)).filter("accepted").count() == 170


def test_winnowing_keeps_the_rightmost_minimum_of_each_window():
    rng = random.Random(1)
    for k, w, n in [(1, 1, 5), (3, 4, 0), (3, 4, 2), (3, 4, 6), (5, 7, 60), (8, 2, 60), (32, 5, 60)]:
        text = "".join(rng.choice("abé") for _ in range(n))
        codes, want = code_points(text), []
        hashes = [int(gram_hashes(codes[i : i + k], min(k, n))[0]) for i in range(max(0, n - min(k, n) + 1))] if n else []
        for i in range(max(0, len(hashes) - min(w, len(hashes)) + 1) if n else 0):
            window = hashes[i : i + w]
            at = i + max(j for j, h in enumerate(window) if h == min(window))
            if (hashes[at], at) not in want:
                want.append((hashes[at], at))
        assert list(zip(*(x.tolist() for x in winnow(text, k, w)))) == want


def test_a_shared_passage_leaves_a_common_hash():
    rng = random.Random(2)
    draw = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    for _ in range(30):
        passage = draw(32 + 100 - 1)
        one, two = draw(rng.randint(0, 300)) + passage + draw(50), draw(rng.randint(0, 300)) + passage
        assert set(winnow(one)[0]) & set(winnow(two)[0])


def test_short_texts_stay_like_their_edited_copies():
    rng = random.Random(4)
    draw = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    for n in range(23, 200):
        text = draw(n)
        edited = text[: n - n // 3] + draw(n // 3)
        assert likeness(winnow(text)[0], winnow(edited)[0]) > 0


def test_compared_fingerprints(spark):
    df = spark.createDataFrame([(["some text", "some text", "other", None],), ([None, "", None, "a"],)], "t array<string>")
    a, b = [r[0] for r in df.select(compared_fingerprints(F.col("t"))).collect()]
    assert a.fingerprints[0] == a.fingerprints[1] != a.fingerprints[2] and a.likeness == [1, 1, 0, 0]
    assert b.fingerprints[:3] == ["", "", ""] and b.likeness == [1, 1, 1, 0]


def test_a_sample_of_labelled_texts_is_bounded_and_varied(spark):
    """The texts learned from are all labelled ones: those without ids and every repeated row count."""
    rows = [(None, f"made up text number {i}", "en") for i in range(300)] + [(1, "the same text", "en")] * 300
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), per_language=1)
    total = language.vectors(np.stack([language.trigram_counts(text) for _, text, _ in rows]), model.idf).sum(axis=0)
    assert np.allclose(model.centroids, [total / np.linalg.norm(total)], atol=1e-7)
