"""Small invented inputs with expected results worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from tablestats.functions.text import DEFAULT_STOP_WORDS
from tablestats.operators import groups, outcomes, similarity as sim, table, text

WORDS = [(1, "The cat  the cat."), (2, "a cat\nis"), (3, ""), (4, None)]


@pytest.fixture
def words(spark):
    return spark.createDataFrame(WORDS, "id int, text string")


def test_tokenize_keeps_empty_tokens_and_positions(words):
    rows = sorted(tuple(r) for r in text.tokenize(words, "text", keep=["id"]).collect())
    assert rows == [
        (1, 0, "The"), (1, 1, "cat"), (1, 2, ""), (1, 3, "the"), (1, 4, "cat."),
        (2, 0, "a"), (2, 1, "cat"), (2, 2, "is"), (3, 0, ""),
    ]


def test_word_count(words):
    counts = {r["word"]: r["n"] for r in text.word_count(text.tokenize(words, "text", keep=["id"])).collect()}
    assert counts == {"cat": 2, "": 2, "The": 1, "the": 1, "cat.": 1, "a": 1, "is": 1}


def test_stop_words_masked_and_removed(words):
    toks = text.tokenize(words, "text", keep=["id"])
    masked = text.mask_stop_words(toks, DEFAULT_STOP_WORDS).collect()
    assert len(masked) == 9 and sum(r["word"] is None for r in masked) == 4
    kept = text.remove_stop_words(toks, DEFAULT_STOP_WORDS).collect()
    assert sorted((r["id"], r["pos"]) for r in kept) == [(1, 1), (1, 2), (1, 4), (2, 1), (3, 0)]


def test_document_tokens_split_crlf_once_and_drop_one_trailing_break(spark):
    df = spark.createDataFrame([(1, "a\r\nb\rc\n"), (2, "x\n\n"), (3, "tab\tkept")], "id int, text string")
    got = sorted(tuple(r) for r in text.tokenize(df, "text", keep=["id"]).collect())
    assert got == [(1, 0, "a"), (1, 1, "b"), (1, 2, "c"), (2, 0, "x"), (2, 1, ""), (3, 0, "tab\tkept")]


def test_line_tokens_drop_only_one_trailing_cr(spark):
    df = spark.createDataFrame([(1, "a b\r"), (2, "c\r\r"), (3, "  ")], "id int, line string")
    got = sorted(tuple(r) for r in text.tokenize(df, "line", keep=["id"], lines=True).collect())
    assert got == [(1, 0, "a"), (1, 1, "b"), (2, 0, "c\r"), (3, 0, ""), (3, 1, ""), (3, 2, "")]


@pytest.fixture
def grouped(spark):
    rows = [("A", 1.0), ("A", 2.0), ("A", 3.0), ("A", 10.0), ("A", None), ("B", 1.0), ("B", 2.0), ("B", 3.0), ("C", 5.0)]
    return spark.createDataFrame(rows, "g string, `x.y` double")


def test_group_bounds_with_dotted_name(grouped):
    got = {r["g"]: r for r in groups.group_bounds(grouped, "g", ["x.y"]).collect()}
    assert got["A"]["mean"] == 4 and math.isclose(got["A"]["sd"], 4.082483, rel_tol=1e-6)
    assert got["B"]["mean"] == 2 and got["B"]["sd"] == 1
    assert got["C"]["mean"] == 5 and got["C"]["sd"] is None and got["C"]["lower"] is None


def test_pairwise_mean_diff(grouped):
    got = {(r["variety_a"], r["variety_b"]): r["diff"] for r in groups.pairwise_mean_diff(grouped, "g", ["x.y"]).collect()}
    assert got == {("A", "B"): 2.0, ("A", "C"): -1.0, ("B", "C"): -3.0}


def test_outliers_strict_and_one_row_groups_have_none(grouped):
    got = [(r["g"], r["x.y"]) for r in groups.group_outliers(grouped, "g", ["x.y"]).collect()]
    assert got == [("A", 10.0)]


def test_six_point_summary_exact_quartiles(grouped):
    got = {r["g"]: tuple(r)[1:] for r in groups.six_point_summary(grouped, "g", "x.y").collect()}
    assert got["A"] == (1.0, 1.0, 2.0, 3.0, 10.0, 4)


def test_bucket_column(spark):
    df = spark.createDataFrame([(0.5,), (9.99,), (10.0,), (-1.0,), (None,)], "age double")
    assert [r["b"] for r in table.bucket_column(df, "age", 10, "b").collect()] == [0, 0, 10, -10, None]


def _table(spark, a, b, c, d):
    rows = [(1, 1)] * a + [(1, 0)] * b + [(3, 1)] * c + [(3, 0)] * d
    return spark.createDataFrame(rows, "grp int, outcome int")


@pytest.mark.parametrize("abcd,chi2,p,reject", [
    ((30, 10, 15, 25), 9.955556, 0.001604, True),
    ((5, 5, 5, 6), 0.0, 1.0, False),
    ((0, 10, 0, 10), None, None, None),
])
def test_chi_square(spark, abcd, chi2, p, reject):
    r = outcomes.chi_square_test(_table(spark, *abcd), "outcome", "grp", 1, 3).first()
    assert (r["a"], r["b"], r["c"], r["d"]) == abcd
    if chi2 is None:
        assert r["chi2"] is None and r["p_value"] is None and r["reject"] is None
    else:
        assert math.isclose(r["chi2"], chi2, abs_tol=1e-6)
        assert abs(r["p_value"] - p) < 1e-6
        assert r["reject"] is reject


def test_rates_and_shares(spark):
    df = _table(spark, 30, 10, 15, 25)
    rates = {r["grp"]: r["rate"] for r in outcomes.rate_by_group(df, "outcome", ["grp"]).collect()}
    assert rates == {1: 0.75, 3: 0.375}
    shares = {r["grp"]: r["share"] for r in outcomes.outcome_share(df, "outcome", "grp").collect()}
    assert math.isclose(shares[1], 2 / 3) and math.isclose(shares[3], 1 / 3)


def test_null_outcome_is_a_miss(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (2, 0)], "grp int, outcome int")
    r = outcomes.cohort_rates(df, "outcome", {"one": F.col("grp") == 1, "none": F.col("grp").isNull()}).collect()
    got = {x["cohort"]: (x["rows"], x["hits"], x["rate"]) for x in r}
    assert got == {"one": (2, 1, 0.5), "none": (0, 0, None)}


DOCS = [(1, "abcdef"), (2, "abcdef"), (3, "abcdeg"), (4, "uvwxyz"), (5, "ab"), (6, "aaaaa"), (7, "ab\U0001F600\U0001F600")]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id bigint, text string")


def test_shingle_set_sizes(docs):
    sizes = {r["doc_id"]: r["n"] for r in sim.shingle_documents(docs, 3).groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert sizes == {1: 4, 2: 4, 3: 4, 4: 4, 6: 1, 7: 2}


def test_jaccard_and_labels(spark, docs):
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 4)], "id1 bigint, id2 bigint")
    got = {(r["id1"], r["id2"]): (r["jaccard"], r["label"]) for r in sim.similarity_report(pairs, docs, 3).collect()}
    assert got[(1, 2)] == (1.0, "100% Similarity")
    assert got[(1, 3)] == (0.6, "Moderate Similarity")
    assert got[(1, 4)] == (0.0, "No Similarity")


def test_bands_compare_positions(spark):
    sigs = spark.createDataFrame(
        [(1, ["1", "2", "3", "4"]), (2, ["1", "2", "9", "9"]), (3, ["3", "4", "1", "2"])], "doc_id bigint, signature array<string>")
    pairs = sorted(tuple(r) for r in sim.band_matches(sim.lsh_bands(sigs, 4, 2)).collect())
    assert pairs == [(1, 2)]
    with pytest.raises(ValueError):
        sim.lsh_bands(sigs, 4, 3)
    est = {(r["id1"], r["id2"]): (r["est_positional"], r["est_set"]) for r in sim.jaccard_from_signatures(
        spark.createDataFrame([(1, 3)], "id1 bigint, id2 bigint"), sigs).collect()}
    assert est[(1, 3)] == (0.0, 1.0)


def test_identical_documents_are_candidates_and_copies_pair_once(docs):
    cands = sorted(tuple(r) for r in sim.lsh_candidates(docs, 3, 20, 10, 42).collect())
    assert (1, 2) in cands and len(cands) == len(set(cands))
    joined = {(r["id1"], r["id2"]): r["jaccard_distance"] for r in sim.similarity_join(docs, 3, 20, 10, 0.5).collect()}
    assert joined[(1, 2)] == 0.0


def test_exact_join_matches_brute_force(spark):
    import itertools
    import random

    rnd = random.Random(7)
    base = "".join(rnd.choice("abcdefgh ") for _ in range(300))
    texts = {}
    for i in range(1, 41):
        chars = list(base)
        for _ in range(rnd.randint(0, 40)):
            chars[rnd.randrange(len(chars))] = rnd.choice("abcdefgh ")
        texts[i] = "".join(chars)
    texts[41] = texts[3]
    texts[42] = "short"
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")

    def sh(t):
        return {t[i:i + 8] for i in range(len(t) - 7)}

    want = {}
    for a, b in itertools.combinations(sorted(texts), 2):
        A, B = sh(texts[a]), sh(texts[b])
        if A | B and 1 - len(A & B) / len(A | B) < 0.2:
            want[(a, b)] = 1 - len(A & B) / len(A | B)
    got = {(r["id1"], r["id2"]): r["jaccard_distance"] for r in sim.exact_similarity_join(df, 8, 0.2).collect()}
    assert set(got) == set(want) and all(math.isclose(got[p], want[p]) for p in want)


def test_sample_is_keyed_and_partition_independent(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    a = {r["k"] for r in table.sample_rows(df, 0.5, 5, key="k").collect()}
    b = {r["k"] for r in table.sample_rows(df.repartition(7), 0.5, 5, key="k").collect()}
    assert a == b and 800 < len(a) < 1200


def test_append_widens_types(spark):
    cars = spark.createDataFrame([("x", 3.9, 4)], "model string, drat float, gear int")
    lit = spark.createDataFrame([("Nano", 3.9, 4)], ["a", "b", "c"])
    out = table.append_rows(cars, lit)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "double", "bigint"]
    assert out.collect()[0]["drat"] == 3.9000000953674316


def test_numbered_is_a_total_order(spark):
    df = spark.createDataFrame([(i % 7, f"m{i}") for i in range(100)], "v int, name string").repartition(5)
    rows = table.numbered(df, [F.col("v").asc(), F.col("name").asc()], "pos").collect()
    assert sorted(r["pos"] for r in rows) == list(range(1, 101))
    ordered = [(r["v"], r["name"]) for r in sorted(rows, key=lambda r: r["pos"])]
    assert ordered == sorted(ordered)


def test_birth_year_parsing(spark):
    from tablestats.functions.dates import birth_year

    df = spark.createDataFrame([("29-02-2000",), ("29-02-2001",), ("2001-12-31",), ("31-02-2001",), ("",), (None,),
                                (" 01-01-2000",), ("1-1-2000",)], "dob string")
    assert [r[0] for r in df.select(birth_year("dob")).collect()] == [2000, None, 2001, None, None, None, None, None]


def test_connected_components_chain(spark):
    from tablestats.operators.graph import connected_components

    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (10, 11), (5, 5)], "src bigint, dst bigint")
    got = {r["vertex"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10}


def test_change_feed_merge(spark):
    from tablestats.operators.changes import apply_changes, latest_changes

    base = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "k bigint, name string, v int")
    # (update_id, key, recorded_at, op, v): 2 is deleted then re-inserted; 3 gets an older upsert last.
    upd = spark.createDataFrame([
        (1, 2, 1, "delete", None), (2, 2, 2, "upsert", 21), (3, 3, 5, "upsert", 35), (4, 3, 4, "upsert", 34),
        (5, 4, 1, "upsert", 40), (5, 4, 1, "upsert", 40), (6, 1, 3, "delete", None),
    ], "update_id bigint, k bigint, t int, op string, v int")
    ch = latest_changes(upd, "k", ["t", "update_id"], ["v"])
    got = {r["k"]: (r["name"], r["v"]) for r in apply_changes(base, ch, "k", ["t", "update_id"], ["v"], ["k", "name", "v"]).filter("present").collect()}
    assert got == {2: (None, 21), 3: ("c", 35), 4: (None, 40)}


def test_large_copy_groups_are_sliced_and_paired_once(spark, monkeypatch):
    import itertools

    monkeypatch.setattr(sim, "COPIES_PER_SLICE", 7)
    rows = [(i, 1, 50) for i in range(1, 51)] + [(100, 100, 3), (101, 100, 3), (102, 100, 3), (200, 200, 1)]
    members = spark.createDataFrame(rows, "doc_id bigint, rep bigint, copies bigint")
    got = sorted(tuple(r) for r in sim.pairs_within_groups(members).collect())
    want = sorted(list(itertools.combinations(range(1, 51), 2)) + [(100, 101), (100, 102), (101, 102)])
    assert got == want
    reps = spark.createDataFrame([(1, 100, 0.1), (100, 200, 0.05)], "r1 bigint, r2 bigint, jaccard_distance double")
    got = sorted(tuple(r) for r in sim.expand_rep_pairs(reps, members, extra=["jaccard_distance"]).collect())
    want = sorted([(x, y, 0.1) for x in range(1, 51) for y in (100, 101, 102)] + [(x, 200, 0.05) for x in (100, 101, 102)])
    assert got == want


def test_hot_band_buckets_are_sliced_and_paired_once(spark, monkeypatch):
    import itertools

    monkeypatch.setattr(sim, "COPIES_PER_SLICE", 4)
    # 30 signatures share their first band; ids 100 and 101 share only the second band.
    rows = [(i, ["a", "b", f"x{i}", f"y{i}"]) for i in range(30)] + [(100, ["p", "q", "s", "t"]), (101, ["r", "q", "s", "t"])]
    sigs = spark.createDataFrame(rows, "doc_id bigint, signature array<string>")
    got = sorted(tuple(r) for r in sim.band_matches(sim.lsh_bands(sigs, 4, 2)).collect())
    assert got == sorted(list(itertools.combinations(range(30), 2)) + [(100, 101)])
