import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablestats.llm.mixing import cycled_weights, mix_sources, mixing_targets, permuted, piece_text
from tablestats.llm.packing import bucket_boundaries, length_histogram, pack_by_length
from tablestats.llm.sharding import shard_records

DOCS = "doc_id bigint, text string, source string"


def padding(lengths, bounds):
    return sum(min(b for b in bounds if b >= n) - n for n in lengths)


@pytest.mark.parametrize("seed", range(8))
def test_boundaries_have_the_least_padding(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 30, rng.integers(1, 40)).tolist()
    counts = sorted(Counter(lengths).items())
    for buckets in (1, 2, 3, 4):
        found = bucket_boundaries([(n, c, n * c) for n, c in counts], buckets)
        best = min(padding(lengths, (*some, max(lengths))) for some in itertools.combinations([n for n, _ in counts], min(buckets, len(counts)) - 1))
        assert len(found) <= buckets and padding(lengths, found) == best


def test_histogram_is_exact_for_all_lengths(spark):
    df = spark.createDataFrame([(n,) for n in (0, 1, 5, 5, 2048, 2049, 10_000_000, 10_000_001)], "length bigint")
    hist = length_histogram(df)
    assert [h[:2] for h in hist] == [(0, 1), (1, 1), (5, 2), (2048, 1), (2049, 1), (10_000_000, 1), (10_000_001, 1)]


def test_long_texts_have_the_least_padding(spark):
    df = spark.createDataFrame([(i, n) for i, n in enumerate((10_000, 10_001, 10_001, 20_000))], "doc_id bigint, n int")
    assert {r.padded_length for r in pack_by_length(df, F.col("n"), buckets=3).collect()} == {10_000, 10_001, 20_000}


def test_batches_fit_their_budget_and_hold_every_row_once(spark):
    rows = [(i, None if i % 50 == 0 else i * i % 97, "x") for i in range(400)] + [(400, 5000, "long"), (400, 5000, "long"), (None, 3, "no key")]
    df = spark.createDataFrame(rows, "doc_id bigint, n int, batch string")
    out = pack_by_length(df, F.col("n"), buckets=5, batch_tokens=500).collect()
    assert len(out) == len(rows) and Counter(r.doc_id for r in out) == Counter(r[0] for r in rows)
    batches = {}
    for r in out:
        assert r.n_tokens <= r.padded_length
        batches.setdefault((r.bucket, r.batch), []).append(r)
    for some in batches.values():
        assert sorted(r.position for r in some) == list(range(len(some)))
        assert len(some) == 1 or len(some) * some[0].padded_length <= 500
    for bucket in {b for b, _ in batches}:  # only the last batch of a bucket may have room
        sizes = [len(batches[k]) for k in sorted(k for k in batches if k[0] == bucket)]
        assert len(set(sizes[:-1])) <= 1 and sizes[-1] <= sizes[0]
    assert pack_by_length(df.limit(0), F.col("n")).count() == 0


def test_one_more_shard_only_takes_rows(spark):
    df = spark.range(3000).withColumnRenamed("id", "doc_id").withColumn("shard", F.lit("clash"))
    old = {r.doc_id: r.shard for r in shard_records(df, [1, 1, 2]).collect()}
    new = {r.doc_id: r.shard for r in shard_records(df, [1, 1, 2, 1]).collect()}
    assert all(new[k] in (old[k], 3) for k in old)
    share = Counter(old.values())
    assert abs(share[2] / 3000 - 0.5) < 0.05 and abs(share[0] / 3000 - 0.25) < 0.05


def test_slots_have_no_gaps(spark):
    rows = [(i % 40 if i % 7 else None, "same") for i in range(300)]
    out = shard_records(spark.createDataFrame(rows, "doc_id bigint, text string"), [1, 0, 3]).collect()
    assert len(out) == 300 and {r.shard for r in out} <= {0, 2}
    for shard in (0, 2):
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(sum(r.shard == shard for r in out)))


def test_index_permutation_is_one_to_one():
    for size in (1, 2, 3, 17, 1000):
        for seed in (0, 5):
            assert sorted(permuted(np.arange(size), size, seed)) == list(range(size))
    assert permuted(np.arange(1000), 1000, 1).tolist() != permuted(np.arange(1000), 1000, 2).tolist()


def test_targets_stop_at_three_times_the_size():
    found = mixing_targets({"a": 10, "b": 1000, "c": 1000, "d": 0}, {"a": 3, "b": 1, "c": 2, "d": 5})
    assert found["a"] == 30 and found["d"] == 0
    assert found["c"] == pytest.approx(2 * found["b"]) and sum(found.values()) == pytest.approx(2010)
    assert cycled_weights([None, "é", "b", "z"]) == {"b": 1, "z": 2, "é": 3, None: 1}


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, " ".join(["w"] * (i * 7 % 90)), ("big" if i % 3 else None) if i % 5 else "small") for i in range(600)] + [(600, None, "big"), (601, "", "empty")]
    df = spark.createDataFrame(rows, DOCS)
    run = lambda: mix_sources(df, block_words=16, shard_blocks=50).groupBy("key", "source").agg(
        F.first("size").alias("size"), F.first("target").alias("target"), F.sum("n_words").alias("taken")).collect()
    out = run()
    assert len(out) == 602 and all(r.taken <= 3 * r["size"] for r in out)
    for source in ("big", "small", None):
        own = [r for r in out if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.03)
    assert sorted(map(str, run())) == sorted(map(str, out))
    assert mix_sources(df.limit(0)).count() == 0


def test_sources_under_half_a_block_keep_their_share(spark):
    df = spark.createDataFrame([(i, "word " * 40, f"s{i:03}") for i in range(600)], DOCS)
    taken = Counter(int(r.source[1:]) % 3 for r in mix_sources(df).filter("n_words > 0").select("source").distinct().collect())
    assert 70 < taken[0] < 130 and taken[1] == taken[2] == 200  # the first third should give half its words


def test_pieces_put_together_give_the_text(spark):
    text = "  One two\n three  four\tfive \n"
    df = spark.createDataFrame([(text,)], "text string")
    pieces = F.array(*[F.struct(F.lit(a).alias("first_word"), F.lit(n).alias("n_words")) for a, n in ((0, 2), (2, 1), (3, 2))])
    assert df.select(piece_text(F.col("text"), pieces)).first()[0] == ["  One two", "\n three", "  four\tfive \n"]


def test_pieces_of_one_document_each_have_a_place(spark):
    """They have equal ids and lengths; only what they say differs.  A column with a map does no harm."""
    docs = spark.createDataFrame([(1, f"piece {i}", {"a": i}) for i in range(9000)], "doc_id bigint, text string, more map<string, int>")
    plan = pack_by_length(docs, F.lit(2))
    assert plan.select("batch", "position").distinct().count() == 9000
