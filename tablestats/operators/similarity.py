"""Near-duplicate document search: shingles, vocabulary, one-hot positions, MinHash, LSH
bands and candidates, exact and estimated Jaccard, and the similarity join.

Design for large corpora:

* Signatures, search keys and exact similarities are computed from whole texts in Python tasks
  (``functions.shingle_sets``), so no shingle row is ever shuffled.  A signature entry is the *shingle* winning the i-th seeded
  permutation (ties to the smaller shingle), so signatures are portable across engines.
* Exact copies are collapsed first: documents are keyed by SHA-256 of their text and only
  one representative per distinct text is hashed and banded.  A group of m copies then
  costs one signature and one set of band rows instead of m, and its m(m-1)/2 output pairs
  are produced once.
* Every "all pairs in a bucket" step (copy groups, band buckets, search keys)
  goes through :func:`grid_pairs`, which cuts large buckets into hash slices so that no join
  key holds more than ``COPIES_PER_SLICE`` rows per side.
* The joins that find pairs carry only ids and keys.  Exact Jaccard is computed after joining the *text* of
  the candidate pairs back, which is cheaper than shuffling shingle arrays and never lets a
  hash collision change a reported distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablestats.functions.hashing import MERSENNE_PRIME, minhash_coefficients
from tablestats.functions.names import col
from tablestats.functions.shingle_sets import RARITY_CLASSES, hashed_shingles, minhash_entries, overlap, overlaps, rarity, rarity_class, search_keys
from tablestats.functions.text import shingle_array, shingle_runs
from tablestats.llm.rows import short_batches
from tablestats.sources.workspace import saved_table

# Similarity-label cut points, from the two-document checker: label for J == 1, then the
# lowest similarity of each band, from high to low.
SIMILARITY_LABELS = (
    (1.0, "100% Similarity"),
    (0.8, "High Similarity"),
    (0.6, "Moderate Similarity"),
    (0.4, "Low Similarity"),
    (0.2, "Very Low Similarity"),
)
NO_SIMILARITY = "No Similarity"


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate read by several later steps to the checkpoint folder.

    The reliable checkpoint cuts the lineage, so the expensive steps behind it run once and a
    lost executor does not send the job back to the raw text.
    """
    from tablestats.sources.workspace import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# --------------------------------------------------------------------------- shingles


def shingle_documents(docs: DataFrame, k: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and distinct k-shingle: ``doc_id, shingle``."""
    return docs.select(col(doc_id).alias("doc_id"), F.explode(shingle_array(text, k)).alias("shingle"))


def dense_rank_index(values: DataFrame, column: str, name: str = "idx") -> DataFrame:
    """Give each distinct value its 0-based rank in ascending (code-point) order.

    Distinct values are range-partitioned and sorted; a rank is the row's index within its
    partition plus the sizes of the partitions before it, so no single task sees them all.
    """
    from tablestats.operators.table import numbered

    distinct = values.select(col(column)).distinct()
    ranked = numbered(distinct, [col(column).asc()], name="_pos")
    return ranked.select(col(column), (F.col("_pos") - 1).alias(name))


def shingle_vocabulary(shingles: DataFrame) -> DataFrame:
    """Every distinct shingle with its dense index in code-point order: ``shingle, idx``."""
    return dense_rank_index(shingles, "shingle", "idx")


def one_hot_encode(shingles: DataFrame, vocab: DataFrame) -> DataFrame:
    """Non-zero positions of each document's membership vector: ``doc_id, idx``.

    The vocabulary is written first, so that the planner broadcasts it or not by its real size.
    """
    return shingles.join(saved_table(vocab, "vocabulary"), "shingle").select("doc_id", "idx")


# --------------------------------------------------------------------------- MinHash


def minhash_signatures(docs: DataFrame, k: int = 8, n: int = 20, seed: int = 42,
                       doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, signature, shingles`` for documents with at least one shingle: the n-entry
    signature and the size of the document's shingle set.

    Entry i is the shingle with the least ``(a_i * h + b_i) mod p``, ``h = H(s) mod p``, ties
    to the smaller shingle.  A document's entries are found in one go over its text, so only texts are
    shuffled, and each shingle is hashed once.  Repeated rows of one doc_id count once.
    """
    from tablestats.operators.table import one_per_key, shuffle_partitions

    @F.pandas_udf("signature array<string>, shingles bigint")
    def entries(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([minhash_entries(t, k, n, seed) for t in batch], columns=["signature", "shingles"])

    d = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text")).filter((F.length("text") >= k) & F.col("doc_id").isNotNull())
    d = short_batches(one_per_key(d, ["doc_id"], shuffle_partitions(d)))
    return d.select("doc_id", entries("text").alias("_e")).select("doc_id", "_e.signature", "_e.shingles")


def minhash_vectors(positions: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """MinHash of each document's non-zero positions: ``doc_id, i, value``.

    ``value_i = min over idx of (a_i * (idx + 1) + b_i) mod p``.  The positions are one row
    each, so this is a grouped ``min`` with map-side partial aggregation.
    """
    p = MERSENNE_PRIME
    coefs = minhash_coefficients(n, seed)
    mins = [
        F.min(F.pmod(F.lit(a) * (F.col("idx") + F.lit(1)) + F.lit(b), F.lit(p))).alias(f"v{i}")
        for i, (a, b) in enumerate(coefs)
    ]
    agg = positions.groupBy("doc_id").agg(*mins)
    entries = F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"v{i}").alias("value")) for i in range(n)])
    return agg.select("doc_id", F.inline(entries))


# --------------------------------------------------------------------------- Jaccard


def text_overlap(a, b, k: int) -> Column:
    """A struct ``both, either``: exact sizes of the intersection and the union of two texts' k-shingle sets.

    A NULL text has no shingles.
    """

    @F.pandas_udf("both bigint, either bigint")
    def sizes(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for first, second in pairs:
            yield pd.DataFrame([overlap(x or "", y or "", k) for x, y in zip(first, second)], columns=["both", "either"])

    return sizes(a, b)


def jaccard_of_texts(a, b, k: int) -> Column:
    """|A and B| / |A or B| of two texts' k-shingle sets; NULL when the union is empty."""
    sizes = text_overlap(a, b, k)
    return F.try_divide(sizes["both"].cast("double"), sizes["either"].cast("double"))


def jaccard_of_arrays(a: Column, b: Column) -> Column:
    """|A and B| / |A or B| of two arrays taken as sets; NULL when the union is empty."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, inter.cast("double") / union.cast("double"))


def positional_agreement(a: Column, b: Column) -> Column:
    """Share of positions at which two equal-length signatures agree (Broder's estimator)."""
    eq = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0))
    return F.aggregate(eq, F.lit(0), lambda acc, x: acc + x).cast("double") / F.size(a).cast("double")


def _with_texts(pairs: DataFrame, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Attach ``t1`` and ``t2``, the texts of ``id1`` and ``id2`` (left joins keep every pair).

    The id pairs are hash-partitioned into the configured shuffle partition count first.  A
    pair table is tiny next to the work it causes (shingling two texts), so without this the
    adaptive planner could pack all pairs, and all that work, into a single task.
    """
    from tablestats.operators.table import shuffle_partitions

    pairs = pairs.repartition(shuffle_partitions(pairs), "id1")
    d = docs.select(col(doc_id).alias("_id"), col(text).alias("_t"))
    one = pairs.join(d.withColumnsRenamed({"_id": "id1", "_t": "t1"}), "id1", "left")
    return short_batches(one).join(d.withColumnsRenamed({"_id": "id2", "_t": "t2"}), "id2", "left")


def jaccard_exact(pairs: DataFrame, docs: DataFrame, k: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Exact k-shingle Jaccard of each pair: ``id1, id2, jaccard`` (NULL on an empty union).

    The texts are joined to the id pairs and shingled after the join, by built-in functions only.  A NULL text has no shingles.
    """
    t = _with_texts(pairs, docs, doc_id, text)
    first, second = (shingle_runs(F.coalesce(c, F.lit("")), k) for c in ("t1", "t2"))
    return t.select("id1", "id2", jaccard_of_arrays(first, second).alias("jaccard"))


def jaccard_from_signatures(pairs: DataFrame, sigs: DataFrame) -> DataFrame:
    """Estimated similarity of each pair from signatures: ``est_positional`` and ``est_set``.

    Both are NULL when either document has no signature.
    """
    s1 = sigs.select(F.col("doc_id").alias("id1"), F.col("signature").alias("s1"))
    s2 = sigs.select(F.col("doc_id").alias("id2"), F.col("signature").alias("s2"))
    j = pairs.join(s1, "id1", "left").join(s2, "id2", "left")
    both = F.col("s1").isNotNull() & F.col("s2").isNotNull()
    return j.select(
        "id1",
        "id2",
        F.when(both, positional_agreement(F.col("s1"), F.col("s2"))).alias("est_positional"),
        F.when(both, jaccard_of_arrays(F.col("s1"), F.col("s2"))).alias("est_set"),
    )


# --------------------------------------------------------------------------- LSH


def band_column(signature: Column, n: int, bands: int) -> Column:
    """Array of ``bands`` consecutive slices of an n-entry signature."""
    if bands <= 0 or n % bands:
        raise ValueError(f"{bands} bands do not divide a signature of {n} entries")
    r = n // bands
    return F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda j: F.slice(signature, j * r + 1, r))


def lsh_bands(sigs: DataFrame, n: int = 20, bands: int = 10) -> DataFrame:
    """One row per document and band: ``doc_id, band, band_key``."""
    return sigs.select("doc_id", F.posexplode(band_column(F.col("signature"), n, bands)).alias("band", "band_key"))


def band_meetings(banded: DataFrame) -> DataFrame:
    """Distinct pairs ``id1 < id2`` equal on some whole band at the same position, and ``met``, a group they share.

    A self equi-join on (band, band key).  Each band key is hashed to 64 bits so the shuffle
    carries a fixed-width key, and equality is re-checked on the keys themselves.  A bucket
    shared by many documents yields all their pairs; :func:`grid_pairs` cuts it into slices.
    ``met`` stands for a bucket, or a cell of a bucket that was cut.
    """
    keyed = banded.select("doc_id", "band", "band_key", F.xxhash64("band_key").alias("_bk"))
    j = grid_pairs(with_slices(keyed, ["band", "_bk"]), ["band", "_bk"], carry=["band_key"])
    same = j.filter(F.col("l_band_key") == F.col("r_band_key"))
    return same.groupBy("id1", "id2").agg(F.min(F.xxhash64("band", "_bk", "_a", "_b")).alias("met"))


def band_matches(banded: DataFrame) -> DataFrame:
    """The pairs ``id1, id2`` of :func:`band_meetings`."""
    return band_meetings(banded).select("id1", "id2")


def with_both_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the texts ``t1`` and ``t2`` to pairs ``id1, id2`` of documents.

    Only texts that occur in a pair are shuffled.  A document in very many pairs is cut into
    slices: its text is repeated once per slice, so its pairs spread over many tasks.  The
    partition count is fixed because the work is in the texts' content, not in the bytes.
    """
    from tablestats.operators.table import shuffle_partitions

    pairs = saved_table(pairs, "pairs")
    out = pairs
    for key, other, name in (("id1", "id2", "t1"), ("id2", "id1", "t2")):
        large = large_groups(pairs, [key])
        wanted = docs.join(pairs.select(F.col(key).alias("doc_id")), "doc_id", "left_semi")
        texts = wanted.select(F.col("doc_id").alias(key), F.col("text").alias(name)).join(large, key, "left")
        texts = texts.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1))).drop("slices")
        dealt = out.join(large, key, "left").withColumn(
            "_slice", F.pmod(F.xxhash64(other), F.coalesce("slices", F.lit(1))).cast("int")).drop("slices")
        out = dealt.repartition(shuffle_partitions(docs), key, "_slice").join(texts, [key, "_slice"]).drop("_slice")
    return out


def score_pairs(pairs: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """Add ``jaccard`` to candidate pairs ``id1, id2`` of documents with shingles."""
    both = short_batches(with_both_texts(pairs, docs))
    return both.select(*pairs.columns, jaccard_of_texts("t1", "t2", k).alias("jaccard"))


#: Texts that one task compares at a time, on average.
TEXTS_PER_PART = 500


def score_met_pairs(pairs: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """Add ``jaccard`` to pairs ``id1, id2, met`` of documents with shingles, where ``met`` is a group that both are in.

    A text is sent once to each group that it has pairs in, not once for each pair.  Pairs may therefore grow
    with the square of the texts, and what is shuffled still grows with the texts.
    """
    from tablestats.operators.table import shuffle_partitions

    pairs = saved_table(pairs, "met-pairs")
    members = saved_table(pairs.select(F.explode(F.array("id1", "id2")).alias("doc_id"), "met").distinct(), "met-texts")
    part = F.pmod(F.xxhash64("met"), F.lit(1 + members.count() // TEXTS_PER_PART)).alias("part")
    texts = members.select("doc_id", part).distinct().join(docs.select("doc_id", "text"), "doc_id")

    def score(met: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        place = pd.Series(np.arange(len(held)), held["doc_id"])
        both, either = overlaps(held["text"].tolist(), place[met["id1"]].to_numpy(), place[met["id2"]].to_numpy(), k)
        return met[["id1", "id2"]].assign(jaccard=both / either)

    kind, tasks = pairs.schema["id1"].dataType.simpleString(), shuffle_partitions(docs)
    left, right = (t.repartition(tasks, "part").groupBy("part") for t in (pairs.select("id1", "id2", part), texts))
    return left.cogroup(right).applyInPandas(score, f"id1 {kind}, id2 {kind}, jaccard double")


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, rep``: every document with the representative (smallest doc_id) of its text.

    Texts are keyed by SHA-256 plus length, so only fixed-width keys are shuffled; repeated
    rows of one doc_id collapse.  The hot key of a large copy group is pre-aggregated
    map-side.  NULL texts are left out.
    """
    keyed = docs.filter(col(text).isNotNull()).select(
        col(doc_id).alias("doc_id"), F.sha2(col(text), 256).alias("_key"), F.length(col(text)).alias("_len")
    )
    keyed = keyed.dropDuplicates(["doc_id"])
    reps = keyed.groupBy("_key", "_len").agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    return keyed.join(reps, ["_key", "_len"]).select("doc_id", "rep", "copies")


def representatives(docs: DataFrame, members: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text`` of one document per distinct text (the smallest doc_id)."""
    from tablestats.operators.table import one_per_key, shuffle_partitions

    reps = members.filter(F.col("doc_id") == F.col("rep")).select("doc_id")
    d = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text")).filter(F.col("text").isNotNull())
    d = one_per_key(d, ["doc_id"], shuffle_partitions(d))
    return d.join(reps, "doc_id", "left_semi")


# Largest number of copies of one text that meet in a single join key.  Bigger copy groups
# are cut into slices of about this size.
COPIES_PER_SLICE = 2000


def _slices(copies) -> Column:
    return F.greatest(F.ceil(copies / F.lit(COPIES_PER_SLICE)), F.lit(1)).cast("int")


def large_groups(rows: DataFrame, keys) -> DataFrame:
    """``*keys, slices`` of the groups with more than ``COPIES_PER_SLICE`` rows.

    There are at most ``rows / COPIES_PER_SLICE`` of them.  They are written, so that joins with
    them are planned by their real size, which is most often zero.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m")).filter(F.col("_m") > COPIES_PER_SLICE)
    return saved_table(sizes.select(*keys, _slices(F.col("_m")).alias("slices")), "large-groups")


def with_slices(rows: DataFrame, keys) -> DataFrame:
    """Add ``slices``: into how many parts the group of each row is cut."""
    return rows.join(large_groups(rows, keys), list(keys), "left").withColumn("slices", F.coalesce("slices", F.lit(1)))


def grid_pairs(rows: DataFrame, keys, carry=()) -> DataFrame:
    """Pairs ``id1 < id2`` of ``doc_id`` values sharing ``keys``, without hot join keys.

    A group is cut into S = ``slices`` parts by a hash of the doc id; the left side joins on
    (keys, own slice, every slice) and the right side on (keys, every slice, own slice), so each
    pair meets in exactly one of the S x S cells and no cell holds more than about
    ``COPIES_PER_SLICE`` rows per side.  Small groups use a single cell, which is a plain
    equi-join.  Columns in ``carry`` come back as ``l_<name>`` and ``r_<name>``.
    """
    s = F.col("slices")
    own = F.pmod(F.xxhash64("doc_id"), s).cast("int")
    every = F.explode(F.sequence(F.lit(0), s - 1))
    left = rows.select(F.col("doc_id").alias("id1"), *keys, *[F.col(c).alias(f"l_{c}") for c in carry],
                       own.alias("_a"), every.alias("_b"))
    right = rows.select(F.col("doc_id").alias("id2"), *keys, *[F.col(c).alias(f"r_{c}") for c in carry],
                        every.alias("_a"), own.alias("_b"))
    return left.join(right, [*keys, "_a", "_b"]).filter(F.col("id1") < F.col("id2"))


def pairs_within_groups(members: DataFrame) -> DataFrame:
    """All pairs ``id1 < id2`` of documents sharing a representative (exact copies).

    A group of m copies yields m(m-1)/2 pairs, which the output needs; :func:`grid_pairs` keeps
    every join key small however large the group.
    """
    m = members.filter(F.col("copies") > 1).select("doc_id", "rep", _slices(F.col("copies")).alias("slices"))
    return grid_pairs(m, ["rep"]).select("id1", "id2")


def expand_rep_pairs(rep_pairs: DataFrame, members: DataFrame, extra=()) -> DataFrame:
    """Turn pairs of representatives ``r1, r2`` into pairs of all their copies, ``id1 < id2``.

    A representative with many copies is cut into slices (see :func:`pairs_within_groups`):
    its copies keep one slice each and the representative pairs are repeated once per slice,
    so the copies of one large group spread over several join keys.
    """
    sizes = members.select("rep", _slices(F.col("copies")).alias("_s")).distinct()
    own = F.pmod(F.xxhash64("doc_id"), _slices(F.col("copies"))).cast("int")
    m = members.select("rep", "doc_id", own.alias("_slice"))

    def attach(pairs: DataFrame, key: str, name: str) -> DataFrame:
        spread = pairs.join(sizes.withColumnRenamed("rep", key), key).select(
            "*", F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_slice")).drop("_s")
        side = m.withColumnsRenamed({"rep": key, "doc_id": name})
        return spread.join(side, [key, "_slice"]).drop("_slice")

    j = attach(attach(rep_pairs, "r1", "x"), "r2", "y")
    return j.select(
        F.least("x", "y").alias("id1"), F.greatest("x", "y").alias("id2"), *[F.col(c) for c in extra]
    )


def lsh_candidates(docs: DataFrame, k: int = 8, n: int = 20, bands: int = 10, seed: int = 42,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All pairs ``id1 < id2`` of documents equal on some whole band of their signatures.

    Only one representative per distinct text is hashed; copies share its bands, so every
    pair of copies (of a text with shingles) is a candidate and is produced once.
    """
    members, sigs, rep_pairs = lsh_candidate_reps(docs, k, n, bands, seed, doc_id, text)
    return expand_rep_pairs(rep_pairs, members).unionByName(pairs_within_groups(members))


def lsh_candidate_reps(docs: DataFrame, k: int = 8, n: int = 20, bands: int = 10, seed: int = 42,
                       doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(members, sigs, rep_pairs)``: documents with a shingle and their representatives
    (``doc_id, rep, copies``), the signatures of these, and the candidates ``r1 < r2`` among them, with the group where they ``met``."""
    members = materialize(copy_groups(docs, doc_id, text))
    sigs = materialize(minhash_signatures(representatives(docs, members, doc_id, text), k, n, seed))
    pairs = band_meetings(lsh_bands(sigs, n, bands)).withColumnsRenamed({"id1": "r1", "id2": "r2"})
    return members.join(sigs.select(F.col("doc_id").alias("rep")), "rep"), sigs, pairs


def lsh_scores(docs: DataFrame, k: int = 8, n: int = 20, bands: int = 10, seed: int = 42,
               doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All LSH candidates with exact and estimated similarity: ``id1, id2, jaccard,
    est_positional, est_set``.  Two texts are compared once, however many copies each has."""
    members, sigs, rep_pairs = lsh_candidate_reps(docs, k, n, bands, seed, doc_id, text)
    pairs = materialize(rep_pairs.withColumnsRenamed({"r1": "id1", "r2": "id2"}))
    exact = score_met_pairs(pairs, representatives(docs, members, doc_id, text), k)
    scores = ["jaccard", "est_positional", "est_set"]
    scored = exact.join(jaccard_from_signatures(pairs.select("id1", "id2"), sigs), ["id1", "id2"]).select(
        F.col("id1").alias("r1"), F.col("id2").alias("r2"), *scores)
    within = pairs_within_groups(members).select("id1", "id2", *[F.lit(1.0).alias(c) for c in scores])
    return expand_rep_pairs(scored, members, extra=scores).unionByName(within)


def lsh_recall(docs: DataFrame, k: int = 8, n: int = 20, bands: int = 10, max_distance: float = 0.2,
               seed: int = 42, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row ``wanted, found, recall``: exact near-duplicate pairs, and how many LSH finds.

    Pairs are counted, not listed: texts with a and b copies make a * b pairs, and the
    m (m - 1) / 2 pairs among m copies of one text are always found.
    """
    members, near = near_reps(docs, k, max_distance, doc_id, text)
    near = with_band_match(saved_table(near, "near-texts"), docs, k, n, bands, seed, doc_id, text)
    copies = members.filter(F.col("doc_id") == F.col("rep")).select("rep", "copies")
    m = F.col("copies")
    across = near.join(
        copies.select(F.col("rep").alias("r1"), m.alias("c1")), "r1").join(copies.select(F.col("rep").alias("r2"), m.alias("c2")), "r2")
    pairs = F.col("c1") * F.col("c2")
    counted = across.select(pairs.alias("wanted"), (pairs * F.col("hit").cast("int")).alias("found")).unionByName(
        copies.filter(m > 1).select(F.expr("copies * (copies - 1) div 2").alias("wanted")).withColumn("found", F.col("wanted")))
    total = counted.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("wanted", "found")])
    return total.withColumn("recall", F.try_divide(F.col("found").cast("double"), F.col("wanted").cast("double")))


def closer_than(jaccard: Column, max_distance: float) -> Column:
    """True when the Jaccard distance is strictly below ``max_distance``.

    The similarity is compared with the exact decimal limit, both rounded once, so that a
    similarity of 4/5 is not below a distance of 0.2 by a rounding error.
    """
    return jaccard > F.lit(float(1 - Decimal(str(max_distance))))


def near_duplicate_reps(docs: DataFrame, k: int = 8, n: int = 20, bands: int = 10, max_distance: float = 0.2,
                        seed: int = 42, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The near-duplicate links of :func:`near_reps` that are LSH candidates too.

    Far more pairs of texts agree on a band than are near duplicates, and ever more so in a larger corpus.  So the
    near ones are found first, and their signatures are compared band by band.
    """
    members, near = near_reps(docs, k, max_distance, doc_id, text)
    near = saved_table(near, "near-texts")
    return members, with_band_match(near, docs, k, n, bands, seed, doc_id, text).filter("hit").drop("hit")


def with_band_match(pairs: DataFrame, docs: DataFrame, k: int, n: int, bands: int, seed: int, doc_id: str, text: str) -> DataFrame:
    """Add ``hit`` to pairs ``r1, r2``: whether the signatures of both documents agree on a whole band."""
    paired = pairs.select(F.explode(F.array("r1", "r2")).alias("_id")).distinct()
    sigs = minhash_signatures(docs.join(paired, col(doc_id) == F.col("_id"), "left_semi"), k, n, seed, doc_id, text)
    banded = saved_table(sigs.select("doc_id", band_column(F.col("signature"), n, bands).alias("b")), "bands")
    for i in ("1", "2"):
        pairs = pairs.join(banded.select(F.col("doc_id").alias("r" + i), F.col("b").alias("_b" + i)), "r" + i)
    return pairs.withColumn("hit", F.exists(F.zip_with("_b1", "_b2", lambda x, y: x == y), lambda e: e)).drop("_b1", "_b2")


def close_reps(cands: DataFrame, reps: DataFrame, k: int, max_distance: float) -> DataFrame:
    """``r1, r2, jaccard_distance`` of the candidates that are near enough."""
    close = score_pairs(cands, reps, k).filter(closer_than(F.col("jaccard"), max_distance))
    return close.select(F.col("id1").alias("r1"), F.col("id2").alias("r2"),
                        (F.lit(1.0) - F.col("jaccard")).alias("jaccard_distance"))


def similarity_join(docs: DataFrame, k: int = 8, n: int = 20, bands: int = 10, max_distance: float = 0.2,
                    seed: int = 42, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """LSH candidate pairs whose exact Jaccard distance is below ``max_distance``:
    ``id1, id2, jaccard_distance`` with ``id1 < id2``; a subset of the exact near pairs."""
    members, rep_pairs = near_duplicate_reps(docs, k, n, bands, max_distance, seed, doc_id, text)
    across = expand_rep_pairs(rep_pairs, members, extra=["jaccard_distance"])
    within = pairs_within_groups(members).withColumn("jaccard_distance", F.lit(0.0))
    return across.unionByName(within)


# --------------------------------------------------------------------------- reports


def similarity_label(j: Column) -> Column:
    """Six-way label of a Jaccard similarity; NULL for NULL."""
    expr = None
    for i, (cut, label) in enumerate(SIMILARITY_LABELS):
        cond = (j == F.lit(cut)) if i == 0 else (j >= F.lit(cut))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(j.isNotNull(), expr.otherwise(NO_SIMILARITY))


def similarity_report(pairs: DataFrame, docs: DataFrame, k: int = 3, max_distance: float = 0.9,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per pair: ``jaccard``, ``percent`` (two decimals), ``label`` and ``status``.

    ``status`` is 'missing input' when either text is NULL (or absent), 'matched' when the
    distance is below ``max_distance``, else 'no match'.
    """
    t = _with_texts(pairs, docs, doc_id, text)
    absent = F.col("t1").isNull() | F.col("t2").isNull()
    scored = t.select("id1", "id2", absent.alias("missing"), jaccard_of_texts("t1", "t2", k).alias("jaccard"))
    missing = F.col("missing")
    matched = F.col("jaccard").isNotNull() & (closer_than(F.col("jaccard"), max_distance))
    return scored.select(
        "id1",
        "id2",
        "jaccard",
        F.round(F.lit(100.0) * F.col("jaccard"), 2).alias("percent"),
        similarity_label(F.col("jaccard")).alias("label"),
        F.when(missing, "missing input").when(matched, "matched").otherwise("no match").alias("status"),
    )


def consecutive_pairs(ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """Pairs of each distinct id with the next larger one: ``id1, id2``.

    Ids are numbered in order without a single-partition window, then joined on position.
    """
    from tablestats.operators.table import numbered

    ranked = numbered(ids.select(col(column).alias("_id")).distinct(), [F.col("_id").asc()], name="_pos")
    a = ranked.select(F.col("_pos").alias("_p"), F.col("_id").alias("id1"))
    b = ranked.select((F.col("_pos") - 1).alias("_p"), F.col("_id").alias("id2"))
    return a.join(b, "_p").select("id1", "id2")


def lsh_tuning_report(pairs: DataFrame, docs: DataFrame, k: int = 8, n: int = 100,
                      bandings=(100, 50, 25, 20, 10, 5, 4, 2, 1), seed: int = 42) -> DataFrame:
    """Per banding and similarity bin: predicted candidate rate ``1 - (1 - J^r)^b`` beside the
    rate observed on n-entry signatures.

    ``bin = floor(100 * J) / 100`` is taken on the exact fraction (integer arithmetic on the
    intersection and union sizes), so a J of exactly 0.29 lands in bin 0.29.
    """
    for b in bandings:
        if n % b:
            raise ValueError(f"{b} bands do not divide a signature of {n} entries")
    t = _with_texts(pairs, docs)
    sized = t.select("id1", "id2", text_overlap("t1", "t2", k).alias("_o")).select(
        "id1", "id2", F.col("_o.both").alias("_i"), F.col("_o.either").alias("_u")).filter(F.col("_u") > 0)
    sigs = minhash_signatures(docs, k, n, seed)
    sa = sigs.select(F.col("doc_id").alias("id1"), F.col("signature").alias("g1"))
    sb = sigs.select(F.col("doc_id").alias("id2"), F.col("signature").alias("g2"))
    both = sized.join(sa, "id1").join(sb, "id2")
    grid = F.array(*[F.struct(F.lit(b).alias("bands"), F.lit(n // b).alias("rows_per_band")) for b in bandings])
    per = both.select(
        "_i", "_u", "g1", "g2", F.inline(grid)
    )
    jac = F.col("_i").cast("double") / F.col("_u").cast("double")
    eq = F.zip_with("g1", "g2", lambda x, y: x == y)
    seen = F.exists(
        F.sequence(F.lit(0), F.col("bands") - 1),
        lambda j: F.forall(F.slice(eq, j * F.col("rows_per_band") + 1, F.col("rows_per_band")), lambda e: e),
    )
    rows = per.select(
        "bands",
        "rows_per_band",
        (F.floor(F.col("_i") * F.lit(100) / F.col("_u")) / F.lit(100.0)).alias("bin"),
        (F.lit(1.0) - F.pow(F.lit(1.0) - F.pow(jac, F.col("rows_per_band")), F.col("bands"))).alias("_pred"),
        F.when(seen, 1.0).otherwise(0.0).alias("_obs"),
    )
    return rows.groupBy("bands", "rows_per_band", "bin").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("_pred").alias("predicted"), F.avg("_obs").alias("observed")
    )


# --------------------------------------------------------------------------- exact join


def shingle_rarity(texts: DataFrame, k: int) -> np.ndarray:
    """Weights of the shingles' rarity classes, from their counts over all ``texts``."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(RARITY_CLASSES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found += np.bincount(rarity_class(hashed_shingles(text, k)), minlength=RARITY_CLASSES)
        yield pd.DataFrame({"c": np.flatnonzero(found), "n": found[found > 0]})

    counts = np.zeros(RARITY_CLASSES, np.int64)
    for row in texts.select("text").mapInPandas(counted, "c int, n bigint").groupBy("c").agg(F.sum("n").alias("n")).collect():
        counts[row.c] = row.n
    return rarity(counts)


def likely_pairs(texts: DataFrame, k: int, least: float) -> DataFrame:
    """``id1, id2``: every pair of texts with a Jaccard similarity of ``least`` or more, and few others.

    Texts meet by the keys of :func:`search_keys`.  Keys of one text only are dropped after one narrow shuffle.
    """
    texts = short_batches(texts)
    weights = texts.sparkSession.sparkContext.broadcast(shingle_rarity(texts, k))

    @F.pandas_udf("array<bigint>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([search_keys(hashed_shingles(t, k), weights.value, least) for t in batch], dtype=object)

    keyed = texts.select("doc_id", F.explode(keys("text")).alias("key"))
    holders = keyed.withColumn("_m", F.count(F.lit(1)).over(Window.partitionBy("key")))
    shared = saved_table(holders.filter("_m > 1").select("doc_id", "key"), "shared-keys")
    size_class = F.col("key").bitwiseAND(F.lit(63)).alias("size_class")
    met = grid_pairs(with_slices(shared, ["key"]), ["key"]).groupBy("id1", "id2", size_class).agg(F.count(F.lit(1)).alias("_n"))
    enough = F.greatest(F.lit(1), F.expr("shiftleft(1L, cast(size_class as int)) div 32"))
    return met.filter(F.col("_n") >= enough).select("id1", "id2").distinct()


def near_reps(docs: DataFrame, k: int = 8, max_distance: float = 0.2,
              doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Exact near-duplicate links between representatives of distinct texts.

    Prefix filtering (Chaudhuri et al. 2006; Bayardo et al. 2007) over parts of the shingle sets instead of single
    shingles (Arasu et al. 2006): similar texts share several of their heaviest parts, other texts hardly ever do.  The work
    therefore grows with the texts and their near duplicates.  Each pair found is verified on its full shingle sets.

    Returns ``(members, rep_pairs)``: ``members`` maps each document with at least one shingle to its representative
    (``doc_id, rep, copies``); ``rep_pairs`` holds ``r1 < r2, jaccard_distance`` of the representatives whose exact
    Jaccard distance is below ``max_distance``.
    """
    members = materialize(copy_groups(docs, doc_id, text))
    from tablestats.operators.table import shuffle_partitions

    reps = saved_table(representatives(docs, members, doc_id, text).filter(F.length("text") >= k), "distinct-texts")
    spread = reps.repartition(shuffle_partitions(docs), "doc_id")
    close = close_reps(likely_pairs(spread, k, 1.0 - max_distance), reps, k, max_distance)
    return members.join(reps.select(F.col("doc_id").alias("rep")), "rep"), close


def exact_similarity_join(docs: DataFrame, k: int = 8, max_distance: float = 0.2,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every pair ``id1 < id2`` with exact Jaccard distance below ``max_distance``, found by
    :func:`near_reps` and expanded to all exact copies."""
    members, rep_pairs = near_reps(docs, k, max_distance, doc_id, text)
    across = expand_rep_pairs(rep_pairs, members, extra=["jaccard_distance"])
    within = pairs_within_groups(members).withColumn("jaccard_distance", F.lit(0.0))
    return across.unionByName(within)


def near_duplicate_pair_counts(docs: DataFrame, lengths: Sequence[int], max_distance: float = 0.2,
                               doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``k, pairs``: how many pairs :func:`exact_similarity_join` would return for each shingle length ``k``, if any.

    They are counted per distinct text: texts with a and b copies make a * b pairs, and m copies of one text
    m (m - 1) / 2.  Copies are collapsed once for all lengths, and a pair's texts meet once, whatever the lengths it was found at.
    """
    from tablestats.operators.table import shuffle_partitions

    limit = float(1 - Decimal(str(max_distance)))
    members = materialize(copy_groups(docs, doc_id, text))
    texts = saved_table(representatives(docs, members, doc_id, text), "distinct-texts")
    spread = texts.repartition(shuffle_partitions(docs), "doc_id")
    likely = [likely_pairs(spread.filter(F.length("text") >= k), k, 1.0 - max_distance).withColumn("k", F.lit(k)) for k in lengths]
    pairs = reduce(DataFrame.unionByName, likely).groupBy("id1", "id2").agg(F.collect_set("k").alias("lengths"))

    @F.pandas_udf("array<int>")
    def near_at(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch in batches:
            sizes = ([(k, *overlap(x, y, k)) for k in ks] for x, y, ks in zip(*batch))
            yield pd.Series([[k for k, both, either in found if both / either > limit] for found in sizes], dtype=object)

    near = short_batches(with_both_texts(pairs, texts)).select("id1", "id2", F.explode(near_at("t1", "t2", "lengths")).alias("k"))
    copies = members.filter(F.col("doc_id") == F.col("rep")).select("rep", "copies")
    for n in ("1", "2"):
        near = near.join(copies.select(F.col("rep").alias("id" + n), F.col("copies").alias("c" + n)), "id" + n)
    same = copies.filter("copies > 1").join(texts.select(F.col("doc_id").alias("rep"), F.length("text").alias("n")), "rep")
    same = same.select(F.explode(F.array(*map(F.lit, lengths))).alias("k"), "n", F.expr("copies * (copies - 1) div 2").alias("pairs")).filter("n >= k")
    counted = near.select("k", (F.col("c1") * F.col("c2")).alias("pairs")).unionByName(same.select("k", "pairs"))
    return counted.groupBy("k").agg(F.sum("pairs").cast("bigint").alias("pairs"))
