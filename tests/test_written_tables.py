"""Tables that analyses write beside their result, and the band report."""

from collections import Counter

import duckdb

from tablestats.operators import similarity
from tablestats.plans import documents, flowers
from tests import brute
from tests.compare import diff


def test_outliers_written_with_the_variety_report(spark, sf0001, tmp_path):
    flowers.flower_variety_report(spark, sf0001, str(tmp_path))
    each_once = flowers.GROUP_OUTLIERS_SQL.replace("WITH", "WITH flowers AS (SELECT DISTINCT * FROM main.flowers),", 1)
    assert diff(spark.read.parquet(f"{tmp_path}/outliers"), sf0001, each_once) is None


def test_kept_documents_are_the_first_of_their_cluster(spark, sf0001, tmp_path):
    documents.corpus_dedup_keep_first(spark, sf0001, str(tmp_path / "kept"))
    rows = duckdb.sql(f"SELECT DISTINCT doc_id, text, uploaded_at FROM '{sf0001}/articles.parquet' WHERE text IS NOT NULL").fetchall()
    texts = {d: t for d, t, _ in rows}
    cluster, _ = brute.components(brute.near_pairs(texts) | _equal_pairs(texts), texts)
    groups = {}
    for d, _, at in rows:
        groups.setdefault(cluster[d], []).append((at, d))
    want = {(min(g)[1], len(g) - 1, texts[min(g)[1]]) for g in groups.values()}
    assert {(r.doc_id, r.dropped, r.text) for r in spark.read.parquet(str(tmp_path / "kept")).collect()} == want


def _equal_pairs(texts):
    """Pairs of equal texts with a shingle; shorter ones are never linked."""
    first = {}
    return {(first.setdefault(t, d), d): 0.0 for d, t in sorted(texts.items()) if len(t) >= 8 and first.setdefault(t, d) != d}


def test_band_report_counts_buckets_and_pairs(spark, sf0001):
    texts = duckdb.sql(f"SELECT MIN(doc_id), text FROM '{sf0001}/articles.parquet' WHERE length(text) >= 8 GROUP BY text").fetchall()
    coefs, buckets = brute.coefficients(20), Counter()
    for _, text in texts:
        entries = brute.signature(brute.shingles(text), coefs)
        buckets.update((band, *entries[2 * band:2 * band + 2]) for band in range(10))
    want = {}
    for (band, *_), m in buckets.items():
        n, largest, pairs = want.get(band, (0, 0, 0))
        want[band] = (n + 1, max(largest, m), pairs + m * (m - 1) // 2)
    got = {r.band: (r.buckets, r.largest_bucket, r.pairs) for r in documents.lsh_band_skew_report(spark, sf0001).collect()}
    assert got == want


def test_partner_slices_hold_all_rows_of_a_group(spark):
    rows = spark.range(9000).selectExpr("id AS doc_id", "id % 2 * 0 AS g")
    assert [r.slices for r in similarity.large_groups(rows, ["g"]).collect()] == [5]
