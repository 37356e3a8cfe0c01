"""Token, shingle, MinHash and near-duplicate analyses over uploaded documents.

Each ``doc_id`` counts once (repeated deliveries are identical rows).  Shingles are the
distinct runs of k Unicode code points of the text as stored: case, white space and line
ends matter, so a CRLF copy differs from its LF original.  Signatures use 20 entries with
seed 42 and 10 bands of two entries unless an analysis says otherwise.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tablestats.functions.text import DEFAULT_STOP_WORDS
from tablestats.operators import similarity as sim
from tablestats.operators import table, text
from tablestats.operators.graph import connected_components
from tablestats.operators.reuse import reused_text_sources as find_sources
from tablestats.operators.revisions import document_revisions as find_revisions
from tablestats.sources.tables import read_table
from tablestats.sources.workspace import new_work_dir, saved_table

K_CORPUS = 8
K_VOCAB = 2
N_HASHES = 20
N_BANDS = 10
SEED = 42
MAX_DISTANCE = 0.2


def articles(spark, data_dir):
    return read_table(spark, data_dir, "articles")


def documents(spark, data_dir):
    """``doc_id, text`` once per doc_id, hash-partitioned by doc_id."""
    src = articles(spark, data_dir).select("doc_id", "text")
    return table.one_per_key(src, ["doc_id"], table.shuffle_partitions(src))


# ---------------------------------------------------------------- tokens

def tokenize(spark, data_dir):
    return text.tokenize(documents(spark, data_dir), "text", keep=["doc_id"])


def word_count(spark, data_dir):
    return text.word_count(tokenize(spark, data_dir))


def mask_stop_words(spark, data_dir):
    return text.mask_stop_words(tokenize(spark, data_dir), DEFAULT_STOP_WORDS)


def remove_stop_words(spark, data_dir):
    return text.remove_stop_words(tokenize(spark, data_dir), DEFAULT_STOP_WORDS)


def document_keywords(spark, data_dir):
    """The ten words that tell each document best from the others."""
    return text.keywords(documents(spark, data_dir), "doc_id", "text")


# ---------------------------------------------------------------- exact copies

def exact_copy_groups(spark, data_dir):
    """Documents whose text is shared by another doc_id, with the group's smallest id and size."""
    g = sim.copy_groups(articles(spark, data_dir))
    return g.filter(F.col("copies") > 1).select("doc_id", F.col("rep").alias("group_id"),
                                                F.col("copies").alias("group_size"))


EXACT_COPY_GROUPS_SQL = """
WITH d AS (SELECT DISTINCT doc_id, text FROM articles WHERE text IS NOT NULL),
g AS (SELECT doc_id, MIN(doc_id) OVER (PARTITION BY text) AS group_id, COUNT(*) OVER (PARTITION BY text) AS group_size FROM d)
SELECT doc_id, group_id, group_size::BIGINT AS group_size FROM g WHERE group_size > 1
"""


# ---------------------------------------------------------------- shingles and vectors

def shingle_documents(spark, data_dir):
    return sim.shingle_documents(documents(spark, data_dir), K_VOCAB)


def shingle_vocabulary(spark, data_dir):
    return sim.shingle_vocabulary(shingle_documents(spark, data_dir))


def one_hot_encode(spark, data_dir):
    sh = shingle_documents(spark, data_dir)
    return sim.one_hot_encode(sh, sim.shingle_vocabulary(sh))


def minhash_vectors(spark, data_dir):
    return sim.minhash_vectors(one_hot_encode(spark, data_dir), 10, SEED)


def _signatures(spark, data_dir, n=N_HASHES):
    return sim.minhash_signatures(articles(spark, data_dir), K_CORPUS, n, SEED)


def minhash_signatures(spark, data_dir):
    s = _signatures(spark, data_dir)
    return s.select("doc_id", F.posexplode("signature").alias("i", "shingle"))


def lsh_bands(spark, data_dir):
    return sim.lsh_bands(_signatures(spark, data_dir), N_HASHES, N_BANDS)


def lsh_band_skew_report(spark, data_dir):
    """Per band position: buckets, the largest bucket and the candidate pairs the buckets
    yield (sum of m(m-1)/2), over representatives of distinct texts.  Large buckets are the
    hot keys of the band join; this sizes them before a corpus-wide run."""
    docs = articles(spark, data_dir)
    members = sim.materialize(sim.copy_groups(docs))
    sigs = sim.minhash_signatures(sim.representatives(docs, members), K_CORPUS, N_HASHES, SEED)
    buckets = sim.lsh_bands(sigs, N_HASHES, N_BANDS).groupBy("band", "band_key").agg(F.count(F.lit(1)).alias("m"))
    return buckets.groupBy("band").agg(
        F.count(F.lit(1)).alias("buckets"),
        F.max("m").alias("largest_bucket"),
        F.sum(F.col("m") * (F.col("m") - 1) / 2).cast("bigint").alias("pairs"),
    )


def lsh_candidates(spark, data_dir):
    return sim.lsh_candidates(articles(spark, data_dir), K_CORPUS, N_HASHES, N_BANDS, SEED)


def similarity_join(spark, data_dir):
    return sim.similarity_join(articles(spark, data_dir), K_CORPUS, N_HASHES, N_BANDS, MAX_DISTANCE, SEED)


# ---------------------------------------------------------------- neighbouring pairs

def neighbour_pairs(spark, data_dir):
    """Each doc_id with the next larger distinct doc_id."""
    return sim.consecutive_pairs(articles(spark, data_dir).select("doc_id"))


def jaccard_exact(spark, data_dir):
    return sim.jaccard_exact(neighbour_pairs(spark, data_dir), documents(spark, data_dir), K_CORPUS)


def jaccard_from_signatures(spark, data_dir):
    return sim.jaccard_from_signatures(neighbour_pairs(spark, data_dir), _signatures(spark, data_dir))


def similarity_report(spark, data_dir):
    return sim.similarity_report(neighbour_pairs(spark, data_dir), documents(spark, data_dir), K_CORPUS, 0.9)


def document_pair_check(spark, data_dir):
    """The two-file check applied to every neighbouring pair, with 3-character shingles."""
    return sim.similarity_report(neighbour_pairs(spark, data_dir), documents(spark, data_dir), 3, 0.9)


def _shingled_neighbours(spark, data_dir):
    """Among documents with at least one 8-shingle, each with the next larger such doc_id."""
    docs = documents(spark, data_dir)
    with_shingles = docs.filter(F.length("text") >= K_CORPUS).select("doc_id")
    return sim.consecutive_pairs(with_shingles), docs


def signature_estimate_error(spark, data_dir):
    """Mean and largest error of the two signature estimates against exact Jaccard."""
    pairs, docs = _shingled_neighbours(spark, data_dir)
    exact = sim.score_pairs(pairs, docs, K_CORPUS)
    est = sim.jaccard_from_signatures(pairs, sim.minhash_signatures(docs, K_CORPUS, N_HASHES, SEED))
    j = exact.join(est, ["id1", "id2"])
    ep = F.abs(F.col("est_positional") - F.col("jaccard"))
    es = F.abs(F.col("est_set") - F.col("jaccard"))
    return j.agg(F.count(F.lit(1)).alias("pairs"), F.avg(ep).alias("mae_positional"),
                 F.avg(es).alias("mae_set"), F.max(ep).alias("max_positional"))


def lsh_tuning_curve(spark, data_dir):
    pairs, docs = _shingled_neighbours(spark, data_dir)
    return sim.lsh_tuning_report(pairs, docs, K_CORPUS, 100, (100, 50, 25, 20, 10, 5, 4, 2, 1), SEED)


def lsh_walkthrough(spark, data_dir):
    """Candidates of the banded walk-through with exact and estimated similarity."""
    return sim.lsh_scores(articles(spark, data_dir), K_CORPUS, N_HASHES, N_BANDS, SEED)


# ---------------------------------------------------------------- corpus-wide near duplicates

def corpus_near_duplicates(spark, data_dir, out_dir: str | None = None):
    """Every pair with 8-shingle Jaccard distance below 0.2, written as a table.

    The pairs are those that 20-hash, 10-band LSH over one representative per distinct text finds too, which
    is the case for a pair at distance 0.2 with probability 1 - (1 - 0.8^2)^10 > 0.9999.  Distances are exact,
    and every pair of identical texts is returned.
    """
    out_dir = out_dir or new_work_dir(spark, "corpus_near_duplicates")
    pairs = sim.similarity_join(articles(spark, data_dir), K_CORPUS, N_HASHES, N_BANDS, MAX_DISTANCE, SEED)
    pairs.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def lsh_recall_check(spark, data_dir):
    """Share of the exact near-duplicate pairs that the 20-hash, 10-band LSH step finds."""
    return sim.lsh_recall(articles(spark, data_dir), K_CORPUS, N_HASHES, N_BANDS, MAX_DISTANCE, SEED)


def _near_duplicate_components(docs):
    """``doc_id, component`` of every document with a shingle; component = smallest linked id.

    Links join distinct texts only; copies take the component of their text.
    """
    members, rep_pairs = sim.near_reps(docs, K_CORPUS, MAX_DISTANCE)
    linked = connected_components(rep_pairs, "r1", "r2").withColumnRenamed("vertex", "rep")
    return members.join(linked, "rep", "left").select("doc_id", F.coalesce("component", "rep").alias("component"))


def near_duplicate_clusters(spark, data_dir):
    """Connected components of the near-duplicate links, for components of two or more."""
    comp = saved_table(_near_duplicate_components(articles(spark, data_dir)), "components")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")).filter(F.col("cluster_size") > 1)
    return comp.join(sizes, "component").select("doc_id", F.col("component").alias("cluster_id"), "cluster_size")


def corpus_dedup_keep_first(spark, data_dir, out_dir: str | None = None):
    """Keep the earliest upload of every near-duplicate cluster and every unclustered document.

    Writes the kept documents with their texts under ``out_dir`` and returns
    ``doc_id, file_path, uploaded_at, dropped``.
    """
    out_dir = out_dir or new_work_dir(spark, "corpus_dedup")
    docs = table.one_per_key(articles(spark, data_dir), ["doc_id"]).filter(F.col("text").isNotNull())
    labelled = docs.select("doc_id", "uploaded_at").join(_near_duplicate_components(docs), "doc_id", "left")
    firsts = labelled.groupBy(F.coalesce("component", "doc_id")).agg(
        F.min(F.struct("uploaded_at", "doc_id")).alias("first"), (F.count(F.lit(1)) - 1).alias("dropped"))
    out = docs.join(firsts.select("first.doc_id", "dropped"), "doc_id").select("doc_id", "file_path", "uploaded_at", "dropped", "text")
    out.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).select("doc_id", "file_path", "uploaded_at", "dropped")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results.  `d` is each doc_id once; `sh8`/`sh2` are the
# distinct shingles per document (code-point substrings); `sig` is the 20-entry signature as
# rows (doc_id, i, s); H is the first 8 hex digits of MD5 read as an integer.

def reused_text_sources(spark, data_dir):
    """The earlier upload that holds most of each document's text, where it is half or more."""
    return find_sources(articles(spark, data_dir), ["uploaded_at"], K_CORPUS)


def document_revisions(spark, data_dir, out_dir: str | None = None):
    """Every edited copy with the earlier upload it resembles most, and how many lines were kept, added and removed.

    Writes the added and removed lines of each document under ``out_dir``.
    """
    revisions, changes = find_revisions(articles(spark, data_dir), ["uploaded_at"], K_CORPUS, MAX_DISTANCE)
    changes.write.mode("overwrite").parquet(out_dir or new_work_dir(spark, "document_revisions"))
    return revisions


def exact_near_duplicate_pairs_by_source(spark, data_dir):
    """All near-duplicate pairs with both upload folders, the earlier upload first."""
    docs = articles(spark, data_dir)
    pairs = sim.exact_similarity_join(docs, K_CORPUS, MAX_DISTANCE)
    folder = F.regexp_extract("file_path", "(?s)^(.*)/", 1)
    uploads = table.one_per_key(docs.select("doc_id", F.struct("uploaded_at", "doc_id", folder.alias("folder")).alias("upload")), ["doc_id"])
    for n in ("1", "2"):
        pairs = pairs.join(uploads.select(F.col("doc_id").alias("id" + n), F.col("upload").alias("u" + n)), "id" + n)
    first, last = F.least("u1", "u2"), F.greatest("u1", "u2")
    return pairs.select(first["doc_id"].alias("earlier_id"), last["doc_id"].alias("later_id"), first["folder"].alias("earlier_folder"), last["folder"].alias("later_folder"), "jaccard_distance")


def near_duplicate_pairs_k_sweep(spark, data_dir, lengths=range(5, 12)):
    """How many documents have a shingle, and how many pairs are near duplicates, for each shingle length."""
    docs = saved_table(documents(spark, data_dir).filter("text is not null"), "texts")
    counts = docs.agg(*[F.count_if(F.length("text") >= k).alias(str(k)) for k in lengths])
    counts = counts.select(F.inline(F.array(*[F.struct(F.lit(k).alias("k"), F.col(str(k)).alias("documents")) for k in lengths])))
    pairs = sim.near_duplicate_pair_counts(docs, lengths, MAX_DISTANCE)
    return counts.join(pairs, "k", "left").select("k", "documents", F.coalesce("pairs", F.lit(0)).alias("pairs"))


_DOCS = "d AS (SELECT DISTINCT doc_id, text FROM articles)"
_TOKENS = _DOCS + r""",
tk AS (SELECT doc_id, regexp_split_to_array(regexp_replace(text, '(\r\n|\n|\r)$', ''), '\r\n|[ \r\n]') AS arr
       FROM d WHERE text IS NOT NULL),
t AS (SELECT doc_id, (generate_subscripts(arr, 1) - 1)::INTEGER AS pos, UNNEST(arr) AS word FROM tk)
"""
_STOP = "('the', 'that', 'The', 'a', 'is', 'these')"


def _shingles_sql(name: str, k: int) -> str:
    return (f"{name} AS (SELECT DISTINCT doc_id, substring(text, i, {k}) AS s FROM "
            f"(SELECT doc_id, text, UNNEST(range(1, length(text) - {k} + 2)) AS i FROM d WHERE length(text) >= {k}))")


def _signature_sql(n: int = N_HASHES) -> str:
    return f"""coef AS (SELECT i::INTEGER AS i,
                1 + ('0x' || substr(md5('{SEED}:a:' || i), 1, 8))::BIGINT % 2147483646 AS a,
                ('0x' || substr(md5('{SEED}:b:' || i), 1, 8))::BIGINT % 2147483647 AS b FROM range({n}) r(i)),
hs AS (SELECT doc_id, s, ('0x' || substr(md5(s), 1, 8))::BIGINT % 2147483647 AS h FROM sh8),
perm AS (SELECT doc_id, i, s, ROW_NUMBER() OVER (PARTITION BY doc_id, i ORDER BY (a * h + b) % 2147483647, s) AS rk
         FROM hs CROSS JOIN coef),
sig AS (SELECT doc_id, i, s FROM perm WHERE rk = 1)"""


_NEIGHBOURS = """ids AS (SELECT DISTINCT doc_id FROM articles),
pairs AS (SELECT doc_id AS id1, LEAD(doc_id) OVER (ORDER BY doc_id) AS id2 FROM ids QUALIFY id2 IS NOT NULL)"""


def _jaccard_sql(sh: str) -> str:
    return f"""inter AS (SELECT p.id1, p.id2, COUNT(*) AS c FROM pairs p JOIN {sh} a ON a.doc_id = p.id1
                    JOIN {sh} b ON b.doc_id = p.id2 AND a.s = b.s GROUP BY p.id1, p.id2),
sizes AS (SELECT doc_id, COUNT(*) AS n FROM {sh} GROUP BY doc_id),
jac AS (SELECT p.id1, p.id2, CASE WHEN COALESCE(s1.n, 0) + COALESCE(s2.n, 0) - COALESCE(i.c, 0) > 0 THEN
              COALESCE(i.c, 0)::DOUBLE / (COALESCE(s1.n, 0) + COALESCE(s2.n, 0) - COALESCE(i.c, 0)) END AS jaccard
        FROM pairs p LEFT JOIN inter i ON i.id1 = p.id1 AND i.id2 = p.id2
        LEFT JOIN sizes s1 ON s1.doc_id = p.id1 LEFT JOIN sizes s2 ON s2.doc_id = p.id2)"""


DOCUMENT_KEYWORDS_SQL = rf"""
WITH {_DOCS}, c AS (SELECT doc_id, word, COUNT(*) AS tf FROM (SELECT doc_id, UNNEST(regexp_split_to_array(text, '[ \r\n]')) AS word FROM d)
                    WHERE word <> '' AND word NOT IN {_STOP} GROUP BY doc_id, word),
f AS (SELECT word, COUNT(*) AS df FROM c GROUP BY word), n AS (SELECT COUNT(text) AS docs FROM d),
s AS (SELECT c.*, df, ROUND(tf * LN((docs + 1) / (df + 1)), 6) AS score FROM c JOIN f USING (word) CROSS JOIN n)
SELECT * FROM (SELECT doc_id, ROW_NUMBER() OVER (PARTITION BY doc_id ORDER BY score DESC, word)::INTEGER AS rank, word, tf, df, score FROM s) WHERE rank <= 10
"""
TOKENIZE_SQL = "WITH " + _TOKENS + "SELECT doc_id, pos, word FROM t"
WORD_COUNT_SQL = "WITH " + _TOKENS + "SELECT word, COUNT(*)::BIGINT AS n FROM t GROUP BY word"
MASK_STOP_WORDS_SQL = "WITH " + _TOKENS + f"SELECT doc_id, pos, CASE WHEN word IN {_STOP} THEN NULL ELSE word END AS word FROM t"
REMOVE_STOP_WORDS_SQL = "WITH " + _TOKENS + f"SELECT doc_id, pos, word FROM t WHERE word NOT IN {_STOP}"

SHINGLE_DOCUMENTS_SQL = f"WITH {_DOCS}, {_shingles_sql('sh2', K_VOCAB)} SELECT doc_id, s AS shingle FROM sh2"
SHINGLE_VOCABULARY_SQL = (f"WITH {_DOCS}, {_shingles_sql('sh2', K_VOCAB)} "
                          "SELECT s AS shingle, (DENSE_RANK() OVER (ORDER BY s) - 1)::BIGINT AS idx FROM (SELECT DISTINCT s FROM sh2)")
ONE_HOT_ENCODE_SQL = (f"WITH {_DOCS}, {_shingles_sql('sh2', K_VOCAB)}, "
                      "v AS (SELECT s, (DENSE_RANK() OVER (ORDER BY s) - 1)::BIGINT AS idx FROM (SELECT DISTINCT s FROM sh2)) "
                      "SELECT doc_id, idx FROM sh2 JOIN v USING (s)")
MINHASH_VECTORS_SQL = (f"WITH {_DOCS}, {_shingles_sql('sh2', K_VOCAB)}, "
                       "v AS (SELECT s, (DENSE_RANK() OVER (ORDER BY s) - 1)::BIGINT AS idx FROM (SELECT DISTINCT s FROM sh2)), "
                       "oh AS (SELECT doc_id, idx FROM sh2 JOIN v USING (s)), "
                       f"""coef AS (SELECT i::INTEGER AS i,
                1 + ('0x' || substr(md5('{SEED}:a:' || i), 1, 8))::BIGINT % 2147483646 AS a,
                ('0x' || substr(md5('{SEED}:b:' || i), 1, 8))::BIGINT % 2147483647 AS b FROM range(10) r(i)) """
                       "SELECT doc_id, i, MIN((a * (idx + 1) + b) % 2147483647)::BIGINT AS value FROM oh CROSS JOIN coef GROUP BY doc_id, i")
MINHASH_SIGNATURES_SQL = (f"WITH {_DOCS}, {_shingles_sql('sh8', K_CORPUS)}, {_signature_sql()} "
                          "SELECT doc_id, i, s AS shingle FROM sig")
LSH_BANDS_SQL = (f"WITH {_DOCS}, {_shingles_sql('sh8', K_CORPUS)}, {_signature_sql()} "
                 "SELECT doc_id, (i // 2)::INTEGER AS band, list(s ORDER BY i) AS band_key FROM sig GROUP BY doc_id, i // 2")
_CANDIDATES = (f"{_DOCS}, {_shingles_sql('sh8', K_CORPUS)}, {_signature_sql()}, "
               "bands AS (SELECT doc_id, i // 2 AS band, list(s ORDER BY i) AS band_key FROM sig GROUP BY doc_id, i // 2), "
               "cand AS (SELECT DISTINCT a.doc_id AS id1, b.doc_id AS id2 FROM bands a JOIN bands b "
               "ON a.band = b.band AND a.band_key = b.band_key AND a.doc_id < b.doc_id)")
LSH_CANDIDATES_SQL = f"WITH {_CANDIDATES} SELECT id1, id2 FROM cand"
SIMILARITY_JOIN_SQL = (f"WITH {_CANDIDATES}, pairs AS (SELECT * FROM cand), " + _jaccard_sql("sh8") +
                       " SELECT id1, id2, 1 - jaccard AS jaccard_distance FROM jac WHERE 1 - jaccard < 0.2")
JACCARD_EXACT_SQL = (f"WITH {_DOCS}, {_shingles_sql('sh8', K_CORPUS)}, {_NEIGHBOURS}, " + _jaccard_sql("sh8") +
                     " SELECT id1, id2, jaccard FROM jac")
JACCARD_FROM_SIGNATURES_SQL = (f"WITH {_DOCS}, {_shingles_sql('sh8', K_CORPUS)}, {_signature_sql()}, {_NEIGHBOURS}, "
                               """pos AS (SELECT p.id1, p.id2, COUNT(*) FILTER (WHERE a.s = b.s)::DOUBLE / 20 AS est_positional
                                          FROM pairs p JOIN sig a ON a.doc_id = p.id1 JOIN sig b ON b.doc_id = p.id2 AND a.i = b.i
                                          GROUP BY p.id1, p.id2),
                                  sets AS (SELECT DISTINCT doc_id, s FROM sig),
                                  si AS (SELECT p.id1, p.id2, COUNT(*) AS c FROM pairs p JOIN sets a ON a.doc_id = p.id1
                                         JOIN sets b ON b.doc_id = p.id2 AND a.s = b.s GROUP BY p.id1, p.id2),
                                  sn AS (SELECT doc_id, COUNT(*) AS n FROM sets GROUP BY doc_id)
                               SELECT p.id1, p.id2, pos.est_positional,
                                      CASE WHEN pos.est_positional IS NOT NULL THEN
                                        COALESCE(si.c, 0)::DOUBLE / (n1.n + n2.n - COALESCE(si.c, 0)) END AS est_set
                               FROM pairs p LEFT JOIN pos ON pos.id1 = p.id1 AND pos.id2 = p.id2
                               LEFT JOIN si ON si.id1 = p.id1 AND si.id2 = p.id2
                               LEFT JOIN sn n1 ON n1.doc_id = p.id1 LEFT JOIN sn n2 ON n2.doc_id = p.id2""")


def _report_sql(k: int) -> str:
    return (f"WITH {_DOCS}, {_shingles_sql('shk', k)}, {_NEIGHBOURS}, " + _jaccard_sql("shk") + """
SELECT j.id1, j.id2, j.jaccard, ROUND(100 * j.jaccard, 2) AS percent,
       CASE WHEN j.jaccard IS NULL THEN NULL WHEN j.jaccard = 1 THEN '100% Similarity'
            WHEN j.jaccard >= 0.8 THEN 'High Similarity' WHEN j.jaccard >= 0.6 THEN 'Moderate Similarity'
            WHEN j.jaccard >= 0.4 THEN 'Low Similarity' WHEN j.jaccard >= 0.2 THEN 'Very Low Similarity'
            ELSE 'No Similarity' END AS label,
       CASE WHEN t1.text IS NULL OR t2.text IS NULL THEN 'missing input'
            WHEN j.jaccard IS NOT NULL AND 1 - j.jaccard < 0.9 THEN 'matched' ELSE 'no match' END AS status
FROM jac j LEFT JOIN d t1 ON t1.doc_id = j.id1 LEFT JOIN d t2 ON t2.doc_id = j.id2""")


SIMILARITY_REPORT_SQL = _report_sql(K_CORPUS)
DOCUMENT_PAIR_CHECK_SQL = _report_sql(3)
