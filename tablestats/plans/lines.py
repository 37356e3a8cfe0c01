"""Word counts, stop words and delivery audits over the text-line table.

Rows sharing a ``line_id`` are replays of one line and count once.  Deduplication is done on
the narrow ``(line_id, ...)`` projection the analysis needs, never on whole rows.  Tokens are
the line, minus one trailing CR, split at every single space.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestats.functions.text import DEFAULT_STOP_WORDS, line_token_array
from tablestats.operators import table, text
from tablestats.sources.tables import read_table
from tablestats.sources.workspace import new_work_dir

_STOP_SQL = "('the', 'that', 'The', 'a', 'is', 'these')"
# DuckDB: distinct lines, the line without one trailing CR, and its space-separated tokens.
_TOKENS_SQL = """
l AS (SELECT DISTINCT line_id, file_name, regexp_replace(line, '\\r$', '') AS line FROM text_lines),
t AS (SELECT line_id, file_name, UNNEST(string_split(line, ' ')) AS word,
             generate_subscripts(string_split(line, ' '), 1) - 1 AS pos FROM l)
"""


def lines(spark, data_dir, columns=("line_id", "line")):
    """Distinct lines by ``line_id``, restricted to ``columns``."""
    return table.one_per_key(read_table(spark, data_dir, "text_lines").select(*columns), ["line_id"])


def _tokens(spark, data_dir, keep=("line_id",)):
    cols = ("line_id", "line", *[c for c in keep if c != "line_id"])
    return text.tokenize(lines(spark, data_dir, cols), "line", keep=list(keep), lines=True)


def line_word_count_job(spark, data_dir, out_dir: str | None = None):
    """Count every space-separated token of the distinct lines and write the counts.

    The table is read with a declared two-column schema, so only ``line_id`` and ``line``
    leave the scan.
    """
    out_dir = out_dir or new_work_dir(spark, "line_word_count")
    schema = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())])
    src = spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/text_lines.parquet")
    distinct_lines = table.one_per_key(src, ["line_id"])
    counts = text.word_count(text.tokenize(distinct_lines, "line", lines=True))
    counts.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


LINE_WORD_COUNT_JOB_SQL = "WITH " + _TOKENS_SQL + "SELECT word, COUNT(*)::BIGINT AS n FROM t GROUP BY word"


def stop_word_filter_job(spark, data_dir, out_dir: str | None = None):
    """Tokenize the distinct lines, drop stop words and write the kept tokens."""
    out_dir = out_dir or new_work_dir(spark, "stop_word_filter")
    kept = text.remove_stop_words(_tokens(spark, data_dir), DEFAULT_STOP_WORDS)
    kept.select("line_id", "pos", "word").write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


STOP_WORD_FILTER_JOB_SQL = "WITH " + _TOKENS_SQL + f"SELECT line_id, pos::INTEGER AS pos, word FROM t WHERE word NOT IN {_STOP_SQL}"


def word_count_by_file(spark, data_dir):
    return text.word_count(_tokens(spark, data_dir, keep=("line_id", "file_name")), by=["file_name"])


WORD_COUNT_BY_FILE_SQL = "WITH " + _TOKENS_SQL + "SELECT file_name, word, COUNT(*)::BIGINT AS n FROM t GROUP BY file_name, word"


def top_words(spark, data_dir):
    toks = _tokens(spark, data_dir).filter(F.col("word") != "")
    return text.top_words(text.word_count(toks), 20)


TOP_WORDS_SQL = "WITH " + _TOKENS_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank, word, n
FROM (SELECT word, COUNT(*)::BIGINT AS n FROM t WHERE word <> '' GROUP BY word) ORDER BY n DESC, word LIMIT 20
"""


def stop_word_share_by_file(spark, data_dir):
    toks = _tokens(spark, data_dir, keep=("line_id", "file_name"))
    return text.stop_word_share(toks, ["file_name"], DEFAULT_STOP_WORDS)


STOP_WORD_SHARE_BY_FILE_SQL = "WITH " + _TOKENS_SQL + f"""
SELECT file_name, COUNT(*)::BIGINT AS tokens, COUNT(*) FILTER (WHERE word IN {_STOP_SQL})::BIGINT AS stop_tokens,
       (COUNT(*) FILTER (WHERE word IN {_STOP_SQL}))::DOUBLE / COUNT(*) AS share
FROM t GROUP BY file_name
"""


def approx_distinct_words(spark, data_dir):
    return text.approx_distinct_words(_tokens(spark, data_dir), rsd=0.01)


def line_ingest_audit(spark, data_dir):
    """Per file: delivered rows, distinct lines, replays, empty and CRLF lines, numbering gaps
    and the written-at range.

    Step one collapses replays per ``(file_name, line_id)`` (a replay is an identical row);
    step two aggregates the distinct lines per file.  Both steps pre-aggregate map-side, so
    a file holding a large share of all rows costs one partial row per task.
    """
    src = read_table(spark, data_dir, "text_lines").select("file_name", "line_id", "line_no", "line", "written_at")
    per_line = src.groupBy("file_name", "line_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("line_no").alias("line_no"),
        F.first("line").alias("line"),
        F.min("written_at").alias("_first"),
        F.max("written_at").alias("_last"),
    )
    body = F.regexp_replace("line", "\\r\\z", "")
    per_file = per_line.groupBy("file_name").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(body.rlike("^ *\\z")).alias("empty"),
        F.count_if(F.col("line").endswith("\r")).alias("crlf"),
        F.max("line_no").alias("max_line_no"),
        F.count_distinct("line_no").alias("_distinct_no"),
        F.min("_first").alias("first_written"),
        F.max("_last").alias("last_written"),
    )
    return per_file.select(
        "file_name", "rows", "lines", (F.col("rows") - F.col("lines")).alias("replays"), "empty", "crlf",
        "max_line_no", (F.col("max_line_no") - F.col("_distinct_no")).alias("gaps"), "first_written", "last_written",
    )


LINE_INGEST_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT line_id, file_name, line_no, line FROM text_lines)
SELECT a.file_name, a.rows, b.lines, a.rows - b.lines AS replays, b.empty, b.crlf, b.max_line_no,
       b.max_line_no - b.distinct_no AS gaps, a.first_written, a.last_written
FROM (SELECT file_name, COUNT(*)::BIGINT AS rows, MIN(written_at) AS first_written, MAX(written_at) AS last_written
      FROM text_lines GROUP BY file_name) a
JOIN (SELECT file_name, COUNT(*)::BIGINT AS lines,
             COUNT(*) FILTER (WHERE regexp_full_match(regexp_replace(line, '\\r$', ''), ' *'))::BIGINT AS empty,
             COUNT(*) FILTER (WHERE suffix(line, chr(13)))::BIGINT AS crlf,
             MAX(line_no) AS max_line_no, COUNT(DISTINCT line_no)::BIGINT AS distinct_no
      FROM d GROUP BY file_name) b ON a.file_name = b.file_name
"""


def word_count_by_day(spark, data_dir):
    """Token counts per UTC calendar day of ``written_at`` over the distinct lines: the batch
    answer that the daily streaming counts converge to when no line is later than the limit."""
    src = lines(spark, data_dir, ("line_id", "line", "written_at"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("written_at") / F.lit(86400000000)).cast("int"))
    toks = src.select(day.alias("day"), F.explode(line_token_array("line")).alias("word"))
    return toks.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNT_BY_DAY_SQL = """
WITH l AS (SELECT DISTINCT line_id, regexp_replace(line, '\\r$', '') AS line, CAST(written_at AT TIME ZONE 'UTC' AS DATE) AS day
           FROM text_lines)
SELECT day, word, COUNT(*)::BIGINT AS n FROM (SELECT day, UNNEST(string_split(line, ' ')) AS word FROM l) GROUP BY day, word
"""


def common_phrases(spark, data_dir):
    """The 100 word pairs that are most clearly set phrases of the corpus."""
    return text.collocations(lines(spark, data_dir), "line")


COMMON_PHRASES_SQL = r"""
WITH l AS (SELECT DISTINCT line_id, list_filter(string_split(regexp_replace(line, '\r$', ''), ' '), lambda w: w <> '') AS w FROM text_lines),
p AS (SELECT a AS first_word, b AS second_word, COUNT(*) AS n
      FROM (SELECT UNNEST(w[:-2]) AS a, UNNEST(w[2:]) AS b FROM l WHERE len(w) > 1) GROUP BY a, b),
m AS (SELECT *, SUM(n) OVER (PARTITION BY first_word)::DOUBLE AS r, SUM(n) OVER (PARTITION BY second_word)::DOUBLE AS c, SUM(n) OVER ()::DOUBLE AS t FROM p),
s AS (SELECT first_word, second_word, n, ROUND(2 * (n * LN(n * t / (r * c))
        + CASE WHEN r > n THEN (r - n) * LN((r - n) * t / (r * (t - c))) ELSE 0 END
        + CASE WHEN c > n THEN (c - n) * LN((c - n) * t / ((t - r) * c)) ELSE 0 END
        + CASE WHEN t - r - c + n > 0 THEN (t - r - c + n) * LN((t - r - c + n) * t / ((t - r) * (t - c))) ELSE 0 END), 3) AS score
      FROM m WHERE n >= 2 AND n * t > r * c)
SELECT ROW_NUMBER() OVER (ORDER BY score DESC, first_word, second_word)::INTEGER AS rank, first_word, second_word, n, score
FROM s ORDER BY rank LIMIT 100
"""
