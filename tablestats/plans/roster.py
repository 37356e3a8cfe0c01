"""Student roster: projections, distinct counts, ordering, birth years and namesakes.

``DOB`` is a free-form string that the source never parsed; it is compared as stored
except where an analysis parses it explicitly.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tablestats.functions.dates import birth_year
from tablestats.operators import table
from tablestats.sources.tables import read_table

SESSION_NAME = "Wren Rusk"


def roster(spark, data_dir):
    return read_table(spark, data_dir, "roster")


def select_columns(spark, data_dir):
    return table.select_columns(roster(spark, data_dir), ["reg_no", "Name"])


SELECT_COLUMNS_SQL = "SELECT reg_no, Name FROM roster"


def distinct_count(spark, data_dir):
    return table.distinct_count(roster(spark, data_dir), ["Name", "DOB"], "n")


DISTINCT_COUNT_SQL = "SELECT COUNT(*)::BIGINT AS n FROM (SELECT DISTINCT Name, DOB FROM roster)"


def top_rows(spark, data_dir):
    keys = [F.col("Name").asc_nulls_first(), F.col("DOB").asc_nulls_first(), F.col("reg_no").asc_nulls_first()]
    t = table.top_rows(roster(spark, data_dir).select("reg_no", "Name", "DOB"), keys, 5, "pos")
    return t.select(F.col("pos").cast("int").alias("pos"), "reg_no", "Name", "DOB")


TOP_ROWS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY Name ASC NULLS FIRST, DOB ASC NULLS FIRST, reg_no ASC NULLS FIRST) AS INTEGER) AS pos,
       reg_no, Name, DOB
FROM roster ORDER BY Name ASC NULLS FIRST, DOB ASC NULLS FIRST, reg_no ASC NULLS FIRST LIMIT 5
"""


def roster_birth_year_counts(spark, data_dir):
    df = table.one_per_key(roster(spark, data_dir), ["reg_no"])
    return df.groupBy(birth_year("DOB").alias("birth_year")).agg(F.count(F.lit(1)).alias("students"))


ROSTER_BIRTH_YEAR_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM roster),
p AS (SELECT CASE WHEN regexp_full_match(DOB, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(DOB, '%d-%m-%Y')
                  WHEN regexp_full_match(DOB, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(DOB, '%Y-%m-%d') END AS d
      FROM r)
SELECT CAST(year(d) AS INTEGER) AS birth_year, COUNT(*)::BIGINT AS students FROM p GROUP BY 1
"""


def roster_namesakes(spark, data_dir):
    df = table.one_per_key(roster(spark, data_dir), ["reg_no"])
    g = df.groupBy("Name", "DOB").agg(F.count(F.lit(1)).alias("students"), F.min("reg_no").alias("first_reg"))
    return g.filter(F.col("students") >= 2)


ROSTER_NAMESAKES_SQL = """
SELECT Name, DOB, COUNT(DISTINCT reg_no)::BIGINT AS students, MIN(reg_no) AS first_reg
FROM roster GROUP BY Name, DOB HAVING COUNT(DISTINCT reg_no) >= 2
"""


def roster_session(spark, data_dir, show: bool = True):
    """The roster session end to end, as one aggregate over one scan.

    Counts rows, distinct students, distinct (Name, DOB) pairs, rows with the session's name
    and rows kept by the keyed sample.  With ``show`` it also prints the Name column and the
    rows sorted by Name both ways, as the interactive session does.
    """
    df = roster(spark, data_dir)
    if show:
        df.select("Name").show(5, truncate=False)
        df.orderBy(F.col("Name").asc()).show(5, truncate=False)
        df.orderBy(F.col("Name").desc()).show(5, truncate=False)
    from tablestats.functions.hashing import keyed_fraction_test

    # Rows sharing a reg_no are identical copies, so every reg_no lies in exactly one
    # (Name, DOB) group and all counts roll up through two small grouped aggregates.
    per_student = df.groupBy("Name", "DOB", "reg_no").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("Name") == F.lit(SESSION_NAME)).alias("_named"),
        F.count_if(keyed_fraction_test("reg_no", 0.5, 5)).alias("_sampled"),
    )
    per_pair = per_student.groupBy("Name", "DOB").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_students"),
        F.sum("_named").alias("_named"), F.sum("_sampled").alias("_sampled"),
    )
    return per_pair.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_students"), F.lit(0)).cast("bigint").alias("students"),
        F.count(F.lit(1)).alias("distinct_name_dob"),
        F.coalesce(F.sum("_named"), F.lit(0)).cast("bigint").alias("named"),
        F.coalesce(F.sum("_sampled"), F.lit(0)).cast("bigint").alias("sampled"),
    )


ROSTER_SESSION_SQL = """
SELECT COUNT(*)::BIGINT AS rows, COUNT(DISTINCT reg_no)::BIGINT AS students,
       (SELECT COUNT(*) FROM (SELECT DISTINCT Name, DOB FROM roster))::BIGINT AS distinct_name_dob,
       COUNT(*) FILTER (WHERE Name = 'Wren Rusk')::BIGINT AS named,
       COUNT(*) FILTER (WHERE ('0x' || SUBSTR(MD5('5:' || CAST(reg_no AS VARCHAR)), 1, 8))::BIGINT < 0.5 * 4294967296)::BIGINT AS sampled
FROM roster
"""
