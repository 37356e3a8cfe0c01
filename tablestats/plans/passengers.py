"""Survival analyses over the passenger manifest.

A hit is ``survived = 1``; a NULL outcome is a miss that stays in every denominator.
Analyses that take "each passenger once" collapse repeated rows by ``PassengerId`` (repeated
rows are identical copies); the others count every delivered row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.operators import groups, outcomes, table
from tablestats.operators.classify import holdout_flag, score_binary, train_binary
from tablestats.sources.tables import read_table
from tablestats.sources.workspace import new_work_dir

PASSENGER_COLUMNS = ["PassengerId", "survived", "Pclass", "Name", "sex", "age", "SibSp", "Parch",
                     "Ticket", "Fare", "Cabin", "Embarked"]


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def unique_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return table.one_per_key(passengers(spark, data_dir), ["PassengerId"])


def _age_bin(df: DataFrame) -> DataFrame:
    return table.bucket_column(df, "age", 10, "age_bin")


# ---------------------------------------------------------------- summaries and rates

def six_point_summary(spark, data_dir):
    s = groups.six_point_summary(passengers(spark, data_dir), "survived", "age", exact=True)
    return s.select("survived", F.col("min").alias("min_age"), "q25", "q50", "q75",
                    F.col("max").alias("max_age"), "n")


SIX_POINT_SUMMARY_SQL = """
WITH v AS (SELECT survived, age FROM passengers),
g AS (SELECT DISTINCT survived FROM passengers),
r AS (SELECT survived, age, COUNT(*) OVER (PARTITION BY survived) AS n,
             ROW_NUMBER() OVER (PARTITION BY survived ORDER BY age) AS rk
      FROM v WHERE age IS NOT NULL),
q AS (SELECT survived, MIN(age) AS min_age, MAX(age) AS max_age, MAX(n) AS n,
             MIN(CASE WHEN rk >= 0.25 * n THEN age END) AS q25,
             MIN(CASE WHEN rk >= 0.5 * n THEN age END) AS q50,
             MIN(CASE WHEN rk >= 0.75 * n THEN age END) AS q75
      FROM r GROUP BY survived)
SELECT g.survived, q.min_age, q.q25, q.q50, q.q75, q.max_age, COALESCE(q.n, 0)::BIGINT AS n
FROM g LEFT JOIN q ON g.survived IS NOT DISTINCT FROM q.survived
"""


def approx_age_quartiles(spark, data_dir):
    s = groups.six_point_summary(unique_passengers(spark, data_dir), "survived", "age", exact=False)
    return s.select("survived", "q25", "q50", "q75", "n")


def cohort_rates(spark, data_dir):
    sib = F.col("SibSp")
    return outcomes.cohort_rates(passengers(spark, data_dir), "survived",
                                 {"with_siblings": sib > 0, "without_siblings": sib == 0})


COHORT_RATES_SQL = """
SELECT 'with_siblings' AS cohort, COUNT(*) FILTER (WHERE SibSp > 0)::BIGINT AS rows,
       COUNT(*) FILTER (WHERE SibSp > 0 AND survived = 1)::BIGINT AS hits,
       (COUNT(*) FILTER (WHERE SibSp > 0 AND survived = 1))::DOUBLE / NULLIF(COUNT(*) FILTER (WHERE SibSp > 0), 0) AS rate
FROM passengers
UNION ALL
SELECT 'without_siblings', COUNT(*) FILTER (WHERE SibSp = 0)::BIGINT,
       COUNT(*) FILTER (WHERE SibSp = 0 AND survived = 1)::BIGINT,
       (COUNT(*) FILTER (WHERE SibSp = 0 AND survived = 1))::DOUBLE / NULLIF(COUNT(*) FILTER (WHERE SibSp = 0), 0)
FROM passengers
"""


def outcome_share(spark, data_dir):
    s = outcomes.outcome_share(passengers(spark, data_dir), "survived", "sex")
    return s.select("sex", F.col("positives").alias("survivors"), "share")


OUTCOME_SHARE_SQL = """
WITH g AS (SELECT sex, SUM(CASE WHEN survived = 1 THEN 1 ELSE 0 END)::BIGINT AS survivors
           FROM passengers GROUP BY sex)
SELECT sex, survivors, survivors::DOUBLE / NULLIF(SUM(survivors) OVER (), 0) AS share FROM g
"""


def rate_by_bucket(spark, data_dir):
    return outcomes.rate_by_bucket(passengers(spark, data_dir), "survived", "age", 10, "age_bin")


RATE_BY_BUCKET_SQL = """
SELECT CAST(FLOOR(age / 10) * 10 AS BIGINT) AS age_bin, COUNT(*)::BIGINT AS rows,
       AVG(CASE WHEN survived = 1 THEN 1.0 ELSE 0.0 END) AS rate
FROM passengers GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def rate_by_group(spark, data_dir):
    r = outcomes.rate_by_group(passengers(spark, data_dir), "survived", ["Embarked"])
    return r.select("Embarked", "rows", "rate")


RATE_BY_GROUP_SQL = """
SELECT Embarked, COUNT(*)::BIGINT AS rows, AVG(CASE WHEN survived = 1 THEN 1.0 ELSE 0.0 END) AS rate
FROM passengers GROUP BY Embarked
"""


def contingency_table(spark, data_dir):
    return outcomes.contingency_table(passengers(spark, data_dir), "survived", "Pclass", 1, 3)


CONTINGENCY_TABLE_SQL = """
SELECT COUNT(*) FILTER (WHERE Pclass = 1 AND survived = 1)::BIGINT AS a,
       COUNT(*) FILTER (WHERE Pclass = 1 AND survived IS DISTINCT FROM 1)::BIGINT AS b,
       COUNT(*) FILTER (WHERE Pclass = 3 AND survived = 1)::BIGINT AS c,
       COUNT(*) FILTER (WHERE Pclass = 3 AND survived IS DISTINCT FROM 1)::BIGINT AS d
FROM passengers
"""

# Yates-corrected chi-square and its upper tail (Abramowitz-Stegun 7.1.26 erfc), in SQL.
_CHI2_SQL = """
chi AS (SELECT *, CASE WHEN (a+b)*(c+d)*(a+c)*(b+d) <> 0 THEN
          (a+b+c+d)::DOUBLE * POWER(GREATEST(ABS(a::DOUBLE*d - b::DOUBLE*c) - (a+b+c+d)/2.0, 0), 2)
          / ((a+b)::DOUBLE*(c+d)*(a+c)*(b+d)) END AS chi2 FROM t),
tail AS (SELECT *, 1.0 / (1.0 + 0.3275911 * SQRT(chi2 / 2.0)) AS tt FROM chi)
"""
_P_VALUE_SQL = ("tt * (0.254829592 + tt * (-0.284496736 + tt * (1.421413741 + tt * (-1.453152027 + "
                "tt * 1.061405429)))) * EXP(-(chi2 / 2.0))")


def chi_square_test(spark, data_dir):
    r = outcomes.chi_square_test(passengers(spark, data_dir), "survived", "Pclass", 1, 3)
    return r.select("a", "b", "c", "d", "rate_first", "rate_second", "chi2", "p_value", "reject")


CHI_SQUARE_TEST_SQL = f"""
WITH t AS ({CONTINGENCY_TABLE_SQL}), {_CHI2_SQL}
SELECT a, b, c, d, a::DOUBLE / NULLIF(a+b, 0) AS rate_first, c::DOUBLE / NULLIF(c+d, 0) AS rate_second,
       chi2, {_P_VALUE_SQL} AS p_value, chi2 > 3.841458820694124 AS reject
FROM tail
"""


def chi_square_by_port(spark, data_dir):
    r = outcomes.chi_square_test(unique_passengers(spark, data_dir), "survived", "Pclass", 1, 3, by=["Embarked"])
    return r.select("Embarked", "a", "b", "c", "d", "chi2", "p_value", "reject")


CHI_SQUARE_BY_PORT_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM passengers),
t AS (SELECT Embarked,
       COUNT(*) FILTER (WHERE Pclass = 1 AND survived = 1)::BIGINT AS a,
       COUNT(*) FILTER (WHERE Pclass = 1 AND survived IS DISTINCT FROM 1)::BIGINT AS b,
       COUNT(*) FILTER (WHERE Pclass = 3 AND survived = 1)::BIGINT AS c,
       COUNT(*) FILTER (WHERE Pclass = 3 AND survived IS DISTINCT FROM 1)::BIGINT AS d
      FROM p GROUP BY Embarked), {_CHI2_SQL}
SELECT Embarked, a, b, c, d, chi2, {_P_VALUE_SQL} AS p_value, chi2 > 3.841458820694124 AS reject FROM tail
"""


def survival_factor_screen(spark, data_dir):
    """Which attributes go with survival, by a chi-square test each at the 1% level."""
    known = table.one_per_key(passengers(spark, data_dir).select("PassengerId", "survived", "Pclass", "sex", "Embarked", "SibSp", "age"), ["PassengerId"])
    factors = {"Pclass": F.col("Pclass"), "sex": F.lower(F.trim("sex")), "Embarked": F.lower(F.trim("Embarked")), "siblings": F.col("SibSp") > 0, "age_bin": F.floor(F.col("age") / 10)}
    return outcomes.factor_screen(known, "survived", factors, alpha=0.01)


def bucket_column(spark, data_dir):
    return _age_bin(passengers(spark, data_dir)).select("PassengerId", "age", "age_bin")


BUCKET_COLUMN_SQL = "SELECT PassengerId, age, CAST(FLOOR(age / 10) * 10 AS BIGINT) AS age_bin FROM passengers"


def filter_rows(spark, data_dir):
    df = passengers(spark, data_dir)
    return table.filter_rows(df, (F.col("SibSp") > 0) & (F.col("survived") == 1)).select(*PASSENGER_COLUMNS)


FILTER_ROWS_SQL = "SELECT * FROM passengers WHERE SibSp > 0 AND survived = 1"


def sample_rows(spark, data_dir):
    df = passengers(spark, data_dir)
    return table.sample_rows(df, 0.5, 5, key="PassengerId").select("PassengerId", "survived", "Pclass", "Name")


SAMPLE_ROWS_SQL = """
SELECT PassengerId, survived, Pclass, Name FROM passengers
WHERE ('0x' || SUBSTR(MD5('5:' || CAST(PassengerId AS VARCHAR)), 1, 8))::BIGINT < 0.5 * 4294967296
"""


def count_rows(spark, data_dir):
    return table.count_rows(passengers(spark, data_dir), F.col("SibSp") > 0)


COUNT_ROWS_SQL = "SELECT COUNT(*)::BIGINT AS rows, COUNT(*) FILTER (WHERE SibSp > 0)::BIGINT AS matching FROM passengers"


def column_mean(spark, data_dir):
    return groups.column_mean(passengers(spark, data_dir), "Fare", "mean_fare")


COLUMN_MEAN_SQL = "SELECT AVG(Fare) AS mean_fare FROM passengers"


def best_bucket(spark, data_dir):
    return outcomes.best_bucket(passengers(spark, data_dir), "survived", "age", 10, "age_bin")


BEST_BUCKET_SQL = f"""
SELECT * FROM ({RATE_BY_BUCKET_SQL}) ORDER BY rate DESC NULLS LAST, age_bin ASC NULLS FIRST LIMIT 1
"""


def extreme_groups(spark, data_dir):
    return outcomes.extreme_groups(passengers(spark, data_dir), "survived", ["age", "sex", "Pclass", "Embarked"])


EXTREME_GROUPS_SQL = """
WITH r AS (SELECT age, sex, Pclass, Embarked, COUNT(*)::BIGINT AS rows,
                  AVG(CASE WHEN survived = 1 THEN 1.0 ELSE 0.0 END) AS rate
           FROM passengers GROUP BY ALL),
hi AS (SELECT 'highest' AS which, * FROM r ORDER BY rate DESC, age ASC NULLS FIRST, sex ASC NULLS FIRST,
              Pclass ASC NULLS FIRST, Embarked ASC NULLS FIRST LIMIT 1),
lo AS (SELECT 'lowest' AS which, * FROM r ORDER BY rate ASC, age ASC NULLS FIRST, sex ASC NULLS FIRST,
              Pclass ASC NULLS FIRST, Embarked ASC NULLS FIRST LIMIT 1)
SELECT * FROM hi UNION ALL SELECT * FROM lo
"""


def sex_gap_by_age_bin(spark, data_dir):
    df = unique_passengers(spark, data_dir)
    s = F.lower(F.trim(F.col("sex")))
    df = _age_bin(df.filter(s.isin("female", "male") & F.col("age").isNotNull()).withColumn("_sex", s))
    h = outcomes.hit("survived")
    female, male = F.col("_sex") == "female", F.col("_sex") == "male"
    g = df.groupBy("age_bin").agg(
        F.count_if(female).alias("female_rows"), F.sum(F.when(female, h).otherwise(0)).alias("_fh"),
        F.count_if(male).alias("male_rows"), F.sum(F.when(male, h).otherwise(0)).alias("_mh"),
    )
    fr = F.try_divide(F.col("_fh").cast("double"), F.col("female_rows").cast("double"))
    mr = F.try_divide(F.col("_mh").cast("double"), F.col("male_rows").cast("double"))
    out = g.select("age_bin", "female_rows", fr.alias("female_rate"), "male_rows", mr.alias("male_rate"))
    gap = F.col("female_rate") - F.col("male_rate")
    return out.withColumn("gap", gap).withColumn("females_ahead", F.col("gap") > 0)


SEX_GAP_BY_AGE_BIN_SQL = """
WITH p AS (SELECT DISTINCT * FROM passengers),
q AS (SELECT CAST(FLOOR(age / 10) * 10 AS BIGINT) AS age_bin, LOWER(TRIM(sex)) AS s, survived FROM p
      WHERE age IS NOT NULL AND LOWER(TRIM(sex)) IN ('female', 'male')),
g AS (SELECT age_bin,
        COUNT(*) FILTER (WHERE s = 'female')::BIGINT AS female_rows,
        (COUNT(*) FILTER (WHERE s = 'female' AND survived = 1))::DOUBLE / NULLIF(COUNT(*) FILTER (WHERE s = 'female'), 0) AS female_rate,
        COUNT(*) FILTER (WHERE s = 'male')::BIGINT AS male_rows,
        (COUNT(*) FILTER (WHERE s = 'male' AND survived = 1))::DOUBLE / NULLIF(COUNT(*) FILTER (WHERE s = 'male'), 0) AS male_rate
      FROM q GROUP BY age_bin)
SELECT *, female_rate - male_rate AS gap, female_rate - male_rate > 0 AS females_ahead FROM g
"""


def rate_by_class_and_sex(spark, data_dir):
    r = outcomes.rate_by_group(unique_passengers(spark, data_dir), "survived", ["Pclass", "sex"])
    return r.select("Pclass", "sex", "rows", "hits", "rate")


RATE_BY_CLASS_AND_SEX_SQL = """
SELECT Pclass, sex, COUNT(*)::BIGINT AS rows, SUM(CASE WHEN survived = 1 THEN 1 ELSE 0 END)::BIGINT AS hits,
       AVG(CASE WHEN survived = 1 THEN 1.0 ELSE 0.0 END) AS rate
FROM (SELECT DISTINCT * FROM passengers) GROUP BY Pclass, sex
"""


def port_survival_named(spark, data_dir):
    """Rate per port of the port list; passengers matching no port gather in one NULL row.

    Per-code rates are aggregated first (one row per distinct code), so the join with the
    port list touches only those rows, whatever the passenger count.
    """
    by_code = outcomes.rate_by_group(unique_passengers(spark, data_dir), "survived", ["Embarked"])
    ports = read_table(spark, data_dir, "ports").select("code", "port_name")
    j = ports.join(by_code, ports["code"] == by_code["Embarked"], "full_outer")
    matched = F.col("code").isNotNull()
    keyed = j.select(
        F.when(matched, F.col("code")).alias("code"),
        F.when(matched, F.col("port_name")).alias("port_name"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("hits", F.lit(0)).alias("hits"),
    )
    g = keyed.groupBy("code", "port_name").agg(F.sum("rows").cast("bigint").alias("rows"),
                                                F.sum("hits").cast("bigint").alias("hits"))
    return g.select("code", "port_name", "rows",
                    F.try_divide(F.col("hits").cast("double"), F.col("rows").cast("double")).alias("rate"))


PORT_SURVIVAL_NAMED_SQL = """
WITH p AS (SELECT DISTINCT * FROM passengers),
m AS (SELECT ports.code, ports.port_name, p.survived FROM p LEFT JOIN ports ON p.Embarked = ports.code),
g AS (SELECT code, port_name, COUNT(*)::BIGINT AS rows, AVG(CASE WHEN survived = 1 THEN 1.0 ELSE 0.0 END) AS rate
      FROM m GROUP BY code, port_name)
SELECT * FROM g
UNION ALL
SELECT code, port_name, 0::BIGINT, NULL::DOUBLE FROM ports WHERE code NOT IN (SELECT code FROM g WHERE code IS NOT NULL)
"""


# ---------------------------------------------------------------- jobs

def passenger_survival_report(spark, data_dir, out_dir: str | None = None):
    """One run answering the manifest's survival questions.

    Writes the age summary, survivor shares, rates per age bin with the best bin, rates per
    port and the extreme groups as tables under ``out_dir``; returns the headline row.
    """
    out_dir = out_dir or new_work_dir(spark, "passenger_survival_report")
    df = unique_passengers(spark, data_dir)
    sib = F.col("SibSp")
    h = outcomes.hit("survived")
    head = df.agg(
        F.count(F.lit(1)).alias("passengers"),
        F.avg("Fare").alias("mean_fare"),
        F.count_if(sib > 0).alias("_ns"), F.sum(F.when(sib > 0, h).otherwise(0)).alias("_hs"),
        F.count_if(sib == 0).alias("_nn"), F.sum(F.when(sib == 0, h).otherwise(0)).alias("_hn"),
        *outcomes.contingency_counts("survived", "Pclass", 1, 3),
    )
    head = outcomes.with_chi_square(head).select(
        "passengers", "mean_fare",
        F.try_divide(F.col("_hs").cast("double"), F.col("_ns").cast("double")).alias("rate_siblings"),
        F.try_divide(F.col("_hn").cast("double"), F.col("_nn").cast("double")).alias("rate_no_siblings"),
        "a", "b", "c", "d", "chi2", "p_value", "reject",
    )
    s = groups.six_point_summary(df, "survived", "age", exact=True)
    s.write.mode("overwrite").parquet(f"{out_dir}/age_summary")
    outcomes.outcome_share(df, "survived", "sex").write.mode("overwrite").parquet(f"{out_dir}/survivor_share_by_sex")
    rates = outcomes.rate_by_bucket(df, "survived", "age", 10, "age_bin")
    rates.write.mode("overwrite").parquet(f"{out_dir}/rate_by_age_bin")
    best = spark.read.parquet(f"{out_dir}/rate_by_age_bin").orderBy(
        F.col("rate").desc_nulls_last(), F.col("age_bin").asc_nulls_first()).limit(1)
    best.write.mode("overwrite").parquet(f"{out_dir}/best_age_bin")
    outcomes.rate_by_group(df, "survived", ["Embarked"]).write.mode("overwrite").parquet(f"{out_dir}/rate_by_port")
    outcomes.extreme_groups(df, "survived", ["age", "sex", "Pclass", "Embarked"]).write.mode("overwrite").parquet(
        f"{out_dir}/extreme_groups")
    head.write.mode("overwrite").parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


PASSENGER_SURVIVAL_REPORT_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM passengers),
t AS (SELECT COUNT(*)::BIGINT AS passengers, AVG(Fare) AS mean_fare,
        (COUNT(*) FILTER (WHERE SibSp > 0 AND survived = 1))::DOUBLE / NULLIF(COUNT(*) FILTER (WHERE SibSp > 0), 0) AS rate_siblings,
        (COUNT(*) FILTER (WHERE SibSp = 0 AND survived = 1))::DOUBLE / NULLIF(COUNT(*) FILTER (WHERE SibSp = 0), 0) AS rate_no_siblings,
        COUNT(*) FILTER (WHERE Pclass = 1 AND survived = 1)::BIGINT AS a,
        COUNT(*) FILTER (WHERE Pclass = 1 AND survived IS DISTINCT FROM 1)::BIGINT AS b,
        COUNT(*) FILTER (WHERE Pclass = 3 AND survived = 1)::BIGINT AS c,
        COUNT(*) FILTER (WHERE Pclass = 3 AND survived IS DISTINCT FROM 1)::BIGINT AS d
      FROM p), {_CHI2_SQL}
SELECT passengers, mean_fare, rate_siblings, rate_no_siblings, a, b, c, d, chi2,
       {_P_VALUE_SQL} AS p_value, chi2 > 3.841458820694124 AS reject FROM tail
"""

SURVIVAL_NUMERIC = ["Pclass", "age", "SibSp", "Parch", "Fare"]
SURVIVAL_CATEGORICAL = ["sex", "Embarked"]


def survival_classifier(spark, data_dir, model_path: str | None = None):
    """Gradient-boosted trees on class, sex, age, family aboard, fare and port.

    Passengers whose key hashes into the 20% hold-out are never trained on; the fitted
    pipeline is saved to ``model_path`` and every passenger is scored.
    """
    df = unique_passengers(spark, data_dir)
    model_path = model_path or new_work_dir(spark, "survival_model")
    train = df.filter(~holdout_flag("PassengerId") & F.col("survived").isNotNull())
    model = train_binary(train, "survived", SURVIVAL_NUMERIC, SURVIVAL_CATEGORICAL, model_path)
    return score_binary(model, df, "PassengerId", SURVIVAL_NUMERIC, SURVIVAL_CATEGORICAL)


def complete_manifest(spark, data_dir, out_dir: str | None = None):
    """Write the manifest with mended spellings and with ages and fares filled from passengers of equal title and class."""
    out_dir = out_dir or new_work_dir(spark, "complete_manifest")
    title = F.trim(F.regexp_extract("Name", r"(?s)\A[^,]*,([^.]*)\.", 1))
    mended = unique_passengers(spark, data_dir).select(*PASSENGER_COLUMNS).withColumns({
        "title": F.when(title != "", title), "sex": F.lower(F.trim("sex")), "Embarked": F.upper(F.trim("Embarked"))})
    groups.fill_with_medians(mended, ["age", "Fare"], ["title", "Pclass"]).withColumnRenamed("Fare_filled", "fare_filled").write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).select("PassengerId", "title", "sex", "Embarked", "age", "age_filled", "Fare", "fare_filled")


COMPLETE_MANIFEST_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM passengers),
p AS (SELECT *, NULLIF(TRIM(regexp_extract(Name, '^[^,]*,([^.]*)\.', 1)), '') AS title FROM d),
t AS (SELECT title, Pclass, list_sort(list(age) FILTER (age IS NOT NULL))[(COUNT(age) + 1) // 2] AS a, list_sort(list(Fare) FILTER (Fare IS NOT NULL))[(COUNT(Fare) + 1) // 2] AS f FROM p GROUP BY ALL),
c AS (SELECT Pclass, list_sort(list(age) FILTER (age IS NOT NULL))[(COUNT(age) + 1) // 2] AS a, list_sort(list(Fare) FILTER (Fare IS NOT NULL))[(COUNT(Fare) + 1) // 2] AS f FROM p GROUP BY ALL),
w AS (SELECT list_sort(list(age) FILTER (age IS NOT NULL))[(COUNT(age) + 1) // 2] AS a, list_sort(list(Fare) FILTER (Fare IS NOT NULL))[(COUNT(Fare) + 1) // 2] AS f FROM p)
SELECT PassengerId, p.title, LOWER(TRIM(sex)) AS sex, UPPER(TRIM(Embarked)) AS Embarked,
       COALESCE(age, t.a, c.a, w.a) AS age, age IS NULL AND COALESCE(t.a, c.a, w.a) IS NOT NULL AS age_filled,
       COALESCE(Fare, t.f, c.f, w.f) AS Fare, Fare IS NULL AND COALESCE(t.f, c.f, w.f) IS NOT NULL AS fare_filled
FROM p LEFT JOIN t ON p.title IS NOT DISTINCT FROM t.title AND p.Pclass = t.Pclass LEFT JOIN c ON p.Pclass = c.Pclass CROSS JOIN w
"""
