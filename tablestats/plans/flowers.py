"""Measurement statistics per flower variety.

Variety values are compared exactly as stored (case and trailing spaces make new groups) and
NULL variety is a group of its own unless an analysis says otherwise.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tablestats.operators import groups, table
from tablestats.operators.classify import holdout_flag, score_multiclass, train_multiclass
from tablestats.sources.tables import read_table
from tablestats.sources.workspace import new_work_dir

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
FLOWER_COLUMNS = ["specimen_id", *MEASURES, "variety"]


def flowers(spark, data_dir):
    return read_table(spark, data_dir, "flowers")


def group_count(spark, data_dir):
    return groups.group_count(flowers(spark, data_dir), ["variety"], "n")


GROUP_COUNT_SQL = "SELECT variety, COUNT(*)::BIGINT AS n FROM flowers GROUP BY variety"


def group_means(spark, data_dir):
    return groups.group_means(flowers(spark, data_dir), "variety", MEASURES)


GROUP_MEANS_SQL = """
SELECT variety, AVG(sepal_length) AS mean_sepal_length, AVG(sepal_width) AS mean_sepal_width,
       AVG(petal_length) AS mean_petal_length, AVG(petal_width) AS mean_petal_width
FROM flowers GROUP BY variety
"""

_LONG_SQL = """
long AS (
  SELECT specimen_id, variety, 'sepal_length' AS measure, sepal_length AS value FROM {src}
  UNION ALL SELECT specimen_id, variety, 'sepal_width', sepal_width FROM {src}
  UNION ALL SELECT specimen_id, variety, 'petal_length', petal_length FROM {src}
  UNION ALL SELECT specimen_id, variety, 'petal_width', petal_width FROM {src})
"""


def group_bounds(spark, data_dir):
    return groups.group_bounds(flowers(spark, data_dir), "variety", MEASURES).select(
        "variety", "measure", "n", "mean", "sd", "lower", "upper")


GROUP_BOUNDS_SQL = "WITH " + _LONG_SQL.format(src="flowers") + """,
s AS (SELECT variety, measure, COUNT(value)::BIGINT AS n, AVG(value) AS mean, STDDEV_SAMP(value) AS sd
      FROM long GROUP BY variety, measure)
SELECT variety, measure, n, mean, sd, mean - sd AS lower, mean + sd AS upper FROM s
"""


def group_outliers(spark, data_dir):
    return groups.group_outliers(flowers(spark, data_dir).select(*FLOWER_COLUMNS), "variety", MEASURES)


GROUP_OUTLIERS_SQL = "WITH " + _LONG_SQL.format(src="flowers") + """,
s AS (SELECT variety, measure, AVG(value) AS mean, STDDEV_SAMP(value) AS sd FROM long GROUP BY variety, measure),
o AS (SELECT f.*, s.measure, CASE s.measure WHEN 'sepal_length' THEN f.sepal_length WHEN 'sepal_width' THEN f.sepal_width
                                 WHEN 'petal_length' THEN f.petal_length ELSE f.petal_width END AS value,
             s.mean, s.sd
      FROM flowers f JOIN s ON f.variety IS NOT DISTINCT FROM s.variety)
SELECT specimen_id, sepal_length, sepal_width, petal_length, petal_width, variety, measure FROM o
WHERE value < mean - sd - 1e-9 * GREATEST(ABS(sd), ABS(mean - sd), ABS(mean + sd), 1.0)
   OR value > mean + sd + 1e-9 * GREATEST(ABS(sd), ABS(mean - sd), ABS(mean + sd), 1.0)
"""


def pairwise_mean_diff(spark, data_dir):
    return groups.pairwise_mean_diff(flowers(spark, data_dir), "variety", MEASURES)


PAIRWISE_MEAN_DIFF_SQL = "WITH " + _LONG_SQL.format(src="flowers") + """,
m AS (SELECT variety, measure, AVG(value) AS mean FROM long WHERE variety IS NOT NULL GROUP BY variety, measure)
SELECT a.measure, a.variety AS variety_a, b.variety AS variety_b, a.mean - b.mean AS diff
FROM m a JOIN m b ON a.measure = b.measure AND a.variety < b.variety
"""


def flower_variety_report(spark, data_dir, out_dir: str | None = None):
    """Profile each variety and measure over distinct specimens, writing the side tables.

    Writes specimen counts, per-variety means, signed mean differences of every variety pair
    and each outlier specimen with its measure under ``out_dir``; returns the profile.
    """
    out_dir = out_dir or new_work_dir(spark, "flower_variety_report")
    df = table.one_per_key(flowers(spark, data_dir), ["specimen_id"]).select(*FLOWER_COLUMNS)
    counts = groups.group_count(df, ["variety"], "specimens")
    counts.write.mode("overwrite").parquet(f"{out_dir}/specimens")
    groups.group_means(df, "variety", MEASURES).write.mode("overwrite").parquet(f"{out_dir}/means")
    groups.pairwise_mean_diff(df, "variety", MEASURES).write.mode("overwrite").parquet(f"{out_dir}/mean_differences")
    outl = groups.group_outliers(df, "variety", MEASURES)
    outl.write.mode("overwrite").parquet(f"{out_dir}/outliers")
    bounds = groups.group_bounds(df, "variety", MEASURES)
    n_out = spark.read.parquet(f"{out_dir}/outliers").groupBy("variety", "measure").agg(
        F.count(F.lit(1)).alias("outliers"))
    specimens = spark.read.parquet(f"{out_dir}/specimens")
    prof = bounds.alias("b").join(specimens.alias("s"), F.col("b.variety").eqNullSafe(F.col("s.variety"))).join(
        n_out.alias("o"), F.col("b.variety").eqNullSafe(F.col("o.variety")) & (F.col("b.measure") == F.col("o.measure")),
        "left",
    ).select(
        F.col("b.variety").alias("variety"), F.col("b.measure").alias("measure"), F.col("s.specimens"),
        F.col("b.n"), F.col("b.mean"), F.col("b.sd"), F.col("b.lower"), F.col("b.upper"),
        F.coalesce(F.col("o.outliers"), F.lit(0)).cast("bigint").alias("outliers"),
    )
    prof.write.mode("overwrite").parquet(f"{out_dir}/profile")
    return spark.read.parquet(f"{out_dir}/profile")


FLOWER_VARIETY_REPORT_SQL = "WITH f AS (SELECT DISTINCT * FROM flowers), " + _LONG_SQL.format(src="f") + """,
c AS (SELECT variety, COUNT(*)::BIGINT AS specimens FROM f GROUP BY variety),
s AS (SELECT variety, measure, COUNT(value)::BIGINT AS n, AVG(value) AS mean, STDDEV_SAMP(value) AS sd
      FROM long GROUP BY variety, measure),
o AS (SELECT l.variety, l.measure, COUNT(*)::BIGINT AS outliers FROM long l JOIN s
        ON l.variety IS NOT DISTINCT FROM s.variety AND l.measure = s.measure
      WHERE l.value < s.mean - s.sd - 1e-9 * GREATEST(ABS(s.sd), ABS(s.mean - s.sd), ABS(s.mean + s.sd), 1.0)
         OR l.value > s.mean + s.sd + 1e-9 * GREATEST(ABS(s.sd), ABS(s.mean - s.sd), ABS(s.mean + s.sd), 1.0)
      GROUP BY l.variety, l.measure)
SELECT s.variety, s.measure, c.specimens, s.n, s.mean, s.sd, s.mean - s.sd AS lower, s.mean + s.sd AS upper,
       COALESCE(o.outliers, 0)::BIGINT AS outliers
FROM s JOIN c ON s.variety IS NOT DISTINCT FROM c.variety
LEFT JOIN o ON s.variety IS NOT DISTINCT FROM o.variety AND s.measure = o.measure
"""


def variety_classifier(spark, data_dir, model_path: str | None = None):
    """Random forest on the four measurements; specimens in the hashed 20% hold-out are never
    trained on.  The fitted pipeline is saved and every specimen gets a predicted variety."""
    df = table.one_per_key(flowers(spark, data_dir), ["specimen_id"])
    model_path = model_path or new_work_dir(spark, "variety_model")
    train = df.filter(~holdout_flag("specimen_id") & F.col("variety").isNotNull())
    model = train_multiclass(train, "variety", MEASURES, model_path)
    return score_multiclass(model, df, "specimen_id", "variety", MEASURES)
