"""Car catalogue operations: scores, filters, distinct rows, ordering and appends."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablestats.operators import table
from tablestats.operators.neighbours import nearest_rows
from tablestats.operators.regression import least_squares
from tablestats.sources.tables import read_table, table_from_rows

CAR_COLUMNS = ["model", "mpg", "cyl", "disp", "hp", "drat", "wt", "qsec", "vs", "am", "gear", "carb"]
# The row appended to the catalogue: a name, then decimals and integers as literals.
APPENDED_CAR = ("Nano", 621.0, 6, 160.0, 110, 3.9, 2.62, 16.46, 0, 1, 4, 4)
SCORE_WEIGHTS = {"mpg": 0.2, "gear": 0.8}
# Display names for the catalogue columns, with units where there are any.
DISPLAY_NAMES = {
    "model": "Model", "mpg": "Miles per gallon", "cyl": "Cylinders", "disp": "Displacement (cu in)", "hp": "Horsepower",
    "drat": "Axle ratio", "wt": "Weight (1000 lb)", "qsec": "Quarter mile (s)", "vs": "Straight engine", "am": "Manual",
    "gear": "Gears", "carb": "Carburetors",
}


def cars(spark, data_dir):
    return read_table(spark, data_dir, "car_models")


def rename_columns(spark, data_dir):
    """The catalogue under its display names; a projection, so no data moves."""
    return table.rename_columns(cars(spark, data_dir).select(*CAR_COLUMNS), DISPLAY_NAMES)


RENAME_COLUMNS_SQL = """
SELECT model AS "Model", mpg AS "Miles per gallon", cyl AS "Cylinders", disp AS "Displacement (cu in)", hp AS "Horsepower",
       drat AS "Axle ratio", wt AS "Weight (1000 lb)", qsec AS "Quarter mile (s)", vs AS "Straight engine", am AS "Manual",
       gear AS "Gears", carb AS "Carburetors"
FROM car_models
"""


def weighted_score(spark, data_dir):
    return table.weighted_score(cars(spark, data_dir), SCORE_WEIGHTS, "Score").select("model", "mpg", "gear", "Score")


WEIGHTED_SCORE_SQL = "SELECT model, mpg, gear, 0.2 * CAST(mpg AS DOUBLE) + 0.8 * CAST(gear AS DOUBLE) AS Score FROM car_models"


def car_score_top(spark, data_dir):
    """Top ten distinct models by score; a top-n per partition, then one merge of 10 rows each."""
    df = table.one_per_key(cars(spark, data_dir).select("model", "mpg", "gear"), ["model"])
    scored = table.weighted_score(df, SCORE_WEIGHTS, "Score")
    order = [F.col("Score").desc(), F.col("model").asc()]
    top = scored.orderBy(*order).limit(10)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "model", "Score")


CAR_SCORE_TOP_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY Score DESC, model ASC) AS INTEGER) AS rank, model, Score
FROM (SELECT DISTINCT model, 0.2 * CAST(mpg AS DOUBLE) + 0.8 * CAST(gear AS DOUBLE) AS Score FROM car_models)
ORDER BY Score DESC, model ASC LIMIT 10
"""


def filter_sql(spark, data_dir):
    return table.filter_sql(cars(spark, data_dir), "cyl = 6 AND mpg > 20").select(*CAR_COLUMNS)


FILTER_SQL_SQL = "SELECT * FROM car_models WHERE cyl = 6 AND mpg > 20"


def distinct_rows(spark, data_dir):
    return table.distinct_rows(cars(spark, data_dir), ["model", "cyl"])


DISTINCT_ROWS_SQL = "SELECT DISTINCT model, cyl FROM car_models"


def sort_rows(spark, data_dir):
    df = cars(spark, data_dir).select("model", "mpg")
    return table.numbered(df, [F.col("mpg").asc_nulls_first(), F.col("model").asc_nulls_first()], "pos").select(
        "pos", "model", "mpg")


SORT_ROWS_SQL = "SELECT ROW_NUMBER() OVER (ORDER BY mpg ASC NULLS FIRST, model ASC NULLS FIRST)::BIGINT AS pos, model, mpg FROM car_models"


def append_rows(spark, data_dir):
    """Append the literal row by position; float columns widen to double, int to bigint."""
    names = [f"c{i}" for i in range(len(APPENDED_CAR))]
    literal = table_from_rows(spark, [APPENDED_CAR], names)
    return table.append_rows(cars(spark, data_dir).select(*CAR_COLUMNS), literal)


APPEND_ROWS_SQL = """
SELECT model, CAST(mpg AS DOUBLE) AS mpg, CAST(cyl AS BIGINT) AS cyl, CAST(disp AS DOUBLE) AS disp,
       CAST(hp AS BIGINT) AS hp, CAST(drat AS DOUBLE) AS drat, CAST(wt AS DOUBLE) AS wt, CAST(qsec AS DOUBLE) AS qsec,
       CAST(vs AS BIGINT) AS vs, CAST(am AS BIGINT) AS am, CAST(gear AS BIGINT) AS gear, CAST(carb AS BIGINT) AS carb
FROM car_models
UNION ALL
SELECT 'Nano', 621.0::DOUBLE, 6::BIGINT, 160.0::DOUBLE, 110::BIGINT, 3.9::DOUBLE, 2.62::DOUBLE, 16.46::DOUBLE,
       0::BIGINT, 1::BIGINT, 4::BIGINT, 4::BIGINT
"""


def fuel_economy_regression(spark, data_dir):
    """How miles per gallon depend on weight, horsepower and cylinders, each model counting once."""
    known = table.one_per_key(cars(spark, data_dir).select("model", "mpg", "wt", "hp", "cyl"), ["model"])
    return least_squares(known, "mpg", ["wt", "hp", "cyl"])


def similar_cars(spark, data_dir):
    """The five models most like each one by fuel economy, cylinders, horsepower and weight, as alternatives for a buyer."""
    models = table.one_per_key(cars(spark, data_dir).select("model", "mpg", "cyl", "hp", "wt"), ["model"])
    return nearest_rows(models, "model", ["mpg", "cyl", "hp", "wt"]).withColumnRenamed("other", "similar_model")


SIMILAR_CARS_SQL = """
WITH c AS (SELECT DISTINCT model, mpg::DOUBLE AS mpg, cyl::DOUBLE AS cyl, hp::DOUBLE AS hp, wt::DOUBLE AS wt FROM car_models WHERE hp IS NOT NULL),
s AS (SELECT NULLIF(STDDEV_POP(mpg), 0) AS mpg, NULLIF(STDDEV_POP(cyl), 0) AS cyl, NULLIF(STDDEV_POP(hp), 0) AS hp, NULLIF(STDDEV_POP(wt), 0) AS wt FROM c),
p AS (SELECT a.model, b.model AS similar_model,
             ROUND(SQRT(COALESCE(POW((a.mpg - b.mpg) / s.mpg, 2), 0) + COALESCE(POW((a.cyl - b.cyl) / s.cyl, 2), 0)
                      + COALESCE(POW((a.hp - b.hp) / s.hp, 2), 0) + COALESCE(POW((a.wt - b.wt) / s.wt, 2), 0)), 6) AS distance
      FROM c a JOIN c b ON a.model <> b.model CROSS JOIN s)
SELECT model, CAST(ROW_NUMBER() OVER (PARTITION BY model ORDER BY distance, similar_model) AS INTEGER) AS rank, similar_model, distance
FROM p QUALIFY rank <= 5
"""
