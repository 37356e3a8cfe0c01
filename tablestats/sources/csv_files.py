"""CSV readers: typed by declaration, typed by inference, and header-less.

All readers use Spark's CSV parser (double-quote quoting, quoted commas) in permissive mode:
a cell that does not parse as its declared type becomes NULL while the rest of the row is
kept, missing trailing fields are NULL and extra fields are ignored.  Empty lines are skipped
and a CR before the line feed is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestats.functions.names import col

INT_PATTERN = "^[+-]?[0-9]+\\z"
DECIMAL_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\\z"


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """CSV files with a header line, bound by position to a declared schema.

    The header line of each file is skipped and its names are ignored.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "true")
        .csv(path, schema=schema, header=True, sep=sep)
    )


def scan_csv_headerless(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """CSV files without a header: every line is data.  Field metadata of ``schema`` is kept."""
    df = (
        spark.read.option("recursiveFileLookup", "true")
        .option("mode", "PERMISSIVE")
        .csv(path, schema=schema, header=False, sep=sep)
    )
    # Re-attach the declared metadata so it survives whatever the reader does with it.
    return df.select(
        *[col(f.name).alias(f.name, metadata=f.metadata) for f in schema.fields]
    )


def scan_csv_strings(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV files with a header line, every column read as a string (no inference pass)."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("mode", "PERMISSIVE")
        .csv(path, header=True, inferSchema=False, sep=sep)
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer each string column's type in one distributed pass.

    A column is ``int`` when every non-NULL cell is an integer in 32-bit range, else
    ``double`` when every one is a decimal number (``.2``, ``5`` and ``5.1`` count), else
    ``string``.  Returns ``column_name, inferred_type, non_null``; unlike Spark's own
    inference it never reads the data twice and never guesses dates or booleans.
    """
    aggs = []
    for i, name in enumerate(df.columns):
        c = col(name)
        is_int = c.rlike(INT_PATTERN) & c.try_cast("int").isNotNull()
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.coalesce(F.bool_and(F.when(c.isNotNull(), is_int)), F.lit(True)).alias(f"i{i}"),
            F.coalesce(F.bool_and(F.when(c.isNotNull(), c.rlike(DECIMAL_PATTERN))), F.lit(True)).alias(f"d{i}"),
        ]
    stats = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(F.col(f"i{i}"), "int").when(F.col(f"d{i}"), "double").otherwise("string").alias("inferred_type"),
            F.col(f"n{i}").alias("non_null"),
        )
        for i, name in enumerate(df.columns)
    ]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Header CSV files typed by :func:`infer_column_types`.

    Returns ``(table, types)``: the table with every column cast to its inferred type, and the
    per-column report.  The report is collected (one row per column) to build the casts.
    """
    raw = scan_csv_strings(spark, path, sep)
    types = infer_column_types(raw)
    chosen = {r["column_name"]: r["inferred_type"] for r in types.collect()}
    table = raw.select(*[col(n).cast(chosen[n]).alias(n) for n in raw.columns])
    return table, types


def load_csv_inferred(spark: SparkSession, path: str, out: str, sep: str = ",") -> DataFrame:
    """Load header CSV files into a typed table at ``out``, and profile every column of it.

    The table has the names of the header, dots included, and the types of :func:`infer_column_types`.  Cells
    without content are NULL, quoted ones too, and a doubled quote stands for one.  Returns ``column_name,
    inferred_type, non_null, min_value, max_value, mean``, the last three NULL for strings.

    The files are read twice, for the types and for the table; the profile is one aggregate over the table.
    """
    raw = spark.read.option("recursiveFileLookup", "true").option("escape", '"').csv(path, header=True, inferSchema=False, sep=sep)
    raw = raw.select(*[F.nullif(col(c), F.lit("")).alias(c) for c in raw.columns])
    types = {r.column_name: r.inferred_type for r in infer_column_types(raw).collect()}
    raw.select(*[col(c).cast(kind).alias(c) for c, kind in types.items()]).write.parquet(out)
    table = spark.read.parquet(out)
    aggs = []
    for i, (name, kind) in enumerate(types.items()):
        number = F.lit(None).cast("double") if kind == "string" else col(name).cast("double")
        aggs.append(F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("inferred_type"), F.count(col(name)).alias("non_null"),
                             F.min(number).alias("min_value"), F.max(number).alias("max_value"), F.avg(number).alias("mean")).alias(f"c{i}"))
    return table.agg(*aggs).select(F.inline(F.array(*[f"c{i}" for i in range(len(aggs))])))


def load_csv_with_quarantine(spark: SparkSession, path: str, names: list[str], numeric: list[str],
                             header_files: str, good_dir: str, bad_dir: str) -> DataFrame:
    """Load CSV files into a typed table and quarantine every malformed data line.

    Every file under ``path`` is read line by line with its line numbers; line 1 of files
    whose name matches the regex ``header_files`` is a header and is skipped, as are empty
    lines, and one trailing CR is removed.  A data line is good when it has exactly
    ``len(names)`` fields and each ``numeric`` field is empty or a decimal number.  Good lines
    are written to ``good_dir`` with numeric fields as doubles (empty as NULL) and the other
    fields unquoted; bad lines go to ``bad_dir`` as ``file_name, line_no, line, reason``
    ('field_count' or 'bad_number').  Returns the quarantine table.
    """
    from tablestats.sources.text_files import number_lines

    raw = number_lines(spark, path)
    line = F.regexp_replace("line", "\\r\\z", "")
    is_header = F.col("file_path").rlike(header_files) & (F.col("line_no") == 1)
    data = raw.select("file_path", "line_no", line.alias("line")).filter(~is_header & (F.col("line") != ""))
    strings = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(len(names))] + [T.StructField("odd", T.StringType())])
    # The parser fills ``odd`` exactly when the number of fields is not that of the schema.
    parsed = F.from_csv("line", F.lit(strings.simpleString()[7:-1].replace(":", " ")), {"escape": '"', "columnNameOfCorruptRecord": "odd"})
    fields = data.withColumn("_f", parsed)
    field = {n: F.coalesce(F.col(f"_f.f{i}"), F.lit("")) for i, n in enumerate(names)}
    numbers_ok = F.lit(True)
    for n in numeric:
        numbers_ok = numbers_ok & ((field[n] == "") | field[n].rlike(DECIMAL_PATTERN))
    reason = F.when(F.col("_f.odd").isNotNull(), "field_count").when(~numbers_ok, "bad_number")
    checked = fields.withColumn("reason", reason).checkpoint(eager=True)
    good = checked.filter(F.col("reason").isNull()).select(
        *[
            (F.when(field[n] != "", field[n]).cast("double") if n in numeric else field[n]).alias(n)
            for n in names
        ]
    )
    good.write.mode("overwrite").parquet(good_dir)
    bad = checked.filter(F.col("reason").isNotNull()).select(
        F.col("file_path").alias("file_name"), "line_no", "line", "reason")
    bad.write.mode("overwrite").parquet(bad_dir)
    return spark.read.parquet(bad_dir)
