"""Inputs at the edge of what is legal: each once gave a wrong result."""

import pytest
from pyspark.sql import functions as F

from tablestats.functions.dates import birth_year
from tablestats.operators import graph, groups, outcomes, similarity
from tablestats.sources import csv_files, text_files, workspace


def test_csv_lines_are_parsed_whole(spark, tmp_path):
    long = "x" * 20_000
    # Made-up lines: an empty first field, a long quoted field, quotes in quotes, and bad ones.
    lines = ['a,b', ',"Setosa"', f'1,"{long}"', '.5,"say ""hi"", twice"', "2", "1,2,3", "5.1x,y", "3,"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join(lines) + "\n")
    bad = csv_files.load_csv_with_quarantine(spark, str(tmp_path / "in"), ["n", "t"], ["n"], "a.csv$", str(tmp_path / "good"), str(tmp_path / "bad"))
    assert {(r.line, r.reason) for r in bad.collect()} == {("2", "field_count"), ("1,2,3", "field_count"), ("5.1x,y", "bad_number")}
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "good")).collect()} == {(None, "Setosa"), (1.0, long), (0.5, 'say "hi", twice'), (3.0, "")}


def test_file_names_with_spaces_give_one_row(spark, tmp_path):
    for name, text in (("a b+c.txt", "one"), ("no text.txt", "")):
        (tmp_path / name).write_text(text)
    rows = text_files.scan_documents(spark, str(tmp_path)).collect()
    assert sorted((r.file_path.rsplit("/", 1)[1], r.text) for r in rows) == [("a b+c.txt", "one"), ("no text.txt", "")]


def test_inferred_types_are_applied(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b,c\n1,.5,x\n,2,\n")
    table, types = csv_files.scan_csv_inferred(spark, str(tmp_path))
    assert table.dtypes == [("a", "int"), ("b", "double"), ("c", "string")]
    assert {tuple(r) for r in table.collect()} == {(1, 0.5, "x"), (None, 2.0, None)}
    assert {r.column_name: r.non_null for r in types.collect()} == {"a": 1, "b": 2, "c": 1}


def test_similarity_of_four_fifths_is_not_below_a_distance_of_one_fifth(spark):
    # Five 1-shingles, of which the texts share four.
    docs = spark.createDataFrame([(1, "abcde"), (2, "abcd"), (3, "abcde")], "doc_id bigint, text string")
    assert [(r.id1, r.id2) for r in similarity.exact_similarity_join(docs, k=1).collect()] == [(1, 3)]
    assert [(r.id1, r.id2) for r in similarity.similarity_join(docs, k=1).collect()] == [(1, 3)]


@pytest.mark.parametrize("scale", [1e-10, 1.0, 1e10])
def test_outliers_are_found_at_any_scale(spark, scale):
    df = spark.createDataFrame([("a", scale * x) for x in (1, 1, 1, 1, 9)], "g string, m double")
    assert [r.m for r in groups.group_outliers(df, "g", ["m"]).collect()] == [9 * scale]


def test_birth_years_need_a_real_date_and_nothing_else(spark):
    df = spark.createDataFrame([("01-02-2003", 2003), ("01-02-2003\n", None), ("0000-01-01", None), ("29-02-2001", None)], "dob string, want int")
    assert all(r.got == r.want for r in df.select("want", birth_year("dob").alias("got")).collect())


def test_significance_level_decides_the_verdict(spark):
    rows = [("a", 1)] * 30 + [("a", 0)] * 20 + [("b", 1)] * 18 + [("b", 0)] * 32
    df = spark.createDataFrame(rows, "g string, hit int")
    verdict = lambda alpha: outcomes.chi_square_test(df, "hit", "g", "a", "b", alpha=alpha).first().reject
    assert verdict(0.05) and not verdict(0.001)


def test_long_chains_connect(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)], "src bigint, dst bigint")
    assert graph.connected_components(edges).agg(F.min("component"), F.max("component"), F.count("*")).first()[:] == (0, 0, 301)


def test_only_local_sessions_may_lack_a_checkpoint_folder():
    class Conf:
        def get(self, *_):
            return None

    class Context:
        master = "spark://host:7077"
        getConf = lambda self: Conf()
        getCheckpointDir = lambda self: None

    class Session:
        conf, sparkContext = Conf(), Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.checkpoint_root(Session())
    assert workspace.is_local("local[8]") and not workspace.is_local("local-cluster[3,2,1024]")
