"""Physical-plan checks: built-in expressions only, no all-pairs joins, pruned scans."""

import pytest

from tablestats.plans import cars, documents, lines, passengers


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("fn", [
    lines.line_word_count_job, lines.top_words, documents.tokenize, documents.lsh_candidates,
    documents.similarity_join, documents.jaccard_exact, passengers.chi_square_test, cars.sort_rows,
], ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf0001, fn):
    text = plan_text(fn(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("fn", [documents.lsh_candidates, documents.similarity_join, documents.corpus_near_duplicates,
                                documents.jaccard_exact], ids=lambda f: f.__name__)
def test_no_cartesian_product_of_documents(spark, sf0001, fn):
    text = plan_text(fn(spark, sf0001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(passengers.column_mean(spark, sf0001))
    assert "ReadSchema: struct<Fare:double>" in text


def test_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(passengers.filter_rows(spark, sf0001))
    assert "PushedFilters: [IsNotNull(SibSp), IsNotNull(survived), GreaterThan(SibSp,0), EqualTo(survived,1)]" in text
