"""Spark expressions against plain-Python definitions on generated awkward strings."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tablestats.functions.text import document_token_array, line_token_array, shingle_array

ALPHABET = ["a", "b", "The", " ", "  ", "\r", "\n", "\r\n", "\t", "é", "\U0001F600", ",", "'"]


def _texts(n=300, seed=11):
    rnd = random.Random(seed)
    out = ["", " ", "\r\n", "\n\n", "a\r", "\U0001F600" * 9, None]
    for _ in range(n):
        out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 30))))
    return out


@pytest.fixture(scope="module")
def texts(spark):
    rows = list(enumerate(_texts()))
    return rows, spark.createDataFrame(rows, "id int, text string")


def py_document_tokens(t):
    t = re.sub(r"(\r\n|\n|\r)\Z", "", t, count=1)
    return re.split(r"\r\n|[ \r\n]", t)


def py_line_tokens(t):
    if t.endswith("\r"):
        t = t[:-1]
    return t.split(" ")


def py_shingles(t, k):
    return sorted({t[i:i + k] for i in range(len(t) - k + 1)})


def test_document_tokens(texts):
    rows, df = texts
    got = {r["id"]: r["a"] for r in df.select("id", document_token_array("text").alias("a")).collect()}
    for i, t in rows:
        assert got[i] == (None if t is None else py_document_tokens(t)), repr(t)


def test_line_tokens(texts):
    rows, df = texts
    got = {r["id"]: r["a"] for r in df.select("id", line_token_array("text").alias("a")).collect()}
    for i, t in rows:
        assert got[i] == (None if t is None else py_line_tokens(t)), repr(t)


@pytest.mark.parametrize("k", [1, 2, 3, 8])
def test_shingles_are_code_point_runs(texts, k):
    rows, df = texts
    got = {r["id"]: r["a"] for r in df.select("id", F.sort_array(shingle_array("text", k)).alias("a")).collect()}
    for i, t in rows:
        assert got[i] == (None if t is None else py_shingles(t, k)), repr(t)
