"""Randomised checks of the keyword-line split, the tokenizer and the bucket hash against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from postmood.functions.keywords import split_keyword_line
from postmood.functions.text import token_bucket, tokenize
from tests import brute_force as bf


def java_split(line: str) -> list[str]:
    """Java's String.split(",") rules: trailing empty items dropped, "" gives [""]."""
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _strings(alphabet: str, n: int, max_len: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, max_len))) for _ in range(n)]


def test_keyword_line_split(spark):
    lines = _strings("ab ,É", 400, 8, seed=1) + ["", ",", ",,", "a,", ",a", "a,,b,,"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = {r["i"]: r["k"] for r in df.select("i", split_keyword_line(F.col("s")).alias("k")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == java_split(s), repr(s)


def test_tokenizer_matches_plain_python(spark):
    texts = _strings("aB \t\n\x0b\f\r Éé#!", 400, 12, seed=2)
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, text string")
    got = {r["i"]: r["tokens"] for r in tokenize(df, "text").collect()}
    for i, s in enumerate(texts):
        assert got[i] == bf.tokens(s), repr(s)


def test_bucket_matches_plain_murmur3(spark):
    tokens = sorted(set(_strings("abcxyz09#éü€😀", 500, 9, seed=3)))
    df = spark.createDataFrame([(t,) for t in tokens], "token string")
    got = {r["token"]: r["bucket"] for r in token_bucket(df).collect()}
    for t in tokens:
        assert got[t] == bf.bucket(t), repr(t)
