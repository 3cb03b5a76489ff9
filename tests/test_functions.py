"""Scalar expressions and cleaning steps on small hand-made rows, odd ones included."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from strata.functions import scalars
from strata.operators import encoding


def test_titles_and_groups(spark):
    # Made-up names for the test.
    names = [("Braund, Mr. Owen Harris", "Mr"), ("Cumings, Mrs. John (Florence Briggs)", "Mrs"),
             ("Laroche, Mlle. Simonne", "Miss"), ("Rothes, Countess. of (Lucy)", "Mrs"),
             ("Smith, Jonkheer. John", "Other"), ("Müller, Dr. Anna", "Mr"), ("No Title Here", ""),
             ("Ivanov, Mme.Olga", "Miss"), ("lower, mr. x", "mr"), ("Åström, Rev. Erik", "Other")]
    df = spark.createDataFrame([(n,) for n, _ in names], "Name string")
    got = [r.t for r in df.select(scalars.title_group(F.col("Name")).alias("t")).collect()]
    assert got == [t for _, t in names]


def test_band_round_weekend_and_coercion(spark):
    df = spark.createDataFrame([(9.994999,), (10.0,), (19.995,), (25.0,), (-0.005,)], "p double")
    rows = df.select(scalars.band_values(F.col("p"), [10.0, 20.0], ["low", "mid", "high"]).alias("b"),
                     scalars.round_half_up(F.col("p"), 2).alias("r")).collect()
    assert [r.b for r in rows] == ["low", "mid", "mid", "high", "low"]
    assert [r.r for r in rows] == [9.99, 10.0, 20.0, 25.0, -0.01]
    t = spark.createDataFrame([(" 12.5 ",), (" ",), ("abc",), (None,)], "s string")
    assert [r.v for r in t.select(scalars.coerce_double(F.col("s")).alias("v")).collect()] == [12.5, None, None, None]
    logs = spark.createDataFrame([(0.0,), (-1.0,), (1.0,)], "x double").select(scalars.log_positive(F.col("x")).alias("l"))
    assert [r.l for r in logs.collect()] == [None, None, 0.0]
    ts = spark.createDataFrame([(datetime(2026, 1, 1, 10, 0, 5, 123456),)], "t timestamp_ntz")
    assert ts.select(scalars.truncate_to_second(F.col("t")).alias("x")).first().x.microsecond == 0


def test_row_match_count_and_binary(spark):
    df = spark.createDataFrame([("Yes", "No", None), ("Yes", "Yes", "Yes")], "a string, b string, c string")
    got = df.select(scalars.row_match_count(["a", "b", "c"], "Yes").alias("n"),
                    scalars.encode_binary(F.col("b"), "Yes", "No").alias("e")).collect()
    assert [(r.n, r.e) for r in got] == [(1, 0), (3, 1)]


def test_label_and_one_hot_encoding_with_nulls(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",)], "s string")
    enc = [r.s for r in encoding.label_encode(df, ["s"]).collect()]
    assert enc == [1, 0, None, 2]
    oh = encoding.one_hot_encode(df, ["s"], [], drop_first=True).collect()
    assert [tuple(r) for r in oh] == [(1, 0), (0, 0), (0, 0), (0, 1)]
