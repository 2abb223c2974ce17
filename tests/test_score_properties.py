"""Properties of the score, scaling and class expressions on generated inputs."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from echoscope.functions import scores

counts = st.integers(min_value=0, max_value=5_000_000_000)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(counts, counts, counts, counts), min_size=1, max_size=40))
def test_closed_score_is_b_c_plus_c_squared_over_a(spark, rows):
    df = spark.createDataFrame(rows, "a long, b long, c long, d long")
    got = df.select(
        "a", "b", "c",
        scores.interactivity(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("s"),
    ).collect()
    for r in got:
        a, b, c = r.a + 1.0, r.b + 1.0, r.c + 1.0
        assert math.isclose(r.s, b * c + c * c / a, rel_tol=1e-9)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=0.0, max_value=1e12, allow_nan=False), min_size=2, max_size=40))
def test_scaling_spans_one_hundred(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    bounds = df.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect()[0]
    scaled = df.select(
        scores.scaled(F.col("x"), F.lit(bounds.lo), F.lit(bounds.hi)).alias("raw"),
        scores.scaled(F.col("x"), F.lit(bounds.lo), F.lit(bounds.hi), subtract_min=True).alias("minmax"),
    ).collect()
    if bounds.hi == bounds.lo:
        assert all(r.raw is None and r.minmax is None for r in scaled)
        return
    raws = [r.raw for r in scaled]
    assert math.isclose(max(raws) - min(raws), 100.0, rel_tol=1e-9)
    assert all(-1e-9 <= r.minmax <= 100.0 + 1e-9 for r in scaled)
    assert math.isclose(max(r.minmax for r in scaled), 100.0, rel_tol=1e-12)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.floats(-1e6, 1e6)), st.one_of(st.none(), st.floats(-1e6, 1e6))), min_size=1, max_size=30))
def test_class_follows_the_scaled_scores(spark, pairs):
    df = spark.createDataFrame(pairs, "e double, i double")
    for r in df.select("e", "i", scores.active_type(F.col("e"), F.col("i")).alias("t")).collect():
        if r.e is None or r.i is None:
            assert r.t == ""
        else:
            assert r.t == ("1" if r.e >= r.i else "2")
