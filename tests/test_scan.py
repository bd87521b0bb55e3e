"""The chunked ordered scan equals a plain window, whatever the chunking."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eddyflow.operators.scan import CHUNK, Agg, in_chunks, running

from helpers import same_rows


def brute(df, keys, order, kind, col, exclusive):
    end = -1 if exclusive else Window.currentRow
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    fn = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}[kind]
    return df.withColumn("out", fn(col).over(w))


def frame(spark, n, hot_share, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 7 if rng.random() < hot_share else rng.randint(0, 5)
        rows.append((i, rng.randint(0, 10_000), key, rng.choice([None, rng.uniform(-50, 50)])))
    return spark.createDataFrame(rows, "seq long, t long, k int, v double")


@pytest.mark.parametrize("kind", ["sum", "count", "min", "max"])
@pytest.mark.parametrize("exclusive", [False, True])
def test_running_matches_window_with_hot_key(spark, kind, exclusive):
    # One key carries a third of the rows; many chunks force many carries.
    df = frame(spark, 600, 1 / 3, 1)
    order = ["t", "seq"]
    got = running(df, ["k"], order, [Agg("out", kind, F.col("v"))], exclusive=exclusive, chunks=35)
    exp = brute(df, ["k"], order, kind, F.col("v"), exclusive)
    same_rows(got.toPandas(), exp.toPandas())


def test_unkeyed_running_matches_window(spark):
    df = frame(spark, 500, 0.0, 2)
    got = running(df, [], ["seq"], [Agg("out", "sum", F.col("v"))], chunks=38)
    same_rows(got.toPandas(), brute(df, [], ["seq"], "sum", F.col("v"), False).toPandas())


def test_timestamp_order_and_empty_input(spark):
    df = spark.createDataFrame(
        [(1, "2026-03-02 00:00:01", 1, 1.0), (2, "2026-03-02 00:00:01", 1, 2.0), (3, "2026-03-02 00:00:09", 1, 4.0)],
        "seq long, ts string, k int, v double",
    ).withColumn("ts", F.to_timestamp("ts"))
    got = running(df, ["k"], ["ts", "seq"], [Agg("out", "sum", F.col("v"))], chunks=3)
    assert sorted(r["out"] for r in got.collect()) == [1.0, 3.0, 7.0]
    empty = df.where(F.lit(False))
    assert running(empty, ["k"], ["ts", "seq"], [Agg("out", "sum", F.col("v"))]).count() == 0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 5)), min_size=1, max_size=40), st.integers(1, 9))
def test_running_count_independent_of_chunks(spark, pairs, chunk):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(pairs)], "seq long, k int, v int")
    got = running(df, ["k"], ["seq"], [Agg("n", "count", F.lit(1)), Agg("s", "sum", F.col("v"))], chunks=chunk)
    expected = {}
    counts, sums = {}, {}
    for i, (k, v) in enumerate(pairs):
        counts[k] = counts.get(k, 0) + 1
        sums[k] = sums.get(k, 0) + v
        expected[i] = (counts[k], sums[k])
    assert {r["seq"]: (r["n"], r["s"]) for r in got.collect()} == expected


def largest_chunk(df, keys, order, chunks):
    sizes = in_chunks(df, keys, order, chunks).groupBy(CHUNK).count().toPandas()["count"]
    assert sizes.sum() == df.count()
    return sizes.max()


@pytest.mark.parametrize("far", [-(2**62), 2**62])
def test_one_far_off_time_makes_no_chunk_larger(spark, far):
    df = spark.range(20_000).select(F.col("id").alias("seq"), F.when(F.col("id") == 5, far).otherwise(F.col("id")).alias("t"))
    assert largest_chunk(df, [], ["t", "seq"], 20) < 3_000


def test_a_burst_at_one_instant_is_split(spark):
    df = spark.range(20_000).select(F.col("id").alias("seq"), F.lit(7).alias("k"), F.lit(1_000).alias("t"))
    assert largest_chunk(df, ["k"], ["t", "seq"], 20) < 3_000
    got = running(df, ["k"], ["t", "seq"], [Agg("n", "count", F.lit(1))], chunks=20)
    assert got.where(F.col("n") != F.col("seq") + 1).count() == 0


def test_null_keys_are_one_key(spark):
    rows = [(i, None if i % 2 else 1, float(i)) for i in range(40)]
    df = spark.createDataFrame(rows, "seq long, k int, v double")
    got = running(df, ["k"], ["seq"], [Agg("out", "sum", F.col("v"))], chunks=9)
    same_rows(got.toPandas(), brute(df, ["k"], ["seq"], "sum", F.col("v"), False).toPandas())
