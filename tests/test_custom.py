"""User-function operators reproduce their built-in twins."""

import pandas as pd
from pyspark.sql import functions as F

from eddyflow.operators.custom import (
    Accumulator,
    stream_groups,
    user_aggregate,
    user_flat_map,
    user_fold,
    user_process_window,
)
from eddyflow.plans import sensors, text
from eddyflow.sources.tables import read_table

from helpers import same_rows


def test_user_flat_map_equals_tokenizer_whatever_the_partitioning(spark, small):
    lines = read_table(spark, small, "text_lines")
    expected = text.tokenize_lines(lines).toPandas()
    for n in (1, 3, 7):
        same_rows(text.user_flat_map_tokens(lines.repartition(n)).toPandas(), expected)


def test_user_flat_map_zero_one_many(spark):
    df = spark.createDataFrame([(1, "a b c"), (2, ""), (3, "x")], "id long, s string")
    out = user_flat_map(df, lambda s: [(w,) for w in s.split()], "s", "w string", keep=["id"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (1, "b"), (1, "c"), (3, "x")]


def test_user_fold_equals_running_sum(spark, small):
    r = sensors.readings(read_table(spark, small, "sensor_feed"))
    got = sensors.user_reduce_fold(r.repartition(5)).toPandas()
    from eddyflow.operators.running import running_sum

    expected = running_sum(r, ["sensor_id"], sensors.ORDER, "temperature", "temperature_sum").select(
        "seq", "sensor_id", "temperature_sum").toPandas()
    same_rows(got, expected)


def test_user_fold_need_not_be_associative(spark):
    # Subtraction is not associative: the order of the fold shows in the result.
    df = spark.createDataFrame([(i, 1, float(v)) for i, v in enumerate([10, 3, 2, 1])], "seq long, k int, v double")
    out = user_fold(df, ["k"], ["seq"], lambda r: (r["v"],), lambda acc, r: (acc[0] - r["v"],), "rest double", emit=["seq"])
    assert [r["rest"] for r in out.orderBy("seq").collect()] == [10.0, 7.0, 5.0, 4.0]


def test_user_aggregate_merges_partials_across_tasks(spark):
    rows = [(k % 13, 1) for k in range(5000)]
    df = spark.createDataFrame(rows, "k int, one int").repartition(9)
    total = Accumulator(
        "n bigint, s bigint", "n bigint, s bigint",
        lambda: (0, 0), lambda acc, g: (acc[0] + len(g), acc[1] + int(g["one"].sum())),
        lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda acc: acc,
    )
    got = {r["k"]: (r["n"], r["s"]) for r in user_aggregate(df, ["k"], total, max_groups_in_memory=3).collect()}
    expected = {k: (n, n) for k, n in pd.Series([k for k, _ in rows]).value_counts().items()}
    assert got == expected


def test_stream_groups_holds_groups_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        df = spark.range(0, 1000).select((F.col("id") % 5).alias("g"), F.col("id").alias("v"))
        out = stream_groups(df, ["g"], lambda key, rows: [(key[0], len(rows), int(rows["v"].sum()))],
                            spark.createDataFrame([], "g long, n long, s long").schema)
        got = sorted(tuple(r) for r in out.collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == [(g, 200, sum(range(g, 1000, 5))) for g in range(5)]


def test_user_process_window_equals_builtin(spark, small):
    lines = read_table(spark, small, "sensor_feed")
    r = sensors.readings(lines).select("sensor_id", "arrival_ts", "temperature")
    got = user_process_window(r, ["sensor_id"], "arrival_ts", "5 seconds", sensors.window_stats_function,
                              sensors.WINDOW_STATS_SCHEMA)
    same_rows(got.toPandas(), sensors.sensor_window_stats(sensors.readings(lines)).toPandas())


def test_windows_stay_apart_when_clocks_go_back(spark):
    """In New York, 01:30 came twice on 2026-11-01."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = spark.sql("SELECT 1 AS sensor_id, timestamp_seconds(1793511000 + 3600 * id) AS arrival_ts, 2.0D AS temperature FROM range(2)")
        got = user_process_window(r, ["sensor_id"], "arrival_ts", "5 seconds", sensors.window_stats_function, sensors.WINDOW_STATS_SCHEMA)
        seconds = sorted((x.s, x["count"]) for x in got.selectExpr("unix_seconds(window_start) AS s", "count").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seconds == [(1793511000, 1), (1793514600, 1)]
