"""Expected outputs on small hand-built inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eddyflow.operators.windows import window_aggregate
from eddyflow.plans import groups, people, population, seeds, sensors, text, topics

T0_MS = 1704067200000
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

WORDS = ["oar", "lantern", "fig", "marble", "tin", "copper", "reeds", "harbour"]


def text_frame(spark, lines):
    return spark.createDataFrame(
        [(i, "f.txt", i + 1, s) for i, s in enumerate(lines)], "line_id long, file string, line_no int, line string"
    )


def seconds(ts):
    return int((ts - T0).total_seconds()) if ts.tzinfo else int((ts.replace(tzinfo=dt.timezone.utc) - T0).total_seconds())


def sensor_lines(spark, arrivals=None, extra=()):
    """Twelve made-up readings i = 0..11: id i, temperature 10 + i, both
    clocks at T0 + i s."""
    arrivals = arrivals or list(range(12))
    rows = [
        (i, T0 + dt.timedelta(seconds=arrivals[i]), f"{i} {1000 + i} {10 + i} {T0_MS + 1000 * arrivals[i]}")
        for i in range(12)
    ]
    rows += list(extra)
    return spark.createDataFrame(rows, "seq long, arrival_ts timestamp, line string")


def test_long_word_filter_and_upper(spark):
    lines = text_frame(spark, WORDS + ["ab  ", "abc"])
    kept = [r["word"] for r in text.long_word_filter(lines).orderBy("line_id").collect()]
    assert kept == ["lantern", "marble", "copper", "reeds", "harbour", "ab  "]
    upper = [r["word"] for r in text.long_word_upper(lines).orderBy("line_id").collect()]
    assert upper == ["LANTERN", "MARBLE", "COPPER", "reeds", "HARBOUR", "ab  "]


def test_rolling_word_count_of_a_line(spark):
    lines = text_frame(spark, ["Rain, rain -- more rain?"])
    got = [(r["token"], r["count"]) for r in text.word_count(lines).orderBy("pos").collect()]
    assert got == [("rain", 1), ("rain", 2), ("more", 1), ("rain", 3)]


def test_member_counts_across_lines(spark):
    lines = spark.createDataFrame(
        list(enumerate(["North;Arvel, Bryn, Arvel", "South;Coru", "North;Bryn, Dunmar"])), "line_id long, line string"
    ).withColumn("feed", F.lit("feed-a"))
    running = groups.member_running_count(lines, chunks=2).orderBy("line_id", "pos").collect()
    assert [(r["member"], r["count"]) for r in running] == [
        ("Arvel", 1), ("Bryn", 1), ("Arvel", 2), ("Coru", 1), ("Bryn", 2), ("Dunmar", 1)]


def test_member_edge_cases(spark):
    lines = spark.createDataFrame(
        [(1, "X;a,,b,,"), (2, "X;a;b"), (3, "X;,"), (4, "X"), (5, "X;")], "line_id long, line string"
    )
    got = [(r["line_id"], r["member"]) for r in groups.member_explode(lines).orderBy("line_id", "pos").collect()]
    assert got == [(1, "a"), (1, ""), (1, "b"), (2, "a")]
    from eddyflow.operators.lists import list_line_rejects

    assert sorted(r["line_id"] for r in list_line_rejects(lines).collect()) == [4, 5]


REPORTS = [
    "North;Arvel, 20500000, 2.1",
    "South;Coru, 3000000, 0.3",
    "North;Bryn, 40, 0.0",
    "South;Dunmar, 1000000, 0.1",
    "North;Arvel, 60, 0.0",
]


def test_population_minimum_and_average(spark):
    lines = spark.createDataFrame(list(enumerate(REPORTS)), "line_id long, line string")
    mins = population.region_running_min(lines, chunks=3).where("region = 'North'").orderBy("line_id").collect()
    assert [r["min_population"] for r in mins] == [20500000, 40, 40]
    south = population.region_running_avg(lines).where("region = 'South'").orderBy("line_id").collect()
    assert [r["avg_population"] for r in south] == [3000000.0, 2000000.0]
    assert population.labelled_averages(lines).orderBy("line_id").first()["label"] == "North: 2.05E7"
    final = {r["region"]: r["avg_population"] for r in population.final_avg(
        population.parse_reports(lines, "double"), ["region"], "population", "avg_population").collect()}
    assert final == pytest.approx({"North": 20500100 / 3, "South": 2000000.0})


def test_population_layouts(spark):
    lines = spark.createDataFrame([(1, "Big;Land, 3000000000, 1.0"), (2, "Exp;Land, 12.5E6, 1"), (3, "Bad:Land, 5, 1")],
                                  "line_id long, line string")
    rejects = sorted((r["line_id"], r["layout"]) for r in population.report_rejects(lines).collect())
    assert rejects == [(1, "int"), (2, "int"), (3, "double"), (3, "int")]


def test_arrival_windows(spark):
    r = sensors.readings(sensor_lines(spark))
    tumbling = [(seconds(x["window_start"]), x["sensor_id"], x["temperature_sum"])
                for x in sensors.arrival_window_sum(r, "3 seconds").orderBy("window_start").collect()]
    assert tumbling == [(0, 2, 33.0), (3, 5, 42.0), (6, 8, 51.0), (9, 11, 60.0)]
    sliding = [(seconds(x["window_start"]), x["sensor_id"], x["temperature_sum"])
               for x in sensors.arrival_window_sum(r, "5 seconds", "3 seconds").orderBy("window_start").collect()]
    assert sliding == [(-3, 1, 21.0), (0, 4, 60.0), (3, 7, 75.0), (6, 10, 90.0), (9, 11, 60.0)]


def test_event_windows_and_late_reading(spark):
    lines = sensor_lines(spark)
    got = [(seconds(x["window_start"]), x["sensor_id"], x["temperature_sum"], (x["event_ms"] - T0_MS) // 1000)
           for x in sensors.tumbling_event_sum(lines).orderBy("window_start").collect()]
    assert got == [(0, 0, 33.0, 0), (3, 3, 42.0, 3), (6, 6, 51.0, 6), (9, 9, 60.0, 9)]
    late = (12, T0 + dt.timedelta(seconds=20), f"3 1 99 {T0_MS + 1000}")
    with_late = sensor_lines(spark, extra=[late])
    again = [(seconds(x["window_start"]), x["sensor_id"], x["temperature_sum"], (x["event_ms"] - T0_MS) // 1000)
             for x in sensors.tumbling_event_sum(with_late).orderBy("window_start").collect()]
    assert again == got
    dropped = sensors.late_readings(with_late).collect()
    assert [(d["seq"], d["watermark_ms"]) for d in dropped] == [(12, T0_MS + 11000)]
    sliding = [(seconds(x["window_start"]), x["sensor_id"], x["temperature_sum"], (x["event_ms"] - T0_MS) // 1000)
               for x in sensors.sliding_event_sum(lines).orderBy("window_start").collect()]
    assert sliding == [(-3, 1, 21.0, 1), (0, 4, 60.0, 4), (3, 7, 75.0, 7), (6, 10, 90.0, 10), (9, 11, 60.0, 11)]


def test_sessions(spark):
    arrivals = [0, 1, 2, 3, 6, 7, 8, 9, 12, 13, 14, 15]
    r = sensors.readings(sensor_lines(spark, arrivals))
    got = [(seconds(x["session_start"]), seconds(x["session_end"]), x["sensor_id"], x["temperature_sum"])
           for x in sensors.session_sum(r, chunks=2).orderBy("session_start").collect()]
    assert got == [(0, 5, 3, 46.0), (6, 11, 7, 62.0), (12, 17, 11, 78.0)]


def test_session_gap_boundary(spark):
    rows = [(1, T0, "1 0 1.0"), (2, T0 + dt.timedelta(milliseconds=2000), "1 0 1.0"),
            (3, T0 + dt.timedelta(milliseconds=4001), "1 0 1.0")]
    r = sensors.readings(spark.createDataFrame(rows, "seq long, arrival_ts timestamp, line string"))
    got = sorted(x["readings"] for x in sensors.sensor_session_sum(r).collect())
    assert got == [1, 2]


def test_count_trigger_and_count_batches(spark):
    r = sensors.readings(sensor_lines(spark))
    assert [(x["reading_count"], x["sensor_id"], x["temperature_sum"]) for x in
            sensors.count_trigger_sum(r, chunks=4).orderBy("reading_count").collect()] == [(5, 4, 60.0), (10, 9, 145.0)]
    keyed = r.withColumn("sensor_id", F.lit(0))
    assert [(x["sensor_id"], x["count"], x["temperature_sum"], x["temperature_avg"]) for x in
            sensors.sensor_count_batches(keyed).collect()] == [(0, 10, 145.0, 14.5)]
    from eddyflow.operators.counting import count_batches

    fives = count_batches(keyed, ["sensor_id"], sensors.ORDER, "temperature", 5).orderBy("batch_no").collect()
    assert [(x["count"], x["value_sum"], x["value_avg"]) for x in fives] == [(5, 60.0, 12.0), (5, 85.0, 17.0)]


def test_keyed_window_statistics(spark):
    r = sensors.readings(sensor_lines(spark)).withColumn("key", F.lit(0))
    out = window_aggregate(r, "arrival_ts", "5 seconds",
                           [F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("s"), F.avg("temperature").alias("a")],
                           keys=["key"]).orderBy("window_start").collect()
    assert [(x["key"], x["n"], x["s"], x["a"]) for x in out] == [(0, 5, 60.0, 12.0), (0, 5, 85.0, 17.0), (0, 2, 41.0, 20.5)]


def test_iteration_seeds(spark):
    values = spark.createDataFrame([(8,), (21,), (35,), (21,), (-6,), (-2147483648,), (2147483647,)], "start_value int")
    got = sorted(tuple(r) for r in seeds.iterate_to_multiple_of_four(values).collect())
    assert got == sorted([(8, 8, 0), (21, 20, 1), (35, 32, 3), (21, 20, 1), (-6, -8, 2),
                          (-2147483648, -2147483648, 0), (2147483647, 2147483644, 3)])


def test_topic_window_counts_and_payloads(spark):
    # Made-up device records for the test.
    recs = spark.createDataFrame(
        [(None, b"a;x", "t", 0, 0, T0), (None, b"b;y", "t", 0, 1, T0 + dt.timedelta(seconds=1)),
         (None, b"a;z", "t", 0, 2, T0 + dt.timedelta(seconds=9)), (None, b"a;w", "t", 0, 3, T0 + dt.timedelta(seconds=10)),
         (None, b"a;", "t", 0, 4, T0), (None, None, "t", 0, 5, T0), (None, b";m", "t", 0, 6, T0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    ).withColumn("timestampType", F.lit(0))
    got = sorted((r["id"], seconds(r["window_start"]), r["count"], r["payload"].hex())
                 for r in topics.id_window_count(recs).collect())
    assert got == [("", 0, 1, "01"), ("a", 0, 2, "02"), ("a", 10, 1, "01"), ("b", 0, 1, "01")]
    user = sorted((r["id"], seconds(r["window_start"]), r["count"]) for r in topics.user_window_aggregate(recs).collect())
    assert user == [(i, w, c) for i, w, c, _ in got]
    assert sorted(r["offset"] for r in topics.event_rejects(recs).collect()) == [4, 5]


def test_window_join_gapped_and_tumbling(spark):
    def feed(rows):
        return spark.createDataFrame([(i, T0 + dt.timedelta(seconds=s), line) for i, (s, line) in enumerate(rows)],
                                     "seq long, arrival_ts timestamp, line string")

    # Made-up people and countries for the test.
    ppl = feed([(0, "1,Odrin,1"), (1, "2,Selka,2"), (2, "3,Tamo,2"), (3, "4,Wen, Jr,2")])
    cty = feed([(0, "1,Arvel"), (1, "2,Bryn"), (2, "2,BRYN "), (3, " 2,Bad")])
    gapped = people.people_country_join(people.people(ppl), people.countries(cty), "1 second", "2 seconds").collect()
    # Windows [0,1), [2,3): second 1 falls in a gap, so Selka meets no one.
    assert sorted((r["country_id"], r["person"], r["country"]) for r in gapped) == [(1, "Odrin", "Arvel"), (2, "Tamo", "BRYN")]
    tumbling = sorted((seconds(r["window_start"]), r["person"], r["country"]) for r in people.people_country_join(
        people.people(ppl), people.countries(cty), "1 second").collect())
    assert tumbling == [(0, "Odrin", "Arvel"), (1, "Selka", "Bryn"), (2, "Tamo", "BRYN")]
    rejects = sorted((r["feed"], r["seq"]) for r in people.join_feed_rejects(ppl, cty).collect())
    assert rejects == [("country", 3), ("people", 3)]


VERSE = ["The kettle sings; the kettle stops.", "A cat, a chair, and no more songs.", "Stop! The cat sings no more."]


def test_word_counts_over_lines(spark):
    lines = text_frame(spark, VERSE)
    running = text.word_count(lines, chunks=6)
    assert running.count() == 20
    final = {r["token"]: r["count"] for r in text.word_count_final(lines).collect()}
    assert final == {"the": 3, "kettle": 2, "sings": 2, "a": 2, "cat": 2, "no": 2, "more": 2,
                     "stops": 1, "chair": 1, "and": 1, "songs": 1, "stop": 1}
    last = {r["token"]: r["count"] for r in running.groupBy("token").agg(F.max("count").alias("count")).collect()}
    assert last == final


# Made-up people (id, name, country id) and countries. Each feed repeats its
# list; its line i arrives at T0 + i seconds.
VISITORS = ["1,Odrin,3", "2,Selka,1", "3,Tamo,2"]
PLACES = ["1,Arvel", "2,Bryn", "3,Coru", "4,Dunmar"]


def repeated_feed(spark, items):
    rows = [(i, T0 + dt.timedelta(seconds=i), items[i % len(items)]) for i in range(12)]
    return spark.createDataFrame(rows, "seq long, arrival_ts timestamp, line string")


@pytest.mark.parametrize(
    "size,slide,expected",
    [
        # Ids agree at the seconds 4, 5 and 6; second 5 falls into a gap.
        ("1 second", "2 seconds", [(4, "Selka", "Arvel"), (6, "Odrin", "Coru")]),
        ("1 second", None, [(4, "Selka", "Arvel"), (5, "Tamo", "Bryn"), (6, "Odrin", "Coru")]),
    ],
)
def test_join_of_repeated_feeds(spark, size, slide, expected):
    ppl, cty = people.people(repeated_feed(spark, VISITORS)), people.countries(repeated_feed(spark, PLACES))
    joined = people.people_country_join(ppl, cty, size, slide).collect()
    assert sorted((seconds(r["window_start"]), r["person"], r["country"]) for r in joined) == expected


def test_join_in_one_minute(spark):
    ppl, cty = people.people(repeated_feed(spark, VISITORS)), people.countries(repeated_feed(spark, PLACES))
    # Each of the 12 people meets the 3 lines of their country.
    assert people.people_country_join(ppl, cty, "60 seconds").count() == 36


def test_two_region_list_feeds(spark):
    def feed(name, first_id, lines):
        rows = [(first_id + i, name, line) for i, line in enumerate(lines)]
        return spark.createDataFrame(rows, "line_id long, feed string, line string")

    shared = ["North;Arvel, Bryn", "South;Coru, Dunmar, Elsk"]
    a, b = feed("feed-a", 0, shared), feed("feed-b", 100, [*shared, "North;Bryn, Fennow"])
    merged = [r["member"] for r in groups.union_group_feeds(a, b).collect()]
    assert len(merged) == 12 and merged.count("Bryn") == 3 and merged.count("Fennow") == 1
    pairs = [(r["region"], r["members"]) for r in groups.co_map_group_feeds(a, b).collect()]
    assert len(pairs) == 5 and ("North", "Bryn, Fennow") in pairs


@pytest.mark.parametrize("number", ["7\r", "7\n", "7\u2028"])
def test_numbers_end_where_the_text_ends(spark, number):
    from eddyflow.functions.parse import to_double, to_int32, to_int64

    row = spark.createDataFrame([(number,)], "x string").select(to_int32("x"), to_int64("x"), to_double("x")).first()
    assert tuple(row) == (None, None, None)


def test_null_keys_make_one_group(spark):
    from eddyflow.operators.custom import user_fold

    rows = spark.createDataFrame([(None, i) for i in range(5)] + [(1, 9)], "k int, i int")
    counted = user_fold(rows, ["k"], ["i"], lambda r: (1,), lambda acc, r: (acc[0] + 1,), "n long", ["i"])
    assert sorted(tuple(r) for r in counted.collect()) == [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5), (9, 1)]
