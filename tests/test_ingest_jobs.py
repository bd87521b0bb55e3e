"""Ingest jobs write a typed table and a quarantine that partition the input."""

import os

from pyspark.sql import functions as F

from eddyflow.operators.ingest import SENSOR_READING, write_ingest
from eddyflow.plans import people, population, sensors, topics
from eddyflow.sources.tables import read_table

from helpers import same_rows


def test_population_ingest_job(spark, small, scratch):
    lines = read_table(spark, small, "population_lines").select("line_id", "line")
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    population.run_ingest_population(spark, lines, table, quarantine)
    same_rows(spark.read.parquet(table).toPandas(), population.ingest_population_query(spark, small).toPandas())
    rejected = {r["line_id"] for r in spark.read.parquet(quarantine).collect()}
    kept = {r["line_id"] for r in spark.read.parquet(table).collect()}
    assert not rejected & kept and len(rejected | kept) == lines.count()


def test_topic_ingest_job(spark, small, scratch):
    frame = topics.records(spark, small)
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    topics.run_ingest_topic_events(frame, table, quarantine)
    assert spark.read.parquet(table).count() + spark.read.parquet(quarantine).count() == frame.count()


def test_people_ingest_job(spark, small, scratch):
    ppl, cty = people.people_lines(spark, small), people.country_lines(spark, small)
    paths = [os.path.join(scratch, n) for n in ("p", "c", "q")]
    people.run_ingest_people_countries(ppl, cty, *paths)
    total = sum(spark.read.parquet(p).count() for p in paths)
    assert total == ppl.count() + cty.count()


def test_sensor_ingest_layout_writer(spark, small, scratch):
    lines = sensors.feed(spark, small)
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    keep = ["seq", "arrival_ts", "sensor_id", "gen_ts", "temperature", "event_ms"]
    write_ingest(lines, SENSOR_READING, table, quarantine, keep)
    same_rows(spark.read.parquet(table).toPandas(), sensors.ingest_readings_query(spark, small).toPandas())
    same_rows(spark.read.parquet(quarantine).toPandas(), sensors.sensor_feed_rejects_query(spark, small).toPandas())


def test_existing_output_is_never_replaced(spark, small, scratch):
    lines = read_table(spark, small, "population_lines").select("line_id", "line")
    table = os.path.join(scratch, "t")
    spark.range(1).write.parquet(table)
    try:
        population.run_ingest_population(spark, lines, table, os.path.join(scratch, "q"))
        raised = False
    except Exception:
        raised = True
    assert raised
    assert spark.read.parquet(table).count() == 1
