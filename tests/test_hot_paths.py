"""Scan-based jobs over many chunks, so that keys carry values from one to the next."""

import os

import pytest

from eddyflow.plans import groups, population, sensors, text
from eddyflow.sources.tables import read_table

from conftest import duck
from helpers import same_rows

CHUNKS = 9


def sensor_lines(spark, folder):
    return sensors.feed(spark, folder)


CASES = [
    ("SENSOR_RUNNING_AVG", lambda s, f: sensors.sensor_running_avg(sensors.readings(sensor_lines(s, f)), chunks=CHUNKS)),
    ("SENSOR_RUNNING_MIN", lambda s, f: sensors.sensor_running_min(sensors.readings(sensor_lines(s, f)), chunks=CHUNKS)),
    ("COUNT_TRIGGER_SUM", lambda s, f: sensors.count_trigger_sum(sensors.readings(sensor_lines(s, f)), chunks=CHUNKS)),
    ("KEYED_COUNT_TRIGGER_SUM", lambda s, f: sensors.keyed_count_trigger_sum(sensors.readings(sensor_lines(s, f)), chunks=CHUNKS)),
    ("SENSOR_COUNT_BATCHES", lambda s, f: sensors.sensor_count_batches(sensors.readings(sensor_lines(s, f)), chunks=CHUNKS)),
    ("SESSION_SUM", lambda s, f: sensors.session_sum(sensors.readings(sensor_lines(s, f)), chunks=CHUNKS)),
    ("SENSOR_SESSION_SUM", lambda s, f: sensors.sensor_session_sum(sensors.readings(sensor_lines(s, f)), chunks=CHUNKS)),
    ("TUMBLING_EVENT_SUM", lambda s, f: sensors.tumbling_event_sum(sensor_lines(s, f), chunks=CHUNKS)),
    ("SLIDING_EVENT_SUM", lambda s, f: sensors.sliding_event_sum(sensor_lines(s, f), chunks=CHUNKS)),
    ("LATE_READINGS", lambda s, f: sensors.late_readings(sensor_lines(s, f), chunks=CHUNKS)),
    ("WORD_COUNT", lambda s, f: text.word_count(read_table(s, f, "text_lines"), chunks=CHUNKS)),
    ("MEMBER_RUNNING_COUNT", lambda s, f: groups.member_running_count(read_table(s, f, "group_lines"), chunks=5)),
    ("REGION_RUNNING_MIN_POPULATION", lambda s, f: population.region_running_min(read_table(s, f, "population_lines"), chunks=3)),
    ("REGION_RUNNING_AVG_POPULATION", lambda s, f: population.region_running_avg(read_table(s, f, "population_lines"), chunks=3)),
]

MODULE_OF = {
    "WORD_COUNT": text,
    "MEMBER_RUNNING_COUNT": groups,
    "REGION_RUNNING_MIN_POPULATION": population,
    "REGION_RUNNING_AVG_POPULATION": population,
}


@pytest.mark.parametrize("sql_name,job", CASES, ids=[c[0].lower() for c in CASES])
def test_hot_key_path_matches_reference_sql(spark, small, sql_name, job):
    got = job(spark, small).toPandas()
    sql = getattr(MODULE_OF.get(sql_name, sensors), f"{sql_name}_SQL")
    same_rows(got, duck(small).execute(sql).df())
