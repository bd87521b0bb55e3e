"""How long each device spends in each state that it reports."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eddyflow.operators.sql_functions import register_keyed_function
from eddyflow.plans import topics

DEVICE_STATE_TIMES = """
SELECT * FROM device_state_times(TABLE(SELECT * FROM {reports}), 'id', 'at, topic, partition, offset')
"""


class StateTimes:
    """Adds up the time from each report of a state to the next report, whatever it names."""

    def __init__(self) -> None:
        self.times: dict[str, list[int]] = {}
        self.state, self.since = None, 0

    def row(self, row: Row) -> None:
        if self.state is not None:
            self.times[self.state][1] += row["at"] - self.since
        self.state, self.since = row["state"], row["at"]
        self.times.setdefault(self.state, [0, 0])[0] += 1

    def results(self) -> Iterator[tuple[str, int, float]]:
        for state, (reports, micros) in self.times.items():
            yield state, reports, micros / 1_000_000


def state_reports(records: DataFrame) -> DataFrame:
    """Records whose metadata is a JSON object with a text field ``state``."""
    state = F.expr("try_variant_get(try_parse_json(metadata), '$.state', 'variant')")
    named = topics.parse_events(records).withColumn("found", state).where("schema_of_variant(found) = 'STRING'")
    return named.select(
        "id", F.expr("variant_get(found, '$', 'string')").alias("state"), F.unix_micros("timestamp").alias("at"), "topic", "partition", "offset"
    )


def device_state_times(records: DataFrame) -> DataFrame:
    """``id, state, reports, seconds``; a device's last report adds no time."""
    spark = records.sparkSession
    register_keyed_function(spark, "device_state_times", StateTimes, "state string, reports long, seconds double")
    return spark.sql(DEVICE_STATE_TIMES, reports=state_reports(records))


def device_state_times_query(spark: SparkSession, folder: str) -> DataFrame:
    """Time of every device in every state."""
    return device_state_times(topics.records(spark, folder))


DEVICE_STATE_TIMES_SQL = f"""
WITH reports AS (
    SELECT id, json_extract_string(metadata, '$.state') AS state, epoch_us(record_ts) AS t, topic, partition_id, record_offset
    FROM {topics._EVENTS}
    WHERE json_valid(metadata) AND json_type(CASE WHEN json_valid(metadata) THEN metadata END, '$.state') = 'VARCHAR'
), lasting AS (
    SELECT *, lead(t) OVER (PARTITION BY id ORDER BY t, topic, partition_id, record_offset) - t AS us FROM reports
)
SELECT id, state, count(*) AS reports, coalesce(sum(us), 0)::DOUBLE / 1000000 AS seconds FROM lasting GROUP BY id, state
"""
