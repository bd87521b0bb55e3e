"""Loading the sensor feed all or nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddyflow.operators.ingest import SENSOR_READING, accepted, rejected
from eddyflow.session import run_folder
from eddyflow.sources.tables import read_table


class BadLineError(ValueError):
    """A line that doesn't fit its layout: ``seq`` and ``line`` as given."""

    def __init__(self, seq: int, line: str):
        super().__init__(f"line {seq} is no reading: {line!r}")
        self.seq, self.line = seq, line


def load_readings(lines: DataFrame, table: str) -> None:
    """Write all ``lines`` as typed readings to ``table``.

    If a line isn't a reading, nothing is written and ``BadLineError`` names the
    first such line in arrival order.
    """
    bad = rejected(lines, SENSOR_READING).orderBy("arrival_ts", "seq").select("seq", "line").first()
    if bad:
        raise BadLineError(*bad)
    accepted(lines, SENSOR_READING).drop("line").write.parquet(table)


def strict_ingest_readings_query(spark: SparkSession, folder: str) -> DataFrame:
    """What a strict load of the sensor feed came to: one row."""
    table = run_folder(spark, "strict_readings")
    try:
        load_readings(read_table(spark, folder, "sensor_feed").select("seq", "arrival_ts", "line"), table)
        outcome = ("loaded", spark.read.parquet(table).count(), None, None)
    except BadLineError as error:
        outcome = ("failed", 0, error.seq, error.line)
    return spark.createDataFrame([outcome], "status string, readings_written long, bad_seq long, bad_line string")
