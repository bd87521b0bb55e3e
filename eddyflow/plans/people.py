"""Jobs over the people and country feeds (``people_feed``, ``country_feed``:
seq, arrival_ts, line).

A country line is ``<country_id>,<country>`` and a people line
``<person_id>,<name>,<country_id>``.  The two feeds are joined on country id
inside shared arrival-time windows; lines that cannot be parsed are
quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.functions.format import tuple_line
from eddyflow.operators.ingest import COUNTRY_LINE, PEOPLE_LINE, accepted, rejected
from eddyflow.operators.joins import window_join
from eddyflow.plans import sql as q
from eddyflow.sources.tables import read_table
from eddyflow.streaming.sinks import write_lines


def people_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw people feed ``(seq, arrival_ts, line)``."""
    return read_table(spark, folder, "people_feed").select("seq", "arrival_ts", "line")


def country_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw country feed ``(seq, arrival_ts, line)``."""
    return read_table(spark, folder, "country_feed").select("seq", "arrival_ts", "line")


def people(lines: DataFrame) -> DataFrame:
    """``(seq, arrival_ts, country_id, name)`` of parsable people lines."""
    return accepted(lines, PEOPLE_LINE).select("seq", "arrival_ts", "country_id", "name")


def countries(lines: DataFrame) -> DataFrame:
    """``(seq, arrival_ts, country_id, name)`` of parsable country lines."""
    return accepted(lines, COUNTRY_LINE).select("seq", "arrival_ts", "country_id", "name")


def people_country_join(people_df: DataFrame, country_df: DataFrame, size, slide=None) -> DataFrame:
    """Pairs of a country row and a people row with the same country id in the
    same arrival-time window: ``(window_start, window_end, country_id, person,
    country)``."""
    joined = window_join(
        country_df.select("country_id", "arrival_ts", F.col("name").alias("country")),
        people_df.select("country_id", "arrival_ts", F.col("name").alias("person")),
        "country_id",
        "arrival_ts",
        size,
        slide,
    )
    return joined.select(
        "window_start", "window_end", "country_id", F.col("r_person").alias("person"), F.col("l_country").alias("country")
    )


def people_country_window_join_query(spark: SparkSession, folder: str) -> DataFrame:
    """Join inside 1-second windows that start every 2 seconds."""
    return people_country_join(
        people(people_lines(spark, folder)), countries(country_lines(spark, folder)), "1 second", "2 seconds"
    )


def people_country_tumbling_join_query(spark: SparkSession, folder: str) -> DataFrame:
    """Join inside 1-second tumbling windows."""
    return people_country_join(people(people_lines(spark, folder)), countries(country_lines(spark, folder)), "1 second")


def run_people_country_join(
    spark: SparkSession, people_df: DataFrame, country_df: DataFrame, output_path: str | None, size, slide=None
) -> DataFrame:
    """Job: the windowed join, written as ``(country_id,person,country)`` lines
    when an output path is given."""
    out = people_country_join(people(people_df), countries(country_df), size, slide)
    if output_path:
        write_lines(out, tuple_line("country_id", "person", "country"), output_path)
    return out


def ingest_people_countries(people_df: DataFrame, country_df: DataFrame) -> DataFrame:
    """Typed rows of both feeds tagged ``people`` or ``country``."""
    return (
        people(people_df).select(F.lit("people").alias("feed"), "seq", "arrival_ts", "country_id", "name")
        .unionByName(
            countries(country_df).select(F.lit("country").alias("feed"), "seq", "arrival_ts", "country_id", "name")
        )
    )


def ingest_people_countries_query(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``(feed, seq, arrival_ts, country_id, name)`` rows of both feeds."""
    return ingest_people_countries(people_lines(spark, folder), country_lines(spark, folder))


def join_feed_rejects(people_df: DataFrame, country_df: DataFrame) -> DataFrame:
    """Lines of either feed that the join cannot parse, tagged by feed."""
    return (
        rejected(people_df, PEOPLE_LINE).select(F.lit("people").alias("feed"), "seq", "line")
        .unionByName(rejected(country_df, COUNTRY_LINE).select(F.lit("country").alias("feed"), "seq", "line"))
    )


def join_feed_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    """People and country lines that the join cannot parse."""
    return join_feed_rejects(people_lines(spark, folder), country_lines(spark, folder))


def run_ingest_people_countries(
    people_df: DataFrame, country_df: DataFrame, people_path: str, country_path: str, quarantine_path: str
) -> None:
    """Job: write typed people and country rows and the quarantine as parquet."""
    people(people_df).write.parquet(people_path)
    countries(country_df).write.parquet(country_path)
    join_feed_rejects(people_df, country_df).write.parquet(quarantine_path)


# Reference SQL ------------------------------------------------------------------------

_C = q.jsplit("line", ",")
_COUNTRIES = f"""
(SELECT seq, arrival_ts, line, {q.int32(q.piece('p', 0))} AS country_id, {q.jtrim(q.piece('p', 1))} AS name
 FROM (SELECT *, {_C} AS p FROM country_feed))
"""
_PEOPLE = f"""
(SELECT seq, arrival_ts, line, {q.int32(q.jtrim(q.piece('p', 2)))} AS country_id, {q.jtrim(q.piece('p', 1))} AS name
 FROM (SELECT *, {_C} AS p FROM people_feed))
"""

INGEST_PEOPLE_COUNTRIES_SQL = f"""
SELECT 'people' AS feed, seq, arrival_ts, country_id, name FROM {_PEOPLE} WHERE country_id IS NOT NULL AND name IS NOT NULL
UNION ALL
SELECT 'country' AS feed, seq, arrival_ts, country_id, name FROM {_COUNTRIES} WHERE country_id IS NOT NULL AND name IS NOT NULL
"""

JOIN_FEED_REJECTS_SQL = f"""
SELECT 'people' AS feed, seq, line FROM {_PEOPLE} WHERE country_id IS NULL OR name IS NULL
UNION ALL
SELECT 'country' AS feed, seq, line FROM {_COUNTRIES} WHERE country_id IS NULL OR name IS NULL
"""


def _join_sql(size_us: int, slide_us: int) -> str:
    return f"""
SELECT {q.ts_from_us('c.k * ' + str(slide_us))} AS window_start, {q.ts_from_us('c.k * ' + str(slide_us) + ' + ' + str(size_us))} AS window_end,
       c.country_id, p.name AS person, c.name AS country
FROM (SELECT *, epoch_us(arrival_ts) // {slide_us} AS k FROM {_COUNTRIES}
      WHERE country_id IS NOT NULL AND name IS NOT NULL AND epoch_us(arrival_ts) % {slide_us} < {size_us}) c
JOIN (SELECT *, epoch_us(arrival_ts) // {slide_us} AS k FROM {_PEOPLE}
      WHERE country_id IS NOT NULL AND name IS NOT NULL AND epoch_us(arrival_ts) % {slide_us} < {size_us}) p
  ON c.country_id = p.country_id AND c.k = p.k
"""


PEOPLE_COUNTRY_WINDOW_JOIN_SQL = _join_sql(1_000_000, 2_000_000)
PEOPLE_COUNTRY_TUMBLING_JOIN_SQL = _join_sql(1_000_000, 1_000_000)
