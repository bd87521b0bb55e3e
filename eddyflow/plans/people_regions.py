"""People labelled with country names and counted by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.operators.lists import explode_members, region_lists
from eddyflow.operators.scan import Agg, running
from eddyflow.plans import groups
from eddyflow.plans import people as feeds
from eddyflow.plans import sql as q
from eddyflow.sources.tables import read_table


def people_latest_country(people: DataFrame, countries: DataFrame) -> DataFrame:
    """``(seq, arrival_ts, country_id, person, country)`` for every person.

    ``country`` is the name last announced for the id when the person arrives,
    or null.  Both feeds form one sequence for each id, along which the latest
    announcement is a running maximum; so an id with very many people is spread
    over several tasks.
    """
    name = F.struct("arrival_ts", "seq", "name")
    announced = countries.select(
        "country_id", "arrival_ts", F.lit(0).alias("is_person"), "seq", F.lit(None).cast("string").alias("person"),
        name.alias("announced"),
    )
    seen = people.select(
        "country_id", "arrival_ts", F.lit(1).alias("is_person"), "seq", F.col("name").alias("person"),
        F.lit(None).cast(announced.schema["announced"].dataType).alias("announced"),
    )
    order = ["arrival_ts", "is_person", "seq"]
    latest = running(announced.unionByName(seen), ["country_id"], order, [Agg("latest", "max", F.col("announced"))])
    return latest.where(F.col("is_person") == 1).select(
        "seq", "arrival_ts", "country_id", "person", F.col("latest.name").alias("country")
    )


def people_latest_country_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every person with the country name last announced for their country id."""
    return people_latest_country(
        feeds.people(feeds.people_lines(spark, folder)), feeds.countries(feeds.country_lines(spark, folder))
    )


def people_per_region(people: DataFrame, countries: DataFrame, lists: DataFrame) -> DataFrame:
    """``(region, countries, people)`` for regions that list a person's country.

    People are counted by country before they meet the region lists.
    """
    names = countries.groupBy("country_id").agg(F.max_by("name", F.struct("arrival_ts", "seq")).alias("name"))
    counted = people.groupBy("country_id").agg(F.count("*").alias("people"))
    by_name = counted.join(names, "country_id").groupBy(F.lower("name").alias("member")).agg(F.sum("people").alias("people"))
    regions = region_lists(lists).select("line_id", F.lower("region").alias("region"))
    members = explode_members(lists).select("line_id", F.lower("member").alias("member")).where(F.col("member") != "")
    listed = regions.join(members, "line_id").select("region", "member").distinct()
    return listed.join(by_name, "member").groupBy("region").agg(
        F.count("*").alias("countries"), F.sum("people").alias("people")
    )


def people_per_region_query(spark: SparkSession, folder: str) -> DataFrame:
    """People seen per region, by the latest name of their country id."""
    return people_per_region(
        feeds.people(feeds.people_lines(spark, folder)),
        feeds.countries(feeds.country_lines(spark, folder)),
        read_table(spark, folder, groups.TABLE).select("line_id", "line"),
    )


# Reference SQL -----------------------------------------------------------------------

_PIECES = q.jsplit("line", ",")
_COUNTRIES = f"""
(SELECT * FROM (SELECT DISTINCT seq, arrival_ts, {q.int32(q.piece(_PIECES, 0))} AS country_id,
                       {q.jtrim(q.piece(_PIECES, 1))} AS name FROM country_feed)
 WHERE country_id IS NOT NULL AND name IS NOT NULL)
"""
_PEOPLE = f"""
(SELECT * FROM (SELECT seq, arrival_ts, {q.int32(q.jtrim(q.piece(_PIECES, 2)))} AS country_id,
                       {q.jtrim(q.piece(_PIECES, 1))} AS person FROM people_feed)
 WHERE country_id IS NOT NULL AND person IS NOT NULL)
"""

PEOPLE_LATEST_COUNTRY_SQL = f"""
SELECT p.seq, p.arrival_ts, p.country_id, p.person, c.name AS country
FROM {_PEOPLE} p ASOF LEFT JOIN
     (SELECT country_id, arrival_ts, arg_max(name, seq) AS name FROM {_COUNTRIES} GROUP BY ALL) c
  ON p.country_id = c.country_id AND p.arrival_ts >= c.arrival_ts
"""

_LISTS = q.jsplit("line", ";")
PEOPLE_PER_REGION_SQL = f"""
WITH named AS (SELECT country_id, lower(arg_max(name, (arrival_ts, seq))) AS name FROM {_COUNTRIES} GROUP BY country_id),
listed AS (SELECT DISTINCT lower({q.jtrim(q.piece(_LISTS, 0))}) AS region,
                  lower({q.jtrim('m')}) AS name
           FROM (SELECT line, unnest({q.jsplit(q.piece(_LISTS, 1), ',')}) AS m FROM group_lines))
SELECT region, count(DISTINCT name) AS countries, count(*) AS people
FROM {_PEOPLE} JOIN named USING (country_id) JOIN listed USING (name)
WHERE name <> '' GROUP BY region
"""
