"""Jobs over region list lines (``group_lines``: line_id, feed, line).

Two feeds, ``feed-a`` and ``feed-b``, deliver lines
``<region>;<member>, <member>, ...``.  The jobs explode lists into members,
count members (rolling and final), merge the two feeds, map both feeds into
one (region, list) shape and quarantine lines without a member list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.functions.format import tuple_line
from eddyflow.operators.blocks import connected_blocks
from eddyflow.operators.lists import explode_members, list_line_rejects, region_lists
from eddyflow.operators.running import final_count, running_count
from eddyflow.plans import sql as q
from eddyflow.sources.tables import read_table
from eddyflow.sources.text import text_scan
from eddyflow.streaming.sinks import write_lines

TABLE = "group_lines"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE).select("line_id", "feed", "line")


def _feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return _lines(spark, folder).where(F.col("feed") == feed)


# Members ---------------------------------------------------------------------

def member_explode(lines: DataFrame) -> DataFrame:
    """``(line_id, pos, member)`` for every listed member."""
    return explode_members(lines.select("line_id", "line")).select("line_id", "pos", "member")


def group_member_explode_query(spark: SparkSession, folder: str) -> DataFrame:
    """Members of the first feed's lines, one row per listed member."""
    return member_explode(_feed(spark, folder, "feed-a"))


def run_group_member_explode(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Job: read a list file one record per line, write each member as a line."""
    members = member_explode(text_scan(spark, input_path))
    write_lines(members, F.col("member"), output_path)


def member_running_count(lines: DataFrame, **kw) -> DataFrame:
    """Rolling count of each member, in (line_id, pos) order."""
    members = member_explode(lines)
    return running_count(members, ["member"], ["line_id", "pos"], "count", **kw).select(
        "line_id", "pos", "member", "count"
    )


def member_running_count_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling count of each member over both feeds, one row per listed member."""
    return member_running_count(_lines(spark, folder))


def run_member_running_count(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Job: rolling member counts of a list file, written as ``(member,count)``."""
    counts = member_running_count(text_scan(spark, input_path))
    write_lines(counts.orderBy("line_id", "pos"), tuple_line("member", "count"), output_path)


def member_count_final_query(spark: SparkSession, folder: str) -> DataFrame:
    """Total number of times each member is listed."""
    return final_count(member_explode(_lines(spark, folder)), ["member"], "count")


# Feed merges -------------------------------------------------------------------

def union_group_feeds(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Bag union of two list feeds, exploded into members (duplicates kept)."""
    merged = feed_a.select("feed", "line_id", "line").unionByName(feed_b.select("feed", "line_id", "line"))
    return explode_members(merged).select("feed", "line_id", "pos", "member")


def union_group_feeds_query(spark: SparkSession, folder: str) -> DataFrame:
    """Members of both feeds merged, duplicates kept: ``(feed, line_id, pos, member)``."""
    return union_group_feeds(_feed(spark, folder, "feed-a"), _feed(spark, folder, "feed-b"))


def run_union_group_feeds(spark: SparkSession, input_a: str, input_b: str, output_path: str) -> None:
    """Job: two list files as two sources, merged members written as lines."""
    a = text_scan(spark, input_a).withColumn("feed", F.lit("feed-a"))
    b = text_scan(spark, input_b).withColumn("feed", F.lit("feed-b"))
    write_lines(union_group_feeds(a, b), F.col("member"), output_path)


def co_map_group_feeds(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Map each feed with its own function into one (region, list) shape.

    Both functions give the trimmed region and the trimmed, unsplit list; they
    are kept separate because the two feeds are separate sources.
    """
    def map_a(df: DataFrame) -> DataFrame:
        return region_lists(df.select("line_id", "feed", "line")).select("line_id", "feed", "region", "members")

    def map_b(df: DataFrame) -> DataFrame:
        return region_lists(df.select("line_id", "feed", "line")).select("line_id", "feed", "region", "members")

    return map_a(feed_a).unionByName(map_b(feed_b))


def co_map_group_feeds_query(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds mapped to ``(line_id, feed, region, members)``, the list unsplit."""
    return co_map_group_feeds(_feed(spark, folder, "feed-a"), _feed(spark, folder, "feed-b"))


def run_co_map_group_feeds(spark: SparkSession, input_a: str, input_b: str, output_path: str) -> None:
    """Job: two list files mapped to ``(region,members)`` lines."""
    a = text_scan(spark, input_a).withColumn("feed", F.lit("feed-a"))
    b = text_scan(spark, input_b).withColumn("feed", F.lit("feed-b"))
    write_lines(co_map_group_feeds(a, b), tuple_line("region", "members"), output_path)


def group_line_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that carry no member list."""
    return list_line_rejects(_lines(spark, folder)).select("line_id", "feed", "line")


# Blocks of countries --------------------------------------------------------------------

def country_blocks(lines: DataFrame) -> DataFrame:
    """``country, block, block_size``: countries that lists connect, whatever region they name.

    A block is called after its smallest country.
    """
    members = member_explode(lines).where("member != ''")
    # Equal lists connect the same countries, so one of them is enough.
    lists = members.groupBy("line_id").agg(F.array_sort(F.collect_set("member")).alias("members"))
    lists = lists.groupBy("members").agg(F.min("line_id").alias("line_id"))
    blocks = connected_blocks(lists.select("line_id", F.explode("members").alias("member")), "line_id", "member")
    sizes = blocks.groupBy("block").agg(F.count("*").alias("block_size"))
    return blocks.join(sizes, "block").select(F.col("name").alias("country"), "block", "block_size")


def country_blocks_query(spark: SparkSession, folder: str) -> DataFrame:
    """Which countries belong together by the lists of both feeds."""
    return country_blocks(_lines(spark, folder))


# Reference SQL -----------------------------------------------------------------

_PARTS = q.jsplit("line", ";")
_MEMBER_ROWS = f"""
    SELECT line_id, feed, (u.pos - 1)::INTEGER AS pos, {q.jtrim('u.m')} AS member
    FROM (SELECT line_id, feed, {q.jsplit(q.piece(_PARTS, 1), ',')} AS ms FROM group_lines) t,
         LATERAL (SELECT unnest(ms) AS m, generate_subscripts(ms, 1) AS pos) u
"""

GROUP_MEMBER_EXPLODE_SQL = f"""
SELECT line_id, pos, member FROM ({_MEMBER_ROWS}) WHERE feed = 'feed-a'
"""

MEMBER_RUNNING_COUNT_SQL = f"""
SELECT line_id, pos, member,
       count(*) OVER (PARTITION BY member ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM ({_MEMBER_ROWS})
"""

MEMBER_COUNT_FINAL_SQL = f"""
SELECT member, count(*) AS count FROM ({_MEMBER_ROWS}) GROUP BY member
"""

UNION_GROUP_FEEDS_SQL = f"""
SELECT feed, line_id, pos, member FROM ({_MEMBER_ROWS}) WHERE feed IN ('feed-a', 'feed-b')
"""

CO_MAP_GROUP_FEEDS_SQL = f"""
SELECT line_id, feed, {q.jtrim(q.piece('p', 0))} AS region, {q.jtrim(q.piece('p', 1))} AS members
FROM (SELECT line_id, feed, {_PARTS} AS p FROM group_lines)
WHERE {q.piece('p', 1)} IS NOT NULL AND feed IN ('feed-a', 'feed-b')
"""

GROUP_LINE_REJECTS_SQL = f"""
SELECT line_id, feed, line FROM group_lines WHERE {q.piece(_PARTS, 1)} IS NULL
"""

COUNTRY_BLOCKS_SQL = f"""
WITH RECURSIVE members AS (
    SELECT DISTINCT line_id, member FROM ({_MEMBER_ROWS}) WHERE member <> ''
), links AS (
    SELECT DISTINCT a.member AS a, b.member AS b FROM members AS a JOIN members AS b USING (line_id)
), reached(a, b) AS (
    SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached AS r JOIN links AS l ON r.b = l.a
), blocks AS (
    SELECT a AS country, min(b) AS block FROM reached GROUP BY a
)
SELECT country, block, count(*) OVER (PARTITION BY block) AS block_size FROM blocks
"""
