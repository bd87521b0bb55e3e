"""Rolling values of the text, region list and population feeds as streams.

Each query replays its feed in order, restarts the job between deliveries and
returns the table that the job wrote: one row for every occurrence or report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddyflow.functions.format import tuple_line
from eddyflow.functions.parse import to_double
from eddyflow.functions.text import java_split, java_trim, piece
from eddyflow.operators.words import tokenize
from eddyflow.plans import groups, population
from eddyflow.plans import sql as q
from eddyflow.plans import text as text_plans
from eddyflow.sources.tables import read_table
from eddyflow.streaming.jobs import run
from eddyflow.streaming.replay import ROWS_PER_HELD_DELIVERY, replayed
from eddyflow.streaming.rolling import folding, rolling_stream, updated_stream
from eddyflow.streaming.sinks import fan_out, write_batch_lines, write_batch_parquet


def run_rolling(rows: DataFrame, folder: str, text: Column | None = None) -> StreamingQuery:
    """Write a rolling stream to ``folder/table`` and, given ``text``, as lines
    to ``folder/text``, until nothing is left to read."""
    sinks = [lambda batch, i: write_batch_parquet(batch, f"{folder}/table", i)]
    if text is not None:
        sinks.append(lambda batch, i: write_batch_lines(batch, text, f"{folder}/text", i))
    return run(rows, f"{folder}/checkpoint", foreach_batch=fan_out(*sinks), available_now=True)


def _replay(feed: DataFrame, job: Callable[[DataFrame], DataFrame], name: str, text: Column | None = None) -> DataFrame:

    def start(stream: DataFrame, folder: str) -> StreamingQuery:
        return run_rolling(job(stream), folder, text)

    folder = replayed(feed, ["line_id"], name, start, rows_per_delivery=ROWS_PER_HELD_DELIVERY)
    schema = job(feed).schema
    return feed.sparkSession.read.schema(schema).parquet(f"{folder}/table").select(*schema.names)


# Counts and minima ---------------------------------------------------------------

def word_counts(lines: DataFrame) -> DataFrame:
    """``(line_id, pos, token, count)``: each token's occurrences so far."""
    tokens = tokenize(lines, "line", ["line_id"]).withColumn("one", F.lit(1).cast("long"))
    return rolling_stream(tokens, "token", "one", ["line_id", "pos"], "sum", "count")


def word_running_count_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling count of each word of the text files, one row for every occurrence."""
    lines = read_table(spark, folder, "text_lines").select("line_id", "line")
    return _replay(lines, word_counts, "word_running_count", tuple_line("token", "count"))


def member_counts(lines: DataFrame) -> DataFrame:
    """``(line_id, pos, member, count)``: how often each member was listed so far."""
    members = groups.member_explode(lines).withColumn("one", F.lit(1).cast("long"))
    return rolling_stream(members, "member", "one", ["line_id", "pos"], "sum", "count")


def member_running_count_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling count of each member of both region list feeds."""
    lines = read_table(spark, folder, groups.TABLE).select("line_id", "line")
    return _replay(lines, member_counts, "member_running_count", tuple_line("member", "count"))


def region_minima(lines: DataFrame) -> DataFrame:
    """``(line_id, region, min_population)`` after every report."""
    reports = population.parse_reports(lines, "int")
    return rolling_stream(reports, "region", "population", ["line_id"], "min", "min_population")


def region_running_min_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's smallest reported population so far, one row for every report."""
    lines = read_table(spark, folder, population.TABLE).select("line_id", "line")
    return _replay(lines, region_minima, "region_running_min", tuple_line("region", "min_population"))


# User functions --------------------------------------------------------------------

def first_report(row: dict) -> tuple:
    return row["population"], 1


def add_report(so_far: tuple, row: dict) -> tuple:
    return so_far[0] + row["population"], so_far[1] + 1


def region_folds(lines: DataFrame) -> DataFrame:
    """``(line_id, region, population_sum, reports, avg_population)`` by a user's fold."""
    accumulator = "population_sum double, reports long"
    fold = folding(["population_sum", "reports"], first_report, add_report)
    folded = updated_stream(population.parse_reports(lines, "double"), "region", ["line_id"], fold, accumulator, accumulator)
    return folded.withColumn("avg_population", F.col("population_sum") / F.col("reports"))


def user_fold_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Average population of each region after every report, by a user's fold."""
    lines = read_table(spark, folder, population.TABLE).select("line_id", "line")
    return _replay(lines, region_folds, "region_folds")


def country_reports(lines: DataFrame) -> DataFrame:
    """``(line_id, region, country, population)`` of lines with a decimal population."""
    parts = java_split(F.col("line"), ";")
    inner = java_split(piece(parts, 1), ",")
    return lines.select(
        "line_id",
        java_trim(piece(parts, 0)).alias("region"),
        java_trim(piece(inner, 0)).alias("country"),
        to_double(java_trim(piece(inner, 1))).alias("population"),
    ).where(F.col("population").isNotNull())


def replace_country(state: dict, row: dict) -> tuple:
    """Count the report and let it replace its country's earlier one."""
    state["reports"] = state.get("reports", 0) + 1
    latest = state.setdefault("latest", {})
    latest[row["country"]] = row["population"]
    return state["reports"], len(latest), float(sum(latest.values()))


def current_populations(lines: DataFrame) -> DataFrame:
    """``(line_id, region, reports, countries, total_population)`` after every report."""
    return updated_stream(
        country_reports(lines),
        "region",
        ["line_id"],
        replace_country,
        "reports long, latest map<string, double>",
        "reports long, countries long, total_population double",
    )


def region_current_population_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's total of its countries' latest populations after every report."""
    lines = read_table(spark, folder, population.TABLE).select("line_id", "line")
    return _replay(lines, current_populations, "region_current_population")


# Reference SQL -----------------------------------------------------------------------

WORD_RUNNING_COUNT_STREAM_SQL = text_plans.WORD_COUNT_SQL
MEMBER_RUNNING_COUNT_STREAM_SQL = groups.MEMBER_RUNNING_COUNT_SQL
REGION_RUNNING_MIN_STREAM_SQL = population.REGION_RUNNING_MIN_POPULATION_SQL

_PARTS = q.jsplit("line", ";")
_INNER = q.jsplit(q.piece(_PARTS, 1), ",")
_REPORTS = f"""
(SELECT * FROM (SELECT line_id, {q.jtrim(q.piece(_PARTS, 0))} AS region, {q.jtrim(q.piece(_INNER, 0))} AS country,
                       {q.decimal(q.jtrim(q.piece(_INNER, 1)))} AS population FROM population_lines)
 WHERE population IS NOT NULL)
"""

USER_FOLD_STREAM_SQL = f"""
SELECT line_id, region, sum(population) OVER w AS population_sum, count(*) OVER w AS reports,
       avg(population) OVER w AS avg_population
FROM {_REPORTS}
WINDOW w AS (PARTITION BY region ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

REGION_CURRENT_POPULATION_SQL = f"""
SELECT line_id, region, count(*) OVER w AS reports,
       count(*) FILTER (earlier IS NULL) OVER w AS countries,
       sum(population - coalesce(earlier, 0)) OVER w AS total_population
FROM (SELECT *, lag(population) OVER (PARTITION BY region, country ORDER BY line_id) AS earlier FROM {_REPORTS})
WINDOW w AS (PARTITION BY region ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
