"""Jobs over population reports (``population_lines``: line_id, line).

A report line is ``<region>;<country>, <population>, <share>``.  The region
is piece 0 of the ``;`` cut; the population is piece 1 of the ``,`` cut of
piece 1.  Reports are read as 32-bit integers by the minimum jobs and as
doubles by the average jobs; lines that do not fit are skipped by the
analytics and kept by the quarantine jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.functions.format import java_string, tuple_line
from eddyflow.functions.parse import to_double, to_int32
from eddyflow.functions.text import java_split, java_trim, piece
from eddyflow.operators.running import final_avg, final_min, running_avg, running_min
from eddyflow.plans import sql as q
from eddyflow.sources.tables import read_table
from eddyflow.sources.text import text_scan
from eddyflow.streaming.sinks import write_lines

TABLE = "population_lines"
_PARSE = {"int": to_int32, "double": to_double}


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE).select("line_id", "line")


def _region_and_value(line: Column, layout: str) -> tuple[Column, Column]:
    parts = java_split(line, ";")
    inner = java_split(piece(parts, 1), ",")
    return java_trim(piece(parts, 0)), _PARSE[layout](java_trim(piece(inner, 1)))


def parse_reports(lines: DataFrame, layout: str, value: str = "population") -> DataFrame:
    """``(line_id, region, <value>)`` for lines that fit ``layout``
    (``"int"`` or ``"double"``)."""
    region, parsed = _region_and_value(F.col("line"), layout)
    return (
        lines.select("line_id", region.alias("region"), parsed.alias(value))
        .where(F.col(value).isNotNull())
    )


def report_rejects(lines: DataFrame) -> DataFrame:
    """``(line_id, layout, line)`` for every layout a line does not fit."""
    checks = [
        F.struct(F.lit(name).alias("layout"), _region_and_value(F.col("line"), name)[1].isNull().alias("bad"))
        for name in ("int", "double")
    ]
    return (
        lines.select("line_id", "line", F.explode(F.array(*checks)).alias("c"))
        .where(F.col("c.bad"))
        .select("line_id", F.col("c.layout").alias("layout"), "line")
    )


# Minimum ---------------------------------------------------------------------

def region_running_min(lines: DataFrame, **kw) -> DataFrame:
    """``(line_id, region, min_population)``: each region's running minimum."""
    reports = parse_reports(lines, "int")
    return running_min(reports, ["region"], ["line_id"], "population", "min_population", **kw).select(
        "line_id", "region", "min_population"
    )


def region_running_min_population_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's rolling minimum integer population after every report."""
    return region_running_min(_lines(spark, folder))


def run_region_running_min_population(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Job: rolling minima of a report file, written as ``(region,min)`` lines."""
    out = region_running_min(text_scan(spark, input_path))
    write_lines(out.orderBy("line_id"), tuple_line("region", "min_population"), output_path)


def region_min_population_final_query(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest well-formed integer population per region."""
    return final_min(parse_reports(_lines(spark, folder), "int"), ["region"], "population", "min_population")


# Average ---------------------------------------------------------------------

def region_running_avg(lines: DataFrame, name: str = "avg_population", **kw) -> DataFrame:
    """``(line_id, region, <name>)``: each region's running mean after every report."""
    reports = parse_reports(lines, "double")
    return running_avg(reports, ["region"], ["line_id"], "population", name, **kw).select(
        "line_id", "region", name
    )


def region_running_avg_population_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's rolling average population (as doubles) after every report."""
    return region_running_avg(_lines(spark, folder))


def run_region_running_avg_population(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Job: rolling averages of a report file, written as ``(region,average)``."""
    out = region_running_avg(text_scan(spark, input_path))
    write_lines(out.orderBy("line_id"), tuple_line("region", "avg_population"), output_path)


def labelled_averages(lines: DataFrame, **kw) -> DataFrame:
    """Rolling averages as named records with a ``region: average`` label."""
    out = region_running_avg(lines, "average", **kw)
    return out.withColumn("label", F.concat("region", F.lit(": "), java_string("average")))


def region_avg_population_labelled_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling averages with ``region: average`` labels in the JVM number format."""
    return labelled_averages(_lines(spark, folder))


def run_region_avg_population_labelled(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Job: labelled rolling averages of a report file, one label per line."""
    out = labelled_averages(text_scan(spark, input_path))
    write_lines(out.orderBy("line_id"), F.col("label"), output_path)


def region_avg_population_final_query(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of all well-formed reports per region, and their number."""
    return final_avg(
        parse_reports(_lines(spark, folder), "double"), ["region"], "population", "avg_population", "reports"
    )


# Quarantine and ingest -------------------------------------------------------

def population_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines failing the integer layout, the decimal layout, or both."""
    return report_rejects(_lines(spark, folder))


def ingest_population_query(spark: SparkSession, folder: str) -> DataFrame:
    """The typed table of (line_id, region, population as double)."""
    return parse_reports(_lines(spark, folder), "double")


def run_ingest_population(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Job: write the typed reports and, with their line_id, the rejected lines."""
    parse_reports(lines, "double").write.parquet(table_path)
    report_rejects(lines).where(F.col("layout") == "double").select("line_id", "line").write.parquet(
        quarantine_path
    )


# Reference SQL -----------------------------------------------------------------

def _report_sql(layout: str) -> str:
    parts = q.jsplit("line", ";")
    inner = q.jsplit(q.piece(parts, 1), ",")
    raw = q.jtrim(q.piece(inner, 1))
    value = q.int32(raw) if layout == "int" else q.decimal(raw)
    return f"SELECT line_id, {q.jtrim(q.piece(parts, 0))} AS region, {value} AS population, line FROM population_lines"


_INT_REPORTS = f"(SELECT * FROM ({_report_sql('int')}) WHERE population IS NOT NULL)"
_DOUBLE_REPORTS = f"(SELECT * FROM ({_report_sql('double')}) WHERE population IS NOT NULL)"

REGION_RUNNING_MIN_POPULATION_SQL = f"""
SELECT line_id, region, min(population) OVER (PARTITION BY region ORDER BY line_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_population
FROM {_INT_REPORTS}
"""

REGION_MIN_POPULATION_FINAL_SQL = f"""
SELECT region, min(population) AS min_population FROM {_INT_REPORTS} GROUP BY region
"""

REGION_RUNNING_AVG_POPULATION_SQL = f"""
SELECT line_id, region, avg(population) OVER (PARTITION BY region ORDER BY line_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_population
FROM {_DOUBLE_REPORTS}
"""

REGION_AVG_POPULATION_FINAL_SQL = f"""
SELECT region, avg(population) AS avg_population, count(*) AS reports FROM {_DOUBLE_REPORTS} GROUP BY region
"""

POPULATION_REJECTS_SQL = f"""
SELECT line_id, 'int' AS layout, line FROM ({_report_sql('int')}) WHERE population IS NULL
UNION ALL
SELECT line_id, 'double' AS layout, line FROM ({_report_sql('double')}) WHERE population IS NULL
"""

INGEST_POPULATION_SQL = f"SELECT line_id, region, population FROM {_DOUBLE_REPORTS}"
