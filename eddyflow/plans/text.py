"""Jobs over text files (``text_lines``: line_id, file, line_no, line).

Each line is one record.  The jobs keep long records, upper-case long ones,
tokenize lines into lower-case words and count words, rolling and final.  The
``run_*`` jobs read text files themselves (``sources.text.text_scan``) and
write text lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyflow.functions.format import tuple_line
from eddyflow.operators.custom import user_flat_map
from eddyflow.operators.running import final_count, running_count
from eddyflow.operators.words import long_records, tokenize, upper_long
from eddyflow.plans import sql as q
from eddyflow.sources.tables import read_table
from eddyflow.sources.text import text_scan
from eddyflow.streaming.sinks import write_lines

TABLE = "text_lines"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE).select("line_id", "file", "line_no", "line")


# Record filters ----------------------------------------------------------------

def long_word_filter(lines: DataFrame) -> DataFrame:
    """``(line_id, file, line_no, word)`` of records longer than three units."""
    return long_records(lines, "line", 3).select("line_id", "file", "line_no", F.col("line").alias("word"))


def long_word_filter_query(spark: SparkSession, folder: str) -> DataFrame:
    """Records longer than three UTF-16 units, untrimmed and unchanged."""
    return long_word_filter(_lines(spark, folder))


def run_long_word_filter(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Job: keep the long records of text files, one per output line."""
    out = long_word_filter(text_scan(spark, input_path))
    write_lines(out, F.col("word"), output_path)


def long_word_upper(lines: DataFrame) -> DataFrame:
    """Long records, upper-cased when their trimmed text exceeds five units."""
    kept = long_records(lines, "line", 3)
    return upper_long(kept, "line", "word", 5).select("line_id", "file", "line_no", "word")


def long_word_upper_query(spark: SparkSession, folder: str) -> DataFrame:
    """Long records, upper-cased when their trimmed text exceeds five units."""
    return long_word_upper(_lines(spark, folder))


def run_long_word_upper(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Job: long records of text files, long ones upper-cased, one per line."""
    out = long_word_upper(text_scan(spark, input_path))
    write_lines(out, F.col("word"), output_path)


# Tokens and counts ---------------------------------------------------------------

def tokenize_lines(lines: DataFrame) -> DataFrame:
    """``(line_id, pos, token)`` for every lower-case word token."""
    return tokenize(lines.select("line_id", "line"), "line", ["line_id"])


def tokenize_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, pos, token)`` for every lower-case word token."""
    return tokenize_lines(_lines(spark, folder))


def word_count(lines: DataFrame, **kw) -> DataFrame:
    """Rolling count of each token at every occurrence, in (line_id, pos) order."""
    return running_count(tokenize_lines(lines), ["token"], ["line_id", "pos"], "count", **kw).select(
        "line_id", "pos", "token", "count"
    )


def word_count_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling count of each token at every occurrence, in line and position order."""
    return word_count(_lines(spark, folder))


def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Job: rolling word counts of text files, written as ``(token,count)``."""
    out = word_count(text_scan(spark, input_path))
    write_lines(out.orderBy("line_id", "pos"), tuple_line("token", "count"), output_path)


def word_count_final(lines: DataFrame) -> DataFrame:
    """``(token, count)``: total occurrences of each token."""
    return final_count(tokenize_lines(lines), ["token"], "count")


def word_count_final_query(spark: SparkSession, folder: str) -> DataFrame:
    """Total occurrences of each token."""
    return word_count_final(_lines(spark, folder))


# A user tokenizer: lower-case, cut at runs of non-word ASCII characters.
_SEPARATORS = re.compile(r"[^A-Za-z0-9_]+")


def split_words(line: str) -> Iterable[tuple[int, str]]:
    """User one-to-many function: ``(pos, token)`` for each word of a line."""
    words = [w for w in _SEPARATORS.split(line.lower()) if w]
    return list(enumerate(words))


def user_flat_map_tokens(lines: DataFrame) -> DataFrame:
    """Tokens from the user flat-map function; equal to ``tokenize_lines``."""
    return user_flat_map(lines, split_words, "line", "pos int, token string", keep=["line_id"])


def user_flat_map_tokens_query(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens produced by a user-supplied Python flat-map function."""
    return user_flat_map_tokens(_lines(spark, folder))


# Keywords of files -----------------------------------------------------------------------

def file_keywords(lines: DataFrame, most: int = 10) -> DataFrame:
    """``file, rank, token, occurrences, score``: the tokens that set each file apart.

    The score is a token's occurrences in the file times ``ln(F / f)``, with ``f`` of all ``F``
    files holding it.  Scores equal to nine decimals rank the smaller token first.
    """
    counts = tokenize(lines, "line", ["file"]).groupBy("file", "token").agg(F.count("*").alias("occurrences"))
    holding = counts.groupBy("token").agg(F.count("*").alias("files"))
    files = counts.agg(F.count_distinct("file")).first()[0]
    scored = counts.join(holding, "token")
    scored = scored.withColumn("score", F.col("occurrences") * F.log(F.lit(files) / F.col("files")))
    best = Window.partitionBy("file").orderBy(F.desc(F.round("score", 9)), "token")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("file", "rank", "token", "occurrences", "score")


def file_keywords_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that set each text file apart from the others."""
    return file_keywords(read_table(spark, folder, TABLE).select("file", "line"))


# Reference SQL -----------------------------------------------------------------------

_TOKEN_ROWS = f"""
SELECT line_id, (u.pos - 1)::INTEGER AS pos, u.token
FROM (SELECT line_id, {q.tokens('line')} AS ts FROM text_lines) t,
     LATERAL (SELECT unnest(ts) AS token, generate_subscripts(ts, 1) AS pos) u
"""

LONG_WORD_FILTER_SQL = f"""
SELECT line_id, file, line_no, line AS word FROM text_lines WHERE {q.utf16_len('line')} > 3
"""

LONG_WORD_UPPER_SQL = f"""
SELECT line_id, file, line_no,
       CASE WHEN {q.utf16_len(q.jtrim('line'))} > 5 THEN upper(replace(line, 'ß', 'ss')) ELSE line END AS word
FROM text_lines WHERE {q.utf16_len('line')} > 3
"""

TOKENIZE_LINES_SQL = _TOKEN_ROWS
USER_FLAT_MAP_TOKENS_SQL = _TOKEN_ROWS

WORD_COUNT_SQL = f"""
SELECT line_id, pos, token, count(*) OVER (PARTITION BY token ORDER BY line_id, pos
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM ({_TOKEN_ROWS})
"""

WORD_COUNT_FINAL_SQL = f"SELECT token, count(*) AS count FROM ({_TOKEN_ROWS}) GROUP BY token"

FILE_KEYWORDS_SQL = f"""
WITH counts AS (
    SELECT file, token, count(*) AS occurrences FROM ({_TOKEN_ROWS}) JOIN text_lines USING (line_id) GROUP BY ALL
), scored AS (
    SELECT *, occurrences * ln((SELECT count(DISTINCT file) FROM counts) / count(*) OVER (PARTITION BY token)) AS score FROM counts
)
SELECT file, row_number() OVER best::INT AS rank, token, occurrences, score
FROM scored WINDOW best AS (PARTITION BY file ORDER BY round(score, 9) DESC, token) QUALIFY rank <= 10
"""
