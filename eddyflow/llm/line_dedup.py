"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.llm.tables import BLANKS, column_of, kept, lower_ascii, read_documents


def text_lines(text: Column) -> Column:
    """The text's lines; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: no blanks at the ends, A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


def key_hash(key: Column) -> Column:
    """128 bits of a key, as two numbers."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def drop_shared_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_characters: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each document without the lines whose key occurs in ``min_documents`` documents.

    Returns ``doc_id, n_lines, n_dropped, kept_text``: the other lines joined by line
    breaks in their order.  Lines with shorter keys than ``min_characters`` always stay.
    Every row counts as a document, also one that repeats another or has a null id.  A
    null text is one empty line.

    Only hashes and positions of lines are shuffled to find the shared ones.  A document
    meets its dropped positions by its id and a hash of its text, so rows that repeat an
    id keep their own lines.
    """
    texts = documents.select(
        column_of(documents, id_column).alias("doc_id"),
        F.coalesce(column_of(documents, text_column), F.lit("")).alias("text"),
    ).withColumn("text_hash", F.xxhash64("text"))
    long_enough = F.char_length("key") >= min_characters
    keys = texts.select("doc_id", "text_hash", F.posexplode(text_lines(F.col("text"))))
    keys = keys.select("doc_id", "text_hash", "pos", line_key(F.col("col")).alias("key"))
    keys = keys.filter(long_enough).select("doc_id", "text_hash", "pos", key_hash(F.col("key")).alias("hash"))

    hashes = F.array_distinct(F.transform(text_lines(F.col("text")), _long_key_hash(min_characters)))
    shared = (
        texts.select(F.explode(hashes).alias("hash"))
        .filter("hash IS NOT NULL")
        .groupBy("hash")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_documents)
        .select("hash")
    )
    dropped = (
        keys.join(kept(shared, "shared_lines"), "hash")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    dropped = kept(dropped, "dropped_lines").withColumnsRenamed({"doc_id": "of_id", "text_hash": "of_hash"})
    of = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash"))
    lines = texts.join(dropped, of, "left").select(
        "doc_id", "dropped", F.explode(F.array(text_lines(F.col("text")))).alias("lines")
    )
    positions = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    stay = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
        F.transform(positions, lambda i: F.get("lines", i))
    )
    return lines.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(stay, "\n").alias("kept_text"),
    )


def _long_key_hash(min_characters: int):
    def hashed(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.char_length(key) >= min_characters, key_hash(key))

    return hashed


def shared_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lines found in ten documents or more go; the rest of each text as a digest."""
    rest = drop_shared_lines(read_documents(spark, folder))
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


#: The same result in DuckDB SQL.
SHARED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         unnest(range(len(string_split(coalesce(text, ''), chr(10))))) AS pos
  FROM documents),
keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
shared AS (
  SELECT key FROM keyed WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(shared.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE shared.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key)
GROUP BY doc_id
"""
