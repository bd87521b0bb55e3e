"""Exact deduplication that keeps frequent texts out of the shuffle.

A Misra-Gries sketch over the text digests names the few that may be frequent.
One aggregation counts exactly those; the digests that really are frequent form a
table of at most ``SKETCHED`` rows that is broadcast, so their rows are settled
where they are read.  All other digests are shuffled.  None of them holds more than
a small share of the rows, so no task gets a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyflow.llm.tables import column_of, kept, keyed, read_documents, without_keys

#: Frequent digests asked of the sketch, and counters it may hold.
SKETCHED, COUNTERS = 1024, 16384


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def frequent_digests(digests: DataFrame) -> DataFrame:
    """``digest, keep_id, group_size`` of each digest with over 1 in ``SKETCHED`` rows."""
    sketch = F.expr(f"approx_top_k(hex(digest), {SKETCHED}, {COUNTERS})")
    named = digests.agg(sketch.alias("top")).select(F.inline("top"))
    named = named.select(F.unhex("item").alias("digest"))
    counted = (
        digests.join(F.broadcast(named), "digest")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return counted.filter((F.col("group_size") > 1) & (F.col("group_size") * SKETCHED > digests.count()))


def exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Groups of equal texts: one row per document, and the frequent digests.

    The first table has ``doc_id, digest, keep_id, group_size, kept``.  The row with
    the largest id stays.  Null and empty texts are equal.  A null id loses to any
    other; rows equal in both text and id are one document and share their verdict.
    An empty input gives empty tables; other columns are not read.
    """
    digests = kept(
        documents.select(
            column_of(documents, id_column).alias("doc_id"),
            text_digest(column_of(documents, text_column)).alias("digest"),
        ),
        "text_digests",
    )
    frequent = kept(frequent_digests(digests), "frequent_digests")
    settled = digests.join(F.broadcast(frequent), "digest")
    same = Window.partitionBy("digest")
    others = digests.join(F.broadcast(frequent), "digest", "left_anti").select(
        "digest",
        "doc_id",
        F.max("doc_id").over(same).alias("keep_id"),
        F.count("*").over(same).alias("group_size"),
    )
    groups = settled.unionByName(others)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))), frequent


def drop_exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``documents``, with one row of each group of equal texts, all columns unchanged.

    The largest id stays, a null one only if there is no other.  Of rows that share it, one stays.
    """
    rows, key = keyed(documents, "rows_to_compare")
    names = rows.select(
        F.struct(column_of(rows, id_column).alias("doc_id"), rows[key].alias("key")).alias("doc_id"),
        column_of(rows, text_column).alias("text"),
    )
    groups, _ = exact_duplicates(names)
    return without_keys(rows, groups.filter(~F.col("kept")).select("doc_id.key"), key, "exact_copies")


def exact_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of the equal text that stays."""
    groups, _ = exact_duplicates(read_documents(spark, folder))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


#: The same groups in DuckDB SQL.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
