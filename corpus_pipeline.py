"""From raw documents to packed training sequences, one written table after another.

Null texts count as empty and have no language, so they go in the first stage.  Of repeated rows
one stays, whatever their ids.  An empty table gives an empty result.  The stages set how many
rows the session hands to Python at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eddyflow.llm.exact_dedup import drop_exact_duplicates
from eddyflow.llm.language import drop_unidentified
from eddyflow.llm.mixing import mixed_documents
from eddyflow.llm.packing import pack_documents
from eddyflow.llm.simhash import drop_near_duplicates
from eddyflow.llm.tables import kept, read_documents


#: Rows that Spark hands to Python at once.  Documents are long, so its default of 10,000 takes much memory.
ROWS_AT_ONCE = 1000


def _hand_over_few_rows(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the network recognises."""
    _hand_over_few_rows(spark)
    return drop_unidentified(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each group of near-duplicates."""
    _hand_over_few_rows(spark)
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids, placed in sequences."""
    _hand_over_few_rows(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, kept_words=150_000)  # the stages before have filled the executors


#: Each stage takes (spark, documents, folder of the stored tables).
STAGES = [
    ("language", identified),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``; each result is written before the next starts."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), name)
    return docs
