"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.session import run_folder
from eddyflow.sources.tables import read_table

#: The characters that separate words and surround lines.
BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def kept(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the shared checkpoint folder and read back.

    Later steps read the files, so neither a second use nor a lost executor
    repeats the work above, and Spark knows the table's size when it plans a join.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def keyed(documents: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``documents`` with a number that no two rows share, and that column's name.

    Ids may be null or repeated; these keys tell all rows apart.  The rows are written with
    them, as Spark could number them differently when it reads the documents again.
    """
    key = "row_key"
    while key in map(str.lower, documents.columns):
        key += "_"
    return kept(documents.withColumn(key, F.monotonically_increasing_id()), name), key


def without_keys(rows: DataFrame, gone: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` but for those whose key is in the only column of ``gone``, and without the key.

    The keys are written first, so that Spark sees whether they are few enough to spare the
    rows a shuffle.
    """
    gone = kept(gone.toDF("gone_key"), name)
    return rows.join(gone, rows[key] == gone["gone_key"], "left_anti").drop(key)


def lower_ascii(text):
    """A-Z in lower case; all other characters stay."""
    return F.translate(text, UPPER, UPPER.lower())


def column_of(frame: DataFrame, name: str):
    """The column of exactly this name, dots and backticks included."""
    return frame["`" + name.replace("`", "``") + "`"]
