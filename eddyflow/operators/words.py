"""Record filters and the word tokenizer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyflow.functions.text import java_trim, tokens, utf16_length


def long_records(df: DataFrame, text: str = "line", min_length: int = 3) -> DataFrame:
    """Records whose untrimmed text is longer than ``min_length`` UTF-16 units."""
    return df.where(utf16_length(text) > min_length)


def upper_long(df: DataFrame, text: str = "line", out: str = "word", min_length: int = 5) -> DataFrame:
    """Upper-case records whose trimmed text is longer than ``min_length``.

    The whole untrimmed text is upper-cased (full case mapping, so ``ß``
    becomes ``SS``); shorter records pass unchanged.  White space is kept.
    """
    c = F.col(text)
    return df.withColumn(out, F.when(utf16_length(java_trim(c)) > min_length, F.upper(c)).otherwise(c))


def tokenize(df: DataFrame, text: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per lower-case token: ``(*keep, pos, token)``.

    ``pos`` is the 0-based index among the line's tokens.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != text]
    return df.select(*keep, F.posexplode(tokens(text)).alias("pos", "token")).withColumn(
        "pos", F.col("pos").cast("int")
    )
