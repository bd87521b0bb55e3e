"""Quality rules run as a short-circuit cascade.

Every rule is a column expression that says whether a text is rejected.  A sample
shows what each rule costs and how much it rejects; the cascade then tries the rule
with most rejections per second first, and a text that one rule rejects never meets
the dearer ones.  The order changes the time only: a text is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.llm.tables import BLANKS, column_of, kept, read_documents

BLANK = r"[\x20\x09-\x0D]"
WINDOW = 8
#: Texts on which the rules are tried, and the tasks that try them.
SAMPLE_ROWS = 1000
SAMPLE_PARTS = 4
#: Costs below this can't be told from chance.
LEAST_SECONDS = 0.002


@dataclass(frozen=True)
class Rule:
    """``rejects`` takes the text's column and gives a boolean column."""

    name: str
    rejects: Callable[[Column], Column]


def share_over(pattern: str, limit: float) -> Callable[[Column], Column]:
    """Whether matches of ``pattern`` make up more than ``limit`` of the text's characters."""
    return lambda text: F.regexp_count(text, F.lit(pattern)) > limit * F.char_length(text)


RULES = (
    Rule("symbols", share_over(r"[#*$%&|<>]", 0.1)),
    Rule("digits", share_over(r"\p{N}", 0.3)),
    Rule("few letters", lambda text: ~F.coalesce(share_over(r"\p{L}", 0.5)(text), F.lit(False))),
    Rule("very long words", lambda text: text.rlike(r"[^\x20\x09-\x0D]{1000}")),
    Rule("repeated lines", lambda text: _repeated_lines(text) > 0.5 * F.size(_worded_lines(text))),
)


def _worded_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")


def _repeated_lines(text: Column) -> Column:
    return F.size(_worded_lines(text)) - F.size(F.array_distinct(_worded_lines(text)))


def _some(texts: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` random rows, however many there are and however often texts repeat."""
    there = texts.count()
    return texts.sample(min(1.0, rows / there), seed=7).repartition(SAMPLE_PARTS) if there else texts


def rule_order(some: DataFrame, rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """The rules by falling rejections per second on the texts ``some``.

    What a rule that rejects nothing takes to run is not counted as a rule's cost.  With no
    rows the rules keep their order.
    """
    some = kept(some.select("text"), "rule_sample")

    def measured(rejects: Callable[[Column], Column]) -> tuple[int, float]:
        seconds = []
        for _ in range(2):  # the first run also compiles the rule
            began = time.perf_counter()
            rejected = some.filter(rejects(F.col("text"))).count()
            seconds.append(time.perf_counter() - began)
        return rejected, min(seconds)

    _, start = measured(lambda text: F.octet_length(text) < 0)
    worth = {}
    for rule in rules:
        rejected, seconds = measured(rule.rejects)
        worth[rule.name] = rejected / max(seconds - start, LEAST_SECONDS)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def cascade(text: Column, rules: list[Rule]) -> Column:
    """Whether no rule rejects the text, tried in the given order up to the first that does."""
    tried = reduce(
        lambda so_far, rule: so_far.when(rule.rejects(text), False), rules, F.when(text.isNull(), False)
    )
    return tried.otherwise(True)


def _computed_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that later expressions may use often without repeating the work."""
    for name, value in columns.items():
        frame = frame.select("*", F.explode(F.array(value)).alias(name))
    return frame


def _words_in_repeated_windows(grams: str) -> Column:
    """How many words lie in windows whose hash occurs twice or more in the array ``grams``.

    Sorting the hashes with their positions puts equal windows side by side.
    """
    in_order = F.array_sort(F.transform(grams, lambda gram, at: F.struct(gram.alias("gram"), at.alias("at"))))

    def repeated(pairs: Column) -> Column:
        other = lambda i: F.get(pairs, i)["gram"]
        return F.filter(
            F.transform(
                pairs,
                lambda pair, i: F.when(
                    pair["gram"].eqNullSafe(other(i - 1)) | pair["gram"].eqNullSafe(other(i + 1)), pair["at"]
                ),
            ),
            lambda at: at.isNotNull(),
        )

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, more: total + more)

    bound = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    return bound(in_order, lambda pairs: bound(F.array_sort(repeated(pairs)), covered))


def text_measures(texts: DataFrame) -> DataFrame:
    """Adds word, symbol and repetition counts to a table with a column ``text`` without nulls."""
    trimmed = F.btrim("text", F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK + "+"))
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])
    grams = F.when(
        F.size("words") >= WINDOW, F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), window)
    ).otherwise(F.array().cast("array<bigint>"))
    measured = _computed_once(_computed_once(texts, words=words), grams=grams)
    unique = F.size(F.array_distinct("grams")) == F.size("grams")
    return measured.select(
        *texts.columns,
        F.size("words").cast("long").alias("n_words"),
        (F.char_length("text") - F.regexp_count("text", F.lit(BLANK))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        F.when(unique, 0).otherwise(_words_in_repeated_windows("grams")).cast("long").alias("n_repeat_words"),
    )


def quality(
    documents: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of them in repeated windows of eight words.  Texts that pass go through the cascade
    of ``rules``.  A null text counts as empty and fails.  Repeated rows and null ids are
    judged row by row; other columns are not read.
    """
    texts = documents.select(
        column_of(documents, id_column).alias("doc_id"),
        F.coalesce(column_of(documents, text_column), F.lit("")).alias("text"),
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )

    def measured(rows: DataFrame) -> DataFrame:
        return _computed_once(text_measures(rows), base_failed=failed)

    order = rule_order(measured(_some(texts, SAMPLE_ROWS)).where(~F.col("base_failed")), rules)
    return measured(texts).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(cascade(F.col("text"), order))
    ).drop("text")


def quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return quality(read_documents(spark, folder))
