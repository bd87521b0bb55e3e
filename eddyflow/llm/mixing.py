"""Mixing sources to target weights, with an exact word budget for each source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyflow.llm.tables import column_of, kept, read_documents

#: Rows of a source that one task sorts, on average.
RANGE_ROWS = 1_000_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float], total: int, most_epochs: float) -> list[float]:
    """Each source's part of ``total`` by weight, at most ``most_epochs`` times its size.

    What a source can't take is shared among the others by weight until all fit.
    """
    targets, open_ = [0.0] * len(sizes), {i for i, size in enumerate(sizes) if size > 0 and weights[i] > 0}
    rest = float(total)
    while open_:
        each = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if each * weights[i] > most_epochs * sizes[i]}
        for i in full or open_:
            targets[i] = most_epochs * sizes[i] if full else each * weights[i]
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def cycling_weights(sources: list[str | None]) -> list[float]:
    """1, 2, 3, 1, 2, 3, ... for sources in their order."""
    return [1.0 + i % 3 for i in range(len(sources))]


def _random_key(doc_id: Column, text: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id, text)


def source_cuts(sized: DataFrame, weigh: Callable, most_epochs: float) -> DataFrame:
    """One row per source: its size, target, whole epochs and where the last epoch ends.

    ``sized`` has ``source, key, size``.  A source's documents are taken in the order of
    their random keys.  The keys are cut into ranges; sums of the ranges give each range
    its offset, and a running sum inside the range gives each key its position, so a
    source of any size is spread over many tasks.
    """
    per_source = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    sources = sorted(per_source.collect(), key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = [row["size"] for row in sources]
    targets = share_out(sizes, weigh([row["source"] for row in sources]), sum(sizes), most_epochs)
    plan = [
        (row["source"], row["size"], target, int(target // max(row["size"], 1)), 1 + row["rows"] // RANGE_ROWS)
        for row, target in zip(sources, targets)
    ]
    schema = "source string, source_size long, target double, epochs long, ranges long"
    plan = F.broadcast(sized.sparkSession.createDataFrame(plan, schema))  # one row per source
    budget = F.round(F.col("target")).cast("long") - F.col("epochs") * F.col("source_size")

    # Keys are uniform, so equal ranges of their upper 31 bits hold about equally many rows.
    range_ = F.shiftright(F.shiftrightunsigned("key", 33) * F.col("ranges"), 31)
    order = F.col("key").bitwiseXOR(F.lit(-(2**63)))  # as unsigned numbers, like the ranges
    placed = sized.withColumnRenamed("source", "of").join(plan, F.col("of").eqNullSafe(F.col("source")))
    placed = placed.groupBy("source", range_.alias("range"), order.alias("order")).agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    ranges = ranges.withColumn("offset", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    ranges = ranges.withColumnsRenamed({"source": "of", "range": "at"})
    within = Window.partitionBy("source", "range").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    ends = placed.withColumn("end", F.sum("size").over(within)).join(
        ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at"))
    )
    start = F.col("offset") + F.col("end") - F.col("size")
    starts = ends.select(F.col("source").alias("of"), "order", "size", "rows", start.alias("start"))
    # The cut is in the last key that starts before the budget is used up.
    cuts = (
        starts.join(plan, F.col("of").eqNullSafe(F.col("source")))
        .filter(F.col("start") < budget)
        .groupBy("of")
        .agg(F.max_by(F.struct("order", "start", "rows"), "order").alias("cut"))
    )
    return plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "epochs", budget.alias("budget"), "cut"
    )


def _taken(size: Column, key: Column) -> Column:
    order = key.bitwiseXOR(F.lit(-(2**63)))
    last = F.least(size, F.ceil((F.col("budget") - F.col("cut.start")) / F.col("cut.rows")))
    partial = F.when(order < F.col("cut.order"), size).when(order == F.col("cut.order"), last)
    return (F.col("epochs") * size + F.coalesce(partial, F.lit(0))).cast("long")


def mix_sources(
    documents: DataFrame,
    weigh: Callable[[list[str | None]], list[float]] = cycling_weights,
    most_epochs: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """How many words of each document a mix of the sources takes.

    ``weigh`` gets the sources by code point, null last, and gives their weights.  The mix
    is as large as the input; a source's target is its share by weight, up to
    ``most_epochs`` times its size.  A source gives all its documents as often as the
    target allows, then documents in random order up to the exact budget, which may end
    inside a document.  The same input and ``seed`` give the same mix.

    Returns ``doc_id, source, key, size, source_size, target, taken`` and the table of cuts
    with one row per source.  A null text has no words; a null source is a source of its own.
    Rows equal in id and text are treated alike, and share what is left at the cut.
    """
    doc_id, text = column_of(documents, id_column), column_of(documents, text_column)
    sized = documents.select(
        doc_id.alias("doc_id"),
        column_of(documents, source_column).cast("string").alias("source"),
        _random_key(doc_id, text, seed).alias("key"),
        word_count(text).alias("size"),
    )
    sized = kept(sized, "document_sizes")
    cuts = kept(source_cuts(sized, weigh, most_epochs), "source_cuts").withColumnRenamed("source", "of")
    taken = sized.join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("of")))  # one row per source
    columns = [*sized.columns, "source_size", "target"]
    return taken.select(*columns, _taken(F.col("size"), F.col("key")).alias("taken")), cuts


def mixed_documents(documents: DataFrame, seed: int = 0, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, all columns unchanged.

    Texts stay whole: the document at the end of a source's budget is in if at least half
    of it fits.  A text without words adds nothing and is left out.  The texts are not shuffled, as each row finds its copies from its key.
    """
    _, cuts = mix_sources(documents, seed=seed, **options)
    names = {k: options.get(f"{k}_column", v) for k, v in (("id", "doc_id"), ("text", "text"), ("source", "source"))}
    doc_id, text, source = (column_of(documents, names[k]) for k in ("id", "text", "source"))
    rows = documents.select(
        F.struct("*").alias("row"),
        source.cast("string").alias("source"),
        _random_key(doc_id, text, seed).alias("key"),
        word_count(text).alias("size"),
    ).join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("of")))
    copies = F.round(F.try_divide(_taken(F.col("size"), F.col("key")), F.col("size"))).cast("int")
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), copies)).alias("copy")).select("row.*")


def source_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed by source with weights 1, 2, 3, repeating."""
    taken, _ = mix_sources(read_documents(spark, folder))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")
