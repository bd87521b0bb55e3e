"""Passages that several documents share, found by content-defined chunks.

A gear hash rolls over each text, and where it hits a pattern a chunk ends before the next
word.  The cuts depend on the last few bytes only, so text inserted before a passage
doesn't move the cuts inside it, and its chunks have the same digests wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyflow.llm.tables import column_of, kept, read_documents
from eddyflow.llm.words import texts_in_slices, word_edges

GEAR = np.random.default_rng(11).integers(0, 2**16, 256, dtype=np.uint16)
#: Bytes that the 16-bit gear hash remembers.
MEMORY = 16


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the last 16 bytes' gears, each shifted by its distance.

    Sums over 1, 2, 4, 8 and 16 bytes follow from each other.
    """
    hashes = GEAR[data]
    for reach in (1, 2, 4, 8):
        hashes[reach:] += hashes[:-reach] << np.uint16(reach)
    return hashes


def chunk_starts(data: np.ndarray, offsets: np.ndarray, words: np.ndarray, bits: int) -> np.ndarray:
    """Which words begin a chunk: each text's first and those after a hit.

    ``words`` has where the words start.  One byte in ``2**bits`` is a hit.
    """
    hits = np.flatnonzero(gear_hashes(data) >> np.uint16(MEMORY - bits) == 0)
    text_starts = offsets[np.searchsorted(offsets, hits, "right") - 1]
    hits = hits[hits - text_starts >= MEMORY - 1]  # earlier ones know of the text before
    begins = np.zeros(len(words) + 1, bool)
    begins[np.searchsorted(words, hits, "right")] = True
    begins[np.searchsorted(words, offsets[:-1])] = True
    return np.flatnonzero(begins[:-1])


def text_hash(text: Column) -> Column:
    """Tells texts apart that share an id; 62 bits, so that adding a place in the text can't overflow."""
    return F.shiftright(F.xxhash64(text), 2)


def compared_runs(first: np.ndarray, after: np.ndarray, text: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """First and last chunk of each run that is looked up as a whole.

    Chunk ``i`` has the words from ``first[i]`` up to ``after[i]`` and lies in ``text[i]``.
    The runs are the shortest with ``min_words`` words from each chunk on and up to each chunk,
    and neighbours that both have so many alone.  They cover every longer run, and inside it
    each overlaps another one, so what they have in common with a text is one piece.
    """
    n = len(first)
    chunk = np.arange(n)
    onward = np.searchsorted(after, first + min_words)
    back = np.searchsorted(first, after - min_words, "right") - 1
    alone = after - first >= min_words
    both = np.flatnonzero(alone[:-1] & alone[1:])
    begin, end = np.concatenate([chunk, back, both]), np.concatenate([onward, chunk, both + 1])
    there = (begin >= 0) & (end < n)
    begin, end = begin[there], end[there]
    return np.divmod(np.unique((begin * n + end)[text[begin] == text[end]]), max(n, 1))


def runs(documents: DataFrame, min_words: int, bits: int) -> DataFrame:
    """``digest, doc_id, text_hash, bytes, words`` of runs of chunks.

    ``documents`` has ``doc_id, text, text_hash``.  ``bytes`` and ``words`` each hold where the run
    starts in its text, times 2**32, and where it ends; its bytes reach up to the next chunk.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in texts_in_slices(batch.column(1)):
                starts, ends = word_edges(data, offsets)
                first = chunk_starts(data, offsets, starts, bits)
                after = np.append(first, len(starts))[1:]
                text = np.searchsorted(offsets, starts[first], "right") - 1
                reach = np.minimum(np.append(starts[first], len(data))[1:], offsets[text + 1])
                a, b = compared_runs(first, after, text, min_words)
                text, begin = text[a], starts[first[a]]
                view = memoryview(data)
                edges = zip(begin.tolist(), ends[after[b] - 1].tolist())
                digests = [xxhash.xxh3_64_intdigest(view[i:j]) for i, j in edges]
                text_word = np.searchsorted(starts, offsets[text])
                columns = [
                    pa.array(np.array(digests, np.uint64).view(np.int64)),
                    batch.column(0)[rows].take(pa.array(text)),
                    batch.column(2)[rows].take(pa.array(text)),
                    pa.array((begin - offsets[text] << 32) + reach[b] - offsets[text]),
                    pa.array((first[a] - text_word << 32) + after[b] - text_word),
                ]
                yield pa.record_batch(columns, RUN_COLUMNS)

    return documents.mapInArrow(cut, ", ".join(f"`{x}` long" for x in RUN_COLUMNS))


RUN_COLUMNS = ["digest", "doc_id", "text_hash", "bytes", "words"]


def repeated_passages(
    documents: DataFrame,
    min_words: int = 12,
    bits: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Passages to remove, because a document with a smaller id has them too.

    Returns ``doc_id, start, length, n_words, kept_in, text_hash``: the passage's bytes, its
    words, the document that has all of it in one piece, and which text it is in if several
    have the id.  Equal rows with one id have their passages once.  A passage is a run of chunks with
    ``min_words`` words or more; chunks have ``2**bits`` bytes on average and whole words, so
    a passage may lack a few words at its ends.  Passages overlap where their parts stand
    first in different documents.  Repetition inside one document is left alone, also where
    rows repeat an id.  Rows with a null id or text have no passages.
    """
    doc_id, text = column_of(documents, id_column).cast("long"), column_of(documents, text_column)
    texts = documents.select(doc_id.alias("doc_id"), text.alias("text"), text_hash(text).alias("text_hash"))
    found = runs(texts.filter("doc_id IS NOT NULL AND text IS NOT NULL"), min_words, bits)
    place = F.col("text_hash") + F.shiftright("bytes", 32)  # tells texts apart, and where in each
    shared = (
        found.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.min_by(place, "doc_id").alias("there"))
        .filter("first_id < last_id")
        .select("digest", "first_id", "there")
    )
    copies = found.join(kept(shared, "shared_runs"), "digest").filter("doc_id > first_id")
    ends = F.lit(2**32 - 1)
    copies = copies.select(
        "doc_id",
        "text_hash",
        "first_id",
        # Runs of a text that lie equally far from their first places are in one piece there too.
        (F.col("there") - F.shiftright("bytes", 32)).alias("shift"),
        F.shiftright("bytes", 32).alias("start"),
        F.col("bytes").bitwiseAND(ends).alias("end"),
        F.shiftright("words", 32).alias("word"),
        F.col("words").bitwiseAND(ends).alias("last_word"),
    )
    piece = ["doc_id", "text_hash", "first_id", "shift"]
    in_piece = Window.partitionBy(*piece).orderBy("start", "end")
    reached = F.max("end").over(in_piece.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("start") < reached, 0).otherwise(1)
    passages = copies.withColumn("new", new).withColumn("nth", F.sum("new").over(in_piece.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        passages.groupBy(*piece, "nth")
        .agg(
            F.min("start").alias("start"),
            (F.max("end") - F.min("start")).alias("length"),
            (F.max("last_word") - F.min("word")).alias("n_words"),
        )
        .select("doc_id", "start", "length", "n_words", F.array("first_id").alias("kept_in"), "text_hash")
    )


def drop_repeated_passages(documents: DataFrame, **options) -> DataFrame:
    """``doc_id, text`` of all documents, without the passages that ``repeated_passages`` finds."""

    @F.udf("string")
    def rest(text: str | None, passages: list | None) -> str | None:
        if not text or not passages:
            return text
        data, at, out = text.encode(), 0, []
        for start, length in sorted(passages):
            out.append(data[at:start])
            at = max(at, start + length)
        return b"".join([*out, data[at:]]).decode()

    passages = repeated_passages(documents, **options).groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("in"))
    passages = passages.agg(F.collect_list(F.struct("start", "length")).alias("passages"))
    doc_id, text = (column_of(documents, options.get(f"{x}_column", y)) for x, y in (("id", "doc_id"), ("text", "text")))
    texts = documents.select(doc_id.cast("long").alias("doc_id"), text.alias("text"))
    same = (F.col("doc_id") == F.col("of")) & (text_hash(F.col("text")) == F.col("in"))
    return texts.join(passages, same, "left").select(
        "doc_id", rest("text", "passages").alias("text")
    )


def repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of all documents that a document with a smaller id has too."""
    return repeated_passages(read_documents(spark, folder)).drop("text_hash")
