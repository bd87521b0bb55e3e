"""Near-duplicates by SimHash, found with the pigeonring principle.

A fingerprint's 64 bits lie on a ring of four segments.  If two fingerprints differ in
at most three bits, then from some segment on every chain of consecutive segments stays
within its share of the three: no difference in the first segment, at most one in the
first two, two in the first three and three in all.  The first two steps are an equality
of 32 bits with one bit free, which a join can look up; the third step prunes what the
join finds, before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.llm.components import components
from eddyflow.llm.tables import column_of, kept, keyed, read_documents, without_keys

SEGMENTS, SEGMENT_BITS = 4, 16
MOST_BITS = 3
#: The bits of each byte value, from the lowest.
BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.int64)


def shingle_hashes(text: str, words: int) -> list[int]:
    """XXH64 (seed 42) of each run of ``words`` words, or of all if there are fewer."""
    # On bytes, lower() changes A-Z only and split() knows only ASCII blanks.
    found = text.lower().encode() if text.isascii() else text.encode().lower()
    found = found.split()
    if not found:
        return []
    runs = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    return [xxhash.xxh64_intdigest(run, 42) for run in map(b" ".join, runs)]


def fingerprint(hashes: list[int]) -> int:
    """The bits that are set in more than half of the hashes; zero for none."""
    octets = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BITS for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, words: int, id_column: str, text_column: str) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed number) of every whole text."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(shingle_hashes(x.as_py() or "", words)) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    rows = documents.select(
        column_of(documents, id_column).cast("long").alias("doc_id"), column_of(documents, text_column).alias("text")
    )
    return rows.mapInArrow(of, "doc_id long, fingerprint long")


def _turned(bits: Column, segments: int) -> Column:
    """The fingerprint read from another segment on."""
    by = segments * SEGMENT_BITS
    if not by:
        return bits
    return F.shiftrightunsigned(bits, by).bitwiseOR(F.shiftleft(bits, 64 - by))


def close_pairs(prints: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of nodes whose fingerprints differ in one to three bits.

    ``prints`` has a ``node`` for each distinct ``fingerprint``.
    """
    segment = 2**SEGMENT_BITS - 1
    turns = F.posexplode(F.array(*[_turned(F.col("fingerprint"), i) for i in range(SEGMENTS)])).alias("turn", "bits")
    turned = prints.select("node", turns)
    low = F.col("bits").bitwiseAND(F.lit(2**32 - 1))
    # The first segment as it is, the second with no bit or one bit changed.
    changed = [low] + [low.bitwiseXOR(F.lit(1 << (SEGMENT_BITS + i))) for i in range(SEGMENT_BITS)]
    asked = turned.select("node", "turn", "bits", F.explode(F.array(*changed)).alias("key"))
    there = turned.select(F.col("node").alias("b"), "turn", F.col("bits").alias("other"), low.alias("key"))

    differing = F.col("bits").bitwiseXOR(F.col("other"))
    three = F.bit_count(differing.bitwiseAND(F.lit((segment << 32) | (segment << 16) | segment))) <= 2
    all_bits = F.bit_count(differing) <= MOST_BITS
    # Spark takes both sides for as small as ``prints`` and would gather one of them in the driver.
    found = asked.join(there.hint("merge"), ["turn", "key"]).filter((F.col("node") > F.col("b")) & three & all_bits)
    return found.select(F.col("node").alias("a"), "b").distinct()


def near_duplicates(
    documents: DataFrame, words: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Fingerprints are linked if they differ in at most three bits; a component is all that
    links reach, and its id the smallest ``doc_id`` in it.  Equal fingerprints are joined
    before any comparison, so copies cost nothing.  Null, empty and blank texts have the
    fingerprint zero and are linked like others.  Rows with a null id get their component
    too, though it isn't named after them; a fingerprint that has only null ids has a null
    component.  Other columns are not read.
    """
    prints = kept(fingerprints(documents, words, id_column, text_column), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    nodes = kept(nodes, "distinct_fingerprints")
    linked = components(close_pairs(nodes.filter("node IS NOT NULL")))
    nodes = nodes.join(linked, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(nodes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, words: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``documents`` with one row of each component, all columns unchanged.

    The smallest id stays, a null one only if there is no other.  Of rows that share it, one stays.
    """
    rows, key = keyed(documents, "rows_to_compare")
    groups = near_duplicates(rows, words, key, text_column).select(F.col("doc_id").alias("key"), "component_id")
    doc_id = column_of(rows, id_column).cast("long")
    ids = rows.select(rows[key].alias("key"), doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"))
    groups = kept(groups.join(ids, "key"), "near_groups")
    stay = groups.groupBy("component_id").agg(F.min(F.struct("unnamed", "doc_id", "key")).alias("first"))
    copies = groups.select("key").join(stay.select("first.key"), "key", "left_anti")
    return without_keys(rows, copies, key, "near_copies")


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
