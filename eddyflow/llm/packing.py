"""Packing documents into sequences of tokens along a space-filling curve.

A document's words, hashed into a vector and projected to three dimensions, give it a
place on a Hilbert curve.  Documents that lie near each other on the curve use similar
words; they are sorted together and fill the same sequences.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.llm.tables import column_of, read_documents
from eddyflow.llm.words import texts_in_slices, word_hashes

DIMENSIONS, DIMENSION_BITS = 3, 16
VECTOR = 256
#: Words whose ids a task keeps for reuse, some 200 bytes each.
KEPT_WORDS = 700_000
#: Text in one sorted range.  A word is tokenized once in each, so small ranges cost more.
RANGE_BYTES = 64_000_000
#: Text whose words are hashed at once.
SLICE_BYTES = 500_000


def hilbert_key(at: np.ndarray, bits: int = DIMENSION_BITS) -> np.ndarray:
    """The place on the Hilbert curve of points with whole coordinates below 2**bits.

    ``at`` has one row for each dimension.  From the top bit down, each octant of the cube
    is turned so that the curve enters where it left the one before (Skilling, 2004).
    """
    at = at.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for row in at:
            upper = (row >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (at[0] ^ row) & lower)
            at[0] ^= np.where(upper, lower, swapped)
            row ^= swapped
    for i in range(1, len(at)):
        at[i] ^= at[i - 1]
    turn = np.zeros_like(at[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(at[-1] >> bit & 1, (1 << bit) - 1, 0)
    at ^= turn
    key = np.zeros_like(at[0])
    for bit in range(bits - 1, -1, -1):
        for row in at:
            key = key << 1 | (row >> bit & 1)
    return key


def document_places(words: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Curve keys of texts, given their word hashes one text after another."""
    text = np.repeat(np.arange(len(per_text)), per_text)
    counts = np.bincount(text * VECTOR + (words & (VECTOR - 1)), minlength=len(per_text) * VECTOR)
    vectors = np.sqrt(counts.reshape(-1, VECTOR))  # so that frequent words don't decide alone
    vectors /= np.maximum(np.sqrt(per_text), 1)[:, None]  # length one
    projected = vectors @ np.random.default_rng(7).normal(size=(VECTOR, DIMENSIONS))
    shares = 1 / (1 + np.exp(-1.7 * projected))  # spreads normal values evenly over 0 to 1
    return hilbert_key((shares * (2**DIMENSION_BITS - 1)).astype(np.int64).T)


def with_places(documents: DataFrame, borders: np.ndarray | None = None) -> DataFrame:
    """Adds ``place`` to a table of ``doc_id, text, spread``.

    A place is the text's curve key, followed by ``spread``, a number below 2**15 that keeps
    equal texts apart.  With ``borders`` between places, ``range`` says how many lie at or before it.
    """

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in texts_in_slices(batch.column(1), SLICE_BYTES):
                place = document_places(*word_hashes(data, offsets)) << 15 | batch.column(2)[rows].to_numpy()
                ranges = np.searchsorted([] if borders is None else borders, place, "right")
                columns = [batch.column(0)[rows], batch.column(1)[rows], pa.array(place), pa.array(ranges.astype(np.int32))]
                yield pa.record_batch(columns, ["doc_id", "text", "place", "range"])

    return documents.mapInArrow(placed, "doc_id long, text string, place long, range int")


def along_the_curve(texts: DataFrame, range_bytes: int, sampled: int = 500) -> DataFrame:
    """``doc_id, text`` in ranges of about equally many rows, each sorted by place.

    The borders come from about ``sampled`` rows for each range, so all places are computed once.
    """
    rows, size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    ranges = 1 + (size or 0) // range_bytes
    # The row's number spreads copies, also where ids are null or repeated.
    spread = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(2**15))
    texts = texts.withColumn("spread", spread)
    borders = []
    if ranges > 1:
        some = with_places(texts.where(F.rand(7) < ranges * sampled / rows))
        shares = [i / ranges for i in range(1, ranges)]
        borders = some.agg(F.percentile_approx("place", shares, 100 * ranges)).first()[0] or []
    placed = with_places(texts, np.array(borders, np.int64)).repartitionById(ranges, F.col("range"))
    return placed.sortWithinPartitions("place", "doc_id").select("doc_id", "text")


#: Characters that stand for bytes: printable ones of Latin-1 for themselves, then those from 256 on.
_SHOWN = [b for b in range(256) if 33 <= b <= 126 or 161 <= b != 173]
BYTE_CHARACTERS = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}


class WordIds:
    """Token ids of texts, as little-endian 32-bit numbers.

    The tokenizer never looks across blanks and takes capitals as small letters, so a text's
    ids are those of its words in lower case.  Only its special tokens, which start with ``<|``,
    are matched as they are written, so words with that keep their case.  Words of Latin letters are
    cut by the tokenizer's pattern and go straight to its model, which is faster.
    Each word is tokenized once as long as it is kept.
    """

    def __init__(self, tokenizer_file: str, kept_words: int = KEPT_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        from tokenizers import Tokenizer

        self.tokenizer, self.ids, self.kept_words = Tokenizer.from_file(tokenizer_file), {}, kept_words
        self.model = self.tokenizer.model
        self.pieces = regex.compile(
            json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        )

    def _of_word(self, word: bytes) -> bytes:
        text = word.decode()
        if "<|" in text or max(text) > "\u017f" or not text.isprintable():
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:  # plain Latin letters and signs, which normalization leaves as they are
            pieces = self.pieces.findall(text.lower())
            if not word.isascii():
                pieces = [x.encode().decode("latin-1").translate(BYTE_CHARACTERS) for x in pieces]
            ids = [x.id for piece in pieces for x in self.model.tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def of(self, text: str) -> bytes:
        words = text.encode().lower().split()
        if "<|" in text:
            words = [x if b"<|" in x else x.lower() for x in text.encode().split()]
        if len(self.ids) > self.kept_words:
            self.ids.clear()
        for word in set(words).difference(self.ids):
            self.ids[word] = self._of_word(word)
        return b"".join(map(self.ids.__getitem__, words))


def cut_points(total: int, most: int, last: bool) -> list[int]:
    """Ends of full sequences in ``total`` tokens; if ``last``, also of the rest.

    The rest is cut into powers of two, which need no padding.
    """
    ends = list(range(most, total + 1, most))
    at = ends[-1] if ends else 0
    while last and at < total:
        at += 1 << ((total - at).bit_length() - 1)
        ends.append(at)
    return ends


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int = 2,
    most_tokens: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
    kept_words: int = KEPT_WORDS,
) -> DataFrame:
    """Pieces of documents, placed in sequences of up to ``most_tokens`` tokens.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: the piece's
    first token in its document, its ids as little-endian 32-bit numbers, and where it lies.
    Each document's ids and then ``end_id`` are in exactly one place.  Sequences are full,
    but for the last ones of each sorted range, whose lengths are powers of two; so nothing
    needs padding.  A null or empty text is ``end_id`` alone.  Rows with a null or repeated
    id are packed like others.  Other columns are not read.  A smaller ``kept_words`` needs
    less memory and more time, with the same result.

    Ranges are cut by place and then by a hash of the row's number, so many copies of a text
    spread over several.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds(tokenizer_file, kept_words), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple] = []  # doc_id, start, doc_tokens, ids of what isn't in a sequence yet

        def cut(last: bool) -> pa.RecordBatch:
            nonlocal sequence, held
            pieces, at, begin = [], 0, 0
            ends = cut_points(sum(len(x[3]) for x in held) // 4, most_tokens, last)
            rest = iter(held)
            held = []
            for doc_id, start, doc_tokens, ids in rest:
                done = 0
                while done < len(ids) // 4:
                    if not ends:
                        held.append((doc_id, start + done, doc_tokens, ids[4 * done :]))
                        break
                    length = min(len(ids) // 4 - done, ends[0] - at)
                    piece = ids[4 * done : 4 * (done + length)]
                    pieces.append((doc_id, start + done, length, piece, doc_tokens, sequence, at - begin))
                    done, at = done + length, at + length
                    if at == ends[0]:
                        begin, sequence = ends.pop(0), sequence + 1
            return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*pieces), PIECE_TYPES)], PIECE_COLUMNS) if pieces else None

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.of(text.as_py() or "") + end
                held.append((doc_id, 0, len(ids) // 4, ids))
                size += len(ids)
                if size >= 1 << 22:
                    size = 0
                    if (pieces := cut(last=False)) is not None:
                        yield pieces
        if (pieces := cut(last=True)) is not None:
            yield pieces

    texts = documents.select(
        column_of(documents, id_column).cast("long").alias("doc_id"), column_of(documents, text_column).alias("text")
    )
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return along_the_curve(texts, RANGE_BYTES).mapInArrow(packed, schema)


PIECE_COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
PIECE_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]


def packed_documents_query(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document packed, with a checksum of each piece's ids."""
    tokenizer_folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read_documents(spark, folder), os.path.join(tokenizer_folder, "word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
