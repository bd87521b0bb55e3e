"""Scoring texts with an interpolated modified Kneser-Ney model of word pairs.

Spark counts the words and pairs of the training documents into sorted hash arrays.  From
these a second pass derives what smoothing needs for each word: how often it stands before
another and with how many different ones, and after how many different ones it occurs.
The workers that score texts map all three tables into memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.llm.hash_arrays import HashArrays, save_hash_arrays, summed
from eddyflow.llm.language import held_out
from eddyflow.llm.tables import column_of, read_documents
from eddyflow.llm.words import texts_in_slices, word_hashes

#: The token after the last word; also what stands before the first.
END = np.int64(0x5BF0_3635_DEAD_10CC)
#: Multiplying by an odd number spreads the keys of pairs evenly, and can be undone.
SPREAD = 0x9E37_79B9_7F4A_7C15
#: Training tokens for each part of the tables.
PART_TOKENS = 4_000_000
WORD_COLUMNS = ("uses", "once", "twice", "more", "after")


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with ``END`` after each text, and each text's number of tokens."""
    words, per_text = word_hashes(data, offsets)
    return np.insert(words, np.cumsum(per_text), END), per_text + 1


def pair_keys(words: np.ndarray) -> np.ndarray:
    """A key for each token with the one before it, from the words' positions."""
    before = np.concatenate([words[-1:], words[:-1]])  # the slice's last token is an end, too
    return ((before.astype(np.uint64) << np.uint64(32) | words.astype(np.uint64)) * np.uint64(SPREAD)).view(np.int64)


def pair_words(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = keys.view(np.uint64) * np.uint64(pow(SPREAD, -1, 2**64))
    return (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(2**32 - 1)).astype(np.int64)


def word_keys(positions: np.ndarray) -> np.ndarray:
    return (positions.astype(np.uint64) * np.uint64(SPREAD)).view(np.int64)


def _counted(texts: DataFrame, keys_of) -> DataFrame:
    """``key, n``: how often ``keys_of(data, offsets)`` gives each key, added up by batch."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(keys_of(*x[1:]), return_counts=True) for x in texts_in_slices(batch.column(0))]
            if found:
                keys, n = summed(*map(np.concatenate, zip(*found)))
                yield pa.record_batch([pa.array(keys), pa.array(n)], ["key", "n"])

    return texts.mapInArrow(counted, "key long, n long")


def discounts(ones: float, twos: float, threes: float, fours: float) -> np.ndarray:
    """What is taken from counts of one, two, and three or more; half if it can't be told."""
    seen = [ones, twos, threes, fours]
    share = ones / (ones + 2 * twos) if ones and twos else 0
    found = [k - (k + 1) * share * seen[k] / seen[k - 1] if share and seen[k - 1] else 0.5 for k in (1, 2, 3)]
    return np.array([0, *(min(max(x, 0.1), k) for k, x in enumerate(found, 1))])


class KneserNey:
    """Probabilities of tokens given the token before.

    ``words`` has counts by word hash.  ``pairs`` has counts of pairs of word positions.
    ``context`` has, by word position, ``WORD_COLUMNS``: uses before another token, tokens
    that followed once, twice and more often, and tokens that it followed.
    """

    def __init__(self, words: HashArrays, pairs: HashArrays, context: HashArrays, seen: list, after: list):
        self.words, self.pairs, self.context = words, pairs, context
        self.distinct, self.tokens = sum(words.rows), int(words.totals[0])
        self.taken, self.taken_after = discounts(*seen), discounts(*after[:4])
        #: What discounting leaves for words by their share in all, known or not.
        ones, twos, _, _, known = after
        self.left = self.taken_after[1:] @ [ones, twos, known - ones - twos]

    def score(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count in training and log10 probability of each token; texts end with ``END``."""
        unique, back = np.unique(hashes, return_inverse=True)
        at, counts = self.words.find(unique)
        stats = self._found(self.context, word_keys(at), at >= 0)
        of, counts = np.where(at[back] >= 0, at[back], 2**32 - 1), counts[back, 0]
        now, before = stats[back], np.concatenate([stats[back[-1:]], stats[back[:-1]]])

        after, pairs = now[:, 4], max(sum(self.pairs.rows), 1)
        alone = np.maximum(after - self.taken_after[np.minimum(after, 3).astype(int)], 0)
        left = self.left if self.distinct else pairs
        alone = (alone + left / (self.distinct + 1)) / pairs

        keys, pair_back = np.unique(pair_keys(of), return_inverse=True)
        together = self.pairs.find(keys)[1][pair_back, 0]
        kept = np.maximum(together - self.taken[np.minimum(together, 3).astype(int)], 0)
        uses = before[:, 0]
        chance = np.where(uses > 0, (kept + before[:, 1:4] @ self.taken[1:] * alone) / np.maximum(uses, 1), alone)
        return counts, np.log10(chance)

    @staticmethod
    def _found(table: HashArrays, keys: np.ndarray, known: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        values = np.empty((len(keys), len(table.totals)))
        values[order] = table.find(keys[order])[1]
        return values * known[:, None]


def count_model(texts: DataFrame) -> KneserNey:
    """Counts a table with one column ``text``; all texts take part."""
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // (6 * PART_TOKENS)  # a token has some six bytes
    words = save_hash_arrays(_counted(texts, lambda *x: tokens(*x)[0]), parts, "words")
    if sum(words.rows) >= 2**32 - 1:
        raise ValueError("more than four billion different words")

    def pairs_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        unique, back = np.unique(tokens(data, offsets)[0], return_inverse=True)
        return pair_keys(words.find(unique)[0][back])

    pairs = save_hash_arrays(_counted(texts, pairs_of), parts, "word_pairs", "<f4")

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in batches for n in batch.column(0).to_pylist() if pairs.rows[n]):
            keys, n = pairs.part(number)
            first, second = pair_words(np.array(keys))
            n = n[:, 0].astype(np.int64)
            zero = np.zeros_like(n)
            before = summed(first, np.stack([n, n == 1, n == 2, n > 2, zero], axis=1))
            after = summed(second, np.stack([zero, zero, zero, zero, zero + 1], axis=1))
            for at, values in (before, after):
                columns = [pa.array(word_keys(at)), *map(pa.array, np.ascontiguousarray(values.T))]
                yield pa.record_batch(columns, ["key", *WORD_COLUMNS])

    schema = "key long, " + ", ".join(f"{x} long" for x in WORD_COLUMNS)
    context = save_hash_arrays(spark.range(0, parts, 1, parts).mapInArrow(contexts, schema), parts, "word_contexts")
    seen = _spread(spark, pairs, 0)
    return KneserNey(words, pairs, context, seen[:4], _spread(spark, context, 4))


def _spread(spark: SparkSession, table: HashArrays, column: int) -> list[int]:
    """How many keys have the values one, two, three and four, and how many have any."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in batches for n in batch.column(0).to_pylist() if table.rows[n]):
            values = table.part(number)[1][:, column]
            counts = [int((values == k).sum()) for k in (1, 2, 3, 4)] + [int((values > 0).sum())]
            yield pa.record_batch([pa.array([x]) for x in counts], list("abcde"))

    parts = len(table.rows)
    counts = spark.range(0, parts, 1, parts).mapInArrow(spread, ", ".join(f"{x} long" for x in "abcde"))
    return [x or 0 for x in counts.agg(*map(F.sum, "abcde")).first()]


def score_texts(
    documents: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Log10 probability of each whole text under a model of the rows where ``learn_from`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.  Tokens are words
    with A-Z in lower case and one end.  ``base_score`` rates each token by its own count
    alone, with half a count added; ``score`` is the model's.  The perplexity of a text is
    ``10 ** (-score / n_tokens)``.  A null text is an end alone.  With nothing to learn from,
    all scores are 0.  Repeated rows count as often as they occur.
    """
    text = F.coalesce(column_of(documents, text_column), F.lit("")).alias("text")
    model = count_model(documents.filter(learn_from).select(text))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in texts_in_slices(batch.column(1)):
                hashes, per_text = tokens(data, offsets)
                counts, chances = model.score(hashes)
                alone = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
                first = np.cumsum(per_text) - per_text
                known, alone, chances = (np.add.reduceat(x, first) for x in ((counts > 0).astype(int), alone, chances))
                total = np.full(len(first), model.tokens)
                columns = [batch.column(0)[rows], *map(pa.array, (per_text, known, total, alone, chances))]
                yield pa.record_batch(columns, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    rows = documents.select(column_of(documents, id_column).cast("long").alias("doc_id"), text)
    counts = "n_tokens long, n_known long, train_tokens long"
    return rows.mapInArrow(scored, f"doc_id long, {counts}, base_score double, score double")


def language_model_query(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a fifth of them is held out from training."""
    out = held_out(F.col("doc_id"), 5)
    scores = score_texts(read_documents(spark, folder), learn_from=~out)
    return scores.withColumn("held_out", out)
