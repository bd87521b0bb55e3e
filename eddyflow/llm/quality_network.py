"""A learned quality score: random-indexing word vectors and a small network.

Every word ending has a random index vector, a few signed ones drawn by a hash.  A word's
vector is the sum of the index vectors of all words near it anywhere in the corpus, so words
in like surroundings get like vectors.  A document is the mean of its words' vectors beside the
mean of their own index vectors and the share of words with the same vector as the word
before.  A two-layer network turns that into a probability, and a temperature fitted on
documents that it has not learned from calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.llm.tables import column_of, read_documents
from eddyflow.llm.words import texts_in_slices, word_edges, word_hashes
from eddyflow.sources.tables import read_table

DIMENSIONS = 64
#: Index vectors have this many ones or minus ones, up to repeats.
ONES = 2
#: Words are told apart by a hash with so many values.  Rare words may share a vector.
WORD_VECTORS = 1 << 14
#: How many words to either side count as near.
REACH = 2
BLOCK = 256
SLICE_BYTES = 500_000


@dataclass
class Words:
    """The words of a few texts: vector numbers, index vectors and the text each is in."""

    vector: np.ndarray
    places: np.ndarray
    signs: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        starts, ends = word_edges(data, offsets)
        hashes, per_text = word_hashes(data, offsets)
        last = data[ends - 1].astype(np.uint64)
        before = np.where(ends - starts > 1, data[ends - 2], 0).astype(np.uint64)
        code = (last << np.uint64(8) | before) + np.uint64(1)
        code *= np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
        code *= np.uint64(0xBF58476D1CE4E5B9)
        parts = [code >> np.uint64(20 * i + 8) for i in range(ONES)]
        places = np.stack([(x % np.uint64(DIMENSIONS)).astype(np.int64) for x in parts])
        signs = np.stack([1 - 2 * (x >> np.uint64(10) & np.uint64(1)).astype(np.int64) for x in parts])
        return cls(hashes & (WORD_VECTORS - 1), places, signs, np.repeat(np.arange(len(per_text)), per_text))

    def surroundings(self) -> np.ndarray:
        """The sum of the index vectors around each word, added up by vector number."""
        at, signs = [], []
        for apart in range(1, REACH + 1):
            near = self.text[apart:] == self.text[:-apart]
            for word, other in ((slice(apart, None), slice(None, -apart)), (slice(None, -apart), slice(apart, None))):
                at.append((self.vector[word] * DIMENSIONS + self.places[:, other])[:, near].ravel())
                signs.append(self.signs[:, other][:, near].ravel())
        at, signs = np.concatenate(at), np.concatenate(signs)
        return np.bincount(at, signs, WORD_VECTORS * DIMENSIONS).astype(np.int64)

    def pooled(self, vectors: np.ndarray, texts: int) -> np.ndarray:
        """Each text's mean word vector, mean index vector and share of repeated vectors; zeros if it has no word."""
        own = np.bincount((self.text * DIMENSIONS + self.places).ravel(), self.signs.ravel(), texts * DIMENSIONS)
        near = np.zeros((texts, DIMENSIONS))
        for first in range(0, len(self.text), 50_000):
            text = self.text[first : first + 50_000]
            begins = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
            near[text[begins]] += np.add.reduceat(vectors[self.vector[first : first + 50_000]], begins, axis=0)
        same = (self.vector[1:] == self.vector[:-1]) & (self.text[1:] == self.text[:-1])
        repeated = np.bincount(self.text[1:][same], minlength=texts)[:, None]
        words = np.bincount(self.text, minlength=texts)[:, None]
        return np.concatenate([near, own.reshape(texts, DIMENSIONS), repeated], axis=1) / np.maximum(words, 1)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Vectors of length one (or zero) from all words of a table with one column of texts.

    Tasks add up their part of the corpus; the parts are summed block by block, so one table
    of ``WORD_VECTORS`` rows reaches the driver.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_VECTORS * DIMENSIONS, np.int64)
        for batch in batches:
            for _, data, offsets in texts_in_slices(batch.column(0), SLICE_BYTES):
                total += Words.of(data, offsets).surroundings()
        blocks = total.reshape(-1, BLOCK * DIMENSIONS)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch([pa.array(used), pa.array([x.tobytes() for x in blocks[used]], pa.binary())], ["block", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[block] = total.get(block, 0) + np.frombuffer(sums.as_buffer(), np.int64)
        sums = pa.array([x.tobytes() for x in total.values()], pa.binary())
        yield pa.record_batch([pa.array(list(total), pa.int64()), sums], ["block", "sums"])

    schema = "block long, sums binary"
    blocks = texts.mapInArrow(partial, schema).repartition("block").mapInArrow(added, schema)
    vectors = np.zeros((WORD_VECTORS // BLOCK, BLOCK * DIMENSIONS))
    for row in blocks.collect():
        vectors[row["block"]] = np.frombuffer(row["sums"], np.int64)
    vectors = vectors.reshape(WORD_VECTORS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1)[:, None]).astype(np.float32)


@dataclass
class Network:
    """Standardised inputs, a hidden layer of tanh units and one output, divided by ``temperature``."""

    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return self._units(rows) @ self.output

    def _inputs(self, rows: np.ndarray) -> np.ndarray:
        return np.pad((rows - self.mean) / self.spread, ((0, 0), (0, 1)), constant_values=1)

    def _units(self, rows: np.ndarray) -> np.ndarray:
        return np.pad(np.tanh(self._inputs(rows) @ self.hidden), ((0, 0), (0, 1)), constant_values=1)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(rows) / self.temperature)

    @classmethod
    def trained(cls, rows: np.ndarray, label: np.ndarray, units: int = 32, steps: int = 600, batch: int = 256) -> Network:
        """Fitted with Adam to four fifths of the rows; the others set the temperature."""
        rng = np.random.default_rng(0)
        order = rng.permutation(len(rows))
        learn, check = order[len(rows) // 5 :], order[: len(rows) // 5]
        shapes = (rows.shape[1] + 1, units), (units + 1,)
        weights = [rng.normal(0, 1 / np.sqrt(shape[0]), shape) for shape in shapes]
        net = cls(rows[learn].mean(axis=0), rows[learn].std(axis=0) + 1e-6, *weights)
        moments = [[np.zeros_like(x), np.zeros_like(x)] for x in weights]
        for step in range(1, steps + 1):
            drawn = rng.choice(learn, batch)
            inputs, above = net._inputs(rows[drawn]), net._units(rows[drawn])
            wrong = (_sigmoid(above @ net.output) - label[drawn]) / batch
            below = np.outer(wrong, net.output[:-1]) * (1 - above[:, :-1] ** 2)
            rate = 0.01 * (1 - (step - 1) / steps)
            for x, grad, m in zip((net.hidden, net.output), (inputs.T @ below, above.T @ wrong), moments):
                grad = grad + 1e-4 * x
                m[0] += 0.1 * (grad - m[0])
                m[1] += 0.01 * (grad**2 - m[1])
                x -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
        if len(check):
            logits, known = net.logits(rows[check]), label[check]
            choices = np.geomspace(0.25, 8, 61)
            losses = [np.logaddexp(0, np.where(known == 1, -logits, logits) / t).mean() for t in choices]
            net.temperature = float(choices[np.argmin(losses)])
        return net


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    most_labels: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """``doc_id, score``: how likely each whole text has label 1.

    Word vectors come from all texts.  The network learns from labelled documents where
    ``learn_from`` (a condition on ``labels``) holds, about ``most_labels`` of them at most,
    drawn by a hash of their id; every text is scored.  Labels other than 0 and 1 are not
    used.  Null and empty texts are scored alike, as texts without words.  Repeated rows are
    scored alike; ids may be null.  Without any usable label, all scores are 0.5.
    """
    label = column_of(labels, label_column)
    usable = labels.where(learn_from & label.isin(0, 1)).select(
        column_of(labels, id_column).cast("long").alias("of"), label.cast("int").alias("label")
    )
    share = most_labels / max(usable.count(), most_labels)
    drawn = usable.where(F.pmod(F.xxhash64("of"), F.lit(2**20)) < share * 2**20).limit(2 * most_labels)
    texts = documents.select(
        column_of(documents, id_column).cast("long").alias("doc_id"), column_of(documents, text_column).alias("text")
    )
    vectors = word_vectors(texts.select("text"))

    def pooled(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray]]:
        for rows, data, offsets in texts_in_slices(batch.column(1), SLICE_BYTES):
            yield rows, Words.of(data, offsets).pooled(vectors, len(offsets) - 1)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in pooled(batch):
                yield pa.record_batch([batch.column(2)[rows], pa.array(values.tolist())], ["label", "pooled"])

    labelled = texts.join(F.broadcast(drawn), F.col("doc_id") == F.col("of"))  # at most 2 * most_labels rows
    known = labelled.select("doc_id", "text", "label").mapInArrow(described, "label int, pooled array<double>").toPandas()
    known = known.iloc[np.lexsort(np.stack(known["pooled"]).T)] if len(known) else known  # the same order in each run
    net = Network.trained(np.stack(known["pooled"]), known["label"].to_numpy()) if len(known) else None

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in pooled(batch):
                score = net.probabilities(values) if net else np.full(len(values), 0.5)
                yield pa.record_batch([batch.column(0)[rows], pa.array(score)], ["doc_id", "score"])

    return texts.mapInArrow(scored, "doc_id long, score double")


def quality_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict of every document; a fifth of them is held out from training."""

    def held_out(doc_id: str) -> Column:
        return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))

    labels = read_table(spark, folder, "labels")
    scores = score_quality(read_documents(spark, folder), labels, learn_from=~held_out("doc_id"))
    return scores.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
