"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in windows, labels every byte from what stands before and after
it, and a document's probabilities are the mean over its bytes.  It is trained here by
backpropagation through time, on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.llm.tables import column_of, keyed, read_documents, without_keys
from eddyflow.llm.words import texts_in_slices

WINDOW = 128
#: The symbol after a text's last byte.
NO_BYTE = 256
UNKNOWN = "und"


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of each window, and the text it belongs to."""
    per_text = -(-np.diff(offsets) // WINDOW)
    text = np.repeat(np.arange(len(per_text)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts = offsets[text] + nth * WINDOW
    return starts, np.minimum(offsets[text + 1] - starts, WINDOW), text


def window_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The windows' symbols, one column each."""
    at = np.arange(WINDOW)[:, None]
    symbols = data[np.minimum(starts + at, len(data) - 1)].astype(np.intp)
    symbols[at >= lengths] = NO_BYTE
    return symbols


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Network:
    """``read`` holds what each symbol adds to the gates, ``keep`` what the state adds.

    Both have one block for each direction; in a block come the update gate, the reset
    gate and the new state.  ``name`` turns the states of both directions into labels.
    """

    read: np.ndarray  # direction, 3 * hidden, symbol
    keep: np.ndarray  # direction, 3 * hidden, hidden
    name: np.ndarray  # label, 2 * hidden + 1

    @classmethod
    def random(cls, labels: int, hidden: int, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        shapes = (2, 3 * hidden, NO_BYTE + 1), (2, 3 * hidden, hidden), (labels, 2 * hidden + 1)
        return cls(*(rng.normal(0, 0.3, shape).astype(np.float32) for shape in shapes))

    def states(self, symbols: np.ndarray, direction: int, trace: list | None = None) -> np.ndarray:
        """The hidden state at each position; ``trace`` collects what training needs."""
        hidden, batch = self.keep.shape[2], symbols.shape[1]
        read, keep = self.read[direction], self.keep[direction]
        out = np.empty((len(symbols), hidden, batch), np.float32)
        state = np.zeros((hidden, batch), np.float32)
        for t in range(len(symbols))[:: -1 if direction else 1]:
            new = read.take(symbols[t], axis=1)
            kept = keep @ state
            gates = _sigmoid(new[: 2 * hidden] + kept[: 2 * hidden])
            update, reset = gates[:hidden], gates[hidden:]
            fresh = np.tanh(new[2 * hidden :] + reset * kept[2 * hidden :])
            if trace is not None:
                trace.append((t, state, update, reset, fresh, kept[2 * hidden :]))
            state = fresh + update * (state - fresh)
            out[t] = state
        return out

    def labels(self, symbols: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """Each position's label probabilities (position, label, window), and the states."""
        states = np.concatenate([self.states(symbols, d, traces[d]) for d in (0, 1)], axis=1)
        scores = self.name[:, :-1] @ states + self.name[:, -1:]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True), states

    def gradients(self, symbols: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of the mean cross-entropy over all bytes, by backpropagation through time."""
        traces: tuple[list, list] = ([], [])
        wrong, states = self.labels(symbols, traces)
        wrong[:, label, np.arange(len(label))] -= 1
        wrong *= (symbols != NO_BYTE)[:, None] / np.float32(max(1, (symbols != NO_BYTE).sum()))
        name = np.concatenate([np.einsum("tlb,thb->lh", wrong, states), wrong.sum(axis=(0, 2))[:, None]], axis=1)
        read, keep = np.zeros_like(self.read), np.zeros_like(self.keep)
        hidden = self.keep.shape[2]
        for d in (0, 1):
            above = self.name[:, d * hidden : (d + 1) * hidden].T @ wrong
            later, inputs = np.zeros_like(above[0]), np.empty((3 * hidden, *symbols.shape), np.float32)
            for t, state, update, reset, fresh, kept in reversed(traces[d]):
                grad = above[t] + later
                new = grad * (1 - update) * (1 - fresh**2)
                gate = grad * (state - fresh) * update * (1 - update)
                let = new * kept * reset * (1 - reset)
                inputs[:, t] = np.concatenate([gate, let, new])
                back = np.concatenate([gate, let, new * reset])
                keep[d] += back @ state.T
                later = grad * update + self.keep[d].T @ back
            for row, values in zip(read[d], inputs):
                row += np.bincount(symbols.ravel(), values.ravel(), NO_BYTE + 1).astype(np.float32)
        return read, keep, name

    @classmethod
    def trained(
        cls, texts: list[str], label: np.ndarray, hidden: int = 8, steps: int = 200, batch: int = 128, seed: int = 0
    ) -> Network:
        """Fitted with Adam to texts of up to a window each; every label is drawn equally often."""
        data = [text.encode()[:WINDOW] for text in texts]
        offsets = np.cumsum([0, *map(len, data)])
        symbols = window_bytes(np.frombuffer(b"".join(data) or b" ", np.uint8), offsets[:-1], np.diff(offsets))
        of = [np.flatnonzero(label == k) for k in range(label.max() + 1)]
        net, rng = cls.random(len(of), hidden, seed), np.random.default_rng(seed)
        moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (net.read, net.keep, net.name)]
        for step in range(1, steps + 1):
            drawn = np.array([rng.choice(of[k]) for k in rng.integers(0, len(of), batch)])
            rate = 0.02 * (1 - (step - 1) / steps)
            for x, grad, m in zip((net.read, net.keep, net.name), net.gradients(symbols[:, drawn], label[drawn]), moments):
                m[0] += 0.1 * (grad - m[0])
                m[1] += 0.01 * (grad**2 - m[1])
                x -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
        return net

    def probabilities(self, data: np.ndarray, offsets: np.ndarray, at_once: int = 2048) -> np.ndarray:
        """Mean label probabilities over all bytes of each text; zeros for an empty one."""
        starts, lengths, text = windows(data, offsets)
        out = np.zeros((len(offsets) - 1, len(self.name)))
        for i in range(0, len(starts), at_once):
            part = slice(i, i + at_once)
            symbols = window_bytes(data, starts[part], lengths[part])
            labelled, _ = self.labels(symbols)
            pooled = np.einsum("tlb,tb->bl", labelled, (symbols != NO_BYTE).astype(np.float32))
            np.add.at(out, text[part], pooled)
        return out / np.maximum(np.diff(offsets), 1)[:, None]


def training_windows(labelled: DataFrame, rows_per_language: int) -> tuple[list[str], np.ndarray, list[str]]:
    """Pieces of labelled texts, their labels and the languages' names.

    ``labelled`` has ``doc_id, text, lang`` without null texts or languages.  About
    ``rows_per_language`` documents of each language are drawn by a hash, and up to eight
    pieces from all over each of them.
    """
    labelled = labelled.filter(F.char_length("text") > 0)
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    names = sorted(counts)
    if not names:
        return [], np.zeros(0, int), []
    shares = [(name, min(1.0, rows_per_language / counts[name])) for name in names]
    shares = labelled.sparkSession.createDataFrame(shares, "lang string, share double")
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**20)) < F.col("share") * 2**20
    step = F.greatest(F.lit(WINDOW), F.ceil(F.char_length("text") / 8)).cast("int")
    starts = F.sequence(F.lit(0), F.char_length("text") - 1, step)
    pieces = F.transform(starts, lambda at: F.substring("text", at + 1, F.lit(WINDOW)))
    rows = (
        labelled.join(F.broadcast(shares), "lang")  # one row per language
        .filter(drawn)
        .select("lang", "doc_id", F.posexplode(pieces).alias("nth", "piece"))
        .limit(16 * rows_per_language * len(names))
        .toPandas()
        .sort_values(["lang", "doc_id", "nth"])
    )
    names = sorted(set(rows["lang"]))  # a language of which nothing was drawn can't be learned
    return rows["piece"].tolist(), rows["lang"].map(names.index).to_numpy(), names


def identify_languages(
    documents: DataFrame,
    learn_from: Column,
    rows_per_language: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text.

    The network learns from rows where ``learn_from`` holds and the language is known: about
    ``rows_per_language`` of each language, whatever the table's size.  Predictions use the
    text alone.  The score is the predicted language's mean probability over all bytes.
    A text that is null or has no letter gets ``und`` and the score 0, and so does every text
    if no language is known.  Repeated rows are judged alike.
    """
    text, lang = column_of(documents, text_column), column_of(documents, lang_column).cast("string")
    labelled = documents.filter(learn_from & text.isNotNull() & lang.isNotNull()).select(
        column_of(documents, id_column).alias("doc_id"), text.alias("text"), lang.alias("lang")
    )
    pieces, label, names = training_windows(labelled, rows_per_language)
    trained = Network.trained(pieces, label) if pieces else None

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = trained  # some 50 kB, sent with this function
        for batch in batches:
            for rows, data, offsets in texts_in_slices(batch.column(1)):
                ids, lettered = batch.column(0)[rows], batch.column(2)[rows].to_numpy(zero_copy_only=False)
                lettered = lettered & (net is not None)
                shares = net.probabilities(data, offsets) if net else np.zeros((len(ids), 1))
                best = shares.argmax(axis=1)
                langs = [names[k] if known else UNKNOWN for k, known in zip(best, lettered)]
                score = np.where(lettered, shares.max(axis=1), 0.0).clip(0, 1)
                yield pa.record_batch([ids, pa.array(langs), pa.array(score)], ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    doc_id = column_of(documents, id_column).cast("long").alias("doc_id")
    rows = documents.select(doc_id, text.alias("text"), lettered.alias("lettered"))
    return rows.mapInArrow(judged, "doc_id long, lang_pred string, score double")


def drop_unidentified(documents: DataFrame, min_score: float = 0.3, **options) -> DataFrame:
    """``documents`` without those that have no letter or no language with ``min_score``.

    The network learns from all rows with a known language.  All columns stay as they are.
    Each row is judged by its own text, also where ids are null or repeated.
    """
    rows, key = keyed(documents, "rows_to_identify")
    judged = identify_languages(rows, F.lit(True), **options | {"id_column": key})
    unidentified = judged.filter((F.col("lang_pred") == UNKNOWN) | (F.col("score") < min_score))
    return without_keys(rows, unidentified.select("doc_id"), key, "unidentified")


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is in the one fold of ``folds`` that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 1, F.lit(False))


def languages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from training."""
    documents = read_documents(spark, folder)
    out = held_out(F.col("doc_id"), 3)
    judged = identify_languages(documents, learn_from=~out)
    return judged.select("doc_id", out.alias("held_out"), "lang_pred", "score")
