"""The learned quality score on made-up texts of two kinds."""

import random

import numpy as np
from pyspark.sql import functions as F

from eddyflow.llm import quality_network
from eddyflow.llm.quality_network import DIMENSIONS, REACH, WORD_VECTORS, Words

SYLLABLES = ["ra", "ti", "mo", "ler", "is", "on", "ek", "bu"]


def texts(rng, count):
    """Ordinary made-up words, and for label 0 words with symbols at their ends."""
    for i in range(count):
        label = rng.random() < 0.7
        words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 80))]
        yield i, " ".join(w if label else w + rng.choice(["%%", "$&", "!"]) for w in words), int(label)


def read(*rows):
    data = [row.encode() for row in rows]
    return Words.of(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))


def test_surroundings_and_means_word_by_word():
    words = read("one two three two", "", "two", " four\nfive six four")
    index = np.zeros((len(words.text), DIMENSIONS), int)
    for at, sign in zip(words.places, words.signs):
        np.add.at(index, (np.arange(len(index)), at), sign)
    around = np.zeros((WORD_VECTORS, DIMENSIONS), int)
    for i, text in enumerate(words.text):
        for j in range(max(0, i - REACH), min(len(index), i + REACH + 1)):
            if j != i and words.text[j] == text:
                around[words.vector[i]] += index[j]
    assert (words.surroundings().reshape(around.shape) == around).all()

    pooled = words.pooled(around.astype(np.float32), 4)
    assert not pooled[1].any()
    for text in (0, 2, 3):
        own = words.text == text
        assert np.allclose(pooled[text, :DIMENSIONS], around[words.vector[own]].mean(axis=0))
        assert np.allclose(pooled[text, DIMENSIONS:-1], index[own].mean(axis=0))


def test_held_out_texts_of_both_kinds(spark):
    rows = list(texts(random.Random(3), 900))
    extra = [(None, None, 1), (5000, "", 1), (5001, "x" * 100_000, 1), (5002, "word " * 60_000, 1), (5002, "word " * 60_000, 1)]
    documents = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows + extra], "doc_id long, text string, score double")
    labels = [(i, q) for i, _, q in rows] + [(None, 1), (1, None), (2, 7), (5002, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    scored = quality_network.score_quality(documents.repartition(5), labels, F.col("doc_id") % 3 != 0).collect()
    assert len(scored) == len(rows) + len(extra) and all(0 <= r["score"] <= 1 for r in scored)
    score = {r["doc_id"]: r["score"] for r in scored}
    right = [(score[i] >= 0.5) == q for i, _, q in rows if i % 3 == 0]
    assert sum(right) / len(right) > 0.97
    assert score[None] == score[5000]


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in quality_network.score_quality(documents, labels, F.lit(True)).collect()] == [0.5, 0.5]
    assert quality_network.score_quality(documents.limit(0), labels, F.lit(True)).collect() == []
