"""Phrases against counts over plain Python words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from eddyflow.llm import phrases

SCHEMA = "text string, lang string, count long, words int"


def expected(rows, min_count, most):
    """Every language's phrases by the rules, one occurrence at a time."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        covered = set()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                covered |= {q for i in range(len(p) - size + 1) if 100 * a >= 80 * candidates[q := p[i : i + size]]}
        ranked = []
        for p, a in candidates.items():
            if p not in covered:
                cuts = [(2000000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1):
            yield lang, rank, p.decode(), -a, left, right, total[lang], -score


def made_texts(rng):
    words = ["New", "york", "é", "a", "B", "of the", "x\x1cy", "in a  row", "one\ttwo three four"] + [f"w{i}" for i in range(60)]
    ends = [" ", " ", " ", " ", "  ", ". ", ",", "\n", " \r\n", "?!"]
    for i in range(150):
        picked = rng.choices(words, [60 / (k + 1) for k in range(len(words))], k=rng.randint(0, 120))
        yield "".join(w + rng.choice(ends) for w in picked), rng.choice(["en", "en", "de", None, "und"])


@pytest.mark.parametrize("min_count", [3, 30])
def test_phrases_of_made_up_texts(spark, min_count):
    rows = [*made_texts(random.Random(5)), (None, "en"), ("", "fr"), (" .", None), ("again and again " * 3000, "de")]
    rows += [("the same words in every copy", "en")] * 40
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA).repartition(6)
    found = phrases.collocations(table, min_count=min_count, most_per_lang=50, counters=4096).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows, min_count, 50))


def test_summaries_lose_no_frequent_key():
    rng = np.random.default_rng(2)
    keys = np.minimum(rng.zipf(1.2, 60_000), 2**32 - 1).astype(np.uint32)
    true_keys, true_counts = np.unique(keys, return_counts=True)
    for capacity in (60_000 // 40 + 1, 20):
        summary = phrases.Summary(capacity, 40)
        for part in np.array_split(keys, 37):
            summary.add(*np.unique(part, return_counts=True))
        kept = summary.maybe_frequent()
        assert np.isin(true_keys[true_counts >= 40], kept).all()
        assert capacity < 100 or len(kept) <= capacity


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
