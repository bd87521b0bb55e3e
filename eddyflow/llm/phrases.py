"""Phrases whose words occur together more often than apart.

A first pass over the corpus finds every phrase that can be frequent without shuffling
texts: tasks send counts of short hashes, and for each range of hashes a Misra-Gries
summary keeps a bounded number of counters.  Each counter is too low by less than the
least count asked for, so no frequent phrase is lost.  A second pass counts the phrases
that survived exactly, and joins over that small table score them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyflow.llm.hash_arrays import HashArrays, save_hash_arrays, summed
from eddyflow.llm.tables import column_of, kept, read_documents
from eddyflow.llm.words import texts_in_slices, word_edges, word_hashes

#: Phrases end at these characters, and words at them and at spaces and tabs.
ENDS_PHRASE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
ENDS_WORD = ENDS_PHRASE | np.isin(np.arange(256), list(b" \t"))
#: Counters of one summary; ranges of hashes are cut so that about so many are enough.
COUNTERS = 1 << 20
#: Hashes, and phrases of several texts, that a task holds before it hands their counts over.
HELD_KEYS = 1_500_000
HELD_PHRASES = 1_000_000
SLICE_BYTES = 1_000_000
COUNTS = "lang string, phrase string, words int, count long"
COUNT_COLUMNS = ["lang", "phrase", "words", "count"]
COUNT_TYPES = [pa.string(), pa.string(), pa.int32(), pa.int64()]


def phrases_of(
    data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, longest: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length up to ``longest`` words: the phrases' hashes, first and last bytes.

    ``langs`` has a number for each text's language; equal phrases of two languages differ.
    """
    starts, ends = word_edges(data, offsets, ENDS_WORD)
    hashes, per_text = word_hashes(data, offsets, ENDS_WORD)
    hashes, lang = hashes.view(np.uint64), np.repeat(langs.view(np.uint64), per_text)
    text = np.repeat(np.arange(len(per_text)), per_text)
    piece = np.cumsum(ENDS_PHRASE[data], dtype=np.int64)[starts] if len(starts) else starts
    joined = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
    first, key = np.arange(len(starts)), hashes
    for words in range(1, longest + 1):
        if words > 1:
            more = first + words - 1 < len(starts)
            first, key = first[more], key[more]
            more = joined[first + words - 2]
            first, key = first[more], key[more]
            key = key * np.uint64(0x9E3779B97F4A7C15) + hashes[first + words - 1]
        mixed = key ^ lang[first]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        yield (mixed ^ mixed >> np.uint64(32)).view(np.int64), starts[first], ends[first + words - 1]


@dataclass
class Summary:
    """Counters of the most frequent keys, each too low by at most ``error``.

    Summaries of parts of the data can be added.  If more than ``capacity`` keys are held,
    all counts fall by the largest count without a counter, and keys at zero go.  As every
    such step takes more than ``capacity`` times its size from all counts together, a capacity
    above the sum of all counts divided by ``below`` keeps the error under ``below``.  If a
    hash range got more than its share, the summary holds more keys instead.
    """

    capacity: int
    below: int
    error: int = 0
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    new: list = field(default_factory=list)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.new.append((keys, counts))
        if sum(len(x) for x, _ in self.new) > max(self.capacity, len(self.keys)):
            self.settle()

    def settle(self) -> None:
        keys, counts = zip((self.keys, self.counts), *self.new)
        self.keys, self.counts = summed(np.concatenate(keys), np.concatenate(counts).astype(np.int64))
        self.new = []
        if len(self.keys) > self.capacity:
            drop = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.error + drop < self.below:
                self.error += drop
                held = self.counts > drop
                self.keys, self.counts = self.keys[held], self.counts[held] - drop

    def maybe_frequent(self) -> np.ndarray:
        """All keys that can have occurred ``below`` times, and maybe others."""
        self.settle()
        return self.keys[self.counts + self.error >= self.below]


def possible_phrases(texts: DataFrame, longest: int, min_count: int, counters: int = COUNTERS) -> tuple[HashArrays, int]:
    """The leading bits of the hashes of all phrases that can be frequent, and how many bits.

    ``texts`` has ``text`` and a number for its language.
    """
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    most = longest * size // 2  # a word takes two bytes, with what separates it
    bits = max(2, (most // min_count // counters).bit_length())
    capacity = 2 * most // min_count // 2**bits + 1000
    unused = np.uint64(32 - bits)

    def parts(held: list[np.ndarray]) -> pa.RecordBatch:
        leading, counts = np.unique(np.concatenate(held), return_counts=True)
        cut = np.searchsorted(leading, np.arange(2**bits + 1, dtype=np.uint64) << np.uint64(32))
        leading, counts = leading.astype(np.uint32), counts.astype(np.uint32)
        blobs = [[x[a:b].tobytes() for a, b in zip(cut, cut[1:])] for x in (leading, counts)]
        return pa.record_batch([pa.array(range(2**bits)), *(pa.array(x, pa.binary()) for x in blobs)], ["part", "keys", "counts"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for rows, data, offsets in texts_in_slices(batch.column(0), SLICE_BYTES):
                for keys, _, _ in phrases_of(data, offsets, batch.column(1)[rows].to_numpy(), longest):
                    held.append(keys.view(np.uint64) >> unused)
                    size += len(keys)
                if size > HELD_KEYS:
                    yield parts(held)
                    held, size = [], 0
        if held:
            yield parts(held)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = {}
        for batch in batches:
            for part, keys, counts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                summary = summaries.setdefault(part, Summary(capacity, min_count))
                summary.add(*(np.frombuffer(x.as_buffer(), np.uint32) for x in (keys, counts)))
        for part, summary in summaries.items():
            keys = summary.maybe_frequent().astype(np.uint64) | np.uint64(part << 32)
            keys = pa.array((keys << unused).view(np.int64))
            yield pa.record_batch([keys, pa.array(np.ones(len(keys), np.int32))], ["key", "seen"])

    sent = texts.mapInArrow(counted, "part long, keys binary, counts binary")
    keys = sent.repartitionById(2**bits, F.col("part").cast("int")).mapInArrow(merged, "key long, seen int")
    return save_hash_arrays(keys, 2**bits, "possible_phrases", kind="<u1"), 32 + bits


@dataclass
class Met:
    """Phrases met in a run of texts, as numbers: each is written out once, when it is handed over."""

    texts: list[bytes] = field(default_factory=list)
    langs: list[list[str]] = field(default_factory=list)
    found: list[tuple[np.ndarray, ...]] = field(default_factory=list)
    size: int = 0

    def add(self, keys: np.ndarray, number: np.ndarray, length: int, *place: np.ndarray) -> None:
        """``place``: the text among the next ones to be added, and the first and last byte there."""
        alike = (np.full(len(keys), x, np.int32) for x in (length, len(self.texts)))
        self.found.append((keys, *(x.astype(np.int32) for x in (number, *place)), *alike))
        self.size += len(keys)

    def counts(self, at_once: int = 50_000) -> Iterator[pa.RecordBatch]:
        if not self.size:
            return
        keys, number, *place = (np.concatenate(x) for x in zip(*self.found))
        order = np.argsort(keys)
        begins = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        total = np.add.reduceat(number[order], begins, dtype=np.int64)
        for first in range(0, len(begins), at_once):
            text, start, end, length, run = (x[order[begins[first : first + at_once]]].tolist() for x in place)
            langs = [self.langs[r][t] for r, t in zip(run, text)]
            phrases = [b" ".join(self.texts[r][a:b].split()).decode() for r, a, b in zip(run, start, end)]
            columns = [langs, phrases, length, total[first : first + at_once]]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, COUNT_TYPES)], COUNT_COLUMNS)


def phrase_counts(texts: DataFrame, longest: int, min_count: int, counters: int = COUNTERS) -> DataFrame:
    """Exact counts of all phrases that occur ``min_count`` times in a language, written once.

    ``texts`` has ``text``, a number for its language and the language.  Rows without a phrase
    hold the number of all words of a language.
    """
    possible, leading = possible_phrases(texts.select("text", "lang_key"), longest, min_count, counters)
    mask = np.int64(-(1 << (64 - leading)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held = Counter(), Met()
        for batch in batches:
            for rows, data, offsets in texts_in_slices(batch.column(0), SLICE_BYTES):
                langs = batch.column(2)[rows].to_pylist()
                found = phrases_of(data, offsets, batch.column(1)[rows].to_numpy(), longest)
                for length, (keys, starts, ends) in enumerate(found, 1):
                    text = np.searchsorted(offsets, starts, "right") - 1
                    if length == 1:
                        for i, number in zip(*np.unique(text, return_counts=True)):
                            words[langs[i]] += int(number)
                    keys, first, number = np.unique(keys, return_index=True, return_counts=True)
                    there = possible.find(keys & mask)[0] >= 0
                    first = first[there]
                    held.add(keys[there], number[there], length, text[first], starts[first], ends[first])
                held.texts.append(data.tobytes().lower())
                held.langs.append(langs)
                if held.size > HELD_PHRASES:
                    yield from held.counts()
                    held = Met()
        yield from held.counts()
        columns = [[*words], [None] * len(words), [0] * len(words), [*words.values()]]
        yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, COUNT_TYPES)], COUNT_COLUMNS)

    counts = texts.mapInArrow(counted, COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
    return kept(counts.where(F.col("phrase").isNull() | (F.col("count") >= min_count)), "phrase_counts")


def _parts(phrase: str, words: str) -> Column:
    """All shorter phrases of two words or more inside a phrase."""
    every = F.split(phrase, " ")
    slices = F.transform(
        F.sequence(F.lit(2), F.col(words) - 1),
        lambda size: F.transform(
            F.sequence(F.lit(1), F.col(words) - size + 1), lambda at: F.array_join(F.slice(every, at, size), " ")
        ),
    )
    return F.array_distinct(F.flatten(slices))


def _ratio(factor: int, over: Column, under: Column) -> Column:
    """``factor * over / under`` rounded down, exact beyond 64 bits."""
    wide = [F.col(x) if isinstance(x, str) else x for x in (over, under)]
    return F.call_function("div", F.lit(factor).cast("decimal(10,0)") * wide[0].cast("decimal(19,0)"), wide[1].cast("decimal(20,0)"))


def collocations(
    documents: DataFrame,
    longest: int = 4,
    min_count: int = 30,
    covered_percent: int = 80,
    most_per_lang: int = 2000,
    text_column: str = "text",
    lang_column: str = "lang",
    counters: int = COUNTERS,
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's best phrases.

    Phrases have two to ``longest`` words, A-Z in lower case, within a clause, and occur ``a``
    times, at least ``min_count``.  Cut in two, its parts occur ``l`` and ``r`` times, and the
    score is ``2000000 * a / (l + r)`` rounded down, at the cut where that is lowest.  A phrase
    is left out if a longer one holds it in ``covered_percent`` of its occurrences.  ``n`` is
    the number of words in the language.

    Counts cover whole texts.  Null texts are empty, a null language is ``und``, repeated rows
    count again, and other columns are not read.  An empty table has no phrases.  Tasks tell
    phrases apart by 64-bit hashes.
    """
    lang = F.coalesce(column_of(documents, lang_column).cast("string"), F.lit("und"))
    texts = documents.select(column_of(documents, text_column).alias("text"), F.xxhash64(lang).alias("lang_key"), lang.alias("lang"))
    counts = phrase_counts(texts, longest, min_count, counters)
    phrases = counts.where(F.col("phrase").isNotNull())

    longer = phrases.where("words > 2").select("lang", F.explode(_parts("phrase", "words")).alias("phrase"), "count")
    longer = longer.groupBy("lang", "phrase").agg(F.max("count").alias("within"))
    covered = 100 * F.col("within").cast("decimal(19,0)") >= covered_percent * F.col("count").cast("decimal(19,0)")
    candidates = phrases.where("words > 1").join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    cuts = candidates.select("lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, char_length(first) + 2)"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)), ["lang", part])
    scored = cuts.withColumn("score", _ratio(2_000_000, F.col("a"), F.col("l") + F.col("r")))
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # The best of each share first, so that no task sorts all phrases of a language.
    shares = 1 + phrases.count() // 1_000_000
    best = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(shares))
    for keys in (["lang", share], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best)))
        scored = scored.where(F.col("rank") <= most_per_lang)
    words = counts.where(F.col("phrase").isNull()).select("lang", F.col("count").alias("n"))
    return scored.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of each language."""
    return collocations(read_documents(spark, folder))
