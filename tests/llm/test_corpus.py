"""Url rules, quality, mixing, languages, language model and packing on small made-up tables."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eddyflow.llm import language, language_model, mixing, packing, quality, url_rules

ODD = [(1, None, None), (2, "", "a"), (3, " \t\n", None), (None, "One line", "b"), (4, "x" * 50_000, "a"),
       (5, "word " * 5_000, "a"), (5, "word " * 5_000, "a"), (6, "Ça va. Don't 12%", "b")]


@pytest.fixture
def odd(spark):
    rows = [(i, t, s, "en", 1) for i, t, s in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, words int")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_url_rules_against_every_rule_in_turn(spark):
    rules = url_rules.RULES | {"a.example.net/": "allow", "net/x/y": "allow"}
    hosts = ["net", "example.net", "a.example.net", "b.a.example.net", "myexample.net", "example.com", "org", "w.org"]
    paths = ["", "/", "/en", "/en/", "/en/1.html?x=/de/", "/de/2", "/fr/#a", "/x/yz", "/x/", "?q=/en/"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "example.net/en/", "HTTP://EXAMPLE.NET/EN/"]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    for row in table.select("url", url_rules.judge_urls(F.col("url"), rules).alias("j")).collect():
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", row["url"] or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = []
        for rule in rules:
            rule_host, _, rule_path = rule.partition("/")
            if f".{host}".endswith(f".{rule_host}") and path.startswith(f"/{rule_path}"):
                fits.append((len(rule_host), len(rule_path), rule))
        rule = max(fits)[2] if fits else None
        assert tuple(row["j"]) == (host, path, rule, rules.get(rule, "allow"))


def measured(text):
    words = words_of(text)
    grams = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if grams[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if words_of(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_rules_that_reject_most_at_least_cost_come_first(spark):
    texts = spark.range(3000).selectExpr("repeat('word ', 40) AS text")
    rules = tuple(
        quality.Rule(name, rejects)
        for name, rejects in {
            "none": lambda text: F.char_length(text) < 0,
            "slow": lambda text: F.size(F.filter(F.sequence(F.lit(1), F.lit(20_000)), lambda i: F.hash(text, i) != 7)) > 0,
            "quick": lambda text: F.char_length(text) > 0,
        }.items()
    )
    some = quality._some(texts, 500)
    assert 300 < some.count() < 700
    assert [rule.name for rule in quality.rule_order(some, rules)] == ["quick", "slow", "none"]
    assert quality.rule_order(texts.limit(0), rules) == list(rules)


def test_quality_measures(spark, odd):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["a", "b%", "c\n", "é"]) for _ in range(rng.randint(0, 60))) for _ in range(60)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for table, expected in ((made, texts), (odd, [t for _, t, _ in ODD])):
        rows = quality.quality(table).collect()
        assert sorted(tuple(r[c] for c in columns) for r in rows) == sorted(map(measured, expected))
        for r in rows:
            assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
            assert not (r["base_failed"] and r["kept"])


def test_cascade_keeps_what_no_rule_rejects_in_any_order(spark):
    texts = ["plain words here", "#### $$$$ %%%%", "12345 67890 1", "a\na\na\na", None]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for rules in (quality.RULES, quality.RULES[::-1]):
        kept = table.filter(quality.cascade(F.col("text"), list(rules))).collect()
        assert [r["text"] for r in kept] == ["plain words here"]


def test_mix_meets_each_budget(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 50)
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, again = (mixing.mix_sources(table)[0].toPandas() for _ in range(2))
    assert dict(zip(taken.doc_id, taken.taken)) == dict(zip(again.doc_id, again.taken))
    assert (taken.taken <= 3 * taken["size"]).all()
    total = taken["size"].sum()
    for source, weight in (("a", 1), ("b", 2), ("c", 3), (None, 1)):
        part = taken[taken.source.isna() if source is None else taken.source == source]
        assert part["size"].sum() == part.source_size.iloc[0]
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 1
        assert part.target.iloc[0] <= 3 * part.source_size.iloc[0] + 1e-6
    assert math.isclose(taken.groupby("source", dropna=False).target.first().sum(), total)


def test_shares_over_the_limit_go_to_the_others():
    assert mixing.share_out([10, 100, 1000], [1, 1, 1], 1110, 3) == [30, 300, 780]
    assert mixing.share_out([0, 0], [1, 1], 0, 3) == [0, 0]


def test_gradients_match_differences():
    net, rng = language.Network.random(3, 4, 1), np.random.default_rng(0)
    for name in ("read", "keep", "name"):
        setattr(net, name, getattr(net, name).astype(float))
    symbols, label = rng.integers(0, 257, (5, 6)), np.array([0, 1, 2, 0, 1, 2])

    def loss():
        chances, there = net.labels(symbols)[0], symbols != language.NO_BYTE
        return -(np.log(chances[:, label, np.arange(6)]) * there).sum() / there.sum()

    for name, grads in zip(("read", "keep", "name"), net.gradients(symbols, label)):
        weights = getattr(net, name)
        at = np.unravel_index(np.abs(grads).argmax(), grads.shape)
        sides = []
        for step in (1e-4, -2e-4):
            weights[at] += step
            sides.append(loss())
        weights[at] += 1e-4
        assert math.isclose((sides[0] - sides[1]) / 2e-4, grads[at], rel_tol=1e-2)


def test_held_out_documents_get_their_language(spark):
    rng = random.Random(3)
    parts = {"xx": ["ka", "ri", "mo", "tu"], "yy": ["sch", "ein", "ung", "ber"]}
    rows = []
    for i in range(400):
        lang = rng.choice(["xx", "yy"])
        text = " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(rng.randint(5, 60)))
        rows.append((i, text, lang))
    rows += [(1000, None, "xx"), (1001, "", "xx"), (1002, "12 % 34", "xx")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = language.held_out(F.col("doc_id"), 3)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_languages(table, ~out).collect()}
    assert [got[i] for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    unseen = [(i, lang) for i, _, lang in rows[:400] if zlib.crc32(str(i).encode()) % 3 == 1]
    assert sum(got[i][0] == lang for i, lang in unseen) >= 0.98 * len(unseen)


def test_languages_with_empty_texts_only_are_not_learned(spark):
    rows = [(1, "", "aa"), (2, "ka ri mo", "xx"), (3, "", "mm"), (4, "sch ein ung", "yy")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(table, F.lit(True)).collect()}
    assert got == {1: "und", 2: "xx", 3: "und", 4: "yy"}


def test_each_row_is_identified_by_its_own_text(spark):
    rows = [(1, "ka ri mo", "xx"), (1, "12 % 34", None), (None, "56 78", None), (None, "ri ka", "xx")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["text"] for r in language.drop_unidentified(table).collect()} == {"ka ri mo", "ri ka"}


def test_probabilities_of_all_words_add_up_to_one(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("a b c d e f gg hh".split()) for _ in range(rng.randint(0, 9))) for _ in range(60)]
    known = sorted({w for t in texts for w in t.split()})
    asked = [(i, f"a {w}") for i, w in enumerate([*known, "unknown"])] + [(99, "a")]
    rows = [(None, t, True) for t in texts] + [(i, t, False) for i, t in asked]
    table = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    model = language_model.count_model(table.filter("learn").select("text"))
    chances = []
    for _, text in asked:
        data = text.encode()
        _, score = model.score(language_model.tokens(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0])
        chances.append(10 ** score[1])  # of the token after "a"; in the last text, of the end
    assert math.isclose(sum(chances), 1)


def test_counts_and_base_scores(spark, odd):
    got = language_model.score_texts(odd, F.col("doc_id") != 4).collect()
    train = Counter(w for i, t, _ in ODD if i not in (4, None) for w in [*words_of((t or "").lower()), None])
    total, distinct = sum(train.values()), len(train)
    expected = []
    for _, text, _ in ODD:
        tokens = [*words_of((text or "").replace("D", "d").replace("O", "o")), None]
        base = sum(math.log10((train[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        expected.append((len(tokens), total, round(base, 4)))
    assert sorted((r["n_tokens"], r["train_tokens"], round(r["base_score"], 4)) for r in got)[:3] == sorted(expected)[:3]
    assert all(r["score"] <= 0 for r in got)


def test_curve_visits_neighbours():
    cells = np.array(np.meshgrid(*[np.arange(8)] * 3, indexing="ij")).reshape(3, -1)
    keys = packing.hilbert_key(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[:, np.argsort(keys)], axis=1)).sum(axis=0) == 1).all()


def test_every_id_is_packed_once(odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(odd, path, kept_words=2).toPandas().sort_values(["sequence_id", "offset"])
    whole = Tokenizer.from_file(path)
    ids = Counter(tuple([*whole.encode(t or "", add_special_tokens=False).ids, 2]) for _, t, _ in ODD)
    assert pieces.length.sum() == sum(len(x) * n for x, n in ids.items())
    single = pieces[pieces.doc_id.isin([1, 2, 3, 4, 6])].sort_values(["doc_id", "start"])
    for doc_id, part in single.groupby("doc_id"):
        got = tuple(np.frombuffer(b"".join(part["ids"]), "<u4").tolist())
        assert ids[got] and len(got) == part.doc_tokens.iloc[0]
    lengths = pieces.groupby("sequence_id").length.sum()
    assert (lengths <= 4096).all() and all(n & (n - 1) == 0 for n in lengths)
    assert (pieces.offset == pieces.groupby("sequence_id").length.cumsum() - pieces.length).all()


def test_special_tokens_are_matched_in_their_own_case():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "The End<|EndOfText|> and <|endoftext|> THE <|ENDOFTEXT|>"  # made up for this test
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.WordIds(path).of(text), "<u4").tolist() == expected


def test_empty_tables(odd):
    none, path = odd.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert quality.quality(none).count() == 0
    assert mixing.mix_sources(none)[0].count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert language.identify_languages(none, F.lit(True)).count() == 0
    assert language_model.score_texts(none, F.lit(True)).count() == 0
    assert packing.pack_documents(none, path).count() == 0
