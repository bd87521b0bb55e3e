"""Exact, near and partial duplicates against brute force on small made-up tables."""

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from eddyflow.llm import components, exact_dedup, line_dedup, repeats, simhash

ODD = [
    (1, None), (2, ""), (3, " \t\n"), (4, "One line"), (5, "One line"), (6, "a\n\nb\n"), (None, "One line"),
    (None, None), (7, "x" * 50_000), (8, "word " * 5_000), (9, "Été é"), (4, "One line"),
]


@pytest.fixture
def odd(spark):
    rows = [(i, t, "digest", 5) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, `n.rows` int")


def test_exact_groups_keep_the_largest_id(spark, odd):
    groups, _ = exact_dedup.exact_duplicates(odd)
    got = sorted(map(str, (tuple(r) for r in groups.select("doc_id", "keep_id", "group_size", "kept").collect())))
    members = defaultdict(list)
    for i, t in ODD:
        members[t or ""].append(i)
    expected = []
    for ids in members.values():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [str((i, keep, len(ids), i == keep)) for i in ids]
    assert got == sorted(expected)


def test_frequent_texts_are_found_and_dropped(spark):
    rows = [(i, "often" if i % 3 == 0 else f"text {i // 2}") for i in range(6_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    _, frequent = exact_dedup.exact_duplicates(table)
    assert [(r["keep_id"], r["group_size"]) for r in frequent.collect()] == [(5997, 2000)]
    last = {t: i for i, t in rows}
    kept = exact_dedup.drop_exact_duplicates(table)
    assert kept.columns == ["doc_id", "text"]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(last.values())


def test_dropping_copies_keeps_odd_columns(odd):
    kept = exact_dedup.drop_exact_duplicates(odd)
    assert kept.columns == odd.columns
    assert {r["text"] or "" for r in kept.collect()} == {t or "" for _, t in ODD}


def test_one_row_stays_of_repeated_rows_and_null_ids(spark):
    texts = {i: " ".join(f"w{i * 100 + j}" for j in range(60)) for i in range(4)}
    rows = [(1, texts[0])] * 3 + [(None, texts[1])] * 2 + [(5, texts[2]), (5, texts[3]), (None, texts[3])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted(map(str, [(1, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3])]))
    for drop in (exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates):
        assert sorted(str(tuple(r)) for r in drop(table).collect()) == expected


def lines_kept(texts, least):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    for text in texts:
        lines = (text or "").split("\n")
        rest = [x for x in lines if not key(x) or seen[key(x)] < least]
        yield len(lines), len(lines) - len(rest), "\n".join(rest)


def test_shared_lines(spark, odd):
    rng = random.Random(5)
    pool = ["Header", " header\t", "footer", "", "  ", "É", "é", *(f"line {i}" for i in range(40))]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randint(0, 9))) for _ in range(120)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = line_dedup.drop_shared_lines(table, min_documents=10).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == list(lines_kept(texts, 10))
    got = [tuple(r)[1:] for r in line_dedup.drop_shared_lines(odd, min_documents=3).collect()]
    assert sorted(got) == sorted(lines_kept([t for _, t in ODD], 3))


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 30)] + [(300, 200), (7, 7)]
    rng.shuffle(links)
    got = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 0 for i in range(61)} | {100 + i: 100 for i in range(30)} | {200: 200, 300: 200}
    assert got == expected


def test_pairs_within_three_bits(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for x in list(prints):
        for bits in (1, 2, 3, 4):
            y = x
            for b in rng.sample(range(64), bits):
                y ^= 1 << b
            prints.add(y)
    prints = sorted(prints)
    rows = [(i, x - 2**64 if x >= 2**63 else x) for i, x in enumerate(prints)]
    found = simhash.close_pairs(spark.createDataFrame(rows, "node long, fingerprint long")).collect()
    expected = {(j, i) for i, j in itertools.combinations(range(len(prints)), 2) if (prints[i] ^ prints[j]).bit_count() <= 3}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_fingerprints_take_the_majority_of_shingle_bits(spark, odd):
    got = simhash.near_duplicates(odd).collect()
    assert len(got) == len(ODD)
    for row in got:
        texts = [t or "" for i, t in ODD if i == row["doc_id"]]
        if row["doc_id"] is None:
            continue
        words = re.sub(b"[A-Z]", lambda m: m[0].lower(), texts[0].encode()).split()
        runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
        bits = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
        assert row["fingerprint"] % 2**64 == bits
    blank = {r["component_id"] for r in got if r["fingerprint"] == 0}
    assert blank == {1}


def test_near_copies_leave_one(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3_000)]
    text = [rng.choice(words) for _ in range(4_000)]
    rows = [(i, " ".join([*text[:i], "changed", *text[i + 1 :]])) for i in range(5)]
    rows += [(10 + i, " ".join(rng.choice(words) for _ in range(300))) for i in range(5)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 10, 11, 12, 13, 14]


def test_repeated_passages_are_caught_wherever_they_stand(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(5_000)]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows = []
    for i in range(200):
        passage = some(55)
        rows += [(2 * i, f"{some(rng.randint(0, 80))} {passage} {some(40)}")]
        rows += [(2 * i + 1, f"{some(rng.randint(0, 80))} {passage} {some(30)}")]
    rows += [(1_000 + i, some(200)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeats.repeated_passages(table).collect()
    caught = {r["doc_id"] for r in found}
    assert caught <= {2 * i + 1 for i in range(200)} and len(caught) >= 196
    texts = dict(rows)
    for r in found:
        assert r["doc_id"] - 1 in r["kept_in"]
        assert texts[r["doc_id"]].encode()[r["start"] :][: r["length"]].decode().strip() in texts[r["doc_id"] - 1]
    rest = {r["doc_id"]: r["text"] for r in repeats.drop_repeated_passages(table).collect()}
    assert rest.keys() == texts.keys()
    for r in found:
        assert len(rest[r["doc_id"]]) == len(texts[r["doc_id"]]) - r["length"]


def test_pieces_from_several_documents_are_no_passage(spark):
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9))) for _ in range(12)]
    texts = [[rng.choice(words) for _ in range(200)] for _ in range(300)]
    runs = Counter(run for t in texts for run in {tuple(t[i : i + 12]) for i in range(len(t) - 11)})
    assert max(runs.values()) == 1
    texts.append([*texts[3][20:80], *texts[5][100:150]])
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = repeats.repeated_passages(table).collect()
    assert {(r["doc_id"], *r["kept_in"]) for r in found} == {(300, 3), (300, 5)}
    for r in found:
        passage = " ".join(texts[300])[r["start"] :][: r["length"]].strip()
        assert passage in " ".join(texts[r["kept_in"][0]]) and len(passage.split()) == r["n_words"] >= 12
    assert sum(r["n_words"] for r in found) >= 70


def test_passages_of_repeated_rows_and_shared_ids(spark):
    rng = random.Random(8)
    some = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))
    passages = [some(60) for _ in range(20)]
    rows = [(i, f"{some(9)} {p} {some(9)}") for i, p in enumerate(passages)]
    rows += [(100 + i, f"{some(30)} {p} {some(9)}") for i, p in enumerate(passages)]
    found = [
        sorted(tuple(r) for r in repeats.repeated_passages(spark.createDataFrame(x, "doc_id long, text string")).collect())
        for x in (rows, rows * 2)
    ]
    assert found[0] == found[1] and {r[0] for r in found[0]} == set(range(100, 120))
    other = some(80)
    table = spark.createDataFrame([*rows, (100, other)], "doc_id long, text string")
    rest = [r["text"] for r in repeats.drop_repeated_passages(table).filter("doc_id = 100").collect()]
    assert other in rest and len(rest) == 2 and not any(passages[0] in x for x in rest)


def test_repeats_in_odd_rows(odd):
    found = repeats.repeated_passages(odd).collect()
    assert found == []
    assert repeats.drop_repeated_passages(odd).count() == len(ODD)


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    assert exact_dedup.exact_duplicates(none)[0].count() == 0
    assert exact_dedup.drop_exact_duplicates(none).count() == 0
    assert line_dedup.drop_shared_lines(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.repeated_passages(none).count() == 0


def test_the_search_for_close_pairs_is_not_gathered_in_one_place(spark, scratch):
    # A small file whose rows multiply during the search.
    spark.range(100).selectExpr("id AS node", "xxhash64(id) AS fingerprint").write.parquet(f"{scratch}/prints")
    pairs = simhash.close_pairs(spark.read.parquet(f"{scratch}/prints"))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
