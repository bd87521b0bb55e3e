"""Connected blocks against a plain union of groups."""

import random

from eddyflow.operators.blocks import connected_blocks


def test_long_chains_and_large_groups(spark):
    rng = random.Random(9)
    groups = [[f"c{i:03}", f"c{i + 1:03}"] for i in range(200) if i != 120]  # two chains
    groups += [[f"n{rng.randint(0, 300)}" for _ in range(rng.randint(1, 3))] for _ in range(150)]
    groups += [[f"é{i}" for i in range(500)], ["é7", "c150"], ["alone"], ["alone", "alone"]]
    block = {}
    for names in groups:
        joined = set(names).union(*(block.get(x, ()) for x in names))
        block.update(dict.fromkeys(joined, joined))
    rows = [(i, name) for i, names in enumerate(groups) for name in names]
    found = connected_blocks(spark.createDataFrame(rows, "g int, n string"), "g", "n")
    assert dict(map(tuple, found.collect())) == {name: min(names) for name, names in block.items()}


def test_no_groups(spark):
    assert connected_blocks(spark.createDataFrame([], "g int, n string"), "g", "n").collect() == []
