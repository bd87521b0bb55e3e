"""Blocks of names that chains of shared groups connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyflow.session import ensure_rdd_checkpoint_dir


def connected_blocks(members: DataFrame, group: str, name: str) -> DataFrame:
    """``name, block``: the smallest name that each name is connected to.

    Names of one group are connected, and so are names with a chain of groups between them.
    ``members`` has a row for each group and name, without nulls.  In each round a name takes
    the smallest block of all its groups, and then that block's own block, so long chains
    shrink by more than half.  A group is never expanded into pairs of its names, and large
    groups and frequent names are aggregated before their shuffle.  Each round is checkpointed,
    and the loop ends when a round changes no block.
    """
    ensure_rdd_checkpoint_dir(members.sparkSession)
    members = members.select(F.col(group).alias("group"), F.col(name).alias("name")).distinct().checkpoint()
    blocks = members.select("name").distinct().withColumn("block", F.col("name")).checkpoint()
    while True:
        least = members.join(blocks, "name").groupBy("group").agg(F.min("block").alias("least"))
        nearer = members.join(least, "group").groupBy("name").agg(F.min("least").alias("near"))
        parents = blocks.select(F.col("name").alias("near"), F.col("block").alias("further"))
        found = blocks.join(nearer, "name").join(parents, "near")
        found = found.select("name", F.least("near", "further").alias("now"), "block").checkpoint()
        changed = not found.where("now != block").isEmpty()
        blocks = found.select("name", F.col("now").alias("block"))
        if not changed:
            return blocks
