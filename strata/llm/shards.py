"""Shards of nearly equal bytes by Karmarkar-Karp differencing.

Equal texts form a group that stays in one shard.  Differencing keeps partial partitions, each
with one pile per shard, and repeatedly combines the two with the largest spread, the largest
pile of one with the smallest of the other.  Groups are dealt to blocks of bounded size; every
block is partitioned in its own task, and the same differencing then combines the piles of
many blocks at a time, in levels, until one block is left.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

SHARDS = 16
#: Groups that one task partitions, about.
BLOCK_GROUPS = 50_000
#: Blocks whose piles one task combines, about.
BLOCKS_AT_ONCE = 2000
#: Parts of each shard that are numbered side by side.
PARTS = 64


def difference(partitions: list[list[int]]) -> list[list[int]]:
    """Combine partitions into one; returns for each the final pile of each of its piles.

    Every partition lists the sizes of its piles; all have the same number of piles.
    """
    if not partitions:
        return []
    shards = len(partitions[0])
    heap, joined = [], []

    def push(node: int, piles: list[tuple[int, int]]) -> None:
        piles.sort(reverse=True)
        heapq.heappush(heap, (piles[-1][0] - piles[0][0], node, piles))

    for node, sizes in enumerate(partitions):
        push(node, [(size, pile) for pile, size in enumerate(sizes)])
    while len(heap) > 1:
        _, first, large = heapq.heappop(heap)
        _, second, small = heapq.heappop(heap)
        node = len(partitions) + len(joined)
        joined.append((first, [p for _, p in large], second, [p for _, p in reversed(small)]))
        push(node, [(a[0] + b[0], pile) for pile, (a, b) in enumerate(zip(large, reversed(small)))])
    final: dict[int, list[int]] = {heap[0][1]: list(range(shards))}
    for at in range(len(joined) - 1, -1, -1):
        place = final.pop(len(partitions) + at)
        first, of_first, second, of_second = joined[at]
        for node, order in ((first, of_first), (second, of_second)):
            final[node] = [0] * shards
            for pile, own in enumerate(order):
                final[node][own] = place[pile]
    return [final[node] for node in range(len(partitions))]


def assign_shards(groups: DataFrame, shards: int = SHARDS, block_groups: int = BLOCK_GROUPS) -> DataFrame:
    """``key, shard`` for groups with columns key and size, so that shards get nearly equal sizes."""
    ensure_checkpoint_dir(groups.sparkSession)
    blocks = max(1, -(-groups.count() // block_groups))

    def partition(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "key"], ascending=[False, True])
        place = difference([[int(size)] + [0] * (shards - 1) for size in block["size"]])
        return pd.DataFrame({"key": block["key"], "size": block["size"], "block": block["block"],
                             "pile": [p[0] for p in place]})

    key = groups.schema["key"].dataType.simpleString()
    piled = (groups.select("key", "size", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("block"))
             .groupBy("block").applyInPandas(partition, f"key {key}, size long, block int, pile int").checkpoint())

    def combine(part: pd.DataFrame) -> pd.DataFrame:
        table = part.pivot(index="block", columns="pile", values="size").reindex(columns=range(shards)).fillna(0).astype("int64")
        place = difference(table.to_numpy().tolist())
        rows = [(block, pile, part["above"].iloc[0], shard)
                for block, found in zip(table.index, place) for pile, shard in enumerate(found)]
        return pd.DataFrame(rows, columns=["block", "pile", "above", "shard"])

    # Piles of many blocks are combined to piles of one larger block, level by level.
    while blocks > 1:
        blocks = -(-blocks // BLOCKS_AT_ONCE)
        sizes = piled.groupBy("block", "pile").agg(F.sum("size").alias("size"))
        places = (sizes.withColumn("above", F.pmod("block", F.lit(blocks)).cast("int"))
                  .groupBy("above").applyInPandas(combine, "block int, pile int, above int, shard int"))
        piled = (piled.join(places, ["block", "pile"])
                 .select("key", "size", F.col("above").alias("block"), F.col("shard").alias("pile")))
    return piled.select("key", F.col("pile").alias("shard"))


def shard_documents(documents: DataFrame, shards: int = SHARDS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col, size, text_crc32, shard, slot`` for every row.

    The size of a row is the bytes of its text plus 1; a null text counts as an empty one, and
    both belong to one group.  Slots number the rows of a shard from 0 without gaps.  A group
    larger than an even share of all bytes still stays whole.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("key"))
    groups = rows.groupBy("key").agg(F.sum("size").alias("size"))
    placed = (rows.join(assign_shards(groups, shards), "key")
              .withColumn("part", F.pmod(F.xxhash64(id_col, "key"), F.lit(PARTS)).cast("int")).checkpoint())
    before = (placed.groupBy("shard", "part").count()
              .selectExpr("shard", "part", "sum(count) over (partition by shard order by part) - count as skipped"))
    number = F.expr(f"row_number() over (partition by shard, part order by `{id_col}`, key)")
    return (placed.withColumn("number", number).join(F.broadcast(before), ["shard", "part"])
            .select(id_col, "size", "text_crc32", "shard", (F.col("skipped") + F.col("number") - 1).alias("slot")))


def shard_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document; shards have nearly equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
