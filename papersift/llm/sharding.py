"""Shards by jump consistent hashing, with a gapless slot for every row of a shard."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papersift.llm.storage import materialise
from papersift.session import ship_package


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every 64-bit key, from the key and the number of shards alone.

    Follows Lamping and Veach's jump consistent hash: a key's random sequence names the shard
    counts at which it would move, and the last such jump below ``shards`` is its place. Going from
    n to n + 1 shards moves one key in n + 1, always into the new shard.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    state = keys.astype(np.uint64, copy=True)
    at = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        step = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        state[moving] = step
        jump = ((at[moving] + 1) * (float(1 << 31) / ((step >> np.uint64(33)).astype(np.float64) + 1))).astype(np.int64)
        inside = jump < shards
        moving = moving[inside]
        at[moving] = jump[inside]
    return at.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """Column form of ``jump_hash``; any key type is hashed to 64 bits first, null like a value."""
    place = F.pandas_udf(lambda k: pd.Series(jump_hash(k.to_numpy(), shards)), "int")
    return place(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot, grown_shard`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one, ``slot`` numbers the rows of a shard from 0
    without gaps, and ``grown_shard`` is the shard after one more is appended. A null text counts
    as empty; equal ids share a shard but have slots of their own.

    Slots come from counts per task and shard, so no task sees a whole shard.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col(id_col), shards).alias("shard"),
        shard_of(F.col(id_col), shards + 1).alias("grown_shard"),
        F.spark_partition_id().alias("_task"),
        F.monotonically_increasing_id().alias("_row"),
    )
    rows = materialise(rows, "shards")  # fixes which rows a task numbers
    counts = rows.groupBy("shard", "_task").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    own = F.row_number().over(Window.partitionBy("shard", "_task").orderBy("_row")) - 1
    return (
        rows.withColumn("_own", own)
        .join(first, ["shard", "_task"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("_first") + F.col("_own")).alias("slot"), "grown_shard")
    )


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", files_per_shard: int = 1) -> None:
    """Write all columns of ``docs`` as Parquet below ``path/shard=<k>``, in about ``files_per_shard`` files each."""
    ship_package(docs.sparkSession)
    placed = docs.withColumn("shard", shard_of(F.col(id_col), shards))
    part = F.floor(F.rand(7) * files_per_shard)
    placed.repartition(shards * files_per_shard, "shard", part).write.partitionBy("shard").parquet(path)
