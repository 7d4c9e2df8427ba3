"""Stable sharding of documents by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.common import read_table, settle

SHARDS = 16
#: Rows numbered together; the rows of a shard are numbered block by block.
BLOCK_BITS = 16


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a 64-bit key by jump consistent hashing.

    The key seeds a linear congruential generator, whose numbers say at which count of
    shards the key next moves; its shard is the last move below ``shards``. With one
    more shard, a key either stays or moves to the new one. Numbers are decimals since
    Spark's long type can't hold unsigned products.
    """
    modulus = "18446744073709551616BD"
    start = F.struct(F.pmod(key.cast("decimal(20,0)"), F.expr(modulus)).cast("decimal(20,0)").alias("key"),
                     F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))

    def step(state, _):
        number = ((state["key"] * F.expr("2862933555777941757BD") + F.expr("1BD"))
                  % F.expr(modulus)).cast("decimal(20,0)")
        high = F.floor(number / F.expr("8589934592BD")).cast("double")
        moved = F.floor((state["next"] + 1) * (F.lit(float(1 << 31)) / (high + 1))).cast("long")
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(number.alias("key"), state["next"].alias("shard"), moved.alias("next")))

    # Each move goes to a higher shard, so there are at most as many as shards.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step,
                       lambda s: s["shard"].cast("int"))


def number_rows(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in no promised order.

    Rows are counted in blocks of bounded size, and each block starts where the counts
    of the earlier ones end, so a group of any size spreads over many tasks.
    """
    placed = settle(rows.withColumn("__row", F.monotonically_increasing_id()))
    placed = placed.withColumn("__block", F.shiftright("__row", BLOCK_BITS))
    starts = placed.groupBy(group, "__block").agg(F.count(F.lit(1)).alias("__n")).selectExpr(
        group, "__block",
        f"sum(__n) OVER (PARTITION BY {group} ORDER BY __block) - __n AS __start")
    numbered = placed.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {group}, __block ORDER BY __row) - 1 AS __at")
    return (numbered.join(starts, [group, "__block"]).withColumn(name, F.col("__start") + F.col("__at"))
            .select(*rows.columns, name))


def shard_documents(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Assign each document to a shard by its id, with a slot in the shard.

    ``size`` is the text's UTF-8 length plus 1 (a null text counts as empty),
    ``grown_shard`` the shard if there were one more. The id and the number of shards
    alone decide, so repeated ids share a shard, and null ids have one of their own.
    Slots count from 0 without gaps; their order is not defined. Other columns are
    ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    key = F.xxhash64(F.col(doc_id))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        jump_shard(key, shards).alias("shard"), jump_shard(key, shards + 1).alias("grown_shard"))
    return number_rows(rows, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread all documents over sixteen shards."""
    return shard_documents(read_table(spark, data_dir, "documents"))
