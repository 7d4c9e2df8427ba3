"""Helpers shared by the text operators: table reading, Arrow kernels over texts
and over sorted groups, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from claimwise.session import checkpoint_root

#: Rows of a few numbers each that a join may send to every executor: some tens of MB.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Compute a frame once and keep it in the session's shared checkpoint folder.

    Later steps read the stored rows, so a lost executor never makes Spark repeat
    the work behind them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Mark a stored frame of narrow rows for a broadcast join if it has few enough of them.

    Larger ones are left to a shuffle join, with the same result. ``weight`` says as how
    many narrow rows a row with a list counts.
    """
    rows = df.agg(F.sum(F.lit(1) if weight is None else weight)).first()[0]
    return F.broadcast(df) if (rows or 0) <= BROADCAST_ROWS else df


def map_texts(df: DataFrame, text: str, fields: T.StructType,
              kernel: Callable[[], Callable[[list], list]], keep: list[str],
              also: str | None = None) -> DataFrame:
    """Add columns computed from a text column by a Python kernel, batch by batch.

    ``kernel()`` runs once in each task and returns a function from a list of
    UTF-8 byte strings (or None) to one list of values for each of ``fields``.
    The columns in ``keep`` pass through; one named like a new field is replaced. With
    ``also``, the function gets pairs of a text and that column's value.
    """
    kept = [c for c in keep if c not in fields.names]
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("__text"),
                       *([F.col(f"`{also}`").alias("__also")] if also else []))
    schema = T.StructType([source.schema[c] for c in kept] + fields.fields)
    out = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = kernel()
        for batch in batches:
            texts = batch.column(len(kept)).cast(pa.binary()).to_pylist()
            if also:
                texts = list(zip(texts, batch.column(len(kept) + 1).to_pylist()))
            made = [pa.array(v, type=out.field(len(kept) + i).type)
                    for i, v in enumerate(work(texts))]
            columns = [batch.column(i).cast(out.field(i).type) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays(columns + made, schema=out)

    return source.mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Recut batches that are sorted by ``key`` so that no group spans two tables.

    Memory holds one batch and the largest group, so callers bound their groups.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1]
        cut = pc.index(keys, last).as_py()
        if held and (cut or held[-1].column(key)[-1] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def split_groups(members: DataFrame, keys: list[str], member: str, block: int) -> DataFrame:
    """Spread the members of each group of two or more over tasks of bounded size.

    A group of up to ``block`` rows stays whole. A larger one is cut into blocks,
    and each pair of blocks forms one unit of work, so any two members meet in
    some unit and no unit holds much more than twice ``block`` rows. Groups of one
    row are left out. Adds the column ``unit``.
    """
    sizes = (members.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
             .select(*keys, F.ceil(F.col("__n") / block).cast("int").alias("__blocks")))
    own = F.pmod(F.xxhash64(member, F.lit("block")), F.col("__blocks")).cast("int")
    return (members.join(sizes, keys)
            .withColumn("__own", own)
            .withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1)))
            .withColumn("unit", F.xxhash64(*keys, F.least("__own", "__other"),
                                           F.greatest("__own", "__other")))
            .drop("__own", "__other", "__blocks"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node``, ``component``.

    Distributed union-find: every round hangs the larger neighbours of each node,
    then the smaller ones, below the smallest neighbour, until all nodes of a
    component point straight at its smallest one. Rounds grow with the logarithm of
    a component's size. Each round is checkpointed; no rows reach the driver. An empty
    input gives an empty result.
    """
    links = settle(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where("u <> v").distinct())
    while True:
        # Done once each node hangs below one other, below which nothing else stands.
        ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
            links.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        open_ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 AND up > 0")
        if not open_ends.agg(F.count(F.lit(1))).first()[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        links = settle(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionAll(small.select("u", F.col("m").alias("v")))
                       .where("u <> v").distinct())
