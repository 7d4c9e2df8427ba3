"""Approximate nearest neighbours by multiprobe p-stable hashing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.llm.common import read_table, settle, whole_groups

NEIGHBOURS = 20
#: Hash tables, hash functions in each, and the width of a function's cells for vectors of
#: length 1. More functions make smaller buckets: add some, and probes, for larger tables.
TABLES, FUNCTIONS, WIDTH = 4, 6, 2.5
#: Buckets that a query visits in each table and band of lengths.
PROBES = 24
#: Place of a band's number in a bucket's, above the table and eight bits for each function.
BAND_BITS = 8 * FUNCTIONS + TABLES.bit_length()
#: Vectors of a bucket compared at once; a larger bucket is cut into several.
BLOCK = 2048
#: Vectors that give each query a lower bound: what scores less than the query's 2 * k-th
#: best of this sample isn't among its k best of all rows, and tasks don't pass it on.
SAMPLE = 2048
#: Neighbours that a task holds before it passes them on.
HELD = 1_000_000
#: Numbers in the vectors of those queries that are compared with all rows in one pass: 64 MB.
PASS_NUMBERS = 8_000_000


class Hashing:
    """p-stable hash functions for the largest inner product.

    Vectors are indexed in bands of similar length, so that a few long ones don't make all
    others look alike. An indexed vector is divided by the largest length of its band and
    gets one more component that makes its length 1; a query is scaled to length 1 and gets
    a zero. The nearest points of a band then have its largest inner products.
    ``longest`` holds the largest length of each band by the band's number.
    """

    def __init__(self, size: int, longest: dict[int, float], seed: int = 5):
        rng = np.random.default_rng(seed)
        self.longest = longest
        self.lines = rng.normal(size=(size + 1, TABLES * FUNCTIONS))
        self.offset = rng.uniform(0, WIDTH, TABLES * FUNCTIONS)
        self.moves = np.array(list(product((-1, 0, 1), repeat=FUNCTIONS)))

    def place(self, vectors: np.ndarray, extra: np.ndarray) -> np.ndarray:
        found = (np.column_stack([vectors, extra]) @ self.lines + self.offset) / WIDTH
        return found.reshape(len(vectors), TABLES, FUNCTIONS)

    @staticmethod
    def bucket(cells: np.ndarray) -> np.ndarray:
        """One number per table and combination of cells, of 8 bits each."""
        code = np.broadcast_to(np.arange(TABLES).reshape(1, TABLES, *[1] * (cells.ndim - 3)), cells.shape[:-1])
        for i in range(FUNCTIONS):
            code = code << 8 | (cells[..., i] & 255)
        return code

    def home(self, vectors: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        scaled = vectors / np.array([self.longest[b] for b in bands])[:, None]
        rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))
        return self.bucket(np.floor(self.place(scaled, rest)).astype(np.int64)) + (bands[:, None] << BAND_BITS)

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """The buckets that a query visits in each band, the likeliest to hold neighbours first.

        A move to the next cell costs the squared way to its border.
        """
        length = np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
        place = self.place(vectors / length, np.zeros(len(vectors)))
        cell = np.floor(place)
        below = place - cell
        cost = sum(np.where(m == 0, 0.0, np.where(m < 0, below[..., [i]], 1 - below[..., [i]]) ** 2)
                   for i, m in enumerate(self.moves.T))
        order = np.argsort(cost, axis=-1, kind="stable")[..., :PROBES]
        found = self.bucket(cell[:, :, None, :].astype(np.int64) + self.moves[order])
        found = found.reshape(len(vectors), -1)
        return np.concatenate([found + (band << BAND_BITS) for band in self.longest], axis=1)


def best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best different vectors of each query; ties go to the smaller id."""
    order = np.lexsort((vec, -score, query))
    q, v = query[order], vec[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (q[1:] != q[:-1]) | (v[1:] != v[:-1])  # a vector found in two tables has one score
    order, q = order[new], q[new]
    first = np.flatnonzero(np.concatenate([[True], q[1:] != q[:-1]])) if len(q) else np.array([], dtype=int)
    rank = np.arange(len(q)) - np.repeat(first, np.diff(np.append(first, len(q))))
    return order[rank < k]


def compare(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
            floors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` best of ``vectors`` for each query, as (query, vector, score) arrays.

    Those below a query's floor are left out.
    """
    for at in range(0, len(queries), 64):
        part, own = queries[at:at + 64], query_ids[at:at + 64]
        rough = np.where(own[:, None] == ids[None], -np.inf, part @ vectors.T)
        last = np.maximum(np.sort(rough, axis=1)[:, [-min(k, len(ids))]], floors[at:at + 64, None])
        # The products may be off in the last digits, so near ties are scored again one by one.
        q, v = np.nonzero((rough >= last - 1e-9 * np.abs(last)) & np.isfinite(rough))
        score = (part[q] * vectors[v]).sum(axis=1)
        top = best(own[q], ids[v], score, k)
        yield own[q][top], ids[v][top], score[top]


def compare_all(usable: DataFrame, queries: DataFrame, size: int, k: int) -> DataFrame:
    """The ``k`` best of all rows for each of a few queries: ``query_id``, ``vec_id``, ``score``.

    Each pass sends a bounded number of queries to all partitions, which return their own
    best, so the indexed vectors stay where they are.
    """
    context = usable.sparkSession.sparkContext
    passes = -(-queries.count() * size // PASS_NUMBERS)
    found = []
    for turn in range(passes):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn).select("id", "v").collect()
        if not part:
            continue
        asked = context.broadcast((np.array([r["id"] for r in part]), np.array([r["v"] for r in part])))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, vectors = asked.value
            floors = np.full(len(own), -np.inf)
            query, vec, score = np.array([], dtype=int), np.array([], dtype=int), np.array([])
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK):
                    block = batch.slice(at, BLOCK)
                    values = np.stack(block.column(1).to_numpy(zero_copy_only=False))
                    more = compare(vectors, own, values, block.column(0).to_numpy(), floors, k)
                    query, vec, score = map(np.concatenate, zip((query, vec, score), *more))
                    top = best(query, vec, score, k)
                    query, vec, score = query[top], vec[top], score[top]
            yield pa.RecordBatch.from_pydict({"query_id": query, "vec_id": vec, "score": score})

        found.append(settle(usable.select("id", "v").mapInArrow(scan, "query_id long, vec_id long, score double")))
        asked.unpersist()
    return reduce(DataFrame.unionAll, found)


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = NEIGHBOURS, vec_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest inner product with each row that ``is_query`` selects.

    ``is_query`` is a SQL condition on ``vectors``. Columns: ``query_id``, ``rank`` (from 1),
    ``vec_id``, ``score``. A row is never its own neighbour; ties go to the smaller id.
    Queries that find fewer than ``k`` rows in their buckets are compared with all rows, so
    each gets ``k`` neighbours, or all other rows if there are fewer.
    Vectors that are null, zero, or hold null or non-finite components take no part, nor do
    rows without an id. A vector shorter than others counts as if it ended in zeros. Rows
    with the same id are taken as one vector. Other columns are ignored.
    """
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    usable = (vectors.select(F.col(vec_id).cast("long").alias("id"), F.expr(is_query).alias("asks"),
                             F.col(embedding).cast("array<double>").alias("v"))
              .withColumn("norm", norm).where("id IS NOT NULL AND norm > 0 AND norm < double('inf')"))
    size, longest = usable.agg(F.max(F.size("v")), F.max("norm")).first()
    output = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], output)
    padded = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("v")))
    # A band holds lengths that differ by less than a factor of two; norm is a squared length.
    usable = (usable.withColumn("v", F.when(F.size("v") == size, F.col("v")).otherwise(padded))
              .withColumn("band", F.floor((F.log2(F.lit(longest)) - F.log2("norm")) / 2)))
    bands = {r["band"]: r["norm"] ** 0.5 for r in usable.groupBy("band").agg(F.max("norm").alias("norm")).collect()}
    hashing = vectors.sparkSession.sparkContext.broadcast(Hashing(size, bands))

    sample = usable.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    known = vectors.sparkSession.sparkContext.broadcast(
        (np.array([r["id"] for r in sample]), np.array([r["v"] for r in sample])))

    def floor_of(ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
        others, values = known.value
        if len(others) <= 2 * k:
            return np.full(len(ids), -np.inf)
        score = np.where(ids[:, None] == others[None], -np.inf, queries @ values.T)
        return np.sort(score, axis=1)[:, -2 * k]

    def hashed(queries: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    found = np.stack(batch.column(1).to_numpy(zero_copy_only=False))
                    buckets = (hashing.value.probes(found) if queries
                               else hashing.value.home(found, batch.column(2).to_numpy()))
                    floors = floor_of(batch.column(0).to_numpy(), found) if queries else np.zeros(len(found))
                    yield pa.RecordBatch.from_pydict({"id": batch.column(0), "v": batch.column(1), "floor": floors,
                                                      "buckets": pa.array(list(buckets))})
        return run

    schema = "id long, v array<double>, floor double, buckets array<long>"
    index = settle(usable.select("id", "v", "band").mapInArrow(hashed(False), schema)
                   .select("id", "v", F.explode("buckets").alias("bucket")))
    blocks = index.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    rows = index.join(blocks, "bucket").select(
        F.xxhash64("bucket", F.pmod(F.xxhash64("id"), "blocks")).alias("unit"), F.lit(False).alias("asks"), "id", "v",
        F.lit(0.0).alias("floor"))
    probes = (usable.where("asks").select("id", "v").mapInArrow(hashed(True), schema)
              .select("id", "v", "floor", F.explode("buckets").alias("bucket")).join(blocks, "bucket")
              .select("id", "v", "floor", "bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
              .select(F.xxhash64("bucket", F.col("block").cast("long")).alias("unit"), F.lit(True).alias("asks"),
                      "id", "v", "floor"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def passed_on() -> pa.RecordBatch:
            query, vec, score = map(np.concatenate, zip(*held))
            top = best(query, vec, score, k)
            return pa.RecordBatch.from_pydict({"query_id": query[top], "vec_id": vec[top], "score": score[top]})

        for table in whole_groups(batches, "unit"):
            asks, ids = table.column("asks").to_numpy(), table.column("id").to_numpy()
            values = table.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), size)
            units, floors = table.column("unit").to_numpy(), table.column("floor").to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(units[1:] != units[:-1]) + 1, [len(ids)]])
            for a, b in zip(cuts[:-1], cuts[1:]):
                q, r = a + np.flatnonzero(asks[a:b]), a + np.flatnonzero(~asks[a:b])
                if len(q) and len(r):
                    for found in compare(values[q], ids[q], values[r], ids[r], floors[q], k):
                        held.append(found)
                        count += len(found[0])
                        if count > HELD:
                            yield passed_on()
                            held, count = [], 0
        if held:
            yield passed_on()

    found = (rows.unionAll(probes).repartition("unit").sortWithinPartitions("unit")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    near = settle(ranked(found))
    full = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = settle(usable.where("asks").select("id", "v").join(full, "id", "left_anti"))
    if short.isEmpty():
        return near
    whole = near.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti")
    return whole.select(near.columns).unionAll(ranked(compare_all(usable, short, size, k)))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest rows of every embedding whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")
