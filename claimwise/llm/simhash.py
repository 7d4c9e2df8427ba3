"""SimHash near-duplicate groups, found by covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.llm.common import (connected_components, map_texts, read_table, settle,
                                  split_groups, whole_groups)

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
#: Largest number of fingerprints that one unit of pair checks takes from a hot bucket.
BLOCK = 4096
#: Shingles hashed at once, which bounds memory on very long texts.
SLICE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text as a signed integer.

    Words are cut at ASCII white space after lower-casing A-Z. A bit is set if it is
    set in over half of the shingles' XXH64 values. A text with fewer words than a
    shingle has one shingle of all its words; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, SLICE):
        part = words[at:at + SLICE + shingle_words - 1]
        if len(part) < shingle_words:
            shingles = [b" ".join(part)]
        else:
            shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """Bit masks such that any two values within ``radius`` bits agree under one of them.

    Each bit position gets a vector of radius + 1 bits, and each non-zero vector v of
    that length a mask of the positions whose vector has an odd product with v. The
    vectors of up to ``radius`` differing positions leave some v at right angles to all
    of them, whose mask drops just those positions.
    """
    size = 1 << (radius + 1)
    # Every vector but zero serves in turn, which spreads the positions evenly over the masks.
    vectors = [1 + i % (size - 1) for i in range(bits)]
    masks = [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2)
             for v in range(1, size)]
    return [m - (1 << bits) if m >> (bits - 1) else m for m in masks]


def linked_pairs(unit: np.ndarray, prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all rows of a unit that chains of near fingerprints connect.

    Rows of a unit are compared at growing distances in the sorted order. A pair that
    earlier links already join is passed over, so the links form a forest, not all pairs.
    """
    parent = np.arange(len(unit))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    left = np.arange(len(unit))
    for step in range(1, len(unit)):
        left = left[left + step < len(unit)]
        left = left[unit[left] == unit[left + step]]
        if not len(left):
            break
        right = left + step
        near = np.bitwise_count(prints[left] ^ prints[right]) <= radius
        near &= parent[left] != parent[right]
        for i, j in zip(left[near].tolist(), right[near].tolist()):
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, j))
        while not np.array_equal(parent, up := parent[parent]):
            parent[:] = up
    return links


def near_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links between distinct fingerprints within ``radius`` bits, as columns ``a`` and ``b``.

    ``prints`` has one row per distinct ``fingerprint`` with its ``node``. The links
    connect exactly the fingerprints that chains of near pairs connect.
    """
    tables = prints.select("node", "fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in covering_masks(radius)])))
    units = split_groups(tables, ["pos", "col"], "fingerprint", BLOCK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "unit"):
            unit, node, value = (table.column(c).to_numpy() for c in ("unit", "node", "fingerprint"))
            links = np.array(linked_pairs(unit, value.view(np.uint64), radius), dtype=int).reshape(-1, 2)
            yield pa.RecordBatch.from_pydict({"a": node[links[:, 0]], "b": node[links[:, 1]]})

    return (units.select("unit", "node", "fingerprint").repartition("unit")
            .sortWithinPartitions("unit", "fingerprint")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The near-duplicate group of each document: its id, ``fingerprint``, ``component_id``.

    ``component_id`` is the smallest document id that links of ``radius`` or fewer
    differing bits reach, the document's own included. Ids are integers. Texts that
    are null or hold no words share fingerprint 0 and one group. Rows with the same
    id count as one document, so their groups join. Other columns are ignored.
    """
    def kernel():
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]

    prints = settle(map_texts(docs, text, T.StructType().add("fingerprint", "long"), kernel, [doc_id])
                    .select(F.col(doc_id).cast("long").alias("doc_id"), "fingerprint"))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    shared = prints.groupBy("doc_id").agg(F.min("fingerprint").alias("lo"),
                                          F.max("fingerprint").alias("hi")).where("lo <> hi")
    same_id = (prints.join(shared, "doc_id", "left_semi").distinct().join(nodes, "fingerprint")
               .select("doc_id", "node"))
    links = near_fingerprints(nodes, radius).unionAll(same_id)
    groups = connected_components(links, "a", "b")
    found = (nodes.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents; fingerprints as 16 hexadecimal digits."""
    return near_duplicates(read_table(spark, data_dir, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
