"""MinHash banding: bucket keys, and exact links between the members of buckets."""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.llm.common import connected_components, settle, small_side

#: A signature has BANDS * ROWS minima. A pair at similarity s shares a bucket with
#: probability 1 - (1 - s ** ROWS) ** BANDS, which is 0.985 at 0.8 and 0.9997 at 0.9.
BANDS, ROWS = 8, 4
#: The share of minima that a pair must have in common to be compared in full. At a
#: similarity of 0.8, all but 5 in 1000 pairs do.
AGREEMENT = 0.6
#: Members of a bucket, after its smallest, that all others are checked against.
MORE_PIVOTS = 1
#: Shingles are told rare from common by counts in this many slots.
RARITY_SLOTS = 1 << 17


def flips(count: int, seed: int = 1) -> list[int]:
    """Signed 32-bit numbers, spread evenly, that each reorder all hashes by exclusive or."""
    rng = random.Random(seed)
    return [(i << 32) // count + rng.getrandbits(32) // count - (1 << 31) for i in range(count)]


def band_keys(signature: str) -> list[Column]:
    """The bucket key of each band of a signature, as columns ``band0``, ``band1`` and so on."""
    return [F.xxhash64(F.lit(b), *[F.col(signature)[b * ROWS + r] for r in range(ROWS)]).alias(f"band{b}")
            for b in range(BANDS)]


def alike(left: Column, right: Column, similarity: float) -> Column:
    """Whether the Jaccard similarity of two arrays without repeats is ``similarity`` or more.

    The arrays pass through a lambda variable, so that they are made once for each pair.
    """
    def enough(pair: Column) -> Column:
        shared = F.size(F.array_intersect(pair["left"], pair["right"]))
        return shared * (1 + similarity) + 1e-9 >= (F.size(pair["left"]) + F.size(pair["right"])) * similarity

    return F.transform(F.array(F.struct(left.alias("left"), right.alias("right"))), enough)[0]


def signatures_agree(left: Column, right: Column) -> Column:
    """Whether two signatures share enough minima."""
    same = F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda equal: equal)
    return F.size(same) >= F.size(left) * AGREEMENT


def sort_by_rarity(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with the arrays of shingles in ``column`` sorted from rare to common, as counted over all rows.

    Counts are kept by hash slot and rounded to powers of two, so the table has a fixed
    size. It is joined as one row, since a literal of its size would stand in every copy of
    the plan, and it is an array, since each look into a binary value copies all of it. The
    order depends on nothing but the shingle, so it is the same for all arrays.
    """
    def slot(shingle: Column) -> Column:
        return F.pmod(F.xxhash64(shingle), F.lit(RARITY_SLOTS)).cast("int")

    table = [0] * RARITY_SLOTS
    counted = rows.select(F.explode(column).alias("shingle")).groupBy(slot(F.col("shingle")).alias("slot")).count()
    for at, level in counted.select("slot", F.floor(F.log2("count")).cast("int")).collect():
        table[at] = level
    levels = rows.sparkSession.createDataFrame([(table,)], "__levels array<tinyint>")
    placed = F.transform(column, lambda x: F.struct(
        F.get("__levels", slot(x)).alias("level"), x.alias("x")))
    return (rows.crossJoin(F.broadcast(levels))
            .withColumn(column, F.transform(F.sort_array(placed), lambda pair: pair["x"])).drop("__levels"))


def pairs_by_rare_shingles(placed: DataFrame, bodies: DataFrame, shingles: Callable[[Column], Column],
                           similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` that may be alike, of one bucket but of different groups.

    ``placed`` has ``bucket``, ``node`` and ``group``. With the shingles of all nodes in one
    order, two alike nodes must share one near the start: among the first
    n - 2 s n / (1 + s) + 1 of the node with fewer shingles, and the first n - s n + 1 of
    the other. As rare shingles come first, nodes that have only common text together
    don't meet, however many they are. The first shingle that two nodes share must also
    leave enough behind it in both, so most pairs that differ too much don't meet either.
    No alike pair is lost.
    """
    wanted = small_side(settle(placed.select("node").distinct()))
    held = bodies.join(wanted, "node", "left_semi").select("node", shingles(F.col("body")).alias("all"))

    def first(share: float) -> Column:
        return (F.col("n") - F.ceil(F.col("n") * share - 1e-9) + 1).cast("int")

    starts = settle(sort_by_rarity(held, "all").select("node", F.size("all").alias("n"), "all")
                    .select("node", "n", first(2 * similarity / (1 + similarity)).alias("near"),
                            F.slice("all", F.lit(1), first(similarity)).alias("start")))
    keyed = (placed.join(starts, "node")
             .select("bucket", "node", "group", "n", "near", F.posexplode("start").alias("at", "shingle"))
             .withColumn("key", F.xxhash64("bucket", "shingle")))
    keyed = keyed.select("key", "node", "group", "n", (F.col("n") - F.col("at")).alias("rest"),
                         (F.col("at") < F.col("near")).alias("near"))
    less, more = (rows.select("key", F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("group", "n", "rest")])
                  for rows, side in ((keyed.where("near"), "a"), (keyed, "b")))
    return less.join(more, "key").where(
        (F.col("group_a") != F.col("group_b")) & (F.col("n_a") + 1e-9 >= F.col("n_b") * similarity)
        & (F.least("rest_a", "rest_b") * (1 + similarity) + 1e-9 >= (F.col("n_a") + F.col("n_b")) * similarity)
        & ((F.col("n_a") < F.col("n_b")) | (F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b")))).select("a", "b")


def link_buckets(members: DataFrame, describe: Callable[[DataFrame], DataFrame],
                 shingles: Callable[[Column], Column], similarity: float) -> DataFrame:
    """Groups of nodes that chains of like pairs connect, as ``node``, ``component``.

    ``members`` has a row for each ``bucket`` that a ``node`` (a long) is in; rows may repeat.
    ``describe`` takes a table of nodes and returns ``node`` and ``body``, and ``shingles`` turns a
    body into its distinct shingles. Two nodes are alike if these have a Jaccard similarity of
    ``similarity``. If there is a column ``signature`` too, it is only computed if the signatures
    agree. Nodes without a partner are left out; ``component`` is the smallest node of a group.

    First each member is checked against the smallest of its bucket, which takes as many
    checks as members and settles groups of copies. MORE_PIVOTS other members follow, which
    draws most near copies of a large group into it. Then those members of one bucket meet
    that are still in different groups and share a rare enough shingle, so no link is lost
    and a large group never expands into all of its pairs.
    """
    pivots = settle(members.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("top"))
                    .where("pivot < top").select("bucket", "pivot"))
    shared = settle(members.join(small_side(pivots), "bucket").where("node <> pivot")
                    .select("bucket", "pivot", "node").distinct())
    nodes = settle(shared.select(F.explode(F.array("pivot", "node")).alias("node")).distinct())
    known = settle(describe(small_side(nodes)))

    def verify(pairs: DataFrame) -> DataFrame:
        def with_both(pairs: DataFrame, column: str) -> DataFrame:
            left, right = (known.select(F.col("node").alias(k), F.col(column).alias(side))
                           for k, side in (("a", "left"), ("b", "right")))
            return pairs.join(left, "a").join(right, "b")

        if "signature" in known.columns:
            pairs = settle(with_both(pairs, "signature")
                           .where(signatures_agree(F.col("left"), F.col("right"))).select("a", "b"))
        return with_both(pairs, "body").where(alike(shingles(F.col("left")), shingles(F.col("right")), similarity)).select("a", "b")

    near = verify(shared.select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct())
    groups = connected_components(near, "a", "b")

    def mixed_members(groups: DataFrame) -> DataFrame:
        placed = (shared.join(small_side(groups), "node", "left")
                  .select("bucket", "node", F.coalesce("component", "node").alias("group")))
        mixed = (placed.groupBy("bucket").agg(F.min("group").alias("lo"), F.max("group").alias("hi"))
                 .where("lo < hi").select("bucket"))
        return settle(placed.join(mixed, "bucket"))

    def linked(groups: DataFrame, pairs: DataFrame) -> DataFrame:
        late = settle(verify(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()))
        if late.isEmpty():
            return groups
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(late)
        return connected_components(links, "a", "b")

    rest = mixed_members(groups)
    for turn in range(MORE_PIVOTS):
        order = F.xxhash64("node", F.lit(turn))
        chosen = settle(rest.groupBy("bucket").agg(F.min_by("node", order).alias("b"),
                                                   F.min_by("group", order).alias("group_b")))
        pairs = rest.join(small_side(chosen), "bucket").where("group <> group_b").select(F.col("node").alias("a"), "b")
        groups = linked(groups, pairs)
        rest = mixed_members(groups)
    if rest.isEmpty():
        return groups
    return linked(groups, pairs_by_rare_shingles(rest, known, shingles, similarity))
