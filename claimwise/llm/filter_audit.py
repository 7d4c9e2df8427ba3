"""How five document filters interact, in every order in which they could run.

Whether a text repeats an earlier document is decided by compressed text tries. Each task
first inserts its own texts, so a text with very many copies leaves it once; the texts that
remain are dealt out by ranges of prefixes, and one trie per range finds the copies.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.columns import flag
from claimwise.llm.common import read_table

#: The filters by letter: few words, few different words, many capitals, symbols, earlier copy.
FILTERS = "ABCDE"
#: Text bytes that a task holds in its trie before it passes them on.
TRIE_BYTES = 64 << 20
#: Bytes of a text that decide its range, followed by a digest of the whole text.
HEAD_BYTES = 256
#: Texts looked at for each range to choose where it ends. This moves work, not results.
TEXTS_PER_RANGE = 16

CAPITALS = bytes(range(65, 91))
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#$%&*|"


def failed_checks(text: bytes) -> str:
    """The letters of the filters A to D that a text fails.

    A: under 100 words; B: under 80 % different words; C: over 10 % capitals A-Z among the
    code points; D: any of the characters in SYMBOLS.
    """
    words = text.split()
    fails = {"A": len(words) < 100,
             "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * (len(text) - len(text.translate(None, CAPITALS))) > 10 * len(text.translate(None, CONTINUATION)),
             "D": len(text.translate(None, SYMBOLS)) < len(text)}
    return "".join(letter for letter, fail in fails.items() if fail)


class Node:
    """A stretch of text in a trie; where texts end, their smallest id and their rows."""

    __slots__ = ("label", "children", "lowest", "rows")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.lowest: int | None = None
        self.rows: list[tuple] = []


class TextTrie:
    """A compressed trie of whole texts: each node holds all bytes up to the next branch."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, text: bytes, row: tuple) -> None:
        """Add a row, which begins with its document's id."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
            elif not text.startswith(child.label, at):
                child = self.split(node, child, text, at)
            node, at = child, at + len(child.label)
        node.lowest = row[0] if node.lowest is None else min(node.lowest, row[0])
        node.rows.append(row)

    @staticmethod
    def split(parent: Node, child: Node, text: bytes, at: int) -> Node:
        """Cut ``child`` where the text leaves it; returns the shared upper part."""
        same, more = 1, len(child.label)
        while more - same > 1:
            middle = (same + more) // 2
            if text.startswith(child.label[:middle], at):
                same = middle
            else:
                more = middle
        upper = Node(child.label[:same])
        child.label = child.label[same:]
        upper.children[child.label[0]] = child
        parent.children[text[at]] = upper
        return upper

    def texts(self) -> Iterator[tuple[bytes, Node]]:
        """Every text with the node at which it ends."""
        waiting = [(b"", self.root)]
        while waiting:
            above, node = waiting.pop()
            text = above + node.label
            waiting.extend((text, child) for child in node.children.values())
            if node.rows:
                yield text, node


def range_key(text: bytes) -> bytes:
    return text[:HEAD_BYTES] + xxhash.xxh64_digest(text)


def prefix_ranges(docs: DataFrame, ranges: int) -> list[bytes]:
    """Where to cut the texts' keys so that about equally many texts lie between the cuts.

    Every cut is the shortest prefix that parts two neighbouring keys, so ranges are
    narrow where many texts begin alike; texts with one beginning are parted by digest.
    """
    step = max(1, docs.count() // (ranges * TEXTS_PER_RANGE))
    seen = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(step)) == 0)
    head = F.concat(F.substring(F.col("text").cast("binary"), 1, HEAD_BYTES),
                    F.unhex(F.lpad(F.hex(F.xxhash64("text")), 16, "0")))
    keys = sorted({bytes(r[0]) for r in seen.select(head).distinct().limit(4 * ranges * TEXTS_PER_RANGE).collect()})
    cuts = []
    for i in range(1, ranges):
        at = i * len(keys) // ranges
        if at and keys[at] > (cuts[-1] if cuts else b""):
            before, key = keys[at - 1], keys[at]
            same = next(k for k in range(len(key)) if key[:k + 1] != before[:k + 1])
            cuts.append(key[:same + 1])
    return cuts


def sorted_out(trie: TextTrie) -> Iterator[tuple[bytes | None, int, str, str, int]]:
    """(text, id, part, failed, rows) of what a trie holds.

    Rows with an id above the smallest of their text fail E, whatever other tries hold, and
    come without the text. Those with the smallest id are counted by part.
    """
    for text, node in trie.texts():
        first: Counter = Counter()
        for doc_id, part, failed, n in node.rows:
            if doc_id > node.lowest:
                yield None, doc_id, part, failed + "E", n
            else:
                first[part, failed] += n
        for (part, failed), n in first.items():
            yield text, node.lowest, part, failed, n


def failed_filters(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Which filters each document fails: ``doc_id``, ``part``, ``failed`` and ``n``.

    ``part`` is the language, ``failed`` holds letters of FILTERS, and ``n`` counts equal
    rows. A null text counts as empty, a null language as the empty string. A row fails E if
    a smaller id has the very same text. Rows that repeat an id aren't copies of each other,
    and rows without an id neither are copies nor make others so. Further columns of
    ``docs`` are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                         F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("part"),
                         F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = spark.sparkContext.broadcast(prefix_ranges(source, ranges))
    schema = "text binary, doc_id long, part string, failed string, n long, slot int"

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        """Rows as a batch; those without a text are spread over all ranges."""
        slots = [i % ranges if row[0] is None else bisect_right(cuts.value, range_key(row[0]))
                 for i, row in enumerate(rows)]
        columns = [list(c) for c in zip(*rows)] + [slots]
        types = [pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types)],
                                          names=["text", "doc_id", "part", "failed", "n", "slot"])

    def own_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Check every text, and send on one row of each that the task has seen."""
        trie, size, others = TextTrie(), 0, []
        for batch in batches:
            for i, part, body in zip(*(c.to_pylist() for c in batch.columns)):
                row = (i, part, failed_checks(body), 1)
                if i is None:
                    others.append((None, *row))
                else:
                    trie.insert(body, row)
                    size += len(body)
            if size >= TRIE_BYTES:
                yield packed([*sorted_out(trie), *others])
                trie, size, others = TextTrie(), 0, []
        if rows := [*sorted_out(trie), *others]:
            yield packed(rows)

    def all_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find the copies among the texts of one range."""
        trie = TextTrie()
        for batch in batches:
            done = batch.column("text").is_null()
            yield batch.filter(done)
            for body, *row, _ in zip(*(c.to_pylist() for c in batch.filter(pc.invert(done)).columns)):
                trie.insert(body, tuple(row))
        if rows := [(None, *row) for _, *row in sorted_out(trie)]:
            yield packed(rows)

    return (source.mapInArrow(own_texts, schema).repartitionById(ranges, "slot")
            .mapInArrow(all_texts, schema).select("doc_id", "part", "failed", "n"))


def order_effects(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, for each part.

    ``labels`` (doc_id, quality, toxic) tells which losses matter; a document that is
    labelled more than once counts as good or toxic if any row says so. Documents are first
    counted by the filters they fail, at most 32 ways a part, so the orders cost nothing more
    on a larger corpus.
    """
    known = (labels.where("doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.max(flag(F.col("quality") == 1)).alias("good"), F.max(flag(F.col("toxic") == 1)).alias("toxic")))
    groups = (failed.join(known, "doc_id", "left").groupBy("part", "failed")
              .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.coalesce("good", F.lit(0))).alias("good"),
                   F.sum(F.col("n") * F.coalesce("toxic", F.lit(0))).alias("toxic")))
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = (groups.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))))
    fails = F.expr("contains(failed, substring(filter_order, step, 1))")
    gone = F.expr("length(translate(substring(filter_order, 1, step - 1), failed, '')) < step - 1")
    total = {
        "kept": F.when(~fails & ~gone, F.col("n")),
        "removed": F.when(fails & ~gone, F.col("n")),
        "redundant": F.when(fails & gone, F.col("n")),
        "unique_fails": F.when(fails & (F.length("failed") == 1), F.col("n")),
        "good_lost": F.when(fails & ~gone, F.col("good")),
        "toxic_lost": F.when(fails & ~gone, F.col("toxic")),
        # Of all orders, a filter comes before the others that a document fails in an equal share.
        "shapley": F.when(fails, F.col("n") * F.floor(math.factorial(len(FILTERS)) / F.length("failed"))),
    }
    return steps.groupBy("part", "filter_order", "step").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for name, c in total.items()])


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the five filters over all documents."""
    return order_effects(failed_filters(read_table(spark, data_dir, "documents")),
                         read_table(spark, data_dir, "labels"))
