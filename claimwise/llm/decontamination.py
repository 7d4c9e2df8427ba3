"""Finding benchmark passages in documents by Wu-Manber multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.llm.common import map_texts, read_table

WINDOW_WORDS = 10
#: Words in the blocks that the shift tables are keyed by.
BLOCK_WORDS = 2
#: Benchmark bytes searched for in one pass; a larger benchmark takes several passes.
PASS_BYTES = 8 << 20

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORD_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                   for b in range(256))

HIT = T.StructType().add("first", "integer").add("last", "integer").add("item", "string")
HITS = T.StructType().add("n_words", "long").add("hits", T.ArrayType(HIT))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_TABLE).split()


class PatternSearch:
    """Wu-Manber search for word sequences of one length.

    ``shift`` says for the last words of a position how far the search may move on
    without missing a pattern. Where it is zero, the patterns that end in the same
    words are compared with the text.
    """

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]], length: int):
        self.length = length
        self.block = min(BLOCK_WORDS, length)
        self.default = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                part = pattern[end - self.block:end]
                self.shift[part] = min(self.shift.get(part, self.default), length - end)
            self.ending.setdefault(pattern[-self.block:], {})[pattern] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """First word, last word and item of every occurrence."""
        shift, default, block, length = self.shift.get, self.default, self.block, self.length
        end = length
        while end <= len(words):
            part = tuple(words[end - block:end])
            step = shift(part, default)
            if not step:
                items = self.ending[part].get(tuple(words[end - length:end]))
                for item in items or ():
                    yield end - length, end - 1, item
            end += step or 1


def build_searches(items: list[tuple[str, bytes]], window: int) -> list[PatternSearch]:
    """One search per pattern length: ``window``, and that of each shorter item."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if length else 0):
            patterns = by_length.setdefault(length, {})
            patterns.setdefault(tuple(words[at:at + length]), set()).add(item)
    return [PatternSearch(patterns, length) for length, patterns in sorted(by_length.items())]


def benchmark_passes(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in groups of about PASS_BYTES, one group at a time."""
    held, size = [], 0
    rows = benchmark.where(F.col(text).isNotNull() & F.col(item_id).isNotNull()).select(
        F.col(item_id).cast("string"), F.col(text).cast("binary")).toLocalIterator()
    for item, body in rows:
        held.append((item, bytes(body)))
        size += len(body)
        if size >= PASS_BYTES:
            yield held
            held, size = [], 0
    yield held


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, keep: list[str],
                         window: int = WINDOW_WORDS, text: str = "text", item_id: str = "item_id",
                         item_text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``hits`` to the documents' columns named in ``keep``.

    ``hits`` lists each occurrence of ``window`` consecutive words of a benchmark item
    (or of a whole shorter item) with its first and last word, counted from 0, and the
    item. Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    Null texts have no words; null items and items without words never occur. Items
    with the same id count as one. An input column named like a new one is replaced.
    """
    context = docs.sparkSession.sparkContext
    passes = [context.broadcast(items) for items in benchmark_passes(benchmark, item_id, item_text)]
    kept = [c for c in keep if c not in HITS.names]
    found = None
    for items in passes:
        def kernel(items=items):
            searches = build_searches(items.value, window)

            def work(texts):
                words = [words_of(t) for t in texts]
                return [[len(w) for w in words],
                        [[{"first": a, "last": b, "item": i} for s in searches for a, b, i in s.find(w)]
                         for w in words]]
            return work

        if found is not None:
            docs = found.withColumnRenamed("hits", "__before")
        carried = kept + [text] * (text not in kept) + ["__before"] * (found is not None)
        found = map_texts(docs, text, HITS, kernel, carried if len(passes) > 1 else kept)
        if "__before" in carried:
            found = found.withColumn("hits", F.concat("__before", "hits")).drop("__before")
    return found.select(*kept, *HITS.names)


def count_hit_words(hits: str = "hits"):
    """The number of different words that lie in any hit."""
    return F.aggregate(
        F.array_sort(F.col(hits)), F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("last")),
        lambda s, h: F.struct(
            (s["n"] + F.greatest(F.lit(0), h["last"] - F.greatest(s["last"], h["first"] - 1))).alias("n"),
            F.greatest(s["last"], h["last"]).alias("last")),
        lambda s: s["n"])


def benchmark_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document is benchmark text, and which items it comes from."""
    found = find_benchmark_words(docs, benchmark, ["doc_id"])
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"])))
    return (found.withColumn("n_hit", count_hit_words()).withColumn("items", items)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all documents for ten-word passages of the benchmark."""
    return benchmark_contamination(read_table(spark, data_dir, "documents"),
                                   read_table(spark, data_dir, "benchmark"))
