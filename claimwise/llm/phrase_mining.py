"""Phrases of two and three words that occur together far more often than their parts suggest.

The texts are read once and stored as word numbers. Phrases that may be frequent are found
level by level, as all parts of a frequent phrase are frequent: counts of hashed phrases set
bits in a table of fixed size, which may let others pass but loses no frequent one.
Each stretch of text then puts the candidates that it holds into a double-array trie, moves
all its positions through the trie at once and counts the states that end a phrase.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimwise.llm.common import read_table, settle, small_side
from claimwise.session import scratch_path

MAX_WORDS = 3
MIN_COUNT = 10
#: A phrase is dropped if a longer one accounts for this percentage of its occurrences.
COVERED_PERCENT = 50
TOP = 2000
#: Text bytes of one language that are numbered and stored together.
BLOCK_BYTES = 6 << 20
#: Tables of frequent phrases have 2 ** FILTER_BITS bits: 8 MB.
FILTER_BITS = 26
#: Bits of a phrase's hash that tell it from others while counts are summed: shorter keys
#: shuffle less, and a clash only lets a phrase pass that is then counted exactly.
KEY_BITS = 40
#: Phrases in one trie; a stored row with more of them takes several.
TRIE_PHRASES = 500_000

# Lower-cases A-Z, turns tabs into spaces and everything that ends a piece into a full stop.
PIECE_TABLE = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b
                    for b in range(256))


# ---------------------------------------------------------------- stored words

def numbered(lang: str, texts: list[bytes]) -> dict:
    """One stored row: some texts as numbers of their words, and each word's hash and count.

    Word i of the row has number i + 1. Zeros stand between pieces, so that no phrase
    reaches over them.
    """
    number: dict[bytes, int] = defaultdict(count().__next__)
    number[b"."]

    def text_ids(text: bytes) -> np.ndarray:
        words = text.translate(PIECE_TABLE).replace(b".", b" . ").split()
        return np.fromiter(map(number.__getitem__, [*words, b"."]), dtype=np.int32, count=len(words) + 1)

    ids = np.concatenate([text_ids(text) for text in texts])
    different = list(number)[1:]
    hashes = np.array([xxhash.xxh64_intdigest(w) or 1 for w in different], dtype=np.uint64)
    return {"lang": lang, "words": ids.tobytes(), "word": different, "id": hashes.view(np.int64),
            "n": np.bincount(ids, minlength=len(number))[1:]}


def store_words(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Write the texts as word numbers to the shared folder, and read them back."""
    source = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                         F.col(text).cast("string").cast("binary").alias("text")).where("text IS NOT NULL")
    schema = "lang string, words binary, word array<binary>, id array<long>, n array<long>"
    out = to_arrow_schema(StructType.fromDDL(schema))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = defaultdict(list)
        size: dict[str, int] = defaultdict(int)
        for batch in batches:
            for name, body in zip(*(c.to_pylist() for c in batch.columns)):
                held[name].append(body)
                size[name] += len(body)
                if size[name] >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist([numbered(name, held.pop(name))], schema=out)
                    size[name] = 0
        for name, texts in held.items():
            yield pa.RecordBatch.from_pylist([numbered(name, texts)], schema=out)

    path = scratch_path(docs.sparkSession, "phrase-words")
    source.mapInArrow(rows, schema).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def map_words(stored: DataFrame, schema: str,
              kernel: Callable[[str, np.ndarray], list[np.ndarray]]) -> DataFrame:
    """Run ``kernel(lang, words)`` on the word hashes of every stored row (0 between pieces).

    It returns one array for each column after ``lang``.
    """
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, ids in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                hashes = np.concatenate([[0], ids.values.to_numpy()])
                columns = kernel(lang, hashes[np.frombuffer(words.as_buffer(), dtype=np.int32)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(columns[0]), type=pa.string()), *map(pa.array, columns)], schema=out)

    return stored.select("lang", "words", "id").mapInArrow(run, schema)


# ---------------------------------------------------------------- candidates

def phrase_keys(lang: str, words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the phrase of ``length`` words that starts at each place."""
    key = np.full(max(0, len(words) - length + 1), xxhash.xxh64_intdigest(lang), dtype=np.uint64)
    for i in range(length):
        key = (key ^ words[i:i + len(key)].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have their bit set."""
    at = keys & (1 << FILTER_BITS) - 1
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def possible_places(lang: str, words: np.ndarray, length: int, parts: np.ndarray | None) -> np.ndarray:
    """Where phrases of ``length`` words start whose parts, one word shorter, are marked in ``parts``."""
    if length == 1:
        return np.flatnonzero(words)
    inside = words[:len(words) - length + 2] != 0
    for i in range(1, length - 1):
        inside = inside & (words[i:i + len(inside)] != 0)
    inside[inside] = marked(parts, phrase_keys(lang, words, length - 1)[inside])
    return np.flatnonzero(inside[:-1] & inside[1:])


def frequent_keys(counts: DataFrame) -> np.ndarray:
    """A table with the bits of all keys that occur MIN_COUNT times or more.

    ``counts`` has ``key`` and ``n``. Spark sums them and packs the bits, so the driver gets
    2 ** FILTER_BITS bits at most, whatever the corpus.
    """
    bits = np.zeros(1 << FILTER_BITS - 3, dtype=np.uint8)
    at = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    packed = (counts.groupBy("key").agg(F.sum("n").alias("n")).where(f"n >= {MIN_COUNT}")
              .select(at.alias("at")).groupBy(F.expr("at DIV 32768").alias("part"))
              .agg(F.bitmap_construct_agg(F.expr("at % 32768")).alias("bits")))
    for row in packed.collect():
        bits[row["part"] * 4096:][:4096] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def frequent_tables(stored: DataFrame) -> list[Broadcast]:
    """The tables of ``frequent_keys`` for phrases of 1 to MAX_WORDS words, from position 1 on."""
    context = stored.sparkSession.sparkContext
    tables = [context.broadcast(None)]
    for length in range(1, MAX_WORDS + 1):
        def tally(lang: str, words: np.ndarray, length=length, parts=tables[-1]) -> list[np.ndarray]:
            places = possible_places(lang, words, length, parts.value)
            keys, n = np.unique(phrase_keys(lang, words, length)[places] & (1 << KEY_BITS) - 1, return_counts=True)
            return [keys, n]

        tables.append(context.broadcast(frequent_keys(map_words(stored, "lang string, key long, n long", tally))))
    return tables


def possible_phrases(lang: str, words: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """The phrases of a text that may be frequent, once each: rows of MAX_WORDS word hashes (0: none).

    Every frequent phrase is among them, as its own bit and those of its parts are set.
    """
    found = []
    for length in range(2, MAX_WORDS + 1):
        places = possible_places(lang, words, length, tables[length - 1])
        keys = phrase_keys(lang, words, length)[places]
        frequent = marked(tables[length], keys)
        places = places[frequent][np.unique(keys[frequent], return_index=True)[1]]
        rows = np.zeros((len(places), MAX_WORDS), dtype=np.int64)
        for i in range(length):
            rows[:, i] = words[places + i]
        found.append(rows)
    return np.concatenate(found)


# ---------------------------------------------------------------- tries

class PhraseTrie:
    """A double-array trie of phrases; its first level is the language.

    Word number s leads from state t to state ``base[t] + s`` if ``check`` there says t.
    """

    def __init__(self, langs: list[str], lang_of: np.ndarray, phrases: np.ndarray):
        """``phrases`` has a row of word hashes (0: none) for each phrase, ``lang_of`` its language's index."""
        self.langs = {name: i for i, name in enumerate(langs)}
        self.words = np.unique(phrases[phrases != 0])
        self.phrases, self.lang_of = phrases, lang_of.astype(np.int32)
        self.width = max(len(self.words), len(langs)) + 1
        self.base = np.zeros(2 * self.width, dtype=np.int32)
        self.check = np.full(2 * self.width, -1, dtype=np.int32)
        self.check[0] = 0
        self.end = np.zeros(len(phrases), dtype=np.int64)
        self.add_level(lang_of.astype(np.int64) + 1)
        for column in phrases.T:
            self.add_level(np.where(column != 0, np.searchsorted(self.words, column) + 1, 0))

    def add_level(self, step: np.ndarray) -> None:
        """Add a transition from each phrase's state by its next word (0: the phrase has ended).

        A state that most words can follow gets a stretch of its own. Of the others, those
        with about equally many successors try random places at once, the fullest first;
        those whose slots are all free, and claimed by no other, stay.
        """
        on = np.flatnonzero(step)
        edges, which = np.unique(self.end[on] * self.width + step[on], return_inverse=True)
        parents, numbers = np.divmod(edges, self.width)
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(starts, append=len(parents))
        target = np.zeros(len(edges), dtype=np.int64)
        left = np.argsort(-sizes, kind="stable")
        dense = np.count_nonzero(8 * sizes > self.width)
        for i in left[:dense]:
            edge = slice(starts[i], starts[i] + sizes[i])
            self.base[parents[starts[i]]] = len(self.check)
            target[edge] = len(self.check) + numbers[edge]
            self.extend(self.width)
            self.check[target[edge]] = parents[starts[i]]
        left = left[dense:]
        self.extend(2 * sizes[left].sum())
        random, misses = np.random.default_rng(len(edges)), 0
        while len(left):
            trying = left[:np.count_nonzero(2 * sizes[left] > sizes[left].max())]
            lengths = sizes[trying]
            begins = np.cumsum(lengths) - lengths
            edge = np.arange(lengths.sum()) + np.repeat(starts[trying] - begins, lengths)
            base = random.integers(1, len(self.check) - self.width, len(trying))
            slot = np.repeat(base, lengths) + numbers[edge]
            claim = np.repeat(np.arange(len(trying)), lengths)
            free = self.check[slot] < 0
            owner = np.full(len(self.check), -1, dtype=np.int32)
            owner[slot] = claim
            fits = np.logical_and.reduceat(free & (owner[slot] == claim), begins)
            kept = fits[claim]
            self.base[parents[starts[trying[fits]]]] = base[fits]
            self.check[slot[kept]] = parents[edge[kept]]
            target[edge[kept]] = slot[kept]
            left = np.concatenate([trying[~fits], left[len(trying):]])
            misses = misses + 1 if 10 * np.count_nonzero(fits) < len(trying) else 0
            if misses == 20:
                self.extend(len(self.check) // 4)
                misses = 0
        self.end[on] = target[which]

    def extend(self, room: int) -> None:
        self.base = np.concatenate([self.base, np.zeros(room, dtype=np.int32)])
        self.check = np.concatenate([self.check, np.full(room, -1, dtype=np.int32)])

    def count(self, lang: str, words: np.ndarray) -> np.ndarray:
        """How often each state is reached, from all places of a text at once."""
        number = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        number = np.where(self.words[number] == words, number + 1, 0)
        at = np.flatnonzero(number)
        state = np.full(len(at), self.base[0] + self.langs[lang] + 1)
        reached = []
        for _ in range(MAX_WORDS):
            target = self.base[state] + number[at]
            on = (self.check[target] == state) & (number[at] > 0)
            at, state = at[on] + 1, target[on]
            reached.append(state)
            inside = at < len(words)
            at, state = at[inside], state[inside]
        return np.bincount(np.concatenate(reached), minlength=len(self.check))


def count_phrases(stored: DataFrame) -> DataFrame:
    """The phrases that occur MIN_COUNT times or more: ``lang``, word hashes w1, w2, w3 (0: none) and ``f``.

    Each stored row gets tries of its own, which hold only phrases found in it. So the work
    grows with the text, however many phrases the whole corpus has.
    """
    tables, size = frequent_tables(stored), TRIE_PHRASES

    def occurrences(lang: str, words: np.ndarray) -> list[np.ndarray]:
        phrases = possible_phrases(lang, words, [t.value for t in tables])
        counts = [np.zeros(0, dtype=np.int64)]
        for start in range(0, len(phrases), size):
            part = phrases[start:start + size]
            trie = PhraseTrie([lang], np.zeros(len(part)), part)
            counts.append(trie.count(lang, words)[trie.end])
        return [*phrases.T, np.concatenate(counts)]

    found = map_words(stored, "lang string, w1 long, w2 long, w3 long, f long", occurrences)
    counted = settle(found.groupBy("lang", "w1", "w2", "w3").agg(F.sum("f").alias("f")).where(f"f >= {MIN_COUNT}"))
    for table in tables:
        table.destroy()
    return counted


# ---------------------------------------------------------------- scores

def score(a: str, left: str, right: str) -> Column:
    """floor(1,000,000 * a * a / (left * right)), exact also beyond 64 bits."""
    a, left, right = (f"CAST({c} AS DECIMAL(19, 0))" for c in (a, left, right))
    return F.expr(f"CAST(1000000 * CAST({a} * {a} AS DECIMAL(32, 0)) DIV ({left} * {right}) AS LONG)")


def mine_phrases(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase and ``n`` all words of the language. Of the cuts into a first
    part with count l and a rest with count r, the one with the lowest score holds. Phrases
    that mostly occur inside one longer phrase are left out. Texts are lower-cased (A-Z) and
    end pieces at punctuation and line breaks; phrases lie within a piece. Null texts count
    as empty, a null language as ``und``, repeated rows as often as they occur.
    """
    stored = store_words(docs)
    words = settle(stored.select("lang", F.explode(F.arrays_zip("id", "word", "n")).alias("w")).select("lang", "w.*")
                   .groupBy("lang", "id").agg(F.min("word").cast("string").alias("word"), F.sum("n").alias("f")))
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    single = small_side(settle(words.where(f"f >= {MIN_COUNT}")))
    phrases = count_phrases(stored)
    for i in (1, 2, 3):
        phrases = phrases.join(single.select("lang", F.col("id").alias(f"w{i}"), F.col("word").alias(f"t{i}"),
                                             F.col("f").alias(f"f{i}")), ["lang", f"w{i}"], "left")
    phrases = settle(phrases)
    pairs, triples = phrases.where("w3 = 0"), phrases.where("w3 <> 0")
    parts = small_side(settle(pairs.select("lang", F.col("w1").alias("a"), F.col("w2").alias("b"), "f")))
    inside = (triples.select("lang", F.explode(F.array(F.struct(F.col("w1").alias("w1"), F.col("w2").alias("w2")),
                                                       F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"))))
                             .alias("pair"), "f")
              .groupBy("lang", "pair.w1", "pair.w2").agg(F.max("f").alias("longer")))
    pairs = (pairs.join(inside, ["lang", "w1", "w2"], "left")
             .where(f"longer IS NULL OR 100 * longer < {COVERED_PERCENT} * f")
             .select("lang", F.concat_ws(" ", "t1", "t2").alias("phrase"), F.col("f").alias("a"),
                     F.col("f1").alias("l"), F.col("f2").alias("r"), score("f", "f1", "f2").alias("score")))
    cuts = (triples.join(parts.select("lang", F.col("a").alias("w1"), F.col("b").alias("w2"), F.col("f").alias("f12")),
                         ["lang", "w1", "w2"])
            .join(parts.select("lang", F.col("a").alias("w2"), F.col("b").alias("w3"), F.col("f").alias("f23")),
                  ["lang", "w2", "w3"])
            .select("lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), F.col("f").alias("a"),
                    F.least(F.struct(score("f", "f1", "f23").alias("score"), F.lit(1).alias("k"),
                                     F.col("f1").alias("l"), F.col("f23").alias("r")),
                            F.struct(score("f", "f12", "f3").alias("score"), F.lit(2).alias("k"),
                                     F.col("f12").alias("l"), F.col("f3").alias("r"))).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (pairs.unionByName(cuts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language in the corpus."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
