"""Cost-balanced packing of tokenized documents into training sequences."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from claimwise.llm.common import read_table

MAX_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Documents are packed in windows of about this many tokens, which bounds a task's memory.
WINDOW_TOKENS = 4_000_000
WINDOW_DOCUMENTS = 50_000
#: Cost of n tokens that attend to each other: n + n * n / LINEAR_TOKENS. A layer of width d
#: spends about as much on attention as on its matrices at 6 * d tokens; here d is 1024.
LINEAR_TOKENS = 6144

# The split pattern that belongs to the byte-level BPE vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_byte_bpe(path: str):
    """A tiktoken encoder for a byte-level BPE ``tokenizer.json``.

    It gives the ids that the ``tokenizers`` library gives for the same file,
    special tokens written in a text included, in about a fifth of the time.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # The file writes each byte as a printable character: itself, or one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    others = (b for b in range(256) if b not in set(printable))
    byte_of.update({chr(256 + i): b for i, b in enumerate(others)})
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def plan_sequences(lengths: list[int], max_tokens: int) -> list[tuple[int, int, int, int, int]]:
    """Assign documents to sequences: (document, start, length, sequence, offset) per piece.

    Whole multiples of ``max_tokens`` become sequences of their own. For the
    remainders, just enough sequences are opened to hold their total; the last one's
    worth of tokens is opened as sequences of a power of two, so that none needs
    padding. In descending order of length, each remainder goes to the sequence of
    lowest cost that has room for it; one that fits nowhere is cut at the roomiest.
    """
    pieces, rest = [], []
    sequence = 0
    for doc, n in enumerate(lengths):
        full = n // max_tokens
        for i in range(full):
            pieces.append((doc, i * max_tokens, max_tokens, sequence, 0))
            sequence += 1
        if n % max_tokens:
            rest.append((n % max_tokens, doc, full * max_tokens))
    total = sum(n for n, _, _ in rest)
    tail = total % max_tokens
    rooms = [max_tokens] * (total // max_tokens)
    rooms += [1 << i for i in reversed(range(tail.bit_length())) if tail >> i & 1]
    room, cost = np.array(rooms, dtype=np.int64), np.zeros(len(rooms))
    size = room.copy()
    rest.sort(key=lambda r: (-r[0], r[1]))
    for n, doc, start in rest:
        while n:
            at = int(np.where(room >= n, cost, np.inf).argmin())
            if room[at] < n:
                at = int(room.argmax())
            take = min(n, int(room[at]))
            pieces.append((doc, start, take, sequence + at, int(size[at] - room[at])))
            room[at] -= take
            cost[at] += take + take * take / LINEAR_TOKENS
            start, n = start + take, n - take
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS,
                   end_id: int = END_OF_DOCUMENT, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``max_tokens``.

    One row per piece: the document's id, ``start`` (its tokens before the piece),
    ``length``, ``sequence_id``, ``offset`` in the sequence, ``doc_tokens`` (all of its
    tokens, ``end_id`` included) and ``token_ids`` (little-endian unsigned 32-bit ids).
    Each partition packs its own documents in windows, so no row is shuffled and a
    repeated task gives the same pieces as long as its input rows come in the same
    order, as they do from files.

    A null or empty text is a document of ``end_id`` alone. Repeated rows are packed
    as often as they occur. Other columns of ``docs`` are ignored.
    """
    id_type = docs.schema[doc_id].dataType
    schema = (T.StructType().add("doc_id", id_type).add("start", "long").add("length", "long")
              .add("sequence_id", "long").add("offset", "long").add("doc_tokens", "long")
              .add("token_ids", "binary"))
    arrow = to_arrow_schema(schema)

    def window(ids: list, tokens: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        pieces = plan_sequences([len(t) for t in tokens], max_tokens)
        doc, start, length, sequence, offset = map(np.array, zip(*pieces))
        columns = [pa.array([ids[d] for d in doc], type=arrow.field(0).type), start, length,
                   sequence + first, offset, np.array([len(t) for t in tokens])[doc],
                   [tokens[d][s:s + n].tobytes() for d, s, n in zip(doc, start, length)]]
        made = [pa.array(c, type=f.type) for c, f in zip(columns, arrow)]
        return pa.RecordBatch.from_arrays(made, schema=arrow), first + int(sequence.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_byte_bpe(tokenizer_path)
        end = np.array([end_id], dtype="<u4")
        first = TaskContext.get().partitionId() << 33
        ids, tokens, held = [], [], 0
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = encoder.encode_to_numpy(value or "", allowed_special="all")
                ids.append(key)
                tokens.append(np.concatenate([found.astype("<u4", copy=False), end]))
                held += len(tokens[-1])
                if held >= WINDOW_TOKENS or len(ids) >= WINDOW_DOCUMENTS:
                    made, first = window(ids, tokens, first)
                    yield made
                    ids, tokens, held = [], [], 0
        if ids:
            yield window(ids, tokens, first)[0]

    return docs.select(doc_id, text).mapInArrow(run, schema)


def packed_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The packing plan with a checksum of each piece's ids in place of the ids."""
    return pack_documents(docs, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents"), default_tokenizer())
