"""Unigram token counts of documents, with forward scores shared along a trie."""

from __future__ import annotations

import base64
import math
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimwise.llm.common import map_texts, read_table

#: Trie nodes that a task keeps; a full trie is started anew.
TRIE_NODES = 1_000_000

# A word with the space before it, or white space that no word takes.
PRE_TOKEN = re.compile(rb" ?[^\s]+|\s+(?=\s)|\s+")


class UnigramTrie:
    """Token counts of pre-tokens under a unigram vocabulary.

    The forward score of a prefix is the log probability of its best split into pieces.
    It depends on the prefix alone, so each trie node holds it once for all pre-tokens
    that pass through. The end node of a pre-token gives its count. Equal scores go to
    the split with fewer tokens.
    """

    def __init__(self, pieces: dict[bytes, float], nodes: int = TRIE_NODES):
        self.pieces = pieces
        # The lengths of pieces by their last two bytes: few places can start a piece that ends here.
        ends: dict[bytes, set[int]] = {}
        for piece in pieces:
            if len(piece) > 1:
                ends.setdefault(piece[-2:], {1}).add(len(piece))
        self.lengths = {end: sorted(found) for end, found in ends.items()}
        # A byte that no piece covers is a token of its own, less likely than any piece.
        self.unknown = min(pieces.values(), default=0.0) - 10
        self.nodes = nodes
        self.clear()

    def clear(self) -> None:
        self.child: dict[int, int] = {}
        self.best: list[tuple[float, int]] = [(0.0, 0)]  # score, minus the number of tokens
        self.counts: dict[bytes, int] = {}

    def count(self, token: bytes) -> int:
        known = self.counts.get(token)
        if known is not None:
            return known
        if len(self.best) >= self.nodes:
            self.clear()
        child, best, pieces, lengths = self.child, self.best, self.pieces, self.lengths
        node, path = 0, [best[0]]
        for end in range(1, len(token) + 1):
            edge = node << 8 | token[end - 1]
            node = child.get(edge)
            if node is None:
                score, tokens = path[end - 1]
                top = (score + self.unknown, tokens - 1)
                for length in lengths.get(token[max(0, end - 2):end], (1,)):
                    if length > end:
                        break
                    piece = pieces.get(token[end - length:end])
                    if piece is not None:
                        score, tokens = path[end - length]
                        top = max(top, (score + piece, tokens - 1))
                node = child[edge] = len(best)
                best.append(top)
            path.append(best[node])
        self.counts[token] = -path[-1][1]
        return self.counts[token]


def ranked_vocabulary(path: str) -> dict[bytes, float]:
    """Pieces of a rank file with log probabilities by Zipf's law.

    The file lists byte pieces, base64-coded, with ranks that follow their frequency;
    rank r gets a probability in proportion to 1 / (r + 1).
    """
    with open(path, "rb") as f:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}
    total = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {p: -math.log(r + 1) - total for p, r in ranks.items()}


def count_tokens(docs: DataFrame, pieces: dict[bytes, float], keep: list[str],
                 text: str = "text") -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens`` to the documents' columns named in ``keep``.

    Texts are split as UTF-8 bytes; a null or empty text has no tokens. The vocabulary is
    sent to every task. An input column named like a new one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def kernel():
        trie = UnigramTrie(shared.value)

        def count(text):
            words = tokens = 0
            known = trie.counts
            for match in PRE_TOKEN.finditer(text or b""):
                token = match[0]
                found = known.get(token)
                if found is None:
                    found = trie.count(token)
                    known = trie.counts
                words += 1
                tokens += found
            return words, tokens

        return lambda texts: list(map(list, zip(*map(count, texts)))) if texts else [[], []]

    fields = T.StructType().add("n_pre_tokens", "long").add("n_tokens", "long")
    return map_texts(docs, text, fields, kernel, keep)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram token counts of all documents under the public multilingual byte vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return count_tokens(read_table(spark, data_dir, "documents"), ranked_vocabulary(path), ["doc_id"])
