"""Quality rules, phrase mining and the filter audit against plain Python versions on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from claimwise.llm import filter_audit, phrase_mining, quality_rules

WORD = r"[^\x20\x09-\x0D]+"
SYLLABLES = ["ba", "den", "Kiro", "mould", "nut", "pése", "ri", "su"]


def prose(seed: int, words: int, ends: str = "  \n.,\t") -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(SYLLABLES) + rng.choice(SYLLABLES[:3]) + rng.choice(ends) + " " for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies, null and blank texts, repeated rows, symbols, one long text."""
    same = prose(1, 150)
    made = [(5, same, "en"), (3, same, "en"), (3, same, "en"), (9, same, None), (4, None, "en"), (6, "", "fr"),
            (7, "\n \t\x0b", "fr"), (8, prose(2, 40) * 3, "en"), (10, prose(3, 20000), "en"), (11, "A B # $ | C", "fr"),
            (12, same + "x", "en"), (13, same[:-9], "en"), (14, "one line\none line\n\none line", "fr"), (14, "é" * 300, "fr")]
    return made + [(20 + i, prose(i, 120), ("en", "fr")[i % 2]) for i in range(40)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns, named like those that the operators add."""
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows],
                                 "doc_id long, text string, lang string, words string, n int, part string")


def plain_statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_the_plain_ones(docs, rows):
    found = sorted(tuple(r) for r in quality_rules.text_statistics(docs).collect())
    assert found == sorted((i, *plain_statistics(t)) for i, t, _ in rows)


def test_rules_find_what_the_labels_mark(spark):
    """Made-up texts in which symbols, or short words in long texts, mean low quality."""
    rng, made = random.Random(5), []
    for i in range(600):
        kind = rng.choice(["good", "good", "symbols", "short words"])
        words = [rng.choice(SYLLABLES) + str(rng.random())[2:8] for _ in range(rng.randrange(30, 90))]
        if kind == "symbols":
            words = [w + "|" for w in words]
        elif kind == "short words":
            words = [w[-3:] for w in words]
        made.append((i, " ".join(words), int(kind == "good")))
    frame = spark.createDataFrame(made, "doc_id long, text string, quality int")
    judged = quality_rules.judge_documents(frame, frame.where("doc_id % 2 = 0")).collect()
    right = [r.kept == bool(made[r.doc_id][2]) for r in judged if r.doc_id % 2]
    assert sum(right) >= 0.97 * len(right)
    unlabelled = quality_rules.judge_documents(frame, frame.limit(0))
    assert unlabelled.where("kept").count() == len(made)


def plain_audit(rows: list[tuple], good: set, toxic: set) -> set:
    lowest: dict = {}
    for i, text, _ in rows:
        lowest[text or ""] = min(lowest.get(text or "", i), i)
    counts = defaultdict(Counter)
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(WORD, text)
        fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search(r"[#$%&*|]", text)),
                 lowest[text] < i)
        failed = {x for x, f in zip("ABCDE", fails) if f}
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order, start=1):
                row = counts[lang or "", "".join(order), step]
                gone = failed & set(order[:step - 1])
                row["kept"] += not gone and letter not in failed
                if letter in failed:
                    row["redundant" if gone else "removed"] += 1
                    row["alone"] += len(failed) == 1
                    row["share"] += 120 // len(failed)
                    row["good"] += not gone and i in good
                    row["toxic"] += not gone and i in toxic
    return {(*key, *(r[c] for c in ("kept", "removed", "redundant", "alone", "good", "toxic", "share")))
            for key, r in counts.items()}


def test_audit_equals_the_plain_one(spark, docs, rows):
    labels = spark.createDataFrame([(5, 1, 0), (9, 1, 1), (14, 0, 1), (12, None, None), (None, 1, 1), (99, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    for frame in (docs, docs.repartition(7)):
        found = filter_audit.order_effects(filter_audit.failed_filters(frame), labels)
        assert {tuple(r) for r in found.collect()} == plain_audit(rows, {5, 9}, {9, 14})


def test_rows_without_an_id_are_no_copies(spark):
    frame = spark.createDataFrame([(None, "a", "en"), (None, "a", "en"), (2, "a", "en"), (1, "a", "en")],
                                  "doc_id long, text string, lang string")
    found = {(r.doc_id, "E" in r.failed): r.n for r in
             filter_audit.failed_filters(frame).groupBy("doc_id", "failed").agg({"n": "sum"}).toDF("doc_id", "failed", "n")
             .collect()}
    assert found == {(None, False): 2, (1, False): 1, (2, True): 1}


def test_trie_holds_every_text_once():
    rng = random.Random(3)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(12))) for _ in range(400)]
    trie = filter_audit.TextTrie()
    for i, text in enumerate(texts):
        trie.insert(text, (i,))
    held = {text: (node.lowest, len(node.rows)) for text, node in trie.texts()}
    assert held == {t: (texts.index(t), n) for t, n in Counter(texts).items()}


def plain_phrases(rows: list[tuple], top: int) -> list[tuple]:
    counts: dict = defaultdict(Counter)
    capitals = {c: c + 32 for c in range(65, 91)}
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(capitals)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        inside = {part for p, a in often.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        ranked = []
        for p, a in often.items():
            if p not in inside:
                score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        total = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, total, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], start=1)]
    return sorted(out)


@pytest.mark.parametrize("phrases_in_a_trie", [phrase_mining.TRIE_PHRASES, 50])
def test_phrases_equal_the_plain_ones(monkeypatch, docs, rows, phrases_in_a_trie):
    monkeypatch.setattr(phrase_mining, "TRIE_PHRASES", phrases_in_a_trie)
    found = sorted(tuple(r) for r in phrase_mining.mine_phrases(docs, top=60).collect())
    assert found == plain_phrases(rows, 60) and len(found) >= 60


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 3_000_000_037, 4_000_000_007
    frame = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert frame.select(phrase_mining.score("a", "l", "r")).first()[0] == 1000000 * a * a // (left * right)


def test_trie_counts_by_word_numbers():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 30, 5000)
    phrases = np.array([(a, b, c) for a in range(1, 30) for b in range(1, 30) for c in (0, a)])
    trie = phrase_mining.PhraseTrie(["en"], np.zeros(len(phrases)), phrases)
    seen = Counter(zip(words, words[1:])) + Counter(zip(words, words[1:], words[2:]))
    found = trie.count("en", words)[trie.end]
    assert all(n == seen[tuple(int(w) for w in p if w)] for p, n in zip(phrases, found))


def test_empty_tables_give_no_rows(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_rules.judge_documents(none, labels).count() == 0
    assert phrase_mining.mine_phrases(none).count() == 0
    assert filter_audit.order_effects(filter_audit.failed_filters(none), labels).count() == 0


def test_text_is_read_once_however_many_phrases_there_are(monkeypatch, docs):
    monkeypatch.setattr(phrase_mining, "TRIE_PHRASES", 50)
    passes, map_words = [], phrase_mining.map_words
    monkeypatch.setattr(phrase_mining, "map_words", lambda *args: passes.append(1) or map_words(*args))
    assert phrase_mining.mine_phrases(docs).count() > 150
    assert len(passes) == phrase_mining.MAX_WORDS + 1
