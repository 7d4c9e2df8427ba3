"""Text operators on small made-up rows, odd ones included, against plain Python versions."""

from __future__ import annotations

import base64
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimwise.llm import (decontamination, license_scan, minhash, nearest, packing,
                           quality, sharding, simhash, token_counts)
from claimwise.llm.license_texts import LICENSES, known_texts

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "en", "iro", "ould", "ut", "ése")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: null, empty, blank, repeated and very long texts, clashing columns."""
    shared, text = prose(1, 60), prose(2, 80)
    rows = [(1, text), (2, text), (2, text), (3, text + " tail"), (4, None), (5, ""), (6, " \n "),
            (7, prose(3, 70) + " " + shared + " " + prose(4, 40)), (8, prose(5, 90) + " " + shared),
            (9, prose(6, 30000)), (None, prose(7, 50)), (11, "one"), (12, "\n".join([prose(8, 9)] * 3))]
    return spark.createDataFrame([(i, t, "x", 0, "y") for i, t in rows],
                                 "doc_id long, text string, score string, shard int, node string")


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, size=(1500, 1))
    vectors[1400:] = vectors[0]  # many ties
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] + [1.0] * 15)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd,
                                  "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, "vec_id % 20 = 0").collect()
    got = {(r.query_id, r.vec_id): r.score for r in found}
    assert len(got) == 75 * 20 and max(q for q, _ in got) < 1500
    hits = 0
    for q in range(0, 1500, 20):
        score = vectors @ vectors[q]
        best = sorted((i for i in range(1500) if i != q), key=lambda i: (-round(score[i], 9), i))[:20]
        hits += sum((q, i) in got for i in best)
    assert hits >= 0.9 * len(got)
    assert all(abs(vectors[q] @ vectors[v] - s) < 1e-9 for (q, v), s in got.items())


def exact_neighbours(vectors: dict[int, list[float]], query: int) -> list[int]:
    score = {i: sum(a * b for a, b in zip(v, vectors[query])) for i, v in vectors.items() if i != query}
    return sorted(score, key=lambda i: (-round(score[i], 9), i))[:20]


def test_a_small_table_gives_all_neighbours(spark):
    rng = random.Random(4)
    vectors = {i: [rng.gauss(0, 1) for _ in range(8 - i % 2)] for i in range(10)}
    table = spark.createDataFrame([*vectors.items(), (20, [0.0] * 8), (40, None)], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, "vec_id % 5 = 0").orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(q, v) for q in (0, 5) for v in exact_neighbours(vectors, q)]
    assert nearest.nearest_neighbours(table.limit(0), "true").count() == 0
    assert nearest.nearest_neighbours(table.where("vec_id = 0"), "true").count() == 0


def test_one_very_long_vector_hides_no_neighbours(spark):
    rng = random.Random(5)
    vectors = {i: [rng.gauss(0, 30 if i == 7 else 1) for _ in range(32)] for i in range(2000)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest.nearest_neighbours(table, "vec_id % 20 = 0").collect()}
    assert len(found) == 100 * 20
    assert sum((q, v) in found for q in range(0, 2000, 20) for v in exact_neighbours(vectors, q)) >= 0.9 * len(found)


def test_licences_match_whatever_their_spelling(spark):
    text = LICENSES[0][1].upper().replace("SUBLICENSE", "sub-license").replace(",", " ,")
    rows = [(1, "Copyright (c) 2020 Somebody\n\n" + text), (2, "hello\nreleased under the MIT licence\n"),
            (3, "It is released under the MIT License."), (4, None)]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in found if r.doc_id != 1) == [(2, 1, "MIT")]
    assert (1, None, "MIT") in {tuple(r) for r in found}


def test_full_licences_match_whatever_their_wrapping_and_title(spark):
    texts = dict(known_texts())
    full = {name: max((t for n, t in known_texts() if n == name), key=len)
            for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0")}
    isc = next(t for n, t in LICENSES if n == "ISC")
    wrapped = isc.replace("\n", " ").replace("copyright notice", "\ncopyright notice")
    bsd = next(t for n, t in LICENSES if n == "BSD-3-Clause")
    owner = "Copyright (c) 2020, Somebody\nAll rights reserved.\n\n"
    rows = [*full.items(), ("ISC", "ISC License\n\nCopyright 2020 Somebody\n\n" + wrapped),
            ("BSD-3-Clause", "BSD 3-Clause License\n\n" + owner + bsd), ("Apache-2.0", texts["Apache-2.0"])]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id string, text string"))
    assert sorted(r.license for r in found.where("line IS NULL").collect()) == sorted(name for name, _ in rows)


def test_shards_follow_jump_hashing(docs):
    def jump(key: int, shards: int) -> int:
        key, now, then = key % 2 ** 64, -1, 0
        while then < shards:
            now, key = then, (key * 2862933555777941757 + 1) % 2 ** 64
            then = int((now + 1) * (2 ** 31 / ((key >> 33) + 1)))
        return now

    keys = docs.sparkSession.range(3000).selectExpr("xxhash64(id) AS k")
    for shards in (1, 16, 17):
        assert all(r.s == jump(r.k, shards) for r in keys.select("k", sharding.jump_shard(keys.k, shards).alias("s")).collect())
    placed = sharding.shard_documents(docs).collect()
    slots = {}
    for r in placed:
        assert r.grown_shard in (r.shard, 16)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for _ in range(4):
            for _ in range(rng.randint(1, 5)):
                p ^= 1 << rng.randrange(64)
            prints.add(p)
    values = sorted(prints)
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 3 and group[i] != group[j]:
                lo, hi = sorted((group[i], group[j]))
                group = [lo if g == hi else g for g in group]
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    links = simhash.near_fingerprints(spark.createDataFrame(signed, "node long, fingerprint long"))
    found = {r.node: r.component for r in simhash.connected_components(links, "a", "b").collect()}
    assert [found.get(i, i) for i in range(len(values))] == group


def test_benchmark_search_matches_plain_search(spark, docs):
    passage = prose(2, 80).split()
    items = [("a", " ".join(passage[5:17])), ("b", "ONE"), ("c", None), ("d", "..."), ("e", prose(99, 20))]
    found = decontamination.benchmark_contamination(
        docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert {(r.doc_id, r.n_hit) for r in found if r.contaminated} == {(1, 12), (2, 12), (3, 12), (11, 1)}


def test_packing_keeps_every_token(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.pack_documents(docs.where("doc_id <> 2"), packing.default_tokenizer()).collect()
    sequences, texts = {}, {r.doc_id: r.text for r in docs.collect()}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    for doc in {r.doc_id for r in rows}:
        parts = sorted((r.start, bytes(r.token_ids)) for r in rows if r.doc_id == doc)
        ids = np.frombuffer(b"".join(p for _, p in parts), dtype="<u4").tolist()
        assert ids == tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [1]


def test_token_counts_match_a_full_search():
    pieces = {b"a": -1.0, b"b": -2.0, b"ab": -2.5, b"aba": -4.5, b"ba": -2.0}

    def brute(word: bytes):
        if not word:
            return 0.0, 0
        return max((s + pieces[word[:n]], t - 1) for n in range(1, len(word) + 1) if word[:n] in pieces
                   for s, t in [brute(word[n:])])

    trie = token_counts.UnigramTrie(pieces, nodes=50)
    rng = random.Random(2)
    for _ in range(300):
        word = bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 9)))
        assert trie.count(word) == -brute(word)[1]


def test_long_pieces_count_as_one_token(tmp_path):
    pieces = [*(bytes([b]) for b in range(256)), " responsibilities".encode(), " результат".encode()]
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % rank for rank, p in enumerate(pieces)))
    trie = token_counts.UnigramTrie(token_counts.ranked_vocabulary(str(path)))
    assert [trie.count(p) for p in pieces[-2:]] == [1, 1]
    assert trie.count(" результаты".encode()) == 3


def test_quality_separates_held_out_documents(spark):
    good = [(i, prose(i, 60), 1) for i in range(0, 400, 2)]
    bad = [(i, " ".join([WORDS[i % 60] + "###"] * 60), 0) for i in range(1, 400, 2)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.fit_quality(table.select("doc_id", "text"), table.where("doc_id % 4 < 2").select("doc_id", "quality"))
    scored = quality.score_quality(table, model, ["doc_id", "quality"]).where("doc_id % 4 >= 2").collect()
    assert sum((r.score >= quality.THRESHOLD) == (r.quality == 1) for r in scored) > 0.95 * len(scored)
    empty = quality.fit_quality(table.select("doc_id", "text"), table.select("doc_id", "quality").limit(0))
    assert {r.score for r in quality.score_quality(table, empty, ["doc_id"]).collect()} == {0.5}


def test_documents_without_or_with_repeated_ids_stay_once(spark, tmp_path):
    clean, copied, leaked = prose(20, 80), prose(21, 80), prose(22, 80)
    rows = [(None, clean), (None, copied), (5, copied), (6, copied), (7, prose(23, 80)), (7, prose(23, 80)),
            (8, prose(24, 80)), (8, prose(25, 80)), (None, leaked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        {(None, clean), (5, copied), *rows[5:]}, key=str)
    spark.createDataFrame([("a", leaked)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.drop_benchmark_text(spark, kept, str(tmp_path)).collect()
    assert len(left) == 5 and leaked not in {r.text for r in left}


def test_pipeline_stages_keep_clashing_columns(spark, tmp_path):
    """Made-up good and bad texts, in a table with a column ``score`` and none for the length."""
    good = [(i, prose(200 + i, 60), f"s{i}") for i in range(0, 80, 2)]
    bad = [(i, "buy now!!! $$$ click " * (5 + i), f"s{i}") for i in range(1, 80, 2)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, score string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 2 == 0)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_quality(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == good
    assert sorted(map(tuple, corpus_pipeline.drop_lines(spark, kept, "").collect())) == good


def test_plans_stay_small_when_shingles_are_sorted_by_rarity(spark):
    rows = spark.createDataFrame([([7, 9, 8],), ([8, 7],), ([7],), ([7],)], "shingles array<long>")
    found = minhash.sort_by_rarity(rows, "shingles")
    assert sorted(r.shingles for r in found.collect()) == [[7], [7], [8, 7], [9, 8, 7]]
    assert len(found._jdf.queryExecution().toString()) < minhash.RARITY_SLOTS


def test_bucket_members_meet_only_if_enough_can_be_shared(spark):
    shared = list(range(17))
    bodies = spark.createDataFrame([(1, [*shared, 100]), (2, [*shared, *range(200, 204)]), (3, [*shared, *range(300, 303)])],
                                   "node long, body array<long>")
    placed = bodies.select(F.lit(0).alias("bucket"), "node", F.col("node").alias("group"))
    pairs = minhash.pairs_by_rare_shingles(placed, bodies, lambda body: body, 0.8).distinct().collect()
    # Node 1 has a similarity of 17 in 22 with node 2, and of 17 in 21 with node 3.
    assert [tuple(pair) for pair in pairs] == [(1, 3)]
