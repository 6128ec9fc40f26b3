"""Lexical search, periodic runs and sharding against plain versions that try everything."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import lexical_search, periodic_runs, sharding
from ledgerline.session import work_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def best_documents(docs, items, best):
    """Every document's score for every item; rows without an id come last among equals."""
    cut = lambda t: Counter(re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER)))
    counted = [(i, cut(t)) for i, t in docs]
    sizes = [c.total() for _, c in counted]
    held, n, total = Counter(t for _, c in counted for t in c), sum(map(bool, sizes)), sum(sizes)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for t, d in held.items()}
    for item_id, text in items:
        scores = []
        for (i, c), size in zip(counted, sizes, strict=True):
            m = 25 + 75 * size * n // max(total, 1)
            score = sum(r * weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, r in cut(text).items() if t in c)
            if score > 0:
                scores.append((-score, i is None, i))
        yield from ((item_id, k, i, -s) for k, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[:2], x[2] or 0))[:best], 1))


@pytest.mark.parametrize("block_docs, item_bytes", [(8192, 8 << 20), (64, 300)])
def test_search_finds_the_best_documents(spark, documents, monkeypatch, block_docs, item_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block_docs)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    rng = random.Random(7)
    word = lambda: f"w{int(rng.paretovariate(0.5)) % 400}"
    rows = [((1 << 60) + k, " ".join(word() for _ in range(rng.randrange(60)))) for k in range(600)]
    rows += [(k, "Equal text, w1 w2") for k in range(100)] + [(None, "equal TEXT w1 w2")] * 2 + [(r.doc_id, r.text) for r in documents.collect()]
    items = [(k, " ".join(word() for _ in range(rng.randrange(1, 40)))) for k in range(12)]
    items += [(3, "equal equal text"), (None, "w1"), (90, None), (91, "?!"), (92, "never-seen"), (93, "é" * 70 + " one ÜNÏ"), (94, " ".join(f"W{i}" for i in range(900)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string"), best=7)
    assert Counter(map(tuple, found.collect())) == Counter(best_documents(rows, items, 7))


def test_search_without_documents_or_items(spark, documents):
    items = spark.createDataFrame([("a", "same text")], "item_id string, text string")
    assert lexical_search.search(documents.limit(0), items).count() == 0
    assert lexical_search.search(documents.where("text IS NULL"), items).count() == 0
    none = lexical_search.search(documents, items.limit(0))
    assert none.count() == 0 and dict(none.dtypes) == {"item_id": "string", "rank": "int", "doc_id": "bigint", "score": "bigint"}


def runs_of(words):
    """Every run, by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                found.setdefault((at - period, end - at + period), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randrange(130))]
    for _ in range(rng.randrange(4) if words else 0):
        start, period = rng.randrange(len(words)), rng.randint(1, len(words) // 4 + 1)
        for i in range(start + period, rng.randint(start, len(words))):
            words[i] = words[i - period]
    return words


def test_runs_are_caught_however_the_text_arrives():
    rng = random.Random(8)
    for _ in range(1500):
        words, caught = periodic_words(rng), periodic_runs.Catchers()
        at = 0
        while at < len(words):
            size = rng.randint(1, rng.choice([1, 4, 200]))
            caught.append(np.array(words[at : at + size]))
            at += size
        assert caught.runs() == runs_of(words)


def test_runs_and_collapsed_texts(spark, documents):
    rng = random.Random(9)
    texts = [" ".join(f"é{w}" for w in periodic_words(rng)) for _ in range(200)] + ["a b\t" * 50_000 + "a c", None, "x x " * 6, "x " * 5]
    docs = spark.createDataFrame([(k - 1 or None, t) for k, t in enumerate(texts)], "doc_id long, text string").unionByName(documents.select("doc_id", "text"))
    want, known = [], {"a": (0, 100_001, 2), "w0": (0, 30_000, 1009)}  # of texts too long to try everything
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = runs_of(words) if len(words) < 20_000 else [known[words[0]]]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        want.append((row.doc_id, runs, best, " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.collapsed) for r in periodic_runs.find(docs).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want)) and sum(len(w[1]) for w in want) > 100
    assert periodic_runs.find(documents.limit(0)).count() == 0


def test_jump_moves_keys_only_into_appended_shards():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    before = sharding.jump(keys, 1)
    assert not before.any()
    for shards in range(2, 40):
        after = sharding.jump(keys, shards)
        moved = after != before
        assert (after[moved] == shards - 1).all() and abs(moved.mean() * shards - 1) < 0.25
        before = after


def test_every_document_has_a_slot_of_its_own(spark, documents):
    rows = documents.unionByName(spark.range(3000).selectExpr("id * 1000 doc_id", "repeat('ü', id % 9) text", "null row", "null n_words")).repartition(7)
    got = sharding.deal(rows, 8).collect()
    sizes = lambda pairs: Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in pairs)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == sizes((r.doc_id, r.text) for r in rows.collect())
    slots = {k: sorted(r.slot for r in got if r.shard == k) for k in range(8)}
    assert all(s == list(range(len(s))) and len(s) > 250 for s in slots.values())
    assert all(r.grown_shard in (r.shard, 8) for r in got)
    assert {r.doc_id: r.shard for r in got} == {r.doc_id: r.shard for r in sharding.deal(rows.repartition(2), 8).collect()}
    together = sharding.deal(rows, 8, key=F.crc32(F.coalesce("text", F.lit("")).cast("binary"))).groupBy("text_crc32").agg(F.countDistinct("shard").alias("n"))
    assert together.where("n > 1").count() == 0 and sharding.deal(documents.limit(0), 8).count() == 0


def test_shards_hold_whole_rows(spark, documents):
    rows, folder = documents.withColumn("Shard", F.lit("mine")), work_dir(spark, "shards")
    sharding.write_shards(rows, folder, 4)
    back = spark.read.parquet(folder)
    assert "_shard" in back.columns and sorted(map(repr, back.select(*rows.columns).collect())) == sorted(map(repr, rows.collect()))
