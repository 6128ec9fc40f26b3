"""Ranked search for whole texts: the best documents for every item of a query set.

A term weighs more the fewer documents hold it, and counts for more the more often a
document holds it for its length (BM25 with k1 = 0.8 and b = 0.75, in whole numbers, so
that scores are exact and ties are ties).

Each task reads its documents in blocks.  In a block every term has a posting list with
what the term adds to each document's score, and over it a range-maximum sparse table.
The sum of the terms' maxima over an interval of documents bounds what any document in it
can score.  The search takes the intervals with the highest bounds first.  It scores the
document where the strongest term is at its maximum, splits the interval there, and
bounds both halves.  Intervals that cannot reach the best documents found so far are
dropped unopened; those found in one block bound the search in the next.

The query set is taken in blocks of bounded size, each broadcast and set against all
documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.common import read_documents, slices, staged

ITEM_BYTES = 8 << 20  # text of the query items that are set against the documents at once
BLOCK_DOCS = 8192
BLOCK_CELLS = 1 << 24  # documents of a block times terms of the longest item, at most
INTERVALS_AT_ONCE = 64

# ASCII letters and digits and all other characters above ASCII belong to terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, A-Z in lower case."""
    return text.translate(TERM_BYTES).split()


def read_postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """One row per document: ``doc_id``, ``n_terms``, and for the terms in ``vocabulary``
    their numbers (``terms``) and how often they occur (``times``)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in slices(batches):
            sizes, lists, counts = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                found = terms(text)
                times = Counter(map(number, found))
                times.pop(None, None)
                sizes.append(len(found))
                lists.append(list(times))
                counts.append(list(times.values()))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(lists, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32())),
            ], ["doc_id", "n_terms", "terms", "times"])

    return docs.mapInArrow(work, "doc_id long, n_terms long, terms array<int>, times array<int>")


def document_frequencies(postings: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` terms.  Tasks add up what they read."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "held"])

    held = postings.select("terms").mapInArrow(work, "term long, held long").groupBy("term").agg(F.sum("held").alias("held"))
    found = np.zeros(size, np.int64)
    for row in held.collect():  # a row per term of the query block
        found[row["term"]] = row["held"]
    return found


class Block:
    """Posting lists of some documents, end to end by term, with their sparse tables."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, docs: int, n_terms: int):
        order = np.lexsort((doc, term))
        self.docs, self.doc, self.impact = docs, np.append(doc[order], 0), np.append(impact[order], 0)  # the last stands for an empty range
        self.begin = np.searchsorted(term[order], np.arange(n_terms + 1))
        # Level k holds, for each posting, the place of the maximum of the 2^k postings from it on.
        self.best = [np.arange(len(doc) + 1, dtype=np.int32)]
        width, longest = 1, int(np.diff(self.begin).max(initial=0))
        while width * 2 <= longest:
            here = self.best[-1]
            there = np.append(here[width:], np.full(width, len(doc), np.int32))[: len(here)]
            self.best.append(np.where(self.impact[here] >= self.impact[there], here, there))
            width *= 2
        self.best = np.array(self.best)

    def search(self, item: np.ndarray, times: np.ndarray, least: int, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and documents of the ``best`` documents for the terms ``item``, which occur
        ``times``, with a score of ``least`` or more; and possibly further ones below them."""
        held = np.zeros((len(item), self.docs + 1), np.int32)  # postings of each term before each document
        for row, t in enumerate(item):
            held[row, self.doc[self.begin[t] : self.begin[t + 1]] + 1] = 1
        held = np.cumsum(held, axis=1, dtype=np.int32) + self.begin[item][:, None].astype(np.int32)
        times, nothing = times[:, None], len(self.impact) - 1

        def bound(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The most a document in each interval can score, and where to split it."""
            start, end = held[:, low], held[:, high]
            level = np.frexp(np.maximum(end - start, 1))[1] - 1
            a, b = self.best[level, start], self.best[level, np.maximum(end - (1 << level), 0)]
            top = np.where(end > start, np.where(self.impact[a] >= self.impact[b], a, b), nothing)
            value = self.impact[top] * times
            return value.sum(0), self.doc[top[value.argmax(0), np.arange(len(low))]]

        low, high = np.array([0]), np.array([self.docs])
        most, split = bound(low, high)
        scores, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while True:
            open_ = most >= least
            low, high, most, split = low[open_], high[open_], most[open_], split[open_]
            if not len(low):
                return scores, found
            first = np.argpartition(-most, INTERVALS_AT_ONCE)[:INTERVALS_AT_ONCE] if len(low) > INTERVALS_AT_ONCE else np.arange(len(low))
            at, rest = split[first], np.delete(np.arange(len(low)), first)
            here = held[:, at]
            score = (np.where(held[:, at + 1] > here, self.impact[here], 0) * times).sum(0)
            scores, found = np.append(scores, score), np.append(found, at)
            if len(scores) >= best:
                least = max(least, int(np.partition(scores, -best)[-best]))
                keep = scores >= least  # ties stay, for the caller to order by id
                scores, found = scores[keep], found[keep]
            lows, highs = np.concatenate((low[first], at + 1)), np.concatenate((at, high[first]))
            filled = lows < highs
            new_most, new_split = bound(lows[filled], highs[filled])
            low, high = np.append(low[rest], lows[filled]), np.append(high[rest], highs[filled])
            most, split = np.append(most[rest], new_most), np.append(split[rest], new_split)


def _search_items(postings: DataFrame, items: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, total: int, best: int) -> DataFrame:
    """``item`` (its number in ``items``), ``doc_id`` and ``score``: the best documents that
    each task holds for each item."""
    shared = postings.sparkSession.sparkContext.broadcast((items, weights))
    block_docs = min(BLOCK_DOCS, max(64, BLOCK_CELLS // max(len(t) for t, _ in items)))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            while rows + len(batch) >= block_docs:
                cut = block_docs - rows
                yield pa.Table.from_batches([*waiting, batch.slice(0, cut)]).combine_chunks().to_batches()[0]
                waiting, rows, batch = [], 0, batch.slice(cut)
            if len(batch):
                waiting.append(batch)
                rows += len(batch)
        if rows:
            yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        none = np.zeros(0, np.int64)
        top: list[tuple[np.ndarray, ...]] = [(none, none, none)] * len(items)  # scores, whether the id is missing, ids
        for block in blocks(batches):
            lists, size = block.column("terms"), block.column("n_terms").to_numpy()
            term, times = lists.flatten().to_numpy(), block.column("times").flatten().to_numpy().astype(np.int64)
            doc = np.repeat(np.arange(len(block)), np.diff(lists.offsets.to_numpy()))
            length = 25 + 75 * size * documents // total  # in hundredths of the mean
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
            index = Block(term, doc, impact, len(block), len(weights))
            missing, ids = np.asarray(block.column("doc_id").is_null()).astype(np.int64), block.column("doc_id").fill_null(0).to_numpy()
            for k, (item, repeats) in enumerate(items):
                least = int(top[k][0][-1]) if len(top[k][0]) == best else 1
                scores, found = index.search(item, repeats, least, best)
                if len(found):
                    scores, gone, names = (np.append(a, b) for a, b in zip(top[k], (scores, missing[found], ids[found]), strict=True))
                    order = np.lexsort((names, gone, -scores))[:best]
                    top[k] = scores[order], gone[order], names[order]
        scores, gone, names = (np.concatenate(c) for c in zip(*top, strict=True))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(items)), [len(t[0]) for t in top])), pa.array(names, mask=gone.astype(bool)), pa.array(scores),
        ], ["item", "doc_id", "score"])

    return postings.mapInArrow(work, "item long, doc_id long, score long")


def item_blocks(items: DataFrame) -> Iterator[list[tuple[Any, bytes]]]:
    """The query items in blocks of about ``ITEM_BYTES`` of text."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row["item_id"], row["text"].encode()))
        size += len(block[-1][1]) + 100
        if size >= ITEM_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(
    docs: DataFrame, items: DataFrame, best: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The ``best`` documents for each row of ``items``: ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``.

    Equal scores rank by id, rows without an id last.  Every row counts: a repeated document
    takes several ranks, and a repeated item has as many results.  Null texts and texts
    without terms match nothing, so items may have fewer results or none."""
    spark = docs.sparkSession
    texts = read_documents(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    queries = items.select(items[item_id_col].alias("item_id"), items[item_text_col].alias("text")).where("text IS NOT NULL")
    result = spark.createDataFrame([], T.StructType([
        queries.schema["item_id"], T.StructField("rank", T.IntegerType()), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType()),
    ]))
    for block in item_blocks(queries):
        counted = [(item_id, Counter(found)) for item_id, text in block if (found := terms(text))]
        if not counted:
            continue
        vocabulary = {t: k for k, t in enumerate(sorted({t for _, times in counted for t in times}))}
        postings = staged(read_postings(texts, vocabulary), "postings")
        documents, total = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        if not total:
            break
        held = document_frequencies(postings, len(vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(d) + 1))) for d in held], np.int64)
        numbered = [(np.array([vocabulary[t] for t in times]), np.array([*times.values()], np.int64)) for _, times in counted]
        found = staged(_search_items(postings, numbered, weights, documents, total, best).withColumn("lot", F.spark_partition_id() % 256), "matches")
        for together in (["item", "lot"], ["item"]):  # tasks are many, so their results meet in two steps
            order = Window.partitionBy(*together).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        names = spark.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(counted)], T.StructType([T.StructField("item", T.LongType()), queries.schema["item_id"]]))
        result = result.unionByName(found.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return result
