"""Language identification with language-bitmask n-gram filters.

All languages share one Bloom filter whose every slot holds a bit for each language.
Looking up an n-gram ANDs its slots, which gives the set of all languages that contain
it in one step.  A text's n-grams are counted per language, the count that false
positives alone would give is taken off, and the language with the highest count wins.

Every letter n-gram of the labelled texts is in the filter.  In a large corpus most
n-grams turn up in every language now and then, so a second filter of the same kind holds
for each n-gram the languages in which it is common: at least half as common as in the
language that has most of it.  There an n-gram counts for more.

The filters have eight slots for each distinct n-gram, up to ``MOST_SLOTS``, which bounds
what is broadcast.  Beyond that n-grams are found by mistake more often, and more is taken
off; none is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import read_documents, staged
from ledgerline.llm.grams import grams, letter_table, portions

HASHES = 3
LEAST_SLOTS, MOST_SLOTS = 1 << 16, 1 << 23  # of 8 bytes for every 64 languages
COMMON_WEIGHT = 8  # of an n-gram in a language where it is common; elsewhere 1
UNDETERMINED = "und"


class LanguageFilter(NamedTuple):
    languages: list[str]  # the most frequent first, which decides ties
    slots: np.ndarray  # (2, words, slots) of 64 bits: which languages contain an n-gram, and where it is common; language k has bit k % 64 of word k // 64
    n: int


def _slots(hashed: np.ndarray, size: int) -> Iterator[np.ndarray]:
    for k in range(HASHES):
        yield (hashed >> np.uint64(20 * k)) & np.uint64(size - 1)


def languages_with(model: LanguageFilter, hashed: np.ndarray, common: bool = False) -> list[np.ndarray]:
    """For each n-gram (its hash) the set of languages that contain it, or in which it is
    ``common``, as bits, 64 languages to a word."""
    return [np.bitwise_and.reduce([word[at] for at in _slots(hashed, len(word))]) for word in model.slots[int(common)]]


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", n: int = 4) -> LanguageFilter:
    """Learn from every row with a text and a language."""
    letters = letter_table()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for _, texts in portions(rows["text"].tolist()):
                    found, times = np.unique(grams(texts, letters, n)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": found.view(np.int64), "n": times})

    spark = labelled.sparkSession
    texts = labelled.select(labelled[lang_col].alias("lang"), labelled[text_col].alias("text")).dropna()
    counts = staged(
        texts.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams"
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "lang").collect()
    languages = [r["lang"] for r in totals]
    most = staged(
        counts.join(spark.createDataFrame(totals, "lang string, total long"), "lang")
        .groupBy("gram").agg(F.max(F.col("n") / F.col("total")).alias("most")), "distinct-grams",
    )
    size = min(MOST_SLOTS, max(LEAST_SLOTS, 1 << (8 * most.count()).bit_length()))
    numbers = spark.createDataFrame(
        [(r["lang"], r["total"], k // 64, int(np.uint64(1 << k % 64).view(np.int64))) for k, r in enumerate(totals)],
        "lang string, total long, word int, bit long",
    )
    layers = F.when(F.col("n") / F.col("total") >= F.col("most") / 2, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    slots = F.array(*[F.shiftrightunsigned("gram", 20 * k).bitwiseAND(size - 1) for k in range(HASHES)])
    filled = (
        counts.join(numbers, "lang").join(most, "gram").select("word", "bit", slots.alias("slots"), F.explode(layers).alias("layer"))
        .select("layer", "word", "bit", F.explode("slots").alias("slot")).groupBy("layer", "word", "slot").agg(F.bit_or("bit").alias("bits"))
    ).toArrow()  # at most a row for each slot
    table = np.zeros((2, -(-len(languages) // 64), size), np.uint64)
    table[tuple(filled[c].to_numpy() for c in ("layer", "word", "slot"))] = filled["bits"].to_numpy().view(np.uint64)
    return LanguageFilter(languages, table, n)


def predict(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``lang_pred`` and ``score``, the winner's part
    of all languages' counts (0 to 1).

    A null text, or one without a letter, is ``und`` with score 0.  Letters that no
    language knows give the language with most training text, also with score 0, and a
    model that saw no language says ``und`` to all."""
    letters, (languages, table, n) = letter_table(), model
    shared = docs.sparkSession.sparkContext.broadcast(model)
    bit_of = lambda words, k: (words >> np.uint64(k % 64)) & np.uint64(1)
    false_rate = [[bit_of(layer[k // 64], k).mean() ** HASHES for k in range(len(languages))] for layer in table]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in portions(batch.column("text").to_pylist()):
                hashed, text = grams(texts, letters, n)
                size = np.bincount(text, minlength=len(texts))
                counts = np.zeros((len(texts), max(len(languages), 1)))
                for common, weight in ((0, 1), (1, COMMON_WEIGHT - 1)):
                    sets = languages_with(shared.value, hashed, bool(common))
                    for k in range(len(languages)):
                        found, wrong = np.bincount(text, bit_of(sets[k // 64], k), len(texts)), false_rate[common][k]
                        counts[:, k] += weight * np.maximum(0, found - size * wrong) / (1 - wrong)
                best = counts.argmax(1)
                known = np.array([bool(languages) and any(map(str.isalpha, t)) for t in texts])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)),
                    pa.array(np.where(known, np.array(languages or [UNDETERMINED], object)[best], UNDETERMINED), pa.string()),
                    pa.array(np.where(known, counts.max(1) / np.maximum(counts.sum(1), 1e-9), 0.0)),
                ], ["doc_id", "lang_pred", "score"])

    texts = read_documents(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")
