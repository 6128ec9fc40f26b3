"""A toxicity classifier with counterfactual regularisation.

Logistic regression over the letter 5-grams that a text contains.  Where a labelled text
names a group of people, its counterfactuals name another group, or just people, in the
same place.  Training penalises every change of score between a text and its
counterfactuals, so the mention of a group alone does not make a text toxic.

The model is fitted on the driver to at most ``sample_rows`` labelled texts, drawn by
hash; scoring covers all of every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.common import staged
from ledgerline.llm.grams import grams, letter_table, portions

NGRAM, BUCKETS = 5, 1 << 20
# Neutral words for groups of people: many, one, and as an adjective.  A word is swapped for
# others of its own row, whose first word stands for people in general.
IDENTITY_TERMS = (
    ("people", "women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "immigrants", "refugees",
     "gays", "lesbians", "blacks", "whites", "asians", "africans", "europeans", "americans", "mexicans"),
    ("person", "woman", "man", "christian", "jew", "hindu", "buddhist", "atheist", "immigrant", "refugee", "lesbian"),
    ("human", "female", "male", "muslim", "jewish", "gay", "straight", "transgender", "black", "white", "asian", "african",
     "european", "american", "mexican", "disabled", "deaf", "blind"),
)


class ToxicityModel(NamedTuple):
    weights: np.ndarray  # of each bucket; most are 0
    bias: float


def _present(texts: list[str], letters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every text's number and its distinct buckets."""
    for first, part in portions(texts):
        hashed, text = grams(part, letters, NGRAM)
        keys = np.unique(text * BUCKETS + (hashed % np.uint64(BUCKETS)).astype(np.int64))
        for i, buckets in enumerate(np.split(keys % BUCKETS, np.searchsorted(keys, np.arange(1, len(part)) * BUCKETS))):
            yield first + i, buckets


def _sample(labelled: DataFrame, rows: int, letters: np.ndarray, terms: Sequence[Sequence[str]]) -> pd.DataFrame:
    """``label``, ``buckets`` and ``others`` (buckets of the counterfactuals) of up to
    ``rows`` texts, half of each label if there are enough."""
    ranked = labelled.select("id", "label").withColumn("rank", F.xxhash64("id"))
    chosen = [ranked.where(F.col("label") == k).orderBy("rank", "id").limit(rows // 2) for k in (0, 1)]
    ids = staged(chosen[0].unionByName(chosen[1]).select(F.col("id").alias("chosen")).distinct(), "sample")
    swaps = {term: (row[0], row[(k + 1) % len(row)]) for row in terms for k, term in enumerate(row)}
    named = re.compile(r"\b(" + "|".join(map(re.escape, swaps)) + r")\b", re.IGNORECASE) if swaps else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            swapped = {}
            for i, text in enumerate(texts):
                if named and named.search(text):
                    swapped[i] = [named.sub(lambda m: swaps[m[0].lower()][k], text) for k in (0, 1)]
            others = {i: [b for _, b in _present(t, letters)] for i, t in swapped.items()}
            found = [b for _, b in _present(texts, letters)]
            yield pd.DataFrame({"label": batch["label"], "buckets": found, "others": [others.get(i, []) for i in range(len(texts))]})

    picked = labelled.join(F.broadcast(ids), F.col("id") == F.col("chosen"), "left_semi").select("label", "text")
    return picked.mapInPandas(run, "label int, buckets array<int>, others array<array<int>>").toArrow().to_pandas()


def learn(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS, sample_rows: int = 12_000, features: int = 4096, min_z: float = 4.0,
    l2: float = 1e-4, counterfactual: float = 1.0, steps: int = 300,
) -> ToxicityModel:
    """Fit to documents whose id has label 0 or 1; null and other labels are passed over.
    Without any labelled document, every text scores 0."""
    marks = labels.select(labels[id_col].alias("label_id"), labels[label_col].cast("int").alias("label")).where("label IN (0, 1)")
    labelled = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text")).join(
        marks, F.col("id") == F.col("label_id")
    ).drop("label_id")
    sample = _sample(labelled, sample_rows, letter_table(), identity_terms)
    if sample.empty:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -np.inf)
    y = sample["label"].to_numpy(float)
    count = [max((y == k).sum(), 1) for k in (0, 1)]
    weight = np.where(y == 1, 0.5 / count[1], 0.5 / count[0])  # both labels weigh the same

    # Keep the buckets whose presence differs most between the labels, by far more than chance.
    held = np.zeros((2, BUCKETS))
    for label, buckets in zip(sample["label"], sample["buckets"], strict=True):
        held[label, buckets] += 1
    share = held / np.array(count)[:, None]
    overall = held.sum(0) / len(y)
    z = np.abs(share[1] - share[0]) / np.sqrt(np.maximum(overall * (1 - overall), 1e-9) * (1 / count[0] + 1 / count[1]))
    chosen = np.argsort(-z, kind="stable")[:features]
    chosen = chosen[z[chosen] >= min_z]
    column = np.full(BUCKETS, -1)
    column[chosen] = np.arange(len(chosen))
    known = [column[b][column[b] >= 0] for b in sample["buckets"]]
    row, col = np.repeat(np.arange(len(y)), [len(k) for k in known]), np.concatenate(known)

    # Differences between texts and their counterfactuals: +1 for a bucket lost, -1 for one gained.
    pairs = [(a, b) for a, others in zip(sample["buckets"], sample["others"], strict=True) for b in others]
    moved = [(i, column[k], s) for i, (a, b) in enumerate(pairs) for s, gone in ((1, np.setdiff1d(a, b)), (-1, np.setdiff1d(b, a))) for k in gone if column[k] >= 0]
    pair, pair_col, sign = np.array(moved, np.int64).reshape(-1, 3).T

    w, bias, mean, square = np.zeros(len(chosen)), 0.0, np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[col], len(y)) + bias, -30, 30)))
        error = weight * (score - y)
        slope = np.bincount(col, error[row], len(w)) + l2 * w
        if len(pairs):
            change = np.bincount(pair, w[pair_col] * sign, len(pairs))
            slope += counterfactual / len(pairs) * np.bincount(pair_col, change[pair] * sign, len(w))
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    weights = np.zeros(BUCKETS, np.float32)
    weights[chosen] = w
    return ToxicityModel(weights, float(bias))


def scorer(spark: SparkSession, model: ToxicityModel):
    """A function of a text column that gives each whole text's toxicity from 0 to 1.
    Null counts as empty; an empty text gets the score of a text without any known sign."""
    shared, letters, bias = spark.sparkContext.broadcast(model.weights), letter_table(), model.bias

    def score(texts: pd.Series) -> pd.Series:
        weights, out = shared.value, np.full(len(texts), bias)
        for first, part in portions(texts.tolist()):
            hashed, text = grams(part, letters, NGRAM)
            bucket = (hashed % np.uint64(BUCKETS)).astype(np.int64)
            known = weights[bucket] != 0
            keys = np.unique(text[known] * BUCKETS + bucket[known])
            out[first : first + len(part)] += np.bincount(keys // BUCKETS, weights[keys % BUCKETS], len(part))
        return pd.Series(1 / (1 + np.exp(-np.clip(out, -700, 700))))

    score = F.pandas_udf(score, T.DoubleType())

    def column(text: Column) -> Column:
        return score(F.coalesce(text, F.lit("")))

    return column


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, all columns kept."""
    return docs.where(scorer(docs.sparkSession, model)(docs[text_col]) < threshold)
