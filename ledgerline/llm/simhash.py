"""SimHash near-duplicates by anchor-point covering.

A document's fingerprint has 64 bits; two documents are linked if theirs differ in at
most ``max_distance`` bits.  The anchors are the words of a covering code: the perfect
binary Golay code of length 23, whose every word lies within 3 bits of exactly one
code word, applied to bits 0-22 and to bits 23-45.  A fingerprint is at home at its
nearest anchor and is also copied to every anchor within the covering radius plus the
maximum distance (split over the two halves).  Of a linked pair, the greater
fingerprint therefore always has a copy at the smaller one's home, and comparing each
home fingerprint with the copies at its anchor finds every link exactly once.

Equal fingerprints are compared once, however many documents carry them.  A
fingerprint has a bounded number of others within the distance, so the links grow in
proportion to the fingerprints even in a dense cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import read_documents, slices, staged, without
from ledgerline.operators.graph import component_roots

LENGTH, RADIUS = 23, 3
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a whole text, as a signed number: a bit is set if more than
    half of the shingles' hashes have it.  A text without words has fingerprint 0."""
    words = text.encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(k)), strict=False)
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(b" ".join(s), 42) for s in shingles]), np.uint8).reshape(-1, 8)
    columns = (hashes + np.arange(0, 2048, 256, dtype=np.uint16)).ravel()
    counts = np.bincount(columns, minlength=2048).reshape(8, 256) @ BITS_OF_BYTE.astype(np.int64)
    bits = np.packbits(counts.ravel() * 2 > len(hashes))
    return int.from_bytes(bits.tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (a long) per row; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            fps = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    texts = read_documents(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    return texts.mapInArrow(run, "doc_id long, fp long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words modulo the generator; code words have remainder 0."""
    out, power = np.zeros(len(words), np.int64), 1
    for bit in range(LENGTH):
        out ^= ((words >> bit) & 1) * power
        power <<= 1
        if power >> 11:
            power ^= GENERATOR
    return out


def covering_patterns(reach: int) -> tuple[np.ndarray, np.ndarray]:
    """All patterns of up to 3 + ``reach`` set bits, ordered by syndrome and then by the
    bits in excess of 3, and where each (syndrome, excess) begins.  A word changed by a
    pattern of its own syndrome is a code word."""
    found = np.array([sum(1 << b for b in c) for w in range(RADIUS + reach + 1) for c in combinations(range(LENGTH), w)])
    excess = np.maximum(np.bitwise_count(found).astype(np.int64) - RADIUS, 0)
    key = _syndrome(found) * (reach + 1) + excess
    order = np.argsort(key, kind="stable")
    return found[order], np.searchsorted(key[order], np.arange(2048 * (reach + 1) + 1))


def _spread(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row, its number once for each index from begin to end, and those indexes."""
    size = end - begin
    row = np.repeat(np.arange(len(size)), size)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + begin[row]


def anchors(fps: np.ndarray, patterns: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row of a fingerprint and an anchor, for every anchor within the covering
    radius plus the reach that the patterns are made for.  With reach 0, each has its
    home anchor only."""
    mask, step = (1 << LENGTH) - 1, len(begins) // 2048
    low, high = fps & mask, (fps >> LENGTH) & mask
    at_low, at_high = _syndrome(low) * step, _syndrome(high) * step
    rows, points = [], []
    for spent in range(step):
        row, i = _spread(begins[at_low + spent], begins[at_low + spent + 1])
        again, j = _spread(begins[at_high[row]], begins[at_high[row] + step - spent])
        rows.append(row[again])
        points.append((low[row] ^ patterns[i])[again] | (high[row[again]] ^ patterns[j]) << LENGTH)
    return np.concatenate(rows), np.concatenate(points)


def links(fps: DataFrame, max_distance: int = 2) -> DataFrame:
    """Every pair ``a`` < ``b`` of the distinct fingerprints in column ``fp`` that differ
    in at most ``max_distance`` bits, once."""

    def copy_to(reach: int):
        covering = covering_patterns(reach)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                values = batch["fp"].to_numpy()
                for k in range(0, len(values), 20_000):
                    rows, points = anchors(part := values[k : k + 20_000], *covering)
                    yield pd.DataFrame({"anchor": points, "fp": part[rows]})

        return run

    homes = fps.select("fp").mapInPandas(copy_to(0), "anchor long, fp long").withColumnRenamed("fp", "a")
    copies = fps.select("fp").mapInPandas(copy_to(max_distance), "anchor long, fp long").withColumnRenamed("fp", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return copies.join(homes.hint("shuffle_hash"), "anchor").where(near).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that links lead to.

    Texts without words, null ones included, share fingerprint 0 and are linked like any
    other.  Repeated rows stay repeated.  A null id is passed over as component id
    unless its component has no other.  An empty table gives an empty result."""
    prints = staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = component_roots(staged(links(distinct, max_distance), "fingerprint-links"), "a", "b")
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = staged(rooted.join(components, "root").select("fp", "component_id"), "fingerprint-components")
    return prints.join(of_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """``docs`` with the document of the smallest id of every component, all its columns kept."""
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    return without(docs, found.where("doc_id != component_id").select("doc_id"), id_col)
