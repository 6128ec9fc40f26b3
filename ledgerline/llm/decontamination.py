"""Benchmark decontamination as a prefix-filtered set join.

A benchmark item is a set of windows of ten consecutive words, and a window is a
sequence of three-word shingles.  One pass over the documents keeps the places of
shingles that occur in the benchmark at all.  The rest works on those places: shingles
are ordered by how rare they are in the corpus, and as every shingle of a window must
be present, the rarest one is prefix enough to find all candidates.  Its position fixes
where the window would begin; windows that would stick out of the document are dropped,
and the remaining candidates are checked shingle by shingle.  Consecutive shingles
overlap, so a window whose shingles all stand in their places is there word for word.

Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import ascii_lower, read_documents, staged, without

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_SHINGLES = 500_000  # about 50 MB in memory; a larger benchmark is joined by shuffle


def words(text: Column) -> Column:
    """The words of a text after lower-casing A-Z: runs of digits, letters and any non-ASCII characters."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0))


def _shingles(sequence: str, size: int) -> Column:
    """Every run of ``size`` words of the array column as a struct of its place and text."""
    starts = F.slice(sequence, F.lit(1), F.greatest(F.size(sequence) - (size - 1), F.lit(0)))
    following = lambda i: [F.get(F.col(sequence), i + k) for k in range(1, size)]
    return F.transform(starts, lambda word, i: F.struct(i.alias("at"), F.concat_ws(" ", word, *following(i)).alias("shingle")))


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """``item``, ``window`` and ``sequence`` (its words) for each window of each item.  An
    item shorter than a window is one window; items without words or id have none."""
    items = benchmark.select(benchmark[id_col].cast("string").alias("item"), words(F.coalesce(benchmark[text_col], F.lit(""))).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (length - 1), F.lit(1)))
    return items.where(F.col("item").isNotNull() & (F.size("w") > 0)).select(
        "item", F.explode(F.transform(starts, lambda i: F.slice("w", i, F.lit(length)))).alias("sequence")
    ).select("item", F.concat_ws(" ", "sequence").alias("window"), "sequence").distinct()


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window_words: int = 10, shingle_words: int = 3,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``n_items`` and ``items`` (ids, as sorted strings, of the
    items with a window in the document) and ``contaminated`` (``n_hit`` > 0).

    Null and empty texts have no words.  Repeated rows are judged one by one; repeated
    items count once.  An empty benchmark hits nothing."""
    windows = staged(benchmark_windows(benchmark, item_col, item_text_col, window_words), "windows")
    sizes = [r[0] for r in windows.select(F.least(F.size("sequence"), F.lit(shingle_words))).distinct().collect()]
    parts = None
    for size in sizes:  # at most shingle_words many
        of_size = windows.where(F.least(F.size("sequence"), F.lit(shingle_words)) == size).select(
            "window", F.size("sequence").alias("length"), F.inline(_shingles("sequence", size))
        )
        parts = of_size if parts is None else parts.unionByName(of_size)
    if parts is None:
        parts = windows.select("window", F.lit(0).alias("length"), F.lit(0).alias("at"), F.col("window").alias("shingle"))
    parts = staged(parts.distinct(), "window-shingles")
    wanted = staged(parts.select(F.col("shingle").alias("wanted")).distinct(), "shingles")
    if wanted.count() <= BROADCAST_SHINGLES:
        wanted = F.broadcast(wanted)

    # One pass over the texts.  Each document also gives one row of its own, without a shingle.
    texts = read_documents(docs, id_col, text_col).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), words(F.col("text")).alias("w")
    )
    own = F.array(F.struct(F.lit(-1).alias("at"), F.lit("").alias("shingle")))
    places = texts.select("row", "doc_id", F.size("w").alias("n_words"), F.inline(F.concat(own, *(_shingles("w", k) for k in sizes))))
    kept = staged(
        places.join(wanted, F.col("shingle") == F.col("wanted"), "left").where("at < 0 OR wanted IS NOT NULL").drop("wanted"),
        "shingle-places",
    )
    hits = kept.where("at >= 0").select("row", "n_words", F.col("at").alias("place"), "shingle")

    frequency = hits.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    prefixes = (
        parts.join(frequency, "shingle", "left")
        .groupBy("window", "length")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "shingle")).alias("p"), F.count(F.lit(1)).alias("n_shingles"))
        .where("p.n > 0")
        .select("window", "length", "n_shingles", "p.at", "p.shingle")
    )
    candidates = hits.join(prefixes, "shingle").select(
        "row", "window", "length", "n_shingles", "n_words", (F.col("place") - F.col("at")).alias("start")
    ).where("start >= 0 AND start + length <= n_words")
    expected = candidates.drop("n_words").join(parts.select("window", "at", "shingle"), "window").withColumn(
        "place", F.col("start") + F.col("at")
    )
    found = staged(
        expected.join(hits.select("row", "place", "shingle"), ["row", "place", "shingle"])
        .groupBy("row", "window", "start", "length", "n_shingles").agg(F.count(F.lit(1)).alias("n_found"))
        .where("n_found = n_shingles").select("row", "window", "start", (F.col("start") + F.col("length")).alias("end")),
        "window-places",
    )

    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = found.select("row", "start", "end").distinct().withColumn(
        "from", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    ).groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit"))
    items = found.select("row", "window").distinct().join(windows.select("window", "item"), "window").groupBy("row").agg(
        F.array_sort(F.collect_set("item")).alias("items")
    )
    return kept.where("at < 0").select("row", "doc_id", "n_words").join(covered, "row", "left").join(items, "row", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold any window of the benchmark, all columns kept."""
    return without(docs, contamination(docs, benchmark, id_col, text_col).where("contaminated").select("doc_id"), id_col)
