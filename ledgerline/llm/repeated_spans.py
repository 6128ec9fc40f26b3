"""Removal of byte strings that an earlier document already holds.

Every string of ``min_length`` bytes has an anchor: of the 24-byte pieces in it, the one
with the smallest hash.  Equal strings have equal anchors, so texts are cut into
segments, each the run of strings that share one anchor, and only segments with the
same anchor need to meet.  Anchors that occur once are dropped first.

Segments that differ but share an anchor are compared with a Burrows-Wheeler transform.
Starting from the intervals of the suffix array that sorting already tells apart, intervals
are extended backwards by every character, breadth first, so the common prefixes of
neighbouring suffixes come out by increasing length.  The search stops at the minimum
length: whatever has no length by then is repeated.  A segment is compared once, however
many documents hold it, and a text that a smaller id holds as a whole needs no comparison
at all.

At the edges of a passage that many documents share, an anchor has as many different
segments as there are documents.  Such segments are cut into slices of two strings, which
meet by all the bytes that both strings hold.  A slice adds one byte on either side to
those, so however many documents there are, few different slices meet.

Texts are dealt into chunks of a few megabytes and anchors into buckets.  What a chunk and
a bucket tell each other travels as one row of packed numbers, not as a row for each segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import staged

PIECE = 24  # long enough that unrelated texts rarely share one
LAST_ID = (1 << 63) - 1  # stands for a null id, which no other document comes after
BWT_BYTES = 200_000
PLACE_BITS = 17
PART_BYTES = 1 << (PLACE_BITS - 1)  # so that the hashes of two parts fit into a processor's cache
MIX = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20  # of text for each bucket
RUNS_AT_ONCE = 1 << 20

# A segment or slice as its chunk sends it: the segment it is from, where in it the slice
# begins, the smallest id in the chunk, and whether the chunk holds it once.
SENT = np.dtype([("anchor", "<i8"), ("parent", "<i8"), ("id", "<i8"), ("begin", "<i4"), ("last", "<i4"), ("once", "<i4"), ("chunk", "<i4")])
# Strings of a segment and the smallest id that holds them.
RUN = np.dtype([("parent", "<i8"), ("holder", "<i8"), ("first", "<i4"), ("last", "<i4")])


def segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """For every run of strings with one anchor: the number of its text, where in it the
    first and the last string and the anchor begin, and the anchor's hash.  Long texts are
    taken in parts that overlap, so each string lies in one of them as a whole."""
    groups, size = [[]], 0
    for number, text in enumerate(texts):
        for begin in range(0, max(len(text) - length, 0) + 1, PART_BYTES):
            part = text[begin : begin + PART_BYTES + length - 1]
            if size + len(part) > 2 * PART_BYTES:
                groups.append([])
                size = 0
            groups[-1].append((number, begin, part))
            size += len(part)
    found = []
    for group in groups:
        part, *places, anchor = _segments([p for _, _, p in group], length)
        number, begin = np.array([g[:2] for g in group], np.int64).reshape(-1, 2)[part].T
        found.append((number, *(p + begin for p in places), anchor))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """:func:`segments` of texts with at most 2 * ``PART_BYTES`` bytes in all."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    piece = np.zeros(len(data) - PIECE + 1, np.uint64)
    for k in range(0, PIECE, 8):
        piece ^= words[k : k + len(piece)]
        piece *= MIX
        piece ^= piece >> np.uint64(32)
    # The upper bits order the pieces, the lower ones hold the place: equal pieces go by place.
    least = (piece >> np.uint64(32 + PLACE_BITS)).astype(np.uint32) << np.uint32(PLACE_BITS) | np.arange(len(piece), dtype=np.uint32)
    wide, width = 1, length - PIECE + 1
    while wide * 2 <= width:
        least, wide = np.minimum(least[:-wide], least[wide:]), wide * 2
    if wide < width:
        least = np.minimum(least[: wide - width], least[width - wide :])
    ends = np.cumsum(sizes)
    valid = np.arange(len(least)) <= np.repeat(ends - length, sizes)[: len(least)]  # the string ends within its text
    joined = (least[1:] == least[:-1]) & valid[1:] & valid[:-1]
    first, last = np.flatnonzero(valid & ~np.append(False, joined)), np.flatnonzero(valid & ~np.append(joined, False))
    anchor = (least[first] & np.uint32((1 << PLACE_BITS) - 1)).astype(np.int64)
    text = np.searchsorted(ends, first, side="right")
    begins = (ends - sizes)[text]
    return text, first - begins, last - begins, anchor - begins, piece[anchor].view(np.int64)


def repeated_prefixes(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``strings``, each followed by a mark, and a group for each suffix:
    neighbours of one group share at least ``length`` bytes, if no mark is among those."""
    data = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    ends = np.cumsum([len(s) + 1 for s in strings]) - 1
    used = np.bincount(data, minlength=256) > 0
    text = np.cumsum(used)[data]  # few different characters, so that many fit into one number
    text[ends] = 0
    total, bits, rank, step = len(text), int(text.max()).bit_length(), text, 1
    later = lambda values, by: np.append(values[by:], np.zeros(min(by, total), np.int64))[:total]
    while step < 8 and 2 * step * bits < 64:
        rank = (rank << (step * bits)) | later(rank, step)
        step *= 2
    key, depth, known = rank, 1, text
    while True:  # order by 8, 16, 32 ... characters; no more than ``length`` are ever needed
        order = np.argsort(key)
        key = key[order]
        rank = np.empty(total, np.int64)
        rank[order] = np.append(0, np.cumsum(key[1:] != key[:-1]))
        if step >= length:
            break
        depth, known = step, rank
        key = rank * total + later(rank, step)
        step *= 2
    before = text[order - 1]  # the transform: what stands before each suffix
    extended = np.empty(total, np.int64)  # where a suffix goes with that character added
    extended[np.argsort(before.astype(np.uint16), kind="stable")] = np.arange(total)  # numpy sorts 16 bits by radix
    inner = before > 0  # nothing is extended beyond the start of its string
    changes = lambda values: np.append(values[1:] != values[:-1], True)
    block_ends = changes(text[order])  # the first character changes
    told_apart = changes(known[order])  # by their first ``depth`` characters
    starts = np.append(True, told_apart)  # whether a suffix and the one before it have a common length by now
    suffix, interval = np.arange(total), np.cumsum(starts[:-1])
    for _ in range(depth, length):
        rows = inner[suffix]
        suffix, interval = extended[suffix[rows]], interval[rows]
        by_place = np.argsort(suffix)
        suffix, interval = suffix[by_place], interval[by_place]
        last = np.flatnonzero(changes(interval) | changes(suffix - np.arange(len(suffix))) | block_ends[suffix])
        new = ~starts[suffix[last] + 1]
        if not new.any():
            break
        starts[suffix[last[new]] + 1] = True
        size = np.diff(last, prepend=-1)
        rows = np.repeat(new, size)
        suffix, interval = suffix[rows], np.repeat(np.arange(len(last)), size)[rows]
    return order, np.cumsum(starts[:total])


def _first_holders(strings: list[bytes], first_ids: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For each string, runs of places whose ``length`` bytes have the same first holder:
    the string's number, the first and last place, and the smallest id that holds them."""
    suffix, group = repeated_prefixes(strings, length)
    sizes = np.array([len(s) + 1 for s in strings])
    number, begins = np.repeat(np.arange(len(strings)), sizes), np.cumsum(sizes) - sizes
    whole = np.arange(len(number)) + length < (begins + sizes)[number]
    rows = whole[suffix]
    suffix, group = suffix[rows], group[rows]
    starts = np.flatnonzero(np.append(True, np.diff(group) != 0))
    holder = np.empty(len(number), np.int64)
    holder[suffix] = np.repeat(np.minimum.reduceat(first_ids[number[suffix]], starts), np.diff(np.append(starts, len(group))))
    place = np.flatnonzero(whole)
    string, holder, place = number[place], holder[place], place - begins[number[place]]
    cuts = np.flatnonzero(np.append(True, (np.diff(string) != 0) | (np.diff(holder) != 0)))
    lasts = np.append(cuts[1:], len(string)) - 1
    return string[cuts], place[cuts], place[lasts], holder[cuts]


def _digests(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of ``data``, of 8 bytes or more."""
    if not len(start):
        return np.zeros(0, np.int64)
    words, digest = np.ndarray(len(data) - 7, "<u8", data, strides=1), size.astype(np.uint64)
    for k in range(0, int(size.max()), 8):  # the last word may overlap the one before
        digest = (digest ^ words[start + np.minimum(k, size - 8)]) * MIX
        digest ^= digest >> np.uint64(32)
    return digest.view(np.int64)


def _stretches(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Stretches of ``data``, one after the other.  A few thousand are taken at a time, as each
    item's place needs eight bytes."""
    found = [data[:0]]
    for k in range(0, len(start), 1 << 14):
        sizes = size[k : k + (1 << 14)]
        ends = np.cumsum(sizes)
        found.append(data[np.repeat(start[k : k + (1 << 14)] - ends + sizes, sizes) + np.arange(ends[-1])])
    return np.concatenate(found)


def _places(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The texts in one array, where each begins, and for every segment the number of its text,
    where in the array it begins, its last string, its anchor's place and hash, and its digest."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.cumsum([0, *map(len, texts)])
    text, first, last, place, anchor = segments(texts, length)
    start = begins[text] + first
    return data, begins, text, start, last - first, place - first, anchor, _digests(data, start, last - first + length)


def _by_key(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each key begins in it and the last ends."""
    order = np.argsort(key, kind="stable")
    return order, np.append(np.flatnonzero(np.append(True, np.diff(key[order]) != 0)), len(key)) if len(key) else np.zeros(1, np.int64)


def _packed(chunk: int, bucket: np.ndarray, values: np.ndarray, name: str) -> pd.DataFrame:
    """One row for each bucket that the chunk has values for."""
    order, cuts = _by_key(bucket)
    values = values[order]
    return pd.DataFrame({
        "chunk": np.full(len(cuts) - 1, chunk, np.int64), "bucket": bucket[order][cuts[:-1]].astype(np.int64),
        name: [values[a:b].tobytes() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)],
    })


def shared_anchors(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """For each chunk and bucket, ``shared``: hashes (32 bits) of the chunk's anchors that occur more
    than once anywhere, and ``wide``: those of them with more segments than ``BWT_BYTES`` hold, where
    equal segments count up to twice for each chunk.
    Anchors with equal hashes count as one, which costs time but no result."""
    many = BWT_BYTES // (length + PIECE // 2)

    def anchors(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        *_, anchor, digest = _places(docs["data"].tolist(), length)
        order = np.argsort(digest)
        digest, anchor = digest[order], anchor[order].view(np.uint64)
        seldom = np.append([True, True], digest[2:] != digest[:-2])[: len(digest)]  # two of each segment tell enough
        anchor = anchor[seldom]
        return _packed(key[0], _bucket(anchor, buckets), anchor.astype(np.uint32), "anchors")

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.frombuffer(a, np.uint32) for a in rows["anchors"]]
        anchor = np.concatenate(found)
        order = np.argsort(anchor)
        cuts = np.append(np.flatnonzero(np.append(True, np.diff(anchor[order]) != 0)), len(anchor))
        times = np.empty(len(anchor), np.int64)
        times[order] = np.repeat(np.diff(cuts), np.diff(cuts))
        times = np.split(times, np.cumsum([len(f) for f in found])[:-1])
        pick = lambda least: [np.unique(f[t > least]).tobytes() for f, t in zip(found, times, strict=True)]
        return pd.DataFrame({"chunk": rows["chunk"], "bucket": rows["bucket"], "shared": pick(1), "wide": pick(max(many, 1))})

    sent = texts.select("chunk", "data").groupBy("chunk").applyInPandas(anchors, "chunk long, bucket long, anchors binary")
    return staged(sent.groupBy("bucket").applyInPandas(meet, "chunk long, bucket long, shared binary, wide binary"), "shared-anchors")


def _bucket(anchor: np.ndarray, buckets: int) -> np.ndarray:
    return (anchor.view(np.uint64) >> np.uint64(32)) % np.uint64(buckets)


def bounded_groups(texts: DataFrame, shared: DataFrame, length: int, buckets: int) -> tuple[DataFrame, DataFrame]:
    """The segments with shared anchors as the chunks send them, and the different ones among
    them: ``anchor``, ``digest``, ``id`` (the smallest), ``last``, ``segment`` and ``sent`` (by whom).
    Those of one anchor follow each other.  Where an anchor is wide, slices of two strings take the
    place of its segments, with a hash of the bytes that both strings hold as the anchor.
    Equal strings still have equal anchors."""

    def cut(key: tuple, docs: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values("id")
        data, _, text, start, last, ahead, anchor, digest = _places(docs["data"].tolist(), length)
        code = _bucket(anchor, buckets) << np.uint64(32) | anchor.view(np.uint64).astype(np.uint32)

        def among(column: str) -> np.ndarray:
            known = [np.frombuffer(a, np.uint32) | np.uint64(b << 32) for a, b in zip(anchors[column], anchors["bucket"].tolist(), strict=True)]
            return np.isin(code, np.concatenate([np.zeros(0, np.uint64), *known]))

        rows = np.flatnonzero(among("shared"))
        order, cuts = _by_key(digest[rows])
        rows, once = rows[order[cuts[:-1]]], np.diff(cuts) == 1  # the first of equal segments has the smallest id
        wide = among("wide")[rows]
        whole, row = rows[~wide], rows[wide]
        # Equal strings have their anchor at the same distance; distances 2k and 2k + 1 go together.
        top = ahead[row] - (ahead[row] - last[row]) // 2 * 2
        number = top // 2 + 1
        of = np.repeat(np.arange(len(row)), number)
        second = top[of] - 2 * (np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number))
        begin, row = np.maximum(second - 1, 0), row[of]
        sent = np.zeros(len(whole) + len(row), SENT)
        sent["anchor"] = np.append(anchor[whole], _digests(data, start[row] + second, np.full(len(row), length - 1)))
        sent["begin"][len(whole) :] = begin
        sent["last"] = np.append(last[whole], np.minimum(second, last[row]) - begin)
        sent["once"] = np.append(once[~wide], once[wide][of])
        sent["chunk"] = key[0]
        rows = np.append(whole, row)
        sent["parent"], sent["id"] = digest[rows], docs["id"].to_numpy()[text[rows]]
        bucket = _bucket(sent["anchor"].copy(), buckets)
        found = _packed(key[0], bucket, sent, "sent")
        order, cuts = _by_key(bucket)
        at = (start[rows] + sent["begin"])[order]
        size = (sent["last"] + length)[order]
        ends = np.append(0, np.cumsum(size))[cuts]
        held = _stretches(data, at, size)
        return found.assign(segments=[held[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)])

    def different(table: pa.Table) -> pa.Table:
        sent = np.concatenate([np.frombuffer(s, SENT) for s in table["sent"].to_pylist()])
        data = np.frombuffer(b"".join(table["segments"].to_pylist()), np.uint8)
        size = sent["last"].astype(np.int64) + length
        start = np.cumsum(size) - size
        digest = _digests(data, start, size)
        order = np.lexsort((digest, sent["anchor"]))
        sent, digest, start, size = sent[order], digest[order], start[order], size[order]
        cuts = np.flatnonzero(np.append(True, (np.diff(sent["anchor"]) != 0) | (np.diff(digest) != 0)))
        return pa.table({
            "anchor": sent["anchor"][cuts], "digest": digest[cuts], "id": np.minimum.reduceat(sent["id"], cuts), "last": sent["last"][cuts],
            "segment": _binary(_stretches(data, start[cuts], size[cuts]), size[cuts]),
            "sent": _binary(sent, np.diff(np.append(cuts, len(sent))) * SENT.itemsize),
        })

    segments_sent = texts.select("chunk", "id", "data").groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInPandas(
        cut, "chunk long, bucket long, sent binary, segments binary"
    )
    return segments_sent, segments_sent.groupBy("bucket").applyInArrow(
        different, "anchor long, digest long, id long, last int, segment binary, sent binary"
    )


def _binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """``values`` cut into binary values of so many bytes."""
    ends = np.append(0, np.cumsum(sizes)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(values.tobytes())]).cast(pa.binary())


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 50) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes`` (of the text in UTF-8), ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept``, the remaining bytes.

    A byte goes if it lies in a string of ``min_length`` bytes (more than 24) that also
    begins in a document with a smaller id.  Null counts as an empty text and a null id
    as greater than any other.  Rows that repeat an id don't affect each other."""
    if min_length <= PIECE:
        raise ValueError(f"min_length must be more than {PIECE}")
    text = F.coalesce(docs[text_col], F.lit(""))
    every = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(LAST_ID)).alias("id"), F.xxhash64(text).alias("version"), text.cast("binary").alias("data"))
    digests = staged(every.select("id", "version", F.sha2("data", 256).alias("sha"), F.octet_length("data").alias("size")), "text-digests")
    firsts = digests.groupBy("sha").agg(F.min("id").alias("id"))
    # Joined by both columns, so that the copies of one text don't meet in one task.
    copies = staged(digests.join(firsts, ["sha", "id"], "left_anti").select("id", "version").distinct(), "whole-copies")
    size = digests.agg(F.sum("size")).first()[0] or 0
    chunks, buckets = max(48, size // CHUNK_BYTES), max(48, size // BUCKET_BYTES)
    texts = every.join(copies, ["id", "version"], "left_anti").withColumn("chunk", F.pmod(F.xxhash64("id", "version"), F.lit(chunks)))
    _, different = bounded_groups(texts, shared_anchors(texts, min_length, buckets), min_length, buckets)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole anchor groups, many at a time; those of one anchor follow each other."""
        waiting, found, number = None, [], 0
        for batch in batches:
            rows = batch.to_pandas()
            waiting = rows if waiting is None else pd.concat([waiting, rows], ignore_index=True)
            open_group = (waiting["anchor"] == waiting["anchor"].iloc[-1]).to_numpy()
            found.append(_compare(waiting[~open_group], min_length))
            waiting, number = waiting[open_group], number + len(found[-1][0])
            if number >= RUNS_AT_ONCE:
                yield _runs_by_chunk(found)
                found, number = [], 0
        if waiting is not None:
            yield _runs_by_chunk([*found, _compare(waiting, min_length)])

    runs = staged(different.mapInArrow(compare, "chunk long, runs binary"), "repeated-runs")

    def remove(docs: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
        data, begins, text, start, _, _, _, digest = _places(docs["data"].tolist(), min_length)
        run = np.concatenate([np.zeros(0, RUN), *(np.frombuffer(r, RUN) for r in runs["runs"])])
        run = run[np.argsort(run["parent"])]
        parent, ids = run["parent"].copy(), docs["id"].to_numpy()
        place = np.flatnonzero(np.isin(digest, parent))
        low, high = np.searchsorted(parent, digest[place]), np.searchsorted(parent, digest[place], side="right")
        number = high - low
        run = run[np.repeat(low - np.cumsum(number) + number, number) + np.arange(number.sum())]
        place = np.repeat(place, number)
        earlier = run["holder"] < ids[text[place]]
        run, place = run[earlier], start[place[earlier]]
        depth = np.bincount(place + run["first"], minlength=len(data) + 1)
        depth -= np.bincount(place + run["last"] + min_length, minlength=len(data) + 1)
        gone = np.cumsum(depth, out=depth) > 0  # one more than there are bytes; the last is never gone
        del depth
        removed = np.append(0, np.cumsum(gone, dtype=np.int32))[begins]
        opens = gone & ~np.append(False, gone[:-1])
        opens[begins] = gone[begins]
        kept, left = data[~gone[:-1]].tobytes(), begins - removed
        return pd.DataFrame({
            "doc_id": docs["id"].astype("Int64").mask(docs["id"] == LAST_ID), "n_bytes": np.diff(begins), "n_removed": np.diff(removed),
            "n_spans": np.diff(np.append(0, np.cumsum(opens, dtype=np.int32))[begins]),
            "kept": [kept[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist(), strict=True)],
        })

    found = texts.select("chunk", "id", "data").groupBy("chunk").cogroup(runs.groupBy("chunk")).applyInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    length = F.octet_length("data").cast("long")
    gone = length >= min_length
    whole = every.join(copies, ["id", "version"], "left_semi").select(
        F.when(F.col("id") != LAST_ID, F.col("id")).alias("doc_id"), length.alias("n_bytes"), F.when(gone, length).otherwise(0).alias("n_removed"),
        gone.cast("long").alias("n_spans"), F.when(gone, F.lit(b"")).otherwise(F.col("data")).alias("kept"),
    )
    return found.unionByName(whole)


def _compare(rows: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of equal first holders in the segments of whole anchor groups, and the chunk that each is for."""
    anchor, ids, last, found = (rows[c].to_numpy() for c in ("anchor", "id", "last", "segment"))
    groups = np.append(np.flatnonzero(np.append(True, np.diff(anchor) != 0)), len(rows)) if len(rows) else np.zeros(1, np.int64)
    alone = groups[:-1][np.diff(groups) == 1]
    parts = [(alone, np.zeros(len(alone), np.int64), last[alone], ids[alone])]
    varied = np.flatnonzero(np.repeat(np.diff(groups) > 1, np.diff(groups)))
    sizes = np.cumsum(last[varied] + np.int64(length))
    ends = np.append(np.flatnonzero(np.diff(anchor[varied]) != 0) + 1, len(varied))
    begin = 0
    while begin < len(varied):  # groups are taken together until they have enough bytes
        full = np.searchsorted(sizes, (sizes[begin - 1] if begin else 0) + BWT_BYTES)
        end = ends[min(np.searchsorted(ends, full, side="right"), len(ends) - 1)]
        part = varied[begin:end]
        string, *run = _first_holders(found[part].tolist(), ids[part], length)
        parts.append((part[string], *run))
        begin = end
    row, first, last, holder = map(np.concatenate, zip(*parts, strict=True))
    number = rows["sent"].str.len().to_numpy(np.int64) // SENT.itemsize
    sent = np.frombuffer(b"".join(rows["sent"]), SENT)
    of = np.repeat(np.arange(len(row)), number[row])
    sent = sent[_stretches(np.arange(len(sent)), (np.cumsum(number) - number)[row], number[row])]
    useful = (holder[of] < sent["id"]) | (sent["once"] == 0)
    of, sent = of[useful], sent[useful]
    runs = np.zeros(len(of), RUN)
    runs["parent"], runs["holder"], runs["first"], runs["last"] = sent["parent"], holder[of], first[of] + sent["begin"], last[of] + sent["begin"]
    return runs, sent["chunk"]


def _runs_by_chunk(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    runs, chunk = map(np.concatenate, zip(*found, strict=True))
    order, cuts = _by_key(chunk)
    return pa.record_batch({"chunk": chunk[order][cuts[:-1]].astype(np.int64), "runs": _binary(runs[order], np.diff(cuts) * RUN.itemsize)})
